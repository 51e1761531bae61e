"""Each stage of the corpus pipeline on odd rows, and all of them in a row."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

#: Columns of documents, and others whose names the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_hash string, node long, toxicity string, component_id long"
WORDS = "alder birch cedar daphne elm fir gorse hazel iris juniper kerria larch maple nettle oak pine quince rowan sorrel thyme".split()


def odd_documents(spark):
    plain = " ".join(WORDS)
    texts = [None, "", " \n", "one", plain, plain, f"{plain} {plain[::-1]}", "word " * 50_000, "mail a.b@example.org today"]
    rows = [(k, x, None, "s", None, "h", k, "t", 0) for k, x in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_keeps_columns_and_clean_rows(spark, tables, name, stage):
    docs = odd_documents(spark)
    kept = stage(spark, docs, tables)
    assert kept.columns[: len(docs.columns)] == docs.columns
    rows = kept.collect()
    ids = sorted(r.doc_id for r in rows)
    assert ids == ([0, 0, 1, 2, 3, 4, 6, 7, 8] if name == "near_duplicates" else [0, 0, 1, 2, 3, 4, 4, 5, 6, 7, 8])
    if name == "personal_data":
        assert {r.text for r in rows if r.doc_id == 8} == {"mail [EMAIL] today"}
    assert stage(spark, docs.where("false"), tables).isEmpty()


def test_whole_pipeline(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    out = corpus_pipeline.run(spark, tables)
    assert 0.5 * docs.count() < out.count() < docs.count()
    assert out.where("n_tokens is null or (text != '' and n_tokens = 0)").isEmpty()
