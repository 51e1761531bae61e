"""Languages by the length of a text under each language's statistics."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglens.llm import language_id
from loglens.llm.language_id import ORDER, ContextTree, LanguageModel, identify_languages, train_languages


def plain_bits(training: list[str], text: str) -> float:
    """Prediction by partial matching with exclusions, a byte at a time."""
    after = defaultdict(Counter)
    for known in training:
        data = bytes(ORDER) + known.encode()
        for k in range(ORDER, len(data)):
            for n in range(ORDER + 1):
                after[data[k - n : k]][data[k]] += 1
    data, cost = bytes(ORDER) + text.encode(), 0.0
    for k in range(ORDER, len(data)):
        ruled_out = set()
        for n in range(ORDER, -1, -1):
            left = {b: c for b, c in after.get(data[k - n : k], {}).items() if b not in ruled_out}
            if not left:
                continue
            total = sum(left.values()) + len(left)
            if data[k] in left:
                cost -= math.log2(left[data[k]] / total)
                break
            cost -= math.log2(len(left) / total)
            ruled_out |= set(left)
        else:
            cost += math.log2(256 - len(ruled_out))
    return cost


def tree(texts: list[str]) -> ContextTree:
    data, offsets = language_id._text_bytes(pa.array(texts))
    return ContextTree(*np.unique(language_id._contexts(data, offsets, 0, len(data)), return_counts=True))


@pytest.mark.parametrize("stretch", [7, 1 << 20])
def test_bits_equal_a_bytewise_coder(monkeypatch, stretch):
    monkeypatch.setattr(language_id, "STRETCH", stretch)
    draw = random.Random(2)
    known = {lang: ["".join(draw.choices(letters, k=60)) for _ in range(4)] for lang, letters in {"a": "abc d", "b": "abeé "}.items()}
    texts = ["", "a", *("".join(draw.choices("abcdeé xz", k=n)) for n in (3, 0, 9, 40)), None, known["a"][0]]
    found = LanguageModel({lang: tree(x) for lang, x in known.items()}).text_bits(pa.array(texts))
    expected = [[plain_bits(known[lang], x or "") for lang in "ab"] for x in texts]
    assert np.allclose(found, expected)


@pytest.fixture(scope="module")
def model(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    return train_languages(docs.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1))


def test_held_out_texts_are_identified(spark, sf001, model):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = docs.where((F.crc32(F.col("doc_id").cast("string")) % 3 == 1) & (F.length("text") > 20))
    right = identify_languages(held_out, model).agg(F.avg((F.col("language") == F.col("lang")).cast("double"))).first()[0]
    assert right > 0.98


def test_odd_texts(spark, model):
    texts = [None, "", " 12 - 7!", "é", "the of " * 300_000]
    docs = spark.createDataFrame([(k, x, "x") for k, x in enumerate(texts)], "doc_id long, text string, language string")
    rows = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [rows[k].language for k in range(3)] == ["und"] * 3 and [rows[k].language_score for k in range(3)] == [0.0] * 3
    assert rows[3].language in model.languages and rows[4].language == "en"
    assert all(0 <= r.language_score <= 1 for r in rows.values())
    assert identify_languages(docs.where("false"), model).count() == 0


def test_nothing_learnt(spark):
    docs = spark.createDataFrame([("text", None), (None, "en"), ("12", "en")], "text string, lang string")
    model = train_languages(docs)
    assert model.languages == []
    assert {r.language for r in identify_languages(docs, model).collect()} == {"und"}
