"""The corpus operators applied to the tables of a dataset folder, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import warc
from loglens.llm.byte_bpe import decode_tokens, encode_texts
from loglens.llm.decontamination import find_contained_items
from loglens.llm.html_text import extract_main_text
from loglens.llm.language_id import identify_languages, train_languages
from loglens.llm.ngram_join import link_near_duplicates
from loglens.llm.personal_data import find_personal_data
from loglens.llm.repeated_passages import remove_repeated_passages
from loglens.llm.secret_scan import find_secrets
from loglens.llm.toxicity import TOXIC_FROM, score_toxicity, train_toxicity
from loglens.sources.tables import path_exists, read_table, scratch_dir


def rank_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the ``toxic`` label of each reviewed text; a text that any review calls toxic is toxic."""
    reviews = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(reviews, "doc_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_toxicity(labelled_texts(docs, read_table(spark, tables_dir, "labels")).where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    predicted = (F.col("toxicity") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by three quarters of common five-word shingles."""
    return link_near_duplicates(read_table(spark, tables_dir, "documents"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _span_digest(docs: DataFrame, spans: str, kinds: list[str]) -> DataFrame:
    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.sha2(_listed(F.filter(spans, lambda x: x["kind"].isin(kinds))), 256)
    return docs.select("doc_id", *map(count, kinds), base.alias("base_sha256"), _listed(F.col(spans)).alias("spans"))


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card, phone and account numbers in every document."""
    docs = find_personal_data(read_table(spark, tables_dir, "documents"))
    return _span_digest(docs, "personal_data", ["email", "ip", "card", "phone"])


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assigned passwords and keys, access keys, tokens and long hexadecimal strings in every document."""
    docs = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return _span_digest(docs, "secrets", ["assign", "access", "hex"])


def page_archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it comes back from web archives written for the purpose."""
    folder = scratch_dir(spark, "archives")
    files = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    page_of = lambda column: F.regexp_extract(column, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    records = warc.read_archives(spark, folder) if path_exists(spark, folder) else spark.createDataFrame([], warc.COLUMNS)
    records = records.where("gap is null").select(
        "path", page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of("refers_to").alias("refers_to")
    )
    return warc.from_files(records, files).drop("path")


def benchmark_items_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold most of a benchmark item, and which items."""
    return find_contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document when passages of 200 bytes that occur elsewhere are removed."""
    docs = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    lengths = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"])
    return docs.select(
        "doc_id",
        "n_bytes",
        lengths.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    docs = encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), rank_file())
    docs = decode_tokens(docs.drop("text"), rank_file())
    return docs.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = identify_languages(docs.drop("lang"), train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))
