"""Queries over the plain-text corpus table ``text_lines`` (file_name, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import sketches as sk
from loglens.operators import text as tx
from loglens.sources.tables import checkpoint_root, read_table


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus table: file_name, line_no, value."""
    return read_table(spark, tables_dir, "text_lines")


def tokenize_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token with its file, line and 1-based position in the line."""
    return tx.tokenize(text_lines(spark, tables_dir), keep=("file_name", "line_no"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct token across the corpus."""
    return tx.word_count(text_lines(spark, tables_dir))


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token within each file."""
    return tx.word_count_by_group(text_lines(spark, tables_dir), "file_name")


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent tokens."""
    return tx.top_words(word_count(spark, tables_dir), 100)


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files containing each token and its total occurrences."""
    return tx.word_document_frequency(text_lines(spark, tables_dir), "file_name")


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tokens (HyperLogLog++) and the exact token count."""
    words = tx.words(text_lines(spark, tables_dir))
    return words.agg(
        sk.approx_distinct("word").cast("bigint").alias("distinct_words"),
        F.count(F.lit(1)).alias("total_tokens"),
    )


def approx_distinct_words_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tokens and exact token count per file."""
    words = tx.words(text_lines(spark, tables_dir), keep=("file_name",))
    return words.groupBy("file_name").agg(
        sk.approx_distinct("word").cast("bigint").alias("approx_distinct_words"),
        F.count(F.lit(1)).alias("tokens"),
    )


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens making up at least 1/1000 of all tokens, counted within 1/4000 of the total."""
    words = tx.words(text_lines(spark, tables_dir))
    return sk.heavy_hitters(words, "word", support=1 / 1000, epsilon=1 / 4000)


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and fixed phrases: pairs of neighbouring words far more frequent than chance would have it."""
    checkpoint_root(spark)
    return tx.word_collocations(text_lines(spark, tables_dir))
