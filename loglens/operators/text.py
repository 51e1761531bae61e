"""Tokenising and word counting over text columns.

Tokens keep case, punctuation and Unicode form byte for byte.  Counting uses
partial aggregation, so frequent words are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import tokens
from loglens.operators.ordering import top_n_per_group


def tokenize(df: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, ``token_index`` (1-based) and ``word``."""
    return df.select(
        *keep, F.posexplode(tokens(F.col(col))).alias("token_index", "word")
    ).withColumn("token_index", (F.col("token_index") + 1).cast("int"))


def words(df: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence with only the ``keep`` columns and ``word``."""
    return df.select(*keep, F.explode(tokens(F.col(col))).alias("word"))


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of every distinct token across all rows."""
    return words(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def word_count_by_group(df: DataFrame, group: str, col: str = "value") -> DataFrame:
    """Occurrences of every distinct token within each value of ``group``."""
    return (
        words(df, col, keep=(group,))
        .groupBy(group, "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def word_document_frequency(df: DataFrame, doc: str = "file_name", col: str = "value") -> DataFrame:
    """Per word, the number of documents containing it and its total occurrences.

    Counts are first combined per (document, word), then per word.
    """
    per_doc = word_count_by_group(df, doc, col)
    return per_doc.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("occurrences").cast("bigint").alias("occurrences")
    )


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, ties by word in byte order, ranked 1..n.

    Each task keeps only its own top ``n`` before the single final merge.
    """
    ranked = top_n_per_group(
        counts.withColumn("_all", F.lit(0)), ["_all"], [F.desc("occurrences"), F.asc("word")], n
    )
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "occurrences")


def word_collocations(df: DataFrame, col: str = "value", least_occurrences: int = 5, least_evidence: float = 10.83) -> DataFrame:
    """Pairs of neighbouring words that occur more often than chance would have it.

    Columns: ``first_word``, ``second_word``, ``occurrences``, ``expected`` and ``log_likelihood``, the G statistic of
    the pair's two-by-two table; 10.83 is exceeded by chance once in a thousand.  Pairs never cross rows of ``df``.
    All pairs enter the totals; only frequent ones are then weighed.
    """
    words_of = tokens(F.col(col))
    pairs = F.zip_with(words_of, F.slice(words_of, 2, F.size(words_of)), lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    found = df.where(F.size(words_of) > 1).select(F.explode(pairs).alias("pair")).select("pair.*").where("second_word is not null")
    counts = found.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("occurrences")).checkpoint()
    total = float(counts.agg(F.sum("occurrences")).first()[0] or 0)
    firsts = counts.groupBy("first_word").agg(F.sum("occurrences").cast("double").alias("_first"))
    seconds = counts.groupBy("second_word").agg(F.sum("occurrences").cast("double").alias("_second"))
    frequent = counts.where(F.col("occurrences") >= least_occurrences).join(firsts, "first_word").join(seconds, "second_word")
    both, first, second = F.col("occurrences").cast("double"), F.col("_first"), F.col("_second")

    def part(count: Column, row: Column, column: Column) -> Column:
        return F.when(count > 0, count * F.ln(count * total / (row * column))).otherwise(0.0)

    evidence = 2 * (
        part(both, first, second)
        + part(first - both, first, total - second)
        + part(second - both, total - first, second)
        + part(total - first - second + both, total - first, total - second)
    )
    weighed = frequent.select("first_word", "second_word", "occurrences", (first * second / F.lit(total)).alias("expected"), evidence.alias("log_likelihood"))
    return weighed.where((F.col("occurrences") > F.col("expected")) & (F.col("log_likelihood") >= least_evidence))
