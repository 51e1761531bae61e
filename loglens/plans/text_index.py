"""A search index over text files: for every word, where it occurs and how telling it is there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import text as tx
from loglens.plans.text_reports import text_lines
from loglens.sources.tables import current_folder, replace_folder, scratch_dir

#: The index is partitioned by a hash of the word into this many folders.
BUCKETS = 64
INDEX_SCHEMA = "word string, file_name string, occurrences bigint, line_nos array<bigint>, weight double, bucket int"


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def index_words(lines: DataFrame) -> DataFrame:
    """Per word and file: ``occurrences``, the distinct ``line_nos`` in ascending order, and ``weight``.

    The weight grows with the occurrences and falls with the share of files that hold the word (tf-idf with a natural
    logarithm); a word found in every file has weight 0.  Files without words count as files.  Occurrences are added
    up per line before the shuffle, and no word or file is ever held whole.
    """
    per_line = tx.words(lines, keep=("file_name", "line_no")).groupBy("word", "file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
    entries = per_line.groupBy("word", "file_name").agg(
        F.sum("n").alias("occurrences"), F.array_sort(F.collect_list("line_no")).alias("line_nos")
    )
    spread = tx.word_document_frequency(lines).select("word", "files")
    rarity = F.log(F.lit(lines.select("file_name").distinct().count()) / F.col("files"))
    return entries.join(spread, "word").select("word", "file_name", "occurrences", "line_nos", (F.col("occurrences") * rarity).alias("weight"))


def write_text_index(lines: DataFrame, path: str) -> None:
    """Write the index of ``lines`` (file_name, line_no, value) to ``path``, replacing an earlier one as a whole.

    Entries are laid out by word; a word that occurs in very many files is spread over several files of its folder.
    """
    index = index_words(lines).withColumn("bucket", _bucket(F.col("word")))
    laid_out = index.repartitionByRange("bucket", "word", "file_name").sortWithinPartitions("bucket", "word", "file_name")
    replace_folder(lines.sparkSession, path, laid_out.write.partitionBy("bucket").parquet)


def read_text_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole index."""
    return spark.read.schema(INDEX_SCHEMA).parquet(current_folder(spark, path)).drop("bucket")


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The entries of one word.  Only its folder is read, and of that only the row groups whose words surround it."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(current_folder(spark, path))
    return index.where((F.col("bucket") == _bucket(F.lit(word))) & (F.col("word") == word)).drop("bucket")


def text_search_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of the corpus, written and read back."""
    path = scratch_dir(spark, "text-index")
    write_text_index(text_lines(spark, tables_dir), path)
    return read_text_index(spark, path)
