"""A word-count table kept current as new text files land.

Each update writes a new version of the store: the counts, and the names of all files they cover.  The names are
written last, and a version counts only once Spark has marked them complete.  A run stopped at any point leaves the
version before it current, so the next run redoes the work, and files offered again are skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.operators import text as tx
from loglens.sources.tables import checkpoint_root, matching_paths

FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])
COUNTS_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("occurrences", T.LongType())])


def _current(spark: SparkSession, store: str) -> str | None:
    """The folder of the newest complete version."""
    complete = matching_paths(spark, f"{store.rstrip('/')}/version-*/files/_SUCCESS")
    return max(complete).removesuffix("/files/_SUCCESS") if complete else None


def current_version(spark: SparkSession, store: str) -> int:
    """The number of the newest complete version (0 for an empty store)."""
    folder = _current(spark, store)
    return int(folder.rpartition("/")[2].split("-")[1]) if folder else 0


def read_word_counts(spark: SparkSession, store: str) -> DataFrame:
    """The counts of the current version: one row per word with its occurrences."""
    folder = _current(spark, store)
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{folder}/counts") if folder else spark.createDataFrame([], COUNTS_SCHEMA)


def update_word_counts(spark: SparkSession, lines: DataFrame, store: str) -> int:
    """Merge the word counts of not-yet-counted files of ``lines`` (file_name, value) into the store.

    Returns the version current afterwards.  Earlier versions are kept; they can be deleted.
    """
    checkpoint_root(spark)
    version, folder = current_version(spark, store), _current(spark, store)
    known = spark.read.schema(FILES_SCHEMA).parquet(f"{folder}/files") if folder else spark.createDataFrame([], FILES_SCHEMA)
    new_files = lines.select("file_name").distinct().join(known, "file_name", "left_anti").checkpoint()
    if new_files.isEmpty():
        return version
    counts = tx.word_count(lines.join(new_files, "file_name", "left_semi")).unionByName(read_word_counts(spark, store))
    merged = counts.groupBy("word").agg(F.sum("occurrences").cast("bigint").alias("occurrences"))
    # A name of its own keeps this attempt apart from one that was cut off.
    following = f"{store.rstrip('/')}/version-{version + 1:012d}-{uuid.uuid4().hex[:8]}"
    merged.write.parquet(f"{following}/counts")
    known.union(new_files).write.parquet(f"{following}/files")
    return version + 1
