"""Plain-text line sources and tab-separated report sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.ordering import sort_report
from loglens.sources.tables import current_folder, replace_folder


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (a file, folder tree or glob).

    LF, CR and CRLF all end a line; a last line without an ending is still a row.
    Files and folders whose names start with ``_`` or ``.`` are skipped.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path)


def report_lines(df: DataFrame, key: str, *values: str) -> DataFrame:
    """``key<TAB>value...`` lines in ascending byte order of the key, as column ``value``.

    The sort is a range-partitioned sort, so large reports are written by many
    tasks while the part files, in name order, stay in key order.
    """
    line = F.concat_ws("\t", F.col(key), *[F.col(v).cast("string") for v in values])
    return sort_report(df, key).select(line.alias("value"))


def write_report(df: DataFrame, path: str, key: str, *values: str) -> None:
    """Write a report as sorted ``key<TAB>value`` text lines; fail if ``path`` exists.

    Text output has no header, quoting or escaping, so keys holding quotes,
    spaces and non-ASCII are written byte for byte.
    """
    report_lines(df, key, *values).write.mode("errorifexists").text(path)


def overwrite_report(df: DataFrame, path: str, key: str, *values: str) -> None:
    """``write_report``, replacing any earlier output at ``path`` as a whole.

    The report is written beside ``path`` and takes its place when it is complete, so a run that fails at any
    point leaves the earlier report readable (``replace_folder``).
    """
    replace_folder(df.sparkSession, path, lambda staged: write_report(df, staged, key, *values))


def read_report(spark: SparkSession, path: str, key: str, value: str, value_type: str = "bigint") -> DataFrame:
    """Read a written two-column report back as (key, value) rows.

    The measure follows the last TAB, so keys may hold TABs themselves.
    """
    line = F.col("value")
    return read_lines(spark, current_folder(spark, path)).select(
        F.regexp_extract(line, r"(?s)^(.*)\t[^\t]*$", 1).alias(key),
        F.regexp_extract(line, r"\t([^\t]*)$", 1).cast(value_type).alias(value),
    )
