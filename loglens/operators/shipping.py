"""Checks on how log lines were shipped: copies, gaps, lateness and line quality.

A logged line is identified by (file_name, line_no).  Shippers may deliver a
line again hours later, or twice at once; every row of a line carries the same
text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.records import ensure, parse_access_log

LINE_KEY = ["file_name", "line_no"]
ONE_HOUR_MICROS = 3_600_000_000


def dedupe_access_lines(lines: DataFrame, *same: str) -> DataFrame:
    """One row per (file_name, line_no): its text, first arrival and number of copies.

    Columns named in ``same``, which are equal for all copies of a line, are kept.
    """
    return lines.groupBy(*same, *LINE_KEY).agg(
        F.min("value").alias("value"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def file_line_gaps(lines: DataFrame) -> DataFrame:
    """Per file: distinct line numbers, the largest, how many are missing and the first missing.

    The first missing number is the least ``n`` in 1..max absent from the file,
    found as the least successor of a present number that is itself absent
    (or 1): an anti-join on (file, line_no), with no per-file sort.
    """
    present = lines.select(*LINE_KEY).distinct()
    successors = present.select("file_name", (F.col("line_no") + 1).alias("line_no"))
    gaps_after = successors.join(present, LINE_KEY, "left_anti")
    stats = present.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("line_no").alias("max_line_no"),
        F.min("line_no").alias("min_line_no"),
    )
    first_gap = (
        gaps_after.join(stats.select("file_name", "max_line_no"), "file_name")
        .where(F.col("line_no") <= F.col("max_line_no"))
        .groupBy("file_name")
        .agg(F.min("line_no").alias("gap"))
    )
    joined = stats.join(first_gap, "file_name", "left")
    first_missing = F.when(F.col("min_line_no") > 1, F.lit(1).cast("bigint")).otherwise(F.col("gap"))
    return joined.select(
        "file_name",
        "lines",
        "max_line_no",
        (F.col("max_line_no") - F.col("lines")).alias("missing_lines"),
        first_missing.alias("first_missing"),
    )


def duplicate_shipments_by_file(lines: DataFrame) -> DataFrame:
    """Per file with repeated lines: rows, lines, later re-shipments and same-time double deliveries."""
    deliveries = lines.groupBy("file_name", "line_no", "arrived_at").agg(F.count(F.lit(1)).alias("n"))
    per_line = deliveries.groupBy(*LINE_KEY).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("deliveries")
    )
    per_file = per_line.groupBy("file_name").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("deliveries").cast("bigint").alias("deliveries"),
    )
    return per_file.where(F.col("rows") > F.col("lines")).select(
        "file_name",
        "rows",
        "lines",
        (F.col("deliveries") - F.col("lines")).alias("reshipped"),
        (F.col("rows") - F.col("deliveries")).alias("double_delivered"),
    )


def file_quality_report(deduped: DataFrame) -> DataFrame:
    """Per file, how its lines fare: empty, short, common format, bad or error status, valid.

    Input: one row per line (``dedupe_access_lines``).  Law:
    short_lines + bad_status + error_status + valid_lines = lines.
    """
    records = parse_access_log(
        deduped.select("file_name", "value"), keep_line=True, with_reason=True, with_token_count=True
    )
    records = ensure(records, "event_time", "bytes_sent")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    valid = F.col("valid")
    return records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        n(F.col("value") == "").alias("empty_lines"),
        n(F.col("reason") == "too_few_tokens").alias("short_lines"),
        n(F.col("token_count") == 10).alias("common_format"),
        n(F.col("reason") == "bad_status").alias("bad_status"),
        n(F.col("reason") == "error_status").alias("error_status"),
        n(valid).alias("valid_lines"),
        n(valid & F.col("event_time").isNull()).alias("untimed_valid"),
        n(valid & F.col("bytes_sent").isNull()).alias("no_bytes_valid"),
    )


def with_delay(deduped: DataFrame) -> DataFrame:
    """Parsed deduplicated lines with ``event_instant`` and ``delay_micros`` to first arrival.

    Only lines with a parseable time and a ``+HHMM]`` zone token remain.
    """
    records = parse_access_log(deduped, with_zone=True)
    records = ensure(records, "event_instant", "day").where(F.col("event_instant").isNotNull())
    return records.withColumn(
        "delay_micros", F.unix_micros("first_arrived_at") - F.unix_micros("event_instant")
    )


def late_arrivals_by_day(deduped: DataFrame) -> DataFrame:
    """Per logged day: timed lines, lines arriving over an hour late, and the largest delay."""
    delays = with_delay(deduped.select("file_name", "line_no", "value", "first_arrived_at"))
    return delays.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("delay_micros") > ONE_HOUR_MICROS, F.lit(1))).alias("late_lines"),
        F.floor(F.max("delay_micros") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )
