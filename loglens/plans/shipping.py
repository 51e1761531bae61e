"""Queries about log shipping: deduplication, gaps, copies, lateness, line quality, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import sessions as ss
from loglens.operators import shipping as sh
from loglens.operators.records import ensure, parse_access_log
from loglens.plans.log_reports import access_lines


def dedupe_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged line once, with its first arrival and number of copies."""
    return sh.dedupe_access_lines(access_lines(spark, tables_dir))


def deduplicated_records(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Records of the deduplicated lines (file_name, line_no, first_arrived_at, fields, valid)."""
    lines = dedupe_access_lines(spark, tables_dir).select("file_name", "line_no", "first_arrived_at", "value")
    return parse_access_log(lines, **options)


def deduplicated_daily_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily views and bytes counting each logged line once."""
    records = ensure(deduplicated_records(spark, tables_dir).where(F.col("valid")), "day", "bytes_sent")
    return (
        records.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("page_views"), F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("bigint").alias("bytes_sent"))
    )


def file_line_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: distinct line numbers, the largest, how many are missing and the first missing."""
    return sh.file_line_gaps(access_lines(spark, tables_dir))


def duplicate_shipments_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file with repeated lines: rows, lines, later re-shipments and same-time double deliveries."""
    return sh.duplicate_shipments_by_file(access_lines(spark, tables_dir))


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, how its lines fare: empty, short, common format, bad or error status, valid."""
    return sh.file_quality_report(dedupe_access_lines(spark, tables_dir))


def late_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged day: timed lines, lines arriving over an hour late, and the largest delay."""
    return sh.late_arrivals_by_day(dedupe_access_lines(spark, tables_dir))


def session_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid deduplicated lines with a UTC event instant and byte count."""
    records = deduplicated_records(spark, tables_dir, with_zone=True).where(F.col("valid"))
    return ensure(records, "event_instant", "bytes_sent").where(F.col("event_instant").isNotNull())


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each client split at gaps over 30 minutes."""
    return ss.sessions(session_requests(spark, tables_dir))


def session_entry_exit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry, exit and single-request session counts per page (path without query string)."""
    requests = session_requests(spark, tables_dir).withColumn("page", F.substring_index("request", "?", 1))
    return ss.entry_exit_pages(requests, path="page")


def session_stats_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC date of session start: sessions, mean duration and requests, single-request sessions."""
    return ss.session_stats_by_day(client_sessions(spark, tables_dir))


