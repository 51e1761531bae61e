"""End-to-end report jobs: read log or text lines, compute, write sorted text reports.

A job reads its input from text files (one row per line) or from a Parquet
table with a ``value`` column, and writes ``key<TAB>value`` lines sorted by key
into its report folder, replacing earlier output so reruns are idempotent.
The six traffic reports can run together over one parse of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import districts as dt
from loglens.operators import reports as reports_of
from loglens.operators import text as tx
from loglens.operators.records import ensure, parse_access_log
from loglens.sources.files import overwrite_report, read_lines, read_report
from loglens.sources.tables import read_table, scratch_dir



def _rolled_up(key: str, measure: str) -> Callable[[DataFrame], DataFrame]:
    """A report from the rows of ``traffic_groups`` that are grouped by ``key`` (and address, where distinct ones count)."""
    total = {
        "page_views": F.sum("views").cast("bigint"),
        "bytes_sent": F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint"),
        "unique_ips": F.count("remote_addr"),
    }[measure]
    timed = F.col(key).isNotNull() if key in ("day", "hour") else F.lit(True)
    return lambda groups: groups.where((F.col("grouped_by") == key) & timed).groupBy(key).agg(total.alias(measure))


# Report folder name -> (report operator over records, key column, measure column).
LOG_REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], str, str]] = {
    "pv": (reports_of.page_views_by_day, "day", "page_views"),
    "time": (reports_of.page_views_by_hour, "hour", "page_views"),
    "browser": (reports_of.page_views_by_agent, "agent", "page_views"),
    "bytes": (reports_of.bytes_by_day, "day", "bytes_sent"),
    "ip": (reports_of.unique_ips_by_day, "day", "unique_ips"),
    "domainip": (reports_of.unique_ips_by_referrer, "referrer_domain", "unique_ips"),
}


def traffic_groups(records: DataFrame) -> DataFrame:
    """Valid traffic grouped in one pass by hour, by agent, by (day, address) and by (referrer domain, address).

    ``grouped_by`` names the first column of a row's grouping.  Each of the six reports is an exact
    roll-up of one of these groupings, which have far fewer rows than the log.
    """
    valid = ensure(records.where(F.col("valid")), "day", "hour", "bytes_sent", "referrer_domain")
    valid = valid.withColumnRenamed("http_user_agent", "agent")
    keys = ["hour", "agent", "day", "referrer_domain", "remote_addr"]
    sets = [["hour"], ["agent"], ["day", "remote_addr"], ["referrer_domain", "remote_addr"]]
    grouped = valid.groupingSets([[F.col(c) for c in cols] for cols in sets], *keys)
    named = F.coalesce(*(F.when(F.grouping(c) == 0, F.lit(c)) for c in keys[:4]))
    return grouped.agg(F.count(F.lit(1)).alias("views"), F.sum("bytes_sent").alias("bytes"), named.alias("grouped_by"))


def load_lines(spark: SparkSession, source, input_format: str = "text") -> DataFrame:
    """Lines to process: a DataFrame with ``value``, text files, or a Parquet table with ``value``."""
    if isinstance(source, DataFrame):
        return source.select("value")
    if input_format == "text":
        return read_lines(spark, source)
    if input_format == "parquet":
        return spark.read.parquet(source).select("value")
    raise ValueError(f"unknown input format {input_format!r}")


def run_log_reports(
    spark: SparkSession,
    source,
    output_root: str,
    reports: Iterable[str] | None = None,
    input_format: str = "text",
) -> list[str]:
    """Write the chosen traffic reports (default: all six) as sibling folders of ``output_root``.

    A single report runs on its own.  For several, the input is read and parsed
    once into ``traffic_groups``, which is persisted (memory, then disk) and feeds them all.  Each report folder is
    replaced as a whole when its new report is complete.  Returns the folders written.
    """
    names = list(LOG_REPORTS) if reports is None else list(reports)
    unknown = [n for n in names if n not in LOG_REPORTS]
    if unknown:
        raise ValueError(f"unknown reports {unknown}; choose from {list(LOG_REPORTS)}")
    records = parse_access_log(load_lines(spark, source, input_format))
    if len(names) > 1:
        records = traffic_groups(records).persist(StorageLevel.MEMORY_AND_DISK)
    written = []
    try:
        for name in names:
            report, key, value = LOG_REPORTS[name]
            path = f"{output_root.rstrip('/')}/{name}"
            if len(names) > 1:
                report = _rolled_up(key, value)
            overwrite_report(report(records), path, key, value)
            written.append(path)
    finally:
        records.unpersist()
    return written


def run_word_count(spark: SparkSession, source, output_path: str, input_format: str = "text") -> None:
    """Word frequencies of every line, written as sorted ``word<TAB>occurrences`` lines."""
    counts = tx.word_count(load_lines(spark, source, input_format))
    overwrite_report(counts, output_path, "word", "occurrences")


def run_district_traffic(
    spark: SparkSession, source, ranges: DataFrame, output_path: str, input_format: str = "text"
) -> None:
    """Valid views and distinct addresses per district as sorted ``district<TAB>views<TAB>ips`` lines."""
    records = parse_access_log(load_lines(spark, source, input_format))
    overwrite_report(dt.traffic_by_district(records, ranges), output_path, "district", "page_views", "unique_ips")


def read_log_reports(spark: SparkSession, output_root: str, reports: Iterable[str] | None = None) -> DataFrame:
    """Written traffic reports read back as (report, key, value) rows."""
    names = list(LOG_REPORTS) if reports is None else list(reports)
    frames = [
        read_report(spark, f"{output_root.rstrip('/')}/{name}", "key", "value").select(
            F.lit(name).alias("report"), "key", "value"
        )
        for name in names
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# --- queries: each job run over a dataset folder, output read back ----------


def _access_lines_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/access_lines.parquet"


def _single_report_job(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    root = scratch_dir(spark, f"report-{name}")
    run_log_reports(spark, _access_lines_path(tables_dir), root, [name], input_format="parquet")
    _, key, value = LOG_REPORTS[name]
    return read_report(spark, f"{root}/{name}", key, value)


def daily_page_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per day, written as a report and read back."""
    return _single_report_job(spark, tables_dir, "pv")


def hourly_page_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per date-and-hour bucket, written and read back."""
    return _single_report_job(spark, tables_dir, "time")


def agent_page_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per user-agent key, written and read back."""
    return _single_report_job(spark, tables_dir, "browser")


def daily_bytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes served per day, written and read back."""
    return _single_report_job(spark, tables_dir, "bytes")


def daily_unique_ips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct addresses per day, written and read back."""
    return _single_report_job(spark, tables_dir, "ip")


def referrer_unique_ips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct addresses per referrer domain, written and read back."""
    return _single_report_job(spark, tables_dir, "domainip")


def all_log_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six reports from one parse of the log, read back as (report, key, value)."""
    root = scratch_dir(spark, "log-reports")
    run_log_reports(spark, _access_lines_path(tables_dir), root, input_format="parquet")
    return read_log_reports(spark, root)


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus word frequencies, written as a report and read back."""
    out = scratch_dir(spark, "word-count")
    run_word_count(spark, f"{tables_dir.rstrip('/')}/text_lines.parquet", out, input_format="parquet")
    return read_report(spark, out, "word", "occurrences")


def district_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and distinct addresses per district, written and read back."""
    out = scratch_dir(spark, "district-traffic")
    ranges = read_table(spark, tables_dir, "district_ranges")
    run_district_traffic(spark, _access_lines_path(tables_dir), ranges, out, input_format="parquet")
    parts = F.split(F.col("value"), "\t")
    return read_lines(spark, out).select(
        F.get(parts, 0).alias("district"),
        F.get(parts, 1).cast("bigint").alias("page_views"),
        F.get(parts, 2).cast("bigint").alias("unique_ips"),
    )
