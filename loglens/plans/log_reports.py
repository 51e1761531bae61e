"""Queries over the access-log table: records, field profiles and traffic reports.

Each function takes a session and the folder holding the dataset's Parquet
tables, and returns a lazy DataFrame.  The log is parsed once per query; the
report operators derive only what they need from the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import records as rec
from loglens.operators import reports as rp
from loglens.operators.ordering import with_position
from loglens.sources.tables import read_table

LINE_ID = ["file_name", "line_no", "arrived_at"]


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw access-log table: file_name, line_no, arrived_at, value."""
    return read_table(spark, tables_dir, "access_lines")


def access_records(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Every access-log row parsed into a record (``parse_access_log`` options apply)."""
    return rec.parse_access_log(access_lines(spark, tables_dir), **options)


# --- records and fields ------------------------------------------------------


def parse_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row as eight positional fields and a validity flag, invalid rows kept."""
    return access_records(spark, tables_dir)


def valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the rows whose record is valid, without the flag."""
    return rec.valid_requests(access_records(spark, tables_dir))


def log_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wall-clock event time, day and hour bucket of every row."""
    records = access_records(spark, tables_dir).select(*LINE_ID, "time_local")
    return rec.log_event_times(records)


def request_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's response size as BIGINT, null when unreadable."""
    records = access_records(spark, tables_dir).select(*LINE_ID, "body_bytes_sent")
    return rec.with_bytes_sent(records)


def referrer_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw referrer with its domain key and row count."""
    return rp.referrer_domain_keys(access_records(spark, tables_dir))


def agent_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and valid rows per user-agent key."""
    return rp.agent_keys(access_records(spark, tables_dir))


# --- the six traffic reports -------------------------------------------------


def page_views_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per logged day; rows whose time does not parse are dropped."""
    return rp.page_views_by_day(access_records(spark, tables_dir))


def page_views_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per date-and-hour bucket ``yyyy-MM-dd:HH``."""
    return rp.page_views_by_hour(access_records(spark, tables_dir))


def page_views_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The browser report: valid requests per user-agent key, timed or not."""
    return rp.page_views_by_agent(access_records(spark, tables_dir))


def bytes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes sent per day by valid requests; unreadable byte counts add nothing."""
    return rp.bytes_by_day(access_records(spark, tables_dir))


def unique_ips_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct client-address strings per day among valid, timed requests."""
    return rp.unique_ips_by_day(access_records(spark, tables_dir))


def unique_ips_by_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct client addresses per referrer domain over the whole input."""
    return rp.unique_ips_by_referrer(access_records(spark, tables_dir))


def sorted_report_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The referrer unique-IP report numbered in ascending byte order of its key."""
    report = unique_ips_by_referrer(spark, tables_dir)
    return with_position(report, "referrer_domain").select("position", "referrer_domain", "unique_ips")


# --- further reports ---------------------------------------------------------


def daily_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views, bytes sent and exact unique addresses per day, in one aggregation."""
    return rp.daily_traffic_summary(access_records(spark, tables_dir))


def hourly_unique_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct addresses and page views per hour bucket."""
    return rp.hourly_unique_ips(access_records(spark, tables_dir))


def daily_views_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per day and user-agent key."""
    return rp.daily_views_by_agent(access_records(spark, tables_dir))


def referrer_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and bytes per referrer domain, direct traffic included."""
    return rp.referrer_page_views(access_records(spark, tables_dir))


def referrer_daily_unique_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and exact distinct addresses per day and referrer domain."""
    return rp.referrer_daily_unique_ips(access_records(spark, tables_dir))


def hourly_agent_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour bucket: valid views from browser-like and other agent keys."""
    return rp.hourly_agent_mix(access_records(spark, tables_dir))


def top_referrers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` referrer domains with most page views per day, direct traffic excluded."""
    return rp.top_referrers_per_day(access_records(spark, tables_dir), n=10)


def page_views_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and bytes per request field exactly as logged, query string kept."""
    return rp.page_views_by_path(access_records(spark, tables_dir))


def top_paths_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` most requested paths of each day."""
    return rp.top_paths_per_day(access_records(spark, tables_dir), n=20)


def status_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per day and raw status text, valid and invalid alike."""
    return rp.status_counts_by_day(access_records(spark, tables_dir))


def error_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, 4xx/5xx errors and their share per hour bucket."""
    return rp.error_rate_by_hour(access_records(spark, tables_dir))


def views_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views, bytes and active days per client address."""
    return rp.views_per_client(access_records(spark, tables_dir))


def top_clients_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` busiest client addresses of each day by valid page views."""
    return rp.top_clients_per_day(access_records(spark, tables_dir), n=10)


def client_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last logged time, page views and days seen per client address."""
    return rp.client_first_last_seen(access_records(spark, tables_dir))


def daily_new_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, addresses seen for the first time and addresses seen on an earlier day."""
    return rp.daily_new_clients(access_records(spark, tables_dir))


def weekly_unique_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct addresses and page views per ISO week, plus one row for the whole span."""
    return rp.weekly_unique_ips(access_records(spark, tables_dir))


def bytes_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views, bytes and the largest response per user-agent key."""
    return rp.bytes_by_agent(access_records(spark, tables_dir))


def peak_hour_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest hour bucket of each day (earliest on ties) and its share of the day."""
    return rp.peak_hour_per_day(page_views_by_hour(spark, tables_dir))


def day_over_day_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily page views with the change from the previous calendar day (null if absent)."""
    return rp.day_over_day_views(page_views_by_day(spark, tables_dir))


def anomalous_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buckets whose views exceed the hour-of-day mean by more than ``threshold`` std devs."""
    return rp.anomalous_hours(page_views_by_hour(spark, tables_dir))


def hourly_views_rolling_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each bucket of the filled series, views in the 24 buckets ending with it."""
    return rp.hourly_views_rolling_24h(page_views_by_hour(spark, tables_dir))


def invalid_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid row with its raw line and reason, as a lazy DataFrame.

    ``loglens.plans.ingest.invalid_line_quarantine`` writes them to their own folder.
    """
    return rec.invalid_lines(access_lines(spark, tables_dir))

