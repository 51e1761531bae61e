"""Queries about how a site is used: bursts, click paths, returning and concurrent visitors, browsers, slow pages and broken links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import reports as rp
from loglens.operators import visits
from loglens.operators.records import ensure
from loglens.plans.log_reports import access_records
from loglens.plans.shipping import client_sessions, deduplicated_records, session_requests
from loglens.sources.tables import checkpoint_root

#: From a search to a product, the cart and the login.
PURCHASE_STEPS = ("/search", "/product/", "/cart", "/login")


def client_request_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most requests each client sends within any 60 seconds, refused ones included; for setting rate limits."""
    return visits.request_bursts(ensure(deduplicated_records(spark, tables_dir, with_zone=True), "event_instant"))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often visitors go from one page (path without query string) straight to the next within a session."""
    requests = session_requests(spark, tables_dir).withColumn("page", F.substring_index("request", "?", 1))
    checkpoint_root(spark)
    return visits.page_transitions(requests.select("remote_addr", "event_instant", "file_name", "line_no", "page").checkpoint())


def client_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the clients first seen on each day, how many come back on each later day."""
    return visits.client_retention(ensure(access_records(spark, tables_dir).where("valid"), "day"))


def response_times_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median, 95th percentile and greatest response time per page, from the servers that log it."""
    return rp.response_times_by_page(access_records(spark, tables_dir, keep_line=True))


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that refer visitors to a path the servers answer with 404."""
    return rp.broken_links(access_records(spark, tables_dir))


def concurrent_sessions_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most visitors on the site at the same moment, hour by hour; for planning server capacity."""
    checkpoint_root(spark)
    return visits.concurrent_sessions(client_sessions(spark, tables_dir))


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many visitors get from searching to a product, the cart and the login, and how long each step takes."""
    checkpoint_root(spark)
    return visits.conversion_funnel(session_requests(spark, tables_dir), PURCHASE_STEPS)


def browser_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which browsers and other programs visitors use, and in which major versions."""
    checkpoint_root(spark)
    return rp.browser_versions(access_records(spark, tables_dir, keep_line=True))
