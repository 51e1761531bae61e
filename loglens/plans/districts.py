"""Queries joining the access log with the IPv4 district range table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import districts as dt
from loglens.plans.log_reports import access_records
from loglens.sources.tables import read_table


def district_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "district_ranges")


def address_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct client address with its IPv4 number and district."""
    addresses = access_records(spark, tables_dir).where("remote_addr IS NOT NULL").select("remote_addr").distinct()
    return dt.address_districts(addresses, district_ranges(spark, tables_dir))


def traffic_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid page views and distinct addresses per district."""
    return dt.traffic_by_district(access_records(spark, tables_dir), district_ranges(spark, tables_dir))


def district_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid page views and distinct addresses per day and district."""
    return dt.district_daily_traffic(access_records(spark, tables_dir), district_ranges(spark, tables_dir))


def district_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted, out-of-range and overlapping rows of the range table."""
    return dt.district_range_check(district_ranges(spark, tables_dir))
