"""Exports of the parsed log for people who may not know the clients."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.privacy import keyed_hash
from loglens.operators.shipping import dedupe_access_lines
from loglens.plans.ingest import parse_deduplicated
from loglens.plans.log_reports import access_lines
from loglens.sources.tables import current_folder, replace_folder, scratch_dir


def pseudonymized(records: DataFrame, key: bytes) -> DataFrame:
    """Parsed records with a pseudonym for the address and without query strings and user fields.

    The pseudonym is a keyed hash: equal for equal addresses as long as ``key`` is the same.
    """
    before_query = lambda column: F.substring_index(column, "?", 1).alias("path" if column == "request" else column)
    return records.select(
        "file_name",
        "line_no",
        keyed_hash(F.col("remote_addr"), key).alias("client"),
        "event_time",
        before_query("request"),
        "status",
        "bytes_sent",
        before_query("referrer_domain"),
        "agent",
    )


def write_pseudonymized_log(lines: DataFrame, path: str, key: bytes) -> None:
    """Write the valid lines of a log, each once, to ``path`` as pseudonymized records, replacing an earlier export."""
    records = parse_deduplicated(dedupe_access_lines(lines)).where("valid")
    replace_folder(lines.sparkSession, path, pseudonymized(records, key).write.parquet)


def pseudonymized_log_export(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """The exported log read back.  Without a ``key`` a new one is drawn, so two exports cannot be linked."""
    path = scratch_dir(spark, "log-export")
    write_pseudonymized_log(access_lines(spark, tables_dir), path, key or secrets.token_bytes(32))
    return spark.read.parquet(current_folder(spark, path))
