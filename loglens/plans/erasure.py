"""Erasing clients from the stored log, and keeping them out of it.

The addresses of erased clients are kept in a list of their own, because a shipper may deliver old lines again:
``ingest_batch`` and ``append_new_lines`` leave out whoever is on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.plans.ingest import (
    PARSED_SCHEMA,
    QUARANTINE_SCHEMA,
    append_new_lines,
    in_partitions,
    partition_values,
    read_parsed_table,
    read_quarantine,
    write_parsed_log,
)
from loglens.plans.log_reports import access_lines
from loglens.sources.tables import path_exists, read_table, scratch_dir


def erase_clients(spark: SparkSession, clients: DataFrame, table_path: str, quarantine_path: str, erased_path: str) -> None:
    """Remove every stored line of ``clients`` (``remote_addr``) from the record table and the quarantine.

    A line's client is its text before the first space, compared byte for byte.  The clients are first added to
    the list at ``erased_path``, then the days and file buckets that hold lines of theirs are rewritten; all others
    stay untouched.  A run that fails half way can be repeated, and erasing the same clients again changes nothing.
    The daily summary is not updated; ``upsert_daily_summary`` does that.
    """
    clients = clients.select("remote_addr").where("remote_addr is not null").distinct()
    if path_exists(spark, erased_path):
        clients = clients.join(spark.read.parquet(erased_path), "remote_addr", "left_anti")
    clients.write.mode("append").parquet(erased_path)
    erased = spark.read.parquet(erased_path).distinct()
    _rewrite_without(spark, spark.read.schema(PARSED_SCHEMA).parquet(table_path), F.col("remote_addr"), erased, table_path, "day")
    quarantine = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
    _rewrite_without(spark, quarantine, F.substring_index("value", " ", 1), erased, quarantine_path, "file_bucket")


def _rewrite_without(spark: SparkSession, stored: DataFrame, client: Column, erased: DataFrame, path: str, partition: str) -> None:
    """Rewrite the partitions of ``stored`` that hold lines of ``erased`` clients, without these lines."""
    erased = erased.select(F.col("remote_addr").alias("_erased"))
    touched = partition_values(stored.join(erased, client == F.col("_erased"), "left_semi"), partition)
    if not touched:
        return
    kept = in_partitions(stored, partition, touched).join(erased, client == F.col("_erased"), "left_anti")
    left = partition_values(kept, partition)
    kept = kept.repartitionByRange(partition, "file_name", "line_no")
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)
    # Spark replaces only partitions that get rows, so those left without any are emptied one by one.
    for value in set(touched) - set(left):
        folder = f"{path.rstrip('/')}/{partition}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        stored.drop(partition).where("false").coalesce(1).write.mode("overwrite").parquet(folder)


def client_erasure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the log, erase clients reviewed as human, ingest the whole log again, and list what is stored.

    The second ingest stands for shippers that deliver old lines again.
    """
    root = scratch_dir(spark, "erasure")
    table, quarantine, erased = f"{root}/records", f"{root}/quarantine", f"{root}/erased"
    lines = access_lines(spark, tables_dir)
    write_parsed_log(lines, table, quarantine)
    people = read_table(spark, tables_dir, "client_labels").where("not is_automated")
    erase_clients(spark, people, table, quarantine, erased)
    append_new_lines(spark, lines, table, quarantine, erased).unpersist()
    return stored_lines(spark, table, quarantine)


def stored_lines(spark: SparkSession, table_path: str, quarantine_path: str) -> DataFrame:
    """Each stored line with its store, ``records`` or ``quarantine``, and its client."""
    records = read_parsed_table(spark, table_path).select(F.lit("records").alias("store"), "file_name", "line_no", F.col("remote_addr").alias("client"))
    invalid = read_quarantine(spark, quarantine_path)
    client = F.substring_index("value", " ", 1).alias("client")
    return records.union(invalid.select(F.lit("quarantine").alias("store"), "file_name", "line_no", client))
