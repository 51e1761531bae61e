"""Ingesting raw log lines into a day-partitioned table of parsed records.

Valid lines become one record per (file_name, line_no), with every derived
column, in a Parquet table partitioned by day; invalid lines go to a
quarantine table with their reason.  Ingest runs over a whole table at once,
or batch by batch: each batch adds only lines whose key is not stored yet, so
re-shipped copies and a batch replayed after a crash add nothing, and a
ledger of completed batches tells a restarted run where to resume.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.operators import reports as rp
from loglens.operators.records import ensure, parse_access_log
from loglens.operators.shipping import LINE_KEY, dedupe_access_lines
from loglens.sources.tables import path_exists, read_table, scratch_dir

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("first_arrived_at", T.TimestampType()),
        T.StructField("remote_addr", T.StringType()),
        T.StructField("remote_user", T.StringType()),
        T.StructField("request", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("http_referer", T.StringType()),
        T.StructField("agent", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("hour", T.StringType()),
        T.StructField("bytes_sent", T.LongType()),
        T.StructField("referrer_domain", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)
PARSED_COLUMNS = [
    "file_name", "line_no", "first_arrived_at", "remote_addr", "remote_user", "request", "status",
    "http_referer", "agent", "event_time", "day", "hour", "bytes_sent", "referrer_domain",
]
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("first_arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_bucket", T.IntegerType()),
    ]
)
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("page_views", T.LongType()),
        T.StructField("bytes_sent", T.LongType()),
        T.StructField("unique_ips", T.LongType()),
        T.StructField("day", T.StringType()),
    ]
)
LEDGER_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("done_at", T.TimestampType())])


def parse_deduplicated(deduped: DataFrame) -> DataFrame:
    """Records of deduplicated lines with every derived column, plus ``valid``, ``reason`` and ``value``."""
    records = parse_access_log(
        deduped.select("file_name", "line_no", "first_arrived_at", "value"), keep_line=True, with_reason=True
    )
    records = ensure(records, "event_time", "day", "hour", "bytes_sent", "referrer_domain")
    return records.withColumnRenamed("http_user_agent", "agent")


def _write_split(records: DataFrame, table_path: str, quarantine_path: str, mode: str) -> None:
    """Write valid records to the day-partitioned table and invalid lines to the quarantine.

    Rows are range-partitioned on (partition column, file, line) first: each
    task writes a contiguous slice of few partitions, so files stay few and
    large, and a busy day or file is split across tasks (keys are unique here,
    so no single key can overload a range).
    """
    valid = records.where(F.col("valid")).select(*PARSED_COLUMNS)
    valid.repartitionByRange("day", *LINE_KEY).write.mode(mode).partitionBy("day").parquet(table_path)
    _write_quarantine(records.where(~F.col("valid")), quarantine_path, mode)


def _write_quarantine(invalid: DataFrame, quarantine_path: str, mode: str) -> None:
    kept = invalid.select("file_name", "line_no", "first_arrived_at", "value", "reason")
    kept = with_file_bucket(kept).repartitionByRange("file_bucket", *LINE_KEY)
    kept.write.mode(mode).partitionBy("file_bucket").parquet(quarantine_path)


def read_parsed_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The parsed record table, with ``day`` read as text (no partition type guessing)."""
    return spark.read.schema(PARSED_SCHEMA).parquet(table_path).select(*PARSED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantine (partitioned by file bucket): file_name, line_no, first_arrived_at, value, reason."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).select(
        "file_name", "line_no", "first_arrived_at", "value", "reason"
    )


def without_clients(lines: DataFrame, clients: DataFrame | None) -> DataFrame:
    """Raw lines whose client, the text before the first space, is not in ``clients`` (``remote_addr``)."""
    if clients is None:
        return lines
    sent_by = F.substring_index("value", " ", 1)
    return lines.join(clients.select(F.col("remote_addr").alias("_client")), sent_by == F.col("_client"), "left_anti")


def write_parsed_log(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Batch ingest of a whole log: deduplicate lines, parse, write table and quarantine.

    Both outputs are replaced, so rerunning on the same input gives the same
    tables.  The parsed lines are kept (memory, then disk) between the two
    writes, so the deduplicating shuffle runs once.
    """
    records = parse_deduplicated(dedupe_access_lines(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_split(records, table_path, quarantine_path, "overwrite")
    finally:
        records.unpersist()


# Tables keyed by log file are partitioned by this many hash buckets of its name, however many files there are.
FILE_BUCKETS = 256


def with_file_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("file_bucket", F.pmod(F.xxhash64("file_name"), F.lit(FILE_BUCKETS)).cast("int"))


def partition_values(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column: calendar days or file buckets, so few by design."""
    return [r[0] for r in df.select(column).distinct().collect()]


def in_partitions(df: DataFrame, column: str, values: list) -> DataFrame:
    """Filter on a partition column to the given values, nulls included."""
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if len(present) < len(values):
        cond = cond | F.col(column).isNull()
    return df.where(cond)


# Lines of one partition (a day or file bucket) that are brought together in one task, and so stored in one file.
SLICE_LINES = 50_000


def in_slices(df: DataFrame, partition: str, lines: dict, *columns: str) -> DataFrame:
    """``columns`` and the key of each row, with the rows of a ``slice`` brought together.

    A slice holds lines of one value of ``partition`` only, about SLICE_LINES of them where ``lines`` gives the
    number per value.  So a day with few lines is stored in one file, and a busy day is shared among tasks.
    """
    value = F.coalesce(F.col(partition).cast("string"), F.lit(""))
    slices = F.create_map(*[
        F.lit(x) for v, n in lines.items() for x in ("" if v is None else str(v), -(-n // SLICE_LINES))
    ])
    number = F.pmod(F.xxhash64(*LINE_KEY), F.try_element_at(slices, value))
    return df.select(F.xxhash64(value, number).alias("slice"), *LINE_KEY, *columns).repartition("slice")


def new_lines(lines: DataFrame, stored: DataFrame | None, *same: str) -> DataFrame:
    """Parsed records of the lines whose key is not in ``stored``, each once, with its first arrival.

    ``same`` names further columns of both that are equal for all copies of a line.
    """
    key = [*same, *LINE_KEY]
    deduped = dedupe_access_lines(lines, *same)
    if stored is not None:
        deduped = deduped.join(stored.select(*key), key, "left_anti")
    return parse_deduplicated(deduped)


@contextmanager
def _joins_within_slices(spark: SparkSession):
    """Let joins use slices as they lie, though a slice is only part of the join key, instead of shuffling again."""
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _append_new(lines: DataFrame, partition: str, counts: dict, path: str, schema: T.StructType) -> None:
    """Add the lines whose key is not stored yet to the table at ``path``, partitioned by ``partition``."""
    if not counts:
        return
    spark, stored = lines.sparkSession, None
    if path_exists(spark, path):
        stored = in_partitions(spark.read.schema(schema).parquet(path), partition, list(counts))
        stored = in_slices(stored, partition, counts)
    fresh = new_lines(in_slices(lines, partition, counts, "arrived_at", "value"), stored, "slice")
    with_file_bucket(fresh).select(*schema.names).write.mode("append").partitionBy(partition).parquet(path)


def append_new_lines(
    spark: SparkSession, batch: DataFrame, table_path: str, quarantine_path: str, erased_path: str | None = None
) -> DataFrame:
    """Add the lines of ``batch`` whose key is not stored yet.

    Lines of the clients listed at ``erased_path`` (``plans.erasure``) are left out.

    Copies within the batch collapse to their first arrival.  The stored tables
    themselves are the record of what was ingested, so replaying a batch after
    a crash at any point adds exactly the lines the crash left out.

    All copies of a line carry the same text, hence the same validity, day and
    file name.  So valid lines are only compared with the record table, and
    invalid ones with the quarantine, and of each only the batch's days or file
    buckets are read, as a literal partition filter.  The two kinds are told
    apart before the copies are brought together: the text of a line is
    shuffled once, and lines are written where their copies met.  Copies meet
    in slices of one day or file bucket, so that a batch adds few files to each,
    and later batches have few to read.  Both tables are written at the same time.

    Returns the places the batch's lines belong to, stored before or not: distinct
    ``valid``, ``day`` (of valid lines) and ``file_bucket`` (of invalid ones), with
    the number of ``lines``, copies included.
    """
    if erased_path is not None and path_exists(spark, erased_path):
        batch = without_clients(batch, spark.read.parquet(erased_path))
    lines = parse_access_log(batch, keep_line=True)
    lines = with_file_bucket(ensure(lines, "day"))
    valid, invalid = lines.where(F.col("valid")), lines.where(~F.col("valid"))
    # Calendar days and file buckets are few by design.
    places = lines.groupBy(
        "valid",
        F.when(F.col("valid"), F.col("day")).alias("day"),
        F.when(~F.col("valid"), F.col("file_bucket")).alias("file_bucket"),
    ).agg(F.count(F.lit(1)).alias("lines"))
    found = places.collect()
    days = {r["day"]: r["lines"] for r in found if r["valid"]}
    buckets = {r["file_bucket"]: r["lines"] for r in found if not r["valid"]}
    append = inheritable_thread_target(lines.sparkSession)(_append_new)
    with _joins_within_slices(lines.sparkSession), ThreadPoolExecutor(2) as pool:
        appends = [
            pool.submit(append, valid, "day", days, table_path, PARSED_SCHEMA),
            pool.submit(append, invalid, "file_bucket", buckets, quarantine_path, QUARANTINE_SCHEMA),
        ]
    for done in appends:
        done.result()
    return spark.createDataFrame(found, places.schema)


def completed_batches(spark: SparkSession, ledger_path: str) -> DataFrame | None:
    if not path_exists(spark, ledger_path):
        return None
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def last_completed_batch(spark: SparkSession, ledger_path: str) -> int | None:
    """The highest batch id recorded as completed, or None."""
    done = completed_batches(spark, ledger_path)
    if done is None:
        return None
    return done.agg(F.max("batch_id")).first()[0]


def record_batch(spark: SparkSession, ledger_path: str, batch_id: int) -> None:
    """Durably note that ``batch_id`` completed (one small file per batch)."""
    spark.range(1).select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), F.current_timestamp().alias("done_at")
    ).coalesce(1).write.mode("append").parquet(ledger_path)


def ingest_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    table_path: str,
    quarantine_path: str,
    ledger_path: str,
    summary_path: str | None = None,
    erased_path: str | None = None,
) -> bool:
    """Ingest one arrival batch exactly once; returns False if the ledger shows it done.

    Lines of the clients listed at ``erased_path`` are left out.

    New valid lines are appended to the table, new invalid ones to the
    quarantine.  With ``summary_path``, the daily summary rows of the days this
    batch touched are recomputed over everything stored and replaced.  The
    batch is recorded last, so a crash at any point makes a restart redo it.
    """
    done = last_completed_batch(spark, ledger_path)
    if done is not None and batch_id <= done:
        return False
    places = append_new_lines(spark, batch, table_path, quarantine_path, erased_path)
    if summary_path is not None:
        # Days of all the batch's valid lines, stored now or by a crashed
        # earlier attempt, so a redo still refreshes them.
        touched = places.where(F.col("valid") & F.col("day").isNotNull()).select("day").distinct()
        upsert_daily_summary(spark, table_path, summary_path, touched)
    record_batch(spark, ledger_path, batch_id)
    return True


def daily_summary(parsed: DataFrame) -> DataFrame:
    """Page views, bytes and exact unique addresses per day of stored valid records."""
    return rp.daily_traffic_summary(parsed.withColumn("valid", F.lit(True)))


def upsert_daily_summary(spark: SparkSession, table_path: str, summary_path: str, touched_days: DataFrame) -> None:
    """Replace the summary rows of ``touched_days`` with values over all stored records.

    Only the touched days' partitions of the record table are read (a literal
    partition filter while the days are few, which calendar days always are).
    The summary is partitioned by day and written with dynamic partition
    overwrite, so only touched days are rewritten; other days stay as stored.
    """
    days = partition_values(touched_days, "day")
    if days is not None and not days:
        return
    parsed = in_partitions(read_parsed_table(spark, table_path), "day", days)
    if days is None:
        parsed = parsed.join(touched_days, "day", "left_semi")
    summary = daily_summary(parsed.where(F.col("day").isNotNull()))
    (
        summary.select("page_views", "bytes_sent", "unique_ips", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(summary_path)
    )


def read_daily_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(summary_path).select(
        "day", "page_views", "bytes_sent", "unique_ips"
    )


def split_log_rows(lines: DataFrame, records_path: str, quarantine_path: str) -> None:
    """Write every row's parsed record to ``records_path`` if valid, else its raw line and reason
    to ``quarantine_path``; rows are kept as they are (repeats stay repeated).

    Both outputs are replaced.  The parse is kept (memory, then disk) between
    the two writes so the rows are read and split once.
    """
    others = [c for c in lines.columns if c != "value"]
    records = parse_access_log(lines, keep_line=True, with_reason=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records.where(F.col("valid")).drop("valid", "reason", "value").write.mode("overwrite").parquet(records_path)
        records.where(~F.col("valid")).select(*others, "value", "reason").write.mode("overwrite").parquet(
            quarantine_path
        )
    finally:
        records.unpersist()


# --- queries -----------------------------------------------------------------


def invalid_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid row with its raw line and reason, written apart from the valid records and read back."""
    root = scratch_dir(spark, "quarantine")
    split_log_rows(read_table(spark, tables_dir, "access_lines"), f"{root}/records", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def parsed_log_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch ingest of the whole access log; the parsed table read back."""
    root = scratch_dir(spark, "parsed-log")
    table, quarantine = f"{root}/records", f"{root}/quarantine"
    write_parsed_log(read_table(spark, tables_dir, "access_lines"), table, quarantine)
    return read_parsed_table(spark, table)
