"""Structured Streaming jobs over arriving log and text lines.

Every job takes a streaming DataFrame of raw rows (``access_lines`` or
``text_lines`` shape), an output location and a checkpoint location, and
returns the started ``StreamingQuery``.  The checkpoint records source offsets
and operator state, so a restarted job neither loses nor repeats rows; the
sinks are idempotent per micro-batch (see ``loglens.streaming.tables``).
No job drops rows for lateness unless it says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loglens.operators import districts as dt
from loglens.operators import text as tx
from loglens.operators.records import ensure, parse_access_log
from loglens.operators.sessions import merge_pieces, pieces_to_sessions, request_pieces, sessions_to_pieces
from loglens.operators.shipping import LINE_KEY, dedupe_access_lines
from loglens.plans.ingest import append_new_lines, in_partitions, partition_values, with_file_bucket
from loglens.sources.tables import checkpoint_root, path_exists
from loglens.streaming.tables import batch_writer, read_latest, read_latest_groups, read_summed, write_batch

ACCESS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
TEXT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def line_stream(spark: SparkSession, landing: str, schema: T.StructType = ACCESS_LINES_SCHEMA) -> DataFrame:
    """Rows of Parquet files as they land in ``landing`` (oldest files first)."""
    return spark.readStream.schema(schema).parquet(landing)


def _start(writer, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_page_views(lines: DataFrame, table: str, checkpoint: str, trigger_once: bool = False) -> StreamingQuery:
    """Keep valid page views per hour bucket; late rows update buckets already reported."""
    records = ensure(parse_access_log(lines).where(F.col("valid")), "hour").where(F.col("hour").isNotNull())
    counts = records.groupBy("hour").agg(F.count(F.lit(1)).alias("page_views"))
    return _start(counts.writeStream.outputMode("update").foreachBatch(batch_writer(table)), checkpoint, trigger_once)


def read_hourly_page_views(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, ["hour"], "hour string, page_views bigint")


def daily_unique_ips(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    trigger_once: bool = False,
    retention: str | None = None,
) -> StreamingQuery:
    """Keep exact distinct addresses per day.

    A stateful dedupe passes each (day, address) pair once; each batch then
    stores how many new pairs every day gained.  Re-shipped and late rows find
    their pair already seen and add nothing.  Without ``retention`` the pairs
    are kept forever and no row is ever dropped.  With a retention such as
    ``"7 days"``, a watermark on the day's start evicts the pairs of older days
    and drops rows that arrive for them, which bounds the state.
    """
    records = ensure(parse_access_log(lines).where(F.col("valid")), "day").where(F.col("day").isNotNull())
    pairs = records.select("day", "remote_addr")
    if retention is None:
        first_seen = pairs.dropDuplicates(["day", "remote_addr"])
    else:
        first_seen = (
            pairs.withColumn("day_start", F.to_timestamp("day"))
            .withWatermark("day_start", retention)
            .dropDuplicates(["day", "remote_addr", "day_start"])
            .drop("day_start")
        )

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("day").agg(F.count(F.lit(1)).alias("unique_ips")), batch_id, table)

    return _start(first_seen.writeStream.outputMode("append").foreachBatch(store), checkpoint, trigger_once)


def read_daily_unique_ips(spark: SparkSession, table: str) -> DataFrame:
    return read_summed(spark, table, ["day"], "day string, unique_ips bigint")


def district_traffic(
    lines: DataFrame, ranges: DataFrame, table: str, checkpoint: str, trigger_once: bool = False
) -> StreamingQuery:
    """Keep valid views per address, and each changed address's district, from the stream.

    State holds one running count per address; each batch stores the new
    totals of the addresses it touched, resolved to districts through the
    static range table.  ``read_district_traffic`` rolls them up.
    """
    per_addr = parse_access_log(lines).where(F.col("valid")).groupBy("remote_addr").agg(
        F.count(F.lit(1)).alias("views")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(dt.address_districts(batch, ranges).select("remote_addr", "district", "views"), batch_id, table)

    return _start(per_addr.writeStream.outputMode("update").foreachBatch(store), checkpoint, trigger_once)


def read_district_traffic(spark: SparkSession, table: str) -> DataFrame:
    latest = read_latest(spark, table, ["remote_addr"], "remote_addr string, district string, views bigint")
    return latest.groupBy("district").agg(
        F.sum("views").cast("bigint").alias("page_views"), F.count(F.lit(1)).alias("unique_ips")
    )


def word_count(lines: DataFrame, table: str, checkpoint: str, trigger_once: bool = False) -> StreamingQuery:
    """Keep corpus word frequencies; each batch stores the new totals of the words it changed."""
    counts = tx.words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    return _start(counts.writeStream.outputMode("update").foreachBatch(batch_writer(table)), checkpoint, trigger_once)


def read_word_count(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, ["word"], "word string, occurrences bigint")


LATE_ALERT_MICROS = 3_600_000_000


def late_line_alerts(lines: DataFrame, path: str, checkpoint: str, trigger_once: bool = False) -> StreamingQuery:
    """Append one alert per row arriving more than an hour after its logged instant.

    Stateless; the Parquet file sink commits each micro-batch exactly once.
    """
    records = ensure(parse_access_log(lines, with_zone=True), "event_instant")
    delay = F.unix_micros("arrived_at") - F.unix_micros("event_instant")
    alerts = records.where(delay > LATE_ALERT_MICROS).select(
        "file_name",
        "line_no",
        "arrived_at",
        "event_time",
        F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", path)
    return _start(writer, checkpoint, trigger_once)


def parsed_ingest(
    lines: DataFrame, table: str, quarantine: str, checkpoint: str, trigger_once: bool = False
) -> StreamingQuery:
    """Stream lines into the parsed record table and the quarantine, once per (file, line).

    Each micro-batch adds only lines not stored yet, so re-shipped copies days
    later and a replayed micro-batch add nothing.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        append_new_lines(batch.sparkSession, batch, table, quarantine)

    return _start(lines.writeStream.foreachBatch(store), checkpoint, trigger_once)


def watermarked_hourly_views(
    lines: DataFrame, path: str, checkpoint: str, delay: str = "2 hours", trigger_once: bool = False
) -> StreamingQuery:
    """Hourly valid views by UTC event instant with bounded state.

    An hour is emitted once the watermark (latest instant seen minus ``delay``)
    passes its end; rows arriving later than that are dropped.
    """
    records = ensure(parse_access_log(lines, with_zone=True).where(F.col("valid")), "event_instant")
    counts = (
        records.where(F.col("event_instant").isNotNull())
        .withWatermark("event_instant", delay)
        .groupBy(F.window("event_instant", "1 hour"))
        .agg(F.count(F.lit(1)).alias("page_views"))
        .select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "page_views")
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", path)
    return _start(writer, checkpoint, trigger_once)


SESSION_SCHEMA = "remote_addr string, session_start timestamp, session_end timestamp, requests bigint, bytes_sent bigint"


def client_sessions(
    lines: DataFrame, keys_table: str, sessions_table: str, checkpoint: str, trigger_once: bool = False
) -> StreamingQuery:
    """Sessionise clients continuously; late lines may extend or merge earlier sessions.

    Each micro-batch keeps only lines whose (file, line) key no earlier batch
    stored (reading only the key partitions of the batch's file buckets), then chains their valid, timed requests with the stored sessions
    of the clients they belong to (sessions are mergeable intervals), and
    stores those clients' new session lists.  Work per batch grows with the
    batch and the touched clients' session counts, not their request history.
    Everything read is filtered to earlier batch ids, so a replayed batch
    recomputes exactly what its first attempt wrote.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        fresh = dedupe_access_lines(batch)
        if path_exists(spark, keys_table):
            seen = spark.read.schema("file_name string, line_no bigint, batch_id bigint, file_bucket int").parquet(keys_table)
            seen = in_partitions(seen, "file_bucket", partition_values(with_file_bucket(batch), "file_bucket"))
            fresh = fresh.join(seen.where(F.col("batch_id") < batch_id).select(*LINE_KEY), LINE_KEY, "left_anti")
        parsed = ensure(
            parse_access_log(fresh.withColumnRenamed("first_arrived_at", "arrived_at"), with_zone=True),
            "event_instant",
            "bytes_sent",
        )
        # Stored once, without the text of the lines: sessions need only who, when and how much.
        fresh = parsed.select(*LINE_KEY, "valid", "remote_addr", "event_instant", "bytes_sent").checkpoint()
        # Keys are partitioned by file bucket and tagged with their batch: a replay ignores its own
        # earlier attempt, and a repeated key row changes no anti-join.
        keys = with_file_bucket(fresh.select(*LINE_KEY, F.lit(batch_id).cast("bigint").alias("batch_id")))
        keys.write.mode("append").partitionBy("file_bucket").parquet(keys_table)
        records = fresh.where(F.col("valid"))
        new_pieces = request_pieces(records)
        pieces = new_pieces
        if path_exists(spark, sessions_table):
            stored = read_latest_groups(spark, sessions_table, "remote_addr", SESSION_SCHEMA, before=batch_id)
            touched = new_pieces.select(F.col("client").alias("remote_addr")).distinct()
            pieces = pieces.unionByName(sessions_to_pieces(stored.join(touched, "remote_addr", "left_semi")))
        write_batch(pieces_to_sessions(merge_pieces(pieces)), batch_id, sessions_table)

    return _start(lines.writeStream.foreachBatch(store), checkpoint, trigger_once)


def read_client_sessions(spark: SparkSession, sessions_table: str) -> DataFrame:
    return read_latest_groups(spark, sessions_table, "remote_addr", SESSION_SCHEMA)
