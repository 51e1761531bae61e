"""Client sessions: runs of requests separated by more than an idle gap.

Sessionising a client means ordering its requests in time, and a crawler may
send a large share of all lines.  Time is cut into chunks as long as the idle
gap: two requests of a client inside one chunk are less than a gap apart, so
they always share a session.  Requests therefore first collapse, by plain
partial aggregation, into one piece per (client, chunk); only those pieces,
bounded per client by the time span divided by the gap, are ordered and
chained with the gap rule.  The result equals a single ordered pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IDLE_GAP_MICROS = 30 * 60 * 1_000_000


def _chain(df: DataFrame, group: list[str], start: str, end: str, gap_micros: int) -> DataFrame:
    """Number runs within each group: a new run starts when ``start`` is more than the gap after
    the largest ``end`` seen so far."""
    w = Window.partitionBy(*group).orderBy(start, end)
    prior_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    is_new = F.coalesce(F.col(start) - prior_end > gap_micros, F.lit(True))
    return df.withColumn("_new", is_new.cast("int")).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )


def merge_pieces(pieces: DataFrame, gap_micros: int = IDLE_GAP_MICROS) -> DataFrame:
    """Chain session pieces (client, s, e, n, b) of one client into sessions.

    Pieces are ordered by start; a piece starting more than the gap after the
    latest end so far opens a new session.  Pieces may be single requests,
    chunk-level sessions or sessions stored earlier, so the same rule merges
    new requests into known sessions.
    """
    paths = [c for c in ("first", "last") if c in pieces.columns]
    chained = _chain(pieces.select("client", "s", "e", "n", "b", *paths), ["client"], "s", "e", gap_micros)
    ends = [F.min("first").alias("first")] if "first" in paths else []
    ends += [F.max("last").alias("last")] if "last" in paths else []
    return chained.groupBy("client", "_run").agg(
        F.min("s").alias("s"), F.max("e").alias("e"), F.sum("n").alias("n"), F.sum("b").alias("b"), *ends
    ).drop("_run")


def pieces_to_sessions(merged: DataFrame, client: str = "remote_addr") -> DataFrame:
    """Sessions in output form from merged pieces."""
    return merged.select(
        F.col("client").alias(client),
        F.timestamp_micros("s").alias("session_start"),
        F.timestamp_micros("e").alias("session_end"),
        F.col("n").cast("bigint").alias("requests"),
        F.coalesce(F.col("b"), F.lit(0)).cast("bigint").alias("bytes_sent"),
    )


def sessions_to_pieces(sessions_df: DataFrame, client: str = "remote_addr") -> DataFrame:
    """Stored sessions as pieces, ready to merge with new requests."""
    return sessions_df.select(
        F.col(client).alias("client"),
        F.unix_micros("session_start").alias("s"),
        F.unix_micros("session_end").alias("e"),
        F.col("requests").alias("n"),
        F.col("bytes_sent").alias("b"),
    )


def request_pieces(
    requests: DataFrame,
    client: str = "remote_addr",
    instant: str = "event_instant",
    bytes_col: str = "bytes_sent",
    gap_micros: int = IDLE_GAP_MICROS,
    path: str | None = None,
) -> DataFrame:
    """Timed requests collapsed into one piece per (client, gap-long chunk of time).

    With ``path``, pieces also carry ``first`` and ``last``: the (instant,
    path) pairs of their earliest and latest request, ties broken by path, so
    they merge with ``min`` and ``max`` like the times.
    """
    t = F.unix_micros(F.col(instant))
    extra = [F.struct(t.alias("t"), F.col(path).alias("p")).alias("tp")] if path else []
    points = requests.where(F.col(instant).isNotNull()).select(
        F.col(client).alias("client"), t.alias("t"), F.col(bytes_col).alias("b"), *extra
    )
    ends = [F.min("tp").alias("first"), F.max("tp").alias("last")] if path else []
    return points.groupBy("client", F.floor(F.col("t") / F.lit(gap_micros)).alias("chunk")).agg(
        F.min("t").alias("s"), F.max("t").alias("e"), F.count(F.lit(1)).alias("n"), F.sum("b").alias("b"), *ends
    ).drop("chunk")


def sessions(
    requests: DataFrame,
    client: str = "remote_addr",
    instant: str = "event_instant",
    bytes_col: str = "bytes_sent",
    gap_micros: int = IDLE_GAP_MICROS,
) -> DataFrame:
    """One row per session: client, session_start, session_end (UTC), requests, bytes_sent.

    Consecutive requests at most ``gap_micros`` apart share a session (exactly
    the gap stays in); equal instants always do.
    """
    pieces = request_pieces(requests, client, instant, bytes_col, gap_micros)
    return pieces_to_sessions(merge_pieces(pieces, gap_micros), client)


def utc_date(ts) -> "F.Column":
    """The UTC calendar date of a TIMESTAMP as ``yyyy-MM-dd``, whatever the session zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def session_stats_by_day(sessions_df: DataFrame) -> DataFrame:
    """Per UTC date of session start: sessions, mean duration and requests, single-request sessions."""
    duration = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000.0)
    return sessions_df.groupBy(utc_date(F.col("session_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(duration).alias("avg_duration_seconds"),
        F.avg("requests").cast("double").alias("avg_requests"),
        F.count(F.when(F.col("requests") == 1, F.lit(1))).alias("single_request_sessions"),
    )


def entry_exit_pages(requests: DataFrame, path: str = "page", client: str = "remote_addr",
                     instant: str = "event_instant", bytes_col: str = "bytes_sent") -> DataFrame:
    """Per page: sessions that start there, sessions that end there, and one-request sessions there.

    The first and last page of a session are those of its earliest and latest
    request (ties broken by the smaller, respectively larger, page).
    """
    merged = merge_pieces(request_pieces(requests, client, instant, bytes_col, path=path))
    per_session = merged.select(
        F.col("first.p").alias("entry"), F.col("last.p").alias("exit"), (F.col("n") == 1).alias("single")
    )
    entries = per_session.groupBy(F.col("entry").alias(path)).agg(
        F.count(F.lit(1)).alias("entries"), F.count(F.when(F.col("single"), F.lit(1))).alias("bounces")
    )
    exits = per_session.groupBy(F.col("exit").alias(path)).agg(F.count(F.lit(1)).alias("exits"))
    joined = entries.join(exits, path, "full")
    return joined.select(
        path,
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce("exits", F.lit(0)).cast("bigint").alias("exits"),
        F.coalesce("bounces", F.lit(0)).cast("bigint").alias("bounces"),
    )
