"""How clients use a site: bursts of requests, click paths, visits at the same time, and how many come back.

One client may send a large share of all lines, so none of these orders a client's history in one task: time is
cut into blocks, and what crosses a block's end is looked up in the next.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.ordering import with_next, with_running
from loglens.operators.sessions import IDLE_GAP_MICROS

#: Time is cut into blocks of this length.
BLOCK_MICROS = 3_600_000_000


def request_bursts(
    requests: DataFrame, client: str = "remote_addr", instant: str = "event_instant", span_micros: int = 60_000_000
) -> DataFrame:
    """The most requests of each client within any ``span_micros``, wherever the span starts.

    Columns: the client, ``requests``, ``peak_requests`` and ``peak_start``, the earliest request from which on a
    span holds that many.  Requests exactly a span apart do not share one.  Rows without a client or time are ignored.

    Requests are first counted per client and instant.  Each block of time then also gets the counts of one span
    into the next block, so it can be searched on its own.
    """
    timed = requests.where(F.col(client).isNotNull() & F.col(instant).isNotNull())
    counts = timed.groupBy(F.col(client).alias("client"), F.unix_micros(instant).alias("t")).agg(F.count(F.lit(1)).alias("n"))
    block = F.floor(F.col("t") / BLOCK_MICROS)
    also_before = F.col("t") - block * BLOCK_MICROS < span_micros - 1
    blocks = F.when(also_before, F.array(block, block - 1)).otherwise(F.array(block))
    spread = counts.select("client", "t", "n", block.alias("own"), F.explode(blocks).alias("block"))
    ahead = Window.partitionBy("client", "block").orderBy("t").rangeBetween(0, span_micros - 1)
    spans = spread.withColumn("held", F.sum("n").over(ahead)).where("own = block")
    peak = F.max(F.struct("held", (-F.col("t")).alias("before")))
    return spans.groupBy("client").agg(F.sum("n").alias("requests"), peak.alias("peak")).select(
        F.col("client").alias(client),
        "requests",
        F.col("peak.held").alias("peak_requests"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_start"),
    )


def page_transitions(
    requests: DataFrame,
    page: str = "page",
    client: str = "remote_addr",
    instant: str = "event_instant",
    ties: tuple[str, ...] = ("file_name", "line_no"),
    gap_micros: int = IDLE_GAP_MICROS,
) -> DataFrame:
    """How often clients go from one page straight to another within a session.

    Columns: ``from_page``, ``to_page``, ``transitions`` and ``share``, the part of all transitions out of
    ``from_page``.  Requests at one instant are ordered by ``ties``, which with client and time must tell all
    requests apart.  A session ends where the next request is more than ``gap_micros`` later; reloads count.
    ``requests`` is read twice, so it should be a stored table.
    """
    timed = requests.select(F.col(client).alias("client"), F.unix_micros(instant).alias("t"), *ties, F.col(page).alias("page"))
    timed = timed.where("t is not null").withColumn("block", F.floor(F.col("t") / BLOCK_MICROS))
    steps = with_next(timed, ["client"], "block", ["t", *ties], ["t", "page"]).where(F.col("next.t") - F.col("t") <= gap_micros)
    pairs = steps.groupBy(F.col("page").alias("from_page"), F.col("next.page").alias("to_page")).agg(F.count(F.lit(1)).alias("transitions"))
    left = F.sum("transitions").over(Window.partitionBy("from_page"))
    return pairs.withColumn("share", F.col("transitions") / left)


def client_retention(records: DataFrame, client: str = "remote_addr", day: str = "day") -> DataFrame:
    """Of the clients first seen on each day, how many are seen again how many days later.

    Columns: ``first_day``, ``days_after`` (from 0), ``cohort_clients``, ``active_clients`` and ``retention``, their
    quotient.  Rows without a day or client are ignored; days are ``yyyy-MM-dd`` strings.  A client's requests are
    reduced to its active days before they are put in order.
    """
    active = records.select(F.col(client).alias("client"), F.col(day).cast("date").alias("day")).where("client is not null and day is not null").distinct()
    first = F.min("day").over(Window.partitionBy("client"))
    counts = active.withColumn("first_day", first).groupBy("first_day", F.date_diff("day", "first_day").alias("days_after"))
    counts = counts.agg(F.count(F.lit(1)).alias("active_clients"))
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("active_clients"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("cohort_clients", cohort).select(
        F.col("first_day").cast("string").alias("first_day"),
        "days_after",
        "cohort_clients",
        "active_clients",
        (F.col("active_clients") / F.col("cohort_clients")).alias("retention"),
    )


def concurrent_sessions(sessions_df: DataFrame) -> DataFrame:
    """For each full UTC hour, the most sessions open at one instant, and the earliest such instant.

    Columns: ``hour_start``, ``started_sessions``, ``peak_sessions`` and ``peak_at``.  A session is open from
    ``session_start`` to ``session_end``, both included.  Hours without sessions between the first and the last one
    have rows too, with a peak of 0 at their start.

    Sessions are reduced to how many open and close at each instant.  Only the instants of one hour are put in order
    together; how many sessions are open when an hour begins comes from the sums of the hours before.
    """
    hour = F.floor(F.col("t") / BLOCK_MICROS)
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    moment = lambda t, opened, change: F.struct(t.alias("t"), F.lit(opened).alias("opened"), F.lit(change).alias("change"))
    changes = sessions_df.select(F.explode(F.array(moment(start, 1, 1), moment(end + 1, 0, -1))).alias("x")).select("x.*")
    changes = changes.groupBy("t").agg(F.sum("opened").alias("opened"), F.sum("change").alias("change")).checkpoint()
    # Every hour in question has an instant at its start, at which nothing need change.  The last close is one after the last end.
    span = changes.agg(F.min(hour).alias("first"), F.floor((F.max("t") - 1) / BLOCK_MICROS).alias("last")).where("first is not null")
    days = span.select("*", F.explode(F.sequence(F.floor(F.col("first") / 24), F.floor(F.col("last") / 24))).alias("day"))
    hours = days.select(F.explode(F.sequence(F.greatest("first", F.col("day") * 24), F.least("last", F.col("day") * 24 + 23))).alias("hour"))
    begins = hours.select((F.col("hour") * BLOCK_MICROS).alias("t"), F.lit(0).alias("opened"), F.lit(0).alias("change"), F.lit(1).alias("begins"))
    moments = changes.withColumn("begins", F.lit(0)).union(begins).groupBy("t").agg(*(F.sum(c).alias(c) for c in ("opened", "change", "begins")))
    moments = with_running(moments.withColumn("hour", hour).checkpoint(), [], "hour", ["t"], {"open": ("sum", F.col("change"))})
    peaks = moments.groupBy("hour").agg(
        F.sum("opened").alias("started"), F.max(F.struct("open", (-F.col("t")).alias("before"))).alias("peak"), F.max("begins").alias("begins")
    )
    return peaks.where("begins = 1").select(
        F.timestamp_micros(F.col("hour") * BLOCK_MICROS).alias("hour_start"),
        F.col("started").alias("started_sessions"),
        F.col("peak.open").alias("peak_sessions"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
    )


def conversion_funnel(
    requests: DataFrame,
    prefixes: Sequence[str],
    path: str = "request",
    client: str = "remote_addr",
    instant: str = "event_instant",
    ties: tuple[str, ...] = ("file_name", "line_no"),
) -> DataFrame:
    """How many clients request paths with the given prefixes one after another, and how long each step takes them.

    Columns: ``step`` (from 1), ``path_prefix``, ``clients``, ``share_of_first`` and ``median_seconds`` since the step
    before.  A client reaches a step with its first request of that prefix after the one that reached the step before;
    other requests may lie between.  The median is a logged value: the least that half of the clients do not exceed.
    A step that nobody reaches has no clients and no median.

    Each step keeps one row per client, found by an aggregation, so no client's requests are put in order.
    """
    if not prefixes:
        raise ValueError("a funnel needs at least one path prefix")
    wanted = reduce(or_, (F.col(path).startswith(prefix) for prefix in prefixes))
    at = F.struct(F.unix_micros(instant).alias("t"), *ties).alias("at")
    lines = requests.where(F.col(instant).isNotNull() & wanted).select(F.col(client).alias("client"), F.col(path).alias("path"), at).checkpoint()
    reached, waits = None, []
    for step, prefix in enumerate(prefixes, 1):
        found = lines.where(F.col("path").startswith(prefix))
        if reached is None:
            found = found.withColumn("since", F.lit(None).cast("long"))
        else:
            found = found.join(reached.select("client", F.col("at").alias("before")), "client").where("at > before").withColumn("since", F.col("before.t"))
        reached = found.groupBy("client").agg(F.min("at").alias("at"), F.min("since").alias("since")).checkpoint()
        seconds = F.floor((F.col("at.t") - F.col("since")) / 1_000_000).alias("seconds")
        waits.append(reached.groupBy(F.lit(step).alias("step"), seconds).agg(F.count(F.lit(1)).alias("n")))
    by_step = Window.partitionBy("step")
    counts = reduce(DataFrame.union, waits).withColumns({"upto": F.sum("n").over(by_step.orderBy("seconds")), "clients": F.sum("n").over(by_step)})
    median = F.min(F.when(F.col("upto") * 2 >= F.col("clients"), F.col("seconds")))
    counts = counts.groupBy("step").agg(F.sum("n").alias("clients"), median.alias("median_seconds"))
    steps = requests.sparkSession.createDataFrame(list(enumerate(prefixes, 1)), "step int, path_prefix string")
    found = steps.join(counts, "step", "left").withColumn("clients", F.coalesce("clients", F.lit(0)))
    first = F.first("clients").over(Window.partitionBy(F.lit(0)).orderBy("step"))
    share = F.when(first > 0, F.col("clients") / first)
    return found.select("step", "path_prefix", "clients", share.alias("share_of_first"), "median_seconds")
