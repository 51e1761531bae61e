"""Attributing client addresses to districts through inclusive IPv4 ranges.

A range lookup is a non-equi join, which Spark would run as a nested loop.
Instead each range is listed once per /16 block it touches, and addresses
join on their block with a ``between`` residual: an equi-join, as a broadcast
hash join when the block list is small enough, else a shuffled one.  Only
distinct addresses are joined, so a heavy client is one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import access_log as fx
from loglens.operators.records import ensure

UNKNOWN = "unknown"
MAX_IPV4 = 4294967295
BLOCK_BITS = 16


def range_blocks(ranges: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """One row per (range, block of 2^block_bits addresses it overlaps)."""
    usable = ranges.where(
        (F.col("ip_start") <= F.col("ip_end")) & (F.col("ip_start") >= 0) & (F.col("ip_end") <= MAX_IPV4)
    )
    return usable.select(
        F.explode(
            F.sequence(
                F.shiftright("ip_start", block_bits), F.shiftright("ip_end", block_bits)
            )
        ).alias("block"),
        "ip_start",
        "ip_end",
        "district",
    )


def address_districts(
    addresses: DataFrame,
    ranges: DataFrame,
    addr: str = "remote_addr",
) -> DataFrame:
    """Each row of ``addresses`` with ``ip_number`` and its ``district`` (``unknown`` if none).

    Addresses that are not four dot-separated decimal parts 0..255 get a null
    ``ip_number``.  Range endpoints belong to the range.  Ranges must not overlap
    (see ``district_range_check``); then each address matches at most once.
    """
    blocks = range_blocks(ranges)
    numbered = addresses.withColumn("ip_number", fx.ipv4_number(F.col(addr))).withColumn(
        "_block", F.shiftright("ip_number", BLOCK_BITS)
    )
    joined = numbered.join(
        blocks,
        (numbered["_block"] == blocks["block"])
        & numbered["ip_number"].between(blocks["ip_start"], blocks["ip_end"]),
        "left",
    )
    return joined.select(
        *[numbered[c] for c in addresses.columns],
        numbered["ip_number"],
        F.coalesce(blocks["district"], F.lit(UNKNOWN)).alias("district"),
    )


def traffic_by_district(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Valid page views and distinct addresses per district, timed or not.

    Views are first counted per address (partial aggregation absorbs heavy
    clients); only those per-address rows meet the range table.
    """
    per_addr = (
        records.where(F.col("valid"))
        .groupBy("remote_addr")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    located = address_districts(per_addr, ranges)
    return located.groupBy("district").agg(
        F.sum("views").cast("bigint").alias("page_views"),
        F.count(F.lit(1)).alias("unique_ips"),
    )


def district_daily_traffic(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Valid page views and distinct addresses per day and district."""
    per_day_addr = (
        ensure(records.where(F.col("valid")), "day")
        .where(F.col("day").isNotNull())
        .groupBy("day", "remote_addr")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    located = address_districts(per_day_addr, ranges)
    return located.groupBy("day", "district").agg(
        F.sum("views").cast("bigint").alias("page_views"),
        F.count(F.lit(1)).alias("unique_ips"),
    )


def district_range_check(ranges: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Rows of a range table that make lookups ambiguous.

    ``inverted`` (start after end) and ``out_of_range`` (an end outside
    0..4294967295) rows, and one ``overlap`` row per pair of rows sharing an
    address, keyed by the smaller start.  Pairs are found by joining each
    range's blocks with the block of every later start, so only starts that
    fall in blocks a range covers are ever compared.
    """
    inverted = ranges.where(F.col("ip_start") > F.col("ip_end")).select(
        "ip_start", F.lit("inverted").alias("problem"), F.lit(None).cast("bigint").alias("other_start")
    )
    outside = ranges.where(
        (F.col("ip_start") < 0) | (F.col("ip_start") > MAX_IPV4)
        | (F.col("ip_end") < 0) | (F.col("ip_end") > MAX_IPV4)
    ).select(
        "ip_start", F.lit("out_of_range").alias("problem"), F.lit(None).cast("bigint").alias("other_start")
    )
    spans = ranges.where(F.col("ip_start") <= F.col("ip_end")).select(
        "ip_start",
        "ip_end",
        F.greatest(F.col("ip_start"), F.lit(0)).alias("lo"),
        F.least(F.col("ip_end"), F.lit(MAX_IPV4)).alias("hi"),
    )
    covering = spans.where(F.col("lo") <= F.col("hi")).select(
        "ip_start",
        "ip_end",
        F.explode(F.sequence(F.shiftright("lo", block_bits), F.shiftright("hi", block_bits))).alias("block"),
    )
    starts = spans.select(
        F.col("ip_start").alias("other_start"),
        F.shiftright(F.greatest(F.col("ip_start"), F.lit(0)), block_bits).alias("block"),
    )
    overlaps = (
        covering.join(starts, "block")
        .where((F.col("other_start") > F.col("ip_start")) & (F.col("other_start") <= F.col("ip_end")))
        .select("ip_start", F.lit("overlap").alias("problem"), "other_start")
        .distinct()
    )
    return inverted.unionByName(outside).unionByName(overlaps)
