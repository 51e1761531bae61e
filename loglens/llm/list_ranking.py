"""Positions in linked lists that are given as a table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import stored

#: What is left of the lists is walked by one task once it has at most this many elements.
WALKED_ELEMENTS = 1 << 14


def rank_lists(links: DataFrame, walked: int = WALKED_ELEMENTS) -> DataFrame:
    """Measure how much of its list follows each element, its own length included.

    ``links`` has ``id`` (any type that can be joined on), ``next`` (the id of the element that follows, null at
    the end of a list) and ``length`` (long).  Ids are distinct and so are the values of ``next``.  Returns
    ``id`` and ``reach``: the summed length from the element to the end of its list.

    In each round every element draws a coin from its id.  Those with heads take over a follower with tails,
    which removes about a quarter of all elements, never two neighbours.  The rounds are then undone in reverse:
    a removed element reaches as far as its follower plus its own length.  So the work over all rounds is in
    proportion to the list, and no task holds more than its share.
    """
    rounds, active, round_no = [], links.select("id", "next", "length"), 0
    while active.count() > walked:
        round_no += 1
        heads = F.xxhash64("id", F.lit(round_no)) % 2 == 0
        takes = heads & F.col("next").isNotNull() & (F.xxhash64("next", F.lit(round_no)) % 2 != 0)
        takers = active.where(takes).select(F.col("id").alias("taker"), F.col("next").alias("taken"), F.col("length").alias("before"))
        tails = active.where(~heads).join(takers, F.col("id") == F.col("taken"), "left")
        own = F.struct("id", "next", "length", F.col("taker").isNotNull().alias("removed"))
        joined = F.struct(F.col("taker").alias("id"), "next", (F.col("before") + F.col("length")).alias("length"), F.lit(False).alias("removed"))
        tails = tails.select(F.explode(F.when(F.col("taker").isNull(), F.array(own)).otherwise(F.array(own, joined))).alias("row")).select("row.*")
        table = stored(tails.union(active.where(heads & ~takes).withColumn("removed", F.lit(False))), "list-round")
        rounds.append(table.where("removed").drop("removed"))
        active = table.where("not removed").drop("removed")

    reach = stored(_walk(active), "list-reach")
    for removed in reversed(rounds):
        after = reach.select(F.col("id").alias("follower"), F.col("reach").alias("rest"))
        found = removed.join(after, F.col("next") == F.col("follower"), "left")
        reach = reach.union(stored(found.select("id", (F.col("length") + F.coalesce("rest", F.lit(0))).alias("reach")), "list-reach"))
    return reach


def _walk(links: DataFrame) -> DataFrame:
    """``rank_lists`` of at most ``WALKED_ELEMENTS`` elements, in one task."""

    def walk(batches):
        elements = pa.Table.from_batches(batches, schema=None) if (batches := list(batches)) else None
        if elements is None:
            return
        key = lambda x: tuple(x.values()) if isinstance(x, dict) else x
        ids = list(map(key, elements["id"].to_pylist()))
        at = {x: k for k, x in enumerate(ids)}
        following = [at.get(key(x), -1) if x is not None else -1 for x in elements["next"].to_pylist()]
        length, reach = elements["length"].to_pylist(), [None] * len(ids)
        for k in range(len(ids)):
            path = []
            while k >= 0 and reach[k] is None:
                path.append(k)
                k = following[k]
            total = reach[k] if k >= 0 else 0
            for k in reversed(path):
                total += length[k]
                reach[k] = total
        yield from pa.table({"id": elements["id"], "reach": pa.array(reach, pa.int64())}).to_batches()

    return links.repartition(1).mapInArrow(walk, links.select("id", F.col("length").alias("reach")).schema)
