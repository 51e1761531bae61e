"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (columns ``a``, ``b``) with the smallest node it reaches.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then each node hands its smaller ones over
    likewise.  Links turn into stars after a number of steps that grows with
    the logarithm of the node count.  Every step is a partial aggregation and
    a join, so the neighbours of one node are never gathered in one place.
    Returns ``node`` and ``component``; no links give an empty table.
    """
    edges = stored(_ordered(links.select("a", "b")), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = _ordered(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        # Each link now points from the larger node ``b`` to the smaller ``a``.
        least = large.groupBy("b").agg(F.min("a").alias("least"))
        small = large.join(least, "b")
        edges = stored(
            _ordered(
                small.select("a", F.col("least").alias("b")).union(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
            ),
            "links",
        )
        summary = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state:
            break
        state = summary
    return edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with ``a < b``."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
