"""Navigation graph from referrer domains to paths, and weighted PageRank over it.

PageRank with uniform teleport and dangling mass spread uniformly satisfies
r = beta * 1 + d * P^T r, where beta is the same scalar for every node.  So r is
proportional to y = (I - d P^T)^-1 1, the fixed point of y <- 1 + d * P^T y,
normalised to sum 1.  That iteration needs no global dangling sum per step,
and on a graph without cycles it is exact after as many steps as the longest
path, so the loop usually ends after a handful of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.records import ensure
from loglens.sources.tables import checkpoint_root

DIRECT_TRAFFIC = '"-"'


def referrer_path_edges(records: DataFrame) -> DataFrame:
    """Edges (referrer domain -> path without query string) weighted by valid views.

    Direct traffic has no source and is left out; self-loops stay.
    """
    valid = ensure(records.where(F.col("valid")), "referrer_domain")
    return (
        valid.where(F.col("referrer_domain") != DIRECT_TRAFFIC)
        .select(
            F.col("referrer_domain").alias("source"),
            F.substring_index(F.col("request"), "?", 1).alias("target"),
        )
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("views"))
    )


def page_rank(
    edges: DataFrame,
    source: str = "source",
    target: str = "target",
    weight: str = "views",
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_iterations: int = 500,
) -> DataFrame:
    """Weighted PageRank: one row per node (every source and target) with ``rank``.

    Ranks are positive and sum to 1.  Each step's result is checkpointed to
    the session's checkpoint folder, so lineage stays one step long and a lost
    executor costs one step.  The loop stops when no node's value changes by
    more than ``tolerance`` relative to its value, and fails if that takes more
    than ``max_iterations`` steps, rather than return unfinished ranks.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(F.col(source).alias("src"), F.col(target).alias("dst"), F.col(weight).cast("double").alias("w"))
    nodes = (
        e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    ).checkpoint()
    out_weight = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = (
        e.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    )
    y = nodes.withColumn("y", F.lit(1.0))
    for _ in range(max_iterations):
        inflow = (
            transitions.join(y.withColumnRenamed("node", "src"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("p") * F.col("y")).alias("inflow"))
        )
        y_next = (
            nodes.join(inflow.withColumnRenamed("dst", "node"), "node", "left")
            .select("node", (F.lit(1.0) + damping * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("y"))
            .checkpoint()
        )
        change = (
            y_next.join(y.withColumnRenamed("y", "y_prev"), "node")
            .agg(F.max(F.abs(F.col("y") - F.col("y_prev")) / F.col("y")).alias("c"))
            .first()["c"]
        )
        y = y_next
        if change is None or change <= tolerance:
            break
    else:
        raise RuntimeError(f"page_rank did not converge in {max_iterations} steps; last change {change}")
    total = y.agg(F.sum("y").alias("_total")).withColumn("_k", F.lit(0))
    return (
        y.withColumn("_k", F.lit(0))
        .join(F.broadcast(total), "_k")
        .select("node", (F.col("y") / F.col("_total")).alias("rank"))
    )
