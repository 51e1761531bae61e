"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna summary (``percentile_approx``); both are
mergeable aggregates, computed partially per task.  Heavy hitters use
Misra-Gries summaries: each task keeps at most ``k`` counters, the summaries
are added up per item across tasks, and every estimate undercounts by at most
N/(k+1) for N items in total.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative standard deviation asked of HyperLogLog++ (2^14 registers).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, rsd: float = DISTINCT_RSD):
    """Estimated distinct values of ``col`` (HyperLogLog++)."""
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(df: DataFrame, group: str, value: str, probabilities=(0.5, 0.95, 0.99)) -> DataFrame:
    """Per group: the exact count ``n`` and approximate quantiles ``p50``, ``p95``, ...

    Each quantile is a value from the group, within n / QUANTILE_ACCURACY ranks.
    """
    names = [f"p{round(p * 100)}" for p in probabilities]
    q = F.percentile_approx(value, list(probabilities), QUANTILE_ACCURACY)
    agg = (
        df.where(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    return agg.select(group, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def _misra_gries(col: str, k: int):
    """Per-partition Misra-Gries over the batches of one task; yields (item, count, total)."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            items = batch[col].dropna()
            total += len(items)
            if items.empty:
                continue
            counters = counters.add(items.value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"item": counters.index.astype(object), "count": counters.values.astype("int64")})
        out["total"] = 0
        yield pd.concat(
            [out, pd.DataFrame({"item": [None], "count": [0], "total": [total]})], ignore_index=True
        )

    return summarize


def heavy_hitters(df: DataFrame, col: str, support: float, epsilon: float) -> DataFrame:
    """Items of ``col`` occurring at least ``support`` * N times, with estimated counts.

    Every item with frequency >= support * N is returned; none below
    (support - epsilon) * N is; each estimate is within epsilon * N of the true
    count (N = non-null items).  One pass; each task holds at most
    ceil(1 / epsilon) counters.
    """
    k = math.ceil(1.0 / epsilon)
    schema = T.StructType(
        [
            T.StructField("item", df.schema[col].dataType),
            T.StructField("count", T.LongType()),
            T.StructField("total", T.LongType()),
        ]
    )
    summaries = df.select(col).mapInPandas(_misra_gries(col, k), schema)
    merged = summaries.groupBy("item").agg(F.sum("count").alias("est"), F.sum("total").alias("n"))
    # The grand total is one row; it meets the summaries on a constant key.
    total = merged.where(F.col("item").isNull()).select(F.lit(0).alias("_k"), F.col("n").alias("_total"))
    return (
        merged.where(F.col("item").isNotNull())
        .withColumn("_k", F.lit(0))
        .join(F.broadcast(total), "_k")
        .where(F.col("est") >= (support - epsilon) * F.col("_total"))
        .select(F.col("item").alias(col), F.col("est").cast("bigint").alias("estimated_count"))
    )
