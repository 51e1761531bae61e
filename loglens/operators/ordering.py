"""Ordering helpers: sorted reports, global positions and top-n per group.

Reports are ordered by their key in ascending UTF-8 byte order, which is how
Spark compares strings under the default binary collation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.sources.tables import checkpoint_root


def sort_report(df: DataFrame, key: str) -> DataFrame:
    """Order a report by its key (range-partitioned sort, so it scales past one task)."""
    return df.orderBy(F.col(key).asc())


def with_position(df: DataFrame, key: str, position: str = "position") -> DataFrame:
    """Number rows 1..n in ascending order of a distinct key, without a single-task window.

    The rows are range-partitioned and sorted on the key.  Within a partition,
    ``monotonically_increasing_id`` counts rows in that order; a partition's
    offset is the row count of the partitions before it, computed from one
    count per partition (a table bounded by the partition count, so it is
    broadcast).  The numbered rows are checkpointed to the session's checkpoint
    folder before their two uses: range bounds come from sampling, and a
    second evaluation could draw different ones.
    """
    checkpoint_root(df.sparkSession)
    local = (
        sort_report(df, key).withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33) + 1)
        .checkpoint()
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    numbered = local.join(F.broadcast(offsets), "_part").withColumn(
        position, (F.col("_offset") + F.col("_local")).cast("bigint")
    )
    return numbered.drop("_part", "_local", "_offset")


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` and number them 1..n.

    The ``row_number() <= n`` filter lets Spark insert a partial group limit
    before the shuffle, so a large group never moves whole to one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


#: How the running value of one block and that of the blocks before it combine.
_MERGED = {
    "sum": (F.sum, lambda a, b: a + F.coalesce(b, F.lit(0))),
    "bit_xor": (F.bit_xor, lambda a, b: a.bitwiseXOR(F.coalesce(b, F.lit(0)))),
    "max": (F.max, F.greatest),
}


def with_running(
    df: DataFrame, group: Sequence[str], block: str, order: Sequence[str | Column], running: dict[str, tuple[str, Column]]
) -> DataFrame:
    """Add columns that hold the ``sum``, ``bit_xor`` or ``max`` of a value over the group's rows up to and with this one.

    ``running`` maps each new column to its kind and value.  ``block`` cuts each group into stretches of its
    order, so that rows of equal order share a block and blocks sort like their rows; it must not be null.
    Only the rows of one block are ever sorted together.  A group as long as a third of the table is spread over
    as many tasks as it has blocks; what is kept in order per group is one row per block.  ``df`` is read twice,
    so it should be a stored table.  Rows with a null in ``group`` are left out.
    """
    keys = [*group, block]
    before = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys).agg(*(_MERGED[how][0](value).alias(name) for name, (how, value) in running.items()))
    totals = totals.select(*keys, *(_MERGED[how][0](name).over(before).alias(f"{name} before") for name, (how, _) in running.items()))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumns({name: _MERGED[how][0](value).over(within) for name, (how, value) in running.items()}).join(totals, keys)
    merged = {name: _MERGED[how][1](F.col(name), F.col(f"{name} before")) for name, (how, _) in running.items()}
    return out.withColumns(merged).drop(*(f"{name} before" for name in running))


def with_next(
    df: DataFrame, group: Sequence[str], block: str, order: Sequence[str], columns: Sequence[str], name: str = "next"
) -> DataFrame:
    """Add ``name``: a struct of ``columns`` from the row that follows in the group, null after the last one.

    ``group`` and ``block`` are as in ``with_running``.  The last row of a block is followed by the first one of the group's next block.
    """
    keys = [*group, block]
    row = F.struct(*columns)
    firsts = df.groupBy(*keys).agg(F.min(F.struct(F.struct(*order).alias("at"), row.alias("row"))).alias("_first"))
    after = F.lead("_first.row").over(Window.partitionBy(*group).orderBy(block))
    firsts = firsts.select(*keys, after.alias("_after"))
    within = F.lead(row).over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, within).join(firsts, keys).withColumn(name, F.coalesce(name, "_after")).drop("_after")
