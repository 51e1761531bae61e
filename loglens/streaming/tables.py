"""Tables that streaming jobs keep current, written exactly once per micro-batch.

Each micro-batch writes its rows into its own ``batch_id=<n>`` partition with
dynamic partition overwrite.  A micro-batch replayed after a failure rewrites
the same partition with the same rows, so the table never double counts.
Two shapes are kept:

* update tables: each batch holds the new value of every key it changed;
  the current value of a key is its row from the latest batch;
* increment tables: each batch holds additions; the current value is the sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch's rows as partition ``batch_id`` of the table at ``path``."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def batch_writer(path: str):
    """A ``foreachBatch`` function storing each micro-batch with ``write_batch``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, batch_id, path)

    return write


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Current rows of an update table: per key, the row of the greatest batch id."""
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    values = [c for c in rows.columns if c not in set(keys) | {"batch_id"}]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_summed(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Current rows of an increment table: per key, the sum of every batch's measures."""
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    values = [c for c in rows.columns if c not in set(keys) | {"batch_id"}]
    return rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in values])


def read_latest_groups(
    spark: SparkSession, path: str, key: str, schema: str, before: int | None = None
) -> DataFrame:
    """Current rows of a table whose batches replace every row of the keys they hold.

    With ``before``, only batches with a smaller id count: the state as it was
    when that batch started.
    """
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    newest = rows.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, [key, "batch_id"]).drop("batch_id")
