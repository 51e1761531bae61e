"""Session settings suited to running the jobs over very large logs.

These are standard Spark settings; the library never sets them itself, so a
deployment keeps control.  Apply them to a builder with ``configure``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

LARGE_INPUT_CONF = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed ones,
    # switch joins to broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Start with many shuffle partitions; adaptive execution merges them down.
    "spark.sql.shuffle.partitions": "4000",
    # Input splits of 256 MB keep the task count manageable on 100 TB.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Day and hour buckets never depend on it, but keep instants readable.
    "spark.sql.session.timeZone": "UTC",
    # Streaming state for dedupe and running counts lives in RocksDB, off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply ``LARGE_INPUT_CONF`` (then ``overrides``) to a session builder."""
    for key, value in {**LARGE_INPUT_CONF, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder
