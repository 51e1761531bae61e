"""Intermediate tables and fixed-size key filters shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.sources.tables import scratch_dir

FILTER_BITS = 25


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and read it back.

    This cuts the lineage: a later failure rereads the table instead of
    recomputing it, whichever executor is lost.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def released(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, with the memory that Arrow no longer needs given back to the system after each.

    Arrow keeps freed memory for later batches, several times a batch's size.  Python workers outlive their tasks, and
    all workers of an executor share its memory.
    """
    pool = pa.default_memory_pool()
    for batch in batches:
        yield batch
        del batch
        pool.release_unused()


class KeyFilter:
    """Tells most rows without a key in ``keys`` (one column of 64-bit hashes) from the others.

    The keys are folded into a bitmap of ``2**bits`` bits, the only thing sent
    to the driver and the executors, so its size does not grow with the data.
    It never misses a key; it may take a few other rows for keyed ones.
    """

    def __init__(self, keys: DataFrame, bits: int = FILTER_BITS):
        self._mask = (1 << bits) - 1
        slot = F.col(keys.columns[0]).bitwiseAND(F.lit(self._mask)) + 1
        rows = (
            keys.select(slot.alias("slot"))
            .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap"))
            .collect()
        )
        bitmap = np.zeros(1 << (bits - 3), np.uint8)
        for row in rows:
            part = np.frombuffer(row.bitmap, np.uint8)
            bitmap[(row.bucket - 1) * len(part) : row.bucket * len(part)] = part
        self._bitmap = keys.sparkSession.sparkContext.broadcast(bitmap)

    def pick(self, batch: pa.RecordBatch, column: str, keyed: bool = True) -> pa.RecordBatch:
        """The rows of ``batch`` that may have a key (``keyed``), or the rest, which surely have none."""
        slots = batch[column].to_numpy(zero_copy_only=False) & self._mask
        found = self._bitmap.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == keyed
        return batch.filter(pa.array(found))

    def select(self, df: DataFrame, column: str, keyed: bool = True) -> DataFrame:
        """``pick`` for all rows of ``df``."""
        return df.mapInArrow(lambda batches: (self.pick(batch, column, keyed) for batch in released(batches)), df.schema)
