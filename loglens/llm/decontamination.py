"""Benchmark items inside longer documents, by size-partitioned MinHash containment search.

MinHash estimates similarity, which is low between a short item and a long text
that contains it.  So items are partitioned by size, and for each partition a
text is read in windows about twice that size, half overlapping: a copied item
then makes up much of some window.  An item is a candidate where the minimum of
one of the hash functions is the same for item and window.  With ``FUNCTIONS``
of them, a passage with three quarters of an item's shingles is missed less than
once in 10,000 times.  Each candidate is verified by exact shingle containment.

An item with fewer words than a shingle is looked up among the text's runs of as many words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.rolling import U64, distinct, mix, shingle_lists, shingle_sets
from loglens.llm.storage import released

FUNCTIONS = 32
FACTORS = mix(np.arange(1, FUNCTIONS + 1, dtype=U64)) | U64(1)
SIZE_RATIO = 1.25
#: Items in one index, which is broadcast; more items are searched in several blocks.
ITEMS_PER_BLOCK = 10_000
#: Shingles of a text that are hashed at once.
STRETCH = 1 << 14


class ItemIndex:
    """MinHash index of one block of items, and by word count the hashes of those too short for a shingle."""

    def __init__(self, items: list[tuple[int, int, np.ndarray]], width: int):
        self.width = width
        self.short: dict[int, dict[int, list[int]]] = {}
        for item, words, hashes in items:
            if words < width:
                self.short.setdefault(words, {}).setdefault(int(hashes[0]), []).append(item)
        self.short_hashes = {words: np.array(sorted(known), U64) for words, known in self.short.items()}
        self.items = items = [(item, hashes) for item, words, hashes in items if words >= width]
        self.slots = np.zeros(1 << 20, bool)
        self.by_size: dict[int, dict[tuple[int, int], list[int]]] = {}
        for k, (_, hashes) in enumerate(items):
            size = 1
            while size < len(hashes):
                size = max(size + 1, int(size * SIZE_RATIO))
            index = self.by_size.setdefault(size, {})
            least = (hashes[None, :] * FACTORS[:, None]).min(axis=1)
            self.slots[self._slot(least)] = True
            for function, value in enumerate(least.tolist()):
                index.setdefault((function, value), []).append(k)

    @staticmethod
    def _slot(values: np.ndarray) -> np.ndarray:
        # The top bits of a minimum are mostly zero; those further down are spread evenly.
        return values >> U64(16) & U64((1 << 20) - 1)

    def candidates(self, shingles: np.ndarray) -> set[int]:
        found: set[int] = set()
        for at in range(0, len(shingles), STRETCH):
            hashed = shingles[None, at : at + STRETCH + 2 * max(self.by_size, default=1)] * FACTORS[:, None]
            for size, index in self.by_size.items():
                least = np.minimum.reduceat(hashed, np.arange(0, hashed.shape[1], size), axis=1)
                if least.shape[1] > 1:
                    least = np.minimum(least[:, :-1], least[:, 1:])
                functions, windows = np.nonzero(self.slots[self._slot(least)])
                for key in zip(functions.tolist(), least[functions, windows].tolist(), strict=True):
                    found.update(index.get(key, ()))
        return found

    def matches(self, column: pa.Array, percent: int) -> Iterator[list[tuple[int, int, int]]]:
        """For each text, the items contained to at least ``percent``: (item id, its shingles, those found)."""
        runs = [shingle_lists(column, words) for words in self.short]
        for shingles, *others in zip(shingle_lists(column, self.width), *runs, strict=True):
            found = self._long_matches(shingles, percent)
            for words, hashes in zip(self.short, others, strict=True):
                for value in np.intersect1d(self.short_hashes[words], hashes).tolist():
                    found.extend((item, 1, 1) for item in self.short[words][value])
            yield found

    def _long_matches(self, shingles: np.ndarray, percent: int) -> list[tuple[int, int, int]]:
        candidates = self.candidates(shingles)
        if not candidates:
            return []
        known, out = distinct(shingles), []
        for k in sorted(candidates):
            item, hashes = self.items[k]
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            shared = int((known[at] == hashes).sum())
            if 100 * shared >= percent * len(hashes):
                out.append((item, len(hashes), shared))
        return out


def _indexes(items: DataFrame, item_id: str, item_text: str, width: int) -> list:
    """Broadcast indexes over blocks of items, each of bounded size."""
    named = items.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).where("item is not null")
    blocks = -(-named.count() // ITEMS_PER_BLOCK)

    def hashed(batches):
        for batch in released(batches):
            words = [min(len(x), width) for x in shingle_lists(batch["text"], 1)]
            by_width = {n: list(shingle_sets(batch["text"], n)) for n in set(words) if n}
            sets = [by_width[n][k].tobytes() if n else b"" for k, n in enumerate(words)]
            yield pa.RecordBatch.from_arrays([batch["item"], pa.array(words, pa.int64()), pa.array(sets, pa.binary())], ["item", "words", "hashes"])

    out = []
    for block in range(blocks):
        part = named.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        rows = part.mapInArrow(hashed, "item long, words long, hashes binary").where("length(hashes) > 0").distinct().collect()
        index = ItemIndex([(row.item, row.words, np.frombuffer(row.hashes, U64)) for row in rows], width)
        out.append(items.sparkSession.sparkContext.broadcast(index))
    return out


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = 5,
    percent: int = 75,
) -> DataFrame:
    """Each text paired with each item of which it holds ``percent`` or more of the word shingles.

    Returns ``id_column``, ``item_id``, ``n_item_shingles`` and ``n_found``, one row per pair; texts
    without a match have none.  An item of fewer than ``width`` words has its whole word sequence as
    its one shingle, and matches each text in which these words follow each other.  Null and blank texts or items and
    items without an id match nothing; repeated texts match each on their own, and repeated items once.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = [T.StructField(c, T.LongType()) for c in ("item", "n_item_shingles", "n_found")]
    schema = T.StructType([texts.schema["id"], *counts])

    def search(index):
        def run(batches):
            for batch in released(batches):
                found = [(k, *m) for k, matches in enumerate(index.value.matches(batch["text"], percent)) for m in matches]
                rows, *values = zip(*found, strict=True) if found else [()] * 4
                columns = [batch["id"].take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in values)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

        return texts.mapInArrow(run, schema)

    found = [search(index) for index in _indexes(items, item_id, item_text, width)]
    none = docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, found or [none]).withColumnsRenamed({"id": id_column, "item": item_id})


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = 5,
    percent: int = 75,
) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text matches no item in the sense of ``find_contained_items``."""

    def clean(index):
        def run(batches):
            for batch in released(batches):
                keep = [not matches for matches in index.value.matches(batch[text_column], percent)]
                yield batch.filter(pa.array(keep, pa.bool_()))

        return run

    for index in _indexes(items, item_id, item_text, width):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
