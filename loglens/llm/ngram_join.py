"""Near-duplicate texts by exact Jaccard similarity of their word shingles.

A size-aware heavy-light join.  All sets are read in one global order, rare
shingles first.  Two sets that are similar enough then share a shingle within
their short leading parts, and two shingles when those parts are one longer.

* Small sets are matched on pairs of shingles (fixed-size subsets) from their
  leading parts: few pairs, and hardly any chance agreement.
* Large sets have too many such pairs; they are matched by scanning the
  inverted lists of the single shingles of their leading parts.

The size that separates the two is the largest at which enumerating pairs costs
no more rows than scanning lists, given the mean list length of the corpus.

A list is never expanded into all its pairs.  Its members are first compared
with its most typical member alone; only lists that still hold several
components are compared further, among members of similar sizes.

Near copies share most of their keys.  A pair of them is not made at a key if
both have one of the few keys before it in common, for then it was made there;
at the first key that they share it always is.

Texts are read again only for pairs that exact bounds leave open.  Each set has
a bitmap of parities, one bit for each of 512 slots of shingles; sets differ in
at least as many shingles as their bitmaps differ in bits.  Pairs that pass are
compared by bitmaps that grow with the sets.  And the Jaccard distance is a
metric, so the distances of a similar pair to the typical member differ by no
more than the allowed distance.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.components import connected_components
from loglens.llm.rolling import U64, distinct, mix, shingle_sets
from loglens.llm.storage import KeyFilter, released, stored

#: Shingle counts are kept in this many slots, whatever the size of the corpus.
COUNT_SLOTS = 1 << 20
COUNT_PARTS = 64
SAMPLED_SHINGLES = 4096
PARITY_BITS = 512
#: Slots per shingle of the bitmaps that decide whether two texts are read, at least.
SKETCH_SLOTS = 4
#: How many keys before a shared one are looked at for another shared one.
KEYS_BEFORE = 4


class _ShingleSample:
    """The ``SAMPLED_SHINGLES`` distinct shingles of smallest hash, with exact counts."""

    def __init__(self):
        self.hashes, self.counts = np.zeros(0, U64), np.zeros(0, np.int64)

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        if len(self.hashes) == SAMPLED_SHINGLES:
            near = hashes <= self.hashes[-1]
            hashes, counts = hashes[near], counts[near]
        hashes, at = np.unique(np.concatenate([self.hashes, hashes]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([self.counts, counts]), len(hashes)).astype(np.int64)
        self.hashes, self.counts = hashes[:SAMPLED_SHINGLES], counts[:SAMPLED_SHINGLES]


def _shingle_counts(texts: DataFrame, width: int) -> tuple[np.ndarray, float]:
    """Texts per shingle slot, and the mean number of texts that share a shingle."""

    def count(batches):
        counts, sample = np.zeros(COUNT_SLOTS, np.int64), _ShingleSample()
        for batch in released(batches):
            found = [np.zeros(0, U64), *shingle_sets(batch["text"], width)]
            for k in range(0, len(found), 1000):
                hashes = np.concatenate(found[k : k + 1000])
                counts += np.bincount(hashes >> U64(44), minlength=COUNT_SLOTS)
                sample.add(hashes, np.ones(len(hashes), np.int64))
        yield from rows(counts.reshape(COUNT_PARTS, -1), sample)

    def rows(parts, sample):
        yield pa.RecordBatch.from_pydict(
            {
                "part": pa.array([*range(COUNT_PARTS), -1], pa.int32()),
                "counts": pa.array([*(x.tobytes() for x in parts), sample.counts.tobytes()], pa.binary()),
                "hashes": pa.array([*[b""] * COUNT_PARTS, sample.hashes.tobytes()], pa.binary()),
            }
        )

    def merge(batches):
        totals, sample = {}, _ShingleSample()
        for batch in released(batches):
            for part, counts, hashes in zip(*(batch[c].to_pylist() for c in ("part", "counts", "hashes")), strict=True):
                counts = np.frombuffer(counts, np.int64)
                if part < 0:
                    sample.add(np.frombuffer(hashes, U64), counts)
                else:
                    totals[part] = totals.get(part, 0) + counts
        if sample.hashes.size:
            totals[-1] = sample.counts
        yield pa.RecordBatch.from_pydict(
            {
                "part": pa.array(list(totals), pa.int32()),
                "counts": pa.array([x.tobytes() for x in totals.values()], pa.binary()),
                "hashes": pa.array([b""] * len(totals), pa.binary()),
            }
        )

    schema = "part int, counts binary, hashes binary"
    merged = texts.select("text").mapInArrow(count, schema).repartition(16, "part").mapInArrow(merge, schema).collect()
    parts = {row.part: np.frombuffer(row.counts, np.int64) for row in merged}
    sampled = parts.pop(-1, np.ones(1, np.int64))
    counts = np.concatenate([parts.get(k, np.zeros(COUNT_SLOTS // COUNT_PARTS, np.int64)) for k in range(COUNT_PARTS)])
    return counts, float(sampled.mean())


def _least_overlap(size: int, percent: int) -> int:
    """The shingles that a set of ``size`` shares at least with any similar set."""
    return -(-percent * size // 100)


def subset_boundary(mean_list: float, percent: int) -> int:
    """The largest set size for which pairs of leading shingles cost no more rows than inverted lists."""
    size = 1
    while True:
        single = size + 1 - _least_overlap(size + 1, percent) + 1
        if math.comb(single + 1, 2) > single * mean_list:
            return size
        size += 1


def _keys(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Per text its node, set size, how typical its shingles are, and its join keys (once per batch for equal texts)."""
    counts, mean_list = _shingle_counts(texts, width)
    boundary = subset_boundary(mean_list, percent)
    shared = texts.sparkSession.sparkContext.broadcast(np.minimum(counts, (1 << 20) - 1).astype(np.uint32))

    def keys(hashes):
        size = len(hashes)
        if not size:
            return 0, hashes
        often = shared.value[hashes >> U64(44)]
        typical = int(1000 * np.log2(often + 1.0).mean())
        order = np.argsort(often.astype(U64) << U64(44) | hashes >> U64(20), kind="stable")
        lead = size - _least_overlap(size, percent) + 1
        out = []
        if size == 1 or 100 * size >= percent * (boundary + 1):
            out.append(hashes[order[:lead]])
        if 1 < size <= boundary:
            ranked = hashes[order[: lead + 1]]
            i, j = np.triu_indices(len(ranked), 1)
            out.append(mix(ranked[i] * U64(3) + ranked[j]))
        return typical, np.concatenate(out)

    def describe(batches):
        for batch in released(batches):
            nodes, seen = batch["node"].to_pylist(), {}
            sizes, typical, found, parities = [], [], [], []
            for node, hashes in zip(nodes, shingle_sets(batch["text"], width), strict=True):
                if node not in seen:
                    odd = np.bincount(hashes & U64(PARITY_BITS - 1), minlength=PARITY_BITS) & 1
                    parities.append(np.packbits(odd.astype(np.uint8)).view(np.int64).tolist())
                    seen[node], own = keys(hashes)
                    found.append(own.view(np.int64))
                else:
                    parities.append(None)
                    found.append(np.zeros(0, np.int64))
                sizes.append(len(hashes))
                typical.append(seen[node])
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found) if found else np.zeros(0, np.int64)))
            parity = pa.array(parities, pa.list_(pa.int64()))
            columns = [batch["id"], batch["node"], pa.array(sizes, pa.int64()), pa.array(typical, pa.int32()), parity, lists]
            yield pa.RecordBatch.from_arrays(columns, ["id", "node", "n_shingles", "typical", "parity", "keys"])

    schema = T.StructType(
        [
            texts.schema["id"],
            T.StructField("node", T.LongType()),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("typical", T.IntegerType()),
            T.StructField("parity", T.ArrayType(T.LongType())),
            T.StructField("keys", T.ArrayType(T.LongType())),
        ]
    )
    return texts.select("id", "node", "text").mapInArrow(describe, schema)


def _other(sets: DataFrame) -> DataFrame:
    """``sets`` as the second side of a pair."""
    return sets.select(*(F.col(c).alias(f"other_{c}") for c in sets.columns))


def _may_be_similar(percent: int) -> Column:
    """Whether the sizes and parity bitmaps of two sets leave it open that they are similar."""
    words = (F.bit_count(F.col(f"parity_{k}").bitwiseXOR(F.col(f"other_parity_{k}"))) for k in range(PARITY_BITS // 64))
    differing = F.greatest(reduce(Column.__add__, words), F.abs(F.col("size") - F.col("other_size")))
    return differing * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent)


def _sketch(hashes: np.ndarray) -> bytes:
    """The parity of a set's shingles in each of at least ``SKETCH_SLOTS`` slots for each."""
    slots = max(PARITY_BITS, 1 << (SKETCH_SLOTS * len(hashes) - 1).bit_length()) if len(hashes) else PARITY_BITS
    odd = np.bincount(hashes & U64(slots - 1), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _sketched_difference(one: bytes, two: bytes) -> int:
    """A number of shingles that two sets differ in at least."""
    short, long = sorted((np.frombuffer(one, np.uint8), np.frombuffer(two, np.uint8)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(long.reshape(-1, len(short))) ^ short).sum())


def _with_both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """``pairs`` (a, b) with ``column`` of both nodes."""
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def _texts_of(pairs: DataFrame, texts: DataFrame, name: str = "text", kind: str = "string", describe=lambda texts: texts) -> DataFrame:
    """A row for each node of ``pairs``, with its text or what ``describe`` makes of it, as column ``name``."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    several = KeyFilter(nodes)

    def pick(batches):
        for batch in released(batches):
            batch = several.pick(batch, "node")
            yield pa.RecordBatch.from_arrays([batch["node"], describe(batch["text"])], ["node", name])

    rows = texts.select("node", "text").mapInArrow(pick, f"node long, {name} {kind}").join(nodes.distinct(), "node", "left_semi")
    return rows.groupBy("node").agg(F.first(name).alias(name))


def _compared(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``pairs`` (a, b) with the sizes of the intersection and the union of their shingle sets.

    Both are null where the sketches rule out that the pair is similar.  ``nearest`` is a distance that the pair has
    at least.
    """

    def sketch(column):
        return pa.array([len(x).to_bytes(8, "little") + _sketch(x) for x in shingle_sets(column, width)], pa.binary())

    def rule_out(batches):
        for batch in released(batches):
            nearest, differing = [], []
            for one, two in zip(batch["sketch_a"].to_pylist(), batch["sketch_b"].to_pylist(), strict=True):
                size = int.from_bytes(one[:8], "little") + int.from_bytes(two[:8], "little")
                least = _sketched_difference(one[8:], two[8:])
                nearest.append(2 * least / (size + least))
                differing.append(least * (100 + percent) > size * (100 - percent))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(nearest), pa.array(differing)], ["a", "b", "nearest", "differing"])

    def compare(batches):
        known: dict[int, np.ndarray] = {}
        for batch in released(batches):
            known.clear()
            for side in "ab":
                nodes = batch[side].to_pylist()
                first = [k for k, node in enumerate(nodes) if node not in known and not known.update({node: None})]
                sets = shingle_sets(batch[f"text_{side}"].take(pa.array(first, pa.int64())), width)
                known.update(zip((nodes[k] for k in first), sets, strict=True))
            common, union = [], []
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
                x, y = known[a], known[b]
                both = len(x) + len(y) - len(distinct(np.concatenate([x, y])))
                common.append(both)
                union.append(len(x) + len(y) - both)
            columns = [batch["a"], batch["b"], pa.array(common, pa.int64()), pa.array(union, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "common", "total"])

    pairs = stored(pairs, "open-pairs")
    sketches = _texts_of(pairs, texts, "sketch", "binary", sketch)
    judged = _with_both(pairs, sketches, "sketch").mapInArrow(rule_out, "a long, b long, nearest double, differing boolean")
    judged = stored(judged, "judged-pairs")
    close = judged.where("not differing").select("a", "b")
    read = _with_both(close, stored(_texts_of(close, texts), "paired-texts"), "text")
    read = read.mapInArrow(compare, "a long, b long, common long, total long")
    far = judged.where("differing").select("a", "b", F.lit(None).cast("long").alias("common"), F.lit(None).cast("long").alias("total"), "nearest")
    return read.withColumn("nearest", 1 - F.col("common") / F.col("total")).union(far)


def link_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """Group texts linked by a shingle-set similarity of ``percent`` or more.

    Returns one row per input row: ``id_column``, ``n_shingles`` (distinct
    shingles of ``width`` words, A-Z lower-cased), ``component_id``, the smallest
    id reachable over links, its own included, and ``text_hash``.  A text with fewer
    words has its whole word sequence as its one shingle.  Null, empty and
    blank texts have no shingles and link with nothing.  Repeated ids keep
    their rows and join the same groups as their texts.  A null id counts as
    larger than any other.  Other columns are ignored; no rows give no rows.

    Equal texts are one node of the link graph, named by a 64-bit hash, and
    shingles are compared by 64-bit hashes.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.select("id", F.xxhash64("text").alias("node"), "text")
    described = stored(_keys(texts, width, percent), "shingle-keys")

    by_key = Window.partitionBy("key")
    lists = (
        described.select(F.explode("keys").alias("key"), "node", "typical")
        .withColumn("centre", F.first("node").over(by_key.orderBy(F.desc("typical"), "node")))
        .withColumn("varied", F.max("node").over(by_key) != F.min("node").over(by_key))
        .where("varied")
    )
    lists = stored(lists.select("key", "node", "centre"), "shared-keys")
    near = f"100 * common >= {int(percent)} * total"
    words = [F.col("parity")[k].alias(f"parity_{k}") for k in range(PARITY_BITS // 64)]
    bitmaps = described.where("parity is not null").groupBy("node").agg(F.first("n_shingles").alias("size"), F.first("parity").alias("parity"))
    bitmaps = bitmaps.join(lists.select("node").distinct(), "node", "left_semi").select("node", "size", *words)
    bitmaps = stored(bitmaps, "parity-bitmaps")

    spokes = lists.where("node != centre").select("node", F.col("centre").alias("other_node")).distinct()
    spokes = spokes.join(bitmaps, "node").join(_other(bitmaps), "other_node").where(_may_be_similar(percent))
    spokes = spokes.select(F.col("node").alias("a"), F.col("other_node").alias("b"))
    spokes = stored(_compared(spokes, texts, width, percent), "compared")
    grouped = connected_components(spokes.where(near))

    # Pairs with the typical member are settled.  What is left: lists whose other members are not all in one component.
    farthest = F.coalesce(1 - F.col("common") / F.col("total"), F.lit(1.0)).alias("farthest")
    known = spokes.select(F.col("a").alias("node"), F.col("b").alias("centre"), "nearest", farthest)
    placed = (
        lists.where("node != centre")
        .distinct()
        .join(grouped, "node", "left")
        .select("key", "node", "centre", F.coalesce("component", "node").alias("component"))
    )
    open_keys = placed.groupBy("key").agg((F.min("component") != F.max("component")).alias("open")).where("open").select("key")
    # The distance to the typical member is unknown where the bitmaps ruled that pair out.
    rest = placed.join(open_keys, "key").join(known, ["node", "centre"], "left").join(bitmaps, "node")
    before = Window.partitionBy("node").orderBy("key")
    rest = rest.withColumn("before", F.array(*(F.lag("key", k).over(before) for k in range(1, KEYS_BEFORE + 1))))
    # Sets of similar sizes are in one band of sizes or in two that follow each other.
    rest = rest.drop("centre").withColumn("band", F.floor(F.log("size") / math.log(100.1 / percent)))
    rest = stored(rest, "open-lists")
    larger = _other(rest).withColumn("band", F.explode(F.array(F.col("other_band"), F.col("other_band") - 1)))
    reach = 1 - percent / 100 + 1e-9
    pairs = rest.join(larger.withColumnRenamed("other_key", "key"), ["key", "band"]).where(
        (F.struct("size", "node") < F.struct("other_size", "other_node"))
        & (F.col("component") != F.col("other_component"))
        & F.coalesce((F.col("nearest") - F.col("other_farthest") <= reach) & (F.col("other_nearest") - F.col("farthest") <= reach), F.lit(True))
        & ~F.coalesce(F.arrays_overlap("before", "other_before"), F.lit(False))
        & _may_be_similar(percent)
    )
    pairs = pairs.select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()
    links = spokes.union(_compared(pairs, texts, width, percent)).where(near)
    nodes = connected_components(links)

    members = described.select("id", "node", "n_shingles").join(nodes, "node", "left")
    # Blank texts share a node but are linked with nothing; equal texts with words are one group.
    members = members.withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    least = members.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("id").alias("component_id"))
    return members.join(least, "group", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"), F.col("node").alias("text_hash")
    )


def keep_one_per_group(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """The rows of ``docs``, unchanged, with only the one of smallest id from each group of near-duplicates.

    Of rows that repeat that id and its text, one stays.  Texts without words are no duplicates and all stay.
    """
    links = link_near_duplicates(docs, id_column, text_column, width, percent).where("n_shingles > 0")
    links = stored(links.select(F.col(id_column).alias("id"), "component_id", "text_hash"), "duplicate-groups")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash"))
    groups = links.groupBy("component_id").agg(F.count("*").alias("members"), first.alias("first")).where("members > 1")
    grouped = links.join(groups, "component_id").select("text_hash", "first")
    # Names that the documents do not have.
    mark = "_" * (1 + max(map(len, docs.columns)))
    own, group, first_id, first_hash = (mark + x for x in ("own", "group", "id", "hash"))
    hashed = docs.withColumn(own, F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))))
    several = KeyFilter(grouped.select("text_hash"))
    firsts = grouped.select(F.col("text_hash").alias(group), F.col("first.id").alias(first_id), F.col("first.text_hash").alias(first_hash)).distinct()
    unsure = several.select(hashed, own).join(firsts, F.col(own) == F.col(group), "left")
    alone = unsure.where(F.col(group).isNull())
    chosen = unsure.where((F.col(own) == F.col(first_hash)) & F.col(id_column).eqNullSafe(F.col(first_id)))
    chosen = chosen.dropDuplicates([id_column, own])
    parts = several.select(hashed, own, keyed=False), alone, chosen
    return parts[0].select(docs.columns).union(parts[1].select(docs.columns)).union(parts[2].select(docs.columns))
