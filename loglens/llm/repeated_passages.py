"""Removal of long byte strings that occur more than once in a corpus.

A sorted suffix array of the corpus would show every repeated string, but it
has an entry for each byte.  Here only strings that can repeat are sorted:

1. Every string of ``length`` bytes is represented by its *anchor*, the
   leftmost of its 32-byte grams with the smallest hash.  Equal strings have
   equal anchors, and one gram serves as anchor for a run of about 85 strings.
2. The bytes under such a run form a *span*.  Where anchor and span occur twice,
   the whole span repeats.  Where an anchor occurs once, none of its strings does.
3. The spans that share an anchor but differ are sorted by bucket-pointer
   refinement: strings start in buckets by their first quarter, and a bucket
   is refined by sorting on the bucket identifiers at later offsets.  Strings
   alone in their bucket are done; the others reuse their refined buckets in
   the next step.  Strings that share a bucket at the end repeat.

Strings are compared by 64-bit hashes and never cross texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.rolling import U64, SpanHashes, mix, text_blocks
from loglens.llm.storage import KeyFilter, stored

GRAM = 32
#: Bytes of spans that are refined together at least.
REFINED_BYTES = 1 << 21
SPAN_SCHEMA = "anchor long, span long, node long, start int, stop int, copies int"


def _anchored_spans(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The runs of ``length``-byte strings with one anchor: anchor hash, span hash, first and last byte of the span."""
    hashes = SpanHashes(data)
    grams = hashes.every(GRAM)
    width = length - GRAM + 1
    # The upper half orders grams by hash; the lower half lets the leftmost win.
    ranked = np.full(-(-len(grams) // width) * width, np.iinfo(U64).max, U64)
    ranked[: len(grams)] = grams >> U64(32) << U64(32) | np.arange(len(grams), dtype=U64)
    rows = ranked.reshape(-1, width)
    up_to = np.minimum.accumulate(rows, axis=1).ravel()
    onward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    strings = len(grams) - width + 1
    anchors = np.minimum(onward[:strings], up_to[width - 1 : width - 1 + strings]) & U64(0xFFFFFFFF)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    stop = np.concatenate([first[1:], [strings]]) + length - 1
    return grams[anchors[first].astype(np.int64)], hashes(first, stop), first, stop


def _merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals as maximal disjoint ones."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]]) if len(starts) else np.zeros(0, bool)
    last = np.concatenate([new[1:], [True]]) if len(starts) else new
    return starts[new], reach[last]


def _spans(texts: DataFrame, length: int) -> DataFrame:
    def spans(batches):
        for batch in batches:
            nodes = batch["node"].to_numpy(zero_copy_only=False)
            seen, row_of, copies = np.unique(nodes, return_index=True, return_counts=True)
            count_of = dict(zip(row_of.tolist(), copies.tolist(), strict=True))
            found = []
            for row, data, offsets in text_blocks(batch["text"]):
                for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True), row):
                    if k not in count_of or b - a < length:
                        continue
                    anchor, span, start, stop = _anchored_spans(data[a:b], length)
                    # Spans that recur within the text: one goes on as a partner for other texts, all are covered.
                    _, first, at, times = np.unique(mix(anchor) + span, return_index=True, return_inverse=True, return_counts=True)
                    weight = np.minimum(times * count_of[k], 2)
                    again = times[at] > 1
                    if again.any():
                        lo, hi = _merged(start[again], stop[again])
                        own = mix(lo.astype(U64) + U64(int(nodes[k]) & (1 << 64) - 1))
                        found.append((own, own, np.full(len(lo), nodes[k]), lo, hi, np.full(len(lo), 2)))
                    found.append((anchor[first], span[first], np.full(len(first), nodes[k]), start[first], stop[first], weight))
            if found:
                columns = [np.concatenate(x) for x in zip(*found, strict=True)]
                kinds = [np.int64, np.int64, np.int64, np.int32, np.int32, np.int32]
                arrays = [pa.array(x.view(k) if x.dtype == U64 else x.astype(k)) for x, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["anchor", "span", "node", "start", "stop", "copies"])

    return texts.select("node", "text").mapInArrow(spans, SPAN_SCHEMA)


def _recurring(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers by sorted identifier, and which entries share their bucket."""
    _, at, sizes = np.unique(buckets, return_inverse=True, return_counts=True)
    return at, sizes[at] > 1


def repeated_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the ``length``-byte strings at ``starts`` occur there more than once."""
    quarter = -(-length // 4)
    grams = SpanHashes(data).every(quarter)
    alive, buckets = np.arange(len(starts)), grams[starts]
    for offset in (quarter, 2 * quarter, length - quarter):
        at, shared = _recurring(buckets)
        alive = alive[shared]
        buckets = mix(at[shared].astype(U64)) + grams[starts[alive] + offset]
    _, shared = _recurring(buckets)
    out = np.zeros(len(starts), bool)
    out[alive[shared]] = True
    return out


def _refined(spans: DataFrame, length: int) -> DataFrame:
    """Covered intervals of the spans (anchor, node, start, bytes) that come sorted by anchor."""

    def refine(table):
        nodes, begins = table["node"].to_numpy(), table["start"].to_numpy()
        parts = [np.frombuffer(x, np.uint8) for x in table["bytes"].to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
        runs = np.diff(offsets) - length + 1
        owner = np.repeat(np.arange(len(parts)), runs)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
        hit = repeated_strings(np.concatenate(parts), offsets[owner] + within, length)
        owner, within = owner[hit], within[hit]
        new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (within[1:] != within[:-1] + 1)]) if len(owner) else hit[:0]
        last = np.concatenate([new[1:], [True]]) if len(owner) else new
        own = owner[new]
        columns = [nodes[own], (begins[own] + within[new]).astype(np.int32), (begins[own] + within[last] + length).astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["node", "start", "stop"])

    def stream(batches):
        waiting, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            size += batch.nbytes
            if size >= REFINED_BYTES:
                table = pa.Table.from_batches(waiting)
                anchors = table["anchor"].to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor's spans may go on
                if cut:
                    yield refine(table.slice(0, cut))
                waiting = table.slice(cut).combine_chunks().to_batches()
                size = sum(x.nbytes for x in waiting) if cut else 0
        if waiting:
            yield refine(pa.Table.from_batches(waiting))

    return spans.mapInArrow(stream, "node long, start int, stop int")


def _cut_out(texts: DataFrame, work: DataFrame) -> DataFrame:
    """The bytes of the spans in ``work``; the spans of one text are as many as its length allows."""
    wanted = work.groupBy("node").agg(F.collect_list(F.struct("anchor", "start", "stop")).alias("spans"))

    def cut(batches):
        for batch in batches:
            for node, text, spans in zip(*(batch[c].to_pylist() for c in ("node", "text", "spans")), strict=True):
                data = text.encode()
                yield pa.RecordBatch.from_pydict(
                    {
                        "anchor": pa.array([x["anchor"] for x in spans], pa.int64()),
                        "node": pa.array([node] * len(spans), pa.int64()),
                        "start": pa.array([x["start"] for x in spans], pa.int32()),
                        "bytes": pa.array([data[x["start"] : x["stop"]] for x in spans], pa.binary()),
                    }
                )

    return texts.join(wanted, "node").mapInArrow(cut, "anchor long, node long, start int, bytes binary")


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200
) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` UTF-8 bytes which also starts anywhere else.

    Occurrences in the same text count, and so do overlapping ones.  All strings are judged on the
    input, so every occurrence goes.  Returns one row per input row: ``id_column``, ``n_bytes``,
    ``removed`` (the maximal removed byte ranges as ``start`` and exclusive ``stop``, in order) and
    ``kept`` (the remaining bytes; a cut may split a multi-byte character).  Null texts count as empty;
    texts under ``length`` bytes stay whole.  Repeated rows are copies of each other, whatever their
    ids, and lose their text if it is long enough.  Other columns are ignored; no rows give no rows.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.select("id", F.xxhash64("text").alias("node"), "text")

    by_span, by_anchor = Window.partitionBy("anchor", "span"), Window.partitionBy("anchor")
    spans = (
        _spans(texts, length)
        .repartition("anchor")
        .withColumn("copies", F.sum("copies").over(by_span))
        .withColumn("turn", F.row_number().over(by_span.orderBy("node", "start")))
        .withColumn("fewest", F.min("copies").over(by_anchor))
        .withColumn("differ", F.min("span").over(by_anchor) != F.max("span").over(by_anchor))
        .where("copies > 1 or differ")
        .withColumn("refine", F.expr("differ and fewest = 1 and turn = 1"))
    )
    spans = stored(spans.select("anchor", "node", "start", "stop", "copies", "refine"), "repeated-spans")

    work = spans.where("refine").select("anchor", "node", "start", "stop")
    sources = KeyFilter(work.select("node")).select(texts.select("node", "text"), "node")
    sources = sources.groupBy("node").agg(F.first("text").alias("text"))
    parts = _cut_out(sources, work).repartition("anchor").sortWithinPartitions("anchor")
    covered = spans.where("copies > 1").select("node", "start", "stop").union(_refined(parts, length))
    covered = covered.groupBy("node").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
    covered = stored(covered, "covered-ranges")

    touched = KeyFilter(covered.select("node"))
    joined = touched.select(texts, "node").join(covered, "node", "left").select("id", "text", "ranges")

    def remove(batches):
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, ranges in zip(batch["text"].to_pylist(), batch["ranges"].to_pylist(), strict=True):
                data = text.encode()
                starts, stops = (np.array([x[k] for x in ranges or []], np.int64) for k in ("start", "stop"))
                starts, stops = (x.tolist() for x in _merged(starts, stops))
                sizes.append(len(data))
                removed.append([{"start": a, "stop": b} for a, b in zip(starts, stops, strict=True)])
                kept.append(b"".join(data[a:b] for a, b in zip([0, *stops], [*starts, len(data)], strict=True)))
            ranges_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            columns = [batch["id"], pa.array(sizes, pa.int64()), pa.array(removed, ranges_type), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "removed", "kept"])

    ranges = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))
    schema = T.StructType(
        [texts.schema["id"], T.StructField("n_bytes", T.LongType()), T.StructField("removed", ranges), T.StructField("kept", T.BinaryType())]
    )
    untouched = touched.select(texts, "node", keyed=False).select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), F.array().cast(ranges).alias("removed"), F.encode("text", "UTF-8").alias("kept")
    )
    return joined.mapInArrow(remove, schema).union(untouched).withColumnRenamed("id", id_column)
