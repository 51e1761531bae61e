"""Stretches of a text that repeat a short sequence of words over and over.

A run is a stretch of words that equals itself shifted by its period, holds the period at least four times, and
cannot be extended.  Such runs come from generators stuck in a loop, copied table rows or keyword stuffing.

They are found as maximal pairs: two places of a text from which the same words follow, and where neither the words
before nor those after the common part agree.  If the places are close enough for the common part to overlap itself,
the pair spans exactly one run, so no run needs to be extended or looked for again.

The pairs are read off the tree of common prefixes.  Its nodes are intervals of the sorted suffixes, taken from the
longest common part to the shortest.  Each node lists its places in text order along with the class of each, the word
to its left.  Where two nodes of more than one class merge, only places that become neighbours in the text can span a
run: a place between them would show a shorter period, whose pair has a longer common part.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loglens.llm.rolling import U64, SpanHashes, mix, text_blocks, word_spans

#: A run has at least so many words, and so many times its period.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: The two places of a run's pair have at least this many words in common.
LEAST_COMMON = LEAST_WORDS - 1
RUN = T.StructType([T.StructField(x, T.LongType()) for x in ("start", "length", "period")])


def _sorted_suffixes(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The places whose next ``LEAST_COMMON`` words occur twice in their text, ordered by text and all that follows.

    ``words`` has ``LEAST_COMMON`` unique entries after each text.
    """
    n = len(words) - LEAST_COMMON
    codes = mix(text[:n].astype(U64))
    for k in range(LEAST_COMMON):
        codes = mix(codes + words[k : k + n])
    order = np.argsort(codes)
    same = np.zeros(n + 1, bool)
    same[1:-1] = codes[order[1:]] == codes[order[:-1]]
    shared = np.sort(order[same[1:] | same[:-1]])
    if not len(shared):
        return shared
    # Behind a shared place may be one that is not; it only takes part in the order.
    places = np.union1d(shared, shared + LEAST_COMMON)
    places = places[places < n]
    rank = np.full(len(words), -1, np.int64)
    keys = [words[places + k] for k in reversed(range(LEAST_COMMON))] + [text[places]]
    width = LEAST_COMMON
    while True:
        order = np.lexsort(keys)
        new = np.zeros(len(places), bool)
        for key in keys:
            new[1:] |= key[order[1:]] != key[order[:-1]]
        rank[places[order]] = np.cumsum(new)
        if new[1:].all():
            break
        keys = [rank[np.minimum(places + width, len(rank) - 1)], rank[places]]
        width *= 2
    inside = np.zeros(len(words), bool)
    inside[shared] = True
    ordered = places[order]
    return ordered[inside[ordered]]


def _common_words(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many words each place has in common with the one before it in ``places``; 0 for the first."""
    hashes = SpanHashes(np.arange(len(words)), words)
    one, two = places[:-1], places[1:]
    common = np.zeros(len(one), np.int64)
    for step in (1 << k for k in reversed(range(len(words).bit_length()))):
        longer = common + step
        fits = np.flatnonzero(np.maximum(one, two) + longer <= len(words))
        a, b, size = one[fits], two[fits], longer[fits]
        equal = fits[hashes(a, a + size) == hashes(b, b + size)]
        common[equal] = longer[equal]
    return np.concatenate([[0], common])


def _pairs(places: np.ndarray, common: np.ndarray, left: np.ndarray) -> list[tuple[int, int, int]]:
    """The runs (start, length, period) that maximal pairs of ``places`` span."""
    runs = []
    merges = np.flatnonzero(common >= LEAST_COMMON)
    merges = merges[np.argsort(-common[merges], kind="stable")]
    place, classes = places.tolist(), left[places].tolist()
    # A node is an interval of places: its other end, its places in text order, and their class if all have the same.
    other_end, listed, shared_class = list(range(len(place))), [[x] for x in place], classes
    for k, size in zip(merges.tolist(), common[merges].tolist(), strict=True):
        first, last = other_end[k - 1], other_end[k]
        large, small = listed[first], listed[k]
        if len(large) < len(small):
            large, small = small, large
        if shared_class[first] is None or shared_class[first] != shared_class[k]:
            shared_class[first] = None
            for at, x in enumerate(small):
                near = bisect_left(large, x)
                if near and (not at or small[at - 1] < large[near - 1]):
                    _span(large[near - 1], x, size, left, runs)
                if near < len(large) and (at + 1 == len(small) or small[at + 1] > large[near]):
                    _span(x, large[near], size, left, runs)
        for x in small:
            insort(large, x)
        listed[first], listed[k] = large, None if k != first else large
        other_end[first], other_end[last] = last, first
    return runs


def _span(one: int, two: int, common: int, left: np.ndarray, runs: list) -> None:
    """Add the run that two neighbouring places span, if they are close enough and differ to the left."""
    period = two - one
    if common + period >= max(LEAST_WORDS, LEAST_PERIODS * period) and left[one] != left[two]:
        runs.append((one, common + period, period))


def find_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[list[list[tuple[int, int, int]]], np.ndarray, np.ndarray]:
    """The runs of each text of a block, and the bytes and offsets of the texts without their repetitions."""
    starts, ends = word_spans(data, offsets)
    first = np.searchsorted(starts, offsets)
    texts = len(offsets) - 1
    text = np.repeat(np.arange(texts), np.diff(first))
    # Unique entries between the texts keep common parts inside them.
    at = np.arange(len(starts)) + LEAST_COMMON * (text + 1)
    words = mix(np.arange(len(starts) + LEAST_COMMON * (texts + 1), dtype=U64) + U64(1 << 63))
    words[at] = SpanHashes(data)(starts, ends)
    owner = np.full(len(words), texts)
    owner[at] = text
    places = _sorted_suffixes(words, owner)
    runs = [[] for _ in range(texts)]
    kept = np.ones(len(starts), bool)
    if len(places):
        left = np.concatenate([words[:1], words[:-1]]).view(np.int64)
        for start, length, period in sorted(_pairs(places, _common_words(words, places), left)):
            of = int(owner[start])
            word = start - LEAST_COMMON * (of + 1)
            runs[of].append((word - int(first[of]), length, period))
            kept[word + period : word + length] = False

    number = np.flatnonzero(kept)
    followed = np.zeros(len(number), bool)
    followed[:-1] = text[number[1:]] == text[number[:-1]]
    joined = data.copy()
    joined[ends[number[followed]]] = 32
    edges = np.zeros(len(data) + 2, np.int64)
    np.add.at(edges, starts[number], 1)
    np.add.at(edges, ends[number] + followed, -1)
    inside = np.cumsum(edges)[: len(data)] > 0
    upto = np.concatenate([[0], np.cumsum(inside)])
    return runs, joined[inside], upto[offsets]


def collapse_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to ``docs``, in place of columns of these names.

    ``runs`` lists the runs of a text by start, then period: ``start`` (number of the first word, from 0), ``length``
    and ``period``, in words.  Words are separated by white space and compared byte for byte.  ``collapsed`` has the
    words of the text joined by one space, where of each run only the first period is left.  Null, empty and blank
    texts have no runs and an empty ``collapsed``.  A text must fit into a task's memory several times over; the time
    grows little faster than its length, however often it repeats itself.
    """
    docs = docs.drop("runs", "collapsed")
    schema = T.StructType([*docs.schema, T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])

    def collapse(batches):
        for batch in batches:
            runs, parts, sizes = [], [], [np.zeros(1, np.int64)]
            for _, data, offsets in text_blocks(batch[text_column]):
                found, joined, bounds = find_runs(data, offsets)
                runs += found
                parts.append(joined)
                sizes.append(np.diff(bounds))
            values = np.concatenate([np.zeros(0, np.uint8), *parts])
            bounds = np.cumsum(np.concatenate(sizes))
            texts = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(bounds), pa.py_buffer(values)).cast(pa.string())
            columns = zip(*(run for found in runs for run in found), strict=True)
            columns = [pa.array(x, pa.int64()) for x in columns] or [pa.array([], pa.int64())] * 3
            lists = pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, runs)]).astype(np.int32), pa.StructArray.from_arrays(columns, RUN.names)
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, texts], schema.names)

    return docs.mapInArrow(collapse, schema)
