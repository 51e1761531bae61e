"""Vectorised 64-bit hashes of byte spans, words and word shingles over Arrow text columns.

A text column is read as its UTF-8 bytes, a block of whole texts at a time.
With ``P[i]`` the sum of ``code(byte_j) * BASE**j`` over ``j < i`` (modulo
2**64), the hash of any span follows from two entries of ``P``, so a span of
any length costs the same.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C13)
#: Small enough for a block's arrays to stay in a core's cache.
BLOCK_BYTES = 1 << 17
U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finaliser)."""
    x = x.astype(U64, copy=True)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
#: The same codes with A-Z read as a-z.
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]
#: Space and the controls from tab to carriage return separate words.
IS_WORD_BYTE = np.ones(256, bool)
IS_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False

_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n."""
    if len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, step in (("up", BASE), ("down", U64(pow(int(BASE), -1, 1 << 64)))):
            steps = np.full(size, step, U64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=U64)
    return _powers["up"], _powers["down"]


class SpanHashes:
    """Hashes of spans of one byte array."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, U64)
        np.cumsum(codes[data] * up[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def every(self, width: int) -> np.ndarray:
        """The hash of each span of ``width`` bytes, by its start."""
        n = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n])


def text_blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole texts: (first row, bytes, offsets of the texts in them)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a block of texts start and end; words are runs of bytes other than white space."""
    words = IS_WORD_BYTE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = ~words[:-1], ~words[1:]
    return np.flatnonzero(words & (before | edge[:-1])), np.flatnonzero(words & (after | edge[1:])) + 1


def shingle_lists(column: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """For each text, the hashes of its ``width``-word shingles in text order.

    Letters from A to Z are lower-cased.  A text with fewer words has one
    shingle, the whole sequence; a text without words has none.
    """
    factors = mix(np.arange(7, 7 + width, dtype=U64)) | U64(1)
    for _, data, offsets in text_blocks(column):
        starts, ends = word_spans(data, offsets)
        hashes = SpanHashes(data, LOWER_CODES)(starts, ends)
        first = np.searchsorted(starts, offsets)
        full = max(0, len(hashes) - width + 1)
        joined = np.zeros(full, U64)
        for k in range(width):
            joined += hashes[k : k + full] * factors[k]
        joined = mix(joined)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= width:
                yield joined[a : b - width + 1]
            elif b > a:
                yield mix(np.array([(hashes[a:b] * factors[: b - a]).sum(dtype=U64) + U64(b - a)], U64))
            else:
                yield np.zeros(0, U64)


def shingle_sets(column: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """For each text, its distinct shingle hashes in ascending order."""
    return map(distinct, shingle_lists(column, width))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]
