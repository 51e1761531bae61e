"""Byte-level byte-pair encoding against a given vocabulary, and decoding.

A text is split by the vocabulary's pattern, and each piece is merged on its own.
A segment tree over a piece's byte positions holds, at its root, the leftmost
pair of neighbouring tokens with the lowest rank.  A merge removes one position
and gives two pairs a new rank, each a point update of logarithmic cost, so a
piece of n bytes takes O(n log n) however long it is.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loglens.llm.storage import released

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Memory for encoded pieces that a worker remembers, what each takes besides its own bytes, and their greatest length.
REMEMBERED_BYTES, PIECE_OVERHEAD, REMEMBERED_CHARS = 80 << 20, 200, 64
_NO_PAIR = 1 << 62


def parse_ranks(rank_lines: bytes) -> dict[bytes, int]:
    """The content of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.strip().splitlines())}


def _broadcast_ranks(df: DataFrame, rank_file: str):
    """A vocabulary file has about a megabyte, whatever the corpus."""
    return df.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank_of = len(piece), ranks.get
    leaves = 1 << (n - 1).bit_length()
    ends = list(range(1, n + 1))  # where the token at each live position ends; the next token starts there
    starts = list(range(-1, n))  # for each end, where the token before it starts
    # A key orders by rank, then position, so the least key is the leftmost pair of minimum rank.
    tree = [_NO_PAIR] * (2 * leaves)
    for i in range(n - 1):
        rank = rank_of(piece[i : i + 2])
        if rank is not None:
            tree[leaves + i] = rank << 32 | i
    for node in range(leaves - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b

    while (least := tree[1]) != _NO_PAIR:
        i = least & 0xFFFFFFFF
        gone = ends[i]
        stop = ends[i] = ends[gone]
        starts[stop] = i
        rank = rank_of(piece[i : ends[stop]]) if stop < n else None
        updates = [(gone, _NO_PAIR), (i, _NO_PAIR if rank is None else rank << 32 | i)]
        if i:
            before = starts[i]
            rank = rank_of(piece[before:stop])
            updates.append((before, _NO_PAIR if rank is None else rank << 32 | before))
        for at, key in updates:
            node = leaves + at
            tree[node] = key
            while node > 1:
                other = tree[node ^ 1]
                if other < key:
                    key = other
                node >>= 1
                if tree[node] == key:
                    break
                tree[node] = key
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return out


class ByteBpe:
    """Encodes and decodes with one vocabulary and split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._pieces = regex.compile(pattern)
        self._tokens = {rank: token for token, rank in ranks.items()}
        # Pieces seen lately, and those seen before them.  When the first fill half the memory, the others are forgotten.
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._recent_bytes = 0

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        recent, out = self._recent, []
        for piece in self._pieces.findall(text):
            ids = recent.get(piece)
            if ids is None:
                ids = self._older.get(piece)
                if ids is None:
                    merged = merge_piece(piece.encode(), self._ranks)
                    ids = struct.pack(f"<{len(merged)}I", *merged)
                if len(piece) <= REMEMBERED_CHARS:
                    self._recent_bytes += len(piece) + len(ids) + PIECE_OVERHEAD
                    if self._recent_bytes > REMEMBERED_BYTES // 2:
                        self._older, self._recent, self._recent_bytes = recent, {}, 0
                        recent = self._recent
                    recent[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _tokenizer(pattern: str, rank_lines: bytes) -> ByteBpe:
    """One tokenizer per worker process, so that pieces stay known from task to task."""
    return ByteBpe(parse_ranks(rank_lines), pattern)


def encode_texts(docs: DataFrame, rank_file: str, text_column: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids`` (binary: little-endian unsigned 32-bit ids) and ``n_tokens`` to ``docs``.

    No special tokens are recognised; their strings are ordinary text.  A null or empty text has no
    tokens.  Columns of these two names are replaced.  The vocabulary needs a token for every byte.
    """
    docs = docs.drop("token_ids", "n_tokens")
    vocabulary = _broadcast_ranks(docs, rank_file)
    schema = T.StructType([*docs.schema, T.StructField("token_ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())])

    def encode(batches):
        tokenizer = _tokenizer(pattern, vocabulary.value)
        for batch in released(batches):
            ids = [tokenizer.encode(text.as_py() or "") for text in batch[text_column]]
            columns = [*batch.columns, pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, rank_file: str, ids_column: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``ids_column`` stand for; null ids give no bytes."""
    encoded = encoded.drop("decoded")
    vocabulary = _broadcast_ranks(encoded, rank_file)
    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())])

    def decode(batches):
        tokenizer = _tokenizer(pattern, vocabulary.value)
        for batch in released(batches):
            ids = (x.as_py() or b"" for x in batch[ids_column])
            decoded = [tokenizer.decode(struct.unpack(f"<{len(x) // 4}I", x)) for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], schema.names)

    return encoded.mapInArrow(decode, schema)

