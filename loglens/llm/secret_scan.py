"""Credentials in texts, found through an inverted index of character trigrams.

Each rule's regular expression is read once to derive the trigrams that any match
must contain, as a Boolean query: consecutive literals must all occur, branches
are alternatives.  A block of texts is indexed by those trigrams, postings are
intersected and united as the query says, and only the remaining texts are searched
with the expression itself.  Rules without a mandatory trigram search every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as op
from re import _parser as syntax

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loglens.llm.rolling import text_blocks


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("api_token", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("signed_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

#: A query is a trigram, None (always true), or ("and" | "or", parts).
Query = str | tuple[str, tuple] | None


def trigram_query(pattern: str) -> Query:
    """What lower-cased trigrams a text must have for ``pattern`` to match it."""
    return _query(syntax.parse(pattern))


def _query(items) -> Query:
    parts, literals = [], ""
    for code, value in [*items, (None, None)]:
        if code is op.LITERAL and value < 128:
            literals += chr(value).lower()
            continue
        parts += [literals[k : k + 3] for k in range(len(literals) - 2)]
        literals = ""
        if code is op.SUBPATTERN:
            parts.append(_query(value[-1]))
        elif code is op.BRANCH:
            choices = tuple(_query(x) for x in value[1])
            parts.append(None if None in choices else ("or", choices))
        elif code in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0]:
            parts.append(_query(value[2]))
    parts = [x for x in parts if x is not None]
    return ("and", tuple(parts)) if parts else None


def _trigrams(query: Query) -> set[str]:
    if query is None or isinstance(query, str):
        return {query} - {None}
    return set().union(*map(_trigrams, query[1]))


class _Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for rule in rules]
        self.trigrams = sorted(set().union(*(_trigrams(query) for *_, query in self.rules)))
        self.number = np.zeros(1 << 24, np.uint8 if len(self.trigrams) < 256 else np.uint16)
        for k, (a, b, c) in enumerate((x.encode() for x in self.trigrams), 1):
            self.number[a << 16 | b << 8 | c] = k

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """For each trigram, which texts of the block have it."""
        lower = np.where((data > 64) & (data < 91), data + 32, data).astype(np.int32)
        numbers = self.number[lower[:-2] << 16 | lower[1:-1] << 8 | lower[2:]] if len(data) > 2 else np.zeros(0, np.uint8)
        at = np.flatnonzero(numbers)
        table = np.zeros((len(self.trigrams) + 1, len(offsets) - 1), bool)
        table[numbers[at], np.searchsorted(offsets, at, "right") - 1] = True
        return dict(zip(self.trigrams, table[1:], strict=True))

    def scan(self, column: pa.Array) -> list[list[dict]]:
        found: list[list[tuple]] = [[] for _ in range(len(column))]
        for row, data, offsets in text_blocks(column):
            postings, everything = self.postings(data, offsets), np.ones(len(offsets) - 1, bool)

            def holds(query: Query, postings=postings, everything=everything) -> np.ndarray:
                if query is None:
                    return everything
                if isinstance(query, str):
                    return postings[query]
                return (np.logical_and if query[0] == "and" else np.logical_or).reduce([holds(x) for x in query[1]])

            texts = column.slice(row, len(offsets) - 1).to_pylist()
            for order, (rule, pattern, query) in enumerate(self.rules):
                for k in np.flatnonzero(holds(query)).tolist():
                    for match in pattern.finditer(texts[k] or ""):
                        if match.end(rule.group) - match.start(rule.group) >= rule.least:
                            found[row + k].append((match.start(), order, match.end()))
        return [[{"kind": self.rules[order][0].kind, "start": a, "end": b} for a, order, b in sorted(spans)] for spans in found]


def find_secrets(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets`` to ``docs``: an array of (kind, start, end), ordered by start, then by rule.

    Positions count code points, the end exclusive.  Matches of one rule never overlap; those of
    different rules may.  Null, empty and clean texts have an empty array.  A column named ``secrets``
    is replaced; all others stay.
    """
    docs = docs.drop("secrets")
    fields = [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
    schema = T.StructType([*docs.schema, T.StructField("secrets", T.ArrayType(T.StructType(fields)))])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        scanner = _Scanner(rules)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scanner.scan(batch[text_column]), kind)], schema.names)

    return docs.mapInArrow(scan, schema)
