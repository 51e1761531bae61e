"""The language of a text, by prediction by partial matching.

Each language has a tree of byte contexts of up to ``ORDER`` bytes, with how often each byte followed each of them
in labelled texts.  The tree predicts a text's next byte from the longest context it knows.  If that context never
had this byte, the prediction pays for an escape and goes on with the context that is one byte shorter, where the
bytes already ruled out no longer count.  What all bytes of a text cost together, in bits, is how long the text
would be if it were compressed with that language's statistics; the language that makes it shortest is the answer.

The statistics are frozen after training, so a byte's cost depends on itself and the bytes before it alone.  Texts
can be cut anywhere, and equal stretches are priced once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.rolling import U64
from loglens.operators.ordering import top_n_per_group

#: Bytes of context.
ORDER = 4
#: Different texts that a language is learnt from, at most.
TRAINING_TEXTS = 400
#: Bytes that are priced at once.
STRETCH = 1 << 20
UNDETERMINED = "und"


def _text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and the last one ends."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _contexts(data: np.ndarray, offsets: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Each byte from ``start`` to ``stop`` as the lowest byte of a number that has the ``ORDER`` bytes before it above.

    Before a text stand zero bytes.
    """
    grams = data[start:stop].astype(U64)
    firsts = offsets[np.searchsorted(offsets, start - ORDER) : np.searchsorted(offsets, stop)]
    for back in range(1, ORDER + 1):
        before = np.zeros(stop - start, U64)
        since = max(0, start - back)
        taken = data[since : max(since, stop - back)]
        before[len(before) - len(taken) :] = taken
        for k in range(back):
            at = firsts + k
            before[at[(at >= start) & (at < stop)] - start] = 0
        grams |= before << U64(8 * back)
    return grams


class ContextTree:
    """How often each byte followed each context of 0 to ``ORDER`` bytes in the texts of one language."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        """``grams`` are distinct numbers as from ``_contexts``."""
        self._grams, self._bits, self._nodes, self._escape, self._below = [], [], [], [], []
        levels = []
        for order in range(ORDER + 1):
            own, at = np.unique(grams & U64((1 << 8 * (order + 1)) - 1), return_inverse=True)
            n = np.bincount(at, counts, len(own))
            nodes, node = np.unique(own >> U64(8), return_inverse=True)
            levels.append((own, n, nodes, node, np.bincount(node, n), np.bincount(node).astype(float)))
        for order, (own, n, nodes, node, total, kinds) in enumerate(levels):
            self._grams.append(own)
            self._bits.append(np.log2(n))
            self._nodes.append(nodes)
            self._escape.append((np.log2(total + kinds), np.log2(kinds)))
            if order:
                # In the shorter context, the bytes that this one knows are ruled out.
                lower = levels[order - 1]
                ruled_out = np.bincount(node, lower[1][np.searchsorted(lower[0], own & U64((1 << 8 * order) - 1))])
                above = np.searchsorted(lower[2], nodes & U64((1 << 8 * (order - 1)) - 1))
                kinds_left = lower[5][above] - kinds
                total_left = lower[4][above] - ruled_out + kinds_left
                self._below.append((np.log2(np.maximum(total_left, 1)), np.log2(np.maximum(kinds_left, 1))))
        self._unseen = np.log2(max(1, 256 - len(levels[0][0])))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """What the last byte of each gram costs after the bytes before it."""
        cost = np.zeros(len(grams))
        left, longer = np.arange(len(grams)), np.full(len(grams), -1)
        for order in range(ORDER, -1, -1):
            own = grams[left] & U64((1 << 8 * (order + 1)) - 1)
            node = _find(self._nodes[order], own >> U64(8))
            known, first = node >= 0, longer < 0
            total, kinds = (np.where(first, self._escape[order][k][node], 0.0) for k in (0, 1))
            if order < ORDER:
                for level, values in zip((total, kinds), self._below[order], strict=True):
                    level[~first] = values[longer[~first]]
            at = _find(self._grams[order], own)
            found = at >= 0
            cost[left] += np.where(known, total - np.where(found, self._bits[order][at], kinds), 0.0)
            left, longer = left[~found], np.where(known, node, -1)[~found]
        cost[left] += self._unseen
        return cost


def _find(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value is in the sorted array ``known``; -1 if it is not."""
    at = np.minimum(np.searchsorted(known, values), max(0, len(known) - 1))
    return np.where(known[at] == values, at, -1) if len(known) else np.full(len(values), -1)


class LanguageModel:
    """A context tree for each language."""

    def __init__(self, trees: dict[str, ContextTree]):
        self.languages = sorted(trees)
        self._trees = [trees[x] for x in self.languages]

    def text_bits(self, column: pa.Array) -> np.ndarray:
        """The length in bits of each text (row) under each language's statistics (column)."""
        data, offsets = _text_bytes(column)
        total = np.zeros((len(column), len(self._trees)))
        for start in range(0, len(data), STRETCH):
            stop = min(len(data), start + STRETCH)
            grams, at = np.unique(_contexts(data, offsets, start, stop), return_inverse=True)
            first, last = np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, stop)
            bounds = np.clip(offsets[first : last + 1], start, stop) - start
            for k, tree in enumerate(self._trees):
                upto = np.concatenate([[0.0], np.cumsum(tree.bits(grams)[at])])
                total[first:last, k] += np.diff(upto[bounds])
        return total


def train_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn a context tree for each language of the labelled ``docs``.

    A language is learnt from ``TRAINING_TEXTS`` of its different texts, those of smallest hash, read whole.  Rows
    without a text, a letter in it or a language are ignored.  The counts of these texts are all that reaches the driver.
    """
    texts = docs.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text rlike '\\\\p{L}'")
    texts = texts.withColumn("hash", F.xxhash64("text"))
    chosen = top_n_per_group(texts.select("lang", "hash").distinct(), ["lang"], [F.col("hash")], TRAINING_TEXTS).drop("rank")
    texts = texts.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(F.first("text").alias("text"))

    def count(batches):
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                own = batch.filter(pc.equal(batch["lang"], lang))["text"]
                data, offsets = _text_bytes(own)
                grams, counts = np.unique(_contexts(data, offsets, 0, len(data)), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams.view(np.int64), "n": counts.astype(np.int64)})

    counts = texts.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    langs, grams, n = table["lang"].to_numpy(), table["gram"].to_numpy().view(U64), table["n"].to_numpy()
    return LanguageModel({lang: ContextTree(grams[langs == lang], n[langs == lang]) for lang in set(langs.tolist())})


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``language`` and ``language_score`` to ``docs``, in place of columns of these names.

    The score (0 to 1) is the probability of the language after reading the text, if all were equally likely before.
    Of equally good languages the first by name is taken.  A text that is null or has no letter is ``und`` with
    score 0, and so is every text if nothing was learnt.  Texts of any length are read whole, a stretch at a time.
    """
    added = [T.StructField("language", T.StringType()), T.StructField("language_score", T.DoubleType())]
    docs = docs.drop(*(x.name for x in added))
    schema = T.StructType([*docs.schema, *added])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches):
        model = shared.value
        for batch in batches:
            best, score = [UNDETERMINED] * len(batch), np.zeros(len(batch))
            if model.languages:
                bits = model.text_bits(batch[text_column])
                order = bits.argmin(1)
                score = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
                lettered = pc.match_substring_regex(batch[text_column], r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
                best = [model.languages[k] if x else UNDETERMINED for k, x in zip(order.tolist(), lettered.tolist(), strict=True)]
                score = np.where(lettered, score, 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.string()), pa.array(score)], schema.names)

    return docs.mapInArrow(identify, schema)
