"""Toxicity of texts: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its lower-cased character n-grams, white space as one space, hashed
into ``SLOTS`` slots.  Each slot has the log ratio of how often toxic and clean training
texts hold it; these ratios scale the features of a logistic regression, which so starts
from what naive Bayes knows.  Slots that toxic and clean texts hold about equally often have no weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.storage import released

SIZES = (3, 4, 5)
SLOTS = 1 << 20
#: The regression weighs every slot whose chi-squared statistic between toxic and clean texts is at least this; chance
#: alone gives one slot in a million such a value.
EVIDENCE_FROM = 24.0
#: The classifier is fitted on at most this many labelled texts, chosen by a hash of their id; they are counted in 16 bits.
TRAINING_ROWS = 6_000
TOXIC_FROM = 0.3
_SPACES = {k: " " for k in (9, 10, 11, 12, 13)}


class NgramSlots:
    """Distinct n-gram slots of one text after another."""

    def __init__(self):
        self._last = np.zeros(SLOTS, np.int32)

    def __call__(self, text: str | None) -> np.ndarray:
        codes = np.frombuffer(f" {text or ''} ".lower().translate(_SPACES).encode("utf-32-le", "replace"), np.uint32)
        rolled, found = codes * np.uint32(0x9E3779B1), []
        for size in range(2, max(SIZES) + 1):
            if len(codes) < size:
                break
            rolled = (rolled[:-1] ^ rolled[:-1] >> np.uint32(15)) * np.uint32(0x85EBCA77) + codes[size - 1 :] * np.uint32(0xC2B2AE3D)
            if size in SIZES:
                found.append((rolled ^ rolled >> np.uint32(16)) * np.uint32(0x27D4EB2F) >> np.uint32(12))
        slots = np.concatenate(found) if found else np.zeros(0, np.uint32)
        # The last n-gram written to a slot stands for all in it.
        order = np.arange(len(slots), dtype=np.int32)
        self._last[slots] = order
        return slots[self._last[slots] == order]


def _fit(features: np.ndarray, texts: np.ndarray, values: np.ndarray, toxic: np.ndarray, width: int) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression on sparse rows, by accelerated gradient descent."""
    n, ridge = len(toxic), 1e-4
    rate = toxic.mean()
    weights, bias = np.zeros(width), float(np.log(rate / (1 - rate)))
    # The steepest curvature bounds the step; power iteration finds it.
    steepest, curvature = np.ones(width), 1.0
    for _ in range(30):
        curvature = max(np.linalg.norm(steepest), 1e-9)
        steepest = np.bincount(features, values * np.bincount(texts, values * (steepest / curvature)[features], n)[texts], width) / n
    step = 4 / (1.1 * curvature + 1)
    ahead, ahead_bias = weights, bias
    for k in range(600):
        error = 1 / (1 + np.exp(-np.bincount(texts, values * ahead[features], n) - ahead_bias)) - toxic
        slope = np.bincount(features, values * error[texts], width) / n + ridge * ahead
        new, new_bias = ahead - step * slope, ahead_bias - step * error.mean()
        ahead, ahead_bias = new + k / (k + 3) * (new - weights), new_bias + k / (k + 3) * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def train_toxicity(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> tuple[np.ndarray, float]:
    """Fit the classifier: a weight for each slot, and the bias.

    Rows without a label are left out; of more than ``TRAINING_ROWS`` labelled rows, those with the smallest
    hash of their id are used.  Only the text is a feature.  If the labels are all alike, every score is the
    smoothed share of toxic ones.
    """
    rows = labelled.where(F.col(label_column).isNotNull())
    rows = rows.select(F.xxhash64(F.col(id_column)).alias("turn"), F.col(label_column).cast("int").alias("toxic"), F.col(text_column).alias("text"))
    last = rows.select("turn").orderBy("turn").limit(TRAINING_ROWS).agg(F.max("turn")).first()[0]
    rows = rows.where(F.col("turn") <= F.lit(last if last is not None else 0)).select("toxic", "text").persist()

    def count(batches):
        slots, counts = NgramSlots(), np.zeros((2, SLOTS), np.uint16)
        texts = [0, 0]
        for batch in released(batches):
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"], strict=True):
                counts[int(toxic > 0), slots(text.as_py())] += 1
                texts[int(toxic > 0)] += 1
        yield from table(texts, counts)

    def add_up(batches):
        """The counts of all tasks as one row, so the driver gets a few megabytes."""
        counts, texts = np.zeros((2, SLOTS), np.uint16), np.zeros(2, np.int64)
        for batch in released(batches):
            for part, values in zip(batch["texts"].to_pylist(), batch["counts"], strict=True):
                counts += np.frombuffer(values.as_buffer(), np.uint16).reshape(2, SLOTS)
                texts += part
        yield from table(texts.tolist(), counts)

    def table(texts, counts):
        yield pa.RecordBatch.from_pydict({"texts": pa.array([texts], pa.list_(pa.int64())), "counts": pa.array([counts.tobytes()], pa.binary())})

    schema = "texts array<long>, counts binary"
    (total,) = rows.coalesce(8).mapInArrow(count, schema).repartition(1).mapInArrow(add_up, schema).collect()
    held, texts = np.frombuffer(total.counts, np.uint16).reshape(2, SLOTS).astype(float), np.array(total.texts, float)
    weights, prior = np.zeros(SLOTS, np.float32), (texts[1] + 1) / (texts.sum() + 2)
    if not texts.all():
        rows.unpersist()
        return weights, float(np.log(prior / (1 - prior)))
    clean, toxic = (held + 1) / (texts[:, None] + 2)
    ratios = np.log(toxic / clean)
    holders, share = held.sum(axis=0), texts[1] / texts.sum()
    spread = holders * (1 - holders / texts.sum()) * share * (1 - share)
    chosen = np.flatnonzero((spread > 0) & ((held[1] - holders * share) ** 2 >= EVIDENCE_FROM * spread))
    number = np.full(SLOTS, -1, np.int32)
    number[chosen] = np.arange(len(chosen))
    numbers = labelled.sparkSession.sparkContext.broadcast(number)

    def select(batches):
        slots = NgramSlots()
        for batch in released(batches):
            found = (numbers.value[slots(text.as_py())] for text in batch["text"])
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array([x[x >= 0].tobytes() for x in found], pa.binary())], ["toxic", "features"])

    sample = rows.mapInArrow(select, "toxic int, features binary").collect()
    rows.unpersist()
    features = [np.frombuffer(x.features, np.int32) for x in sample]
    of = np.repeat(np.arange(len(sample)), [len(x) for x in features])
    features = np.concatenate(features)
    fitted, bias = _fit(features, of, ratios[chosen][features], np.array([x.toxic > 0 for x in sample], float), len(chosen))
    weights[chosen] = fitted * ratios[chosen]
    return weights, bias


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], text_column: str = "text") -> DataFrame:
    """Add ``toxicity`` to ``docs``, from 0 to 1; higher means toxic is likelier.

    Every character of a text counts.  Null and empty texts have the score of a text without evidence.  A
    column named ``toxicity`` is replaced; all others stay.
    """
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema, T.StructField("toxicity", T.DoubleType())])

    def score(batches):
        slots, (weights, bias) = NgramSlots(), shared.value
        for batch in released(batches):
            logits = np.array([weights[slots(text.as_py())].sum(dtype=float) + bias for text in batch[text_column]])
            scores = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], schema.names)

    return docs.mapInArrow(score, schema)
