"""Runs of repeated words, against a plain search over all periods."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from loglens.llm.periodic_runs import collapse_runs, find_runs
from loglens.llm.rolling import text_blocks


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for k in range(q, len(words) + 1):
            if k == len(words) or words[k] != words[k - q]:
                if k - start >= max(6, 4 * q):
                    found.setdefault((start, k - start), q)
                start = k - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def looping_texts() -> list[str | None]:
    """Texts of few different words, loops of all lengths inside and next to each other, and odd texts."""
    draw = random.Random(8)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "\ta  b\x0b" * 9, "é 漢 " * 7, "A a " * 8]
    texts += [" ".join(draw.choices("ab", k=draw.randrange(60))) for _ in range(300)]
    for _ in range(200):
        words = []
        while len(words) < 80:
            loop = draw.choices("abcdef", k=draw.randrange(1, 9))
            words += (loop * 9)[: draw.randrange(len(loop) * 9)] if draw.random() < 0.6 else loop
        texts.append("  ".join(words))
    return texts


def test_runs_equal_a_plain_search(spark):
    texts = looping_texts()
    docs = spark.createDataFrame([(k, x, "x") for k, x in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert [tuple(r) for r in found[k].runs] == plain_runs(words), words
        assert found[k].collapsed == collapsed(words, plain_runs(words))
    assert collapse_runs(docs.where("false")).count() == 0


@pytest.mark.parametrize("text", ["a " * 300_000, "a b c d e f g " * 40_000, "the same line again and again " * 3 + "x " + "y z " * 100_000])
def test_long_loops_take_time_in_proportion(text):
    words = text.split()
    began = time.monotonic()
    (_, data, offsets), = text_blocks(pa.array([text]))
    (runs,), *_ = find_runs(data, offsets)
    assert time.monotonic() - began < 30
    start, length, period = runs[-1]
    assert start + length == len(words) and words[start : len(words) - period] == words[start + period :]


def test_texts_of_a_block_do_not_share_runs():
    """The loop goes on in the next text, but as a loop of its own."""
    (_, data, offsets), = text_blocks(pa.array(["x a b a b a b a b", "a b a b a b a b", "a b a b"]))
    runs, joined, bounds = find_runs(data, offsets)
    assert runs == [[(1, 8, 2)], [(0, 8, 2)], []]
    assert [joined[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [b"x a b", b"a b", b"a b a b"]
    assert np.all(np.diff(bounds) >= 0)
