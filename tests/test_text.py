"""Tokenising and counting text, with separators spelled out."""

from __future__ import annotations

from loglens.operators import text as tx


def test_token_cases(spark):
    cases = [(1, "a b  a"), (2, "\tA\fa, "), (3, ""), (4, None), (5, "x\x0by"), (6, "x\xa0y"), (7, "é\r\nÉ")]
    df = spark.createDataFrame(cases, "id int, value string")
    got = {}
    for r in tx.tokenize(df, keep=("id",)).collect():
        got.setdefault(r["id"], []).append((r["token_index"], r["word"]))
    assert got == {
        1: [(1, "a"), (2, "b"), (3, "a")],
        2: [(1, "A"), (2, "a,")],
        5: [(1, "x\x0by")],
        6: [(1, "x\xa0y")],
        7: [(1, "é"), (2, "É")],
    }


def test_word_count_and_top_words(spark):
    df = spark.createDataFrame([("b a b",), ("c b a",), ("Word word word,",)], "value string")
    counts = {r["word"]: r["occurrences"] for r in tx.word_count(df).collect()}
    assert counts == {"a": 2, "b": 3, "c": 1, "Word": 1, "word": 1, "word,": 1}
    top = [(r["rank"], r["word"]) for r in tx.top_words(tx.word_count(df), 3).orderBy("rank").collect()]
    assert top == [(1, "b"), (2, "a"), (3, "Word")]
