"""Estimating queries checked against their exact counterparts on the sf0.01 tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from loglens.plans import text_reports


def _within(est: int, exact: int, rel: float) -> bool:
    return abs(est - exact) <= rel * exact


def test_approx_distinct_words(spark, sf001):
    counts = text_reports.word_count(spark, sf001)
    row = text_reports.approx_distinct_words(spark, sf001).collect()[0]
    assert _within(row["distinct_words"], counts.count(), 0.05)
    assert row["total_tokens"] == counts.agg(F.sum("occurrences")).collect()[0][0]
    exact = {
        r["file_name"]: (r["d"], r["n"])
        for r in text_reports.word_count_by_file(spark, sf001)
        .groupBy("file_name").agg(F.count(F.lit(1)).alias("d"), F.sum("occurrences").alias("n")).collect()
    }
    for r in text_reports.approx_distinct_words_by_file(spark, sf001).collect():
        d, n = exact[r["file_name"]]
        assert _within(r["approx_distinct_words"], d, 0.05) and r["tokens"] == n
