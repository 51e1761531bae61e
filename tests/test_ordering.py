"""Running totals and next rows over groups that are cut into blocks."""

from __future__ import annotations

import random
from functools import reduce

import pytest
from pyspark.sql import functions as F

from loglens.operators.ordering import with_next, with_running


@pytest.fixture(scope="module")
def rows(spark):
    """One group holds most rows; positions have gaps, so some blocks are missing."""
    draw = random.Random(3)
    rows = [("busy", k, draw.randrange(100)) for k in draw.sample(range(2000), 700)]
    rows += [(f"g{k % 20}", k * 7, k) for k in range(60)] + [("one", 5, 9)]
    return rows


def test_running_totals_equal_one_ordered_pass(spark, rows):
    df = spark.createDataFrame(rows, "g string, at long, n long").withColumn("block", F.shiftright("at", 5))
    running = {"total": ("sum", F.col("n")), "parity": ("bit_xor", F.col("n")), "most": ("max", F.when(F.col("n") > 50, F.col("n")))}
    found = with_running(df, ["g"], "block", ["at"], running).collect()
    assert len(found) == len(rows)
    for row in found:
        upto = [n for g, at, n in rows if g == row.g and at <= row.at]
        most = max((n for n in upto if n > 50), default=None)
        assert (row.total, row.parity, row.most) == (sum(upto), reduce(int.__xor__, upto), most)


def test_next_row_crosses_blocks_but_not_groups(spark, rows):
    df = spark.createDataFrame(rows, "g string, at long, n long").withColumn("block", F.shiftright("at", 5))
    found = {(r.g, r.at): r.next and tuple(r.next) for r in with_next(df, ["g"], "block", ["at"], ["at", "n"]).collect()}
    for g, at, _ in rows:
        assert found[g, at] == min(((a, n) for h, a, n in rows if h == g and a > at), default=None)
