"""Edge cases of times, instants and digit fields, and of loops that must converge."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.functions import access_log as fx
from loglens.operators.graph import page_rank


def test_second_sixty_is_no_time(spark):
    rows = [("31/Dec/2024:23:59:60",), ("31/Dec/2024:23:59:59",), ("31/Dec/2024:23:59:59\n",)]
    found = spark.createDataFrame(rows, "t string").select(fx.event_time(F.col("t")).cast("string").alias("t")).collect()
    assert [r.t for r in found] == [None, "2024-12-31 23:59:59", None]


def test_fields_that_end_in_a_line_break_are_no_numbers(spark):
    df = spark.createDataFrame([("12\n", "200\n", "1.2.3.4\n"), ("12", "200", "1.2.3.4")], "b string, s string, a string")
    found = df.select(fx.bytes_number(F.col("b")), fx.status_number(F.col("s")), fx.ipv4_number(F.col("a"))).collect()
    assert [tuple(r) for r in found] == [(None, None, None), (12, 200, 16909060)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_instants_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("10/Mar/2024:02:30:00",)], "t string")
        seconds = df.select(F.unix_seconds(fx.event_instant(fx.event_time(F.col("t")), F.lit(0)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seconds == 1710037800


def test_page_rank_fails_rather_than_return_unfinished_ranks(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", 1), ("b", "c", 2), ("c", "a", 1)], "source string, target string, views long")
    with pytest.raises(RuntimeError, match="did not converge"):
        page_rank(edges, max_iterations=2)
