"""Tables that jobs keep: the text index, the pseudonymized export, and the log after clients were erased."""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from loglens.functions.privacy import keyed_hash
from loglens.plans import erasure, export, ingest, text_index


@pytest.mark.parametrize("key", [b"k", b"0" * 64, b"long " * 40])
def test_keyed_hash_is_hmac(spark, key):
    values = ["10.0.0.1", "", "é漢", None]
    found = spark.createDataFrame([(v,) for v in values], "v string").select("v", keyed_hash(F.col("v"), key).alias("h")).collect()
    for row in found:
        assert row.h == (None if row.v is None else hmac.new(key, row.v.encode(), hashlib.sha256).hexdigest())


def test_export_hides_clients_and_keeps_their_number(spark, sf001):
    plain = ingest.parsed_log_table_write(spark, sf001)
    first, again, other = (export.pseudonymized_log_export(spark, sf001, key) for key in (b"one", b"one", b"two"))
    assert first.count() == plain.count()
    assert first.exceptAll(again).isEmpty()
    assert first.join(other, "client").isEmpty()
    assert first.where("path like '%?%' or referrer_domain like '%?%' or client is null").isEmpty()
    per_day = lambda df, client: {tuple(r) for r in df.groupBy(F.to_date("event_time")).agg(F.count_distinct(client)).collect()}
    assert per_day(first, "client") == per_day(plain, "remote_addr")


# Invented log lines, made up for this test.
LINES = [
    ("h/a", 1, '10.0.0.1 - - [01/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 10 "-" "curl/8.0"'),
    ("h/a", 2, '10.0.0.2 - - [01/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 10 "-" "curl/8.0"'),
    ("h/a", 3, '10.0.0.1 - - [02/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 10 "-" "curl/8.0"'),
    ("h/a", 4, '10.0.0.1 - - [-] "GET /a HTTP/1.1" 200 10 "-" "curl/8.0" x y'),
    ("h/b", 1, "10.0.0.1"),
    ("h/c", 1, "10.0.0.1 cut"),
    ("h/c", 2, "10.0.0.11 cut"),
    ("h/c", 3, ""),
]


def test_erased_clients_stay_away(spark, tmp_dir):
    """A day, the rows without a day, and a file bucket are left without any line."""
    lines = spark.createDataFrame(LINES, "file_name string, line_no long, value string").withColumn("arrived_at", F.lit("2024-03-03").cast("timestamp"))
    table, quarantine, erased = (os.path.join(tmp_dir, x) for x in ("records", "quarantine", "erased"))
    ingest.write_parsed_log(lines, table, quarantine)
    assert erasure.stored_lines(spark, table, quarantine).count() == len(LINES)
    gone = spark.createDataFrame([("10.0.0.1",), ("10.9.9.9",), (None,)], "remote_addr string")
    for _ in range(2):
        erasure.erase_clients(spark, gone, table, quarantine, erased)
        ingest.append_new_lines(spark, lines, table, quarantine, erased).unpersist()
        left = {tuple(r) for r in erasure.stored_lines(spark, table, quarantine).collect()}
        assert left == {("records", "h/a", 2, "10.0.0.2"), ("quarantine", "h/c", 2, "10.0.0.11"), ("quarantine", "h/c", 3, "")}
    assert spark.read.parquet(erased).count() == 2
    stored = b"".join(open(os.path.join(d, f), "rb").read() for x in (table, quarantine) for d, _, files in os.walk(x) for f in files)
    assert b"10.0.0.1 " not in stored


def test_one_word_is_looked_up_in_its_part_of_the_index(spark, tmp_dir):
    lines = spark.createDataFrame([("a", 3, "x y x"), ("a", 1, "x"), ("b", 1, "y"), ("c", 1, "")], "file_name string, line_no long, value string")
    path = os.path.join(tmp_dir, "index")
    text_index.write_text_index(lines.where("false"), path)
    text_index.write_text_index(lines, path)
    found = text_index.look_up(spark, path, "x")
    (row,) = found.collect()
    assert (row.file_name, row.occurrences, row.line_nos) == ("a", 3, [1, 3])
    assert row.weight == pytest.approx(3 * 1.0986122886681098)
    assert text_index.look_up(spark, path, "X").isEmpty()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,x)" in plan
