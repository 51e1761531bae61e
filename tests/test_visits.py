"""Concurrent sessions, funnels, browsers and word pairs on small rows that the tests make."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loglens.operators.reports import browser_versions
from loglens.operators.text import word_collocations
from loglens.operators.visits import concurrent_sessions, conversion_funnel

START = datetime(2024, 3, 1, 22, 30, tzinfo=UTC)
REQUESTS = "remote_addr string, request string, event_instant timestamp, file_name string, line_no long"


def test_sessions_stay_open_over_hours_and_touching_ones_overlap(spark):
    minutes = [(0, 200), (10, 20), (20, 30), (400, 400)]  # from 22:30, to 01:50, and one at 05:10
    rows = [(START + timedelta(minutes=a), START + timedelta(minutes=b)) for a, b in minutes]
    sessions = spark.createDataFrame(rows, "session_start timestamp, session_end timestamp")
    as_minutes = lambda c: ((F.unix_micros(c) - F.lit(int(START.timestamp()) * 1_000_000)) / 60_000_000).cast("int")
    found = concurrent_sessions(sessions).select(as_minutes("hour_start"), "started_sessions", "peak_sessions", as_minutes("peak_at"))
    expected = [(-30, 3, 3, 20), (30, 0, 2, 30), (90, 0, 1, 90), (150, 0, 1, 150), (210, 0, 0, 210), (270, 0, 0, 270), (330, 0, 0, 330), (390, 1, 1, 400)]
    assert sorted(map(tuple, found.collect())) == expected
    assert concurrent_sessions(sessions.limit(0)).collect() == []


def test_funnel_follows_each_client_in_order(spark):
    draw, prefixes = random.Random(2), ["/a", "/b", "/c", "/nobody"]
    rows = [(f"client {draw.randrange(20)}", draw.choice(["/a", "/ab", "/b", "/c?x", "/d"]), START + timedelta(seconds=draw.randrange(40)), "f", k) for k in range(150)]
    waits: list[list[int | None]] = [[] for _ in prefixes]
    for client in {r[0] for r in rows}:
        step, since = 0, None
        for _, path, at, _, _ in sorted((r for r in rows if r[0] == client), key=lambda r: (r[2], r[3], r[4])):
            if path.startswith(prefixes[step]):
                waits[step].append(int((at - since).total_seconds()) if since else None)
                step, since = step + 1, at
    median = lambda found: sorted(found)[(len(found) - 1) // 2] if found and found[0] is not None else None
    expected = [(k + 1, prefixes[k], len(w), len(w) / len(waits[0]), median(w)) for k, w in enumerate(waits)]
    requests = spark.createDataFrame(rows, REQUESTS)
    assert sorted(map(tuple, conversion_funnel(requests, prefixes).collect())) == expected
    assert [tuple(r) for r in conversion_funnel(requests.limit(0), ["/a"]).collect()] == [(1, "/a", 0, None, None)]
    with pytest.raises(ValueError, match="at least one path prefix"):
        conversion_funnel(requests, [])


def test_products_are_named_anywhere_in_the_agent(spark):
    agent = 'x "GET / HTTP/1.1" 200 1 "-" "Tool/5.0 (X; Bot/2.1; +http://a.example/2) Tool/5.9 /7 End/x"'
    rows = [("1", agent, True), ("1", agent, True), ("2", 'a "b" "c" "Tool/5', True), ("3", "no quotes", True), ("4", agent, False)]
    found = browser_versions(spark.createDataFrame(rows, "remote_addr string, value string, valid boolean"))
    assert sorted(map(tuple, found.collect())) == [("Bot", "2", 2, 1, 0.5), ("Tool", "5", 3, 2, 0.75)]


def test_fixed_phrases_stand_out(spark):
    draw = random.Random(3)
    lines = [" ".join(draw.choices("abcdefgh", k=12)) + " New York" * (k % 4 == 0) for k in range(200)] + [None, "", "one"]
    found = word_collocations(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    best = max(found, key=lambda r: r.log_likelihood)
    assert (best.first_word, best.second_word, best.occurrences) == ("New", "York", 50)
    assert word_collocations(spark.createDataFrame([], "value string")).collect() == []
