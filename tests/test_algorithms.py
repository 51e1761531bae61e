"""Sketches, PageRank, sessions and district lookups checked against brute force."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from loglens.operators import districts as ds
from loglens.operators import graph as gr
from loglens.operators import sessions as ss
from loglens.operators import sketches as sk
from loglens.operators.records import parse_access_log


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    items = ["hot"] * 3000 + [f"w{rng.randint(0, 40)}" for _ in range(4000)] + [f"rare{i}" for i in range(3000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(7)
    n = len(items)
    exact = {}
    for x in items:
        exact[x] = exact.get(x, 0) + 1
    support, eps = 1 / 200, 1 / 1000
    got = {r["item"]: r["estimated_count"] for r in sk.heavy_hitters(df, "item", support, eps).collect()}
    for word, c in exact.items():
        if c >= support * n:
            assert word in got
    for word, est in got.items():
        assert exact[word] >= (support - eps) * n
        assert abs(est - exact[word]) <= eps * n
    assert "hot" in got


def test_quantiles_are_values_within_rank_error(spark):
    values = list(range(1, 2001)) + [None]
    df = spark.createDataFrame([("d", v) for v in values], "g string, v bigint")
    row = sk.approx_quantiles(df, "g", "v").collect()[0]
    assert row["n"] == 2000
    for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
        assert abs(row[name] - int(np.ceil(q * 2000))) <= 0.01 * 2000 + 1


def _brute_page_rank(edges, d=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for u, _, w in edges:
        out[idx[u]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = np.full(n, (1 - d) / n) + d * r[out == 0].sum() / n
        for u, v, w in edges:
            nxt[idx[v]] += d * r[idx[u]] * w / out[idx[u]]
        r = nxt
    return dict(zip(nodes, r))


def test_page_rank_matches_power_iteration(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "d", 1), ("e", "e", 4), ("e", "a", 1), ("f", "b", 2)]
    df = spark.createDataFrame(edges, "source string, target string, views bigint")
    got = {r["node"]: r["rank"] for r in gr.page_rank(df).collect()}
    want = _brute_page_rank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for node, rank in want.items():
        assert abs(got[node] - rank) <= 1e-6 * rank


def _brute_sessions(rows, gap_s=1800):
    out = []
    by_client = {}
    for c, t, b in rows:
        by_client.setdefault(c, []).append((t, b))
    for c, items in by_client.items():
        items.sort()
        start = prev = items[0][0]
        n, total = 0, 0
        for t, b in items:
            if (t - prev).total_seconds() > gap_s:
                out.append((c, start, prev, n, total))
                start, n, total = t, 0, 0
            n += 1
            total += b or 0
            prev = t
        out.append((c, start, prev, n, total))
    return sorted(out)


def test_sessions_match_single_pass(spark):
    rng = random.Random(5)
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    t = base
    for _ in range(3000):  # a busy client spanning many hours
        t += dt.timedelta(seconds=rng.choice([1, 30, 600, 1800, 1801, 5000]))
        rows.append(("crawler", t, rng.choice([None, 10])))
    for c in range(20):
        for _ in range(15):
            rows.append((f"c{c}", base + dt.timedelta(minutes=rng.randint(0, 3000)), 5))
    rows.append(("tie", base, 1))
    rows.append(("tie", base, 2))
    df = spark.createDataFrame(rows, "remote_addr string, event_instant timestamp, bytes_sent bigint")
    got = sorted(
        (r["remote_addr"], r["session_start"], r["session_end"], r["requests"], r["bytes_sent"])
        for r in ss.sessions(df).collect()
    )
    want = _brute_sessions(rows)
    got = [(c, s.replace(tzinfo=dt.timezone.utc) if s.tzinfo is None else s,
            e.replace(tzinfo=dt.timezone.utc) if e.tzinfo is None else e, n, b) for c, s, e, n, b in got]
    assert got == want


def test_address_districts_edges(spark):
    ranges = spark.createDataFrame(
        [(167772160, 167772160, "one"), (167772161, 167837695, "wide"), (3232235776, 3232236031, "Nor Vale"),
         (3232236032, 3232236287, "nor vale")],
        "ip_start bigint, ip_end bigint, district string",
    )
    addrs = spark.createDataFrame(
        [("10.0.0.0",), ("10.0.0.1",), ("10.0.255.255",), ("10.1.0.0",), ("192.168.1.0",), ("192.168.1.255",),
         ("192.168.2.0",), ("2001:db8::1",), ("10.0.0",), ("010.000.000.001",)],
        "remote_addr string",
    )
    got = {r["remote_addr"]: r["district"] for r in ds.address_districts(addrs, ranges).collect()}
    assert got == {
        "10.0.0.0": "one", "10.0.0.1": "wide", "10.0.255.255": "wide", "10.1.0.0": "unknown",
        "192.168.1.0": "Nor Vale", "192.168.1.255": "Nor Vale", "192.168.2.0": "nor vale",
        "2001:db8::1": "unknown", "10.0.0": "unknown", "010.000.000.001": "wide",
    }


def test_range_check_finds_problems(spark):
    ranges = spark.createDataFrame(
        [(10, 5, "inv"), (100, 200, "a"), (150, 160, "b"), (200, 300, "c"), (400, 5000000000, "big"), (1000, 1100, "d")],
        "ip_start bigint, ip_end bigint, district string",
    )
    got = sorted((r["ip_start"], r["problem"], r["other_start"]) for r in ds.district_range_check(ranges).collect())
    assert got == sorted([
        (10, "inverted", None), (400, "out_of_range", None), (100, "overlap", 150), (100, "overlap", 200),
        (400, "overlap", 1000),
    ])


def _client_records(spark):
    # Invented log rows, made up for this test: one busy client, quiet ones, one without a valid row.
    line = '{a} - - [0{d}/Mar/2024:1{h}:00:00 +0000] "GET /p{p}?q=1 HTTP/1.1" {s} 5 "-" "curl/8.{h} x"'
    rows = [line.format(a="10.0.0.1", d=1 + i % 7, h=i % 10, p=i, s=200) for i in range(60)]
    rows += [line.format(a=f"10.0.1.{i % 9}", d=1 + i % 3, h=i % 4, p=i % 5, s=200) for i in range(40)]
    rows += [line.format(a="10.0.2.1", d=1, h=1, p=1, s=404), "short line"]
    return parse_access_log(spark.createDataFrame([(r,) for r in rows], "value string"))
