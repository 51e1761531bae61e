"""Edge cases of line parsing, validation and derived keys, on lines built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.operators import records as rec
from loglens.operators import reports as rp

# Invented combined-format log lines, made up for these tests.
BASE = (
    '192.0.2.1 - - [05/Mar/2024:10:15:00 +0800] "GET /a?x=1 HTTP/1.1" 200 100 '
    '"http://www.example.com/a" "Mozilla/5.0 (X11; Linux x86_64)"'
)


def variant(**changes) -> str:
    tokens = BASE.split(" ")
    for index, value in changes.items():
        tokens[int(index[1:])] = value
    return " ".join(tokens)


CASES = [
    BASE,  # 1
    variant(t0="192.0.2.2", t11='"curl/8.0"')[: BASE.index('"Mozilla')] + '"curl/8.0"',  # 2
    BASE[: BASE.index('"Mozilla')] + '"curl/8.0"  ',  # 3
    variant(t8="399"),  # 4
    variant(t8="400"),  # 5
    variant(t8='""'),  # 6
    variant(t8="-1"),  # 7
    "192.0.2.1 - - truncated",  # 8
    "",  # 9
    variant(t2="alice"),  # 10
    variant(t3="[05/Mar/2024:23:59:59", t4="-0500]"),  # 11
    variant(t3="[06/Mar/2024:00:00:00"),  # 12
    variant(t10='"-"'),  # 13
    variant(t10='"https://Shop.Example.com:8443/x"'),  # 14
    variant(t10='"HTTP://Example.com/x"'),  # 15
    variant(t10='"/Local/Path"'),  # 16
    variant(t10='"http://example.com?q=1"'),  # 17
    variant(t10='"A.b/c"'),  # 18
    variant(t10='"A.bc/d"'),  # 19
    BASE.replace("192.0.2.1 ", "192.0.2.1  ", 1),  # 20
    variant(t8="304", t9="-"),  # 21
    variant(t3="[garbage"),  # 22
    variant(t3="[32/Jan/2024:10:00:00"),  # 23
    variant(t8="99999999999"),  # 24
    BASE.replace(" [", "  [", 1),  # 25
]


@pytest.fixture(scope="module")
def records(spark):
    lines = spark.createDataFrame([(i + 1, v) for i, v in enumerate(CASES)], "case int, value string")
    return rec.parse_access_log(lines).cache()


def _by_case(df):
    return {r["case"]: r for r in df.collect()}


def test_fields_and_validity(records):
    rows = _by_case(rec.log_event_times(rec.with_referrer_domain(rec.with_bytes_sent(records))))
    assert rows[1]["request"] == "/a?x=1" and rows[1]["hour"] == "2024-03-05:10"
    assert rows[1]["bytes_sent"] == 100 and rows[1]["referrer_domain"] == "www.example.com"
    assert rows[1]["http_user_agent"] == '"Mozilla/5.0 (X11;'
    assert rows[2]["http_user_agent"] == '"curl/8.0"' and rows[2]["valid"]
    assert rows[3]["http_user_agent"] == '"curl/8.0"' and rows[3]["valid"]
    assert rows[4]["valid"]
    for case in (5, 6, 7):
        assert not rows[case]["valid"] and rows[case]["remote_addr"] == "192.0.2.1"
    for case in (8, 9):
        assert not rows[case]["valid"]
        assert all(rows[case][f] is None for f in rec.RECORD_FIELDS)
    assert rows[10]["remote_user"] == "-"
    assert rows[11]["hour"] == "2024-03-05:23"
    assert rows[12]["hour"] == "2024-03-06:00"
    expected_domains = {
        13: '"-"', 14: "shop.example.com:8443", 15: "http:", 16: "/local/path",
        17: "example.com?q=1", 18: '"A.b/c"', 19: "a.bc",
    }
    for case, domain in expected_domains.items():
        assert rows[case]["referrer_domain"] == domain, case
    assert not rows[20]["valid"] and rows[20]["status"] == 'HTTP/1.1"'
    assert rows[21]["valid"] and rows[21]["bytes_sent"] is None
    assert rows[22]["valid"] and rows[22]["event_time"] is None
    assert rows[23]["valid"] and rows[23]["event_time"] is None
    assert not rows[24]["valid"]
    assert not rows[25]["valid"]


def test_reports_over_edge_cases(records):
    def as_dict(df, key, value):
        return {r[key]: r[value] for r in df.collect()}

    assert as_dict(rp.page_views_by_day(records), "day", "page_views") == {"2024-03-05": 14, "2024-03-06": 1}
    assert as_dict(rp.page_views_by_hour(records), "hour", "page_views") == {
        "2024-03-05:10": 13, "2024-03-05:23": 1, "2024-03-06:00": 1,
    }
    assert as_dict(rp.page_views_by_agent(records), "agent", "page_views") == {
        '"Mozilla/5.0 (X11;': 15, '"curl/8.0"': 2,
    }
    assert as_dict(rp.bytes_by_day(records), "day", "bytes_sent") == {"2024-03-05": 1300, "2024-03-06": 100}
    assert as_dict(rp.unique_ips_by_day(records), "day", "unique_ips") == {"2024-03-05": 2, "2024-03-06": 1}
    domains = as_dict(rp.unique_ips_by_referrer(records), "referrer_domain", "unique_ips")
    assert domains["www.example.com"] == 2 and len(domains) == 8


def test_invalid_reasons(spark):
    lines = spark.createDataFrame(
        [(1, ""), (2, variant(t8='""')), (3, variant(t8="99999999999")), (4, variant(t8="404")), (5, BASE)],
        "case int, value string",
    )
    reasons = {r["case"]: r["reason"] for r in rec.invalid_lines(lines).collect()}
    assert reasons == {1: "too_few_tokens", 2: "bad_status", 3: "bad_status", 4: "error_status"}


def test_time_ignores_session_zone(spark):
    lines = spark.createDataFrame([(variant(t3="[10/Mar/2024:02:30:00"),), (variant(t3="[5/mar/2024:10:00:00"),)], "value string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        hours = sorted(r["hour"] for r in rec.log_event_times(rec.parse_access_log(lines)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert hours == ["2024-03-05:10", "2024-03-10:02"]


def test_bad_times_are_null(spark):
    bad = ["30/Feb/2024:10:00:00", "-", "05/March/2024:10:00:00", "05/Mar/2024:10:00:00x", "", "005/Mar/2024:10:00:00"]
    df = spark.createDataFrame([(b,) for b in bad], "time_local string")
    assert all(r["event_time"] is None for r in rec.with_event_time(df).collect())


def test_bytes_and_addresses(spark):
    from loglens.functions.access_log import bytes_number, ipv4_number

    df = spark.createDataFrame(
        [("+12", "10.0.0.1"), ("-3", "010.000.0.255"), ("9223372036854775808", "256.0.0.1"),
         ("1e3", "2001:db8::1"), ("", "1.2.3"), (" 5", "1.2.3.4 ")],
        "b string, a string",
    )
    rows = df.select(bytes_number(F.col("b")).alias("n"), ipv4_number(F.col("a")).alias("ip")).collect()
    assert [r["n"] for r in rows] == [12, -3, None, None, None, None]
    assert [r["ip"] for r in rows] == [167772161, 167772415, None, None, None, None]


def test_byte_sum_beyond_64_bits_is_an_error(spark):
    big = variant(t9="9223372036854775807")
    lines = spark.createDataFrame([(big,), (big,)], "value string")
    with pytest.raises(Exception) as err:
        rp.bytes_by_day(rec.parse_access_log(lines)).collect()
    assert "overflow" in str(err.value).lower()


def test_agent_key_of_whole_agents(spark):
    df = spark.createDataFrame(
        [('"Mozilla/5.0 (X11; Linux x86_64)"',), ('"curl/8.0"',), ("",), (None,)], "http_user_agent string"
    )
    assert [r["agent"] for r in rec.with_agent_key(df).collect()] == ['"Mozilla/5.0 (X11;', '"curl/8.0"', "", None]
