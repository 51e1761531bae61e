"""Random lines parsed by Spark agree with a plain-Python statement of the parsing rules."""

from __future__ import annotations

import calendar
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loglens.operators import records as rec

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def expected(value: str) -> dict:
    t = value.rstrip(" ").split(" ")
    out = {"valid": False, "event_time": None, "bytes_sent": None, "referrer_domain": None, "day": None}
    if len(t) < 12:
        return out
    status = t[8]
    out["valid"] = bool(re.fullmatch(r"[0-9]+", status)) and int(status) < 2**31 and int(status) < 400
    out["http_user_agent"] = t[11] + " " + t[12] if len(t) > 12 else t[11]
    time_local = t[3][1:]
    m = re.fullmatch(r"([0-9]{1,2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})", time_local)
    if m and m.group(2).lower() in MONTHS:
        d, mon, y, hh, mm, ss = int(m.group(1)), MONTHS.index(m.group(2).lower()) + 1, *map(int, m.group(3, 4, 5, 6))
        if 1 <= y and 1 <= d <= calendar.monthrange(y, mon)[1] and hh < 24 and mm < 60 and ss < 60:
            out["event_time"] = dt.datetime(y, mon, d, hh, mm, ss)
            out["day"] = f"{y:04d}-{mon:02d}-{d:02d}"
    b = t[9]
    if re.fullmatch(r"[+-]?[0-9]+", b) and -(2**63) <= int(b) < 2**63:
        out["bytes_sent"] = int(b)
    r = t[10]
    if len(r) < 8:
        out["referrer_domain"] = r
    else:
        c = r.replace('"', "").replace("http://", "").replace("https://", "").lower()
        out["referrer_domain"] = c.split("/", 1)[0] if c.find("/") > 0 else c
    return out


# Invented token pieces for generating log lines, made up for this test.
TOKENS = st.one_of(
    st.sampled_from(["", "-", '"-"', "200", "399", "400", "0", "-1", "99999999999", "304", '""', "10.0.0.1",
                     "[05/Mar/2024:10:15:00", "[5/mar/2024:23:59:59", "[30/Feb/2024:10:00:00", "[29/Feb/2024:00:00:00",
                     "[05/March/2024:10:15:00", "+0800]", '"GET', "HTTP/1.1\"", "/a?x=1", '"http://Ex.com/a"',
                     '"https://é.example/x"', '"/Local/Path"', '"A.b/c"', '"A.bc/d"', '"HTTP://X.org/y"', "+12", "1e3",
                     '"Mozilla/5.0', "(X11;", "é", "9223372036854775808"]),
    st.text(alphabet="abcXYZ019/:.\"[]+-é?", min_size=0, max_size=8),
)
LINES = st.builds(
    lambda toks, trailing: " ".join(toks) + " " * trailing,
    st.lists(TOKENS, min_size=0, max_size=16),
    st.integers(min_value=0, max_value=2),
)


BASE = ['192.0.2.1', '-', '-', '[05/Mar/2024:10:15:00', '+0800]', '"GET', '/a?x=1', 'HTTP/1.1"', '200', '100',
        '"http://www.example.com/a"', '"Mozilla/5.0', '(X11;', 'Linux', 'x86_64)"']


def _vary(changes, cut, trailing):
    toks = list(BASE)
    for index, token in changes:
        toks[index] = token
    return " ".join(toks[:cut]) + " " * trailing


STRUCTURED = st.builds(
    _vary,
    st.lists(st.tuples(st.sampled_from([0, 3, 4, 8, 9, 10, 11, 12]), TOKENS), max_size=3),
    st.integers(min_value=10, max_value=15),
    st.integers(min_value=0, max_value=2),
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.one_of(LINES, STRUCTURED), min_size=200, max_size=200))
def test_parse_matches_rules(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    parsed = rec.ensure(rec.parse_access_log(df), "event_time", "day", "bytes_sent", "referrer_domain")
    rows = parsed.collect()
    for row in rows:
        want = expected(lines[row["i"]])
        for key, value in want.items():
            assert row[key] == value, (lines[row["i"]], key, row[key], value)
    assert len(rows) == len(lines)
