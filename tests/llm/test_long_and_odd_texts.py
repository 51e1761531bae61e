"""Spans of personal data and secrets against plain patterns, and texts that are long or full of near misses."""

from __future__ import annotations

import random
import re
import time

import pyarrow as pa
import pytest

from loglens.llm.html_text import parse_page
from loglens.llm.personal_data import find_personal_data, mask_personal_data
from loglens.llm.secret_scan import RULES, _Scanner, find_secrets


def luhn(match: str) -> bool:
    digits = [int(x) for x in re.sub("[^0-9]", "", match)]
    total = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
    return 13 <= len(digits) <= 19 and total % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(re.sub("[^0-9]", "", x)) <= 15),
}
SECRETS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def invented_texts() -> list[str | None]:
    """Random joins of pieces that look like addresses, numbers and credentials; all are made up for the test."""
    draw = random.Random(6)
    pieces = ["a.b@c.de", "x@y", "@", ".", "10.0.0.7", "1.2.3.400", "4111 1111 1111 1111", "5500-0000-0000-0004", "+49 (30) 1234567", "+1", "12", "7 ", "-",
              "é漢", " ", "password = ", "Token:'", "abcDEF123456", "AKIA", "ABCDEFGH12345678", "deadbeef", "0123456789abcdef", "call ", "\n"]
    return [None, "", *("".join(draw.choices(pieces, k=draw.randrange(1, 30))) for _ in range(1500))]


def test_personal_data_has_the_spans_of_plain_patterns(spark):
    texts = invented_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for row in find_personal_data(docs).collect():
        for kind, (pattern, valid) in PERSONAL.items():
            expected = [m.span() for m in re.finditer(pattern, row.text or "") if valid(m[0])]
            assert [(x.start, x.end) for x in row.personal_data if x.kind == kind] == expected, (kind, row.text)


def test_secrets_have_the_spans_of_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(invented_texts())), "doc_id long, text string").repartition(4)
    for row in find_secrets(docs).collect():
        for kind, (pattern, valid) in SECRETS.items():
            expected = [m.span() for m in re.finditer(pattern, row.text or "") if valid(m)]
            assert [(x.start, x.end) for x in row.secrets if x.kind == kind] == expected, (kind, row.text)


@pytest.mark.parametrize("piece", ["12 x ", "10.0.0.7 "])
def test_many_numbers_in_one_text(spark, piece):
    """Valid addresses are all found, and a long text takes seconds."""
    docs = spark.createDataFrame([(piece * 30_000,)], "text string")
    began = time.monotonic()
    (row,) = find_personal_data(docs).selectExpr("size(personal_data) AS n", "get(personal_data, 20000).start AS start").collect()
    assert time.monotonic() - began < 60
    assert (row.n, row.start) == ((30_000, 180_000) if "." in piece else (0, None))
    assert mask_personal_data(docs.selectExpr("substr(text, 1, 9000) AS text")).first().text.count("[IP]") == (1000 if "." in piece else 0)


def test_near_misses_take_time_in_proportion():
    began = time.monotonic()
    _Scanner(RULES).scan(pa.array(["eyJ" * 200_000]))
    page = parse_page("<div>" * 50_000 + "</section>" * 50_000 + "end")
    assert time.monotonic() - began < 20
    assert page.texts[-1][2] == "end"
