"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything here is a column expression, evaluated inside Spark without Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spans with this score or more are reported.
ACCEPTED = 0.5
#: Code points before a span in which context words count, and what one adds to the score.
CONTEXT_CHARS, CONTEXT_SCORE = 40, 0.3
#: Matches that are placed together.
BLOCK = 128
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
MATCHES = "array<struct<start:int,end:int,match:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body).getItem(0)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """13 to 19 digits whose check digit is right."""

    def valid(digits: Column) -> Column:
        doubled = lambda i: F.substring(digits, -i, 1).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda x, i: x + doubled(i) - F.when(doubled(i) > 9, 9).otherwise(0))
        return F.length(digits).between(13, 19) & (total % 10 == 0)

    return let(_digits(match), valid)


def passes_mod_97(match: Column) -> Column:
    """An account number with its country code and check digits moved to the end leaves 1 modulo 97."""

    def valid(text: Column) -> Column:
        turned = F.concat(F.substring(text, 5, 40), F.substring(text, 1, 4))
        value = lambda i: F.conv(F.substring(turned, i, 1), 36, 10).cast("int")
        step = lambda x, i: (x * F.when(value(i) > 9, 100).otherwise(10) + value(i)) % 97
        return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1

    return let(F.replace(match, F.lit(" "), F.lit("")), valid)


@dataclass(frozen=True)
class Kind:
    """A pattern with its validator, the score of a valid match, and words that raise it.

    ``needs`` is a character without which no match is possible.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    needs: str | None = None


# Possessive quantifiers and the look-behinds keep long runs of one character class linear;
# they leave every match as the plain pattern has it.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.7,
        "mail|contact|write",
        "@",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: match.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"),
        0.6,
        "address|host|server|login",
        ".",
    ),
    Kind("card", r"[0-9](?:[ -]?[0-9]){12,}+", passes_luhn, 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda match: F.length(_digits(match)).between(9, 15), 0.6, "phone|tel|call|mobile", "+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", passes_mod_97, 0.7, "iban|account|bank"),
    Kind(
        "local_phone",
        r"(?<![A-Za-z0-9+.()-])(?<![0-9] )\(?[0-9]{2,4}\)?[ -][0-9]{3,4}[ -][0-9]{3,4}(?![0-9.-])",
        lambda match: F.lit(True),
        0.3,
        "phone|tel|call|mobile",
    ),
)


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their positions in code points.

    Adding to an array copies it, so matches are placed in blocks, which are joined once.
    """

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["between"])
        end = start + F.length(x["found"])
        match = F.struct(start.alias("start"), end.alias("end"), x["found"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(match)).alias("out"))

    def place_from(start: Column, pairs: Column) -> Column:
        empty = F.struct(start.alias("at"), F.array().cast(MATCHES).alias("out"))
        return F.aggregate(pairs, empty, add, lambda x: x["out"])

    def place_blocks(pairs: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK).cast("int")), lambda k: F.slice(pairs, k * BLOCK + 1, BLOCK))
        size = lambda block: F.aggregate(block, F.lit(0), lambda n, x: n + F.length(x["between"]) + F.length(x["found"]))
        ends = lambda done, block: F.concat(done, F.array(F.element_at(done, -1) + size(block)))
        starts = lambda blocks: F.slice(F.aggregate(blocks, F.array(F.lit(0)), ends), 1, F.size(blocks))
        return let(blocks, lambda blocks: F.flatten(F.zip_with(starts(blocks), blocks, place_from)))

    def place(found: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        pairs = F.arrays_zip(found.alias("found"), between.alias("between"))
        placed = F.when(F.size(found) <= BLOCK, place_from(F.lit(0), pairs)).otherwise(let(pairs, place_blocks))
        return F.when(F.size(found) > 0, placed).otherwise(F.array().cast(MATCHES))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def _spans(text: Column, kind: Kind) -> Column:
    def scored(x: Column) -> Column:
        before = F.substring(text, F.greatest(x["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(x["start"], F.lit(CONTEXT_CHARS)))
        score = kind.score + F.when(F.lower(before).rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), score.alias("score"))

    valid = F.filter(_matches(text, kind.pattern), lambda x: kind.valid(x["match"]))
    spans = F.filter(F.transform(valid, scored), lambda x: x["score"] >= ACCEPTED).cast(SPANS)
    return F.when(text.contains(kind.needs), spans).otherwise(F.array().cast(SPANS)) if kind.needs else spans


def personal_data_spans(text: Column) -> Column:
    """The personal data in ``text``: an array of (kind, start, end, score), by kind, then start.

    Positions count code points, the end exclusive.  Valid e-mail and IP addresses, card numbers,
    international phone numbers and account numbers always reach the accepted score; a phone number
    without a country code does only near a word such as "call".  Spans of different kinds may
    overlap.  Null and empty texts have an empty array.
    """
    text = F.coalesce(text, F.lit(""))
    return F.concat(*(_spans(text, kind) for kind in KINDS))


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``personal_data`` to ``docs``, as ``personal_data_spans`` has it; a column of that name is replaced."""
    return docs.withColumn("personal_data", personal_data_spans(F.col(text_column)))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each span of personal data by its kind in capitals, such as ``[EMAIL]``; overlapping spans become one.

    All other columns stay as they are, and null texts stay null.
    """
    text = F.col(text_column)
    spans = F.transform(personal_data_spans(text), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def mask(done: Column, x: Column) -> Column:
        parts = F.array(F.substring(text, done["at"] + 1, x["start"] - done["at"]), F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]")))
        parts = F.when(x["start"] >= done["at"], F.concat(done["parts"], parts)).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), parts.alias("parts"))

    def rest(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    masked = let(F.array_sort(spans), lambda found: F.when(F.size(found) > 0, F.aggregate(found, empty, mask, rest)).otherwise(text))
    return docs.withColumn(text_column, masked)
