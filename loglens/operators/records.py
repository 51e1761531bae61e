"""Access-log lines to records, validation, and derived columns.

Every function maps a DataFrame to a DataFrame and composes with
``DataFrame.transform``.  Columns other than the line pass through untouched,
so identifiers such as ``file_name`` and ``line_no`` travel with each record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import access_log as fx

# Positional text fields of a parsed record, in output order.
RECORD_FIELDS = [
    "remote_addr",
    "remote_user",
    "time_local",
    "request",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
]

_TOKENS = "_tokens"


def materialize(df: DataFrame, expr, name: str) -> DataFrame:
    """Add column ``name`` computed once per row.

    A one-element ``explode`` is a barrier to predicate pushdown: filters on
    ``name`` stay above it instead of being rewritten with the expression
    inlined, which would evaluate it a second time.
    """
    kept = [c for c in df.columns if c != name]
    return df.select(*kept, F.explode(F.array(expr)).alias(name))


def parse_access_log(
    lines: DataFrame,
    col: str = "value",
    keep_line: bool = False,
    with_reason: bool = False,
    with_zone: bool = False,
    with_token_count: bool = False,
) -> DataFrame:
    """One record per line, invalid lines included.

    Output: the other input columns, the eight positional fields (null when the
    line has fewer than 12 tokens) and a never-null ``valid`` flag.  Options add
    the raw line (``keep_line``), the validation failure ``reason``
    (``with_reason``), the zone offset in seconds (``with_zone``) and the
    number of tokens (``with_token_count``).

    The tokens are materialised once, by a ``Generate`` over a one-element array:
    a later filter on ``valid`` cannot be pushed below it, so the line is split
    once per row however the records are filtered.
    """
    others = [c for c in lines.columns if c != col]
    kept = [F.col(col)] if keep_line else []
    tokenized = materialize(lines, fx.line_tokens(F.col(col)), _TOKENS)
    t = F.col(_TOKENS)
    status = fx.token(t, fx.STATUS_TOKEN)
    fields = [
        fx.token(t, fx.ADDR_TOKEN).alias("remote_addr"),
        fx.token(t, fx.IDENT_TOKEN).alias("remote_user"),
        fx.time_field(t).alias("time_local"),
        fx.token(t, fx.REQUEST_TOKEN).alias("request"),
        status.alias("status"),
        fx.token(t, fx.BYTES_TOKEN).alias("body_bytes_sent"),
        fx.token(t, fx.REFERER_TOKEN).alias("http_referer"),
        fx.agent_field(t).alias("http_user_agent"),
        fx.is_valid(t, status).alias("valid"),
    ]
    if with_reason:
        fields.append(fx.invalid_reason(t, status).alias("reason"))
    if with_zone:
        fields.append(fx.zone_offset_seconds(t).alias("zone_offset_seconds"))
    if with_token_count:
        fields.append(F.size(t).alias("token_count"))
    return tokenized.select(*others, *kept, *fields)


def valid_requests(records: DataFrame, drop_flag: bool = True) -> DataFrame:
    """Keep records with at least 12 tokens and an all-digit status below 400."""
    kept = records.where(F.col("valid"))
    return kept.drop("valid") if drop_flag else kept


def invalid_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Lines that fail validation, with the raw line and the first failing reason.

    Reasons, tested in order: ``too_few_tokens``, ``bad_status`` (empty,
    non-digit or beyond 32 bits) and ``error_status`` (400 or more).
    """
    others = [c for c in lines.columns if c != col]
    records = parse_access_log(lines, col=col, keep_line=True, with_reason=True)
    return records.where(~F.col("valid")).select(*others, col, "reason")


def with_event_time(records: DataFrame) -> DataFrame:
    """Add ``event_time``: the logged wall clock as TIMESTAMP_NTZ, null if it does not parse.

    Like the tokens, the parsed time is materialised once by a ``Generate``, so
    a filter on the day or hour does not repeat the parse below it.
    """
    return materialize(records, fx.event_time(F.col("time_local")), "event_time")


def with_day(records: DataFrame) -> DataFrame:
    """Add ``day`` (``yyyy-MM-dd``), deriving ``event_time`` first when absent."""
    if "event_time" not in records.columns:
        records = with_event_time(records)
    return records.withColumn("day", fx.day_bucket(F.col("event_time")))


def with_hour(records: DataFrame) -> DataFrame:
    """Add ``hour`` (``yyyy-MM-dd:HH``, date and hour), deriving ``event_time`` when absent."""
    if "event_time" not in records.columns:
        records = with_event_time(records)
    return records.withColumn("hour", fx.hour_bucket(F.col("event_time")))


def with_bytes_sent(records: DataFrame) -> DataFrame:
    """Add ``bytes_sent``: the response size as BIGINT, null when not a fitting integer."""
    return records.withColumn("bytes_sent", fx.bytes_number(F.col("body_bytes_sent")))


def with_referrer_domain(records: DataFrame) -> DataFrame:
    """Add ``referrer_domain``, the domain key of ``http_referer``."""
    return records.withColumn("referrer_domain", fx.referrer_domain(F.col("http_referer")))


def with_agent_key(df: DataFrame, col: str = "http_user_agent") -> DataFrame:
    """Add ``agent``: the first one or two space-separated words of a user agent.

    Parsed records already hold at most two words, so this is the identity on
    them; it serves tables that hold whole agent strings.
    """
    return df.withColumn("agent", fx.agent_key(F.col(col)))


def with_event_instant(records: DataFrame) -> DataFrame:
    """Add ``event_instant``: event_time minus the logged zone offset, as a UTC TIMESTAMP.

    Needs ``zone_offset_seconds`` (``parse_access_log(with_zone=True)``); null
    when the time or the offset does not parse.
    """
    if "event_time" not in records.columns:
        records = with_event_time(records)
    return records.withColumn(
        "event_instant", fx.event_instant(F.col("event_time"), F.col("zone_offset_seconds"))
    )


def ensure(records: DataFrame, *columns: str) -> DataFrame:
    """Derive any of the named columns that the records do not carry yet."""
    derivations = {
        "event_time": with_event_time,
        "day": with_day,
        "hour": with_hour,
        "bytes_sent": with_bytes_sent,
        "referrer_domain": with_referrer_domain,
        "event_instant": with_event_instant,
    }
    for name in columns:
        if name not in records.columns:
            records = derivations[name](records)
    return records


def log_event_times(records: DataFrame) -> DataFrame:
    """Records with ``event_time``, ``day`` and ``hour`` derived from ``time_local``."""
    return ensure(records, "event_time", "day", "hour")
