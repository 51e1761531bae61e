"""Column expressions for combined-format access-log lines.

A line is cut at every single space, after trailing spaces are removed, with
no regard for quotes or brackets; every field is taken by token position.  All
expressions here are built-in Spark expressions, so they stay inside
whole-stage code generation and never raise on dirty input (ANSI mode on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A combined-format line has at least this many space-separated tokens.
MIN_TOKENS = 12

# Token positions of the fields, counted from 0.
ADDR_TOKEN = 0
IDENT_TOKEN = 1
TIME_TOKEN = 3
ZONE_TOKEN = 4
REQUEST_TOKEN = 6
STATUS_TOKEN = 8
BYTES_TOKEN = 9
REFERER_TOKEN = 10
AGENT_TOKEN = 11

# Validation outcomes of a line, in the order they are tested.
REASON_TOO_FEW_TOKENS = "too_few_tokens"
REASON_BAD_STATUS = "bad_status"
REASON_ERROR_STATUS = "error_status"

# English three-letter month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Shape of the time field: day/Mon/year:HH:mm:ss, one- or two-digit day.  Patterns end in \z,
# since $ would also match before a final line break.
_TIME_SHAPE = r"^[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
_DIGITS = r"^[0-9]+\z"
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_ZONE_SHAPE = r"^[+-][0-9]{4}\]\z"
_DOTTED_QUAD = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"


def line_tokens(value: Column) -> Column:
    """Tokens of a line: trailing spaces (U+0020 only) removed, then cut at each space."""
    return F.split(F.rtrim(value), " ")


def token(tokens: Column, index: int) -> Column:
    """Token ``index`` of a line with enough tokens, else null."""
    return F.when(F.size(tokens) >= MIN_TOKENS, F.get(tokens, index))


def time_field(tokens: Column) -> Column:
    """The time token without its leading bracket (empty if the token is empty)."""
    return F.substring(token(tokens, TIME_TOKEN), 2, 1 << 30)


def agent_field(tokens: Column) -> Column:
    """Token 11, plus a space and token 12 when the line has one."""
    return F.when(
        F.size(tokens) > MIN_TOKENS,
        F.concat_ws(" ", F.get(tokens, AGENT_TOKEN), F.get(tokens, AGENT_TOKEN + 1)),
    ).otherwise(token(tokens, AGENT_TOKEN))


def status_number(status: Column) -> Column:
    """The status as a 32-bit integer when it is ASCII digits that fit, else null."""
    return F.when(status.rlike(_DIGITS), status.try_cast("int"))


def is_valid(tokens: Column, status: Column) -> Column:
    """Never-null validity: enough tokens and a numeric status below 400."""
    return F.coalesce(
        (F.size(tokens) >= MIN_TOKENS) & (status_number(status) < 400), F.lit(False)
    )


def invalid_reason(tokens: Column, status: Column) -> Column:
    """Why a line fails validation, or null for a valid line."""
    number = status_number(status)
    return (
        F.when(F.size(tokens) < MIN_TOKENS, F.lit(REASON_TOO_FEW_TOKENS))
        .when(number.isNull(), F.lit(REASON_BAD_STATUS))
        .when(number >= 400, F.lit(REASON_ERROR_STATUS))
    )


def event_time(time_local: Column) -> Column:
    """Logged wall-clock time as TIMESTAMP_NTZ, or null when the field is not a real time.

    The field must be exactly ``d/Mon/yyyy:HH:mm:ss`` with an English three-letter
    month (any case).  Impossible dates such as 30 February give null.  The zone
    offset is not part of the field, and no session time zone is involved.  A
    one-digit day is padded so every part sits at a fixed position.
    """
    t = F.when(F.substring(time_local, 2, 1) == "/", F.concat(F.lit("0"), time_local)).otherwise(time_local)
    month_at = F.instr(F.lit("".join(MONTHS)), F.lower(F.substring(t, 4, 3)))
    return F.when(
        time_local.rlike(_TIME_SHAPE) & (month_at % 3 == 1),
        F.try_make_timestamp_ntz(
            years=F.substring(t, 8, 4).cast("int"),
            months=((month_at + 2) / 3).cast("int"),
            days=F.substring(t, 1, 2).cast("int"),
            hours=F.substring(t, 13, 2).cast("int"),
            mins=F.substring(t, 16, 2).cast("int"),
            secs=F.substring(t, 19, 2).cast("decimal(16,6)"),
        ),
    )


def day_bucket(ts: Column) -> Column:
    """Day bucket ``yyyy-MM-dd`` of a TIMESTAMP_NTZ value.

    Built from the date part, not ``date_format``: formatting a TIMESTAMP_NTZ
    goes through the session time zone and moves times in a daylight-saving gap.
    """
    return ts.cast("date").cast("string")


def hour_bucket(ts: Column) -> Column:
    """Date-and-hour bucket ``yyyy-MM-dd:HH`` of a TIMESTAMP_NTZ value (zone-independent)."""
    return F.concat(day_bucket(ts), F.lit(":"), F.lpad(F.hour(ts).cast("string"), 2, "0"))


def zone_offset_seconds(tokens: Column) -> Column:
    """Offset of token 4 (``+HHMM]``) in seconds east of UTC, or null if malformed."""
    zone = token(tokens, ZONE_TOKEN)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(zone, 2, 2).cast("int")
    minutes = F.substring(zone, 4, 2).cast("int")
    return F.when(zone.rlike(_ZONE_SHAPE), sign * (hours * 3600 + minutes * 60))


def event_instant(ts: Column, offset_seconds: Column) -> Column:
    """The UTC instant of a logged wall-clock time and its zone offset, as TIMESTAMP.

    The wall clock is read as if it were UTC, then the offset is subtracted, so
    no session time zone takes part.
    """
    days = F.unix_date(ts.cast("date")).cast("bigint")
    wall_seconds = days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.timestamp_seconds(wall_seconds - offset_seconds)


def bytes_number(field: Column) -> Column:
    """A byte count as a signed 64-bit integer when it is an optional sign and digits that fit."""
    return F.when(field.rlike(_SIGNED_DIGITS), field.try_cast("bigint"))


def referrer_domain(referer: Column) -> Column:
    """Reduce a raw referrer field (quotes included) to its domain key.

    Fields shorter than eight characters are kept as they are, so direct traffic
    keeps the key ``"-"``.  Otherwise every double quote, then every ``http://``,
    then every ``https://`` is removed, the rest is lower-cased, and it is cut
    before the first ``/`` unless there is none or it is the first character.
    """
    stripped = F.lower(
        F.replace(F.replace(F.replace(referer, F.lit('"'), F.lit("")), F.lit("http://"), F.lit("")),
                  F.lit("https://"), F.lit(""))
    )
    cut = F.when(F.instr(stripped, "/") > 1, F.substring_index(stripped, "/", 1)).otherwise(stripped)
    return F.when(F.length(referer) < 8, referer).otherwise(cut)


def agent_key(agent: Column) -> Column:
    """First two space-separated words of a whole user-agent string, or the only one."""
    return F.substring_index(agent, " ", 2)


def ipv4_number(addr: Column) -> Column:
    """An address of four dot-separated decimal parts 0..255 as a number, else null.

    Only ASCII digits are accepted; leading zeros are allowed.
    """
    parts = F.split(addr, r"\.")
    nums = [
        F.regexp_replace(F.get(parts, i), "^0+(?=.)", "").try_cast("bigint") for i in range(4)
    ]
    in_range = None
    for n in nums:
        ok = n <= 255
        in_range = ok if in_range is None else (in_range & ok)
    value = nums[0] * 16777216 + nums[1] * 65536 + nums[2] * 256 + nums[3]
    return F.when(addr.rlike(_DOTTED_QUAD) & in_range, value)
