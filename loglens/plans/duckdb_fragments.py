"""Shared pieces of the DuckDB reference SQL that the tests compare queries with.

The reference SQL restates each query's rules independently of the Spark
code: DuckDB splits, casts and parses dates with its own functions, over
views named after the tables.
"""

from __future__ import annotations


def records_cte(source: str = "access_lines", extra: str = "") -> str:
    """CTEs ``toks`` and ``records``: one parsed record per row of ``source``.

    ``records`` holds the source's other columns (``extra``), the eight fields,
    ``valid``, ``reason``, ``ntok``, ``event_time``, ``day``, ``hour``,
    ``bytes_sent``, ``referrer_domain`` and ``zone``.
    """
    keep = f"{extra}, " if extra else ""
    return f"""
toks AS (
  SELECT {keep}value, string_split(rtrim(value, ' '), ' ') AS t FROM {source}
),
fields AS (
  SELECT {keep}value, len(t) AS ntok,
    CASE WHEN len(t) >= 12 THEN t[1] END AS remote_addr,
    CASE WHEN len(t) >= 12 THEN t[2] END AS remote_user,
    CASE WHEN len(t) >= 12 THEN substr(t[4], 2) END AS time_local,
    CASE WHEN len(t) >= 12 THEN t[5] END AS zone,
    CASE WHEN len(t) >= 12 THEN t[7] END AS request,
    CASE WHEN len(t) >= 12 THEN t[9] END AS status,
    CASE WHEN len(t) >= 12 THEN t[10] END AS body_bytes_sent,
    CASE WHEN len(t) >= 12 THEN t[11] END AS http_referer,
    CASE WHEN len(t) > 12 THEN t[12] || ' ' || t[13] WHEN len(t) = 12 THEN t[12] END AS http_user_agent
  FROM toks
),
records AS (
  SELECT *,
    coalesce(ntok >= 12 AND regexp_full_match(status, '[0-9]+')
             AND TRY_CAST(status AS INTEGER) < 400, false) AS valid,
    CASE WHEN ntok < 12 THEN 'too_few_tokens'
         WHEN NOT regexp_full_match(status, '[0-9]+') OR TRY_CAST(status AS INTEGER) IS NULL THEN 'bad_status'
         WHEN TRY_CAST(status AS INTEGER) >= 400 THEN 'error_status' END AS reason,
    CASE WHEN regexp_full_match(time_local, '[0-9]{{1,2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]')
         THEN try_strptime(time_local, '%d/%b/%Y:%H:%M:%S') END AS event_time,
    strftime(event_time, '%Y-%m-%d') AS day,
    strftime(event_time, '%Y-%m-%d:%H') AS hour,
    CASE WHEN regexp_full_match(body_bytes_sent, '[+-]?[0-9]+') THEN TRY_CAST(body_bytes_sent AS BIGINT) END AS bytes_sent,
    lower(replace(replace(replace(http_referer, '"', ''), 'http://', ''), 'https://', '')) AS _ref,
    CASE WHEN length(http_referer) < 8 THEN http_referer
         WHEN strpos(_ref, '/') > 1 THEN split_part(_ref, '/', 1) ELSE _ref END AS referrer_domain
  FROM fields
)"""


def deduped_cte() -> str:
    """CTE ``deduped``: one row per (file_name, line_no) with first arrival and copies."""
    return """
deduped AS (
  SELECT file_name, line_no, min(value) AS value, min(arrived_at) AS first_arrived_at, count(*) AS copies
  FROM access_lines GROUP BY file_name, line_no
)"""


def words_cte(source: str = "text_lines") -> str:
    """CTE ``words``: one row per token of ``source`` with file_name, line_no, token_index, word."""
    return f"""
tokenised AS (
  SELECT file_name, line_no,
    list_filter(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+'), lambda x: x <> '') AS w
  FROM {source}
),
words AS (
  SELECT file_name, line_no, unnest(range(1, len(w) + 1)) AS token_index, unnest(w) AS word
  FROM tokenised
)"""
