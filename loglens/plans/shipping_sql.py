"""DuckDB reference SQL for the shipping, deduplication and session queries."""

from __future__ import annotations

from loglens.plans.duckdb_fragments import deduped_cte, records_cte

_D = "WITH " + deduped_cte()
_DR = _D + "," + records_cte(source="deduped", extra="file_name, line_no, first_arrived_at")

DEDUPLICATED_LINES = _D + """
SELECT file_name, line_no, value, first_arrived_at, copies FROM deduped"""

DEDUPLICATED_DAILY_VIEWS = _DR + """
SELECT day, count(*) AS page_views, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_sent
FROM records WHERE valid AND day IS NOT NULL GROUP BY day"""

LINE_NUMBER_GAPS = """
WITH present AS (SELECT DISTINCT file_name, line_no FROM access_lines),
stats AS (SELECT file_name, count(*) AS lines, max(line_no) AS max_line_no FROM present GROUP BY file_name),
cands AS (
  SELECT s.file_name, c.n FROM stats s, LATERAL (SELECT unnest(range(1, s.max_line_no + 1)) AS n) c
)
SELECT s.file_name, s.lines, s.max_line_no, s.max_line_no - s.lines AS missing_lines,
       (SELECT min(c.n) FROM cands c WHERE c.file_name = s.file_name
          AND NOT EXISTS (SELECT 1 FROM present p WHERE p.file_name = c.file_name AND p.line_no = c.n)) AS first_missing
FROM stats s"""

REPEATED_SHIPMENTS_PER_FILE = """
SELECT file_name, count(*) AS rows, count(DISTINCT line_no) AS lines,
       count(DISTINCT (line_no, arrived_at)) - count(DISTINCT line_no) AS reshipped,
       count(*) - count(DISTINCT (line_no, arrived_at)) AS double_delivered
FROM access_lines GROUP BY file_name HAVING count(*) > count(DISTINCT line_no)"""

LINE_QUALITY_PER_FILE = _DR + """
SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE value = '') AS empty_lines,
  count(*) FILTER (WHERE reason = 'too_few_tokens') AS short_lines,
  count(*) FILTER (WHERE ntok = 10) AS common_format,
  count(*) FILTER (WHERE reason = 'bad_status') AS bad_status,
  count(*) FILTER (WHERE reason = 'error_status') AS error_status,
  count(*) FILTER (WHERE valid) AS valid_lines,
  count(*) FILTER (WHERE valid AND event_time IS NULL) AS untimed_valid,
  count(*) FILTER (WHERE valid AND bytes_sent IS NULL) AS no_bytes_valid
FROM records GROUP BY file_name"""

LINE_INSTANTS = _DR + """, instants AS (
  SELECT *, event_time - to_seconds(
      (CASE WHEN substr(zone, 1, 1) = '-' THEN -1 ELSE 1 END)
      * (CAST(substr(zone, 2, 2) AS INTEGER) * 3600 + CAST(substr(zone, 4, 2) AS INTEGER) * 60)) AS instant
  FROM records WHERE event_time IS NOT NULL AND regexp_full_match(zone, '[+-][0-9]{4}\\]')
)"""

LATE_LINES_PER_DAY = LINE_INSTANTS + """, d AS (
  SELECT day, epoch_us(first_arrived_at) - epoch_us(instant) AS delay FROM instants)
SELECT day, count(*) AS lines, count(*) FILTER (WHERE delay > 3600000000) AS late_lines,
       CAST(floor(max(delay) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY day"""

SESSIONS_WITH_30_MINUTE_GAP = LINE_INSTANTS + """, s AS (
  SELECT remote_addr, epoch_us(instant) AS t, bytes_sent FROM instants WHERE valid),
g AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY remote_addr ORDER BY t) <= 1800000000 THEN 0 ELSE 1 END AS is_new
  FROM s),
n AS (SELECT *, sum(is_new) OVER (PARTITION BY remote_addr ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT remote_addr, timezone('UTC', make_timestamp(min(t))) AS session_start,
       timezone('UTC', make_timestamp(max(t))) AS session_end,
       count(*) AS requests, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_sent
FROM n GROUP BY remote_addr, sid"""

SESSION_ENTRY_EXIT_PAGES = LINE_INSTANTS + """, s AS (
  SELECT remote_addr, epoch_us(instant) AS t, split_part(request, '?', 1) AS page FROM instants WHERE valid),
g AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY remote_addr ORDER BY t) <= 1800000000 THEN 0 ELSE 1 END AS is_new
  FROM s),
n AS (SELECT *, sum(is_new) OVER (PARTITION BY remote_addr ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g),
sess AS (
  SELECT remote_addr, sid, min({'t': t, 'page': page}).page AS entry, max({'t': t, 'page': page}).page AS exit, count(*) AS n
  FROM n GROUP BY remote_addr, sid),
pages AS (SELECT entry AS page FROM sess UNION SELECT exit FROM sess)
SELECT p.page,
  (SELECT count(*) FROM sess WHERE entry = p.page) AS entries,
  (SELECT count(*) FROM sess WHERE exit = p.page) AS exits,
  (SELECT count(*) FROM sess WHERE entry = p.page AND n = 1) AS bounces
FROM pages p"""

SESSION_STATS_PER_DAY = "WITH sess AS (" + SESSIONS_WITH_30_MINUTE_GAP.replace("\n", "\n  ") + """
)
SELECT strftime(timezone('UTC', session_start), '%Y-%m-%d') AS day, count(*) AS sessions,
       avg((epoch_us(session_end) - epoch_us(session_start)) / 1000000.0) AS avg_duration_seconds,
       avg(requests) AS avg_requests, count(*) FILTER (WHERE requests = 1) AS single_request_sessions
FROM sess GROUP BY day"""

REFERRER_TO_PATH_EDGES = "WITH " + records_cte() + """
SELECT referrer_domain AS source, split_part(request, '?', 1) AS target, count(*) AS views
FROM records WHERE valid AND referrer_domain <> '"-"' GROUP BY source, target"""

PARSED_RECORD_TABLE = _DR + """
SELECT file_name, line_no, first_arrived_at, remote_addr, remote_user, request, status, http_referer,
       http_user_agent AS agent, event_time, day, hour, bytes_sent, referrer_domain
FROM records WHERE valid"""

DAILY_SUMMARY_OF_DEDUPLICATED_LINES = _DR + """
SELECT day, count(*) AS page_views, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_sent,
       count(DISTINCT remote_addr) AS unique_ips
FROM records WHERE valid AND day IS NOT NULL GROUP BY day"""

LINES_LEFT_AFTER_ERASURE = _DR + """
SELECT CASE WHEN valid THEN 'records' ELSE 'quarantine' END AS store, file_name, line_no, split_part(value, ' ', 1) AS client
FROM records WHERE split_part(value, ' ', 1) NOT IN (
  SELECT remote_addr FROM client_labels WHERE NOT is_automated AND remote_addr IS NOT NULL)"""
