"""DuckDB reference SQL for the queries about how a site is used."""

from __future__ import annotations

from loglens.plans.duckdb_fragments import records_cte
from loglens.plans.shipping_sql import LINE_INSTANTS, SESSIONS_WITH_30_MINUTE_GAP

_R = "WITH " + records_cte()

MOST_REQUESTS_IN_A_MINUTE = LINE_INSTANTS + """, held AS (
  SELECT remote_addr, epoch_us(instant) AS t,
    count(*) OVER (PARTITION BY remote_addr ORDER BY epoch_us(instant) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS n
  FROM instants WHERE remote_addr IS NOT NULL)
SELECT remote_addr, count(*) AS requests, max(n) AS peak_requests,
       timezone('UTC', make_timestamp(min(t) FILTER (WHERE n = top))) AS peak_start
FROM (SELECT *, max(n) OVER (PARTITION BY remote_addr) AS top FROM held) GROUP BY remote_addr"""

PAGE_TO_NEXT_PAGE = LINE_INSTANTS + """, steps AS (
  SELECT split_part(request, '?', 1) AS page, epoch_us(instant) AS t,
    lead(split_part(request, '?', 1)) OVER w AS to_page, lead(epoch_us(instant)) OVER w AS next_t
  FROM instants WHERE valid WINDOW w AS (PARTITION BY remote_addr ORDER BY epoch_us(instant), file_name, line_no)),
pairs AS (SELECT page AS from_page, to_page, count(*) AS transitions FROM steps WHERE next_t - t <= 1800000000 GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_page) AS share FROM pairs"""

CLIENTS_BACK_AFTER_DAYS = _R + """, active AS (
  SELECT DISTINCT remote_addr, CAST(day AS DATE) AS day FROM records WHERE valid AND day IS NOT NULL),
firsts AS (SELECT remote_addr, min(day) AS first_day FROM active GROUP BY remote_addr),
cohorts AS (SELECT first_day, count(*) AS cohort_clients FROM firsts GROUP BY first_day)
SELECT strftime(first_day, '%Y-%m-%d') AS first_day, CAST(day - first_day AS INTEGER) AS days_after,
       max(cohort_clients) AS cohort_clients, count(*) AS active_clients, count(*) / max(cohort_clients) AS retention
FROM active JOIN firsts USING (remote_addr) JOIN cohorts USING (first_day) GROUP BY 1, 2"""

RESPONSE_SECONDS_PER_PAGE = _R + """, timed AS (
  SELECT split_part(request, '?', 1) AS page, CAST(substr(last, 4) AS DOUBLE) AS s
  FROM (SELECT *, string_split(rtrim(value, ' '), ' ')[-1] AS last FROM records WHERE valid)
  WHERE regexp_full_match(last, 'rt=[0-9]+\\.[0-9]+'))
SELECT page, count(*) AS requests, avg(s) AS mean_seconds, quantile_disc(s, 0.5) AS median_seconds,
       quantile_disc(s, 0.95) AS p95_seconds, max(s) AS max_seconds
FROM timed GROUP BY page"""

LINKS_ANSWERED_WITH_404 = _R + """
SELECT http_referer, request, count(*) AS hits, count(DISTINCT remote_addr) AS clients, max(event_time) AS last_seen
FROM records WHERE status = '404' AND http_referer NOT IN ('"-"', '""') GROUP BY http_referer, request"""

MOST_OPEN_SESSIONS_PER_HOUR = "WITH visits AS (" + SESSIONS_WITH_30_MINUTE_GAP + """), spans AS (
  SELECT epoch_us(session_start) AS s, epoch_us(session_end) AS e FROM visits),
hours AS (SELECT unnest(range(min(s) // 3600000000, max(e) // 3600000000 + 1)) AS h FROM spans),
moments AS (SELECT h, h * 3600000000 AS t FROM hours UNION SELECT s // 3600000000, s FROM spans),
held AS (SELECT h, t, (SELECT count(*) FROM spans WHERE s <= t AND t <= e) AS n FROM moments)
SELECT timezone('UTC', make_timestamp(h * 3600000000)) AS hour_start,
       (SELECT count(*) FROM spans WHERE s // 3600000000 = h) AS started_sessions, max(n) AS peak_sessions,
       timezone('UTC', make_timestamp(min(t) FILTER (WHERE n = top))) AS peak_at
FROM (SELECT *, max(n) OVER (PARTITION BY h) AS top FROM held) GROUP BY h"""


def _funnel(prefixes: tuple[str, ...]) -> str:
    """One CTE per step: the first line of each client with the step's prefix after the step before."""
    steps, rows = [], []
    for k, prefix in enumerate(prefixes, 1):
        before, since = (f"JOIN step{k - 1} b USING (remote_addr) WHERE l.hit > b.hit AND", "any_value(b.hit.t)") if k > 1 else ("WHERE", "NULL")
        steps.append(f"step{k} AS (SELECT remote_addr, min(l.hit) AS hit, {since} AS since FROM lines l {before} starts_with(request, '{prefix}') GROUP BY remote_addr)")
        rows.append(
            f"SELECT CAST({k} AS INTEGER) AS step, '{prefix}' AS path_prefix, count(*) AS clients, "
            f"count(*) / nullif((SELECT count(*) FROM step1), 0) AS share_of_first, "
            f"CAST(quantile_disc((hit.t - since) // 1000000, 0.5) AS BIGINT) AS median_seconds FROM step{k}"
        )
    lines = "lines AS (SELECT remote_addr, request, {'t': epoch_us(instant), 'f': file_name, 'l': line_no} AS hit FROM instants WHERE valid)"
    return ", ".join([LINE_INSTANTS, lines, *steps]) + " " + " UNION ALL ".join(rows)


CLIENTS_PER_PURCHASE_STEP = _funnel(("/search", "/product/", "/cart", "/login"))

PRODUCTS_IN_USER_AGENTS = _R + """, agents AS (
  SELECT row_number() OVER () AS id, remote_addr, string_split(value, '"')[6] AS agent FROM records WHERE valid),
pieces AS (SELECT id, remote_addr, unnest(regexp_split_to_array(agent, '[ ,;()]')) AS piece FROM agents),
named AS (
  SELECT DISTINCT id, remote_addr, split_part(piece, '/', 1) AS product, regexp_extract(split_part(piece, '/', 2), '^[0-9]+') AS major_version
  FROM pieces WHERE strpos(piece, '/') > 1 AND regexp_matches(split_part(piece, '/', 2), '^[0-9]'))
SELECT product, major_version, count(*) AS page_views, count(DISTINCT remote_addr) AS clients,
       count(*) / (SELECT count(*) FROM agents) AS share
FROM named GROUP BY product, major_version"""
