"""DuckDB reference SQL for the access-log queries of ``log_reports`` and ``jobs``."""

from __future__ import annotations

from loglens.plans.duckdb_fragments import records_cte

_R = "WITH " + records_cte(extra="file_name, line_no, arrived_at")
_V = _R + ", v AS (SELECT * FROM records WHERE valid)"

PARSED_ACCESS_LINES = _R + """
SELECT file_name, line_no, arrived_at, remote_addr, remote_user, time_local, request, status,
       body_bytes_sent, http_referer, http_user_agent, valid FROM records"""

VALID_REQUESTS = _R + """
SELECT file_name, line_no, arrived_at, remote_addr, remote_user, time_local, request, status,
       body_bytes_sent, http_referer, http_user_agent FROM records WHERE valid"""

INVALID_LINES_WITH_REASON = _R + """
SELECT file_name, line_no, arrived_at, value, reason FROM records WHERE NOT valid"""

EVENT_TIMES = _R + """
SELECT file_name, line_no, arrived_at, time_local, event_time, day, hour FROM records"""

RESPONSE_BYTES = _R + """
SELECT file_name, line_no, arrived_at, body_bytes_sent, bytes_sent FROM records"""

REFERRER_DOMAIN_KEYS = _R + """
SELECT http_referer, any_value(referrer_domain) AS referrer_domain, count(*) AS rows
FROM records WHERE http_referer IS NOT NULL GROUP BY http_referer"""

AGENT_KEY_COUNTS = _R + """
SELECT http_user_agent AS agent, count(*) AS rows, CAST(sum(CAST(valid AS INTEGER)) AS BIGINT) AS valid_rows
FROM records WHERE http_user_agent IS NOT NULL GROUP BY http_user_agent"""

PAGE_VIEWS_PER_DAY = _V + """
SELECT day, count(*) AS page_views FROM v WHERE day IS NOT NULL GROUP BY day"""

PAGE_VIEWS_PER_HOUR = _V + """
SELECT hour, count(*) AS page_views FROM v WHERE hour IS NOT NULL GROUP BY hour"""

PAGE_VIEWS_PER_AGENT = _V + """
SELECT http_user_agent AS agent, count(*) AS page_views FROM v GROUP BY http_user_agent"""

BYTES_PER_DAY = _V + """
SELECT day, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_sent FROM v WHERE day IS NOT NULL GROUP BY day"""

UNIQUE_IPS_PER_DAY = _V + """
SELECT day, count(DISTINCT remote_addr) AS unique_ips FROM v WHERE day IS NOT NULL GROUP BY day"""

UNIQUE_IPS_PER_REFERRER = _V + """
SELECT referrer_domain, count(DISTINCT remote_addr) AS unique_ips FROM v GROUP BY referrer_domain"""

REFERRER_REPORT_POSITIONS = _V + """
SELECT row_number() OVER (ORDER BY referrer_domain) AS position, referrer_domain, unique_ips
FROM (SELECT referrer_domain, count(DISTINCT remote_addr) AS unique_ips FROM v GROUP BY referrer_domain)"""

ALL_SIX_REPORTS = _V + """
SELECT 'pv' AS report, day AS key, count(*) AS value FROM v WHERE day IS NOT NULL GROUP BY day
UNION ALL SELECT 'time', hour, count(*) FROM v WHERE hour IS NOT NULL GROUP BY hour
UNION ALL SELECT 'browser', http_user_agent, count(*) FROM v GROUP BY http_user_agent
UNION ALL SELECT 'bytes', day, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) FROM v WHERE day IS NOT NULL GROUP BY day
UNION ALL SELECT 'ip', day, count(DISTINCT remote_addr) FROM v WHERE day IS NOT NULL GROUP BY day
UNION ALL SELECT 'domainip', referrer_domain, count(DISTINCT remote_addr) FROM v GROUP BY referrer_domain"""

DAILY_TRAFFIC = _V + """
SELECT day, count(*) AS page_views, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_sent,
       count(DISTINCT remote_addr) AS unique_ips
FROM v WHERE day IS NOT NULL GROUP BY day"""

HOURLY_UNIQUE_IPS = _V + """
SELECT hour, count(DISTINCT remote_addr) AS unique_ips, count(*) AS page_views
FROM v WHERE hour IS NOT NULL GROUP BY hour"""

DAILY_VIEWS_PER_AGENT = _V + """
SELECT day, http_user_agent AS agent, count(*) AS page_views FROM v WHERE day IS NOT NULL GROUP BY day, http_user_agent"""

REFERRER_VIEWS_AND_BYTES = _V + """
SELECT referrer_domain, count(*) AS page_views, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_sent
FROM v GROUP BY referrer_domain"""

DAILY_REFERRER_VIEWS_AND_IPS = _V + """
SELECT day, referrer_domain, count(*) AS page_views, count(DISTINCT remote_addr) AS unique_ips
FROM v WHERE day IS NOT NULL GROUP BY day, referrer_domain"""

TOP_TEN_REFERRERS_PER_DAY = _V + """
SELECT day, CAST(rank AS INTEGER) AS rank, referrer_domain, page_views FROM (
  SELECT day, referrer_domain, page_views,
         row_number() OVER (PARTITION BY day ORDER BY page_views DESC, referrer_domain) AS rank
  FROM (SELECT day, referrer_domain, count(*) AS page_views FROM v
        WHERE day IS NOT NULL AND referrer_domain <> '"-"' GROUP BY day, referrer_domain))
WHERE rank <= 10"""

PATH_VIEWS_AND_BYTES = _V + """
SELECT request, count(*) AS page_views, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_sent
FROM v GROUP BY request"""

TOP_TWENTY_PATHS_PER_DAY = _V + """
SELECT day, CAST(rank AS INTEGER) AS rank, request, page_views FROM (
  SELECT day, request, page_views,
         row_number() OVER (PARTITION BY day ORDER BY page_views DESC, request) AS rank
  FROM (SELECT day, request, count(*) AS page_views FROM v WHERE day IS NOT NULL GROUP BY day, request))
WHERE rank <= 20"""

STATUS_COUNTS_PER_DAY = _R + """
SELECT day, status, count(*) AS requests FROM records
WHERE status IS NOT NULL AND day IS NOT NULL GROUP BY day, status"""

ERROR_SHARE_PER_HOUR = _R + """
SELECT hour, count(*) AS requests,
       count(*) FILTER (WHERE regexp_full_match(status, '[0-9]+')
                          AND TRY_CAST(status AS INTEGER) BETWEEN 400 AND 599) AS errors,
       CAST(errors AS DOUBLE) / requests AS error_rate
FROM records WHERE status IS NOT NULL AND hour IS NOT NULL GROUP BY hour"""

CLIENT_VIEWS_BYTES_DAYS = _V + """
SELECT remote_addr, count(*) AS page_views, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_sent,
       count(DISTINCT day) AS active_days
FROM v GROUP BY remote_addr"""

TOP_TEN_CLIENTS_PER_DAY = _V + """
SELECT day, CAST(rank AS INTEGER) AS rank, remote_addr, page_views FROM (
  SELECT day, remote_addr, page_views,
         row_number() OVER (PARTITION BY day ORDER BY page_views DESC, remote_addr) AS rank
  FROM (SELECT day, remote_addr, count(*) AS page_views FROM v WHERE day IS NOT NULL GROUP BY day, remote_addr))
WHERE rank <= 10"""

CLIENT_FIRST_LAST_SEEN = _V + """
SELECT remote_addr, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS page_views,
       count(DISTINCT day) AS days_seen
FROM v WHERE event_time IS NOT NULL GROUP BY remote_addr"""

NEW_AND_RETURNING_CLIENTS = _V + """, pairs AS (
  SELECT DISTINCT day, remote_addr FROM v WHERE day IS NOT NULL),
firsts AS (SELECT remote_addr, min(day) AS first_day FROM pairs GROUP BY remote_addr)
SELECT p.day, count(*) FILTER (WHERE p.day = f.first_day) AS new_ips,
       count(*) FILTER (WHERE p.day > f.first_day) AS returning_ips
FROM pairs p JOIN firsts f USING (remote_addr) GROUP BY p.day"""

WEEKLY_AND_TOTAL_UNIQUE_IPS = _V + """
SELECT strftime(CAST(day AS DATE), '%G-W%V') AS period, count(DISTINCT remote_addr) AS unique_ips,
       count(*) AS page_views
FROM v WHERE day IS NOT NULL GROUP BY period
UNION ALL
SELECT 'all', count(DISTINCT remote_addr), count(*) FROM v WHERE day IS NOT NULL"""

AGENT_VIEWS_BYTES_MAX = _V + """
SELECT http_user_agent AS agent, count(*) AS page_views, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_sent,
       max(bytes_sent) AS max_bytes
FROM v GROUP BY http_user_agent"""

_HOURLY = _V + """, hourly AS (
  SELECT hour, count(*) AS page_views FROM v WHERE hour IS NOT NULL GROUP BY hour)"""

_FILLED = _HOURLY + """, bounds AS (
  SELECT min(strptime(hour, '%Y-%m-%d:%H')) AS lo, max(strptime(hour, '%Y-%m-%d:%H')) AS hi FROM hourly),
filled AS (
  SELECT strftime(ts, '%Y-%m-%d:%H') AS hour, ts, coalesce(h.page_views, 0) AS page_views
  FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM bounds) s
  LEFT JOIN hourly h ON h.hour = strftime(s.ts, '%Y-%m-%d:%H'))"""

PEAK_HOUR_PER_DAY = _HOURLY + """
SELECT day, peak_hour, peak_views, day_views, CAST(peak_views AS DOUBLE) / day_views AS peak_share FROM (
  SELECT substr(hour, 1, 10) AS day, hour AS peak_hour, page_views AS peak_views,
         sum(page_views) OVER (PARTITION BY substr(hour, 1, 10)) AS day_views,
         row_number() OVER (PARTITION BY substr(hour, 1, 10) ORDER BY page_views DESC, hour) AS r
  FROM hourly) WHERE r = 1"""

DAY_OVER_DAY_VIEWS = _V + """, daily AS (
  SELECT day, count(*) AS page_views FROM v WHERE day IS NOT NULL GROUP BY day)
SELECT d.day, d.page_views, p.page_views AS previous_views, d.page_views - p.page_views AS change,
       CAST(d.page_views - p.page_views AS DOUBLE) / p.page_views AS change_ratio
FROM daily d LEFT JOIN daily p ON CAST(p.day AS DATE) = CAST(d.day AS DATE) - INTERVAL 1 DAY"""

ANOMALOUS_HOURS = _FILLED + """, stats AS (
  SELECT hour(ts) AS hod, avg(page_views) AS mean, stddev_pop(page_views) AS sd FROM filled GROUP BY hod)
SELECT hour, CAST(page_views AS BIGINT) AS page_views, mean AS expected, (page_views - mean) / sd AS z
FROM filled JOIN stats ON hour(ts) = hod
WHERE sd > 0 AND page_views > mean + 3 * sd"""

ROLLING_24H_VIEWS = _FILLED + """
SELECT hour, CAST(page_views AS BIGINT) AS page_views,
       CAST(sum(page_views) OVER (ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS BIGINT) AS views_24h
FROM filled"""


VIEWS_BY_LATEST_REVIEW_PER_DAY = _V + """, reviews AS (
  SELECT remote_addr, is_automated FROM (
    SELECT remote_addr, is_automated,
           row_number() OVER (PARTITION BY remote_addr ORDER BY reviewed_at DESC, label_id DESC) AS r
    FROM client_labels WHERE is_automated IS NOT NULL) WHERE r = 1)
SELECT day, count(*) AS page_views,
       count(*) FILTER (WHERE is_automated) AS automated_views,
       count(*) FILTER (WHERE NOT is_automated) AS human_views,
       count(*) FILTER (WHERE is_automated IS NULL) AS unreviewed_views,
       CASE WHEN count(*) FILTER (WHERE is_automated IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE is_automated) / count(*) FILTER (WHERE is_automated IS NOT NULL) END
         AS automated_share
FROM v LEFT JOIN reviews USING (remote_addr) WHERE day IS NOT NULL GROUP BY day"""

BROWSER_AND_OTHER_VIEWS_PER_HOUR = _V + """
SELECT hour, count(*) AS page_views,
       count(*) FILTER (WHERE regexp_matches(http_user_agent, '^"(Mozilla|Opera)/')) AS browser_views,
       count(*) - count(*) FILTER (WHERE regexp_matches(http_user_agent, '^"(Mozilla|Opera)/')) AS other_views,
       CAST(count(*) FILTER (WHERE regexp_matches(http_user_agent, '^"(Mozilla|Opera)/')) AS DOUBLE) / count(*)
         AS browser_share
FROM v WHERE hour IS NOT NULL GROUP BY hour"""
