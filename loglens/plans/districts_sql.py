"""DuckDB reference SQL for the district queries of ``districts`` and ``jobs``."""

from __future__ import annotations

from loglens.plans.duckdb_fragments import records_cte

_R = "WITH " + records_cte(extra="file_name, line_no, arrived_at")

_ADDR = """
addrs AS (
  SELECT remote_addr,
    CASE WHEN regexp_full_match(remote_addr, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+') THEN
      list_transform(string_split(remote_addr, '.'),
                     lambda p: TRY_CAST(coalesce(nullif(ltrim(p, '0'), ''), '0') AS BIGINT)) END AS parts
  FROM (SELECT DISTINCT remote_addr FROM records WHERE remote_addr IS NOT NULL)
),
numbered AS (
  SELECT remote_addr,
    CASE WHEN list_max(parts) <= 255 AND list_count(parts) = 4
         THEN parts[1] * 16777216 + parts[2] * 65536 + parts[3] * 256 + parts[4] END AS ip_number
  FROM addrs
),
located AS (
  SELECT n.remote_addr, n.ip_number, coalesce(r.district, 'unknown') AS district
  FROM numbered n LEFT JOIN district_ranges r ON n.ip_number BETWEEN r.ip_start AND r.ip_end
)"""

ADDRESS_TO_DISTRICT = _R + "," + _ADDR + """
SELECT remote_addr, ip_number, district FROM located"""

VIEWS_AND_IPS_PER_DISTRICT = _R + "," + _ADDR + """
SELECT l.district, count(*) AS page_views, count(DISTINCT r.remote_addr) AS unique_ips
FROM records r JOIN located l USING (remote_addr) WHERE r.valid GROUP BY l.district"""

VIEWS_AND_IPS_PER_DAY_AND_DISTRICT = _R + "," + _ADDR + """
SELECT r.day, l.district, count(*) AS page_views, count(DISTINCT r.remote_addr) AS unique_ips
FROM records r JOIN located l USING (remote_addr) WHERE r.valid AND r.day IS NOT NULL GROUP BY r.day, l.district"""

RANGE_TABLE_PROBLEMS = """
SELECT ip_start, 'inverted' AS problem, CAST(NULL AS BIGINT) AS other_start FROM district_ranges WHERE ip_start > ip_end
UNION ALL
SELECT ip_start, 'out_of_range', CAST(NULL AS BIGINT) FROM district_ranges
WHERE ip_start < 0 OR ip_start > 4294967295 OR ip_end < 0 OR ip_end > 4294967295
UNION ALL
SELECT a.ip_start, 'overlap', b.ip_start FROM district_ranges a JOIN district_ranges b
  ON b.ip_start > a.ip_start AND b.ip_start <= a.ip_end
WHERE a.ip_start <= a.ip_end AND b.ip_start <= b.ip_end"""
