"""DuckDB reference SQL for the text-corpus queries of ``text_reports`` and ``jobs``."""

from __future__ import annotations

from loglens.plans.duckdb_fragments import words_cte

_W = "WITH " + words_cte()

TOKENS_WITH_POSITIONS = _W + """
SELECT file_name, line_no, CAST(token_index AS INTEGER) AS token_index, word FROM words"""

WORD_OCCURRENCES = _W + """
SELECT word, count(*) AS occurrences FROM words GROUP BY word"""

WORD_OCCURRENCES_PER_FILE = _W + """
SELECT file_name, word, count(*) AS occurrences FROM words GROUP BY file_name, word"""

HUNDRED_MOST_FREQUENT_WORDS = _W + """
SELECT CAST(rank AS INTEGER) AS rank, word, occurrences FROM (
  SELECT word, occurrences, row_number() OVER (ORDER BY occurrences DESC, word) AS rank
  FROM (SELECT word, count(*) AS occurrences FROM words GROUP BY word))
WHERE rank <= 100"""

WORD_FILES_AND_OCCURRENCES = _W + """
SELECT word, count(DISTINCT file_name) AS files, count(*) AS occurrences FROM words GROUP BY word"""

WORDS_WITH_LINES_AND_WEIGHT = "WITH " + words_cte() + """, entries AS (
  SELECT word, file_name, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS line_nos FROM words GROUP BY word, file_name)
SELECT *, occurrences * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM entries"""

WORD_PAIRS_BEYOND_CHANCE = _W + """, pairs AS (
  SELECT a.word AS a, b.word AS b FROM (
    SELECT unnest(range(1, len(w))) AS i, w FROM tokenised) t, LATERAL (SELECT t.w[t.i] AS word) a, LATERAL (SELECT t.w[t.i + 1] AS word) b),
cells AS (
  SELECT a, b, CAST(count(*) AS DOUBLE) AS o, sum(count(*)) OVER (PARTITION BY a) AS r, sum(count(*)) OVER (PARTITION BY b) AS c, sum(count(*)) OVER () AS n
  FROM pairs GROUP BY a, b),
weighed AS (
  SELECT a, b, o, r * c / n AS e, 2 * list_sum(list_transform(
    [[o, r * c / n], [r - o, r * (n - c) / n], [c - o, (n - r) * c / n], [n - r - c + o, (n - r) * (n - c) / n]],
    lambda x: CASE WHEN x[1] > 0 THEN x[1] * ln(x[1] / x[2]) ELSE 0 END)) AS g
  FROM cells)
SELECT a AS first_word, b AS second_word, CAST(o AS BIGINT) AS occurrences, e AS expected, g AS log_likelihood
FROM weighed WHERE o >= 5 AND o > e AND g >= 10.83"""
