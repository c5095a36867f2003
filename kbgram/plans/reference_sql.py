"""Reference SQL (DuckDB dialect) stating what the corpus jobs compute.

Tests run each statement over the same Parquet tables, registered as views
under their table names, and compare with the Spark jobs.  The SQL is a
restatement of the rules, not the implementation.
"""

# Accepted corpus records: Java-trim, TAB split (>= 4 fields), signed 64-bit
# ASCII count in field 3, exactly three ASCII-white-space separated words.
ACCEPTED_RECORDS_CTE = r"""
parsed AS (
  SELECT line_id, src_file, line, landed_at,
         string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f
  FROM gram_lines
),
checked AS (
  SELECT *, len(f) AS nf,
         CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+')
              THEN TRY_CAST(f[3] AS BIGINT) END AS cnt,
         regexp_extract_all(f[1], '[^ \t\n\x0B\f\r]+') AS ws
  FROM parsed
),
classified AS (
  SELECT *, CASE WHEN nf < 4 THEN 'too_few_fields'
                 WHEN cnt IS NULL THEN 'bad_count'
                 WHEN len(ws) <> 3 THEN 'not_three_words' END AS reason
  FROM checked
),
accepted AS (
  SELECT line_id, src_file, landed_at, ws[1] AS w1, ws[2] AS w2, ws[3] AS w3,
         f[2] AS year, cnt AS match_count
  FROM classified WHERE reason IS NULL
)"""

SURVIVING_RECORDS_CTE = ACCEPTED_RECORDS_CTE + r""",
stops AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL),
surviving AS (
  SELECT * FROM accepted a
  WHERE a.w1 NOT IN (SELECT word FROM stops)
    AND a.w2 NOT IN (SELECT word FROM stops)
    AND a.w3 NOT IN (SELECT word FROM stops)
)"""

COUNTS_CTE = SURVIVING_RECORDS_CTE + r""",
tri AS (SELECT w1, w2, w3, CAST(sum(match_count) AS BIGINT) AS n3 FROM surviving GROUP BY ALL),
uni AS (
  SELECT w, CAST(sum(n) AS BIGINT) AS n FROM (
    SELECT w1 AS w, n3 AS n FROM tri UNION ALL SELECT w2, n3 FROM tri UNION ALL SELECT w3, n3 FROM tri
  ) GROUP BY w
),
bi AS (
  SELECT a, b, CAST(sum(n) AS BIGINT) AS n FROM (
    SELECT w1 AS a, w2 AS b, n3 AS n FROM tri UNION ALL SELECT w2, w3, n3 FROM tri
  ) GROUP BY a, b
),
total AS (SELECT CAST(3 * coalesce(sum(n3), 0) AS BIGINT) AS c0 FROM tri),
stats AS (
  SELECT t.w1, t.w2, t.w3, un3.n AS n1, b23.n AS n2, t.n3, total.c0, un2.n AS c1, b12.n AS c2
  FROM tri t
  JOIN bi b12 ON b12.a = t.w1 AND b12.b = t.w2
  JOIN uni un2 ON un2.w = t.w2
  JOIN bi b23 ON b23.a = t.w2 AND b23.b = t.w3
  JOIN uni un3 ON un3.w = t.w3
  CROSS JOIN total
),
weighted AS (
  SELECT *,
    CASE WHEN n2 + 1 > 0 THEN (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) END AS k2,
    CASE WHEN n3 + 1 > 0 THEN (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) END AS k3
  FROM stats
),
scored AS (
  SELECT w1, w2, w3, n1, n2, n3, c0, c1, c2, k2, k3,
    k3 * (n3::DOUBLE / nullif(c2, 0)) + (1 - k3) * k2 * (n2::DOUBLE / nullif(c1, 0))
      + (1 - k3) * (1 - k2) * (n1::DOUBLE / nullif(c0, 0)) AS prob
  FROM weighted
),
kb AS (
  SELECT w1, w2, w3, prob,
    CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY round(prob, 9) DESC NULLS LAST, w3) AS INTEGER) AS rank
  FROM scored
)"""

INGEST_GRAM_LINES_SQL = "WITH " + ACCEPTED_RECORDS_CTE + """
SELECT line_id, src_file, w1, w2, w3, year, match_count FROM accepted"""

REJECT_GRAM_LINES_SQL = "WITH " + ACCEPTED_RECORDS_CTE + """
SELECT line_id, src_file, line, reason FROM classified WHERE reason IS NOT NULL"""

CORPUS_TOTAL_SQL = "WITH " + COUNTS_CTE + "\nSELECT c0 FROM total"

TRIGRAM_COUNTS_SQL = "WITH " + COUNTS_CTE + "\nSELECT w1, w2, w3, n3 FROM tri"

UNIGRAM_COUNTS_SQL = "WITH " + COUNTS_CTE + "\nSELECT w, n FROM uni"

BIGRAM_COUNTS_SQL = "WITH " + COUNTS_CTE + "\nSELECT a, b, n FROM bi"

CONTEXT_COUNTS_SQL = "WITH " + COUNTS_CTE + "\nSELECT w1, w2, w3, c1, c2, n3 FROM stats"

SUFFIX_COUNTS_SQL = "WITH " + COUNTS_CTE + "\nSELECT w1, w2, w3, c0, n1, n2, n3 FROM stats"

TRIGRAM_STATS_SQL = "WITH " + COUNTS_CTE + "\nSELECT w1, w2, w3, n1, n2, n3, c0, c1, c2 FROM stats"

SCORE_TRIGRAMS_SQL = "WITH " + COUNTS_CTE + "\nSELECT w1, w2, w3, k2, k3, prob FROM scored"

KNOWLEDGE_BASE_SQL = "WITH " + COUNTS_CTE + "\nSELECT w1, w2, w3, prob, rank FROM kb"

TOP_K_SUGGESTIONS_SQL = "WITH " + COUNTS_CTE + """
SELECT w1, w2, rank, w3, prob FROM kb WHERE rank <= 3"""

PRUNED_KNOWLEDGE_BASE_SQL = "WITH " + COUNTS_CTE + """
SELECT w1, w2, w3, prob,
  CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY round(prob, 9) DESC NULLS LAST, w3) AS INTEGER) AS rank
FROM scored WHERE n3 >= 2"""

WORD_FOLLOWERS_TOP_K_SQL = "WITH " + COUNTS_CTE + """
SELECT a, rank, b, n FROM (
  SELECT a, b, n, CAST(row_number() OVER (PARTITION BY a ORDER BY n DESC, b) AS INTEGER) AS rank
  FROM bi WHERE n > 0
) WHERE rank <= 3"""

CONTEXT_FANOUT_SQL = "WITH " + COUNTS_CTE + """
SELECT w1, w2, count(*) AS followers, CAST(sum(n3) AS BIGINT) AS context_total FROM tri GROUP BY w1, w2"""

STOP_WORD_IMPACT_SQL = "WITH " + ACCEPTED_RECORDS_CTE + """,
stops AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL)
SELECT s.word, count(a.line_id) AS records, CAST(coalesce(sum(a.match_count), 0) AS BIGINT) AS match_total
FROM stops s LEFT JOIN accepted a ON s.word IN (a.w1, a.w2, a.w3)
GROUP BY s.word"""

REPEATED_LINE_REPORT_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT src_file) AS files,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM gram_lines GROUP BY line HAVING count(*) > 1"""

FILE_LINE_QUALITY_SQL = "WITH " + ACCEPTED_RECORDS_CTE + """,
stops AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL),
flagged AS (
  SELECT c.src_file, c.reason, c.cnt,
         (c.reason IS NULL AND (c.ws[1] IN (SELECT word FROM stops) OR c.ws[2] IN (SELECT word FROM stops)
                                OR c.ws[3] IN (SELECT word FROM stops))) AS stopped
  FROM classified c
)
SELECT src_file, count(*) AS lines,
  count(*) FILTER (WHERE reason IS NULL) AS accepted,
  count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
  count(*) FILTER (WHERE reason = 'bad_count') AS bad_count,
  count(*) FILTER (WHERE reason = 'not_three_words') AS not_three_words,
  count(*) FILTER (WHERE stopped) AS stop_dropped,
  CAST(coalesce(sum(cnt) FILTER (WHERE reason IS NULL AND NOT stopped), 0) AS BIGINT) AS surviving_match_total
FROM flagged GROUP BY src_file"""

VALID_YEAR_CTE = COUNTS_CTE + r""",
dated AS (
  SELECT *, CAST(year AS INTEGER) AS y FROM surviving WHERE regexp_full_match(year, '[0-9]{1,4}')
)"""

DECADE_TRIGRAM_COUNTS_SQL = "WITH " + VALID_YEAR_CTE + """
SELECT w1, w2, w3, CAST(y - y % 10 AS INTEGER) AS decade, CAST(sum(match_count) AS BIGINT) AS n3
FROM dated GROUP BY ALL"""

YEARLY_MATCH_TOTALS_SQL = "WITH " + VALID_YEAR_CTE + """
SELECT y AS year, count(*) AS records, CAST(sum(match_count) AS BIGINT) AS match_total,
       count(DISTINCT (w1, w2, w3)) AS trigrams
FROM dated GROUP BY y"""

WORD_YEAR_SPAN_SQL = "WITH " + VALID_YEAR_CTE + """
SELECT w, min(y) AS first_year, max(y) AS last_year, CAST(count(DISTINCT y) AS INTEGER) AS years
FROM (SELECT w1 AS w, y FROM dated UNION ALL SELECT w2, y FROM dated UNION ALL SELECT w3, y FROM dated)
GROUP BY w"""

NEW_WORDS_BY_LANDING_DAY_SQL = "WITH " + SURVIVING_RECORDS_CTE + """,
firsts AS (
  SELECT w, CAST(min(landed_at AT TIME ZONE 'UTC') AS DATE) AS d FROM (
    SELECT w1 AS w, landed_at FROM surviving UNION ALL SELECT w2, landed_at FROM surviving
    UNION ALL SELECT w3, landed_at FROM surviving) GROUP BY w
)
SELECT d AS landing_day, count(*) AS new_words,
       CAST(sum(count(*)) OVER (ORDER BY d) AS BIGINT) AS cumulative_words
FROM firsts GROUP BY d"""

POINTED_SPELLING_VARIANTS_SQL = "WITH " + COUNTS_CTE + r"""
SELECT base, count(*) AS variants, CAST(sum(n) AS BIGINT) AS total,
       CAST(coalesce(sum(n) FILTER (WHERE w = base), 0) AS BIGINT) AS plain_n
FROM (SELECT w, n, regexp_replace(w,
        '[\x{0591}-\x{05BD}\x{05BF}\x{05C1}\x{05C2}\x{05C4}\x{05C5}\x{05C7}\x{200E}\x{200F}]', '', 'g') AS base
      FROM uni)
GROUP BY base HAVING count(*) >= 2"""

YEAR_RANGE_KNOWLEDGE_BASE_SQL = (
    "WITH " + COUNTS_CTE.replace(
        "  WHERE a.w1 NOT IN (SELECT word FROM stops)",
        "  WHERE regexp_full_match(a.year, '[0-9]{1,4}') AND CAST(a.year AS INTEGER) BETWEEN 1950 AND 2008\n"
        "    AND a.w1 NOT IN (SELECT word FROM stops)")
    + "\nSELECT w1, w2, w3, prob, rank FROM kb")

_OLD_COUNTS_CTE = COUNTS_CTE.replace(
    "FROM classified WHERE reason IS NULL",
    "FROM classified WHERE reason IS NULL AND landed_at < TIMESTAMPTZ '2026-03-08 00:00:00+00'")

KB_RANK_CHANGES_SQL = ("WITH new_kb AS (WITH " + COUNTS_CTE + " SELECT * FROM kb), old_kb AS (WITH "
                       + _OLD_COUNTS_CTE + """ SELECT * FROM kb)
SELECT w1, w2, w3, o.rank AS old_rank, n.rank AS new_rank
FROM old_kb o FULL JOIN new_kb n USING (w1, w2, w3)
WHERE o.rank IS DISTINCT FROM n.rank""")

VALIDATE_COUNTS_SQL = "WITH " + COUNTS_CTE + """,
checks AS (
  SELECT
    CAST(CASE WHEN (SELECT coalesce(sum(n), 0) FROM uni) <> (SELECT c0 FROM total) THEN 1 ELSE 0 END AS BIGINT) AS unigram_sum,
    CAST(CASE WHEN 3 * (SELECT coalesce(sum(n), 0) FROM bi) <> 2 * (SELECT c0 FROM total) THEN 1 ELSE 0 END AS BIGINT) AS bigram_sum,
    (SELECT count(*) FROM stats WHERE n3 > c2) AS n3_le_c2,
    (SELECT count(*) FROM stats WHERE n3 > n2) AS n3_le_n2,
    (SELECT count(*) FROM scored WHERE prob IS NOT NULL AND (prob <= 0 OR prob > 1)) AS prob_range,
    (SELECT count(*) FROM scored WHERE prob IS NULL) AS null_prob,
    (SELECT count(*) - count(DISTINCT (w1, w2, w3)) FROM stats) AS duplicate_trigram
)
SELECT 'unigram_sum' AS "check", unigram_sum AS violations FROM checks
UNION ALL SELECT 'bigram_sum', bigram_sum FROM checks
UNION ALL SELECT 'n3_le_c2', n3_le_c2 FROM checks
UNION ALL SELECT 'n3_le_n2', n3_le_n2 FROM checks
UNION ALL SELECT 'prob_range', prob_range FROM checks
UNION ALL SELECT 'null_prob', null_prob FROM checks
UNION ALL SELECT 'duplicate_trigram', duplicate_trigram FROM checks"""
