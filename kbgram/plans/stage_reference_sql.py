"""Reference SQL (DuckDB dialect) for the stage-line and scored-line jobs.

Tests run each statement over the same Parquet tables, registered as views
under their table names, and compare with the Spark jobs.
"""

# Stage lines split at the first TAB; three words before it; comma items
# after it, each an optionally signed ASCII integer once spaces are trimmed.
STAGE_LINES_CTE = r"""
p AS (SELECT line_id, folder, line, strpos(line, chr(9)) AS tab FROM stage_lines),
q AS (
  SELECT *,
    CASE WHEN tab > 0 THEN regexp_extract_all(substr(line, 1, tab - 1), '[^ \t\n\x0B\f\r]+') END AS ws,
    CASE WHEN tab > 0 THEN string_split(substr(line, tab + 1), ',') END AS items
  FROM p
),
r AS (
  SELECT *, list_transform(items, lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+')
                                           THEN TRY_CAST(trim(x) AS BIGINT) END) AS v
  FROM q
),
c AS (
  SELECT *, CASE WHEN tab = 0 THEN 'no_tab'
                 WHEN len(ws) <> 3 THEN 'not_three_words'
                 WHEN len(v) NOT IN (3, 4) THEN 'bad_value_count'
                 WHEN list_count(v) < len(v) THEN 'bad_number' END AS reason
  FROM r
),
ctx AS (SELECT line_id, ws[1] AS w1, ws[2] AS w2, ws[3] AS w3, v[1] AS c1, v[2] AS c2, v[3] AS n3
        FROM c WHERE reason IS NULL AND len(v) = 3),
suf AS (SELECT line_id, ws[1] AS w1, ws[2] AS w2, ws[3] AS w3, v[1] AS c0, v[2] AS n1, v[3] AS n2,
               v[4] AS n3
        FROM c WHERE reason IS NULL AND len(v) = 4),
ctx_sets AS (SELECT w1, w2, w3, count(*) AS sets, min(c1) AS c1, min(c2) AS c2, min(n3) AS n3
             FROM (SELECT DISTINCT w1, w2, w3, c1, c2, n3 FROM ctx) GROUP BY w1, w2, w3),
suf_sets AS (SELECT w1, w2, w3, count(*) AS sets, min(c0) AS c0, min(n1) AS n1, min(n2) AS n2
             FROM (SELECT DISTINCT w1, w2, w3, c0, n1, n2, n3 FROM suf) GROUP BY w1, w2, w3)"""

LOAD_CONTEXT_LINES_SQL = "WITH " + STAGE_LINES_CTE + "\nSELECT * FROM ctx"

LOAD_SUFFIX_LINES_SQL = "WITH " + STAGE_LINES_CTE + "\nSELECT * FROM suf"

STAGE_LINE_REJECTS_SQL = "WITH " + STAGE_LINES_CTE + """
SELECT line_id, folder, line, reason FROM c WHERE reason IS NOT NULL"""

SCORE_STAGE_FILES_SQL = "WITH " + STAGE_LINES_CTE + """,
j AS (
  SELECT x.w1, x.w2, x.w3, s.n1, s.n2, x.n3, s.c0, x.c1, x.c2,
    CASE WHEN s.n2 + 1 > 0 THEN (ln(s.n2 + 1) + 1) / (ln(s.n2 + 1) + 2) END AS k2,
    CASE WHEN x.n3 + 1 > 0 THEN (ln(x.n3 + 1) + 1) / (ln(x.n3 + 1) + 2) END AS k3
  FROM ctx_sets x JOIN suf_sets s USING (w1, w2, w3)
  WHERE x.sets = 1 AND s.sets = 1
)
SELECT w1, w2, w3,
  k3 * (n3::DOUBLE / nullif(c2, 0)) + (1 - k3) * k2 * (n2::DOUBLE / nullif(c1, 0))
    + (1 - k3) * (1 - k2) * (n1::DOUBLE / nullif(c0, 0)) AS prob
FROM j"""

STAGE_JOIN_ORPHANS_SQL = "WITH " + STAGE_LINES_CTE + """
SELECT w1, w2, w3,
  CASE WHEN coalesce(x.sets, 0) > 1 OR coalesce(s.sets, 0) > 1 THEN 'conflict'
       WHEN s.sets IS NULL THEN 'context_only' ELSE 'suffix_only' END AS issue
FROM ctx_sets x FULL JOIN suf_sets s USING (w1, w2, w3)
WHERE NOT (coalesce(x.sets, 0) = 1 AND coalesce(s.sets, 0) = 1)"""

# Scored lines: four fields on ASCII white space; a Java-syntax double last.
SCORED_LINES_CTE = r"""
f AS (SELECT line_id, file_name, line, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS f FROM scored_lines),
g AS (
  SELECT *, CASE WHEN len(f) = 4 AND regexp_full_match(f[4],
              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity')
            THEN TRY_CAST(f[4] AS DOUBLE) END AS p
  FROM f
),
h AS (SELECT *, CASE WHEN len(f) <> 4 THEN 'field_count' WHEN p IS NULL THEN 'bad_score' END AS reason FROM g),
rows AS (SELECT line_id, f[1] AS w1, f[2] AS w2, f[3] AS w3, p AS prob FROM h WHERE reason IS NULL)"""

LOAD_SCORED_LINES_SQL = "WITH " + SCORED_LINES_CTE + "\nSELECT * FROM rows"

SCORED_LINE_REJECTS_SQL = "WITH " + SCORED_LINES_CTE + """
SELECT line_id, file_name, line, reason FROM h WHERE reason IS NOT NULL"""

SORT_SCORED_LINES_SQL = "WITH " + SCORED_LINES_CTE + """
SELECT w1, w2,
  CAST(row_number() OVER (PARTITION BY w1, w2
       ORDER BY (isnan(prob) OR prob IS NULL), prob DESC, w3) AS INTEGER) AS rank, w3, prob
FROM rows"""

HEBREW_COLLATED_ORDER_SQL = "WITH " + SCORED_LINES_CTE + """
SELECT row_number() OVER (ORDER BY (w1 || ' ' || w2 || ' ' || w3) COLLATE he, w1, w2, w3,
                          isnan(prob), prob) AS position, w1, w2, w3, prob
FROM rows"""
