"""Reference SQL (DuckDB dialect) for the request and held-out jobs.

Tests run each statement over the same Parquet tables, registered as views
under their table names, and compare with the Spark jobs.
"""

from kbgram.plans.reference_sql import COUNTS_CTE

# Unicode White_Space characters, as one regular-expression class body.
_WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

REQUEST_CONTEXTS_CTE = r"""
dreq AS (SELECT DISTINCT * FROM completion_requests),
rt AS (SELECT request_id, session_id, regexp_replace(typed, '[\x{200E}\x{200F}]', '', 'g') AS t FROM dreq),
rk AS (SELECT *, regexp_extract_all(t, '[^""" + _WS + r"""]+') AS toks,
              regexp_matches(t, '[""" + _WS + r"""]$') AS ends FROM rt),
rc AS (SELECT *, CASE WHEN ends THEN toks ELSE toks[1:len(toks) - 1] END AS comp FROM rk),
ctxs AS (
  SELECT request_id, session_id,
    CASE WHEN len(comp) >= 2 THEN comp[len(comp) - 1] END AS w1,
    CASE WHEN len(comp) >= 2 THEN comp[len(comp)] END AS w2,
    CASE WHEN len(comp) >= 2 THEN CASE WHEN ends THEN '' ELSE toks[len(toks)] END END AS partial
  FROM rc
)"""

REQUEST_CONTEXTS_SQL = "WITH " + REQUEST_CONTEXTS_CTE + """
SELECT request_id, w1, w2, partial FROM ctxs"""

COMPLETE_REQUESTS_SQL = "WITH " + COUNTS_CTE + "," + REQUEST_CONTEXTS_CTE + """
SELECT request_id, suggestion_rank, w3, prob FROM (
  SELECT c.request_id, k.w3, k.prob,
    CAST(row_number() OVER (PARTITION BY c.request_id ORDER BY k.rank) AS INTEGER) AS suggestion_rank
  FROM ctxs c JOIN kb k ON k.w1 = c.w1 AND k.w2 = c.w2 AND starts_with(k.w3, c.partial)
) WHERE suggestion_rank <= 3"""

MISSED_CONTEXTS_SQL = "WITH " + COUNTS_CTE + "," + REQUEST_CONTEXTS_CTE + """
SELECT w1, w2, count(DISTINCT request_id) AS requests, count(DISTINCT session_id) AS sessions
FROM ctxs c
WHERE w1 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM kb k WHERE k.w1 = c.w1 AND k.w2 = c.w2)
GROUP BY w1, w2"""

PHRASE_COMPLETIONS_SQL = "WITH " + COUNTS_CTE + "," + REQUEST_CONTEXTS_CTE + """,
pc AS (SELECT DISTINCT w1, w2 FROM ctxs WHERE w1 IS NOT NULL),
pk AS (SELECT w1, w2, w3, prob FROM kb WHERE prob IS NOT NULL),
pairs AS (
  SELECT pc.w1, pc.w2, a.w3 AS x, b.w3 AS y, a.prob * b.prob AS score
  FROM pc JOIN pk a ON a.w1 = pc.w1 AND a.w2 = pc.w2
          JOIN pk b ON b.w1 = pc.w2 AND b.w2 = a.w3
)
SELECT w1, w2, rank, x, y, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY score DESC, x, y) AS INTEGER) AS rank
  FROM pairs
) WHERE rank <= 3"""

PASSAGE_POSITIONS_CTE = r"""
ptok AS (SELECT passage_id, genre,
                regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+') AS t
         FROM held_out_passages),
ppos AS (SELECT passage_id, genre, t[i - 2] AS w1, t[i - 1] AS w2, t[i] AS w3
         FROM ptok, range(3, len(t) + 1) r(i))"""

HELD_OUT_LOG_SCORE_SQL = "WITH " + COUNTS_CTE + "," + PASSAGE_POSITIONS_CTE + """,
per AS (
  SELECT p.passage_id, count(*) AS positions, count(k.prob) AS covered, sum(ln(k.prob)) AS log_score
  FROM ppos p LEFT JOIN kb k ON k.w1 = p.w1 AND k.w2 = p.w2 AND k.w3 = p.w3 AND k.prob IS NOT NULL
  GROUP BY p.passage_id
)
SELECT h.passage_id, coalesce(positions, 0) AS positions, coalesce(covered, 0) AS covered,
       coalesce(log_score, 0.0) AS log_score
FROM held_out_passages h LEFT JOIN per USING (passage_id)"""

NEXT_WORD_ACCURACY_SQL = "WITH " + COUNTS_CTE + "," + PASSAGE_POSITIONS_CTE + """,
known_ctx AS (SELECT DISTINCT w1, w2 FROM kb),
j AS (
  SELECT p.genre, (kc.w1 IS NOT NULL) AS known, k.rank
  FROM ppos p
  LEFT JOIN known_ctx kc ON kc.w1 = p.w1 AND kc.w2 = p.w2
  LEFT JOIN kb k ON k.w1 = p.w1 AND k.w2 = p.w2 AND k.w3 = p.w3
),
genres AS (SELECT DISTINCT genre FROM held_out_passages),
per AS (
  SELECT genre, count(*) AS positions, count(*) FILTER (WHERE known) AS known,
         count(*) FILTER (WHERE known AND rank <= 1) AS hits_at_1,
         count(*) FILTER (WHERE known AND rank <= 3) AS hits_at_3
  FROM j GROUP BY genre
)
SELECT g.genre, coalesce(positions, 0) AS positions, coalesce(known, 0) AS known,
       coalesce(hits_at_1, 0) AS hits_at_1, coalesce(hits_at_3, 0) AS hits_at_3
FROM genres g LEFT JOIN per p ON g.genre IS NOT DISTINCT FROM p.genre"""

GREEDY_CONTINUATION_SQL = "WITH RECURSIVE " + COUNTS_CTE + "," + PASSAGE_POSITIONS_CTE + """,
best AS (SELECT w1, w2, w3 FROM kb WHERE rank = 1),
gen(passage_id, step, a, b) AS (
  SELECT passage_id, 0, t[1], t[2] FROM ptok WHERE len(t) >= 2
  UNION ALL
  SELECT g.passage_id, g.step + 1, g.b, best.w3
  FROM gen g JOIN best ON best.w1 = g.a AND best.w2 = g.b
  WHERE g.step < 10
)
SELECT passage_id, CAST(step AS INTEGER) AS step, b AS word FROM gen WHERE step >= 1"""

CONTEXT_BACKOFF_SUGGESTIONS_SQL = "WITH " + COUNTS_CTE + "," + REQUEST_CONTEXTS_CTE + """,
asked AS (SELECT DISTINCT w1, w2 FROM ctxs WHERE w1 IS NOT NULL),
fol AS (SELECT a, b, CAST(row_number() OVER (PARTITION BY a ORDER BY n DESC, b) AS INTEGER) AS rank
        FROM bi WHERE n > 0)
SELECT q.w1, q.w2, k.rank, k.w3 AS word, 'trigram' AS source
FROM asked q JOIN kb k ON k.w1 = q.w1 AND k.w2 = q.w2 WHERE k.rank <= 3
UNION ALL
SELECT q.w1, q.w2, f.rank, f.b AS word, 'bigram' AS source
FROM asked q JOIN fol f ON f.a = q.w2
WHERE f.rank <= 3 AND NOT EXISTS (SELECT 1 FROM kb k WHERE k.w1 = q.w1 AND k.w2 = q.w2)"""
