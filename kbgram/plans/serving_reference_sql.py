"""Reference SQL (DuckDB dialect) stating what the jobs around an auto-complete service and the
ingestion of corpus lines return."""

from kbgram.plans.reference_sql import ACCEPTED_RECORDS_CTE, COUNTS_CTE, SURVIVING_RECORDS_CTE
from kbgram.plans.request_reference_sql import COMPLETE_REQUESTS_SQL, PASSAGE_POSITIONS_CTE

_PREFIXES_CTE = """
prefixed AS (
  SELECT w1, w2, w3, prob, n, left(w3, n) AS prefix,
         CAST(row_number() OVER (PARTITION BY w1, w2, left(w3, n) ORDER BY rank) AS INTEGER) AS suggestion_rank
  FROM kb, range(0, length(w3) + 1) r(n)
)"""

SERVING_PREFIX_TABLE_SQL = "WITH " + COUNTS_CTE + "," + _PREFIXES_CTE + """
SELECT w1, w2, prefix, suggestion_rank, w3, prob FROM prefixed WHERE suggestion_rank <= 3"""

KEYSTROKE_SAVINGS_SQL = "WITH " + COUNTS_CTE + "," + _PREFIXES_CTE + "," + PASSAGE_POSITIONS_CTE + """,
needed AS (SELECT w1, w2, w3, min(n) AS n FROM prefixed WHERE suggestion_rank <= 3 GROUP BY ALL),
per AS (
  SELECT genre, count(*) AS positions, CAST(sum(length(p.w3)) AS BIGINT) AS letters,
         CAST(sum(coalesce(n, length(p.w3))) AS BIGINT) AS typed
  FROM ppos p LEFT JOIN needed USING (w1, w2, w3) GROUP BY genre
)
SELECT g.genre, coalesce(positions, 0) AS positions, coalesce(letters, 0) AS letters, coalesce(typed, 0) AS typed,
       1 - typed / nullif(letters, 0) AS saved
FROM (SELECT DISTINCT genre FROM held_out_passages) g LEFT JOIN per ON per.genre IS NOT DISTINCT FROM g.genre"""

KB_COVERAGE_BY_GENRE_SQL = "WITH " + SURVIVING_RECORDS_CTE + "," + PASSAGE_POSITIONS_CTE + """,
ranges(year_from, year_to) AS (VALUES (0, 9999), (0, 1899), (1900, 1949), (1950, 2008)),
known_contexts AS (
  SELECT DISTINCT year_from, w1, w2, year_to FROM surviving JOIN ranges
  ON regexp_full_match(year, '[0-9]{1,4}') AND TRY_CAST(year AS INTEGER) BETWEEN year_from AND year_to
),
per AS (
  SELECT p.genre, r.year_from, r.year_to, count(*) AS positions, count(k.w1) AS known
  FROM ppos p CROSS JOIN ranges r LEFT JOIN known_contexts k
    ON k.w1 = p.w1 AND k.w2 = p.w2 AND k.year_from = r.year_from AND k.year_to = r.year_to
  GROUP BY ALL
)
SELECT g.genre, r.year_from, r.year_to, coalesce(positions, 0) AS positions, coalesce(known, 0) AS known,
       known / nullif(positions, 0) AS share
FROM (SELECT DISTINCT genre FROM held_out_passages) g CROSS JOIN ranges r LEFT JOIN per
  ON per.genre IS NOT DISTINCT FROM g.genre AND per.year_from = r.year_from AND per.year_to = r.year_to"""

_LOG_CTE = r"""
log AS (SELECT DISTINCT ON (request_id) request_id, release,
               list_transform(suggestions, lambda x: regexp_replace(x, '[\x{200E}\x{200F}]', '', 'g')) AS shown,
               regexp_replace(picked, '[\x{200E}\x{200F}]', '', 'g') AS picked
        FROM suggestion_log)"""

SERVED_SUGGESTION_ACCURACY_SQL = "WITH " + _LOG_CTE + """
SELECT release, client, count(*) AS answers, count(picked) AS picks,
       count(*) FILTER (WHERE shown[1] = picked) AS hits_at_1,
       count(*) FILTER (WHERE list_contains(shown[1:3], picked)) AS hits_at_3
FROM log LEFT JOIN (SELECT DISTINCT request_id, client FROM completion_requests) USING (request_id)
GROUP BY release, client"""

REPLAY_LOGGED_PICKS_SQL = "WITH " + _LOG_CTE + ", answers AS (" + COMPLETE_REQUESTS_SQL + r""")
SELECT old_place, new_place, count(*) AS picks FROM (
  SELECT nullif(CAST(coalesce(list_position(shown, picked), 0) AS INTEGER), 0) AS old_place,
         (SELECT min(suggestion_rank) FROM answers a WHERE a.request_id = log.request_id
            AND regexp_replace(a.w3, '[\x{200E}\x{200F}]', '', 'g') = log.picked) AS new_place
  FROM log WHERE picked IS NOT NULL AND request_id IN (SELECT request_id FROM completion_requests)
) GROUP BY ALL"""

CLEAN_CORPUS_STORE_SQL = "WITH " + ACCEPTED_RECORDS_CTE + """,
first_landing AS (SELECT src_file, line, min(landed_at) AS first FROM gram_lines GROUP BY ALL)
SELECT a.line_id, a.src_file, w1, w2, w3, year, match_count
FROM accepted a JOIN gram_lines g USING (line_id)
JOIN first_landing f ON f.src_file = g.src_file AND f.line = g.line AND f.first = g.landed_at"""

CORPUS_FROM_DOCUMENTS_SQL = r"""
WITH words AS (
  SELECT doc_id, regexp_extract_all(text, '[\p{L}\p{M}\p{N}\p{Cf}]+|[^\p{L}\p{M}\p{N}\p{Cf}\p{Cc}\p{Z}]') AS w FROM documents
),
grams AS (SELECT doc_id, w[i] AS w1, w[i + 1] AS w2, w[i + 2] AS w3 FROM words, range(1, len(w) - 1) r(i))
SELECT w1, w2, w3, count(*) AS match_count, count(DISTINCT doc_id) AS volume_count FROM grams GROUP BY ALL"""
