"""Reports over corpus records: quality, repeats, stop-list impact, usage by
year, vocabulary growth and checks of the count laws.

All of them are aggregations with partial (map-side) sums, so a very
frequent word, file or line is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kbgram.functions.scoring import probability
from kbgram.operators.parse import BAD_COUNT, NOT_THREE_WORDS, TOO_FEW_FIELDS, with_reject_reason
from kbgram.operators.stopwords import broadcast_stop_set, stop_set

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts_col):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_col) / F.lit(MICROS_PER_DAY)).cast("int"))


def with_stop_flag(records: DataFrame, stop_words: DataFrame,
                   word_cols=("w1", "w2", "w3"), flag: str = "has_stop") -> DataFrame:
    """Adds a boolean ``flag``: whether any of ``word_cols`` is a stop word."""
    stops = broadcast_stop_set(stop_words).withColumn("_hit", F.lit(True))
    out = records
    hits = []
    for i, c in enumerate(word_cols):
        name = f"_hit{i}"
        out = out.join(stops.select(F.col("word").alias(c), F.col("_hit").alias(name)), on=c, how="left")
        hits.append(F.coalesce(F.col(name), F.lit(False)))
    cond = hits[0]
    for h in hits[1:]:
        cond = cond | h
    return out.withColumn(flag, cond).drop(*[f"_hit{i}" for i in range(len(word_cols))])


def yearly_totals(dated: DataFrame) -> DataFrame:
    """Per valid year: records, match total and distinct trigrams."""
    per_trigram = dated.groupBy("year", "w1", "w2", "w3").agg(
        F.count(F.lit(1)).alias("_records"), F.sum("match_count").alias("_matches"))
    return per_trigram.groupBy("year").agg(
        F.sum("_records").cast("bigint").alias("records"),
        F.sum("_matches").cast("bigint").alias("match_total"),
        F.count(F.lit(1)).alias("trigrams"))


def word_year_span(dated: DataFrame) -> DataFrame:
    """Per word at any position: first and last year and distinct years."""
    word_years = (dated.select(F.explode(F.array("w1", "w2", "w3")).alias("w"), "year")
                  .distinct())
    return word_years.groupBy("w").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("years"))


def stop_word_impact(records: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per distinct stop word: accepted records holding it (once per record)
    and their summed match count; words matching nothing give 0 and 0."""
    stops = stop_set(stop_words)
    hits = (records.select(F.explode(F.array_distinct(F.array("w1", "w2", "w3"))).alias("word"),
                           "match_count")
            .join(broadcast_stop_set(stop_words), on="word", how="left_semi")
            .groupBy("word").agg(F.count(F.lit(1)).alias("records"),
                                 F.sum("match_count").alias("match_total")))
    return (stops.join(hits, on="word", how="left")
            .select("word", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("match_total", F.lit(0)).cast("bigint").alias("match_total")))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line texts present in more than one row, with copies, distinct files
    and first and last landing time."""
    per_file = lines.groupBy("line", "src_file").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("landed_at").alias("_first"),
        F.max("landed_at").alias("_last"))
    return (per_file.groupBy("line").agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("files"),
        F.min("_first").alias("first_landed"),
        F.max("_last").alias("last_landed"))
        .where(F.col("copies") > 1))


def file_line_quality(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per source file: lines, accepted, rejects by reason, stop-dropped
    records and the surviving match total."""
    p = with_reject_reason(lines).select(
        "src_file", "reason", F.col("_count").alias("match_count"),
        F.get(F.col("_words"), 0).alias("w1"), F.get(F.col("_words"), 1).alias("w2"),
        F.get(F.col("_words"), 2).alias("w3"))
    p = with_stop_flag(p, stop_words)
    ok = F.col("reason").isNull()
    stopped = ok & F.col("has_stop")

    def n_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    return p.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        n_if(ok).alias("accepted"),
        n_if(F.col("reason") == TOO_FEW_FIELDS).alias("too_few_fields"),
        n_if(F.col("reason") == BAD_COUNT).alias("bad_count"),
        n_if(F.col("reason") == NOT_THREE_WORDS).alias("not_three_words"),
        n_if(stopped).alias("stop_dropped"),
        F.coalesce(F.sum(F.when(ok & ~F.col("has_stop"), F.col("match_count"))), F.lit(0))
        .cast("bigint").alias("surviving_match_total"))


def new_words_by_day(records: DataFrame) -> DataFrame:
    """Per UTC landing day: words first seen that day and the running total."""
    first_seen = (records.select(F.explode(F.array("w1", "w2", "w3")).alias("w"), "landed_at")
                  .groupBy("w").agg(F.min("landed_at").alias("first_at")))
    per_day = (first_seen.groupBy(utc_date(F.col("first_at")).alias("landing_day"))
               .agg(F.count(F.lit(1)).alias("new_words")))
    # One row per calendar day: a tiny table, so an unpartitioned running sum is fine.
    w = Window.orderBy("landing_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative_words", F.sum("new_words").over(w).cast("bigint"))


VALIDATION_CHECKS = ("unigram_sum", "bigram_sum", "n3_le_c2", "n3_le_n2",
                     "prob_range", "null_prob", "duplicate_trigram")
FATAL_CHECKS = ("unigram_sum", "bigram_sum", "n3_le_c2", "n3_le_n2", "duplicate_trigram")


def validate_counts(tables) -> DataFrame:
    """One row per law of the count tables with its number of violations."""
    stats = tables.stats()
    c0 = tables.total
    uni = tables.unigrams.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("su"))
    bi = tables.bigrams.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("sb"))
    prob = probability(F.col("n1"), F.col("n2"), F.col("n3"), F.col("c0"), F.col("c1"), F.col("c2"))
    per_row = stats.withColumn("prob", prob).agg(
        F.count(F.when(F.col("n3") > F.col("c2"), 1)).alias("n3_le_c2"),
        F.count(F.when(F.col("n3") > F.col("n2"), 1)).alias("n3_le_n2"),
        F.count(F.when(F.col("prob").isNotNull() & ((F.col("prob") <= 0) | (F.col("prob") > 1)), 1))
        .alias("prob_range"),
        F.count(F.when(F.col("prob").isNull(), 1)).alias("null_prob"),
        F.count(F.lit(1)).alias("_rows"))
    distinct_rows = stats.select("w1", "w2", "w3").distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    one = (per_row.crossJoin(distinct_rows).crossJoin(c0).crossJoin(uni).crossJoin(bi)
           .select(
               F.when(F.col("su") != F.col("c0"), 1).otherwise(0).cast("bigint").alias("unigram_sum"),
               F.when(F.col("sb") * 3 != F.col("c0") * 2, 1).otherwise(0).cast("bigint").alias("bigram_sum"),
               F.col("n3_le_c2").cast("bigint").alias("n3_le_c2"),
               F.col("n3_le_n2").cast("bigint").alias("n3_le_n2"),
               F.col("prob_range").cast("bigint").alias("prob_range"),
               F.col("null_prob").cast("bigint").alias("null_prob"),
               (F.col("_rows") - F.col("_distinct")).cast("bigint").alias("duplicate_trigram")))
    stack = ", ".join(f"'{c}', {c}" for c in VALIDATION_CHECKS)
    return one.selectExpr(f"stack({len(VALIDATION_CHECKS)}, {stack}) AS (check, violations)")


def require_valid_counts(report: DataFrame) -> DataFrame:
    """Fails when a fatal check of a :func:`validate_counts` report has
    violations; returns the report otherwise.  The report is seven rows."""
    rows = {r["check"]: r["violations"] for r in report.collect()}
    bad = {k: v for k, v in rows.items() if k in FATAL_CHECKS and v}
    if bad:
        raise ValueError(f"count laws violated: {bad}")
    return report


def rank_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Trigrams whose rank differs between two knowledge bases, or present in
    one only: ``w1, w2, w3, old_rank, new_rank``."""
    o = old.select("w1", "w2", "w3", F.col("rank").alias("old_rank"))
    n = new.select("w1", "w2", "w3", F.col("rank").alias("new_rank"))
    return (o.join(n, on=["w1", "w2", "w3"], how="full")
            .where(~F.col("old_rank").eqNullSafe(F.col("new_rank"))))
