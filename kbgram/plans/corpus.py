"""Jobs over the raw corpus (``gram_lines``) and the stop list (``stop_words``).

Each function reads the tables of ``data_dir`` with their declared schemas
and returns a lazy DataFrame; nothing is collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbgram.functions.text import valid_year
from kbgram.operators import counts, reports, sketches, spelling
from kbgram.operators.corpus_store import read_corpus_store, write_corpus_store
from kbgram.operators.knowledge_base import (CountTables, knowledge_base, scored_trigrams,
                                             surviving_records)
from kbgram.operators.parse import accepted_records, rejected_lines
from kbgram.operators.ranking import rank_within_groups, top_k_per_group
from kbgram.operators.scoring import CONTEXT, interpolation_weights, kb_order, top_suggestions
from kbgram.functions.scoring import probability
from kbgram.session import new_run_folder, saved
from kbgram.sources import stage_files
from kbgram.sources.kb_text import write_kb_text
from kbgram.sources.tables import read_table

TOP_K = 3
MIN_COUNT = 2
YEAR_FROM = 1950
YEAR_TO = 2008


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gram_lines")


def _stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def _surviving(spark: SparkSession, data_dir: str,
               keep: tuple[str, ...] = ("line_id", "src_file")) -> DataFrame:
    return surviving_records(_lines(spark, data_dir), _stops(spark, data_dir), keep)


def _tables(spark: SparkSession, data_dir: str) -> CountTables:
    return CountTables.from_records(_surviving(spark, data_dir, ()))


def ingest_gram_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the typed trigram records of every accepted corpus line (stop words kept), and the
    rejected lines with their reason, a table each.  Returns the records."""
    path = new_run_folder(spark, "gram-records")
    write_corpus_store(_lines(spark, data_dir), path, once=False)
    return read_corpus_store(spark, path)


def reject_gram_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the corpus lines that the counting jobs skip, with the first failed check."""
    return saved(rejected_lines(_lines(spark, data_dir)), "rejected-lines")


def _written_total(total: DataFrame) -> DataFrame:
    path = new_run_folder(total.sparkSession, "total")
    stage_files.write_total(total, path)
    return stage_files.read_total(total.sparkSession, path)


def corpus_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the total ``c0``, three times the summed match counts of surviving records, as a
    text line, and reads it back."""
    return _written_total(_tables(spark, data_dir).total)


def context_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct surviving trigram with ``c1 = U(w2)``, ``c2 = B(w1, w2)``, ``n3``; also written
    as the context stage's lines."""
    rows = saved(_tables(spark, data_dir).context(), "context-rows")
    stage_files.write_context(rows, new_run_folder(spark, "context"))
    return rows


def suffix_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct surviving trigram with ``c0`` (from the written total), ``n1 = U(w3)``,
    ``n2 = B(w2, w3)``, ``n3``; also written as the suffix stage's lines."""
    trigrams = saved(_tables(spark, data_dir).trigrams, "trigrams")
    rows = saved(counts.suffix_counts(trigrams, counts.unigram_counts(trigrams), counts.bigram_counts(trigrams),
                                      _written_total(counts.corpus_total(trigrams))), "suffix-rows")
    stage_files.write_suffix(rows, new_run_folder(spark, "suffix"))
    return rows


def trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n3`` per distinct surviving trigram."""
    return _tables(spark, data_dir).trigrams


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``B(a, b)`` pooled over positions (1,2) and (2,3)."""
    return _tables(spark, data_dir).bigrams


def unigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``U(w)`` pooled over all three positions."""
    return _tables(spark, data_dir).unigrams


def trigram_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six counts of every distinct surviving trigram."""
    return _tables(spark, data_dir).stats()


def score_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights ``k2, k3`` and the score of every distinct surviving trigram."""
    stats = interpolation_weights(_tables(spark, data_dir).stats())
    return stats.select("w1", "w2", "w3", "k2", "k3",
                        probability(F.col("n1"), F.col("n2"), F.col("n3"), F.col("c0"),
                                    F.col("c1"), F.col("c2"), F.col("k2"), F.col("k3")).alias("prob"))


def build_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked next-word knowledge base of the whole corpus; also written as ordered text."""
    kb = knowledge_base(_surviving(spark, data_dir, ()))
    write_kb_text(kb, new_run_folder(spark, "knowledge-base"))
    return kb


def top_k_suggestions(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` best next words of every context (ranks as in the full table)."""
    return top_suggestions(scored_trigrams(_surviving(spark, data_dir, ())), k)


def word_followers_top_k(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For each word ``a``, its ``k`` most frequent following words ``b`` (n > 0)."""
    bigrams = _tables(spark, data_dir).bigrams.where(F.col("n") > 0)
    top = top_k_per_group(bigrams, ["a"], [F.col("n").desc(), F.col("b").asc()], k)
    return top.select("a", "rank", "b", "n")


def pruned_knowledge_base(spark: SparkSession, data_dir: str,
                          min_count: int = MIN_COUNT) -> DataFrame:
    """The knowledge base without trigrams seen fewer than ``min_count`` times;
    scores come from the whole corpus, ranks are recomputed among kept rows."""
    stats = _tables(spark, data_dir).stats()
    kept = (stats.where(F.col("n3") >= min_count)
            .select("w1", "w2", "w3", probability(F.col("n1"), F.col("n2"), F.col("n3"),
                                                  F.col("c0"), F.col("c1"), F.col("c2")).alias("prob")))
    return rank_within_groups(kept, CONTEXT, kb_order()).select("w1", "w2", "w3", "prob", F.col("rank").cast("int"))


def context_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per context: distinct next words and their total match count."""
    return counts.context_fanout(_surviving(spark, data_dir, ()))


def _dated(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    recs = surviving_records(_lines(spark, data_dir), _stops(spark, data_dir), keep)
    return (recs.withColumn("year", valid_year(F.col("year")))
            .where(F.col("year").isNotNull()))


def year_range_knowledge_base(spark: SparkSession, data_dir: str, year_from: int = YEAR_FROM,
                              year_to: int = YEAR_TO) -> DataFrame:
    """The knowledge base of records with a valid year in ``[year_from, year_to]``."""
    recs = _dated(spark, data_dir).where(F.col("year").between(year_from, year_to))
    return knowledge_base(recs)


def decade_trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n3`` per surviving trigram and decade of publication."""
    recs = _dated(spark, data_dir).withColumn("decade", (F.col("year") - F.col("year") % 10).cast("int"))
    return recs.groupBy("w1", "w2", "w3", "decade").agg(F.sum("match_count").alias("n3"))


def yearly_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving records, match total and distinct trigrams per year."""
    return reports.yearly_totals(_dated(spark, data_dir))


def word_year_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First year, last year and number of years of every surviving word."""
    return reports.word_year_span(_dated(spark, data_dir))


def stop_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records and match counts each stop word removes."""
    return reports.stop_word_impact(accepted_records(_lines(spark, data_dir)), _stops(spark, data_dir))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus lines delivered more than once, with copies, files and landing times."""
    return reports.repeated_lines(_lines(spark, data_dir))


def file_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input file: lines read, accepted, rejected by reason, stop-dropped."""
    return reports.file_line_quality(_lines(spark, data_dir), _stops(spark, data_dir))


def validate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the count laws, one row per check."""
    return reports.validate_counts(_tables(spark, data_dir))


def new_words_by_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words seen for the first time on each landing day, and the running total."""
    return reports.new_words_by_day(_surviving(spark, data_dir, ("landed_at",)))


# Landing time that splits the corpus into an older and a newer part
# (2026-03-08 00:00 UTC, in microseconds since the epoch).
CUTOFF_MICROS = 1_772_928_000_000_000
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20090715


def landed_before(cutoff_micros: int = CUTOFF_MICROS):
    return F.col("landed_at") < F.timestamp_micros(F.lit(cutoff_micros))


def kb_rank_changes(spark: SparkSession, data_dir: str,
                    cutoff_micros: int = CUTOFF_MICROS) -> DataFrame:
    """Trigrams whose rank differs between the knowledge base of lines landed
    before the cut-off and that of all lines, or that exist in only one."""
    lines, stops = _lines(spark, data_dir), _stops(spark, data_dir)
    old = knowledge_base(surviving_records(lines.where(landed_before(cutoff_micros)), stops, ()))
    new = knowledge_base(surviving_records(lines, stops, ()))
    return reports.rank_changes(old, new)


def pointed_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that differ only in Hebrew points or direction marks, grouped by base."""
    return spelling.pointed_variants(_tables(spark, data_dir).unigrams)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct surviving words (HyperLogLog++)."""
    return sketches.approx_distinct_words(_surviving(spark, data_dir, ()))


def approx_heavy_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contexts holding at least 0.1% of all surviving matches (Misra-Gries)."""
    return sketches.heavy_contexts(_surviving(spark, data_dir, ()))


def approx_count_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 and p99.9 of trigram frequency."""
    return sketches.approx_percentiles(_tables(spark, data_dir).trigrams)


def sampled_knowledge_base(spark: SparkSession, data_dir: str,
                           fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A preview knowledge base from a Bernoulli sample of corpus lines
    (sampling is the point of this job; the full build uses every line)."""
    lines = _lines(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    return knowledge_base(surviving_records(lines, _stops(spark, data_dir), ()))
