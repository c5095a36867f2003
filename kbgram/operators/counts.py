"""Counting surviving trigram records.

Let the surviving records be ``(w1, w2, w3, match_count)``.  Counts pool over
positions: ``U(w)`` sums the match count over every position (1, 2 or 3)
holding ``w`` and ``B(a, b)`` over positions (1, 2) and (2, 3) holding
``a b``; a word repeated in one record counts once per position.  Every
count is a 64-bit sum.

The trigram table is the single shuffle of the corpus: unigram, bigram and
total counts are derived from it (sums are associative), so the corpus is
read and aggregated once, and Spark reuses that exchange for every branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIGRAM_KEY = ["w1", "w2", "w3"]


def trigram_counts(records: DataFrame) -> DataFrame:
    """``n3`` per distinct (w1, w2, w3): its match counts summed over years
    and repeated lines (partial sums before the shuffle)."""
    return records.groupBy(*TRIGRAM_KEY).agg(F.sum("match_count").alias("n3"))


def unigram_counts(trigrams: DataFrame, count_col: str = "n3") -> DataFrame:
    """``U(w)`` for every word at any position: columns ``w, n``."""
    return (trigrams
            .select(F.explode(F.array("w1", "w2", "w3")).alias("w"), F.col(count_col).alias("_n"))
            .groupBy("w").agg(F.sum("_n").alias("n")))


def bigram_counts(trigrams: DataFrame, count_col: str = "n3") -> DataFrame:
    """``B(a, b)`` for every pair at positions (1,2) or (2,3): columns ``a, b, n``."""
    pairs = F.array(
        F.struct(F.col("w1").alias("a"), F.col("w2").alias("b"), F.col(count_col).alias("_n")),
        F.struct(F.col("w2").alias("a"), F.col("w3").alias("b"), F.col(count_col).alias("_n")),
    )
    return (trigrams.select(F.inline(pairs))
            .groupBy("a", "b").agg(F.sum("_n").alias("n")))


def corpus_total(trigrams: DataFrame, count_col: str = "n3") -> DataFrame:
    """One row ``c0`` = 3 x the sum of all surviving match counts (0 if none)."""
    return trigrams.agg((F.coalesce(F.sum(count_col), F.lit(0)) * 3).cast("bigint").alias("c0"))


def attach_corpus_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Puts the one-row scalar ``c0`` on every row (a one-row broadcast)."""
    return df.crossJoin(F.broadcast(total.select("c0")))


def pair_lookup(unigrams: DataFrame, bigrams: DataFrame) -> DataFrame:
    """``a, b, pair_n = B(a, b), second_n = U(b)`` for every pair.

    Both sides of a trigram's score need a pair count together with the
    count of the pair's second word: ``c2 = B(w1, w2)`` with ``c1 = U(w2)``,
    and ``n2 = B(w2, w3)`` with ``n1 = U(w3)``.  Joining the unigram count
    onto the (smaller) pair table once lets each trigram fetch both numbers
    of a side with a single join, so the trigram table is shuffled twice
    instead of four times.
    """
    return bigrams.join(unigrams.select(F.col("w").alias("b"), F.col("n").alias("second_n")),
                        on="b", how="inner").select("a", "b", F.col("n").alias("pair_n"), "second_n")


def _lookup_pair(df: DataFrame, pairs: DataFrame, first: str, second: str,
                 pair_name: str, second_name: str) -> DataFrame:
    return df.join(pairs.select(F.col("a").alias(first), F.col("b").alias(second),
                                F.col("pair_n").alias(pair_name), F.col("second_n").alias(second_name)),
                   on=[first, second], how="left")


def context_counts(trigrams: DataFrame, unigrams: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Each trigram with its denominators ``c1 = U(w2)`` and ``c2 = B(w1, w2)``.

    Columns: ``w1, w2, w3, c1, c2, n3``.  An equi-join on the exact words; the
    lookup always matches because the trigram itself contributes to it.
    """
    out = _lookup_pair(trigrams, pair_lookup(unigrams, bigrams), "w1", "w2", "c2", "c1")
    return out.select("w1", "w2", "w3", "c1", "c2", "n3")


def suffix_counts(trigrams: DataFrame, unigrams: DataFrame, bigrams: DataFrame,
                  total: DataFrame) -> DataFrame:
    """Each trigram with ``c0`` and its numerators ``n1 = U(w3)``, ``n2 = B(w2, w3)``.

    Columns: ``w1, w2, w3, c0, n1, n2, n3``.
    """
    out = _lookup_pair(trigrams, pair_lookup(unigrams, bigrams), "w2", "w3", "n2", "n1")
    out = attach_corpus_total(out, total)
    return out.select("w1", "w2", "w3", "c0", "n1", "n2", "n3")


def trigram_stats(trigrams: DataFrame, unigrams: DataFrame | None = None,
                  bigrams: DataFrame | None = None, total: DataFrame | None = None) -> DataFrame:
    """All six counts per distinct trigram: ``w1, w2, w3, n1, n2, n3, c0, c1, c2``."""
    unigrams = unigram_counts(trigrams) if unigrams is None else unigrams
    bigrams = bigram_counts(trigrams) if bigrams is None else bigrams
    total = corpus_total(trigrams) if total is None else total
    pairs = pair_lookup(unigrams, bigrams)
    out = _lookup_pair(trigrams, pairs, "w1", "w2", "c2", "c1")
    out = _lookup_pair(out, pairs, "w2", "w3", "n2", "n1")
    out = attach_corpus_total(out, total)
    return out.select("w1", "w2", "w3", "n1", "n2", "n3", "c0", "c1", "c2")


def context_fanout(records: DataFrame) -> DataFrame:
    """Per (w1, w2): ``followers`` distinct next words and ``context_total``,
    the summed match count of its records."""
    trigrams = trigram_counts(records)
    return trigrams.groupBy("w1", "w2").agg(
        F.count(F.lit(1)).alias("followers"),
        F.sum("n3").alias("context_total"))
