"""Scoring trigrams and ordering them into the knowledge base."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbgram.functions.scoring import probability, rounded, weight
from kbgram.operators.ranking import rank_within_groups, top_k_per_group

CONTEXT = ["w1", "w2"]


def interpolation_weights(stats: DataFrame) -> DataFrame:
    """Adds the count-dependent weights ``k2 = k(n2)`` and ``k3 = k(n3)``."""
    return stats.withColumns({"k2": weight(F.col("n2")), "k3": weight(F.col("n3"))})


def trigram_probability(stats: DataFrame) -> DataFrame:
    """Adds ``prob``, the interpolated score, from the six counts (and the
    weights when present)."""
    k2 = F.col("k2") if "k2" in stats.columns else None
    k3 = F.col("k3") if "k3" in stats.columns else None
    return stats.withColumn("prob", probability(
        F.col("n1"), F.col("n2"), F.col("n3"), F.col("c0"), F.col("c1"), F.col("c2"), k2, k3))


def score(stats: DataFrame) -> DataFrame:
    """``w1, w2, w3, prob`` for every row of a stats table."""
    return trigram_probability(stats).select("w1", "w2", "w3", "prob")


def kb_order() -> list[Column]:
    """Order of candidates within a context: score rounded to 9 decimals,
    highest first, null last, then the next word by code point."""
    return [rounded(F.col("prob")).desc_nulls_last(), F.col("w3").asc()]


def rank_knowledge_base(scored: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``w1, w2, w3, prob, rank`` in global knowledge-base order."""
    ranked = rank_within_groups(scored.select("w1", "w2", "w3", "prob"), CONTEXT,
                                kb_order(), "rank", num_partitions)
    return ranked.select("w1", "w2", "w3", "prob", F.col("rank").cast("int"))


def top_suggestions(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` best next words of every context, with the same ranks as the
    full knowledge base (``w1, w2, rank, w3, prob``)."""
    return top_k_per_group(scored, CONTEXT, kb_order(), k).select("w1", "w2", "rank", "w3", "prob")
