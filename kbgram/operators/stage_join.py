"""Bringing the context and suffix stages together on the trigram and scoring them.

Per trigram and side, exact repeats of the same values act once.  A trigram
is scored only when each side then holds exactly one value set; ``n3`` comes
from the context side.  Trigrams on one side only, or with differing repeats
on a side, are orphans.

Both sides are aggregated at once: a side holds one value set exactly when the
lowest and the highest of each of its values agree.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbgram.functions.scoring import probability
from kbgram.operators.counts import TRIGRAM_KEY
from kbgram.sources.stage_files import CONTEXT_VALUES, SUFFIX_VALUES


def _sides(rows: DataFrame) -> DataFrame:
    """Per trigram: each side's lowest values (``context_c1``, ``suffix_n1``, ...) and whether
    they are its only ones (``context``, ``suffix``; null for a side without rows)."""
    lowest, highest, single = [], [], []
    for side, names in (("context", CONTEXT_VALUES), ("suffix", SUFFIX_VALUES)):
        for i, name in enumerate(names):
            value = F.when(F.size("values") == len(names), F.get("values", F.lit(i)))
            lowest.append(F.min(value).alias(f"{side}_{name}"))
            highest.append(F.max(value).alias(f"{side}_{name}_highest"))
        same: list[Column] = [F.col(f"{side}_{name}") == F.col(f"{side}_{name}_highest") for name in names]
        single.append(reduce(and_, same).alias(side))
    return rows.groupBy(*TRIGRAM_KEY).agg(*lowest, *highest).select("*", *single)


def joined_stats(rows: DataFrame) -> DataFrame:
    """``w1, w2, w3, n1, n2, n3, c0, c1, c2`` of every scorable trigram of the stage rows."""
    return _sides(rows).where(F.col("context") & F.col("suffix")).select(
        *TRIGRAM_KEY, F.col("suffix_n1").alias("n1"), F.col("suffix_n2").alias("n2"), F.col("context_n3").alias("n3"),
        F.col("suffix_c0").alias("c0"), F.col("context_c1").alias("c1"), F.col("context_c2").alias("c2"))


def score_stages(rows: DataFrame) -> DataFrame:
    """``w1, w2, w3, prob`` of every scorable trigram of the stage rows."""
    return joined_stats(rows).select(*TRIGRAM_KEY, probability(F.col("n1"), F.col("n2"), F.col("n3"),
                                                               F.col("c0"), F.col("c1"), F.col("c2")).alias("prob"))


def orphans(rows: DataFrame) -> DataFrame:
    """Trigrams of the stage rows that cannot be scored, with ``issue``: ``conflict``,
    ``context_only`` or ``suffix_only``."""
    issue = (F.when(~F.col("context") | ~F.col("suffix"), F.lit("conflict"))
             .when(F.col("suffix").isNull(), F.lit("context_only"))
             .when(F.col("context").isNull(), F.lit("suffix_only")))
    return _sides(rows).select(*TRIGRAM_KEY, issue.alias("issue")).where(F.col("issue").isNotNull())
