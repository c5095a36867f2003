"""Spelling variants that differ only in Hebrew points or direction marks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbgram.functions.text import POINTS_AND_MARKS_PATTERN


def base_form(col):
    """The word without Hebrew points, accents and direction marks
    (maqaf and other punctuation stay)."""
    return F.regexp_replace(col, POINTS_AND_MARKS_PATTERN, "")


def pointed_variants(unigrams: DataFrame) -> DataFrame:
    """Per base shared by at least two words: ``variants``, ``total`` (sum of
    U) and ``plain_n`` (U of the word equal to its base, 0 if absent)."""
    with_base = unigrams.withColumn("base", base_form(F.col("w")))
    return (with_base.groupBy("base").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(F.col("w") == F.col("base"), F.col("n"))), F.lit(0))
        .cast("bigint").alias("plain_n"))
        .where(F.col("variants") >= 2))
