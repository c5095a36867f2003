"""Finding the known word that a mistyped one was meant to be.

One slip is a character left out, added or replaced, or two neighbours swapped.  Two words are
one slip apart exactly if they agree once at most one character is left out of each, at places
that fit such a slip.  All words are therefore indexed by what remains when each character is
left out, which turns the search into an equality join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without(word: Column, place: Column) -> Column:
    """``word`` without its character at ``place``, counted from 1; whole for 0."""
    rest = F.concat(F.substr(word, F.lit(1), place - 1), F.substr(word, place + 1))
    return F.when(place == 0, word).otherwise(rest)


def _indexed(words: DataFrame, word: str, place: str) -> DataFrame:
    """One row per ``place`` of each ``word`` and the hash of what remains without it."""
    return (words.withColumn(place, F.explode(F.sequence(F.lit(0), F.length(word))))
            .withColumn("remains", F.xxhash64(_without(F.col(word), F.col(place)))))


def near_words(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of a word of ``unknown`` (column ``word``) and one of ``known`` (columns ``w, n``) that
    are one slip apart: ``word, w, n``; a pair may come more than once.

    Known words whose length fits no unknown word are left out before they are indexed."""
    lengths = unknown.select(F.explode(F.sequence(F.length("word") - 1, F.length("word") + 1)).alias("length")).distinct()
    candidates = known.withColumn("length", F.length("w")).join(lengths, "length", "left_semi").select("w", "n")
    pairs = _indexed(unknown, "word", "i").join(_indexed(candidates, "w", "j"), "remains")
    i, j, word, w = (F.col(c) for c in ("i", "j", "word", "w"))
    swapped = (F.abs(i - j) == 1) & (F.substr(word, i, F.lit(1)) == F.substr(w, j, F.lit(1)))
    fits = (i == 0) | (j == 0) | (i == j) | swapped
    return pairs.where(fits & (word != w) & (_without(word, i) == _without(w, j))).select("word", "w", "n")


def corrections(contexts: DataFrame, unigrams: DataFrame, stop_words: DataFrame) -> DataFrame:
    """The likeliest known word for every unknown word of the typed ``contexts`` (``w1, w2``, one row
    per request): ``word, correction, requests``.

    Unknown words are in neither ``unigrams`` (``w, n``) nor ``stop_words`` (``word``).  The
    correction is the most frequent word one slip away, the first by code points among equals;
    unknown words without one are left out."""
    typed = (contexts.select(F.explode(F.array_distinct(F.array("w1", "w2"))).alias("word"))
             .where("word is not null").groupBy("word").agg(F.count("*").alias("requests")))
    unknown = (typed.join(unigrams.select(F.col("w").alias("word")), "word", "left_anti")
               .join(stop_words.select("word"), "word", "left_anti"))
    best = near_words(unknown.select("word"), unigrams).groupBy("word").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "w")).alias("best"))
    return unknown.join(best, "word").select("word", F.col("best.w").alias("correction"), "requests")
