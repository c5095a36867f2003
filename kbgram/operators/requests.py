"""Auto-complete requests: parsing typed text and answering from the
knowledge base.

A request's ``typed`` text loses its direction marks (U+200E, U+200F) and
is split on runs of Unicode white space.  When it ends in white space every
token is complete and the partly typed word is ``''``; otherwise the last
token is the partial word.  The context is the last two complete tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbgram.functions.text import DIRECTION_MARKS_PATTERN, UNICODE_WS_CLASS, unicode_tokens
from kbgram.operators.parse import computed_once
from kbgram.operators.ranking import top_k_per_group
from kbgram.operators.scoring import kb_order
from kbgram.session import saved

SUGGESTIONS = 3


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id`` (rows sharing it are identical copies)."""
    return requests.dropDuplicates(["request_id"])


def with_context(requests: DataFrame, typed_col: str = "typed") -> DataFrame:
    """Adds ``w1, w2, partial`` parsed from ``typed``."""
    text = F.regexp_replace(F.col(typed_col), DIRECTION_MARKS_PATTERN, "")
    parsed = computed_once(requests, _tokens=unicode_tokens(text), _ends=text.rlike(UNICODE_WS_CLASS + r"\z"))
    toks, ends_ws = F.col("_tokens"), F.col("_ends")
    # Complete words; the last token is one if white space follows it.
    m = F.size(toks) - F.when(ends_ws, 0).otherwise(1)
    w1 = F.when(m >= 2, F.get(toks, m - 2))
    w2 = F.when(m >= 2, F.get(toks, m - 1))
    partial = F.when(w1.isNotNull(), F.when(ends_ws, F.lit("")).otherwise(F.element_at(toks, -1)))
    return parsed.withColumns({"w1": w1, "w2": w2, "partial": partial}).drop("_tokens", "_ends")


def request_contexts(requests: DataFrame) -> DataFrame:
    """``request_id, w1, w2, partial`` for every distinct request."""
    return with_context(distinct_requests(requests)).select("request_id", "w1", "w2", "partial")


def prefix_suggestions(scored: DataFrame, wanted: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """The ``k`` best next words per (context, typed prefix), in
    knowledge-base order.

    ``scored`` holds ``w1, w2, w3, prob``; ``wanted`` the distinct
    ``(w1, w2, partial)`` asked for.  Every knowledge-base row of an asked
    context is expanded into the code-point prefixes of its next word that
    are as long as a partial word typed there, kept only where asked, and
    cut to the first ``k`` by knowledge-base rank.  Each request then joins
    to at most ``k`` rows on an exact key, never to a whole context.
    """
    lengths = wanted.groupBy("w1", "w2").agg(F.collect_set(F.length("partial")).alias("_lengths"))
    prefixes = (scored.join(lengths, on=["w1", "w2"], how="inner")
                .select("w1", "w2", "w3", "prob",
                        F.explode(F.filter("_lengths", lambda n: n <= F.length("w3"))).alias("_n"))
                .select("w1", "w2", "w3", "prob",
                        F.substr(F.col("w3"), F.lit(1), F.col("_n")).alias("partial")))
    asked = prefixes.join(wanted.select("w1", "w2", "partial"), on=["w1", "w2", "partial"],
                          how="left_semi")
    top = top_k_per_group(asked, ["w1", "w2", "partial"], kb_order(), k, "suggestion_rank")
    return top.select("w1", "w2", "partial", "suggestion_rank", "w3", "prob")


def answer_requests(contexts: DataFrame, scored: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """Up to ``k`` suggestions per request: ``request_id, suggestion_rank, w3, prob``.

    Requests are first reduced to their distinct (context, partial) keys, so
    a session repeating the same prefix costs one lookup.
    """
    asked = contexts.where(F.col("w1").isNotNull())
    wanted = asked.select("w1", "w2", "partial").distinct()
    answers = prefix_suggestions(scored, wanted, k)
    return (asked.join(answers, on=["w1", "w2", "partial"], how="inner")
            .select("request_id", "suggestion_rank", "w3", "prob"))


def missed_contexts(requests: DataFrame, kb: DataFrame) -> DataFrame:
    """Typed contexts with no knowledge-base row: ``w1, w2, requests, sessions``."""
    asked = with_context(distinct_requests(requests)).where(F.col("w1").isNotNull())
    known = kb.select("w1", "w2").distinct()
    missed = asked.join(known, on=["w1", "w2"], how="left_anti")
    return missed.groupBy("w1", "w2").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("session_id").alias("sessions"))


PHRASES = 3
ROUNDING = 2.0 ** -51  # two doubles further apart than this share of them have different products


def _rounded_alike(probs: DataFrame, best: DataFrame, last: Callable[[str], Column], k: int) -> DataFrame:
    """Of each probability that a product may round to the same score as that of the
    context's ``last`` row in ``best``, the first ``k`` words."""
    ends = best.groupBy("w1", "w2").agg(last("prob").alias("_end"))
    near = (probs.join(ends, on=["w1", "w2"])
            .where(F.abs(F.col("prob") - F.col("_end")) <= F.abs("_end") * ROUNDING).drop("_end"))
    return top_k_per_group(near, ["w1", "w2", "prob"], [F.col("w3").asc()], k, "_r")


def phrase_completions(contexts: DataFrame, scored: DataFrame | Callable[[DataFrame], DataFrame], k: int = PHRASES) -> DataFrame:
    """The ``k`` best two-word continuations ``(x, y)`` of each context
    ``(w1, w2)``, scored ``p(x | w1, w2) * p(y | w2, x)``; ties by ``x`` then
    ``y``.  Columns: ``w1, w2, rank, x, y, score``.

    For a fixed first word ``x`` the product is monotone in ``p(y | w2, x)``
    (increasing when ``p(x | w1, w2) > 0``, constant when it is 0, decreasing
    when it is negative), so only the best ``k`` second words under each of
    those three orders can reach the top ``k``, and words whose different
    probabilities the product rounds to one score.  Only contexts that a
    first word leads to are ranked, and each is cut to those few rows before
    the join, so the join never emits every pair.

    ``scored`` holds ``w1, w2, w3, prob``, or is a function that gives these for a table of
    distinct contexts, so that no others need a score.
    """
    def probs_of(keys: DataFrame) -> DataFrame:
        rows = scored(keys) if callable(scored) else scored.join(keys, on=["w1", "w2"], how="left_semi")
        return rows.where(F.col("prob").isNotNull()).select("w1", "w2", "w3", "prob")

    asked = contexts.select("w1", "w2").where(F.col("w1").isNotNull()).distinct()
    first = saved(probs_of(asked).select("w1", "w2", F.col("w3").alias("x"), F.col("prob").alias("p1")), "first-words")
    reached = first.select(F.col("w2").alias("w1"), F.col("x").alias("w2")).distinct()
    probs = saved(probs_of(reached), "second-words")
    by_high = top_k_per_group(probs, ["w1", "w2"], [F.col("prob").desc(), F.col("w3").asc()], k, "_r")
    by_low = top_k_per_group(probs, ["w1", "w2"], [F.col("prob").asc(), F.col("w3").asc()], k, "_r")
    by_word = top_k_per_group(probs, ["w1", "w2"], [F.col("w3").asc()], k, "_r")
    second = (by_high.unionByName(by_low).unionByName(by_word)
              .unionByName(_rounded_alike(probs, by_high, F.min, k)).unionByName(_rounded_alike(probs, by_low, F.max, k))
              .drop("_r").distinct()
              .select(F.col("w1").alias("w2"), F.col("w2").alias("x"), F.col("w3").alias("y"),
                      F.col("prob").alias("p2")))
    pairs = first.join(second, on=["w2", "x"], how="inner").withColumn("score", F.col("p1") * F.col("p2"))
    top = top_k_per_group(pairs, ["w1", "w2"],
                          [F.col("score").desc(), F.col("x").asc(), F.col("y").asc()], k)
    return top.select("w1", "w2", "rank", "x", "y", "score")


def backoff_suggestions(contexts: DataFrame, scored: DataFrame, bigrams: DataFrame,
                        k: int = SUGGESTIONS) -> DataFrame:
    """Up to ``k`` next words per typed context: the knowledge base's best
    when it knows the context (``source = 'trigram'``), otherwise the most
    frequent followers of the context's last word (``source = 'bigram'``).
    Columns: ``w1, w2, rank, word, source``.  ``scored`` needs to hold the typed contexts only."""
    asked = saved(contexts.where(F.col("w1").isNotNull()).select("w1", "w2").distinct(), "typed-contexts")
    known = saved(top_k_per_group(scored.join(asked, on=["w1", "w2"], how="left_semi"), ["w1", "w2"], kb_order(), k)
                  .select("w1", "w2", "rank", F.col("w3").alias("word"), F.lit("trigram").alias("source")), "known-contexts")
    unknown = saved(asked.join(known, on=["w1", "w2"], how="left_anti"), "unknown-contexts")
    wanted = bigrams.where(F.col("n") > 0).join(unknown.select(F.col("w2").alias("a")).distinct(), "a", "left_semi")
    followers = top_k_per_group(wanted, ["a"], [F.col("n").desc(), F.col("b").asc()], k)
    fallback = (unknown.join(followers, unknown["w2"] == followers["a"], "inner")
                .select("w1", "w2", "rank", F.col("b").alias("word"), F.lit("bigram").alias("source")))
    return known.unionByName(fallback)
