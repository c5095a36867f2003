"""Repeated passages by sparse suffixes.

Of each text only the suffixes that start at a minimiser are kept: the smallest hash among
every run of neighbouring word shingles, which equal passages choose alike.  Suffixes that
agree on their next 24 words are compared with the first of them on either side.  Where one
differs from it, the first may hold only part of a passage that others share, so there every
stretch of the shortest length sought is matched by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbgram.llm.components import stored
from kbgram.llm.passages import shared_passages, texts_of
from kbgram.llm.words import Words, shingles, text_slices

BLOCK, KEY = 8, 24


def minimisers(values: np.ndarray, run: int) -> np.ndarray:
    """Positions of the first smallest value of each ``run`` neighbouring ones."""
    if len(values) < run:
        return np.zeros(0, dtype=np.int64)
    views = np.lib.stride_tricks.sliding_window_view(values, run)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def _suffix_starts(words: Words, min_words: int):
    """Of each text with ``min_words`` words: its number, and which words its suffixes start at."""
    values, _, at = shingles(words.hashes, words.offsets, BLOCK)
    for i in np.flatnonzero(np.diff(words.offsets) >= min_words).tolist():
        # So many neighbours that a passage of ``min_words`` words holds a whole key.
        yield i, minimisers(values[at[i]:at[i + 1] - (KEY - BLOCK)], min_words - KEY + 1)


def sparse_suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id`` of each suffix kept, and hashes of its next words (``key``) and of the
    ``min_words`` words that end (``before``) and begin (``after``) with the key; 0 if the
    text has fewer."""

    def run(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets, lower=True)
                keys, _, key_at = shingles(words.hashes, words.offsets, KEY)
                whole, _, at = shingles(words.hashes, words.offsets, min_words)
                found = list(_suffix_starts(words, min_words))
                if found:
                    doc = np.repeat([i for i, _ in found], [len(starts) for _, starts in found])
                    starts = np.concatenate([starts for _, starts in found])
                    sides = []
                    for first in (starts + KEY - min_words, starts):
                        inside = (first >= 0) & (first < np.diff(at)[doc])
                        sides.append(np.where(inside, whole[at[doc] + np.where(inside, first, 0)], np.uint64(0)))
                    yield [batch.column(0).take(pa.array(row + doc)),
                           *(pa.array(x.view(np.int64)) for x in (keys[key_at[doc] + starts], *sides))]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _in_batches(run, ["doc_id", "key", "before", "after"]), "doc_id long, key long, before long, after long")


def stretches_around(docs: DataFrame, keys: DataFrame, min_words: int) -> DataFrame:
    """``doc_id`` and the hash of every stretch of ``min_words`` words that holds one of the
    document's ``keys``."""

    def run(batches):
        for batch in batches:
            wanted = batch.column(2)
            for row, end, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets, lower=True)
                values, _, key_at = shingles(words.hashes, words.offsets, KEY)
                whole, _, at = shingles(words.hashes, words.offsets, min_words)
                for i, starts in _suffix_starts(words, min_words):
                    mine = wanted[row + i].values.to_numpy(zero_copy_only=False).view(np.uint64)
                    starts = starts[np.isin(values[key_at[i] + starts], mine)]
                    around = np.unique(starts[:, None] - np.arange(min_words - KEY + 1))
                    around = around[(around >= 0) & (around < at[i + 1] - at[i])]
                    found = np.unique(whole[at[i] + around])
                    yield [batch.column(0).take(pa.array(np.full(len(found), row + i))), pa.array(found.view(np.int64))]

    # Stored, so that the planner knows their size and moves the texts only if the keys are many.
    keys = stored(keys.groupBy("doc_id").agg(F.collect_set("key").alias("keys")), "keys-by-document")
    return (docs.select(F.col("doc_id").cast("long"), "text").join(keys, "doc_id").select("doc_id", "text", "keys")
            .mapInArrow(_in_batches(run, ["doc_id", "key"]), "doc_id long, key long"))


def _in_batches(run, names: list[str], rows: int = 20_000):
    """``run`` with the short columns it yields put together to batches of about ``rows`` rows."""

    def batched(batches):
        parts, n = [], 0
        for columns in run(batches):
            parts.append(columns)
            n += len(columns[0])
            if n >= rows:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*parts)], names=names)
                parts, n = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*parts)], names=names)

    return batched


def repeating_pairs(docs: DataFrame, min_words: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of documents (``other_id`` < ``doc_id``) with a passage of ``min_words`` words in
    common: for each such passage of a document, its first holder or one that holds the same
    words around it.  And the texts of these documents, among others."""
    suffixes = stored(sparse_suffixes(docs.where("doc_id is not null"), min_words), "suffixes")
    first = stored(suffixes.groupBy("key").agg(F.min(F.struct("doc_id", "before", "after")).alias("f"), F.max("doc_id").alias("last"))
                   .where("f.doc_id < last").select("key", F.col("f.doc_id").alias("other_id"), F.col("f.before").alias("first_before"),
                                                    F.col("f.after").alias("first_after")), "first-suffixes")
    held = suffixes.join(first.hint("merge"), "key").withColumns({
        "equal_before": F.expr("before = first_before and before != 0"), "equal_after": F.expr("after = first_after and after != 0")})
    held = stored(held.where("doc_id != other_id or not (equal_before and equal_after)")
                  .select("doc_id", "other_id", F.when(~(F.col("equal_before") & F.col("equal_after")), F.col("key")).alias("key"),
                          (F.col("equal_before") | F.col("equal_after")).alias("near")).distinct(), "held-suffixes")
    texts = texts_of(docs, held.select("doc_id", "other_id"))
    apart = held.where("key is not null")
    keys = apart.select("doc_id", "key").unionByName(apart.select(F.col("other_id").alias("doc_id"), "key")).distinct()
    stretches = stored(stretches_around(texts, keys, min_words), "stretches")
    holders = stored(stretches.groupBy("key").agg(F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last"))
                     .where("other_id < last").select("key", "other_id"), "first-stretches")
    pairs = (held.where("near").select("doc_id", "other_id")
             .unionByName(stretches.join(holders.hint("merge"), "key").select("doc_id", "other_id"))
             .where("other_id < doc_id").distinct())
    return stored(pairs, "pairs"), texts


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words (A-Z lower-cased) that a document has in
    common with an earlier one (by id), word for word.

    Reads ``doc_id`` and ``text``; columns as in :func:`kbgram.llm.passages.shared_passages`.
    Null ids and texts share nothing."""
    pairs, texts = repeating_pairs(docs, min_words)
    return shared_passages(texts, pairs, min_words, 100)
