"""Text quality by a factorisation machine.

Features are hashed words (weighted by their normalised counts), statistics of the text's
structure, and its stated length.  Every feature has a weight and a short vector; a pair of
features contributes the product of its vectors, and all pairs are summed in linear time as
half of (square of the sum - sum of the squares).

The model is fitted on a bounded sample of labelled texts; scoring runs over whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbgram.llm.components import free_name
from kbgram.llm.words import Words, text_slices

WORD_BUCKETS = 1 << 15
RANK = 8
SAMPLE_ROWS = 6000

_KINDS = np.zeros((256, 6), dtype=np.float64)  # digits, capitals, sentence marks, symbols, line breaks, other bytes
_KINDS[48:58, 0] = _KINDS[65:91, 1] = 1
_KINDS[list(b".,;:!?'\"-()"), 2] = _KINDS[list(b"#*$%&|<>@{}[]\\^~_=+/"), 3] = _KINDS[10, 4] = _KINDS[128:, 5] = 1
STATISTICS = _KINDS.shape[1] + 6


def _features(column: pa.Array, lengths: np.ndarray):
    """For runs of rows: feature numbers, their values, and where each row's begin."""
    for row, end, data, offsets in text_slices(column):
        n, words = end - row, Words(data, offsets, lower=True)
        doc = np.repeat(np.arange(n), np.diff(words.offsets))
        keys, counts = np.unique(doc * WORD_BUCKETS + (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
        doc, bucket = np.divmod(keys, WORD_BUCKETS)
        norm = np.sqrt(np.bincount(doc, counts.astype(float) ** 2, n))
        size, n_words = np.maximum(np.diff(offsets), 1), np.diff(words.offsets)
        kinds = np.bincount(data, minlength=256) if n == 1 else None
        stats = np.empty((n, STATISTICS))
        if kinds is not None:
            stats[:, :6] = kinds @ _KINDS / size
        else:
            text = np.repeat(np.arange(n), np.diff(offsets))
            stats[:, :6] = np.bincount(text * 256 + data, minlength=n * 256).reshape(n, 256) @ _KINDS / size[:, None]
        stats[:, 6] = np.bincount(doc, minlength=n) / np.maximum(n_words, 1)
        stats[:, 7] = norm / np.maximum(n_words, 1)
        stats[:, 8] = np.log1p(n_words) / 10
        stats[:, 9] = np.minimum(size / np.maximum(n_words, 1) / 20, 5)
        stats[:, 10] = np.log1p(np.maximum(lengths[row:end], 0)) / 10
        stats[:, 11] = n_words == 0
        of = np.concatenate((doc, np.repeat(np.arange(n), STATISTICS)))
        order = np.argsort(of, kind="stable")
        index = np.concatenate((bucket, np.tile(np.arange(STATISTICS) + WORD_BUCKETS, n)))[order]
        value = np.concatenate((counts / norm[doc], stats.ravel()))[order]
        yield row, end, index.astype(np.int32), value.astype(np.float32), np.searchsorted(of[order], np.arange(n + 1))


class FactorisationMachine:
    """Weights of single features and vectors of features that act in pairs."""

    def __init__(self, n_features: int, rank: int = RANK, seed: int = 7):
        self.bias = np.float32(0)
        self.table = np.zeros((n_features, rank + 1), dtype=np.float32)
        self.table[:, 1:] = np.random.default_rng(seed).normal(0, 0.05, (n_features, rank))

    def _sums(self, index, value, offsets):
        terms = self.table[index] * value[:, None]
        sums = np.add.reduceat(terms, offsets[:-1])
        squares = np.add.reduceat(np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), offsets[:-1])
        return sums, self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares)

    def score(self, index: np.ndarray, value: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of features, none of them empty."""
        return 1 / (1 + np.exp(-np.clip(self._sums(index, value, offsets)[1].astype(float), -30, 30)))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
            passes: int = 12, step: float = 0.1, decay: float = 1e-4) -> FactorisationMachine:
        """Minimises the logistic loss by AdaGrad on small batches."""
        squares, rng = np.full_like(self.table, 1e-6), np.random.default_rng(1)
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.bias = np.float32(np.log(share / (1 - share)))
        for _ in range(passes):
            for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
                index, value = (np.concatenate([rows[i][k] for i in batch]) for k in (0, 1))
                sizes = np.array([len(rows[i][0]) for i in batch])
                offsets = np.concatenate(([0], np.cumsum(sizes)))
                sums, margin = self._sums(index, value, offsets)
                error = ((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]) / len(batch)).astype(np.float32)
                slope = np.repeat(sums, sizes, axis=0) - self.table[index] * value[:, None]
                slope[:, 0] = 1
                slope *= (np.repeat(error, sizes) * value)[:, None]
                seen, at = np.unique(index, return_inverse=True)
                total = np.stack([np.bincount(at, slope[:, k], len(seen)) for k in range(slope.shape[1])], 1)
                total = (total + decay * self.table[seen]).astype(np.float32)
                squares[seen] += total ** 2
                self.table[seen] -= step * total / np.sqrt(squares[seen])
                self.bias -= np.float32(step * error.sum())
        return self


def _inputs(docs: DataFrame) -> list[Column]:
    length = F.col("n_chars") if "n_chars" in docs.columns else F.length("text")
    return [F.col("text"), F.coalesce(length.cast("long"), F.lit(0)).alias("n_chars")]


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """A model of ``labels.quality`` (0 or 1; other values are ignored) fitted on the texts
    of at most ``sample_rows`` labelled documents, chosen by a hash of their id.  Without
    any labelled text it scores every text one half."""
    chosen = (labels.where("quality in (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows))

    def run(batches):
        for batch in batches:
            for row, end, index, value, offsets in _features(batch.column(0), batch.column(1).to_numpy()):
                at = pa.array(offsets, pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(2)[row:end], pa.ListArray.from_arrays(at, pa.array(index)),
                                                  pa.ListArray.from_arrays(at, pa.array(value))], names=["quality", "index", "value"])

    rows = (docs.select("doc_id", *_inputs(docs)).join(F.broadcast(chosen), "doc_id")
            .select("text", "n_chars", F.col("quality").cast("double"))
            .mapInArrow(run, "quality double, index array<int>, value array<float>").toPandas())
    model = FactorisationMachine(WORD_BUCKETS + STATISTICS)
    if len(rows):
        model.fit(list(zip(rows["index"], rows["value"])), rows.quality.to_numpy())
    else:
        model.table[:] = 0
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 is likelier) of every row; a text
    that is null or empty is scored by its statistics alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for row, end, *features in _features(batch.column(1), batch.column(2).to_numpy()):
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.array(shared.value.score(*features))],
                                                 names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), *_inputs(docs)).mapInArrow(run, "doc_id long, score double")


def drop_low_scores(docs: DataFrame, model: FactorisationMachine, cutoff: float) -> DataFrame:
    """The rows of ``docs`` that :func:`score_quality` gives ``cutoff`` or more; ids may repeat or be null."""
    shared, columns = docs.sparkSession.sparkContext.broadcast(model), docs.columns
    length = free_name("_n_chars", docs)

    def run(batches):
        for batch in batches:
            scores = [shared.value.score(*features) for _, _, *features in
                      _features(batch.column("text"), batch.column(length).to_numpy())]
            if scores:
                yield batch.select(columns).filter(pa.array(np.concatenate(scores) >= cutoff))

    return docs.withColumn(length, _inputs(docs)[1]).mapInArrow(run, docs.schema)
