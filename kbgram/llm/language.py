"""Language identification by string kernels.

Two texts are as similar as the byte n-grams (one to three bytes) present in both, over the
geometric mean of those in each.  Some labelled texts are landmarks: a text is described by
its similarity to them (the Nyström approximation of the kernel), and ridge regression of
one language against the rest gives the scores.  Texts are scored in batches by matrix
products, long ones in parts whose scores are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kbgram.llm.components import stored
from kbgram.llm.words import text_slices

DIMENSIONS = 1 << 13
PART_BYTES = 4096
TEXTS_PER_LANGUAGE, LANDMARKS_PER_LANGUAGE = 400, 24

_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32


def presence(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashed n-grams each part of each text has, scaled to length one, and the
    text of each part (every text has at least one)."""
    inner = np.concatenate([np.arange(a, max(b, a + 1), PART_BYTES) for a, b in zip(offsets[:-1], offsets[1:])])
    text = np.repeat(np.arange(len(offsets) - 1), np.maximum(1, -(-np.diff(offsets) // PART_BYTES)))
    sizes = np.minimum(inner + PART_BYTES, offsets[1:][text]) - inner
    part = np.repeat(np.arange(len(inner)), sizes)
    codes, found = _FOLDED[data], np.zeros((len(inner), DIMENSIONS), dtype=np.float32)
    gram = np.zeros(len(data), dtype=np.uint32)
    for size in range(1, 4):
        n = len(data) - size + 1
        if n <= 0:
            break
        gram = gram[:n] * np.uint32(257) + codes[size - 1:] + np.uint32(1)
        whole = part[:n] == part[size - 1:]
        found[part[:n][whole], (gram * np.uint32(2654435761) >> np.uint32(19))[whole]] = 1
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1)), text


@dataclass
class LanguageModel:
    names: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One column per language; 1 for its texts and -1 for others, roughly."""
        found, text = presence(data, offsets)
        return np.add.reduceat(found @ self.landmarks.T @ self.weights,
                               np.searchsorted(text, np.arange(len(offsets) - 1))) / np.bincount(text)[:, None]


def _described(batches):
    """Each whole text's mean presence vector, as the bytes of 32-bit floats."""
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(2)):
            found, text = presence(data, offsets)
            mean = np.add.reduceat(found, np.searchsorted(text, np.arange(end - row))) / np.bincount(text)[:, None]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[row:end], batch.column(1)[row:end],
                 pa.array([m.tobytes() for m in mean.astype(np.float32)], pa.binary())], names=["lang", "place", "found"])


def fit_languages(docs: DataFrame, ridge: float = 1e-2) -> LanguageModel:
    """A model of the languages in ``lang``, from at most 400 whole texts of each, chosen by a
    hash of their id; rows with a null ``lang`` or ``text`` teach nothing."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = stored(docs.where("lang is not null and text is not null").select("doc_id", "lang")
                    .withColumn("place", F.row_number().over(order)).where(F.col("place") <= TEXTS_PER_LANGUAGE), "taught")
    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").select("lang", "place", "text")
            .mapInArrow(_described, "lang string, place int, found binary").toPandas()
            .sort_values(["lang", "place"], ignore_index=True))
    names = sorted(rows.lang.unique())
    if not names:
        return LanguageModel([], np.zeros((1, DIMENSIONS), np.float32), np.zeros((1, 0), np.float32))
    found = np.stack([np.frombuffer(f, np.float32) for f in rows.found])
    landmarks = found[(rows.place <= LANDMARKS_PER_LANGUAGE).to_numpy()]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    used = values > 1e-6 * values.max()
    root = vectors[:, used] / np.sqrt(values[used])
    mapped = found @ landmarks.T @ root
    sizes = rows.lang.map(rows.lang.value_counts()).to_numpy()
    weighted = mapped / sizes[:, None]
    target = np.where(rows.lang.to_numpy()[:, None] == np.array(names), 1.0, -1.0)
    solved = np.linalg.solve(weighted.T @ mapped + ridge / len(rows) * np.eye(mapped.shape[1]), weighted.T @ target)
    return LanguageModel(names, landmarks, (root @ solved).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row.  A text that is null or
    has no letter, or any text if the model knows no language, is ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        names = np.array(shared.value.names, dtype=object)
        for batch in batches:
            lettered = batch.column(2).to_numpy(zero_copy_only=False)
            for row, end, data, offsets in text_slices(batch.column(1)):
                best, score = np.full(end - row, "und", dtype=object), np.zeros(end - row)
                if len(names):
                    scores = shared.value.scores(data, offsets)
                    known = lettered[row:end]
                    best[known] = names[scores.argmax(1)][known]
                    score[known] = np.clip((scores.max(1) + 1) / 2, 0, 1)[known]
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.array(best, pa.string()), pa.array(score)],
                                                 names=["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), "text", lettered.alias("lettered")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
