"""Near-duplicate vectors by an inverted multi-index.

Each half of the (normalised) vectors has its own small codebook; a pair of codewords is a
cell of the product grid.  A vector lives in its nearest cell and is also shown to the next
nearest ones, in order of summed distance, as far as a vector at the similarity sought may
live with the target probability.  All vectors that meet in a cell are then compared exactly.

The codebooks and that distance are fitted on a bounded sample; every vector is indexed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbgram.llm.components import connected_components, contract, stored

SAMPLE_ROWS = 20_000
CODEWORDS = 2_000
BLOCK = 2048


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres ** 2).sum(1) - 2 * x @ centres.T + (x ** 2).sum(1, keepdims=True)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([_distances(x[i:i + 1000], centres).argmin(1) for i in range(0, len(x), 1000)])


def _codebook(x: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    centres = x[rng.permutation(len(x))[:size]]
    for _ in range(12):
        nearest = _nearest(x, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in x.T], 1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


class MultiIndex:
    """Two codebooks, and how much farther than its nearest cell a vector is shown."""

    def __init__(self, sample: np.ndarray, size: int, cosine: float, recall: float):
        rng = np.random.default_rng(5)
        self.width = sample.shape[1]
        self.books = [_codebook(x, size, rng) for x in self._halves(sample)]
        away = rng.normal(size=sample.shape)
        away -= (away * sample).sum(1, keepdims=True) * sample
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        near = cosine * sample + np.sqrt(1 - cosine ** 2) * away
        farther = np.zeros(len(sample))
        for x, y, book in zip(self._halves(sample), self._halves(near), self.books):
            home, own = book[_nearest(y, book)], book[_nearest(x, book)]
            farther += ((x - home) ** 2).sum(1) - ((x - own) ** 2).sum(1)
        self.reach = float(np.quantile(farther, recall))

    def _halves(self, x: np.ndarray) -> list[np.ndarray]:
        return np.split(x, [self.width // 2], axis=1)

    def cells(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cells each vector is shown to, nearest first, and how many they are.

        Both codebooks are sorted by distance from the vector.  With each codeword of the first,
        in that order, go the nearest ones of the second whose summed distance is within reach;
        the walk ends at the first codeword that has none, so no grid is ever built."""
        # Unit vectors of another width are cut or filled up with zeros, which keeps near ones near.
        x = np.pad(x[:, :self.width], ((0, 0), (0, max(0, self.width - x.shape[1]))))
        (one, first), (two, second) = (
            (np.take_along_axis(d, order, 1) - d.min(1, keepdims=True), order)
            for d in (_distances(h, b) for h, b in zip(self._halves(x), self.books)) for order in [np.argsort(d, axis=1, kind="stable")])
        rows, cells, sums, row = [], [], [], np.arange(len(x))
        for i in range(one.shape[1]):
            row = row[one[row, i] <= max(self.reach, 0)]
            if not len(row):
                break
            at, j = np.nonzero(one[row, i][:, None] + two[row] <= max(self.reach, 0))
            rows.append(row[at])
            cells.append(first[row[at], i] * len(self.books[1]) + second[row[at], j])
            sums.append(one[row[at], i] + two[row[at], j])
        rows, cells = np.concatenate(rows), np.concatenate(cells)
        return cells[np.lexsort((cells, np.concatenate(sums), rows))], np.bincount(rows, minlength=len(x))


def _unit(column) -> np.ndarray:
    x = np.stack([np.asarray(v, dtype=np.float64) for v in column])
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(cosine: float):
    """Links between two blocks of one cell: for each linked vector, how many vectors it is
    linked with (copies included) and the smallest id it reaches here."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows.block.min(), rows.block.max()
        a, b = np.flatnonzero(rows.block == low), np.flatnonzero(rows.block == high)
        x, cell = _unit(rows.embedding), rows.cell.iloc[0]
        i, j = np.nonzero(x[a] @ x[b].T >= cosine)
        i, j = a[i], b[j]
        ids, homes, copies = (rows[c].to_numpy() for c in ("vec_id", "home", "copies"))
        once = (i != j) if low != high else (i < j)
        here = once & ((homes[i] == cell) | (homes[j] == cell))
        i, j = i[here], j[here]
        # The same two vectors may also meet in the other's home cell: the smaller cell counts.
        other = np.where(homes[i] == cell, homes[j], homes[i])
        guest = np.where(homes[i] == cell, i, j)
        shown = rows.cells.to_numpy()
        mine = np.array([o >= cell or o not in shown[g] for o, g in zip(other, guest)], dtype=bool)
        i, j = i[mine], j[mine]
        links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
        linked = np.flatnonzero(links)
        smallest = dict(zip(*contract(ids[i], ids[j]))) if len(i) else {}
        return pd.DataFrame({"vec_id": ids[linked], "links": links[linked].astype(np.int64),
                             "reached": [smallest.get(v, v) for v in ids[linked]]}).astype({"reached": "int64"})

    return run


def similar_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.999) -> DataFrame:
    """Links vectors of equal, non-null ``label`` at a cosine of at least ``cosine``.

    Reads ``vec_id``, ``embedding`` and ``label``; returns, per row, ``vec_id``, ``n_links``,
    ``component_id`` (the smallest id reachable) and ``kept`` (whether that is its own).
    Equal vectors are indexed once; only vectors of equal length are compared.  A vector that is
    null, zero or empty, or holds a null, NaN or infinite component, links with nothing."""
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    sound = (F.col("label").isNotNull() & F.col("vec_id").isNotNull()
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    classes = stored(rows.where(sound).groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")), "vector-classes")
    lengths = classes.groupBy(F.size("embedding").alias("n")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "n").first()
    single = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if lengths is None:
        return single
    sample = _unit(classes.where(F.size("embedding") == lengths.n).select("embedding")
                   .orderBy(F.xxhash64("class_id")).limit(SAMPLE_ROWS).toPandas().embedding)
    sample = np.pad(sample, ((0, 0), (0, max(0, 2 - lengths.n))))
    size = int(np.clip(np.sqrt(lengths.rows / 1000), 4, CODEWORDS))
    index = vectors.sparkSession.sparkContext.broadcast(MultiIndex(sample, size, cosine, recall))

    def show(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                widths = part.column(0).value_lengths().to_numpy(zero_copy_only=False)
                for width in np.unique(widths):
                    same = part.take(pa.array(np.flatnonzero(widths == width)))
                    cells, counts = index.value.cells(_unit(same.column(0).to_numpy(zero_copy_only=False)))
                    at = np.concatenate(([0], np.cumsum(counts)))
                    yield pa.RecordBatch.from_arrays(
                        [*same.columns, pa.array(cells[at[:-1]], pa.int32()),
                         pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(cells, pa.int32()))],
                        names=["embedding", "label", "vec_id", "copies", "home", "cells"])

    kind = dict(vectors.dtypes)
    shown = stored(classes.select("embedding", "label", F.col("class_id").alias("vec_id"), "copies").mapInArrow(
        show, f"embedding {kind['embedding']}, label {kind['label']}, vec_id long, copies long, home int, cells array<int>"), "shown")
    placed = shown.withColumns({"width": F.size("embedding"), "cell": F.explode("cells")})
    blocks = placed.groupBy("label", "width", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    block, other = F.col("block"), F.col("other")
    found = stored(placed.join(blocks, ["label", "width", "cell"])
                   .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
                   .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                   .groupBy("label", "width", "cell", F.least(block, other).alias("i"), F.greatest(block, other).alias("j"))
                   .applyInPandas(_compare(cosine), "vec_id long, links long, reached long"), "vector-links")
    counts = found.groupBy(F.col("vec_id").alias("class_id")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("vec_id", "reached")).withColumnRenamed("id", "class_id")
    summary = (classes.join(counts, "class_id", "left").join(components, "class_id", "left")
               .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component_id", "class_id").alias("component_id")))
    return (rows.join(summary, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id"))))
