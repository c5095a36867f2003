"""Whitening vectors by the leading components of their covariance.

The components come from spectral divide and conquer: the polar factor of the covariance less
a shift, by the QR-based dynamically weighted Halley iteration, tells the directions above the
shift from those below it, and each of the two subspaces is split in the same way.  Only sums
over the vectors reach the Spark driver: one number per dimension, then per pair of dimensions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbgram.llm.components import stored

COMPONENTS = 4
SCALE = 256


def unitary_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: +1 and -1 in place of its eigenvalues."""
    n, low = len(a), np.finfo(float).eps
    x = a / np.linalg.norm(a)
    while abs(1 - low) > 1e-15:
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis, _ = np.linalg.qr(np.vstack((np.sqrt(r) * x, np.eye(n))))
        x = q / r * x + (p - q / r) / np.sqrt(r) * basis[:n] @ basis[n:].T
        low = min(1.0, low * (p + q * low ** 2) / (1 + r * low ** 2))
    return (x + x.T) / 2


def leading_components(a: np.ndarray, count: int) -> np.ndarray:
    """At least ``count`` orthonormal eigenvectors (columns) of the largest eigenvalues of a
    symmetric matrix; all of them if it has fewer."""
    n = len(a)
    middle = np.trace(a) / n
    spread = np.linalg.norm(a - middle * np.eye(n)) / np.sqrt(n)
    if n == 1 or spread <= 4 * np.finfo(float).eps * np.linalg.norm(a):
        return np.eye(n)
    rng = np.random.default_rng(n)
    # The mean has eigenvalues on both sides; one that lies on the shift itself cannot be told.
    for nudge in (0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37):
        above = (unitary_factor(a - (middle + nudge * spread) * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(above))
        if 0 < rank < n and np.linalg.norm(above @ above - above) < 1e-9:
            break
    else:
        raise ArithmeticError("no shift separates the eigenvalues")
    start, _ = np.linalg.qr(above @ rng.normal(size=(n, rank)))
    basis, _ = np.linalg.qr(above @ start, mode="complete")
    parts = []
    for part, wanted in ((basis[:, :rank], count), (basis[:, rank:], count - rank)):
        if wanted > 0:
            inner = part.T @ a @ part
            parts.append(part @ leading_components((inner + inner.T) / 2, wanted))
    return np.hstack(parts)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(rows: DataFrame, kind: str, measure) -> np.ndarray:
    """The sum of ``measure`` (an array of fixed length for a block of vectors) over all vectors.
    Every task adds up its own; the rest is added by cell."""

    def run(batches):
        total = sum(measure(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    cells = rows.select("x").mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.orderBy("cell").toPandas().value.to_numpy()


def _covariance(fit: DataFrame, n: int, mean: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The covariance of the vectors' places along ``directions`` (columns)."""

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ directions
        return (y.T @ y).ravel()

    return _total(fit, "double", products).reshape(directions.shape[1], -1) / n


def _whitened(rows: DataFrame, fit: DataFrame, components: int) -> DataFrame:
    """``rows`` (``vec_id``, ``x``) of one length, whitened by the distinct vectors ``fit``."""
    n, *sums = _total(fit, "long", lambda x: np.concatenate(([len(x)], x.sum(0)))).tolist()
    sums = np.array(sums, dtype=np.int64)
    mean = sums / n
    covariance = _covariance(fit, n, mean, np.eye(len(mean)))
    found = leading_components(covariance, components)
    variances = np.einsum("ij,ij->j", found, covariance @ found)
    order = np.argsort(-variances, kind="stable")[:components]
    found, variances = found[:, order], variances[order]
    varies = variances > len(mean) * np.finfo(float).eps * np.trace(covariance)
    scaled = found[:, varies] / np.sqrt(variances[varies])
    error = float(np.abs(_covariance(fit, n, mean, scaled) - np.eye(varies.sum())).max()) if varies.any() else None
    explained = variances / np.trace(covariance) if varies.any() else np.full(len(order), np.nan)
    model = rows.sparkSession.sparkContext.broadcast((mean, sums, scaled))

    def run(batches):
        mean, sums, scaled = model.value
        k = len(order)
        for batch in batches:
            x = _matrix(batch.column(1))
            places = np.full((len(x), k), np.nan)
            places[:, varies] = (x - mean) @ scaled
            apart = n * x - sums  # exact modulo 2 ** 64, and so is the sum of squares
            too_large = ((n * (x - mean)) ** 2).sum(1) > 9.2e18
            values = (np.repeat((apart ** 2).sum(1), k), np.repeat(too_large, k))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(x) * k, n)), pa.array(values[0], mask=values[1]), pa.array(places.ravel(), from_pandas=True),
                 pa.array(np.tile(explained, len(x)), from_pandas=True), pa.array([error] * (len(x) * k), pa.float64())],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's place along the leading components, scaled to unit variance.

    Reads ``vec_id`` and ``embedding``; every number is taken as the whole part of 256 times it.
    The mean and the covariance are those of the distinct vectors.  Returns, per row and
    component (numbered from 1), ``n`` (distinct vectors), ``deviation`` (the exact sum over
    dimensions of the square of n times the distance from the mean; null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``
    (how far the whitened vectors' covariance is from the identity).

    A vector that is null or empty, or holds a null, NaN or infinite number, gives no rows;
    vectors of different lengths are whitened apart.  ``whitened`` is null along a component
    without variance.  Repeated rows and null ids each give their rows."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = vectors.where(sound & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), whole.alias("x"))
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    lengths = sorted(r[0] for r in fit.select(F.size("x")).distinct().collect())
    if not lengths:
        return rows.selectExpr("vec_id", "0 component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error")
    parts = [_whitened(*(df.where(F.size("x") == length) for df in (rows, fit)), components) for length in lengths]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
