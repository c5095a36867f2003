"""Near-duplicate documents by circulant MinHash.

A document is the set of its distinct word shingles.  Two permutations give all
coordinates of its signature: the first scatters the shingles over 32-bit positions,
the second, shifted circularly by k, gives coordinate k as the smallest image.  Runs
of coordinates form bands; documents that agree on a band become candidates, and a
candidate link counts only if the full sets are similar enough.

Equal sets are merged first, so a document with any number of copies is compared once.
Within a band value, everyone is first compared with one leader, which joins most near
copies into one component; where members are still apart, all of them are compared in
blocks, so that no link is lost and no list of all pairs is ever made.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbgram.llm.components import connected_components, stored
from kbgram.llm.words import Words, distinct_per_text, mix, shingles, text_slices

BANDS, BAND_WIDTH = 30, 5
BLOCK = 512


def _scatter(x: np.ndarray) -> np.ndarray:
    """The second permutation, a bijection of 32-bit positions; changes ``x``."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(values: np.ndarray, firsts: np.ndarray, coordinates: int) -> np.ndarray:
    """One column per set of shingles (a run of ``values`` from each of ``firsts``)."""
    positions = (mix(values) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((coordinates, len(firsts)), dtype=np.uint32)
    for k in range(coordinates):
        np.minimum.reduceat(_scatter(positions + np.uint32(k)), firsts, out=out[k])
    return out


def _band_keys(signature: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit key per document (rows) and band (columns)."""
    bands = len(signature) // width
    keys = np.repeat(np.arange(bands, dtype=np.uint64)[:, None], signature.shape[1], axis=1)
    for j in range(width):
        keys = mix(keys ^ signature[j::width][:bands])
    return keys.T


def shingle_sketches(docs: DataFrame, size: int = 4, bands: int = BANDS, width: int = BAND_WIDTH) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, two hashes ``set_a``, ``set_b`` of its
    whole set, and its ``bands`` (empty without words)."""

    def run(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets, lower=True)
                sets, at = distinct_per_text(*shingles(words.hashes, words.offsets, size)[::2])
                n, full = np.diff(at), np.flatnonzero(np.diff(at))
                hashes = np.zeros((2, end - row), dtype=np.uint64)
                counts = np.zeros(end - row, dtype=np.int64)
                keys = np.zeros(0, dtype=np.uint64)
                if len(full):
                    hashes[0, full] = np.add.reduceat(mix(sets), at[full])
                    hashes[1, full] = np.bitwise_xor.reduceat(sets, at[full])
                    keys = _band_keys(signatures(sets, at[full], bands * width), width).ravel()
                    counts[full] = bands
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()),
                                                 pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], pa.array(n, pa.int64()), *map(pa.array, hashes.view(np.int64)), lists],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def shingle_sets(docs: DataFrame, size: int = 4) -> DataFrame:
    """``doc_id`` and its distinct shingle hashes, ``shingles``."""

    def run(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets, lower=True)
                sets, at = distinct_per_text(*shingles(words.hashes, words.offsets, size)[::2])
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(sets.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], lists], names=["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, shingles array<long>")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) with 100 * intersection >= percent * union."""
    left, right = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_of_{c}")) for c in "ab")
    common = F.size(F.array_intersect("set_of_a", "set_of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("common", common)
            .where(100 * F.col("common") >= percent * (F.size("set_of_a") + F.size("set_of_b") - F.col("common")))
            .select("a", "b"))


def _compare_blocks(percent: int):
    """Links between the components of two blocks of documents, one per pair of components."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        columns, at = np.unique(np.concatenate(rows.shingles.to_list()), return_inverse=True)
        sizes = rows.shingles.str.len().to_numpy()
        row = np.repeat(np.arange(len(rows)), sizes)
        order = np.argsort(at, kind="stable")
        at, row = at[order], row[order]
        a, b = (np.flatnonzero(rows.block == x) for x in (rows.block.min(), rows.block.max()))
        common = np.zeros((len(a), len(b)), dtype=np.float32)
        for first in range(0, len(columns), 4096):
            part = slice(*np.searchsorted(at, (first, first + 4096)))
            has = np.zeros((len(rows), 4096), dtype=np.float32)
            has[row[part], at[part] - first] = 1
            common += has[a] @ has[b].T
        component = rows.component_id.to_numpy()
        near = ((100 * common >= percent * (sizes[a][:, None] + sizes[b] - common))
                & (component[a][:, None] != component[b]))
        i, j = np.nonzero(near)
        return pd.DataFrame({"a": component[a][i], "b": component[b][j]}).drop_duplicates()

    return run


def _links_between_components(members: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect further components among documents that share a band value.

    Documents joined by band values whose members are still apart form a cluster, and
    all its members are compared, block by block, so a task holds two blocks at most."""
    apart = (members.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
             .withColumn("component_id", F.coalesce("component_id", "doc_id")))
    split = (apart.groupBy("band").agg(F.min("component_id").alias("x"), F.max("component_id").alias("y"),
                                       F.count("*").alias("size"), F.min("doc_id").alias("first"))
             .where("x < y and size > 2").select("band", "first"))
    apart = stored(apart.join(split, "band").select("doc_id", "component_id", "first").distinct(), "apart")
    clusters = connected_components(apart.select("doc_id", "first"))
    clustered = (apart.select("doc_id", "component_id").distinct()
                 .join(clusters.select(F.col("id").alias("doc_id"), F.col("component_id").alias("cluster")), "doc_id", "left")
                 .withColumn("cluster", F.coalesce("cluster", "doc_id")))
    sizes = clustered.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    block, other = F.col("block"), F.col("other")
    return (clustered.join(sizes, "cluster").join(sets, "doc_id")
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .groupBy("cluster", F.least(block, other).alias("i"), F.greatest(block, other).alias("j"))
            .applyInPandas(_compare_blocks(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 4, percent: int = 80,
                    bands: int = BANDS, width: int = BAND_WIDTH) -> DataFrame:
    """Groups the documents linked by 100 * intersection >= ``percent`` * union of their
    distinct ``size``-word shingles (A-Z lower-cased; a shorter text is one shingle).

    Reads ``doc_id`` and ``text`` and returns, per row of ``docs``, ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest linked id, directly or through
    others) and ``kept`` (whether that is the row's own id).  A text that is null or
    has no word links with nothing.  Rows that repeat an id share its result; a null
    id is its own component, null, and is kept.

    A pair at similarity s is a candidate with probability 1 - (1 - s ** width) ** bands:
    0.999993 at 0.8 with the default values.
    """
    sketches = stored(shingle_sketches(docs, size, bands, width), "sketches")
    worded = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = worded.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("class_id"))
    first = worded.join(classes.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    members = first.select("doc_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("band")).distinct()
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1").select("band")
    members = stored(members.join(shared, "band"), "band-members")

    sets = stored(shingle_sets(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), size)
                  .dropDuplicates(["doc_id"]), "shingle-sets")
    leaders = members.groupBy("band").agg(F.min_by(F.struct(F.col("doc_id").alias("a"), F.col("n").alias("m")),
                                                   "doc_id").alias("leader")).select("band", "leader.*")
    pairs = (members.join(leaders, "band")
             .where(f"a < doc_id and 100 * least(n, m) >= {percent} * greatest(n, m)")
             .select("a", F.col("doc_id").alias("b")).distinct())
    links = stored(_similar(pairs, sets, percent), "similar")
    more = _links_between_components(members, connected_components(links), sets, percent)

    classed = sketches.join(classes, ["set_a", "set_b", "n_shingles"], "left")
    components = connected_components(links.unionByName(more)).select(F.col("id").alias("class_id"), "component_id")
    return (classed.join(components, "class_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.coalesce("component_id", "class_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id"))))
