"""Stored intermediate tables and connected components of link tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kbgram.session import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back, so that
    later steps neither recompute it nor depend on any executor that made it."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(name: str, df: DataFrame) -> str:
    """``name``, with as many underscores after it as it takes to differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def contract(v: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The linked ids that are not the smallest they reach by the given links, and the smallest."""
    ids, ends = np.unique(np.stack((v, u)), return_inverse=True)
    v, u = ends.reshape(2, -1)
    least = np.arange(len(ids))
    while True:
        low = np.minimum(least[v], least[u])
        new = least.copy()
        np.minimum.at(new, least[v], low)
        np.minimum.at(new, least[u], low)
        new = new[new]
        if (new == least).all():
            far = np.flatnonzero(least != np.arange(len(ids)))
            return ids[far], ids[least[far]]
        least = new


def _contracted(batches):
    for batch in batches:
        links = contract(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in links], names=["v", "u"])


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has two columns of long ids in any order, repeats allowed; the result has
    ``id`` and ``component_id``, one row per id that occurs in a link to another id.

    Each task first contracts the links it holds.  Two steps then alternate until nothing
    changes: every id's larger neighbours are linked to its smallest neighbour, then every
    id's smaller neighbours are.  The number of passes grows with the logarithm of the
    longest chain, and an id with very many neighbours is aggregated before the shuffle
    and joined, never gathered.
    """
    a, b = links.columns
    edges, summary = links.where(F.col(a) != F.col(b)).mapInArrow(_contracted, "v long, u long").distinct(), None
    while True:
        seen = Observation()
        edges = stored(edges.observe(seen, F.count("*").alias("n"), F.sum(
            F.xxhash64("v", "u").cast("decimal(20,0)")).alias("total")), "links")
        if seen.get == summary:
            return edges.select(F.col("v").alias("id"), F.col("u").alias("component_id"))
        summary = seen.get
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        large = (both.join(least, "v").where(F.col("u") > F.col("v"))
                 .select(F.col("u").alias("v"), F.col("m").alias("u")).distinct())
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        edges = (large.join(least, "v")
                 .select(F.inline(F.array(F.struct(F.col("v").alias("v"), F.col("m").alias("u")),
                                          F.struct(F.col("u").alias("v"), F.col("m").alias("u")))))
                 .where("v != u").distinct())
