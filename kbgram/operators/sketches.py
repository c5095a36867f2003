"""Approximate statistics of the surviving corpus.

* distinct words: HyperLogLog++ (``approx_count_distinct``) with a relative
  standard deviation small enough that a 2% error is a four-sigma event.
* percentiles of trigram frequency: Greenwald-Khanna style quantile sketches
  (``percentile_approx``) with rank error at most ``1 / accuracy``.
* heavy contexts: a Misra-Gries summary per partition, kept to a fixed
  number of counters (bounded memory per task), then the partition
  summaries are summed.  A summary with ``k`` counters underestimates any
  weight by at most ``M_p / (k + 1)`` for a partition of total ``M_p``, so
  the summed estimate is within ``M / (k + 1)`` of the exact weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbgram.session import checkpoint_root

DISTINCT_RSD = 0.004
PERCENTILES = (0.5, 0.9, 0.99, 0.999)
PERCENTILE_ACCURACY = 10_000


def approx_distinct_words(records: DataFrame) -> DataFrame:
    """One row ``distinct_words``: estimated distinct words at any position."""
    return (records.select(F.explode(F.array("w1", "w2", "w3")).alias("w"))
            .agg(F.approx_count_distinct("w", DISTINCT_RSD).cast("double").alias("distinct_words")))


def approx_percentiles(trigrams: DataFrame) -> DataFrame:
    """One row ``p50, p90, p99, p999`` of the trigram counts ``n3``."""
    q = F.percentile_approx("n3", list(PERCENTILES), PERCENTILE_ACCURACY)
    return trigrams.agg(q.alias("q")).select(
        *[F.col("q")[i].cast("bigint").alias(name)
          for i, name in enumerate(("p50", "p90", "p99", "p999"))])


def _misra_gries(k: int):
    def run(batches):
        counters, total = None, 0.0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            weights = batch.to_pandas().groupby(["w1", "w2"], sort=False)["match_count"].sum()
            total += float(weights.sum())
            counters = weights if counters is None else counters.add(weights, fill_value=0.0)
            if len(counters) > k:
                cut = np.partition(counters.to_numpy(), len(counters) - k - 1)[len(counters) - k - 1]
                counters = counters - cut
                counters = counters[counters > 0]
        if counters is not None:
            w1, w2 = ([*counters.index.get_level_values(i), None] for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(w1, pa.string()), pa.array(w2, pa.string()), pa.array([*counters, total], pa.float64())],
                names=["w1", "w2", "est_weight"])

    return run


def heavy_contexts(records: DataFrame, share: float = 0.001, counters: int = 4000) -> DataFrame:
    """Contexts ``(w1, w2)`` holding at least ``share`` of all matches.

    Every context with weight >= ``share * M`` is listed; none below
    ``share * M / 2`` is; estimates are within ``M / (counters + 1)``.
    The output threshold sits at ``0.75 * share * M``, between the two bounds,
    which needs ``M / (counters + 1) <= share * M / 4``.  The bounds hold for
    counts that are not negative; each negative one widens them by its size.

    One pass over the records: the summaries, with each task's total as a row without
    words, are stored in ``spark.checkpoint.dir`` when this is called.
    """
    if counters + 1 < 4.0 / share:
        raise ValueError("too few counters for the requested share")
    recs = records.select("w1", "w2", F.col("match_count").cast("double").alias("match_count"))
    checkpoint_root(records.sparkSession)
    merged = (recs.mapInArrow(_misra_gries(counters), "w1 string, w2 string, est_weight double")
              .groupBy("w1", "w2").agg(F.sum("est_weight").alias("est_weight")).checkpoint(eager=True))
    total = merged.where("w1 is null").select(F.col("est_weight").alias("_m"))
    return (merged.where("w1 is not null").crossJoin(F.broadcast(total))
            .where(F.col("est_weight") >= 0.75 * share * F.col("_m"))
            .select("w1", "w2", "est_weight"))
