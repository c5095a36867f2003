"""Ranking rows within groups, globally ordered, without hot-group stragglers.

A window partitioned by the group key sends every row of a group to one
task, so one very large group (say a third of all rows) would be sorted by a
single task.  :func:`rank_within_groups` avoids that:

1. Range-partition and sort on the full key (group columns, then the order
   within the group).  The range partitioner samples the whole key, so a
   large group is split over many partitions.  The result is in global order.
2. Number the rows of each partition, restarting at every group change
   (a vectorised pass over Arrow record batches, one partition at a time;
   values pass through untouched, NaN and 64-bit integers included), and
   store the numbered rows, so that the steps below and the result agree
   on which rows lay together whatever is done with the result.
3. A group can continue from one partition into the next only at the
   partition edges.  The first and last group of every partition (two rows
   per partition, so bounded by the partition count) give, by a running sum,
   how many rows of a partition's first group lie in earlier partitions.
4. That carry table is broadcast and added to the first run's numbers.

:func:`top_k_per_group` keeps only the first ``k`` rows of each group; Spark
plans it with a partial per-partition limit before the shuffle, so a hot
group ships at most ``k`` rows per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kbgram.session import checkpoint_root

_PART = "_rk_part"
_IDX = "_rk_idx"
_LOCAL = "_rk_local"


def _key_changes(batch, group_cols: Sequence[str]) -> np.ndarray:
    """change[i] is True when row i's group key differs from row i-1's
    (row 0 is left False); two nulls count as equal."""
    n = batch.num_rows
    change = np.zeros(n, dtype=bool)
    if n < 2:
        return change
    for c in group_cols:
        col = batch.column(c)
        a, b = col.slice(1), col.slice(0, n - 1)
        same = pc.or_(pc.fill_null(pc.equal(a, b), False),
                      pc.and_(pc.is_null(a), pc.is_null(b)))
        change[1:] |= ~same.to_numpy(zero_copy_only=False)
    return change


def _numbering(group_cols: Sequence[str]):
    group_cols = list(group_cols)

    def run(batches):
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        prev_key = None
        prev_len = 0
        offset = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            change = _key_changes(batch, group_cols)
            first_key = tuple(batch.column(c)[0].as_py() for c in group_cols)
            continues = prev_key is not None and first_key == prev_key
            change[0] = not continues
            starts = np.flatnonzero(change)
            if continues:
                starts = np.concatenate(([0], starts))
            pos = np.arange(n)
            run_id = np.searchsorted(starts, pos, side="right") - 1
            local = pos - starts[run_id] + 1
            if continues:
                local[run_id == 0] += prev_len
            prev_key = tuple(batch.column(c)[n - 1].as_py() for c in group_cols)
            prev_len = int(local[-1])
            extra = [pa.array(np.full(n, part, dtype=np.int32)),
                     pa.array((offset + pos).astype(np.int64)),
                     pa.array(local.astype(np.int64))]
            offset += n
            yield pa.RecordBatch.from_arrays(batch.columns + extra,
                                             names=batch.schema.names + [_PART, _IDX, _LOCAL])

    return run


def _null_safe_keys(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def global_order(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                 num_partitions: int | None = None) -> DataFrame:
    """Rows in global order of (group columns ascending, then ``order``),
    range-partitioned on that whole key."""
    keys = [F.col(c).asc() for c in group_cols] + list(order)
    ranged = (df.repartitionByRange(num_partitions, *keys) if num_partitions
              else df.repartitionByRange(*keys))
    return ranged.sortWithinPartitions(*keys)


def rank_within_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                       rank_col: str = "rank", num_partitions: int | None = None,
                       materialize: bool = True) -> DataFrame:
    """``df`` with ``rank_col``: the 1-based position (64-bit) of each row
    within its group in the given order (ties get consecutive numbers),
    returned in global order.  No group is ever gathered into a single task.

    Runs when called, as the numbered rows are stored in
    ``spark.checkpoint.dir``.  The input is read twice (range sampling and
    the sort), so by default it is stored there first too; pass
    ``materialize=False`` when ``df`` is a cheap scan of stored files."""
    group_cols = list(group_cols)
    checkpoint_root(df.sparkSession)
    if materialize:
        df = df.checkpoint(eager=True)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = global_order(df, group_cols, order, n)
    out_schema = T.StructType(list(df.schema.fields) + [
        T.StructField(_PART, T.IntegerType(), False),
        T.StructField(_IDX, T.LongType(), False),
        T.StructField(_LOCAL, T.LongType(), False),
    ])
    numbered = ordered.mapInArrow(_numbering(group_cols), out_schema).checkpoint(eager=True)

    # First and last group of each partition: one row per partition.
    key = F.struct(*[F.col(c) for c in group_cols])
    edges = numbered.groupBy(_PART).agg(
        F.min_by(key, F.col(_IDX)).alias("first"),
        F.max_by(key, F.col(_IDX)).alias("last"),
        F.max_by(F.col(_LOCAL), F.col(_IDX)).alias("last_len"))
    sides = F.array(
        F.struct(F.col("first").alias("g"), F.lit(0).alias("kind"), F.lit(0).cast("long").alias("len")),
        F.struct(F.col("last").alias("g"), F.lit(1).alias("kind"), F.col("last_len").alias("len")))
    runs = edges.select(F.col(_PART), F.inline(sides))
    w = (Window.partitionBy("g").orderBy(_PART, "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry = (runs
             .withColumn("before", F.sum("len").over(w))
             .where((F.col("kind") == 0) & (F.col("before") > 0))
             .select(F.col(_PART), *[F.col("g")[c].alias(c) for c in group_cols], "before"))
    # At most one carry row per partition, so the broadcast is bounded by
    # the partition count.
    carry = F.broadcast(carry)
    cond = (numbered[_PART] == carry[_PART]) & _null_safe_keys(numbered, carry, group_cols)
    joined = numbered.join(carry, cond, "left")
    return joined.select(
        *[numbered[c] for c in df.columns],
        (numbered[_LOCAL] + F.coalesce(carry["before"], F.lit(0))).alias(rank_col))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
