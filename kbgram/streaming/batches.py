"""Tables that grow by one folder per micro-batch.

A stream that stopped before noting a batch as done runs it again.  Each run of a batch
therefore writes a folder of its own, ``batch=<id>/attempt=<time>``, and readers take the
latest attempt of every batch: a batch that ran twice counts once, and nothing is
overwritten.  Both names are ordinary partition columns, so any Spark job can read the table.
"""

from __future__ import annotations

import time
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, root: str, batch: int | str) -> DataFrame:
    """Writes ``df`` as the rows of ``batch`` and reads them back."""
    path = f"{root}/batch={quote(str(batch), safe='')}/attempt={time.time_ns()}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all batches, with ``batch``."""
    rows = spark.read.parquet(root)
    latest = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))  # a row per batch
    return rows.join(F.broadcast(latest), ["batch", "attempt"], "left_semi").select([c for c in rows.columns if c != "attempt"])


def read_last_batch(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the latest attempt of the last batch, for tables that each batch writes anew."""
    rows = spark.read.parquet(root)
    last = rows.agg(F.max(F.struct("batch", "attempt")).alias("last")).select("last.*")
    return rows.join(F.broadcast(last), ["batch", "attempt"], "left_semi").drop("batch", "attempt")
