"""Saving the corpus once, parsed and with each delivery counted once.

A shard may land again, wholly or in part.  A line is re-delivered if the same line of the same
file landed earlier; repeats within one landing are part of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbgram.operators.parse import with_reject_reason
from kbgram.session import partitions_written_at_once

ACCEPTED, REJECTED, REDELIVERED = "accepted", "rejected", "redelivered"


def mark_redelivered(lines: DataFrame) -> DataFrame:
    """``lines`` with ``redelivered``.

    Only lines that landed after their file first did can be, and only files that landed more
    than once are searched for them, so the bulk of the corpus is not shuffled."""
    files = lines.groupBy("src_file").agg(F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last"))
    again = files.where("_last > _first").select("src_file", "_first")
    placed = lines.join(again, "src_file", "left")
    late = F.coalesce(F.col("landed_at") > F.col("_first"), F.lit(False))
    earliest = (lines.join(again, "src_file", "left_semi").groupBy("src_file", "line")
                .agg(F.min("landed_at").alias("_earliest"), F.max("landed_at").alias("_latest"))
                .where("_latest > _earliest").drop("_latest"))
    flagged = (placed.where(late).join(earliest, ["src_file", "line"], "left")
               .withColumn("redelivered", F.coalesce(F.col("landed_at") > F.col("_earliest"), F.lit(False))))
    columns = [*lines.columns, "redelivered"]
    return placed.where(~late).withColumn("redelivered", F.lit(False)).select(columns).unionByName(flagged.select(columns))


def write_corpus_store(lines: DataFrame, path: str, once: bool = True) -> None:
    """Writes every line of ``lines`` (``line_id, src_file, line, landed_at``) to one of three tables
    in ``path``, from one parse: ``outcome=accepted`` (typed records), ``outcome=rejected`` (lines
    with the ``reason``) and ``outcome=redelivered``.  Without ``once``, re-delivered lines are
    treated like all others."""
    outcome = F.when(F.col("redelivered"), REDELIVERED).when(F.col("reason").isNotNull(), REJECTED).otherwise(ACCEPTED)
    marked = mark_redelivered(lines) if once else lines.withColumn("redelivered", F.lit(False))
    parsed = with_reject_reason(marked).withColumn("outcome", outcome)
    accepted = F.col("outcome") == ACCEPTED
    words = [F.when(accepted, F.get("_words", F.lit(i))).alias(f"w{i + 1}") for i in range(3)]
    rows = parsed.select(
        "outcome", "line_id", "src_file", "landed_at", *words, F.when(accepted, F.get("_fields", F.lit(1))).alias("year"),
        F.when(accepted, F.col("_count")).alias("match_count"), F.when(~accepted, F.col("line")).alias("line"),
        F.when(F.col("outcome") == REJECTED, F.col("reason")).alias("reason"))
    with partitions_written_at_once(lines.sparkSession, 3):
        rows.write.partitionBy("outcome").parquet(path)


STORE_SCHEMA = ("line_id long, src_file string, landed_at timestamp, w1 string, w2 string, w3 string, year string, "
                "match_count long, line string, reason string, outcome string")


def read_corpus_store(spark, path: str, outcome: str = ACCEPTED) -> DataFrame:
    """One of the tables that :func:`write_corpus_store` wrote, with the columns it fills."""
    columns = {ACCEPTED: ["line_id", "src_file", "w1", "w2", "w3", "year", "match_count"],
               REJECTED: ["line_id", "src_file", "line", "reason"],
               REDELIVERED: ["line_id", "src_file", "line", "landed_at"]}[outcome]
    return spark.read.schema(STORE_SCHEMA).parquet(path).where(F.col("outcome") == outcome).select(columns)
