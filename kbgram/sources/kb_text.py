"""The knowledge base as ordered text: ``w1 w2 w3`` TAB score, one line per
trigram, in global order across parallel files.

The ranked table is already range-partitioned and sorted, so each task
writes one slice of the global order and the part files, named by partition
index, read back in name order give that order.  A single-file mode sorts
everything in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbgram.operators.ranking import rank_within_groups
from kbgram.sources.ngram_text import TEXT_SCHEMA
from kbgram.sources.scored_files import scored_rows


def kb_lines(kb: DataFrame) -> DataFrame:
    """``value`` = ``'w1 w2 w3' TAB prob``, a null score written as ``NaN``."""
    score = F.coalesce(F.col("prob").cast("string"), F.lit("NaN"))
    return kb.select(F.concat(F.concat_ws(" ", "w1", "w2", "w3"), F.lit("\t"), score).alias("value"))


def write_kb_text(kb: DataFrame, path: str, single_file: bool = False,
                  mode: str = "errorifexists") -> None:
    """Write a globally ordered knowledge base as text lines (no trailing TAB)."""
    if single_file:
        kb = kb.repartition(1).sortWithinPartitions("w1", "w2", "rank")
    kb_lines(kb).write.mode(mode).text(path)


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files in ``path`` with ``line_no``, their 1-based
    position reading files in name order and lines in file order."""
    raw = (spark.read.schema(TEXT_SCHEMA).text(path)
           .select("value", F.col("_metadata.file_name").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq")))
    numbered = rank_within_groups(raw.withColumn("_all", F.lit(0)), ["_all"],
                                  [F.col("_file").asc(), F.col("_block").asc(), F.col("_seq").asc()],
                                  "line_no", materialize=False)
    return numbered.select("line_no", F.col("value").alias("line"))


def read_kb_text(spark: SparkSession, path: str) -> DataFrame:
    """Read back written knowledge-base text: ``line_no, w1, w2, w3, prob``
    with ``NaN`` read as null."""
    lines = read_ordered_lines(spark, path)
    rows = scored_rows(lines, keep=("line_no",))
    return rows.withColumn("prob", F.when(~F.isnan("prob"), F.col("prob")))
