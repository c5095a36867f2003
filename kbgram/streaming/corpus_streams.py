"""Corpus streams: landed ``gram_lines`` files read with Structured Streaming.

* :func:`start_trigram_counts` keeps the trigram counts current: every batch adds its own
  counts, which are summed on reading, so a batch costs what it brings.
* :func:`start_knowledge_base` keeps the ranked knowledge base current; every
  batch changes ``c0`` and pooled counts, so the table is rebuilt from the
  current counts after each batch.
* :func:`start_line_validation` splits landed lines into accepted records
  and quarantined rejects, two exactly-once file sinks.
* :func:`upsert_counts` adds the counts of one landed batch to a stored table.

Progress lives in the checkpoint folders; a restarted query resumes from the
last finished micro-batch, and a batch that runs twice counts once
(:mod:`kbgram.streaming.batches`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kbgram.operators import counts
from kbgram.operators.knowledge_base import CountTables, surviving_records
from kbgram.operators.parse import accepted_records, rejected_lines
from kbgram.operators.scoring import rank_knowledge_base, score
from kbgram.sources.tables import GRAM_LINES
from kbgram.streaming.batches import read_batches, read_last_batch, write_batch


def corpus_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed corpus Parquet files as a stream, oldest file first.

    By default a batch takes every file that has landed since the last one, so the number of
    batches does not grow with the number of files."""
    reader = spark.readStream.schema(GRAM_LINES)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def upsert_counts(root: str, batch: int | str, lines: DataFrame, stop_words: DataFrame) -> None:
    """Adds the trigram counts of one landed batch of ``lines`` to the table at ``root``; the same
    ``batch`` again takes the place of its earlier counts."""
    write_batch(counts.trigram_counts(surviving_records(lines, stop_words, ())), root, batch)


def read_trigram_counts(spark: SparkSession, root: str) -> DataFrame:
    """``w1, w2, w3, n3`` over all batches of a count table."""
    return read_batches(spark, root).groupBy("w1", "w2", "w3").agg(F.sum("n3").alias("n3"))


def _start(stream: DataFrame, apply, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_trigram_counts(stream: DataFrame, stop_words: DataFrame, root: str,
                         checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keeps ``w1, w2, w3, n3`` of every surviving trigram current in the table at ``root``, to be read
    with :func:`read_trigram_counts`."""
    return _start(stream, lambda batch, i: upsert_counts(root, i, batch, stop_words), checkpoint, available_now)


def knowledge_base_from_counts(trigrams: DataFrame) -> DataFrame:
    """The ranked knowledge base of a trigram count table."""
    tables = CountTables(trigrams, counts.unigram_counts(trigrams), counts.bigram_counts(trigrams),
                         counts.corpus_total(trigrams))
    return rank_knowledge_base(score(tables.stats()))


def start_knowledge_base(stream: DataFrame, stop_words: DataFrame, root: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """Keeps the counts (``root/counts``) and the ranked knowledge base (``root/kb``, to be read with
    :func:`read_knowledge_base`) current."""
    spark = stream.sparkSession

    def apply(batch: DataFrame, i: int) -> None:
        upsert_counts(f"{root}/counts", i, batch, stop_words)
        write_batch(knowledge_base_from_counts(read_trigram_counts(spark, f"{root}/counts")), f"{root}/kb", i)

    return _start(stream, apply, checkpoint, available_now)


def read_knowledge_base(spark: SparkSession, root: str) -> DataFrame:
    """The knowledge base as the last batch left it."""
    return read_last_batch(spark, f"{root}/kb")


def start_line_validation(stream: DataFrame, records_path: str, rejects_path: str,
                          checkpoint_root: str, available_now: bool = False) -> list[StreamingQuery]:
    """Two file-sink queries over the same landing stream: accepted records
    and rejected lines with their reason.  File sinks commit each batch in
    their own log, so a restart neither loses nor repeats a row."""
    queries = []
    for df, path, name in ((accepted_records(stream), records_path, "records"),
                           (rejected_lines(stream), rejects_path, "rejects")):
        writer = (df.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}")
                  .outputMode("append"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries
