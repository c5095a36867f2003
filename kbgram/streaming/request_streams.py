"""Request streams: the auto-complete log read with Structured Streaming.

Every stream keeps the clean request log: each micro-batch appends the requests
it brings that the log does not hold yet.  Copies of a request are identical,
arrival time included, so a batch is compared only with the stretch of the log
that arrived in the same span, and a file that lands hours late loses nothing.
What a job derives from new requests (counts, answers) is appended with them,
and partial counts are summed on reading.

A request is late when it arrived more than :data:`LATE_AFTER_SECONDS` after it
was typed.  That depends on the request alone, so a client whose clock runs
ahead does not make others late.  Late requests are reported, not counted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kbgram.operators.ranking import top_k_per_group
from kbgram.operators.requests import answer_requests, with_context
from kbgram.session import saved
from kbgram.sources.tables import COMPLETION_REQUESTS
from kbgram.streaming.batches import read_batches, write_batch

LATE_AFTER_SECONDS = 600
TOP_CONTEXTS = 5


def request_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed request-log Parquet files as a stream, oldest file first.

    By default a batch takes every file that has landed since the last one, so the number of
    batches does not grow with the number of files."""
    reader = spark.readStream.schema(COMPLETION_REQUESTS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def delay_seconds() -> F.Column:
    return (F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1_000_000.0)


def is_late() -> F.Column:
    return delay_seconds() > LATE_AFTER_SECONDS


def late_requests(requests: DataFrame) -> DataFrame:
    """Requests that arrived too late: ``request_id, session_id,
    requested_at, received_at, delay_seconds``."""
    return (requests.where(is_late())
            .select("request_id", "session_id", "requested_at", "received_at",
                    delay_seconds().alias("delay_seconds")))


def minute_session_counts(requests: DataFrame) -> DataFrame:
    """On-time requests per (one-minute window of client time, session):
    ``window_start, window_end, session_id, n``."""
    return (requests.where(~is_late())
            .groupBy(F.window("requested_at", "1 minute").alias("w"), "session_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "session_id", "n"))


def minute_volume(per_session: DataFrame) -> DataFrame:
    """Per minute: requests, distinct sessions and anonymous requests, from
    the per-session counts (so no set of sessions is held per window).  A session
    whose requests came in several batches has several rows and counts once."""
    sessions = per_session.groupBy("window_start", "window_end", "session_id").agg(F.sum("n").alias("n"))
    return sessions.groupBy("window_start", "window_end").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.count("session_id").alias("sessions"),
        F.coalesce(F.sum(F.when(F.col("session_id").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("anonymous"))


def session_events(requests: DataFrame) -> DataFrame:
    """On-time requests of known sessions: the input of :func:`typing_bursts`."""
    return (requests.where(~is_late()).where(F.col("session_id").isNotNull())
            .select("request_id", "session_id", "requested_at", "typed"))


BURST_GAP_MICROS = 30_000_000


def typing_bursts(events: DataFrame) -> DataFrame:
    """Per session, bursts of requests separated by at least 30 s of quiet:
    ``session_id, burst_start, burst_end, requests, last_typed``.

    Requests are first summed per (session, 30-second bucket of client
    time), with partial sums before the shuffle.  Requests in one bucket are
    less than 30 s apart, so they always share a burst, and two consecutive
    non-empty buckets share one exactly when the gap between them is under
    30 s.  The per-session merge therefore runs over at most one row per
    30 s of the session's time span, however many requests a session (such
    as an automated one) sends.
    """
    reqs = events.dropDuplicates(["request_id"])
    micros = F.unix_micros("requested_at")
    order_key = F.struct("requested_at", "request_id")
    buckets = (reqs.groupBy("session_id", F.floor(micros / F.lit(BURST_GAP_MICROS)).alias("bucket"))
               .agg(F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at"),
                    F.count(F.lit(1)).alias("n"),
                    F.max_by("typed", order_key).alias("last_typed"), F.max(order_key).alias("last_key")))
    w = Window.partitionBy("session_id").orderBy("bucket")
    gap = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(w))
    starts = buckets.withColumn("_start", F.when(gap.isNull() | (gap >= BURST_GAP_MICROS), 1).otherwise(0))
    numbered = starts.withColumn(
        "burst", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("session_id", "burst").agg(
        F.min("first_at").alias("burst_start"),
        (F.max("last_at") + F.expr("INTERVAL 30 SECONDS")).alias("burst_end"),
        F.sum("n").cast("bigint").alias("requests"),
        F.max_by("last_typed", "last_key").alias("last_typed"))
        .select("session_id", "burst_start", "burst_end", "requests", "last_typed"))


def hourly_context_counts(requests: DataFrame) -> DataFrame:
    """Requests per (hour of client time, context)."""
    ctx = with_context(requests.where(~is_late())).where(F.col("w1").isNotNull())
    return (ctx.groupBy(F.window("requested_at", "1 hour").alias("h"), "w1", "w2")
            .agg(F.count(F.lit(1)).alias("requests"))
            .select(F.col("h.start").alias("window_start"), "w1", "w2", "requests"))


def popular_contexts(hourly: DataFrame, k: int = TOP_CONTEXTS) -> DataFrame:
    """The ``k`` most requested contexts of each hour, from partial counts."""
    hourly = hourly.groupBy("window_start", "w1", "w2").agg(F.sum("requests").alias("requests"))
    top = top_k_per_group(hourly, ["window_start"],
                          [F.col("requests").desc(), F.col("w1").asc(), F.col("w2").asc()], k)
    return top.select("window_start", "rank", "w1", "w2", "requests")


def answers(scored: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Answers requests from a fixed knowledge base (``scored``: ``w1, w2, w3,
    prob``, best stored as a table)."""
    return lambda requests: answer_requests(
        saved(with_context(requests).select("request_id", "w1", "w2", "partial"), "typed-contexts"), scored)


def start_request_log(stream: DataFrame, root: str, checkpoint: str,
                      derived: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
                      available_now: bool = False) -> StreamingQuery:
    """Merges the stream into the clean log at ``root``, one row per request,
    and appends to each ``derived`` table what its function makes of the new
    requests.  A batch that runs twice counts once.  Read the tables with
    :func:`read_requests`."""
    spark = stream.sparkSession

    def apply(batch: DataFrame, i: int) -> None:
        new = batch.dropDuplicates(["request_id"])
        first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
        if i and first is not None:
            held = (read_batches(spark, f"{root}/log").where((F.col("batch") < i) & F.col("received_at").between(first, last))
                    .select("request_id"))
            new = new.join(held, "request_id", "left_anti")
        new = write_batch(new, f"{root}/log", i)
        for name, derive in (derived or {}).items():
            write_batch(derive(new), f"{root}/{name}", i)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_requests(spark: SparkSession, root: str, table: str = "log") -> DataFrame:
    """All rows of the log or of a derived table (after a first batch)."""
    return read_batches(spark, f"{root}/{table}").drop("batch")
