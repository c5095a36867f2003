"""Explicit schemas for the tables the jobs read, and a reader that applies them.

Reading with a declared schema (never inference) keeps the column types fixed
whatever the files hold, and lets the Parquet scan prune to the columns and
push down the filters each job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GRAM_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("list_version", T.IntegerType()),
])

STAGE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

SCORED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

HELD_OUT_PASSAGES = T.StructType([
    T.StructField("passage_id", T.LongType()),
    T.StructField("genre", T.StringType()),
    T.StructField("text", T.StringType()),
])

COMPLETION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client", T.StringType()),
    T.StructField("typed", T.StringType()),
])

SUGGESTION_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("shown_at", T.TimestampType()),
    T.StructField("release", T.StringType()),
    T.StructField("suggestions", T.ArrayType(T.StringType())),
    T.StructField("picked", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "gram_lines": GRAM_LINES,
    "stop_words": STOP_WORDS,
    "stage_lines": STAGE_LINES,
    "scored_lines": SCORED_LINES,
    "held_out_passages": HELD_OUT_PASSAGES,
    "completion_requests": COMPLETION_REQUESTS,
    "suggestion_log": SUGGESTION_LOG,
    "documents": DOCUMENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
