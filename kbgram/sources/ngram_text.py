"""Scanning raw n-gram corpora: text lines and Hadoop sequence files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType())])
SEQUENCE_SCHEMA = T.StructType([T.StructField("key", T.LongType()),
                                T.StructField("value", T.StringType())])

LONG_WRITABLE = "org.apache.hadoop.io.LongWritable"
TEXT_WRITABLE = "org.apache.hadoop.io.Text"


def read_ngram_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of the file(s) or folder(s) at ``path`` (any Hadoop
    file-system URI): column ``value``, the line exactly as written, empty
    lines included.  The schema is declared, never inferred."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(TEXT_SCHEMA).text(paths)


def read_ngram_sequencefile(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed ``SequenceFile<LongWritable, Text>`` files
    at ``path``: columns ``key`` and ``value``.

    Sequence files have no DataFrame source, so the records are decoded by
    the Hadoop reader and handed over as rows; convert the corpus to Parquet
    once and run the jobs on that.
    """
    rdd = spark.sparkContext.sequenceFile(path, LONG_WRITABLE, TEXT_WRITABLE)
    return spark.createDataFrame(rdd, SEQUENCE_SCHEMA)
