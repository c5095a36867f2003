"""Cleaning raw corpus lines into typed trigram records.

A corpus line is ``ngram TAB year TAB match_count TAB volume_count [TAB ...]``.
After removing characters U+0000-U+0020 from both ends, a line is accepted
when it has at least four TAB-separated fields, its third field is an
optionally signed ASCII integer that fits 64 bits, and its first field splits
on ASCII white space into exactly three words.  The year and later fields
are not checked.  Every other line is rejected with the first check it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbgram.functions.text import java_trim, parse_int64, words

TOO_FEW_FIELDS = "too_few_fields"
BAD_COUNT = "bad_count"
NOT_THREE_WORDS = "not_three_words"
REJECT_REASONS = (TOO_FEW_FIELDS, BAD_COUNT, NOT_THREE_WORDS)


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Adds ``columns`` as generated ones.  Spark copies the expression of a computed column into
    every filter and column that uses it, so a line would be parsed about ten times; the values
    of generated columns are used as they are."""
    return rows.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _parsed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds the transient parse columns ``_fields``, ``_count``, ``_words``."""
    fields = F.split(java_trim(F.col(line_col)), "\t", -1)
    return computed_once(computed_once(lines, _fields=fields), _count=parse_int64(F.get(F.col("_fields"), 2)),
                         _words=words(F.get(F.col("_fields"), 0)))


def reject_reason(fields: Column, count: Column, ws: Column) -> Column:
    """The first failed check, or null when the line is accepted."""
    return (F.when(F.size(fields) < 4, F.lit(TOO_FEW_FIELDS))
            .when(count.isNull(), F.lit(BAD_COUNT))
            .when(F.size(ws) != 3, F.lit(NOT_THREE_WORDS)))


def with_reject_reason(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with its parse columns and ``reason`` (null = accepted)."""
    return (_parsed(lines, line_col)
            .withColumn("reason", reject_reason(F.col("_fields"), F.col("_count"), F.col("_words"))))


def accepted_records(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "src_file"),
                     line_col: str = "line") -> DataFrame:
    """Typed trigram records of the accepted lines.

    Columns: ``keep`` columns, then ``w1, w2, w3, year, match_count``.
    Repeated lines stay separate records; stop words are not removed here.
    """
    p = with_reject_reason(lines, line_col).where(F.col("reason").isNull())
    records = p.select(
        *[F.col(c) for c in keep],
        F.get(F.col("_words"), 0).alias("w1"),
        F.get(F.col("_words"), 1).alias("w2"),
        F.get(F.col("_words"), 2).alias("w3"),
        F.get(F.col("_fields"), 1).alias("year"),
        F.col("_count").alias("match_count"),
    )
    # Always true. Joins on the words would add it to some branches of a plan only, which
    # could then no longer share one scan and shuffle of the corpus.
    return records.where("w1 is not null and w2 is not null and w3 is not null")


def rejected_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "src_file", "line"),
                   line_col: str = "line") -> DataFrame:
    """The lines the counting jobs skip, with ``reason`` the first failed check."""
    p = with_reject_reason(lines, line_col).where(F.col("reason").isNotNull())
    return p.select(*[F.col(c) for c in keep], "reason")
