"""Scored trigram lines: ``w1 w2 w3`` TAB score.

A line splits on runs of ASCII white space (ends ignored); it is valid when
that gives exactly four fields and the last is a Java-syntax double (sign,
digits, optional point and exponent, or NaN, Infinity, -Infinity).  A
trailing TAB, or a space in place of the TAB, is therefore accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbgram.functions.text import parse_java_double, words

FIELD_COUNT = "field_count"
BAD_SCORE = "bad_score"


def parse_scored_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    f = words(F.col(line_col))
    out = lines.withColumn("_f", f).withColumn("_p", parse_java_double(F.get(F.col("_f"), 3)))
    return out.withColumn("reason",
                          F.when(F.size("_f") != 4, F.lit(FIELD_COUNT))
                          .when(F.col("_p").isNull(), F.lit(BAD_SCORE)))


def scored_rows(lines: DataFrame, keep=("line_id",)) -> DataFrame:
    """Valid scored lines: ``keep..., w1, w2, w3, prob`` (NaN kept)."""
    p = parse_scored_lines(lines).where(F.col("reason").isNull())
    return p.select(*keep, *[F.get(F.col("_f"), i).alias(f"w{i + 1}") for i in range(3)],
                    F.col("_p").alias("prob"))


def scored_rejects(lines: DataFrame, keep=("line_id", "file_name", "line")) -> DataFrame:
    return parse_scored_lines(lines).where(F.col("reason").isNotNull()).select(*keep, "reason")
