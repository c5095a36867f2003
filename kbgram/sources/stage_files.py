"""Stage files of the counting jobs: text layouts, parsing and writing.

Layouts (one line per row, UTF-8)::

    total   : "total words:" TAB c0
    context : "w1 w2 w3" TAB "c1, c2, n3"
    suffix  : "w1 w2 w3" TAB "c0, n1, n2, n3"

A stage line splits at its first TAB into a key and values.  The key must be
three words (split on ASCII white space); the values split on ',' into items,
each an optionally signed ASCII integer within 64 bits once spaces are
trimmed.  Three items make a context line, four a suffix line; anything else
is rejected with the first failed check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kbgram.functions.text import parse_int64, words

NO_TAB = "no_tab"
NOT_THREE_WORDS = "not_three_words"
BAD_VALUE_COUNT = "bad_value_count"
BAD_NUMBER = "bad_number"

CONTEXT_VALUES = ["c1", "c2", "n3"]
SUFFIX_VALUES = ["c0", "n1", "n2", "n3"]
TOTAL_LABEL = "total words:"


def parse_stage_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``_w`` (key words), ``_v`` (parsed items) and ``reason``."""
    line = F.col(line_col)
    tab = F.instr(line, "\t")
    key = F.when(tab > 0, F.substring_index(line, "\t", 1))
    values = F.when(tab > 0, F.expr(f"substr({line_col}, instr({line_col}, '\t') + 1)"))
    items = F.split(values, ",", -1)
    nums = F.transform(items, lambda x: parse_int64(F.trim(x)))
    out = lines.withColumns({"_w": words(key), "_v": nums})
    return out.withColumn(
        "reason",
        F.when(line.isNull() | (tab == 0), F.lit(NO_TAB))
        .when(F.size("_w") != 3, F.lit(NOT_THREE_WORDS))
        .when(~F.size("_v").isin(3, 4), F.lit(BAD_VALUE_COUNT))
        .when(F.exists("_v", lambda x: x.isNull()), F.lit(BAD_NUMBER)))


def _typed(parsed: DataFrame, n_items: int, names: list[str], keep) -> DataFrame:
    ok = parsed.where(F.col("reason").isNull() & (F.size("_v") == n_items))
    return ok.select(*keep,
                     *[F.get(F.col("_w"), i).alias(f"w{i + 1}") for i in range(3)],
                     *[F.get(F.col("_v"), i).alias(n) for i, n in enumerate(names)])


def context_rows(lines: DataFrame, keep=("line_id",)) -> DataFrame:
    """Valid three-value stage lines: ``keep..., w1, w2, w3, c1, c2, n3``."""
    return _typed(parse_stage_lines(lines), 3, CONTEXT_VALUES, keep)


def suffix_rows(lines: DataFrame, keep=("line_id",)) -> DataFrame:
    """Valid four-value stage lines: ``keep..., w1, w2, w3, c0, n1, n2, n3``."""
    return _typed(parse_stage_lines(lines), 4, SUFFIX_VALUES, keep)


def stage_rows(lines: DataFrame) -> DataFrame:
    """Valid stage lines of both kinds: ``w1, w2, w3, values``, three values in a context
    line and four in a suffix line."""
    ok = parse_stage_lines(lines).where(F.col("reason").isNull())
    return ok.select(*[F.get(F.col("_w"), i).alias(f"w{i + 1}") for i in range(3)], F.col("_v").alias("values"))


def stage_rejects(lines: DataFrame, keep=("line_id", "folder", "line")) -> DataFrame:
    """Stage lines that are neither context nor suffix lines, with ``reason``."""
    return parse_stage_lines(lines).where(F.col("reason").isNotNull()).select(*keep, "reason")


# ---------------------------------------------------------------- writing

def _key() -> F.Column:
    return F.concat_ws(" ", "w1", "w2", "w3")


def context_text(context: DataFrame) -> DataFrame:
    return context.select(F.concat(_key(), F.lit("\t"),
                                   F.concat_ws(", ", *[F.col(c).cast("string") for c in CONTEXT_VALUES]))
                          .alias("value"))


def suffix_text(suffix: DataFrame) -> DataFrame:
    return suffix.select(F.concat(_key(), F.lit("\t"),
                                  F.concat_ws(", ", *[F.col(c).cast("string") for c in SUFFIX_VALUES]))
                         .alias("value"))


def total_text(total: DataFrame) -> DataFrame:
    return total.select(F.concat(F.lit(TOTAL_LABEL + "\t"), F.col("c0").cast("string")).alias("value"))


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column ``value`` frame as UTF-8 text lines."""
    df.write.mode(mode).text(path)


def write_total(total: DataFrame, path: str, mode: str = "errorifexists") -> None:
    write_text(total_text(total).coalesce(1), path, mode)


def write_context(context: DataFrame, path: str, mode: str = "errorifexists") -> None:
    write_text(context_text(context), path, mode)


def write_suffix(suffix: DataFrame, path: str, mode: str = "errorifexists") -> None:
    write_text(suffix_text(suffix), path, mode)


def read_text_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Text lines of one or more paths as a single ``line`` column."""
    schema = T.StructType([T.StructField("value", T.StringType())])
    return spark.read.schema(schema).text(list(paths)).withColumnRenamed("value", "line")


def read_total(spark: SparkSession, path: str) -> DataFrame:
    """The one-row ``c0`` frame of a written total file."""
    lines = read_text_lines(spark, path)
    return (lines.where(F.col("line").startswith(TOTAL_LABEL + "\t"))
            .select(parse_int64(F.substring_index(F.col("line"), "\t", -1)).alias("c0")))


def read_stage_folders(spark: SparkSession, context_path: str, suffix_path: str):
    """Both stage folders read as one input and routed by value count:
    returns ``(context, suffix)`` frames without ``line_id``."""
    lines = read_text_lines(spark, context_path, suffix_path)
    return context_rows(lines, keep=()), suffix_rows(lines, keep=())
