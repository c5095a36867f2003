"""Jobs over written stage lines (``stage_lines``) and scored lines
(``scored_lines``): parsing, quarantine, the scoring join and the final
orderings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbgram.operators.ranking import rank_within_groups
from kbgram.operators.stage_join import orphans, score_stages
from kbgram.session import new_run_folder, saved
from kbgram.sources.kb_text import kb_lines, write_kb_text
from kbgram.sources.scored_files import scored_rejects, scored_rows
from kbgram.sources.stage_files import context_rows, stage_rejects, stage_rows, suffix_rows
from kbgram.sources.tables import read_table

HEBREW_LOCALE = "he"


def load_context_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed context rows (``c1, c2, n3``) of every valid three-value stage line."""
    return context_rows(read_table(spark, data_dir, "stage_lines"))


def load_suffix_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed suffix rows (``c0, n1, n2, n3``) of every valid four-value stage line."""
    return suffix_rows(read_table(spark, data_dir, "stage_lines"))


def stage_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the stage lines that are neither context nor suffix lines, with the first failed check."""
    return saved(stage_rejects(read_table(spark, data_dir, "stage_lines")), "rejected-stage-lines")


def score_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interpolated score of every trigram with one value set on each side; also written as
    scored lines."""
    rows = saved(score_stages(stage_rows(read_table(spark, data_dir, "stage_lines"))), "scored-rows")
    kb_lines(rows).write.text(new_run_folder(spark, "scored"))
    return rows


def stage_join_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigrams of the stage lines that cannot be scored, with the issue."""
    return orphans(stage_rows(read_table(spark, data_dir, "stage_lines")))


def load_scored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every valid scored line (repeats kept, NaN kept)."""
    return scored_rows(read_table(spark, data_dir, "scored_lines"))


def scored_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the scored lines that cannot be parsed, with the reason."""
    return saved(scored_rejects(read_table(spark, data_dir, "scored_lines")), "rejected-scored-lines")


def scored_line_order():
    """Within a context: score descending with Infinity first and NaN or
    null last, then the next word by code point."""
    missing = F.isnan("prob") | F.col("prob").isNull()
    return [missing.asc(), F.col("prob").desc(), F.col("w3").asc()]


def sort_scored_rows(scored: DataFrame, materialize: bool = True) -> DataFrame:
    """Every scored row with its rank in its context, in global order
    (``materialize=False`` when ``scored`` is a cheap parse of stored lines)."""
    ranked = rank_within_groups(scored.select("w1", "w2", "w3", "prob"), ["w1", "w2"],
                                scored_line_order(), materialize=materialize)
    return ranked.select("w1", "w2", F.col("rank").cast("int"), "w3", "prob")


def sort_scored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored lines ordered into the knowledge base: context, then score; also written as ordered
    text."""
    rows = sort_scored_rows(scored_rows(read_table(spark, data_dir, "scored_lines"), keep=()), materialize=False)
    write_kb_text(rows, new_run_folder(spark, "ordered"))
    return rows


def collated_order(scored: DataFrame, locale: str = HEBREW_LOCALE, materialize: bool = True) -> DataFrame:
    """Rows ordered by locale collation of ``'w1 w2 w3'`` (ties by the words'
    code points, then score ascending with NaN last), with ``position`` the
    1-based place in the whole output.  Collation only orders; rows are never
    merged."""
    text = F.collate(F.concat_ws(" ", "w1", "w2", "w3"), locale)
    order = [text.asc(), F.col("w1").asc(), F.col("w2").asc(), F.col("w3").asc(),
             F.isnan("prob").asc(), F.col("prob").asc()]
    ranked = rank_within_groups(scored.select("w1", "w2", "w3", "prob").withColumn("_all", F.lit(0)),
                                ["_all"], order, "position", materialize=materialize)
    return ranked.select("position", "w1", "w2", "w3", "prob")


def hebrew_collated_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows in Hebrew-locale collation order of the trigram text."""
    return collated_order(scored_rows(read_table(spark, data_dir, "scored_lines"), keep=()),
                          materialize=False)
