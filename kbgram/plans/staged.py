"""The five-step knowledge-base job with persisted, resumable stages.

Steps, in order, each reading the written output of the steps before it:

1. ``total``   - the corpus total line ``total words: TAB c0``
2. ``context`` - ``w1 w2 w3 TAB c1, c2, n3``
3. ``suffix``  - ``w1 w2 w3 TAB c0, n1, n2, n3`` (``c0`` read from step 1)
4. ``scored``  - both count folders read as one input, joined and scored
5. ``kb``      - the scored lines in knowledge-base order, as text

The trigram counts are first written as a Parquet table in the run folder,
so the corpus is scanned and shuffled once and every later step restarts
from shared storage after a failure.

Each stage is written into a fresh attempt folder and then marked finished
by a small marker file naming that attempt.  A rerun on the same run folder
reads finished stages and rebuilds the first unfinished stage and every
stage after it into new attempt folders; a partly written attempt is never
read or appended to.  An exception stops the flow before any later step.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbgram.operators import counts
from kbgram.operators.knowledge_base import surviving_records
from kbgram.operators.scoring import rank_knowledge_base
from kbgram.operators.stage_join import score_stages
from kbgram.plans.stages import sort_scored_rows
from kbgram.session import new_run_folder, read_marker, write_marker
from kbgram.sources import kb_text, stage_files
from kbgram.sources.scored_files import scored_rows
from kbgram.sources.tables import read_table

STAGES = ("trigrams", "total", "context", "suffix", "scored", "kb")


class StagedRun:
    """One run folder of the staged job."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        self.rebuilt: list[str] = []

    def marker(self, stage: str) -> str:
        return f"{self.run_dir}/_finished/{stage}"

    def finished_path(self, stage: str) -> str | None:
        name = read_marker(self.spark, self.marker(stage))
        return f"{self.run_dir}/{stage}/{name}" if name else None

    def _run_stage(self, stage: str, write: Callable[[str], None], force: bool) -> bool:
        """Runs one stage unless it is finished (and not forced); returns
        True when it was (re)built."""
        if not force and self.finished_path(stage):
            return False
        attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        write(f"{self.run_dir}/{stage}/{attempt}")
        write_marker(self.spark, self.marker(stage), attempt)
        self.rebuilt.append(stage)
        return True

    def path(self, stage: str) -> str:
        p = self.finished_path(stage)
        if p is None:
            raise RuntimeError(f"stage {stage} is not finished in {self.run_dir}")
        return p

    # ------------------------------------------------------------ steps

    def run(self, lines: DataFrame, stop_words: DataFrame,
            stop_before: str | None = None) -> DataFrame | None:
        """Runs (or resumes) every step; returns the ranked knowledge base,
        or None when ``stop_before`` names a stage to stop at."""
        spark = self.spark
        rebuild = False

        def step(stage: str, write: Callable[[str], None]) -> bool:
            nonlocal rebuild
            if stop_before == stage:
                return False
            rebuild = self._run_stage(stage, write, rebuild) or rebuild
            return True

        def trigram_table() -> DataFrame:
            return spark.read.parquet(self.path("trigrams"))

        steps = [
            ("trigrams", lambda p: counts.trigram_counts(surviving_records(lines, stop_words, ()))
             .write.parquet(p)),
            ("total", lambda p: stage_files.write_total(counts.corpus_total(trigram_table()), p)),
            ("context", lambda p: stage_files.write_context(
                counts.context_counts(trigram_table(), counts.unigram_counts(trigram_table()),
                                      counts.bigram_counts(trigram_table())), p)),
            ("suffix", lambda p: stage_files.write_suffix(
                counts.suffix_counts(trigram_table(), counts.unigram_counts(trigram_table()),
                                     counts.bigram_counts(trigram_table()),
                                     stage_files.read_total(spark, self.path("total"))), p)),
            ("scored", lambda p: kb_text.kb_lines(score_stages(stage_files.stage_rows(
                stage_files.read_text_lines(spark, self.path("context"), self.path("suffix")))))
             .write.text(p)),
            ("kb", lambda p: kb_text.write_kb_text(sort_scored_rows(self.scored(), materialize=False), p)),
        ]
        for stage, write in steps:
            if not step(stage, write):
                return None
        return self.result()

    def scored(self, stage: str = "scored") -> DataFrame:
        """A written stage of scored lines, parsed (a NaN score is the written form of null)."""
        rows = scored_rows(stage_files.read_text_lines(self.spark, self.path(stage)), keep=())
        return rows.withColumn("prob", F.when(~F.isnan("prob"), F.col("prob")))

    def result(self) -> DataFrame:
        """The final ordered stage, ranked as the knowledge base."""
        return rank_knowledge_base(self.scored("kb"))


def run_staged_job(spark: SparkSession, lines: DataFrame, stop_words: DataFrame, run_dir: str,
                   stop_before: str | None = None) -> DataFrame | None:
    """Runs or resumes the staged job in ``run_dir``."""
    return StagedRun(spark, run_dir).run(lines, stop_words, stop_before)


def staged_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the five steps into a fresh run folder; returns the ranked knowledge base."""
    run_dir = new_run_folder(spark, "staged")
    return run_staged_job(spark, read_table(spark, data_dir, "gram_lines"),
                          read_table(spark, data_dir, "stop_words"), run_dir)


def write_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the total, context and suffix stages as text and as Parquet to a
    fresh folder, then reads the text back: one row per trigram and side."""
    out = new_run_folder(spark, "stage-files")
    recs = surviving_records(read_table(spark, data_dir, "gram_lines"),
                             read_table(spark, data_dir, "stop_words"), ())
    trigrams = counts.trigram_counts(recs)
    trigrams.write.parquet(f"{out}/trigrams.parquet")
    trigrams = spark.read.parquet(f"{out}/trigrams.parquet")
    uni, bi = counts.unigram_counts(trigrams), counts.bigram_counts(trigrams)
    total = counts.corpus_total(trigrams)
    context = counts.context_counts(trigrams, uni, bi)
    suffix = counts.suffix_counts(trigrams, uni, bi, total)
    # Each table is computed once; its text is written from the stored Parquet.
    for name, table, write in (("total", total, stage_files.write_total), ("context", context, stage_files.write_context),
                               ("suffix", suffix, stage_files.write_suffix)):
        table.write.parquet(f"{out}/{name}.parquet")
        write(spark.read.parquet(f"{out}/{name}.parquet"), f"{out}/{name}")
    ctx_back, suf_back = stage_files.read_stage_folders(spark, f"{out}/context", f"{out}/suffix")
    cols = ["c0", "c1", "c2", "n1", "n2", "n3"]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("side"), "w1", "w2", "w3",
                         *[(F.col(c) if c in df.columns else F.lit(None).cast("bigint")).alias(c)
                           for c in cols])

    return side(ctx_back, "context").unionByName(side(suf_back, "suffix"))


def write_kb_text_job(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """Writes the ranked knowledge base as ordered text to a fresh folder and
    reads it back with global line numbers."""
    from kbgram.operators.knowledge_base import knowledge_base
    out = new_run_folder(spark, "kb-text")
    recs = surviving_records(read_table(spark, data_dir, "gram_lines"),
                             read_table(spark, data_dir, "stop_words"), ())
    kb_text.write_kb_text(knowledge_base(recs), out, single_file=single_file)
    return kb_text.read_kb_text(spark, out)
