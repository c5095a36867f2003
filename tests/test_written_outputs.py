"""What the jobs save beside the rows that they return."""

import pytest
from pyspark.sql import functions as F

from kbgram import session
from kbgram.operators.corpus_store import REJECTED, read_corpus_store
from kbgram.plans import corpus, stages
from kbgram.sources import kb_text, stage_files
from kbgram.sources.scored_files import scored_rows
from tests.conftest import data_dir


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    """Runs a job on the smallest tables with its outputs in a known folder, and returns its rows."""
    for module in (session, corpus, stages):
        monkeypatch.setattr(module, "new_run_folder", lambda spark, name: f"{tmp_path}/{name}")
    return lambda job: job(spark, data_dir("sf0.001"))


def same_rows(a, b):
    return a.count() > 0 and a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_rejected_lines_are_saved_with_the_records(spark, run, tmp_path):
    assert run(corpus.ingest_gram_lines).count() > 0
    assert same_rows(read_corpus_store(spark, f"{tmp_path}/gram-records", REJECTED), run(corpus.reject_gram_lines))


def test_stage_lines_hold_the_returned_counts(spark, run, tmp_path):
    total = run(corpus.corpus_total_job)
    assert [r.value for r in spark.read.text(f"{tmp_path}/total").collect()] == [f"total words:\t{total.first().c0}"]
    context = run(corpus.context_count_job)
    assert same_rows(stage_files.context_rows(stage_files.read_text_lines(spark, f"{tmp_path}/context"), keep=()), context)


def test_suffix_lines_hold_the_written_total(spark, run, tmp_path):
    suffix = run(corpus.suffix_count_job)
    assert same_rows(stage_files.suffix_rows(stage_files.read_text_lines(spark, f"{tmp_path}/suffix"), keep=()), suffix)
    assert suffix.select("c0").distinct().collect() == stage_files.read_total(spark, f"{tmp_path}/total").collect()


@pytest.mark.parametrize("job,folder", [(corpus.build_knowledge_base, "knowledge-base"), (stages.sort_scored_lines, "ordered")])
def test_ordered_text_is_in_the_order_of_the_ranks(spark, run, tmp_path, job, folder):
    rows = run(job).withColumn("prob", F.when(~F.isnan("prob"), F.col("prob"))).orderBy("w1", "w2", "rank")
    written = kb_text.read_kb_text(spark, f"{tmp_path}/{folder}").orderBy("line_no")
    assert [tuple(r) for r in written.select("w1", "w2", "w3", "prob").collect()] == [
        tuple(r) for r in rows.select("w1", "w2", "w3", "prob").collect()]


def test_scored_lines_hold_the_scores(spark, run, tmp_path):
    rows = run(stages.score_stage_files)
    written = scored_rows(stage_files.read_text_lines(spark, f"{tmp_path}/scored"), keep=())
    assert same_rows(written.withColumn("prob", F.when(~F.isnan("prob"), F.col("prob"))), rows.select("w1", "w2", "w3", "prob"))
