"""The staged job: stop, resume, idempotent rerun; ordered text round trips."""

import os

from pyspark.sql import functions as F

from kbgram.operators.knowledge_base import knowledge_base, surviving_records
from kbgram.plans.staged import StagedRun, run_staged_job
from kbgram.sources import kb_text
from tests.compare import assert_same_rows
from tests.test_golden import GOLDEN, T, lines_df, stops_df

CORPUS = GOLDEN + [f"a{i % 7} b{i % 5} c{i % 3}{T}1990{T}{i + 1}{T}1" for i in range(60)]


def expected_kb(spark):
    return knowledge_base(surviving_records(lines_df(spark, CORPUS), stops_df(spark, ["*"]), ())).collect()


def test_staged_equals_one_query(spark, tmp_path):
    out = run_staged_job(spark, lines_df(spark, CORPUS), stops_df(spark, ["*"]), str(tmp_path / "run"))
    assert_same_rows(out.collect(), expected_kb(spark))


def test_resume_after_stop_inside_a_step(spark, tmp_path):
    run_dir = str(tmp_path / "run")
    lines, stops = lines_df(spark, CORPUS), stops_df(spark, ["*"])
    assert run_staged_job(spark, lines, stops, run_dir, stop_before="scored") is None
    # output of an interrupted attempt, never marked finished
    lines.select(F.col("line").alias("value")).limit(3).write.text(f"{run_dir}/scored/attempt-interrupted")
    run = StagedRun(spark, run_dir)
    out = run.run(lines, stops)
    assert run.rebuilt == ["scored", "kb"]
    assert_same_rows(out.collect(), expected_kb(spark))
    again = StagedRun(spark, run_dir)
    assert_same_rows(again.run(lines, stops).collect(), expected_kb(spark))
    assert again.rebuilt == []


def test_kb_text_global_order(spark, tmp_path):
    kb = knowledge_base(surviving_records(lines_df(spark, CORPUS), stops_df(spark, ["*"]), ()), 4)
    for single in (False, True):
        path = str(tmp_path / f"kb-{single}")
        kb_text.write_kb_text(kb, path, single_file=single)
        files = [f for f in os.listdir(path) if f.startswith("part-")]
        assert (len(files) == 1) if single else (len(files) > 1)
        back = kb_text.read_kb_text(spark, path).orderBy("line_no").collect()
        want = sorted(kb.collect(), key=lambda r: (r.w1.encode(), r.w2.encode(), r.rank))
        assert [(r.w1, r.w2, r.w3) for r in back] == [(r.w1, r.w2, r.w3) for r in want]
        assert [r.line_no for r in back] == list(range(1, len(want) + 1))
        assert all((a.prob is None and b.prob is None) or a.prob == b.prob for a, b in zip(back, want))
