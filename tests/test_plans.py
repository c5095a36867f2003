"""Physical plans: no Python UDFs in the hot path, no single-partition
exchange of rows, and corpus scans pruned to the columns a job uses."""

import contextlib
import io
import re

import pytest

from kbgram.operators.parse import accepted_records, rejected_lines
from kbgram.operators.requests import with_context
from kbgram.operators.stage_join import orphans, score_stages
from kbgram.plans import corpus, requests
from kbgram.sources.stage_files import stage_rows
from kbgram.sources.tables import read_table
from tests.conftest import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_stop_words_never_shuffle_the_corpus(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(corpus.trigram_counts(spark, data_dir("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert text.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in text


@pytest.mark.parametrize("step", [score_stages, orphans], ids=lambda f: f.__name__)
def test_stage_lines_are_read_once_and_not_joined(spark, step):
    text = plan_text(step(stage_rows(read_table(spark, data_dir("sf0.01"), "stage_lines"))))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    assert "Join" not in text
    assert "SortAggregate" not in text


def test_lines_are_parsed_once(spark):
    """Filters on parsed columns do not parse the line again."""
    lines = read_table(spark, data_dir("sf0.001"), "gram_lines")
    for df in (accepted_records(lines), rejected_lines(lines)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_requests_are_parsed_once(spark):
    asked = with_context(read_table(spark, data_dir("sf0.001"), "completion_requests")).where("w1 is not null")
    assert asked._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(") == 1
