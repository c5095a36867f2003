"""Jobs that answer some contexts score only these, and parse each request once."""

import pytest

from kbgram.operators.knowledge_base import CountTables
from kbgram.plans import requests, serving
from kbgram.streaming.request_streams import answers
from tests.conftest import data_dir


@pytest.mark.parametrize("job", [requests.context_backoff_suggestions, requests.phrase_completions])
def test_contexts_that_nobody_asks_for_are_not_scored(spark, monkeypatch, job):
    def whole(_):
        raise AssertionError("scores every trigram of the corpus")

    monkeypatch.setattr(CountTables, "stats", whole)
    assert job(spark, data_dir("sf0.001")).count() > 0


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_replayed_requests_are_parsed_once(spark):
    assert "typed" not in plan(serving.replay_logged_picks(spark, data_dir("sf0.001")))


def test_streamed_requests_are_parsed_once(spark):
    asked = spark.createDataFrame([(1, "a b c"), (2, "a b "), (3, "a")], "request_id long, typed string")
    scored = spark.createDataFrame([("a", "b", "cd", 0.5), ("a", "b", "x", 0.7)], "w1 string, w2 string, w3 string, prob double")
    got = answers(scored)(asked)
    assert "typed" not in plan(got).replace("typed-contexts", "")
    assert sorted((r.request_id, r.suggestion_rank, r.w3) for r in got.collect()) == [(1, 1, "cd"), (2, 1, "x"), (2, 2, "cd")]
