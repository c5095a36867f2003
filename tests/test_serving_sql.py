"""Serving and ingestion jobs against their reference SQL."""

import pytest

from kbgram.plans import ingest, serving
from kbgram.plans import serving_reference_sql as sql
from tests.compare import assert_same_rows
from tests.conftest import DATASETS, data_dir, duck_at

CASES = [
    (serving.serving_prefix_table, sql.SERVING_PREFIX_TABLE_SQL),
    (serving.keystroke_savings, sql.KEYSTROKE_SAVINGS_SQL),
    (serving.kb_coverage_by_genre, sql.KB_COVERAGE_BY_GENRE_SQL),
    (serving.served_suggestion_accuracy, sql.SERVED_SUGGESTION_ACCURACY_SQL),
    (serving.replay_logged_picks, sql.REPLAY_LOGGED_PICKS_SQL),
    (ingest.clean_corpus_store, sql.CLEAN_CORPUS_STORE_SQL),
    (ingest.corpus_from_documents, sql.CORPUS_FROM_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, job, query):
    duck = duck_at(dataset)
    got = job(spark, data_dir(dataset))
    answer = duck.execute(query)
    assert got.columns == [d[0] for d in answer.description]
    assert_same_rows(got.collect(), answer.fetchall())
