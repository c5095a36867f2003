"""Stage-line and scored-line jobs against their reference SQL (sf0.01)."""

import pytest

from kbgram.plans import stages
from kbgram.plans import stage_reference_sql as sql
from tests.compare import assert_same_rows
from tests.conftest import DATASETS, data_dir, duck_at

CASES = [
    (stages.load_context_lines, sql.LOAD_CONTEXT_LINES_SQL),
    (stages.load_suffix_lines, sql.LOAD_SUFFIX_LINES_SQL),
    (stages.stage_line_rejects, sql.STAGE_LINE_REJECTS_SQL),
    (stages.score_stage_files, sql.SCORE_STAGE_FILES_SQL),
    (stages.stage_join_orphans, sql.STAGE_JOIN_ORPHANS_SQL),
    (stages.load_scored_lines, sql.LOAD_SCORED_LINES_SQL),
    (stages.scored_line_rejects, sql.SCORED_LINE_REJECTS_SQL),
    (stages.sort_scored_lines, sql.SORT_SCORED_LINES_SQL),
    (stages.hebrew_collated_order, sql.HEBREW_COLLATED_ORDER_SQL),
]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, job, query):
    duck = duck_at(dataset)
    df = job(spark, data_dir(dataset))
    expected = duck.execute(query).fetchall()
    cols = [d[0] for d in duck.description]
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)
