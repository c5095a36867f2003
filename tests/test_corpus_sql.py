"""Corpus jobs against their reference SQL, over the sf0.01 tables."""

import pytest

from kbgram.plans import corpus
from kbgram.plans import reference_sql as sql
from tests.compare import assert_same_rows
from tests.conftest import DATASETS, data_dir, duck_at

CASES = [
    (corpus.ingest_gram_lines, sql.INGEST_GRAM_LINES_SQL),
    (corpus.reject_gram_lines, sql.REJECT_GRAM_LINES_SQL),
    (corpus.corpus_total_job, sql.CORPUS_TOTAL_SQL),
    (corpus.trigram_counts, sql.TRIGRAM_COUNTS_SQL),
    (corpus.unigram_counts, sql.UNIGRAM_COUNTS_SQL),
    (corpus.bigram_counts, sql.BIGRAM_COUNTS_SQL),
    (corpus.context_count_job, sql.CONTEXT_COUNTS_SQL),
    (corpus.suffix_count_job, sql.SUFFIX_COUNTS_SQL),
    (corpus.trigram_stats, sql.TRIGRAM_STATS_SQL),
    (corpus.score_trigrams, sql.SCORE_TRIGRAMS_SQL),
    (corpus.build_knowledge_base, sql.KNOWLEDGE_BASE_SQL),
    (corpus.top_k_suggestions, sql.TOP_K_SUGGESTIONS_SQL),
    (corpus.pruned_knowledge_base, sql.PRUNED_KNOWLEDGE_BASE_SQL),
    (corpus.word_followers_top_k, sql.WORD_FOLLOWERS_TOP_K_SQL),
    (corpus.context_fanout, sql.CONTEXT_FANOUT_SQL),
    (corpus.stop_word_impact, sql.STOP_WORD_IMPACT_SQL),
    (corpus.repeated_line_report, sql.REPEATED_LINE_REPORT_SQL),
    (corpus.file_line_quality, sql.FILE_LINE_QUALITY_SQL),
    (corpus.decade_trigram_counts, sql.DECADE_TRIGRAM_COUNTS_SQL),
    (corpus.yearly_match_totals, sql.YEARLY_MATCH_TOTALS_SQL),
    (corpus.word_year_span, sql.WORD_YEAR_SPAN_SQL),
    (corpus.new_words_by_landing_day, sql.NEW_WORDS_BY_LANDING_DAY_SQL),
    (corpus.pointed_spelling_variants, sql.POINTED_SPELLING_VARIANTS_SQL),
    (corpus.year_range_knowledge_base, sql.YEAR_RANGE_KNOWLEDGE_BASE_SQL),
    (corpus.kb_rank_changes, sql.KB_RANK_CHANGES_SQL),
    (corpus.validate_counts, sql.VALIDATE_COUNTS_SQL),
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
