"""Jobs over auto-complete requests (``completion_requests``), answered
against the knowledge base of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kbgram.operators import requests as req
from kbgram.operators.counts import bigram_counts, corpus_total, trigram_counts, unigram_counts
from kbgram.operators.knowledge_base import CountTables, surviving_records
from kbgram.operators.scoring import score
from kbgram.session import saved
from kbgram.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "completion_requests")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return surviving_records(read_table(spark, data_dir, "gram_lines"),
                             read_table(spark, data_dir, "stop_words"), ())


def _stored_counts(spark: SparkSession, data_dir: str) -> CountTables:
    """The corpus counts, for jobs that look them up more than once."""
    trigrams = saved(trigram_counts(_records(spark, data_dir)), "trigrams")
    return CountTables(trigrams, saved(unigram_counts(trigrams), "unigrams"), saved(bigram_counts(trigrams), "bigrams"),
                       corpus_total(trigrams))


def request_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context words and partly typed word of every distinct request."""
    return req.request_contexts(_requests(spark, data_dir))


def complete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three next-word suggestions per request."""
    contexts = req.request_contexts(_requests(spark, data_dir))
    asked = contexts.where("w1 is not null").select("w1", "w2")
    return req.answer_requests(contexts, score(CountTables.from_records(_records(spark, data_dir)).stats_of(asked)))


def missed_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed contexts the knowledge base cannot answer, by demand (it knows those of every
    surviving record, so none needs to be scored)."""
    return req.missed_contexts(_requests(spark, data_dir), _records(spark, data_dir))


def phrase_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best two-word continuations of every typed context."""
    contexts = req.request_contexts(_requests(spark, data_dir))
    tables = _stored_counts(spark, data_dir)
    return req.phrase_completions(contexts, lambda keys: score(tables.stats_of(keys)))


def context_backoff_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-word suggestions for every typed context, backing off to the
    last word's most frequent followers when the context is unknown."""
    contexts = saved(req.request_contexts(_requests(spark, data_dir)).where("w1 is not null").select("w1", "w2").distinct(), "typed-contexts")
    tables = _stored_counts(spark, data_dir)
    return req.backoff_suggestions(contexts, score(tables.stats_of(contexts)), tables.bigrams)
