"""Jobs that build, judge and correct what an auto-complete service offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbgram.functions.text import valid_year
from kbgram.operators import evaluation as ev
from kbgram.operators import requests as req
from kbgram.operators.corrections import corrections
from kbgram.operators.knowledge_base import CountTables, scored_trigrams, surviving_records
from kbgram.operators.offers import letters_to_type, prefix_table
from kbgram.operators.scoring import score
from kbgram.operators.suggestion_log import picked_requests, replayed_places, served_accuracy
from kbgram.session import new_run_folder, saved
from kbgram.sources.tables import read_table

YEAR_RANGES = ((0, 9999), (0, 1899), (1900, 1949), (1950, 2008))


def _records(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return surviving_records(read_table(spark, data_dir, "gram_lines"), read_table(spark, data_dir, "stop_words"), keep)


def _scores_after(spark: SparkSession, data_dir: str, contexts: DataFrame) -> DataFrame:
    """The scored trigrams of the given contexts (``w1, w2``), by the counts of the whole corpus."""
    return score(CountTables.from_records(_records(spark, data_dir)).stats_of(contexts))


def serving_prefix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the three best next words of every context and typed prefix, the table that a service
    loads, to a fresh folder and reads it back."""
    path = new_run_folder(spark, "serving-prefixes")
    prefix_table(scored_trigrams(_records(spark, data_dir))).write.parquet(path)
    return spark.read.parquet(path)


def keystroke_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre of the held-out passages, the share of letters that auto-complete saves."""
    passages = read_table(spark, data_dir, "held_out_passages")
    asked = ev.passage_positions(passages).select("w1", "w2")
    return ev.keystroke_savings(passages, letters_to_type(_scores_after(spark, data_dir, asked)))


def kb_coverage_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre and range of corpus years, the share of held-out contexts that the knowledge base knows."""
    records = _records(spark, data_dir).withColumn("year", valid_year(F.col("year")))
    return ev.coverage_by_genre(read_table(spark, data_dir, "held_out_passages"), records, YEAR_RANGES)


def typed_word_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest known word for each typed word that the corpus does not know."""
    contexts = req.request_contexts(read_table(spark, data_dir, "completion_requests"))
    unigrams = CountTables.from_records(_records(spark, data_dir)).unigrams
    return corrections(contexts, unigrams, read_table(spark, data_dir, "stop_words"))


def served_suggestion_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release and client, how often users took a suggestion."""
    return served_accuracy(read_table(spark, data_dir, "suggestion_log"), read_table(spark, data_dir, "completion_requests"))


def replay_logged_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the current knowledge base would have offered the words that users picked, against where
    they stood when shown."""
    contexts = req.request_contexts(read_table(spark, data_dir, "completion_requests"))
    picked = saved(picked_requests(read_table(spark, data_dir, "suggestion_log"), contexts), "picked-requests")
    asked = picked.where("w1 is not null").select("w1", "w2")
    return replayed_places(picked, req.answer_requests(picked, _scores_after(spark, data_dir, asked)))
