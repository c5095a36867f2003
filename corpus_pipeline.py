"""Turns a table of raw documents into packed training sequences, stage by stage.

Every stage is written to ``spark.checkpoint.dir`` and read back before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kbgram.llm.components import stored
from kbgram.llm.line_rules import apply_rules
from kbgram.llm.minhash import near_duplicates
from kbgram.llm.packing import pack_documents
from kbgram.llm.passages import without_passages
from kbgram.llm.quality import drop_low_scores, fit_quality
from kbgram.llm.queries import QUALITY_CUTOFF, held_out
from kbgram.llm.windows import near_duplicate_passages


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the cutoff."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return drop_low_scores(docs, fit_quality(docs, labels), QUALITY_CUTOFF)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without their boilerplate lines."""
    return apply_rules(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies (80 % of their five-word shingles),
    once, and every row without an id."""
    kept = near_duplicates(docs, size=5).where("kept and doc_id is not null").select("doc_id")
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
            .unionByName(docs.where("doc_id is null")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds too."""
    return without_passages(docs, near_duplicate_passages(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over ``documents``: the packed pieces, one row each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
