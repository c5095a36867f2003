"""The corpus operators applied to whole tables, as ``f(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kbgram.llm.embeddings import similar_vectors
from kbgram.llm.fill_in_middle import fill_in_middle, original_text
from kbgram.llm.language import fit_languages, identify_languages
from kbgram.llm.line_rules import judge_documents
from kbgram.llm.minhash import near_duplicates
from kbgram.llm.packing import pack_documents
from kbgram.llm.quality import fit_quality, score_quality
from kbgram.llm.sentencepieces import encode_texts
from kbgram.llm.suffixes import repeated_passages
from kbgram.llm.urls import judge_urls
from kbgram.llm.whitening import whiten

QUALITY_CUTOFF = 0.3
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies; the first of each group is kept."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def held_out() -> Column:
    """Whether a document is kept apart from every model's training rows."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, by a model of the labelled documents not held out."""
    docs = _table(spark, data_dir, "documents")
    model = fit_quality(docs, _table(spark, data_dir, "labels").where(~held_out()))
    return (score_quality(docs, model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted")))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word statistics and whether the quality rules keep it."""
    return judge_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the packed documents, with a checksum of its token ids."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (pack_documents(_table(spark, data_dir, "documents"), file, end_id=2)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def passages_equal_to_earlier_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share with an earlier document word for word."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, by a model of the documents not held out."""
    docs = _table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by host and path rules, else by its wording."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its links to near copies of the same label and their group."""
    return similar_vectors(_table(spark, data_dir, "embeddings"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, and whether they decode to its text."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(_table(spark, data_dir, "documents"), file).select("doc_id", "ids", "text_restored")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's place along the four leading components, scaled to unit variance."""
    return whiten(_table(spark, data_dir, "embeddings"))


def documents_to_fill_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document with its middle moved to the end, and of the text rebuilt from that."""
    return (fill_in_middle(_table(spark, data_dir, "documents"))
            .select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                    F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256")))
