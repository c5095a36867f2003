"""Jobs that bring raw material into the corpus: landed lines and plain documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kbgram.operators.corpus_store import read_corpus_store, write_corpus_store
from kbgram.operators.documents import corpus_lines, counts_of_lines, document_trigrams
from kbgram.session import new_run_folder
from kbgram.sources.tables import read_table


def clean_corpus_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the corpus for later jobs in a fresh folder: accepted records, rejected lines and
    re-delivered lines, a table each.  Returns the accepted records."""
    path = new_run_folder(spark, "corpus-store")
    write_corpus_store(read_table(spark, data_dir, "gram_lines"), path)
    return read_corpus_store(spark, path)


def corpus_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts documents into trigrams and writes them as corpus lines.  Returns the counts that the lines hold."""
    path = new_run_folder(spark, "document-trigrams")
    corpus_lines(document_trigrams(read_table(spark, data_dir, "documents"))).write.text(path, compression="gzip")
    return counts_of_lines(spark.read.text(path))
