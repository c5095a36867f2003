"""Counting plain documents into 3-gram corpus lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbgram.functions.text import UNICODE_WS_CHARS

_LETTERS = r"\p{L}\p{M}\p{N}\p{Cf}"
# Words as in the corpus: runs of letters, marks, numbers and format characters; any other
# character but white space and controls is a word of its own.
DOCUMENT_WORD_PATTERN = rf"[{_LETTERS}]+|[^{_LETTERS}\p{{Cc}}{UNICODE_WS_CHARS}]"


def document_trigrams(docs: DataFrame) -> DataFrame:
    """Every three consecutive words of ``docs`` (``doc_id, text``), across line breaks: ``w1, w2, w3``,
    ``match_count`` (how often) and ``volume_count`` (in how many documents)."""
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(DOCUMENT_WORD_PATTERN), 0)
    n = F.greatest(F.size("_words") - 2, F.lit(0))
    zipped = F.arrays_zip(*[F.slice("_words", i, n).alias(f"w{i}") for i in (1, 2, 3)])
    # All rows of a document meet in one task, so that its repeats are counted there and only
    # the counts of trigrams, added up in each task, are shuffled.  No word holds a space.
    grams = (docs.select("doc_id", "text").repartition("doc_id").select("doc_id", words.alias("_words")).select("doc_id", F.inline(zipped))
             .groupBy("doc_id", F.concat_ws(" ", "w1", "w2", "w3").alias("gram")).agg(F.count("*").alias("n"))
             .groupBy("gram").agg(F.sum("n").alias("match_count"), F.count("doc_id").alias("volume_count")))
    return grams.select(*[F.split("gram", " ")[i].alias(f"w{i + 1}") for i in range(3)], "match_count", "volume_count")


def corpus_lines(trigrams: DataFrame, year: int | None = None) -> DataFrame:
    """``value``: the corpus line of each row, ``w1 w2 w3 TAB year TAB match_count TAB page_count TAB volume_count``.

    Documents have no pages, so each counts as one.  Without a ``year`` the field is empty: such lines
    take part in all counts but those by year."""
    fields = [F.concat_ws(" ", "w1", "w2", "w3"), F.lit("" if year is None else str(year)),
              *[F.col(c).cast("string") for c in ("match_count", "volume_count", "volume_count")]]
    return trigrams.select(F.concat_ws("\t", *fields).alias("value"))


def counts_of_lines(lines: DataFrame) -> DataFrame:
    """The trigrams and counts that :func:`corpus_lines` wrote into ``lines`` (column ``value``)."""
    fields = F.split("value", "\t")
    words = F.split(fields[0], " ")
    return lines.select(*[words[i].alias(f"w{i + 1}") for i in range(3)],
                        fields[2].cast("long").alias("match_count"), fields[4].cast("long").alias("volume_count"))
