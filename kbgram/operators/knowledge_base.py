"""The whole corpus-to-knowledge-base flow as composable steps.

``lines -> accepted records -> surviving records (stop words removed)
-> trigram counts -> unigram, bigram and total counts -> six counts per
trigram -> score -> rank within each two-word context``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from kbgram.operators import counts
from kbgram.operators.parse import accepted_records
from kbgram.operators.scoring import rank_knowledge_base, score
from kbgram.operators.stopwords import drop_stop_words


def surviving_records(lines: DataFrame, stop_words: DataFrame,
                      keep: tuple[str, ...] = ("line_id", "src_file")) -> DataFrame:
    """Accepted records of ``lines`` without any record holding a stop word."""
    return drop_stop_words(accepted_records(lines, keep), stop_words)


@dataclass
class CountTables:
    """The count tables of one corpus, all derived from ``trigrams``."""

    trigrams: DataFrame
    unigrams: DataFrame
    bigrams: DataFrame
    total: DataFrame

    @classmethod
    def from_records(cls, records: DataFrame) -> "CountTables":
        trigrams = counts.trigram_counts(records)
        return cls(trigrams, counts.unigram_counts(trigrams), counts.bigram_counts(trigrams),
                   counts.corpus_total(trigrams))

    def stats(self) -> DataFrame:
        return counts.trigram_stats(self.trigrams, self.unigrams, self.bigrams, self.total)

    def stats_of(self, keys: DataFrame) -> DataFrame:
        """:meth:`stats` of only the trigrams that match a row of ``keys``, which has one or
        more of the columns ``w1, w2, w3``.  The counts still cover the whole corpus.

        The keys are distinct, so an inner join keeps the same rows as a semi join.  Spark would
        push the latter below the trigram aggregation, which the counts could then not share."""
        kept = self.trigrams.join(keys.distinct(), on=keys.columns, how="inner")
        return counts.trigram_stats(kept, self.unigrams, self.bigrams, self.total)

    def context(self) -> DataFrame:
        return counts.context_counts(self.trigrams, self.unigrams, self.bigrams)

    def suffix(self) -> DataFrame:
        return counts.suffix_counts(self.trigrams, self.unigrams, self.bigrams, self.total)


def scored_trigrams(records: DataFrame) -> DataFrame:
    """``w1, w2, w3, prob`` for every distinct surviving trigram, unordered."""
    return score(CountTables.from_records(records).stats())


def knowledge_base(records: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """The ranked knowledge base of surviving records:
    ``w1, w2, w3, prob, rank`` in global order."""
    return rank_knowledge_base(scored_trigrams(records), num_partitions)
