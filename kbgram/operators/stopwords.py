"""Removing records that hold a stop word.

Stop words match exactly by code point: case, points and marks matter, the
list is not trimmed, a repeated entry acts once and a null entry matches
nothing.  A record is dropped when any of its three words is on the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbgram.session import bounded_broadcast

# Largest stop list that is marked for broadcast; a list of hundreds of words takes kilobytes.
STOP_LIST_BYTES = 8 << 20


def stop_set(stop_words: DataFrame) -> DataFrame:
    """Distinct non-null stop words as a one-column frame ``word``."""
    return stop_words.select("word").where(F.col("word").isNotNull()).distinct()


def broadcast_stop_set(stop_words: DataFrame) -> DataFrame:
    """The distinct stop set, marked for broadcast up to :data:`STOP_LIST_BYTES`."""
    return bounded_broadcast(stop_set(stop_words), STOP_LIST_BYTES)


def drop_stop_words(records: DataFrame, stop_words: DataFrame,
                    word_cols: tuple[str, ...] = ("w1", "w2", "w3")) -> DataFrame:
    """Records none of whose ``word_cols`` is a stop word.

    Three anti joins against the distinct stop set, which is broadcast if its files are small,
    so all three run inside the scan's stage and the corpus is never shuffled for them
    (whatever the session's automatic broadcast threshold)."""
    stops = broadcast_stop_set(stop_words)
    out = records
    for c in word_cols:
        out = out.join(stops.withColumnRenamed("word", c), on=c, how="left_anti")
    return out.select(*records.columns)
