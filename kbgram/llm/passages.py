"""Finding and removing passages that documents share.

Both searches for candidates (:mod:`kbgram.llm.windows`, :mod:`kbgram.llm.suffixes`) end
here: pairs of documents are joined with their whole texts.  Where a few words in a row are
equal in both, the match is extended left and right as far as the texts agree, so that every
passage reported stands in both texts in the same order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbgram.llm.components import stored
from kbgram.llm.words import Words, shingles, text_slices

SHINGLE, ANCHOR = 5, 10


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many values from the first on are equal in both."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        differ = a[at:min(at + step, n)] != b[at:min(at + step, n)]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = at + len(differ), 4 * step
    return n


def matches(mine: np.ndarray, other: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Stretches of words that both texts hold, given the hashes of their runs of ``size`` words:
    first word and words in ``mine``, first word in ``other``.

    They cover every word of every run of ``mine`` that ``other`` holds."""
    if not len(mine) or not len(other):
        return []
    order = np.argsort(other, kind="stable")
    place = np.minimum(np.searchsorted(other, mine, sorter=order), len(other) - 1)
    first = order[place]
    held = np.flatnonzero(other[first] == mine)
    found, k = [], 0
    while k < len(held):
        i = int(held[k])
        j = int(first[i])
        n = _agreeing(mine[i:], other[j:])
        before = _agreeing(mine[:i][::-1], other[:j][::-1])
        found.append((i - before, before + n + size - 1, j - before))
        # Of the runs that begin before the stretch ends, the last one covers all that they do beyond it.
        k = max(int(np.searchsorted(held, i + n)), int(np.searchsorted(held, i + n + size - 1, side="right")) - 1)
    return found


def joined_matches(found: list[tuple[int, int, int]], percent: int) -> list[tuple[int, int, int]]:
    """``found`` with neighbours joined across edits, if they follow one another in both texts and
    the shingles common to both stretches stay at ``percent`` of all."""
    joined: list[list[int]] = []
    for first, n, other in sorted(found):
        common = n - SHINGLE + 1
        if joined:
            start, end, other_start, other_end, so_far = joined[-1]
            new_end, new_other_end = max(end, first + n), max(other_end, other + n)
            repeated = max(0, end - first, other_end - other)
            total = new_end - start + new_other_end - other_start - 2 * (SHINGLE - 1)
            both = so_far + max(0, common - repeated)
            if other >= other_start and new_end > end and both * (100 + percent) >= percent * total:
                joined[-1] = [start, new_end, other_start, new_other_end, both]
                continue
            if new_end == end:
                continue
        joined.append([first, first + n, other, other + n, common])
    return [(start, end - start, other) for start, end, other, _, _ in joined]


def texts_of(docs: DataFrame, named: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents whose ids stand in any column of ``named``.

    Few documents share anything, so later steps read and move only these."""
    # The planner knows the size of stored ids, so it broadcasts them while they are few and merges them beyond that.
    ids = stored(named.select(F.explode(F.array(*named.columns)).alias("doc_id")).distinct(), "sharing-ids")
    return stored(docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi"), "sharing-texts")


def shared_passages(texts: DataFrame, pairs: DataFrame, min_words: int, percent: int) -> DataFrame:
    """The passages of ``doc_id`` that ``other_id`` holds too, for each of the ``pairs``:
    both ids, ``first_word``, ``n_words``, and the passage's ``first_byte`` and
    ``end_byte`` in the UTF-8 text.  Passages may overlap where a text repeats itself.

    ``texts`` are the stored texts of :func:`texts_of`, of these documents at least."""
    size = min_words if percent == 100 else ANCHOR

    def run(batches):
        for batch in batches:
            rows = []
            theirs = text_slices(batch.column(3), 0)
            for row, end, data, offsets in text_slices(batch.column(2)):
                mine = Words(data, offsets, lower=True)
                values, _, at = shingles(mine.hashes, mine.offsets, size)
                for i in range(end - row):
                    _, _, other, ends = next(theirs)
                    other = Words(other, ends, lower=True)
                    if min(mine.offsets[i + 1] - mine.offsets[i], len(other.hashes)) < size:
                        continue
                    found = matches(values[at[i]:at[i + 1]], shingles(other.hashes, other.offsets, size)[0], size)
                    first = mine.offsets[i]
                    rows += [(row + i, a, n, mine.starts[first + a] - offsets[i], mine.ends[first + a + n - 1] - offsets[i])
                             for a, n, _ in (found if percent == 100 else joined_matches(found, percent)) if n >= min_words]
            table = np.array(rows, dtype=np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(table[:, 0])), batch.column(1).take(pa.array(table[:, 0])),
                 *(pa.array(table[:, k]) for k in range(1, 5))],
                names=["doc_id", "other_id", "first_word", "n_words", "first_byte", "end_byte"])

    # Merge joins at every size: pairs grow with the corpus, and a document in many can be split.
    # Both sides read the texts under the same names, so they are shuffled once.
    texts = texts.select("doc_id", "text").hint("merge")
    mine, others = texts.alias("mine"), texts.alias("others")
    return (pairs.select(F.col("doc_id").alias("id"), "other_id").join(mine, F.col("id") == F.col("mine.doc_id"))
            .join(others, F.col("other_id") == F.col("others.doc_id"))
            .select(F.col("id").alias("doc_id"), "other_id", "mine.text", F.col("others.text").alias("other_text"))
            .mapInArrow(run, "doc_id long, other_id long, first_word long, n_words long, first_byte long, end_byte long"))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` (unique ``doc_id``) with the given byte ranges cut out of ``text``; a document
    of which no word is left goes.  Other columns may have any name."""
    cuts = stored(passages.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("first_byte", "end_byte"))).alias("cuts")), "cuts")
    data = F.col("row")["text"].cast("binary")

    def part(start: Column, end: Column) -> Column:
        return F.substring(data, (start + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))

    rest = F.aggregate(
        "cuts", F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("kept")),
        lambda done, span: F.struct(F.greatest(done["at"], span["end_byte"]).alias("at"),
                                    F.concat(done["kept"], part(done["at"], span["first_byte"])).alias("kept")),
        lambda done: F.concat(done["kept"], part(done["at"], F.octet_length(data).cast("long"))).cast("string"))
    # One join for cut and uncut documents alike, so that their texts are shuffled once.
    return (docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(cuts, "doc_id", "left")
            .select("row", F.col("cuts").isNull().alias("whole"), F.when(F.col("cuts").isNull(), F.col("row")["text"]).otherwise(rest).alias("left"))
            .where(F.col("whole") | F.col("left").rlike(r"[^\x20\x09-\x0D]"))
            .select(*[F.col("left").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))
