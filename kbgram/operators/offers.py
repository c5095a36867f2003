"""At which typed letters a next word is offered.

An auto-complete service offers the best few words of a context that begin with the letters
typed so far.  Only prefixes that a word shares with another of its context need a contest;
beyond those it stands alone.  In alphabetical order, the neighbours of a word show how many
letters it shares with any other, so a word of thousands of letters enters the contest with
its few shared prefixes only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbgram.operators.ranking import global_order, top_k_per_group
from kbgram.operators.scoring import CONTEXT, kb_order
from kbgram.session import checkpoint_root

OFFERED = 3


def shared_letters(words: pa.Array) -> np.ndarray:
    """How many characters each word has in common with the next one, from the first on."""
    words = pc.cast(words, pa.large_string())
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    starts, lengths = offsets[:-1], np.diff(offsets)
    shorter = np.minimum(lengths[:-1], lengths[1:])
    same = np.zeros(len(shorter), dtype=np.int64)
    active = np.flatnonzero(shorter > 0)
    while len(active):
        at = same[active]
        active = active[data[starts[active] + at] == data[starts[active + 1] + at]]
        same[active] += 1
        active = active[same[active] < shorter[active]]
    # A difference inside a character of several bytes is one in the whole character.
    first_byte = np.concatenate(((data & 0xC0) != 0x80, [True]))
    characters = np.concatenate(([0], np.cumsum(first_byte)))
    end = starts[:-1] + same
    inside = np.zeros(len(same), dtype=bool)
    for word in (0, 1):
        stop = starts[word:len(same) + word] + same
        inside |= (same < lengths[word:len(same) + word]) & ~first_byte[stop]
    return characters[end] - characters[starts[:-1]] - inside


def _with_shared(batches):
    """Adds ``shared``: the longest prefix, in characters, that a word has in common with another
    of its context; -1 without another.  Words at the edge of a batch count as wholly shared."""
    for batch in batches:
        if not batch.num_rows:
            continue
        word = batch.column("w3")
        shared = np.full(batch.num_rows, -1, dtype=np.int64)
        if batch.num_rows > 1:
            same = np.ones(batch.num_rows - 1, dtype=bool)
            for column in map(batch.column, CONTEXT):
                same &= pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            common = np.where(same, shared_letters(word), -1)
            shared[:-1] = common
            shared[1:] = np.maximum(shared[1:], common)
        for edge in (0, -1):
            shared[edge] = len(word[edge].as_py())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.astype(np.int32))], names=[*batch.schema.names, "shared"])


def offers(scored: DataFrame, k: int = OFFERED) -> DataFrame:
    """Where each word of ``scored`` (``w1, w2, w3, prob``) is among the first ``k`` of its context.

    One row per word and number of typed ``letters`` at which it is offered, with its
    ``suggestion_rank`` then; a row with ``letters`` above ``shared`` also stands for all longer
    prefixes of the word, as no other begins with them.  Runs when called: ``scored`` is stored
    in ``spark.checkpoint.dir``, since ordering it reads it twice."""
    checkpoint_root(scored.sparkSession)
    words = scored.select("w1", "w2", "w3", "prob").checkpoint(eager=True)
    ordered = global_order(words, CONTEXT, [F.col("w3").asc()])
    contest = (ordered.mapInArrow(_with_shared, "w1 string, w2 string, w3 string, prob double, shared int")
               .withColumn("letters", F.explode(F.sequence(F.lit(0), F.least(F.col("shared") + 1, F.length("w3")))))
               .withColumn("prefix", F.substr("w3", F.lit(1), F.col("letters"))))
    return top_k_per_group(contest, [*CONTEXT, "prefix"], kb_order(), k, "suggestion_rank").drop("prefix")


def prefix_table(scored: DataFrame, k: int = OFFERED) -> DataFrame:
    """The best ``k`` next words for every context and every prefix of its words, from none to
    the whole word: ``w1, w2, prefix, suggestion_rank, w3, prob``."""
    letters, shared = F.col("letters"), F.col("shared")
    every = F.when(letters > shared, F.sequence(letters, F.length("w3"))).otherwise(F.array(letters))
    return (offers(scored, k).withColumn("letters", F.explode(every))
            .select("w1", "w2", F.substr("w3", F.lit(1), F.col("letters")).alias("prefix"), "suggestion_rank", "w3", "prob"))


def letters_to_type(scored: DataFrame, k: int = OFFERED) -> DataFrame:
    """How many letters of each word must be typed until it is offered: ``w1, w2, w3, letters``.
    A word that never is, because better ones begin with it, has no row."""
    return offers(scored, k).groupBy("w1", "w2", "w3").agg(F.min("letters").alias("letters"))
