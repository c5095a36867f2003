"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut at two line ends into prefix, middle and suffix, and written with the middle
last.  To find the cuts, a rolling hash splits every text into chunks at places that depend
only on the bytes around them, so that copied passages give equal chunks wherever they stand.
What a cut needs to know of a chunk, its line ends and the characters before each, is kept in
a cache by the chunk's whole content; adding up the chunks' line counts leads to the chunk that
holds the line sought, and its summary to the place in it.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbgram.llm.words import text_slices

MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
WINDOW = 32
_CUT_BITS = np.uint32(0x3FF << 22)  # a chunk ends after one place in 1024
_CACHED_BYTES = 32 << 20
_BYTE_CODES = np.random.default_rng(13).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Places where the hash of the ``WINDOW`` bytes before them ends a chunk."""
    rolling, width = _BYTE_CODES[data], 1
    while width < WINDOW:
        rolling[width:] += rolling[:-width] * np.uint32(pow(5, width, 1 << 32))
        width *= 2
    return np.flatnonzero((rolling & _CUT_BITS) == 0) + 1


def _summary(chunk: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """The ends of a chunk's lines in bytes and in characters, and its characters."""
    data = np.frombuffer(chunk, dtype=np.uint8)
    characters = np.cumsum((data & 0xC0) != 0x80)
    ends = np.flatnonzero(data == 10)
    return ends + 1, characters[ends], int(characters[-1])


class ChunkCache:
    """Summaries by chunk content, of a bounded total size."""

    def __init__(self, limit: int = _CACHED_BYTES):
        self.known, self.size, self.limit = {}, 0, limit

    def summary(self, chunk: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        found = self.known.get(chunk)
        if found is None:
            found = _summary(chunk)
            if self.size > self.limit:
                self.known.clear()
                self.size = 0
            self.known[chunk] = found
            self.size += len(chunk) + 16 * len(found[0]) + 300
        return found


class Lines:
    """The lines of one text, located through its chunks; the last may lack a line end."""

    def __init__(self, text: bytes, ends: list[int], cache: ChunkCache):
        """``ends`` are possible chunk ends in rising order; chunks keep at least ``WINDOW`` bytes."""
        self.starts, at = [], 0
        for end in ends + [len(text)]:
            if end - at >= WINDOW or end == len(text) > at:
                self.starts.append(at)
                at = end
        self.chunks = [cache.summary(text[a:b]) for a, b in zip(self.starts, self.starts[1:] + [len(text)])]
        self.lines = list(accumulate(len(c[0]) for c in self.chunks))
        self.characters = list(accumulate((c[2] for c in self.chunks), initial=0))
        self.bytes, self.ended = len(text), self.lines[-1] if self.lines else 0
        self.count = self.ended + (not text.endswith(b"\n") and bool(text))

    def end_of(self, line: int) -> tuple[int, int]:
        """Bytes and characters of the first ``line`` lines."""
        if line == 0:
            return 0, 0
        if line > self.ended:
            return self.bytes, self.characters[-1]
        i = bisect_left(self.lines, line)
        ends, characters, _ = self.chunks[i]
        k = line - (self.lines[i] - len(ends)) - 1
        return self.starts[i] + int(ends[k]), self.characters[i] + int(characters[k])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Every text of ``docs`` (``doc_id``, ``text``) rearranged: ``doc_id``, ``n`` (its lines),
    ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of these as
    ``<S>suffix<P>prefix<M>middle`` (form ``spm``), the others as ``<P>prefix<S>suffix<M>middle``
    (``psm``).  All choices follow from ``seed`` and ``doc_id`` (null: no digits), so repeated
    rows give equal results.  An empty or null text, and one that holds a mark, stays as it is
    (``plain``, without lengths).  Other columns of ``docs`` are not read."""
    marks = {part: mark.encode() for part, mark in MARKS.items()}

    def rearrange(text: bytes, key: str, ends: list[int], cache: ChunkCache):
        lines = Lines(text, ends, cache)
        digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
        one, two, chosen, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
        if not text or any(mark in text for mark in marks.values()) or chosen % 100 >= percent:
            return lines.count, "plain", None, None, text
        first, second = sorted((one % (lines.count + 1), two % (lines.count + 1)))
        (a, a_chars), (b, b_chars) = lines.end_of(first), lines.end_of(second)
        prefix, suffix = marks["prefix"] + text[:a], marks["suffix"] + text[b:]
        spm = order % 100 < suffix_first
        output = (suffix + prefix if spm else prefix + suffix) + marks["middle"] + text[a:b]
        return lines.count, "spm" if spm else "psm", a_chars, b_chars - a_chars, output

    def run(batches):
        cache = ChunkCache()
        for batch in batches:
            keys = batch.column(0).cast(pa.string()).fill_null("").to_pylist()
            for row, end, data, offsets in text_slices(batch.column(1)):
                ends, text, at = chunk_ends(data), data.tobytes(), offsets.tolist()
                cuts = np.searchsorted(ends, offsets, side="right").tolist()
                rows = [rearrange(text[at[i]:at[i + 1]], keys[row + i],
                                  (ends[cuts[i]:cuts[i + 1]] - at[i]).tolist(), cache) for i in range(end - row)]
                n, form, prefix, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(n, pa.int64()), pa.array(form, pa.string()),
                     pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).view(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that was rearranged into ``output``."""
    parts = F.split(output, "|".join(MARKS.values()), -1)
    psm, spm = (F.concat(*[F.get(parts, i) for i in order]) for order in ((1, 3, 2), (2, 3, 1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
