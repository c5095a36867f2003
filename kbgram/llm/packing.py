"""Packing tokenized texts into fixed-length training sequences.

Each text becomes token ids plus an end id.  Every full window's worth of a text fills a
sequence of its own.  The remainders are dealt into groups of similar total size, and
each group is balanced over as many windows as it needs by Karmarkar-Karp differencing:
the two partial partitions of the largest spread are merged, the fullest window of one
with the emptiest of the other, until one partition is left.  Its windows are near-equal;
the few tokens that some hold beyond the capacity are cut off and fill up the others, so
the number of windows rises only when the group's total exceeds their capacity.
"""

from __future__ import annotations

import heapq
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbgram.llm.words import Words, text_slices

CAPACITY = 4096
GROUP_BYTES = 8 << 20
_CACHED_WORDS = 400_000

_LETTER, _PRINTED = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _PRINTED[33:127] = True
_MARK = _PRINTED & ~_LETTER
_MARK_NO_QUOTE = _MARK & (np.arange(256) != ord("'"))


def _parts(data: np.ndarray, offsets: np.ndarray, special: bool) -> Words:
    """The words of a run of texts, letters apart from the digits and marks around them and
    capitals equal to small letters, so that few differ.  An apostrophe stays with the
    letters after it.  With ``special``, words stay as they are: they may hold tokens that
    are written with marks."""
    if special:
        return Words(data, offsets)
    cuts = (_LETTER[data[:-1]] & _MARK[data[1:]]) | (_MARK_NO_QUOTE[data[:-1]] & _LETTER[data[1:]])
    return Words(data, offsets, lower=True, cuts=np.flatnonzero(cuts) + 1)


def balance(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of each item after multiway differencing, and each window's total."""
    parent = np.arange(len(sizes))
    # A partial partition holds its windows in falling order of total; windows it
    # leaves empty are not stored.  Each is known by one of its items.
    heap = [(-int(s), i, np.array([s]), np.array([i])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    turn = len(sizes)
    while len(heap) > 1:
        _, _, sums, items = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        both = max(0, len(sums) + len(more) - windows)
        if both:  # the emptiest windows of each meet the fullest of the other
            a = np.arange(len(sums) - both, len(sums))
            b = len(more) - 1 - np.arange(both)
            parent[others[b]] = items[a]
            sums[a] += more[b]
            more, others = more[:len(more) - both], others[:len(others) - both]
        sums, items = np.concatenate((sums, more)), np.concatenate((items, others))
        order = np.argsort(-sums, kind="stable")
        sums, items, turn = sums[order], items[order], turn + 1
        spread = sums[0] - (sums[-1] if len(sums) == windows else 0)
        heapq.heappush(heap, (-int(spread), turn, sums, items))
    _, _, sums, items = heap[0]
    while (parent != parent[parent]).any():
        parent = parent[parent]
    number = np.empty(len(sizes), dtype=np.int64)
    number[items] = np.arange(len(items))
    return number[parent], sums


def pack_sizes(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Places items into as few windows as their total needs.

    Returns rows of (item, start in the item, length, window, offset in the window).  What
    the balanced windows hold beyond their capacity is cut off and fills up the others."""
    if not len(sizes):
        return np.zeros((0, 5), dtype=np.int64)
    window, totals = balance(sizes, -(-int(sizes.sum()) // capacity))
    order = np.argsort(window, kind="stable")
    ends = np.cumsum(sizes[order])
    totals = np.bincount(window, sizes, len(totals)).astype(np.int64)
    offset = ends - sizes[order] - (np.cumsum(totals) - totals)[window[order]]
    fits = np.clip(capacity - offset, 0, sizes[order])
    placed = np.stack((order, np.zeros_like(order), fits, window[order], offset), 1)[fits > 0]
    over, open_ = np.flatnonzero(fits < sizes[order]), np.flatnonzero(totals < capacity)
    if not len(over):
        return placed
    cut, room = np.cumsum((sizes[order] - fits)[over]), np.cumsum(capacity - totals[open_])
    bounds = np.unique(np.concatenate(([0], cut, room[room < cut[-1]])))
    i, j = (np.searchsorted(x, bounds[:-1], side="right") for x in (cut, room))
    start = sizes[order][over][i] - (cut[i] - bounds[:-1])
    offset = capacity - (room[j] - bounds[:-1])
    return np.concatenate((placed, np.stack((order[over][i], start, np.diff(bounds), open_[j], offset), 1)))


class _Encoder:
    """Token ids of parts of words: by ``hashes``, in rising order, where each one's begin in ``ids``
    (``starts``) and how many it has (``lengths``)."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype="<u4")
        self.starts, self.lengths = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), dtype=bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes

    def learn(self, data: np.ndarray, text: bytes, words: Words) -> None:
        """Encodes the words not known yet; those of plain letters together, cut where a token ends a word."""
        if len(self.hashes) > _CACHED_WORDS:
            self._forget()
        new = np.flatnonzero(~self._known(words.hashes))
        hashes, first = np.unique(words.hashes[new], return_index=True)
        if not len(hashes):
            return
        starts, ends = words.starts[new[first]], words.ends[new[first]]
        others = np.concatenate(([0], np.cumsum(~_LETTER[data])))
        plain = others[starts] == others[ends]
        spelt = [text[a:b].decode() for a, b in zip(starts[plain].tolist(), ends[plain].tolist())]
        ids = self._encoded([" ".join(spelt)])[0]
        stops = np.flatnonzero(self.ends_word[ids]) + 1
        if len(stops) != len(spelt):
            raise ValueError("the tokenizer does not end every word with a token that ends words")
        spelt = [text[a:b].decode() for a, b in zip(starts[~plain].tolist(), ends[~plain].tolist())]
        apart = self._encoded(spelt)
        lengths = np.concatenate((np.diff(stops, prepend=0), np.array([len(x) for x in apart], dtype=np.int64)))
        begin = len(self.ids) + np.cumsum(lengths) - lengths
        hashes = np.concatenate((self.hashes, hashes[plain], hashes[~plain]))
        order = np.argsort(hashes, kind="stable")
        self.ids = np.concatenate((self.ids, ids, *apart))
        self.hashes = hashes[order]
        self.starts, self.lengths = (np.concatenate(x)[order] for x in ((self.starts, begin), (self.lengths, lengths)))

    def encode(self, words: Words, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each text with ``end_id`` after them, and where each text's begin."""
        at = np.searchsorted(self.hashes, words.hashes)
        starts, lengths = self.starts[at], self.lengths[at]
        before = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(starts - before[:-1], lengths) + np.arange(before[-1])]
        ends = before[words.offsets]
        return np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> _Encoder:
    """The encoder that the tasks of one Python process share, with the words it has met."""
    return _Encoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Each text's token ids (null: none) with ``end_id`` after them, cut every ``capacity``
    ids: ``doc_id``, ``start``, ``ids`` (unsigned little-endian 32-bit) and ``doc_tokens``.

    For tokenizers that ignore case and under which white space separates tokens and leaves
    none, as does the border between letters and other marks: each distinct part of a word
    is encoded only once.  Tokens that end a word must be written with ``</w>``, special
    tokens begin with ``<|``."""

    def run(batches):
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            for row, _, data, offsets in text_slices(batch.column(1)):
                text = data.tobytes()
                words = _parts(data, offsets, special=b"<|" in text)
                encoder.learn(data, text, words)
                tokens, at = encoder.encode(words, end_id)
                tokens, at = tokens.tobytes(), (4 * at).tolist()
                columns: tuple[list, ...] = ([], [], [], [])
                for i in range(len(at) - 1):
                    ids = tokens[at[i]:at[i + 1]]
                    for start in range(0, len(ids), 4 * capacity):
                        for column, x in zip(columns, (row + i, start // 4, ids[start:start + 4 * capacity], len(ids) // 4)):
                            column.append(x)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(columns[0])), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.binary()), pa.array(columns[3], pa.int64())],
                    names=["doc_id", "start", "ids", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, ids binary, doc_tokens long")


def _arrange(capacity: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start"], kind="stable", ignore_index=True)
        length = rows.ids.str.len().to_numpy(dtype=np.int64) // 4
        full, rest = np.flatnonzero(length == capacity), np.flatnonzero(length < capacity)
        placed = pack_sizes(length[rest], capacity)
        placed[:, 0] = rest[placed[:, 0]]
        zero = np.zeros_like(full)
        own = np.stack((full, zero, length[full], np.arange(len(full)) + placed[:, 3].max(initial=-1) + 1, zero), 1)
        item, start, size, window, offset = np.concatenate((placed, own)).T
        pieces = rows.iloc[item]
        return pd.DataFrame({
            "doc_id": pieces.doc_id.array, "start": pieces.start.to_numpy() + start, "length": size,
            "ids": [ids[4 * a:4 * (a + n)] for ids, a, n in zip(pieces.ids, start, size)],
            "doc_tokens": pieces.doc_tokens.array, "sequence_id": pieces.part.to_numpy() * (1 << 32) + window, "offset": offset})

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Packs every row's tokens into sequences of at most ``capacity`` ids.

    Reads ``doc_id`` and ``text``; one row per piece with ``doc_id``, ``start`` (its text's
    ids before it), ``length``, ``ids`` (unsigned little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place there, without gaps)."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // GROUP_BYTES) or 1
    # Rows without an id have groups of their own: pandas rounds large ids beside nulls.
    part = F.when(F.col("doc_id").isNull(), groups + F.pmod(F.xxhash64("ids"), F.lit(groups))).otherwise(
        F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return (token_pieces(docs, tokenizer_file, end_id, capacity).withColumn("part", part).groupBy("part")
            .applyInPandas(_arrange(capacity), "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                               "sequence_id long, offset long"))
