"""SentencePiece encoding and decoding by lattices of pieces.

Texts are cut between characters that no piece holds side by side.  Every substring of a
distinct part that is short enough to be a piece is looked up in the piece table, which
leaves the part's lattice.  The lattice is folded from left to right and keeps, for every
prefix, the piece that its encoding ends with, as Viterbi's algorithm keeps the best path.

In a byte-pair model exactly one piece qualifies: the one whose seam with the piece before it
no merge would have crossed.  So the time grows with the length, whatever the words are.
(The path of the best total score, right for unigram models, gives other ids.)
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from kbgram.llm.words import mix, text_slices

SPACE = 0x2581
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CACHED_PARTS = 400_000
_SEAM_SLOTS = 1 << 20


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all given ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class PieceTable:
    """The pieces of a byte-pair model, ordered by when they are merged.

    Single characters are there from the start (``born`` is -1).  ``left`` and ``right`` are
    the two pieces whose merge makes a piece; pieces that no merges make are left out."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        plain.sort(key=lambda i: (-model.get_score(i), i))
        pieces = [_code_points(model.id_to_piece(i)) for i in plain]
        self.ids = np.array(plain, dtype=np.int32)
        self.lengths = np.array([len(p) for p in pieces])
        self.longest = int(self.lengths.max())
        self.powers = np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(self.longest, _BASE))))
        self.hashes = np.array([self._hash(p) for p in pieces], dtype=np.uint64)
        self.order = np.argsort(self.hashes)
        self.sorted = self.hashes[self.order]
        self.filter = np.zeros(1 << 22, dtype=bool)
        self.filter[self.hashes >> np.uint64(42)] = True
        self._meanings(model, every)
        self._neighbours([p for p in pieces if len(p) > 1])
        self._merges(pieces)

    def _hash(self, piece: np.ndarray) -> np.uint64:
        return (mix(piece.astype(np.uint64)) * self.powers[len(piece) - 1::-1][:len(piece)]).sum(dtype=np.uint64)

    def _meanings(self, model, every: range) -> None:
        """The bytes that each id stands for."""
        meant = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i)
                 else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                 else model.id_to_piece(i).replace(chr(SPACE), " ").encode() for i in every]
        self.meant = np.frombuffer(b"".join(meant), dtype=np.uint8)
        self.meant_lengths = np.array([len(m) for m in meant])
        self.meant_starts = np.cumsum(self.meant_lengths) - self.meant_lengths

    def _neighbours(self, pieces: list[np.ndarray]) -> None:
        """Which characters some piece holds side by side."""
        letters = np.unique(np.concatenate(pieces))
        self.letter = np.zeros(0x110000, dtype=np.int32)
        self.letter[letters] = np.arange(1, len(letters) + 1)
        self.adjoin = np.zeros((len(letters) + 1, len(letters) + 1), dtype=bool)
        for piece in pieces:
            self.adjoin[self.letter[piece[:-1]], self.letter[piece[1:]]] = True
        if (self.find(mix(letters.astype(np.uint64))) < 0).any():
            raise ValueError("a piece holds a character that is no piece itself")

    def _merges(self, pieces: list[np.ndarray]) -> None:
        self.born = np.where(self.lengths > 1, np.arange(len(pieces)), -1)
        self.left, self.right = np.full((2, len(pieces)), -1)
        made = self.lengths == 1
        for length in range(2, self.longest + 1):
            new = np.flatnonzero(self.lengths == length)
            text = mix(np.array([pieces[i] for i in new], dtype=np.uint64).reshape(-1, length))
            for cut in range(1, length):
                x = self.find((text[:, :cut] * self.powers[cut - 1::-1][:cut]).sum(1, dtype=np.uint64))
                y = self.find((text[:, cut:] * self.powers[length - cut - 1::-1][:length - cut]).sum(1, dtype=np.uint64))
                both = np.flatnonzero((x >= 0) & (y >= 0) & made[x] & made[y] & (np.maximum(self.born[x], self.born[y]) < new))
                both = both[self.seam_holds(x[both], y[both], 2 * new[both])]
                self.left[new[both]], self.right[new[both]] = x[both], y[both]
                made[new[both]] = True
        self.made = made

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece of each hash, or -1."""
        found = np.full(len(hashes), -1)
        maybe = np.flatnonzero(self.filter[hashes >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.sorted, hashes[maybe]), len(self.sorted) - 1)
        equal = self.sorted[at] == hashes[maybe]
        found[maybe[equal]] = self.order[at[equal]]
        return found

    def seam_holds(self, x: np.ndarray, y: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Whether no merge crosses from piece ``x`` to the piece ``y`` after it before ``until``.

        The merges that made both are taken back, the latest first.  Whatever then meets at the
        seam must not form a piece due before the merge just taken back.  Of equal merges the
        leftmost comes first; times are doubled to tell these cases apart."""
        holds = np.ones(len(x), dtype=bool)
        at = np.arange(len(x))
        while len(at):
            crossing = self.find(self.hashes[x] * self.powers[self.lengths[y]] + self.hashes[y])
            crossed = (crossing >= 0) & (2 * crossing < until)
            holds[at[crossed]] = False
            on = ~crossed & (np.maximum(self.born[x], self.born[y]) >= 0)
            at, x, y = at[on], x[on], y[on]
            first = self.born[x] > self.born[y]
            until = np.where(first, 2 * self.born[x], 2 * self.born[y] + 1)
            x, y = np.where(first, self.right[x], x), np.where(first, y, self.left[y])
        return holds


class Encoder:
    """Piece ids of texts; parts seen before are remembered by their hashes."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.seams = np.full(_SEAM_SLOTS, -1), np.zeros(_SEAM_SLOTS, dtype=bool)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int32)
        self.starts, self.lengths = np.zeros((2, 0), dtype=np.int64)

    def _follows(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether piece ``y`` may follow ``x``; answers are kept until another pair needs the slot."""
        pairs, answers = self.seams
        pair = x * len(self.table.ids) + y
        slot = (pair.astype(np.uint64) * _BASE >> np.uint64(44)).astype(np.int64)
        holds = answers[slot]
        new = np.flatnonzero(pairs[slot] != pair)
        if len(new):
            _, one, back = np.unique(pair[new], return_index=True, return_inverse=True)
            one = new[one]
            found = self.table.seam_holds(x[one], y[one], np.full(len(one), 2 * len(self.table.ids)))
            holds[new] = found[back]
            _, one_a_slot = np.unique(slot[one], return_index=True)
            pairs[slot[one[one_a_slot]]], answers[slot[one[one_a_slot]]] = pair[one[one_a_slot]], found[one_a_slot]
        return holds

    def _lattice(self, codes: np.ndarray, depth: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last character and the piece of every edge, by how deep in its part it ends.  ``depth``
        counts the characters before each one in its part, ``left`` those from it on."""
        codes = mix(codes.astype(np.uint64))
        first, hashes, ends, pieces = np.arange(len(codes)), np.zeros(len(codes), dtype=np.uint64), [], []
        for length in range(1, self.table.longest + 1):
            on = left[first] >= length
            first = first[on]
            hashes = hashes[on] * _BASE + codes[first + length - 1]
            piece = self.table.find(hashes)
            edge = np.flatnonzero(piece >= 0)
            edge = edge[self.table.made[piece[edge]]]
            ends.append(first[edge] + length - 1)
            pieces.append(piece[edge])
        ends, pieces = np.concatenate(ends), np.concatenate(pieces)
        order = np.argsort(depth[ends], kind="stable")
        return ends[order], pieces[order]

    def _fold(self, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of parts given one after the other, and how many each part has."""
        stops = np.cumsum(lengths)
        depth = _ranges(np.zeros_like(lengths), lengths)
        ends, pieces = self._lattice(codes, depth, np.repeat(lengths, lengths) - depth)
        bounds = np.searchsorted(depth[ends], np.arange(lengths.max() + 1))
        last = np.full(len(codes), -1)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            end, piece = ends[a:b], pieces[a:b]
            before = end - self.table.lengths[piece]
            inner = np.flatnonzero(self.table.lengths[piece] <= depth[end])
            fits = np.ones(b - a, dtype=bool)
            fits[inner] = self._follows(last[before[inner]], piece[inner])
            last[end[fits]] = piece[fits]
        used, at, begin = np.zeros(len(codes), dtype=bool), stops - 1, stops - lengths
        while len(at):
            used[at] = True
            at = at - self.table.lengths[last[at]]
            at, begin = at[at >= begin], begin[at >= begin]
        return last[used], np.add.reduceat(used, stops - lengths, dtype=np.int64)

    def _learn(self, codes: np.ndarray, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        if len(self.hashes) > _CACHED_PARTS:
            self._forget()
        if len(self.hashes):
            known = self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes
            hashes, starts, lengths = hashes[~known], starts[~known], lengths[~known]
        if not len(hashes):
            return
        hashes, one = np.unique(hashes, return_index=True)
        starts, lengths = starts[one], lengths[one]
        # A character that is no piece stands alone, as no piece holds it: its UTF-8 bytes are its ids.
        bare = (lengths == 1) & (self.table.find(mix(codes[starts].astype(np.uint64))) < 0)
        spelt = [self.table.byte_ids[list(chr(c).encode())] for c in codes[starts[bare]].tolist()]
        counts, ids = [np.array([len(s) for s in spelt], dtype=np.int64)], [self.ids, *spelt]
        if not bare.all():
            pieces, n = self._fold(codes[_ranges(starts[~bare], lengths[~bare])], lengths[~bare])
            counts.append(n)
            ids.append(self.table.ids[pieces])
        counts = np.concatenate(counts)
        begin = len(self.ids) + np.cumsum(counts) - counts
        hashes = np.concatenate((self.hashes, hashes[bare], hashes[~bare]))
        order = np.argsort(hashes, kind="stable")
        self.ids, self.hashes = np.concatenate(ids), hashes[order]
        self.starts, self.lengths = (np.concatenate(x)[order] for x in ((self.starts, begin), (self.lengths, counts)))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts given as UTF-8, and where each text's begin."""
        if not len(data):
            return np.zeros(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
        codes = _code_points(data.tobytes().decode())
        at = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
        filled = np.diff(at) > 0
        codes = np.insert(np.where(codes == 32, np.uint32(SPACE), codes), at[:-1][filled], SPACE)
        at = at + np.concatenate(([0], np.cumsum(filled)))
        letter = self.table.letter[codes]
        cut = np.ones(len(codes), dtype=bool)
        cut[1:] = ~self.table.adjoin[letter[:-1], letter[1:]]
        cut[at[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(starts, append=len(codes))
        place = _ranges(np.zeros_like(lengths), lengths).astype(np.uint64)
        hashes = np.add.reduceat(mix((place << np.uint64(21) | codes) + np.uint64(1)), starts)
        self._learn(codes, hashes, starts, lengths)
        part = np.searchsorted(self.hashes, hashes)
        begin, counts = self.starts[part], self.lengths[part]
        return self.ids[_ranges(begin, counts)], np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(starts, at)]


def decode_ids(table: PieceTable, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """The bytes that each list of ids stands for, without the space put in front."""
    lengths = table.meant_lengths[ids]
    data = table.meant[_ranges(table.meant_starts[ids], lengths)].tobytes()
    at = np.concatenate(([0], np.cumsum(lengths)))[offsets].tolist()
    return [data[a:b].removeprefix(b" ") for a, b in zip(at[:-1], at[1:])]


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, the piece ``ids`` of its ``text`` in order, and ``text_restored``: whether
    they decode to it, which they do unless the text holds U+2581, the sign for a space.

    ``model_file`` is a byte-pair model with byte fallback that leaves texts as they are.  One
    row per row of ``docs``, repeated ones included; other columns are not read.  A null text
    has null ids, an empty one none."""
    table = docs.sparkSession.sparkContext.broadcast(PieceTable(model_file))

    def run(batches):
        encoder = Encoder(table.value)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                ids, at = encoder.encode(data, offsets)
                text, ends = data.tobytes(), offsets.tolist()
                missing = batch.column(1).slice(row, end - row).is_null()
                restored = [own == text[a:b] for own, a, b in zip(decode_ids(table.value, ids, at), ends[:-1], ends[1:])]
                none = missing.to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row),
                     pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()), mask=missing),
                     pa.array(restored, pa.bool_(), mask=none)], names=["doc_id", "ids", "text_restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, text_restored boolean")


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and the ``text`` that its ``ids`` stand for, one row per row of ``encoded``.

    Null ids give a null text.  Control ids stand for nothing; bytes that are no UTF-8 become
    U+FFFD.  An id that the model lacks is an error."""
    table = encoded.sparkSession.sparkContext.broadcast(PieceTable(model_file))

    def run(batches):
        for batch in batches:
            lists = batch.column(1)
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            texts = decode_ids(table.value, lists.flatten().to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(counts))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t.decode(errors="replace") for t in texts], pa.string(),
                                           mask=lists.is_null().to_numpy(zero_copy_only=False))], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")
