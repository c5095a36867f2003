"""Piece ids equal the library's, and decode to the texts they came from."""

import os
import random

import pytest
import sentencepiece

from kbgram.llm.sentencepieces import decode_texts, encode_texts


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts(model) -> list[str]:
    """Invented texts: odd ones, few different letters, marks, and pieces in random order."""
    rng = random.Random(4)
    pieces = [model.id_to_piece(i).replace("▁", " ") for i in range(259, model.get_piece_size())]
    return (["Hello  world", " lead and trail ", "a\nb\tc", "naïve ☃ 漢字 🙂", "x" * 3000, "aaaaaaa banana", " ", "the the", "ab" * 40_000, " " * 70]
            + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for letters in ("aab", "adenrst ", " .,;:()=-_/*#'<>{}&aT\n1") for _ in range(2000)]
            + ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(4000)])


def test_ids_equal_the_library_and_decode_to_the_text(spark, file):
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = _texts(model)
    encoded = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), file)
    got = {r.doc_id: r for r in encoded.collect()}
    assert [got[i].ids for i in range(len(texts))] == model.encode(texts)
    assert all(r.text_restored for r in got.values())
    decoded = {r.doc_id: r.text for r in decode_texts(encoded, file).collect()}
    assert [decoded[i] for i in range(len(texts))] == texts


def test_odd_rows(spark, file):
    rows = [(1, None, 0), (1, "", 0), (2, "same", 0), (2, "same", 0), (None, "a▁b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = encode_texts(docs, file)
    assert sorted((str(r.doc_id), len(r.ids or []), str(r.text_restored)) for r in got.collect()) == [
        ("1", 0, "None"), ("1", 0, "True"), ("2", 1, "True"), ("2", 1, "True"), ("None", 2, "False")]
    assert sorted(str(r.text) for r in decode_texts(got, file).collect()) == ["", "None", "a b", "same", "same"]
    assert encode_texts(docs.limit(0), file).count() == decode_texts(got.limit(0), file).count() == 0


def test_foreign_ids(spark, file):
    rows = spark.createDataFrame([(1, [1, 2]), (2, [3 + 0xFF, 3 + 65])], "doc_id int, ids array<int>")
    assert [r.text for r in decode_texts(rows, file).orderBy("doc_id").collect()] == ["", "�A"]
