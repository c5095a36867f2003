import os

import numpy as np
import pytest

from kbgram.llm.packing import pack_documents, pack_sizes

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, 7, 900])
def test_sizes_fill_the_fewest_windows(n):
    sizes = np.random.default_rng(n).integers(1, 101, n)
    placed = pack_sizes(sizes, 100)
    assert (np.bincount(placed[:, 0], placed[:, 2], n) == sizes).all()
    assert len(np.unique(placed[:, 3])) == -(-sizes.sum() // 100)
    for window in np.unique(placed[:, 3]):
        rows = placed[placed[:, 3] == window]
        rows = rows[rows[:, 4].argsort()]
        assert (rows[:, 4] == np.cumsum(rows[:, 2]) - rows[:, 2]).all() and rows[:, 2].sum() <= 100


def test_tokens_come_back(spark):
    from tokenizers import Tokenizer
    texts = [None, "", " \n", "Don't STOP café e\u0301\u00a0x\u2003y", "word " * 900, "ab" * 4000, "a b", "a b", "<|endoftext|> 12ß"]
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), FILE, 2, 64).toPandas()
    tokenizer = Tokenizer.from_file(FILE)
    for i, text in enumerate(texts):
        mine = rows[rows.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(mine.ids), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (mine.start == mine.length.cumsum() - mine.length).all() and (mine.doc_tokens == len(ids)).all()
    sequences = rows.sort_values("offset").groupby("sequence_id")
    assert sequences.length.sum().max() <= 64
    assert (rows.offset == (sequences.length.cumsum() - rows.length).loc[rows.index]).all()


def test_ids_of_odd_marks_equal_the_library(spark):
    from tokenizers import Tokenizer
    signs = [*"aAsSTtdLl''..,(09<|>$ ", "é", "Σ", "İ", "\u0307", "\u0338", "=", "中", "²", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>"]
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(signs, n)) for n in rng.integers(0, 15, 3000)]
    texts += [text.replace("<|", "<") for text in texts]
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), FILE, 2).toPandas()
    mine = rows.sort_values(["doc_id", "start"]).groupby("doc_id").ids.agg(b"".join)
    for ids, encoded in zip(mine, Tokenizer.from_file(FILE).encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, dtype="<u4").tolist() == [*encoded.ids, 2]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE, 2).count() == 0


def test_large_ids_beside_rows_without_one(spark):
    ids = [None, None, 2 ** 53 + 1, 2 ** 60 + 1]
    rows = pack_documents(spark.createDataFrame([(i, "a b") for i in ids], "doc_id long, text string"), FILE, 2).collect()
    assert sorted((r.doc_id for r in rows), key=lambda i: i or 0) == ids
