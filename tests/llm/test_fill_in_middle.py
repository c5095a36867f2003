import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kbgram.llm.fill_in_middle import ChunkCache, Lines, chunk_ends, fill_in_middle, original_text

import numpy as np


def expected(doc_id, text, seed=7, percent=100, suffix_first=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts():
    rng = np.random.default_rng(3)
    words = ["pear", "naïve", "שלום", "quince", "<", "P>", "\r", "𝄞", " "]
    texts = ["".join(rng.choice(words + ["\n"] * 2, rng.integers(1, 3000))) for _ in range(60)]
    shared = texts[0] * 3
    return [*texts, shared, "x" + shared, shared + "end", None, "", "\n", "\n\n\n", "no end", "a\n<M>\nb", "<S", "a" * 300_000 + "\n" + "b\n" * 50_000]


def test_every_text_is_cut_and_rebuilt_as_the_plain_rule_says(spark):
    rows = list(enumerate(made_up_texts())) + [(None, "one\ntwo\nthree"), (5, "one\ntwo"), (5, "one\ntwo"), (2 ** 62, "z\n" * 9)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n int, output string")
    got = fill_in_middle(docs).withColumn("restored", original_text(F.col("output"), F.col("form"))).collect()
    key = str
    assert sorted(map(tuple, got), key=key) == sorted(((i, *expected(i, t), t or "") for i, t in rows), key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_shares_of_the_forms_are_parameters(spark):
    docs = spark.range(300).selectExpr("id doc_id", "concat(id, '\n', id, '\n') text")
    got = fill_in_middle(docs, seed=1, percent=40, suffix_first=10).collect()
    assert {tuple(r) for r in got} == {(i, *expected(i, f"{i}\n{i}\n", 1, 40, 10)) for i in range(300)}


def test_no_texts(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["a\n", "é", "bcdefgh" * 9, "\n"]), max_size=60).map("".join), st.integers(1, 70))
def test_lines_are_found_whatever_the_chunks(text, every):
    data = text.encode()
    lines, units = Lines(data, list(range(every, len(data), every)), ChunkCache(100)), re.findall(r"[^\n]*\n|[^\n]+", text)
    assert lines.count == len(units)
    for k in range(len(units) + 1):
        head = "".join(units[:k])
        assert lines.end_of(k) == (len(head.encode()), len(head))


def test_copied_passages_give_equal_chunks():
    rng = np.random.default_rng(1)
    passage, before = rng.integers(0, 256, 50_000, dtype=np.uint8), rng.integers(0, 256, 777, dtype=np.uint8)
    alone, later = chunk_ends(passage), chunk_ends(np.concatenate((before, passage))) - len(before)
    assert len(alone) > 20
    assert set(alone[alone > 32]) == set(later[later > 32])
