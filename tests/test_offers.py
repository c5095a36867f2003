"""Offered words against a typist simulated letter by letter, and the laws of the prefix table."""

import os

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

import numpy as np

from kbgram.operators.offers import letters_to_type, prefix_table, shared_letters
from kbgram.plans import corpus, requests, serving
from tests.conftest import data_dir


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("aאבé𝄞", max_size=6), min_size=1, max_size=20))
def test_shared_letters_are_counted_in_characters(words):
    words.sort()
    expected = [len(os.path.commonprefix(pair)) for pair in zip(words, words[1:])]
    assert shared_letters(pa.array(words)).tolist() == expected


def made_up_scores():
    """Words over few letters, so that many share prefixes; ties, null scores and very long words."""
    rng = np.random.default_rng(8)
    rows = []
    for context in [("a", "b"), ("a", "c"), ("b", "b")]:
        words = {"".join(rng.choice(list("אבg"), rng.integers(1, 7))) for _ in range(150)}
        words |= {"ג" * 3000, "ג" * 3000 + "x", "ד" * 2500}
        rows += [(*context, w, None if rng.random() < 0.05 else round(float(rng.random()), 1)) for w in sorted(words)]
    return rows + [("z", "z", "alone", 0.5)]


def test_a_simulated_typist_gets_the_same_offers(spark):
    rows = made_up_scores()
    scored = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, prob double").repartition(5)
    contexts = {}
    for w1, w2, w3, prob in rows:
        contexts.setdefault((w1, w2), []).append((prob is None, -(prob or 0), w3, prob))
    table, typed = set(), {}
    for (w1, w2), words in contexts.items():
        words.sort()
        for _, _, word, _ in words:
            for n in range(len(word) + 1):
                offered = [w for w in words if w[2].startswith(word[:n])][:3]
                table |= {(w1, w2, word[:n], i + 1, w[2], w[3]) for i, w in enumerate(offered)}
                if word in [w[2] for w in offered]:
                    typed.setdefault((w1, w2, word), n)
    got = [tuple(r) for r in prefix_table(scored).collect()]
    assert len(got) == len(table) and set(got) == table
    assert {(r.w1, r.w2, r.w3): r.letters for r in letters_to_type(scored).collect()} == typed


def test_lookups_give_what_requests_are_answered_with(spark):
    folder = data_dir("sf0.001")
    table = serving.serving_prefix_table(spark, folder)
    contexts = requests.request_contexts(spark, folder).withColumnRenamed("partial", "prefix")
    looked_up = contexts.join(table, ["w1", "w2", "prefix"]).select("request_id", "suggestion_rank", "w3", "prob")
    answered = requests.complete_requests(spark, folder)
    assert looked_up.count() > 0
    assert looked_up.exceptAll(answered).count() == answered.exceptAll(looked_up).count() == 0
    best = table.where("prefix = ''").selectExpr("w1", "w2", "suggestion_rank rank", "w3", "prob")
    top = corpus.top_k_suggestions(spark, folder)
    assert best.exceptAll(top).count() == top.exceptAll(best).count() == 0
