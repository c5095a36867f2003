"""Held-out accuracy of the trained models on invented texts."""

import random

import numpy as np

from kbgram.llm.embeddings import similar_vectors
from kbgram.llm.language import fit_languages, identify_languages
from kbgram.llm.quality import FactorisationMachine, drop_low_scores, fit_quality, score_quality
from kbgram.llm.urls import host_and_path, judge_urls
from tests.llm.brute import components

ODD = [(900, None), (901, ""), (902, "123 ..."), (903, "ab " * 40_000)]


def test_languages(spark):
    rng, parts = random.Random(1), {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "pf", "eng", "ür"], "cc": ["eau", "oi", "ç", "re"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(rng.randint(2, 60))), lang)
            for i, lang in enumerate(rng.choices(list(parts), k=600))]
    docs = spark.createDataFrame(rows + [(i, t, None) for i, t in ODD], "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 400"))
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows[400:]]) > 0.98
    assert all(got[i].lang_pred == "und" for i in (900, 901, 902)) and all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in identify_languages(docs, fit_languages(docs.limit(0))).collect()} == {"und"}


def test_quality(spark):
    rng = random.Random(2)
    good = lambda: " ".join(f"word{rng.randrange(500)}" for _ in range(80)) + "."
    bad = lambda: rng.choice(["buy*** now&&& ", "ha ha ha ha "]) * rng.randint(5, 30)
    rows = [(i, good() if i % 3 else bad()) for i in range(900)]
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert np.mean([(got[i] > 0.5) == (i % 3 > 0) for i in range(600, 900)]) > 0.98
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == 904
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_linear_time_score_equals_the_sum_over_pairs():
    rng = np.random.default_rng(4)
    model = FactorisationMachine(50)
    model.bias, model.table = np.float32(0.3), rng.normal(0, 0.5, model.table.shape).astype(np.float32)
    rows = [(rng.choice(50, n, replace=False), rng.random(n).astype(np.float32)) for n in (1, 2, 7, 30)]
    margins = [0.3 + sum(float(model.table[i, 0] * v) for i, v in zip(*row))
               + sum(float(model.table[i, 1:] @ model.table[j, 1:] * v * w) for a, (i, v) in enumerate(zip(*row)) for j, w in list(zip(*row))[:a])
               for row in rows]
    index, value = (np.concatenate([row[k] for row in rows]) for k in (0, 1))
    got = model.score(index, value, np.cumsum([0] + [len(row[0]) for row in rows]))
    assert np.allclose(got, 1 / (1 + np.exp(-np.array(margins))), atol=1e-4)


def test_columns_of_any_name_stay(spark):
    rows = [(1, "some words", 5, 6), (2, None, 7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _n_chars int, _N_CHARS_ int")
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert sorted(map(tuple, drop_low_scores(docs, model, 0.5).collect())) == rows
    assert drop_low_scores(docs.limit(0), model, 0.5).count() == 0
    pages = spark.createDataFrame([("a://b.net/c", 3)], "url string, _buckets int")
    found = judge_urls(pages, [("net/", "block")])
    assert found.first()._buckets == 3 and judge_urls(pages.limit(0), []).count() == 0


def test_urls(spark):
    rows = [("http://A.Example.NET/en/x?q", "example.net/en/", "allow"), ("https://example.net/de/", "net/", "block"),
            ("ftp://notexample.net/en/", "net/", "block"), ("https://free-casino.example/slots", None, "block"),
            ("https://www.library.example/en/12.html", None, "allow"), ("no host", None, "allow"), (None, None, "allow"), ("", None, "allow")]
    pages = spark.createDataFrame([(i, r[0], "x") for i, r in enumerate(rows)], "page_id int, url string, host string")
    got = judge_urls(pages, [("net/", "block"), ("example.net/en/", "allow")]).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [r[1:] for r in rows]
    parts = spark.createDataFrame([("x://Ho.ST:8/a/b#c?d",), ("a://b?c://d/e",)], "url string").select(*host_and_path("url")).collect()
    assert [tuple(r) for r in parts] == [("ho.st:8", "/a/b"), ("b", "")]


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 16))
    near = base[rng.integers(0, 60, 500)] + rng.normal(size=(500, 16)) * rng.choice([0, 0.05, 0.15], (500, 1))
    x = np.concatenate((base, near)).astype(np.float32)
    label = rng.integers(0, 2, len(x))
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows += [(5000 + i, v, 1) for i, v in enumerate(odd)] + [(6000, x[0].tolist(), None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    i, j = np.nonzero(np.triu((unit @ unit.T >= 0.98) & (label[:, None] == label), 1))
    got = {r.vec_id: r for r in similar_vectors(vectors).collect()}
    want = np.bincount(i, minlength=len(x)) + np.bincount(j, minlength=len(x))
    links = np.array([got[k].n_links for k in range(len(x))])
    assert (links <= want).all() and links.sum() >= 0.98 * want.sum() > 0
    group = components(range(len(x)), zip(i.tolist(), j.tolist()))
    assert np.mean([got[k].component_id == group[k] for k in range(len(x))]) > 0.98
    assert all(got[k].n_links == 0 and got[k].kept for k in [*range(5000, 5006), 6000])


def test_vectors_of_every_length_are_compared(spark):
    short = [[1.0, 2.0, 3.0], [1.0, 2.0, 3.01], [3.0, -1.0, 0.0], [2.0], [5.0], [-5.0], [1.0] * 40, [1.0] * 39 + [1.01], [1.0] * 39]
    rows = [(i, v, 1) for i, v in enumerate(short)] + [(100 + i, [float(i == j) for j in range(4)], 1) for i in range(4)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(vectors).collect()}
    linked = {0: (1, 0), 1: (1, 0), 3: (1, 3), 4: (1, 3), 6: (1, 6), 7: (1, 6)}
    assert got == {i: linked.get(i, (0, i)) for i, _, _ in rows}
    only = {r.vec_id: r.n_links for r in similar_vectors(vectors.where("vec_id in (3, 4, 5)")).collect()}
    assert only == {3: 1, 4: 1, 5: 0}
    assert similar_vectors(vectors.limit(0)).count() == 0
