import random

from pyspark.sql import functions as F

from kbgram.llm.minhash import near_duplicates
from tests.llm.brute import near_duplicate_components


def found(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("kept", F.lit("x"))
    return {r.doc_id: r for r in near_duplicates(docs).collect()}


def check(spark, texts):
    components, sizes = near_duplicate_components(texts)
    rows = found(spark, texts)
    assert {i: r.component_id for i, r in rows.items()} == components
    assert {i: r.n_shingles for i, r in rows.items()} == sizes
    assert all(r.kept == (r.component_id == i) for i, r in rows.items())


def test_edited_copies_match_brute_force(spark):
    rng = random.Random(3)
    texts = {}
    for _ in range(25):
        base = [rng.choice("abcdefghij") * rng.randint(1, 5) for _ in range(rng.randint(3, 160))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(99)}"
            texts[rng.randrange(1 << 40)] = rng.choice([" ", "\n", " \t "]).join(copy)
    check(spark, texts)


def test_odd_texts(spark):
    check(spark, {1: None, 2: "", 3: " \n\t", 4: "One two", 5: "one\x0btwo ", 6: "one two three four", 7: "x" * 300_000,
                  8: "x" * 300_000, 9: "é ß É", 10: "É ß É", 11: "w " * 50_000, 12: "w w w w"})


def test_empty_table_and_null_id(spark):
    assert found(spark, {}) == {}
    rows = near_duplicates(spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b c d")],
                                                 "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (3, 3, True), (3, 3, True)]
