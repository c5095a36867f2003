"""Approximate statistics checked against exact counts of the same data."""

from pyspark.sql import functions as F

from kbgram.plans import corpus
from tests.conftest import sf_dir


def test_distinct_words_within_two_percent(spark):
    d = sf_dir("0.01")
    est = corpus.approx_distinct_words(spark, d).first()["distinct_words"]
    exact = corpus.unigram_counts(spark, d).count()
    assert abs(est - exact) <= 0.02 * exact


def test_heavy_contexts_bounds(spark):
    d = sf_dir("0.01")
    recs = corpus._surviving(spark, d, ())
    m = recs.agg(F.sum("match_count")).first()[0]
    exact = {(r["w1"], r["w2"]): r["w"] for r in
             recs.groupBy("w1", "w2").agg(F.sum("match_count").alias("w")).collect()}
    got = {(r["w1"], r["w2"]): r["est_weight"] for r in corpus.approx_heavy_contexts(spark, d).collect()}
    for key, w in exact.items():
        if w >= 0.001 * m:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.0005 * m
        assert abs(est - exact[key]) <= 0.0005 * m


def test_heavy_contexts_with_small_partitions(spark):
    """Many partitions with few counters each still meet the bounds."""
    from kbgram.operators.sketches import heavy_contexts
    rows = [("hot", "ctx", 1)] * 3000 + [(f"a{i}", f"b{i % 7}", 1) for i in range(20000)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, match_count long").repartition(16)
    got = {(r["w1"], r["w2"]): r["est_weight"] for r in heavy_contexts(df, share=0.01, counters=400).collect()}
    m = len(rows)
    assert ("hot", "ctx") in got
    assert abs(got[("hot", "ctx")] - 3000) <= 0.005 * m
    assert all(k == ("hot", "ctx") for k in got)


def test_percentiles_rank_error(spark):
    d = sf_dir("0.01")
    values = sorted(r["n3"] for r in corpus.trigram_counts(spark, d).collect())
    n = len(values)
    got = corpus.approx_count_percentiles(spark, d).first()
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99), ("p999", 0.999)):
        v = got[name]
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        target = q * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n
