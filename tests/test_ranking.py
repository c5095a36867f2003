"""Distributed ranking against a window row_number, with a hot group,
null group keys, NaN scores and 64-bit values."""

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from kbgram.operators.ranking import rank_within_groups, top_k_per_group


def rows(n=6000, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.4 else f"g{rnd.randint(0, 80)}"
        h = rnd.choice(["x", "y", None])
        p = rnd.choice([rnd.random(), float("nan"), None, 0.5])
        out.append((g, h, p, f"w{rnd.randint(0, 30)}", 2**62 + i))
    return out


def test_matches_window_row_number(spark):
    df = spark.createDataFrame(rows(), "a string, b string, p double, w string, big long")
    order = [F.col("p").desc_nulls_last(), F.col("w").asc(), F.col("big").asc()]
    for parts in (1, 3, 7):
        got = rank_within_groups(df, ["a", "b"], order, num_partitions=parts).collect()
        want = df.withColumn("rank", F.row_number().over(Window.partitionBy("a", "b").orderBy(*order))).collect()

        def key(r):
            p = r.p
            return (r.a, r.b, "nan" if p is not None and p != p else p, r.w, r.big, r.rank)

        assert Counter(map(key, got)) == Counter(map(key, want))


def test_global_order_is_kept(spark):
    df = spark.createDataFrame(rows(2000, 5), "a string, b string, p double, w string, big long")
    ranked = rank_within_groups(df.withColumn("_g", F.lit(0)), ["_g"], [F.col("big").asc()], "pos", 4)
    got = [r.big for r in ranked.collect()]
    assert got == sorted(got)
    assert [r.pos for r in ranked.collect()] == list(range(1, len(got) + 1))


def test_ranks_survive_what_is_done_with_the_result(spark):
    df = spark.range(3600).select((F.col("id") % 3).alias("g"), F.hash("id").alias("p"), "id")  # no nullable column
    want = {r.id: r.rank for r in df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("g").orderBy("p", "id"))).collect()}
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            ranked = rank_within_groups(df, ["g"], [F.col("p").asc(), F.col("id").asc()], num_partitions=7)
            for result in (ranked, ranked.coalesce(2), ranked.union(ranked.limit(0))):
                assert {r.id: r.rank for r in result.collect()} == want
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
    assert dict(ranked.dtypes)["rank"] == "bigint"


def test_top_k_matches_full_rank(spark):
    df = spark.createDataFrame(rows(3000, 7), "a string, b string, p double, w string, big long")
    order = [F.col("big").desc()]
    top = top_k_per_group(df, ["a"], order, 3).select("a", "big", "rank").collect()
    full = (rank_within_groups(df, ["a"], order).where(F.col("rank") <= 3)
            .select("a", "big", "rank").collect())
    assert Counter(map(tuple, top)) == Counter(map(tuple, full))
