"""Jobs without reference SQL: round trips, laws and brute-force checks."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from kbgram.operators.reports import require_valid_counts
from kbgram.plans import corpus, staged
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_write_stage_files_round_trip(spark):
    d = data_dir("sf0.01")
    back = staged.write_stage_files(spark, d)
    ctx = corpus.context_count_job(spark, d).select(
        F.lit("context").alias("side"), "w1", "w2", "w3", F.lit(None).cast("bigint").alias("c0"),
        "c1", "c2", F.lit(None).cast("bigint").alias("n1"), F.lit(None).cast("bigint").alias("n2"), "n3")
    suf = corpus.suffix_count_job(spark, d).select(
        F.lit("suffix").alias("side"), "w1", "w2", "w3", "c0", F.lit(None).cast("bigint").alias("c1"),
        F.lit(None).cast("bigint").alias("c2"), "n1", "n2", "n3")
    assert_same_rows(back.collect(), ctx.unionByName(suf).collect())


def test_sampled_knowledge_base_laws(spark):
    d = data_dir("sf0.01")
    sample = corpus.sampled_knowledge_base(spark, d)
    full = corpus.build_knowledge_base(spark, d)
    again = corpus.sampled_knowledge_base(spark, d)
    n_sample, n_full = sample.count(), full.count()
    assert 0 < n_sample < n_full
    assert sample.join(full, ["w1", "w2", "w3"], "left_anti").count() == 0
    assert sample.select("w1", "w2", "w3").exceptAll(again.select("w1", "w2", "w3")).count() == 0
    ranks = sample.groupBy("w1", "w2").agg(F.count("*").alias("n"), F.max("rank").alias("m"))
    assert ranks.where(F.col("n") != F.col("m")).count() == 0


def test_validate_counts_fails_on_broken_laws(spark):
    report = spark.createDataFrame([("unigram_sum", 0), ("n3_le_c2", 2), ("null_prob", 5)],
                                   "check string, violations long")
    with pytest.raises(ValueError):
        require_valid_counts(report)
    ok = spark.createDataFrame([("unigram_sum", 0), ("null_prob", 5)], "check string, violations long")
    assert require_valid_counts(ok) is ok
