"""Tables written by micro-batches, some of which run twice."""

from kbgram.streaming import batches
from kbgram.streaming import corpus_streams as cs


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_batch_that_runs_twice_counts_once(spark, tmp_path):
    root = str(tmp_path / "t")
    one = spark.createDataFrame([(1, "a")], "x int, y string")
    assert rows(batches.write_batch(one, root, 0)) == [(1, "a")]
    batches.write_batch(one.limit(0), root, 1)
    batches.write_batch(spark.createDataFrame([(2, "b"), (3, "c")], "x int, y string"), root, 1)
    assert rows(batches.read_batches(spark, root)) == [(1, "a", 0), (2, "b", 1), (3, "c", 1)]
    assert rows(batches.read_last_batch(spark, root)) == [(2, "b"), (3, "c")]
    batches.write_batch(one, root, 1)
    assert rows(batches.read_batches(spark, root)) == [(1, "a", 0), (1, "a", 1)]
    assert rows(batches.read_last_batch(spark, root)) == [(1, "a")]


def test_batches_named_by_text_add_to_counts(spark, tmp_path):
    root = str(tmp_path / "counts")
    stops = spark.createDataFrame([("x",)], "word string")
    lines = [spark.createDataFrame([(f"{t}\t1990\t{n}\t1\t1",) for t, n in part], "line string")
             for part in ([("a b c", 2), ("a x c", 9)], [("a b c", 5), ("b b b", 1)])]
    cs.upsert_counts(root, "one/part@2026-03-02T00:00:00+00:00", lines[0], stops)
    for _ in range(2):
        cs.upsert_counts(root, "two=part@2026-03-02T00:00:00+00:00", lines[1], stops)
    assert rows(cs.read_trigram_counts(spark, root)) == [("a", "b", "c", 7), ("b", "b", "b", 1)]
