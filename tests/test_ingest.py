"""The corpus store under repeated landings, and corpus lines written from documents."""

from pyspark.sql import functions as F

from kbgram.operators.corpus_store import ACCEPTED, REDELIVERED, REJECTED, read_corpus_store, write_corpus_store
from kbgram.operators.documents import corpus_lines, counts_of_lines, document_trigrams
from kbgram.operators.parse import accepted_records
from kbgram.session import new_run_folder
from kbgram.sources.tables import read_table
from tests.conftest import data_dir


def store(spark, lines):
    path = new_run_folder(spark, "test-store")
    write_corpus_store(lines, path)
    return {outcome: read_corpus_store(spark, path, outcome) for outcome in (ACCEPTED, REJECTED, REDELIVERED)}


def same_rows(a, b):
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_landing_a_part_again_changes_no_record(spark):
    lines = read_table(spark, data_dir("sf0.001"), "gram_lines")
    first = store(spark, lines)
    ids = first[ACCEPTED].select("line_id").unionByName(first[REJECTED].select("line_id")).unionByName(first[REDELIVERED].select("line_id"))
    assert same_rows(ids, lines.select("line_id"))
    assert first[REJECTED].count() > 0
    assert {r.reason for r in first[REJECTED].select("reason").distinct().collect()} <= {"too_few_fields", "bad_count", "not_three_words"}
    last, top = lines.agg(F.max("landed_at"), F.max("line_id")).first()
    again = (lines.where("line_id % 3 = 0").withColumn("line_id", F.col("line_id") + top + 1)
             .withColumn("landed_at", F.lit(last) + F.expr("interval 1 day")))
    second = store(spark, lines.unionByName(again))
    assert same_rows(first[ACCEPTED], second[ACCEPTED]) and same_rows(first[REJECTED], second[REJECTED])
    assert second[REDELIVERED].count() == first[REDELIVERED].count() + again.count()


def test_repeats_of_one_landing_stay_and_other_files_do_not_matter(spark):
    line = "a b c\t1990\t5\t1\t1"
    rows = [(1, "x", line, 1), (2, "x", line, 1), (3, "x", line, 2), (4, "y", line, 2), (5, "y", "bad", 3), (6, "y", "bad", 4), (7, "y", line, 2)]
    lines = spark.createDataFrame(rows, "line_id long, src_file string, line string, at long").withColumn("landed_at", F.timestamp_seconds("at")).drop("at")
    got = {outcome: sorted(r.line_id for r in df.collect()) for outcome, df in store(spark, lines).items()}
    assert got == {ACCEPTED: [1, 2, 4, 7], REJECTED: [5], REDELIVERED: [3, 6]}


def test_written_document_lines_are_accepted_corpus_lines(spark):
    docs = spark.createDataFrame([
        (1, "Don't stop,\nנִקּוּד ‏b c\x07d ½ 𝄞 — e f"), (2, "a a a a"), (3, "a a a"), (4, None), (5, ""), (6, "one two"), (7, "a a a")], "doc_id long, text string")
    grams = document_trigrams(docs)
    path = new_run_folder(spark, "test-lines")
    corpus_lines(grams).write.text(path)
    records = accepted_records(spark.read.text(path), keep=(), line_col="value")
    assert same_rows(records.select("w1", "w2", "w3", "match_count"), grams.drop("volume_count"))
    found = {(r.w1, r.w2, r.w3): (r.match_count, r.volume_count) for r in grams.collect()}
    assert found["a", "a", "a"] == (4, 3)
    for words in [("Don", "'", "t"), (",", "נִקּוּד", "‏b"), ("‏b", "c", "d"), ("½", "𝄞", "—"), ("—", "e", "f")]:
        assert found[words] == (1, 1)


def test_documents_are_counted_with_one_shuffle_of_trigrams(spark):
    docs = spark.createDataFrame([(1, "a b c a b c"), (1, "a b c"), (None, "a b c"), (2, "b c d")], "doc_id long, text string")
    grams = document_trigrams(docs)
    assert {tuple(r) for r in grams.collect()} == {
        ("a", "b", "c", 4, 1), ("b", "c", "a", 1, 1), ("c", "a", "b", 1, 1), ("b", "c", "d", 1, 1)}
    assert same_rows(counts_of_lines(corpus_lines(grams)), grams)
    shuffles = [x for x in grams._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].splitlines() if "Exchange hash" in x]
    assert sum("gram" in x for x in shuffles) == 1 and len(shuffles) == 2
