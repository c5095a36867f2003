"""Streams over folders that files land in."""

import datetime as dt

from kbgram.sources.tables import GRAM_LINES
from kbgram.streaming import corpus_streams as cs

LANDED = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_a_batch_takes_all_landed_files(spark, tmp_path):
    """Otherwise the knowledge base would be rebuilt once per file."""
    for n in range(3):
        rows = [(n, "f", f"a b c{n}\t1990\t2\t1", LANDED)]
        spark.createDataFrame(rows, GRAM_LINES).coalesce(1).write.parquet(f"{tmp_path}/in/file-{n}")
    stops = spark.createDataFrame([], "word string")
    cs.start_knowledge_base(cs.corpus_stream(spark, f"{tmp_path}/in/file-*"), stops, f"{tmp_path}/out",
                            f"{tmp_path}/state", available_now=True).awaitTermination()
    assert [p.name for p in (tmp_path / "out" / "kb").iterdir()] == ["batch=0"]
    assert {r.w3 for r in cs.read_knowledge_base(spark, f"{tmp_path}/out").collect()} == {"c0", "c1", "c2"}
