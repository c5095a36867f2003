import random

import corpus_pipeline


def test_repeated_rows_and_rows_without_an_id(spark, tmp_path):
    rng = random.Random(8)
    own = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    notice = own(36)
    texts = {i: f"{own(64)}\n{notice}" for i in range(30)}
    rows = [*texts.items(), *[(3, texts[3])] * 2, (None, own(80)), (None, own(90))]
    docs = spark.createDataFrame([(i, t, "host") for i, t in rows], "doc_id long, text string, source string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        counts.append(docs.count())
    assert counts == [34, 34, 32, 32, 32]
    assert sorted(r.doc_id for r in docs.where("doc_id is not null").collect()) == list(range(30))


def test_near_copies_share_five_word_shingles(spark):
    rng = random.Random(9)
    words = [f"w{rng.randrange(10 ** 6)}" for _ in range(204)]
    edited = lambda n: " ".join("changed" + w if i % 40 == 20 and i < 40 * n else w for i, w in enumerate(words))
    # Of 200 shingles, 20 and 25 differ: similarities of 0.82 and 0.78.
    for n, kept in ((4, [0]), (5, [0, 1])):
        docs = spark.createDataFrame([(0, " ".join(words)), (1, edited(n))], "doc_id long, text string")
        assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == kept
