"""Small hand-checked corpora: pooled counts, malformed lines, stop words,
tokens that sort below punctuation, 64-bit sums, zero counts and stage files."""

from datetime import datetime

import pytest

from kbgram.operators.knowledge_base import CountTables, knowledge_base, surviving_records
from kbgram.operators.parse import accepted_records, rejected_lines
from kbgram.operators.stage_join import orphans, score_stages
from kbgram.sources.stage_files import context_rows, stage_rejects, stage_rows, suffix_rows
from kbgram.sources.tables import GRAM_LINES, STOP_WORDS

T = "\t"


def lines_df(spark, lines):
    ts = datetime(2026, 3, 2)
    rows = [(i, "f.tsv", line, ts) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, GRAM_LINES)


def stops_df(spark, words):
    return spark.createDataFrame([(w, "word", 1) for w in words], STOP_WORDS)


def kb_rows(spark, lines, stops=("*", ".", "של")):
    recs = surviving_records(lines_df(spark, lines), stops_df(spark, list(stops)), ())
    t = CountTables.from_records(recs)
    stats = {(r.w1, r.w2, r.w3): r for r in t.stats().collect()}
    kb = {(r.w1, r.w2, r.w3): r for r in knowledge_base(recs).collect()}
    return stats, kb


GOLDEN = [
    f"red fox runs{T}1990{T}3{T}1{T}1", f"red fox runs{T}1991{T}2{T}1{T}1",
    f"red fox hides{T}1990{T}2{T}1{T}1", f"red fox naps{T}1990{T}2{T}1{T}1",
    f"old fox runs{T}1990{T}4{T}1{T}1", f"fox runs home{T}1990{T}1{T}1{T}1",
    f"go go go{T}1990{T}2{T}1{T}1",
]


def test_golden_corpus(spark):
    stats, kb = kb_rows(spark, GOLDEN)
    expected = {
        ("fox", "runs", "home"): (1, 1, 1, 48, 10, 10, 0.089085039),
        ("go", "go", "go"): (6, 4, 2, 48, 6, 4, 0.505356311),
        ("old", "fox", "runs"): (10, 10, 4, 48, 14, 4, 0.888969279),
        ("red", "fox", "runs"): (10, 10, 5, 48, 14, 9, 0.567076843),
        ("red", "fox", "hides"): (2, 2, 2, 48, 14, 9, 0.186069978),
        ("red", "fox", "naps"): (2, 2, 2, 48, 14, 9, 0.186069978),
    }
    assert set(stats) == set(expected)
    for key, (n1, n2, n3, c0, c1, c2, prob) in expected.items():
        s = stats[key]
        assert (s.n1, s.n2, s.n3, s.c0, s.c1, s.c2) == (n1, n2, n3, c0, c1, c2)
        assert kb[key].prob == pytest.approx(prob, abs=5e-10)
    # ties keep both rows, broken by the next word
    assert kb[("red", "fox", "runs")].rank == 1
    assert kb[("red", "fox", "hides")].rank == 2
    assert kb[("red", "fox", "naps")].rank == 3


def test_counts_do_not_change_when_split_across_years(spark):
    split = GOLDEN + [f"go go go{T}1991{T}0{T}1{T}1"]
    _, a = kb_rows(spark, GOLDEN)
    _, b = kb_rows(spark, split)
    assert {k: round(v.prob, 12) for k, v in a.items()} == {k: round(v.prob, 12) for k, v in b.items()}


def test_malformed_lines(spark):
    cases = [
        (f"a b c{T}1990{T}5{T}1", 5), (f"a b c{T}1990{T}5", "too_few_fields"),
        (f"a b c{T}1990{T}5{T}", "too_few_fields"), (f"a b{T}1990{T}5{T}1", "not_three_words"),
        (f"a b c d{T}1990{T}5{T}1", "not_three_words"), (f"a b c{T}1990{T}x{T}1", "bad_count"),
        (f"a b c{T}1990{T} 5{T}1", "bad_count"), (f"a b c{T}1990{T}5.0{T}1", "bad_count"),
        (f"a b c{T}1990{T}+5{T}1", 5), (f"  a  b c {T}1990{T}5{T}1", 5),
        (f"a b c{T}nope{T}5{T}1", 5), (f"a b c{T}1990{T}-5{T}1", -5),
        (f"a b c{T}1990{T}2147483648{T}1", 2147483648), ("", "too_few_fields"),
        (f"a b c{T}1990{T}99999999999999999999{T}1", "bad_count"),
        (f"a b c{T}1990{T}\u0665{T}1", "bad_count"),  # Arabic-Indic digit
        (f"a\u00a0b c d{T}1990{T}5{T}1", 5),  # a no-break space joins a word
    ]
    df = lines_df(spark, [c[0] for c in cases])
    ok = {r.line_id: r.match_count for r in accepted_records(df).collect()}
    bad = {r.line_id: r.reason for r in rejected_lines(df).collect()}
    for i, (_, want) in enumerate(cases):
        if isinstance(want, int):
            assert ok.get(i) == want, cases[i]
        else:
            assert bad.get(i) == want, cases[i]
    assert len(ok) + len(bad) == len(cases)


def test_hebrew_stop_words(spark):
    boy, ate, apple, bread, book, of = "ילד", "אכל", "תפוח", "לחם", "ספר", "של"
    lines = [f"{boy} {ate} {apple}{T}1990{T}3{T}1", f"{boy} {ate} {bread}{T}1990{T}1{T}1",
             f"{book} {of} {boy}{T}1990{T}9{T}1", f"{boy} {ate} .{T}1990{T}7{T}1"]
    stats, kb = kb_rows(spark, lines)
    assert set(stats) == {(boy, ate, apple), (boy, ate, bread)}
    s = stats[(boy, ate, apple)]
    assert (s.n1, s.n2, s.n3, s.c0, s.c1, s.c2) == (3, 3, 3, 12, 4, 4)
    assert kb[(boy, ate, apple)].prob == pytest.approx(0.706396576, abs=5e-10)
    assert kb[(boy, ate, bread)].prob == pytest.approx(0.227021135, abs=5e-10)


def test_tokens_below_punctuation(spark):
    lines = [f"aa bb cc{T}1990{T}1{T}1", f"$5 dd ee{T}1990{T}4{T}1", f"aa bb %{T}1990{T}2{T}1"]
    _, kb = kb_rows(spark, lines)
    assert kb[("$5", "dd", "ee")].prob == pytest.approx(0.937862972, abs=5e-10)
    assert kb[("aa", "bb", "%")].prob == pytest.approx(0.607151525, abs=5e-10)
    assert kb[("aa", "bb", "cc")].prob == pytest.approx(0.293940993, abs=5e-10)


def test_sums_beyond_32_bits(spark):
    lines = [f"a b c{T}1990{T}2000000000{T}1", f"a b c{T}1991{T}2000000000{T}1"]
    stats, kb = kb_rows(spark, lines)
    s = stats[("a", "b", "c")]
    assert s.c0 == 12_000_000_000
    assert (s.n1, s.n2, s.n3, s.c1, s.c2) == (4_000_000_000,) * 5
    assert kb[("a", "b", "c")].prob == pytest.approx(0.998853088, abs=5e-10)


def test_zero_count_gives_null_score(spark):
    _, kb = kb_rows(spark, [f"a b c{T}1990{T}0{T}1", f"d e f{T}1990{T}1{T}1"])
    assert kb[("a", "b", "c")].prob is None
    assert kb[("d", "e", "f")].prob == pytest.approx(0.908084540, abs=5e-10)


def test_stage_files(spark):
    lines = ["red fox runs\t14, 9, 5", "red fox runs\t48, 10, 10, 5", "old fox runs\t14, 4, 4",
             "go go go\t48, 6, 4, 2", "fox runs home\t10, 10", "no tab here",
             "a b c\tnull, 1, 2, 3", "a b\t1, 2, 3", "x y z\t1 ,2,  3", "x y z\t1, 2, 3"]
    df = spark.createDataFrame([(i, "context", "part-r-00000", l) for i, l in enumerate(lines)],
                               "line_id long, folder string, file_name string, line string")
    ctx, suf = context_rows(df, keep=()), suffix_rows(df, keep=())
    assert ctx.count() == 4 and suf.count() == 2
    reasons = {r.line_id: r.reason for r in stage_rejects(df).collect()}
    assert reasons == {4: "bad_value_count", 5: "no_tab", 6: "bad_number", 7: "not_three_words"}
    scored = score_stages(stage_rows(df)).collect()
    assert [(r.w1, r.w2, r.w3) for r in scored] == [("red", "fox", "runs")]
    assert scored[0].prob == pytest.approx(0.567076843, abs=5e-10)
    issues = {(r.w1, r.w2, r.w3): r.issue for r in orphans(stage_rows(df)).collect()}
    assert issues == {("old", "fox", "runs"): "context_only", ("go", "go", "go"): "suffix_only",
                      ("x", "y", "z"): "context_only"}
