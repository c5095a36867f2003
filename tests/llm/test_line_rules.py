import random
import re
from collections import Counter

from kbgram.llm.line_rules import apply_rules, judge_documents, text_statistics
from tests.llm.brute import WORD, words


def statistics(text):
    w, lines = words(text), [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = Counter(zip(w, w[1:], w[2:]))
    repeated = {i + k for i, run in enumerate(zip(w, w[1:], w[2:])) if runs[run] > 1 for k in range(3)}
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", "\n\n", "a", "a a a a", "a b c\na b c", "é\u00a0é # <b>", "x " * 20_000]
    texts += ["".join(rng.choice(["a", "b", "é", "#", " ", " ", "\n", "\t", "\x0b", "cd"]) for _ in range(rng.randint(1, 400)))
              for _ in range(150)]
    rows = text_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {i: statistics(t) for i, t in enumerate(texts)}


def test_boilerplate_goes_and_copies_stay(spark):
    rng = random.Random(5)
    own = lambda n=60: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    notice = "Made-up notice number 7: " + own(40)
    page, menu = own(), [own(30) for _ in range(6)]
    texts = [f"{own()}\n{notice}\n{own()}" for _ in range(40)] + [page + "\n" + own(5)] + [page] * 40
    texts += ["\n".join([*menu, own(9)]) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "host", 1) for i, t in enumerate(texts)], "doc_id int, text string, source string, h int")
    kept = {r.doc_id for r in judge_documents(docs).where("kept").collect()}
    assert kept == set(range(81))
    clean = {r.doc_id: r.text for r in apply_rules(docs).collect()}
    assert clean == {i: t.replace(notice + "\n", "") for i, t in enumerate(texts) if i < 81}
    assert judge_documents(docs.limit(0)).count() == 0


def test_limit_does_not_grow_with_the_host(spark):
    rng = random.Random(6)
    own = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60))
    texts = [own() + "\nshared notice" * (i < 25) for i in range(3000)]
    docs = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id int, text string, source string")
    assert {r.doc_id for r in judge_documents(docs).where("boilerplate > 0").collect()} == set(range(25))


def test_every_shared_line_is_found(spark):
    rng = random.Random(7)
    own = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    rows = []
    for host in range(8):
        menu, page = [own(2) for _ in range(10 + host)], own(80)
        rows += [("\n".join([*menu, own(80)]), f"host{host}") for _ in range(100)] + [("\n".join([*menu, page]), f"host{host}")] * 40
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id int, text string, source string")
    found = {r.doc_id: len(r.lines or []) for r in judge_documents(docs).collect()}
    assert found == {i: 10 + i // 140 for i in range(len(rows))}


def test_columns_of_any_name_stay(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, "host", 5, "x"), (2, "few words", "host", 6, "y")],
                                 "doc_id long, text string, source string, _lines int, _key string")
    assert [tuple(r) for r in apply_rules(docs).collect()] == [(1, text, "host", 5, "x")]
