"""Line rules against a plain-Python model of the corpus and stage formats,
on randomly generated lines full of odd characters."""

import random
import re

from kbgram.operators.parse import accepted_records, rejected_lines
from kbgram.sources.stage_files import context_rows, stage_rejects, suffix_rows
from kbgram.sources.scored_files import scored_rejects, scored_rows
from tests.test_golden import lines_df

PIECES = ["a", "b", "ילד", "אָב", "5", "+5", "-5", "05", " 5", "5.0", "1e3", "x", "٥", " ",
          "‏", " ", "  ", "\t", "\n", "\r", "\x0b", "\x0c", "\x00", ",", ", ", "NaN", "Infinity",
          "-Infinity", "99999999999999999999", "9223372036854775807", "9223372036854775808", "."]
WS = re.compile(r"[^ \t\n\x0b\x0c\r]+")
INT = re.compile(r"[+-]?[0-9]+")
DBL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity")


def random_lines(seed, n=1500):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        parts = [rnd.choice(PIECES) for _ in range(rnd.randint(0, 12))]
        if rnd.random() < 0.5:
            parts = [" ".join(rnd.choice(["a", "b", "c", "ילד"]) for _ in range(rnd.randint(2, 4))),
                     "\t", "1990", "\t", rnd.choice(PIECES), "\t", "1"] + parts
        out.append("".join(parts))
    return out


def int64(text):
    if INT.fullmatch(text) is None:
        return None
    v = int(text)
    return v if -2**63 <= v < 2**63 else None


def model_corpus(line):
    s = line.strip("".join(chr(c) for c in range(33)))
    f = s.split("\t")
    if len(f) < 4:
        return "too_few_fields"
    count = int64(f[2])
    if count is None:
        return "bad_count"
    words = WS.findall(f[0])
    if len(words) != 3:
        return "not_three_words"
    return (*words, f[1], count)


def test_corpus_lines_match_model(spark):
    lines = random_lines(11)
    df = lines_df(spark, lines)
    ok = {r.line_id: (r.w1, r.w2, r.w3, r.year, r.match_count) for r in accepted_records(df).collect()}
    bad = {r.line_id: r.reason for r in rejected_lines(df).collect()}
    for i, line in enumerate(lines):
        want = model_corpus(line)
        got = ok.get(i, bad.get(i))
        assert got == want, repr(line)


def model_stage(line):
    if "\t" not in line:
        return "no_tab"
    key, values = line.split("\t", 1)
    words = WS.findall(key)
    if len(words) != 3:
        return "not_three_words"
    items = values.split(",")
    if len(items) not in (3, 4):
        return "bad_value_count"
    nums = [int64(x.strip(" ")) for x in items]
    if any(v is None for v in nums):
        return "bad_number"
    return (*words, *nums)


def test_stage_lines_match_model(spark):
    rnd = random.Random(5)
    lines = []
    for line in random_lines(12, 1000):
        key = " ".join(rnd.choice(["a", "b", "ילד", " "]) for _ in range(rnd.randint(2, 4)))
        vals = ",".join(rnd.choice(PIECES + ["1", " 2 ", "3"]) for _ in range(rnd.randint(2, 5)))
        lines.append(rnd.choice([line, f"{key}\t{vals}", key + vals]))
    df = spark.createDataFrame([(i, "context", "f", l) for i, l in enumerate(lines)],
                               "line_id long, folder string, file_name string, line string")
    got = {r.line_id: (r.w1, r.w2, r.w3, r.c1, r.c2, r.n3) for r in context_rows(df).collect()}
    got.update({r.line_id: (r.w1, r.w2, r.w3, r.c0, r.n1, r.n2, r.n3) for r in suffix_rows(df).collect()})
    got.update({r.line_id: r.reason for r in stage_rejects(df).collect()})
    for i, line in enumerate(lines):
        assert got[i] == model_stage(line), repr(line)


def test_scored_lines_match_model(spark):
    rnd = random.Random(7)
    lines = []
    for _ in range(1000):
        fields = [rnd.choice(["a", "b", "ילד"]) for _ in range(rnd.randint(2, 4))]
        score = rnd.choice(PIECES + ["0.25", "1.0", "3.5E-5", "-.5", "1.", "1e", "0,5"])
        lines.append(" ".join(fields) + rnd.choice(["\t", " ", "\t\t", ""]) + score + rnd.choice(["", "\t", " "]))
    df = spark.createDataFrame([(i, "f", l) for i, l in enumerate(lines)],
                               "line_id long, file_name string, line string")
    ok = {r.line_id: r for r in scored_rows(df).collect()}
    bad = {r.line_id: r.reason for r in scored_rejects(df).collect()}
    for i, line in enumerate(lines):
        f = WS.findall(line)
        if len(f) != 4:
            assert bad.get(i) == "field_count", repr(line)
        elif DBL.fullmatch(f[3]) is None:
            assert bad.get(i) == "bad_score", repr(line)
        else:
            r = ok[i]
            assert (r.w1, r.w2, r.w3) == tuple(f[:3])
            want = float(f[3])
            assert (r.prob != r.prob and want != want) or r.prob == want, repr(line)
