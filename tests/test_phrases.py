"""Two-word continuations where rounding makes equal scores of different probabilities."""

import math
import random

import pytest

from kbgram.operators.requests import phrase_completions


@pytest.mark.parametrize("sign", [1, -1])
def test_ties_made_by_rounding_go_by_word(spark, sign):
    rng, rows, want = random.Random(3), [], {}
    for c in range(150):
        w1, w2, x = f"a{c}", f"b{c}", f"x{c}"
        p1, p2 = sign * rng.uniform(0.1, 1), rng.uniform(0.1, 1)
        near = [p2, math.nextafter(p2, 2), math.nextafter(p2, 0)]
        second = {f"y{k}": rng.choice(near) for k in rng.sample(range(100), 12)}
        rows += [(w1, w2, x, p1), *((w2, x, y, p) for y, p in second.items())]
        want[w1] = sorted(second, key=lambda y: (-(p1 * second[y]), y))[:3]
    scored = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, prob double")
    contexts = spark.createDataFrame([(f"a{c}", f"b{c}") for c in range(150)] + [(None, None)], "w1 string, w2 string")
    got = phrase_completions(contexts, scored).orderBy("w1", "rank").collect()
    assert {w1: [r.y for r in got if r.w1 == w1] for w1 in want} == want
