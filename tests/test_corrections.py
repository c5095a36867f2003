"""Near words against a plain list of everything that one slip can make."""

import numpy as np

from kbgram.operators.corrections import corrections


def one_slip(word, letters):
    """All words one slip away from ``word``."""
    made = set()
    for i in range(len(word) + 1):
        made |= {word[:i] + c + word[i:] for c in letters}
        if i < len(word):
            made.add(word[:i] + word[i + 1:])
            made |= {word[:i] + c + word[i + 1:] for c in letters}
        if i + 1 < len(word):
            made.add(word[:i] + word[i + 1] + word[i] + word[i + 2:])
    return made - {word}


def test_corrections_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    letters = "abא𝄞"

    def words(n):
        return {"".join(rng.choice(list(letters), rng.integers(1, 7))) for _ in range(n)}

    known = {w: int(rng.integers(-3, 30)) for w in sorted(words(150))} | {"b" * 3000: 5}
    stops = words(30)
    typed = [(i, *rng.choice(sorted(words(300)), 2).tolist()) for i in range(400)]
    typed += [(900, "a" * 40, "a" * 40), (901, None, None), (902, "b" * 1500 + "a" + "b" * 1500, "b" * 2999)]
    expected = {}
    for _, a, b in typed:
        for word in {a, b} - {None} - set(known) - stops:
            near = [w for w in one_slip(word, letters) if w in known]
            if near:
                best = min(near, key=lambda w: (-known[w], w.encode()))
                expected[word] = (best, expected.get(word, (0, 0))[1] + 1)
    got = corrections(
        spark.createDataFrame(typed, "id long, w1 string, w2 string"),
        spark.createDataFrame(list(known.items()), "w string, n long"),
        spark.createDataFrame([(w,) for w in [*stops, None]], "word string")).collect()
    assert len(got) == len(expected) > 50
    assert {r.word: (r.correction, r.requests) for r in got} == expected
