"""The interpolated next-word score.

For a trigram ``w1 w2 w3`` with counts ``n3`` (the trigram), ``n2`` (the pair
``w2 w3``), ``n1`` (the word ``w3``), ``c2`` (the pair ``w1 w2``), ``c1`` (the
word ``w2``) and ``c0`` (three times the corpus total)::

    k(x) = (ln(x + 1) + 1) / (ln(x + 1) + 2)
    prob = k3 * (n3 / c2) + (1 - k3) * k2 * (n2 / c1) + (1 - k3) * (1 - k2) * (n1 / c0)

with ``k2 = k(n2)`` and ``k3 = k(n3)``: the count-dependent smoothing of
Thede and Harper (ACL 1999).  A weight is null when its log argument is not
positive; the score is null when a weight is null or a denominator is zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 9


def weight(count: Column) -> Column:
    """k(x) = (ln(x+1) + 1) / (ln(x+1) + 2); null when x + 1 <= 0."""
    arg = count.cast("double") + 1.0
    lx = F.when(arg > 0, F.log(arg))
    return (lx + 1.0) / (lx + 2.0)


def ratio(num: Column, den: Column) -> Column:
    """num / den in double precision, null for a zero denominator."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def probability(n1: Column, n2: Column, n3: Column,
                c0: Column, c1: Column, c2: Column,
                k2: Column | None = None, k3: Column | None = None) -> Column:
    """The interpolated score of a trigram from its six counts."""
    k2 = weight(n2) if k2 is None else k2
    k3 = weight(n3) if k3 is None else k3
    return (k3 * ratio(n3, c2)
            + (1.0 - k3) * k2 * ratio(n2, c1)
            + (1.0 - k3) * (1.0 - k2) * ratio(n1, c0))


def rounded(prob: Column) -> Column:
    """The score rounded for ranking, so that last-bit float noise between
    engines cannot reorder two candidates."""
    return F.round(prob, SCORE_DECIMALS)
