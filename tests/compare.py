"""Order-insensitive comparison of a Spark result with expected rows."""

import math
from collections import Counter


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits=9):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_rows, expected_rows, digits=9):
    got = normalise(spark_rows, digits)
    exp = normalise(expected_rows, digits)
    if got != exp:
        missing = list((exp - got).elements())[:5]
        extra = list((got - exp).elements())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(exp.values())}; "
                             f"missing {missing}; extra {extra}")
