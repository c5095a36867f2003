"""Typing bursts against a sequential model, with gaps of exactly 30 s,
equal timestamps, null text and one very active session."""

import random
from datetime import datetime, timedelta

from kbgram.streaming.request_streams import typing_bursts


def model(rows):
    out = []
    by_session = {}
    for r in rows:
        by_session.setdefault(r[1], []).append(r)
    for sid, rs in by_session.items():
        rs = sorted(rs, key=lambda r: (r[2], r[0]))
        burst = [rs[0]]
        for prev, cur in zip(rs, rs[1:]):
            if cur[2] - prev[2] >= timedelta(seconds=30):
                out.append(burst)
                burst = []
            burst.append(cur)
        out.append(burst)
    return {(b[0][1], b[0][2], b[-1][2] + timedelta(seconds=30), len(b), b[-1][3]) for b in out}


def test_bursts_match_sequential_model(spark):
    rnd = random.Random(9)
    t0 = datetime(2026, 3, 2)
    rows, rid = [], 0
    for sid in range(1, 6):
        t = t0
        for _ in range(400 if sid == 1 else 40):
            t += timedelta(seconds=rnd.choice([0, 1, 29.999999, 30, 31, 5, 120]))
            rid += 1
            rows.append((rid, sid, t, rnd.choice(["a", "a b", None, "c "])))
    df = spark.createDataFrame(rows, "request_id long, session_id long, requested_at timestamp, typed string")
    got = {tuple(r) for r in typing_bursts(df).collect()}
    assert got == model(rows)
