"""Operators checked against brute-force versions on small inputs built here."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from snaptally.operators.decay import decayed_scores
from snaptally.operators.percentiles import nearest_rank_percentiles
from snaptally.operators.sessions import sessionize


def test_decay_across_epochs(spark):
    start = dt.date(2020, 1, 1)
    counts = [("r", start + dt.timedelta(days=d), (d * 7) % 5 + 1) for d in range(0, 700, 3)]
    counts.append(("s", start + dt.timedelta(days=690), 4))
    df = spark.createDataFrame(counts, "resourceId string, day date, n long")
    last = spark.createDataFrame([(start + dt.timedelta(days=699),)], "last_day date")
    got = {(r["resourceId"], r["day"]): r["score"] for r in decayed_scores(df, last).collect()}
    by_key = {(r, d): n for r, d, n in counts}
    for rid in ("r", "s"):
        first = min(d for r, d, _ in counts if r == rid)
        score = 0.0
        day = first
        while day <= start + dt.timedelta(days=699):
            score = by_key.get((rid, day), 0) + 0.5 * score
            assert abs(got[(rid, day)] - score) <= 1e-9 * max(1.0, score)
            day += dt.timedelta(days=1)


@pytest.mark.parametrize("sub_buckets", [1, 16])
def test_nearest_rank_percentiles(spark, sub_buckets):
    rng = random.Random(5)
    values = [("g", rng.randrange(-50, 500)) for _ in range(997)] + [("h", 7)]
    # wide magnitudes with many repeats, negatives and zero
    values += [("w", rng.choice([-(10**15), -3, 0, 0, 1, 2**40, 2**40 + 1, 10**17])) for _ in range(300)]
    values += [(None, rng.randrange(-5, 5)) for _ in range(50)]  # null group key
    values += [("n", None)]  # only nulls: no row
    df = spark.createDataFrame(values, "g string, v long")
    percentiles = {"p1": 0.01, "p50": 0.5, "p57": 0.57, "p99": 0.99, "p100": 1.0}
    got = {
        r["g"]: r
        for r in nearest_rank_percentiles(df, ["g"], "v", percentiles, sub_buckets).collect()
    }
    assert set(got) == {"g", "h", "w", None}
    for group in got:
        vs = sorted(v for g, v in values if g == group and v is not None)
        for name, p in percentiles.items():
            k = -(-len(vs) * round(p * 100) // 100)
            assert got[group][name] == vs[k - 1], (group, name)


def test_sessions_chain_across_chunks(spark):
    base = dt.datetime(2024, 1, 1, 22, 40)
    # a bot active every 20 minutes through midnight and several hours: one session
    rows = [("bot", base + dt.timedelta(minutes=20 * i), f"r{i % 3}") for i in range(20)]
    rows += [("u", base, "a"), ("u", base, "a"), ("u", base + dt.timedelta(minutes=31), None)]
    df = spark.createDataFrame(rows, "userId string, ts timestamp_ntz, resourceId string")
    got = sorted(tuple(r) for r in sessionize(df, "userId", "ts", "30 minutes", "resourceId").collect())
    assert got == [
        ("bot", base, base + dt.timedelta(minutes=20 * 19), 20, 3),
        ("u", base, base, 2, 1),
        ("u", base + dt.timedelta(minutes=31), base + dt.timedelta(minutes=31), 1, 0),
    ]
