"""Approximate queries against exact answers computed on the same tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from snaptally.plans import engagement, sketches
from snaptally.sources.tables import read_events


def test_daily_active_users_within_bounds(spark, sf001):
    approx = {r["day"]: r for r in sketches.approx_daily_active_users(spark, sf001).collect()}
    exact = {r["day"]: r for r in engagement.daily_active_users(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    within5 = 0
    for day, e in exact.items():
        a = approx[day]
        assert a["events"] == e["events"]
        err = abs(a["users_approx"] - e["users"])
        if e["users"] <= 100:
            assert err == 0
        assert err <= 0.15 * e["users"]
        within5 += err <= 0.05 * e["users"]
    assert within5 >= 0.95 * len(exact)


def test_resource_unique_users_within_bounds(spark, odd):
    approx = {r["resourceId"]: r for r in sketches.approx_resource_unique_users(spark, odd).collect()}
    exact = {r["resourceId"]: r for r in engagement.resource_unique_users(spark, odd).collect()}
    assert approx.keys() == exact.keys()
    for rid, e in exact.items():
        err = abs(approx[rid]["users_approx"] - e["users"])
        assert approx[rid]["events"] == e["events"]
        assert err == 0 if e["users"] <= 100 else err <= 0.15 * e["users"]


def test_lag_quantiles_rank_error(spark, sf001):
    events = read_events(spark, sf001).where(F.col("eventTime").isNotNull())
    lags = events.select(
        F.to_date("eventProcessingTime").alias("day"),
        F.timestamp_diff("MILLISECOND", "eventTime", "eventProcessingTime").alias("lag"),
    ).toPandas()
    got = {r["day"]: r for r in sketches.approx_arrival_lag_quantiles(spark, sf001).collect()}
    for day, group in lags.groupby("day"):
        values = sorted(group["lag"])
        n = len(values)
        assert got[day]["rows"] == n
        for name, p in (("p50_ms", 0.5), ("p90_ms", 0.9), ("p99_ms", 0.99)):
            value = got[day][name]
            assert value in values
            lo = sum(v < value for v in values) + 1
            hi = sum(v <= value for v in values)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters(spark, sf001):
    events = read_events(spark, sf001).where(F.col("resourceId").isNotNull())
    counts = {r["resourceId"]: r["count"] for r in events.groupBy("resourceId").count().collect()}
    n = sum(counts.values())
    got = {r["resourceId"]: r["events_approx"] for r in sketches.heavy_hitter_resources(spark, sf001).collect()}
    for rid, c in counts.items():
        if c >= 0.01 * n:
            assert rid in got
        if c < 0.009 * n:
            assert rid not in got
    for rid, est in got.items():
        assert abs(est - counts[rid]) <= 0.001 * n


def test_sample_is_reproducible_and_sized(spark, sf001):
    n = read_events(spark, sf001).count()
    a = sketches.sample_events(spark, sf001, fraction=0.05, seed=11)
    b = sketches.sample_events(spark, sf001, fraction=0.05, seed=11)
    rows_a = sorted(map(repr, a.collect()))
    assert rows_a == sorted(map(repr, b.collect()))
    expected = 0.05 * n
    assert abs(len(rows_a) - expected) <= 5 * (n * 0.05 * 0.95) ** 0.5
    assert a.exceptAll(read_events(spark, sf001)).count() == 0
