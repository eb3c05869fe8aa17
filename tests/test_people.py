"""Linked accounts, weekly growth and return forecasts on made-up profiles and events."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snaptally.plans import people
from snaptally.schemas import TABLES
from snaptally.sources.tables import read_events, read_resources


def users_folder(spark, folder, rows):
    spark.createDataFrame(rows, TABLES["app_users"]).write.mode("overwrite").parquet(f"{folder}/app_users.parquet")
    return folder


def linked(spark, folder, rows):
    table = people.linked_user_accounts(spark, users_folder(spark, folder, rows))
    return {r.userId: (r.personId, r.accounts) for r in table.collect()}


def test_long_chains_and_common_addresses(spark, scratch):
    chain = [(f"c{i:04}", None, mail, None) for i in range(1000) for mail in (f"{i}@x.test", f" {i + 1}@X.test\n")]
    crowd = [(f"d{i:04}", None, "Everyone@x.test", 5) for i in range(1000)]
    alone = [("é", None, "no address", None), ("é", None, None, None), ("z", "a", "z@x.test", 1), (None, None, "z@x.test", 1)]
    got = linked(spark, scratch, chain + crowd + alone)
    want = {f"c{i:04}": ("c0000", 1000) for i in range(1000)} | {f"d{i:04}": ("d0000", 1000) for i in range(1000)}
    assert got == want | {"é": ("é", 1), "z": ("z", 1)}


def test_no_users(spark, scratch):
    assert linked(spark, scratch, []) == {}


def events_folder(spark, folder, visits):
    """Events of (user, day); the other columns are made up."""
    rows = [("e", None, dt.datetime(2026, 9, 1) + dt.timedelta(days=day, hours=5), "r", user, "DE") for user, day in visits]
    spark.createDataFrame(rows, TABLES["resource_events"]).write.mode("overwrite").parquet(f"{folder}/resource_events.parquet")
    return folder


def test_weekly_growth_adds_up(spark, sf001, scratch):
    # Days 6, 13, 20 and 27 are Mondays; nothing happens in the second week, and nobody is known in the third.
    root = events_folder(spark, scratch, [("a", 0), ("a", 0), ("b", 1), (None, 13), ("a", 20), ("c", 20), ("a", 27)])
    rows = [tuple(r)[1:] for r in people.weekly_user_growth(spark, root).orderBy("week").collect()]
    assert rows == [(2, 2, 0, 0, 0), (0, 0, 0, 0, 2), (0, 0, 0, 0, 0), (2, 1, 0, 1, 0), (1, 0, 1, 0, 1)]

    weeks = people.weekly_user_growth(spark, sf001).orderBy("week").collect()
    assert all(w.active == w.new_users + w.retained + w.returned for w in weeks)
    assert all(a.active == b.retained + b.lost for a, b in zip(weeks, weeks[1:]))
    assert sum(w.new_users for w in weeks) == read_events(spark, sf001).agg(F.count_distinct("userId")).first()[0]
    assert [b.week - a.week for a, b in zip(weeks, weeks[1:])] == [dt.timedelta(days=7)] * (len(weeks) - 1)


def test_return_forecast_beats_the_constant_share(spark, sf001):
    rows = people.user_return_forecast(spark, sf001).collect()
    share = sum(r.returned for r in rows) / len(rows)
    error = sum((r.probability - r.returned) ** 2 for r in rows) / len(rows)
    assert error < 0.85 * share * (1 - share)


def test_return_forecast_ignores_what_comes_later(spark, sf001, scratch):
    events = read_events(spark, sf001)
    last = events.agg(F.max(F.to_date("eventProcessingTime"))).first()[0]
    is_later = F.col("eventProcessingTime") >= F.lit(last - dt.timedelta(days=6)).cast("timestamp_ntz")
    changed = events.withColumn("userId", F.when(is_later, F.lit("someone else")).otherwise(F.col("userId")))
    changed.write.parquet(f"{scratch}/resource_events.parquet")
    before, after = ({r.userId: r for r in people.user_return_forecast(spark, root).collect()} for root in (sf001, scratch))
    assert before.keys() == after.keys() and not any(r.returned for r in after.values())
    assert all(after[u].probability == pytest.approx(r.probability, abs=1e-6) for u, r in before.items())


def test_forecasts_without_a_past_or_a_future(spark, scratch):
    root = events_folder(spark, scratch, [("a", 0), ("b", 1), ("b", 9), ("c", 9)])
    rows = {r.userId: (r.probability, r.returned) for r in people.user_return_forecast(spark, root).collect()}
    assert rows == {"a": (0.5, False), "b": (0.5, True)}
    open_end = people.user_return_forecast(spark, root, as_of=dt.datetime(2026, 9, 11)).collect()
    assert {r.userId: r.returned for r in open_end} == {"a": None, "b": None, "c": None}
    empty = events_folder(spark, scratch, [])
    assert people.user_return_forecast(spark, empty).count() == people.weekly_user_growth(spark, empty).count() == 0


def test_promotions_are_chosen_for_the_users_they_add(spark, sf001, scratch):
    audience = {r.resourceId: set() for r in read_resources(spark, sf001).collect() if r.resourceId is not None}
    for r in read_events(spark, sf001).collect():
        if r.userId is not None and r.resourceId in audience:
            audience[r.resourceId].add(r.userId)
    everyone, reached, want = set().union(*audience.values()), set(), []
    for place in range(1, 9):
        best = min(audience, key=lambda r: (-len(audience[r] - reached), r.encode()))
        added = len(audience[best] - reached)
        reached |= audience[best]
        want.append((place, best, added, len(reached), pytest.approx(len(reached) / len(everyone))))
    assert [tuple(r) for r in people.plan_promotion_reach(spark, sf001, k=8).orderBy("place").collect()] == want

    # Only one resource is known, so one place reaches everyone it can.
    root = events_folder(spark, scratch, [("a", 0), ("b", 1), (None, 2)])
    resources = [("r", None, None, None, None, dt.datetime(2026, 9, 1)), ("unseen", None, None, None, None, dt.datetime(2026, 9, 1))]
    spark.createDataFrame(resources, TABLES["resources"]).write.parquet(f"{root}/resources.parquet")
    assert [tuple(r) for r in people.plan_promotion_reach(spark, root).collect()] == [(1, "r", 2, 2, 1.0)]
