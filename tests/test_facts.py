"""Point-in-time joins and successors against plain loops, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from snaptally.operators.timelines import last_before
from snaptally.plans import facts
from snaptally.schemas import TABLES

START = dt.datetime(2026, 9, 1)


def write_tables(spark, folder, **tables):
    for name in ("resource_events", "resources", "categories"):
        rows = spark.createDataFrame(tables.get(name, []), TABLES[name])
        rows.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def minute(n):
    return START + dt.timedelta(minutes=n)


def made_up_events(seed, n):
    """Half of the events are one user's on one resource; stamps repeat."""
    rng = random.Random(seed)
    return [
        (
            f"e{i}",
            None,
            minute(rng.randrange(600)),
            rng.choice(["hot"] * 5 + ["a", "b", "c", "gone"]),
            rng.choice(["bot"] * 5 + ["u", "v", "w", None]),
            rng.choice([" de ", "DE", "", None]),
        )
        for i in range(n)
    ]


def test_last_before_equals_a_loop(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["busy"] * 5 + list("abcdef")), minute(rng.randrange(2000)), i, rng.choice([None, f"v{i}"])) for i in range(3000)]
    table = spark.createDataFrame(rows, "key string, at timestamp_ntz, n long, value string")
    got = {r.n: r.found for r in last_before(table, "key", "at", "value", "found", tie=("n",)).collect()}
    last, want = {}, {}
    for key, _, n, value in sorted(rows, key=lambda r: r[1:3]):
        want[n] = last.get(key)
        last[key] = value or last.get(key)
    assert got == want


def test_facts_take_the_version_in_force(spark, scratch):
    events = made_up_events(1, 800)
    events += [("e1", None, minute(700), "a", "late copy", "FR"), (None, None, minute(5), "a", "u", "DE"), ("none", None, minute(5), None, "u", "DE")]
    rng = random.Random(2)
    names = [None, "x", "y"]
    resources = [
        (rid, rng.choice(names), rng.choice(["cat", "two", None]), None, None, minute(rng.randrange(100, 600)))
        for rid in ["hot"] * 200 + ["a"] * 5 + ["b", "b"]
    ] + [("c", "only later", "cat", "p", True, minute(9000))]
    categories = [("cat", "Cats"), ("cat", "Cats"), ("two", "One"), ("two", None)]
    root = write_tables(spark, scratch, resource_events=events, resources=resources, categories=categories)
    got = {r.eventId: r for r in facts.build_engagement_facts(spark, root, f"{scratch}/out").collect()}

    first = {}
    for event in sorted((e for e in events if e[0]), key=lambda e: (e[2], e[3] or "", e[4] or "")):
        first.setdefault(event[0], event)
    want = {}
    for event in first.values():
        versions = [r for r in resources if r[0] == event[3]]
        if versions:
            before = [r for r in versions if r[5] <= event[2]]
            stamp = max(r[5] for r in before) if before else min(r[5] for r in versions)
            want[event[0]] = min((r for r in versions if r[5] == stamp), key=lambda r: [(v is not None, v) for v in r[1:5]])
    assert got.keys() == want.keys()
    for event_id, row in got.items():
        assert (row.resourceName, row.categoryId) == want[event_id][1:3]
        assert row.categoryName == ("Cats" if row.categoryId == "cat" else None)
        assert row.country in ("DE", None) and row.day == first[event_id][2].date()

    reasons = Counter(r.reason for r in facts.read_quarantine(spark, f"{scratch}/out").collect())
    unknown = sum(e[3] == "gone" for e in first.values())
    assert reasons == {facts.NO_EVENT_ID: 1, facts.NO_RESOURCE_ID: 1, facts.UNKNOWN_RESOURCE: unknown}

    assert facts.build_engagement_facts(spark, root, f"{scratch}/out").count() == len(want)
    assert facts.read_quarantine(spark, f"{scratch}/out").count() == sum(reasons.values())


def test_facts_are_split_by_day_without_sampling_them_first(spark, monkeypatch):
    written = []
    monkeypatch.setattr(facts, "write_new_table", lambda df, *where: written.append(df))
    version = "struct<resourceName: string, categoryId: string, providerId: string, promotion: boolean, categoryName: string>"
    facts._write_facts(spark.createDataFrame([], f"{TABLES['resource_events'].simpleString()[7:-1]}, version {version}"), "")
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert "REBALANCE_PARTITIONS_BY_COL" in plan and "rangepartitioning" not in plan


def test_a_busy_resource_is_spread_over_hours(spark, scratch):
    root = write_tables(spark, scratch, resource_events=made_up_events(5, 5000))
    events = spark.read.parquet(f"{root}/resource_events.parquet").withColumn("value", F.col("eventId"))
    plan = last_before(events, "resourceId", "eventProcessingTime", "value", "found")._jdf.queryExecution().toString()
    assert "hashpartitioning(resourceId" in plan and "_hour" in plan.split("hashpartitioning(resourceId", 1)[1][:40]


def test_rows_of_a_key_are_counted_once(spark, scratch):
    root = write_tables(spark, scratch, resource_events=made_up_events(6, 2000))
    events = spark.read.parquet(f"{root}/resource_events.parquet")
    found = last_before(events, "resourceId", "eventProcessingTime", "eventId", "found")
    assert found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange \[[^]]*\], Exchange hashpartitioning\(resourceId", plan)


def test_transitions_equal_a_loop(spark, scratch):
    events = made_up_events(7, 4000)
    root = write_tables(spark, scratch, resource_events=events + events[:50])
    got = {(r.from_resource, r.to_resource): r for r in facts.resource_transitions(spark, root, "2 minutes").collect()}
    by_user = defaultdict(list)
    for event in events:
        if event[4]:
            by_user[event[4]].append((event[2], event[0], event[3]))
    steps, users = Counter(), defaultdict(set)
    for user, visits in by_user.items():
        visits.sort()
        for (t, _, a), (u, _, b) in zip(visits, visits[1:]):
            if a != b and u - t <= dt.timedelta(minutes=2):
                steps[a, b] += 1
                users[a, b].add(user)
    assert {pair: (r.transitions, r.users) for pair, r in got.items()} == {p: (n, len(users[p])) for p, n in steps.items()}
    for resource in "hot", "a":
        assert abs(sum(r.share for (a, _), r in got.items() if a == resource) - 1) < 1e-9


def test_empty_tables(spark, scratch):
    root = write_tables(spark, scratch)
    assert facts.build_engagement_facts(spark, root, f"{scratch}/out").count() == 0
    assert facts.resource_transitions(spark, root).count() == 0
