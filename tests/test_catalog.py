"""Version history of the append-only resources table, against a brute-force
walk over each resource's ordered rows. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from snaptally.plans.catalog import resource_versions

RESOURCES = "resourceId string, resourceName string, categoryId string, providerId string, promotion boolean, createdAt timestamp_ntz"
T0 = dt.datetime(2024, 1, 1)


def brute_force(rows):
    out = []
    for rid in sorted({r[0] for r in rows if r[0] is not None}):
        own = sorted(
            (r for r in rows if r[0] == rid),
            key=lambda r: tuple((v is not None, v) for v in (r[5], *r[1:5])),
        )
        versions = []
        for r in own:
            if not versions or versions[-1][1:5] != r[1:5]:
                versions.append(r)
        for i, r in enumerate(versions):
            valid_to = versions[i + 1][5] if i + 1 < len(versions) else None
            out.append((rid, i + 1, *r[1:5], r[5], valid_to, valid_to is None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("chunk_days", [1, 3, 1000])
def test_versions_across_chunks(spark, chunk_days):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        rid = rng.choice(["hot", "hot", "hot", "a", "b", None])
        stamp = T0 + dt.timedelta(hours=rng.randrange(0, 24 * 10))
        name = rng.choice(["x", "y", None])
        rows.append((rid, name, rng.choice(["c1", "c2"]), "p", rng.choice([True, False, None]), stamp))
    # a revert across a day edge, two versions at one stamp and repeats
    edge = T0 + dt.timedelta(days=20)
    rows += [
        ("edge", "x", "c1", "p", True, edge - dt.timedelta(minutes=1)),
        ("edge", "y", "c1", "p", True, edge),
        ("edge", "y", "c1", "p", True, edge),
        ("edge", "x", "c1", "p", True, edge + dt.timedelta(days=2)),
        ("edge", "z", "c1", "p", True, edge + dt.timedelta(days=2)),
        ("edge", "x", "c1", "p", True, None),  # no stamp: sorts first
        ("edge", "x", "c1", "p", True, None),
        ("edge", "w", "c1", "p", True, None),  # a second unstamped version
    ]
    df = spark.createDataFrame(rows, RESOURCES)
    got = sorted(
        (tuple(r) for r in resource_versions(df, chunk_days).select(
            "resourceId", "version", "resourceName", "categoryId", "providerId", "promotion",
            "valid_from", "valid_to", "is_current",
        ).collect()),
        key=repr,
    )
    assert got == brute_force(rows)
