"""Per-user category affinity and promotion lift on small tables made up for
the test, with nulls, repeated rows and resources on several rows."""

from __future__ import annotations

import datetime as dt

import pytest

from snaptally.plans import engagement
from tests.test_report import write_tables

T0 = dt.datetime(2024, 1, 1)


def at(days: float) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


def event(i, resource, user, days):
    return (f"e{i}", at(days), at(days), resource, user, "ES")


@pytest.fixture()
def tables(spark, tmp_path):
    events = [
        # the first and last stamps of the table carry no resource: they still
        # set the time span
        event(0, None, "u1", 0),
        event(1, "r1", "u1", 1),
        event(2, "r1", "u1", 2),
        event(3, "r1", "u2", 5),  # exactly at r1's promotion: after
        event(4, "r1", "u2", 6),
        event(4, "r1", "u2", 6),  # repeated row: counted twice
        event(5, "r2", "u1", 3),
        event(6, "r2", None, 4),  # no user: counted for lift, not affinity
        event(7, "r4", "u3", 7),
        event(8, "r5", "u3", 7),
        event(9, None, "u3", 10),
    ]
    resources = [
        ("r1", "a", "c1", "p", False, at(-3)),
        ("r1", "a", "c1", "p", True, at(5)),  # first promoted row
        ("r1", "a", "c2", "p", True, at(8)),  # r1 sits in two categories
        ("r2", "b", "c2", "p", True, at(-1)),  # promoted before the span
        ("r3", "c", "c1", "p", True, at(4)),  # promoted, never engaged
        ("r4", "d", None, "p", None, at(1)),  # unknown promotion, no category
        ("r5", "e", "c1", "p", True, at(10)),  # promoted at the span's end
    ]
    return write_tables(spark, str(tmp_path), events, resources, [("c1", "One"), ("c2", "Two")])


def test_promotion_lift(spark, tables):
    rows = {r["resourceId"]: r for r in engagement.resource_promotion_lift(spark, tables).collect()}
    assert set(rows) == {"r1", "r2", "r3", "r5"}

    r1 = rows["r1"]
    assert r1["promoted_at"] == at(5)
    assert (r1["events_before"], r1["events_after"]) == (2, 3)
    assert r1["daily_before"] == pytest.approx(2 / 5)
    assert r1["daily_after"] == pytest.approx(3 / 5)
    assert r1["lift"] == pytest.approx(1.5)

    r2 = rows["r2"]
    assert (r2["events_before"], r2["events_after"]) == (0, 2)
    assert r2["daily_before"] is None and r2["lift"] is None
    assert r2["daily_after"] == pytest.approx(2 / 11)

    r3 = rows["r3"]
    assert (r3["events_before"], r3["events_after"]) == (0, 0)
    assert r3["daily_before"] == 0.0 and r3["daily_after"] == 0.0
    assert r3["lift"] is None

    r5 = rows["r5"]
    assert (r5["events_before"], r5["events_after"]) == (1, 0)
    assert r5["daily_after"] is None and r5["lift"] is None


def test_user_category_affinity(spark, tables):
    got = {
        (r["userId"], r["categoryId"]): (r["events"], r["share"])
        for r in engagement.user_category_affinity(spark, tables).collect()
    }
    # r1 has two c1 rows and one c2 row, so each r1 event pairs twice with c1
    # and once with c2. u1: two r1 events and one r2 event (c2); u2: three r1
    # events; u3: r4 (null category) and r5 (c1).
    expected = {
        ("u1", "c1"): 4, ("u1", "c2"): 3,
        ("u2", "c1"): 6, ("u2", "c2"): 3,
        ("u3", None): 1, ("u3", "c1"): 1,
    }
    assert {k: v[0] for k, v in got.items()} == expected
    for (user, _), (events, share) in got.items():
        total = sum(n for (u, _), n in expected.items() if u == user)
        assert share == pytest.approx(events / total)
