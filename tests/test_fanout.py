"""Store outcomes: a delivery counts as stored when any store took it."""

from __future__ import annotations

import datetime as dt
import itertools
from pathlib import Path

import pytest

from snaptally.plans import intake

T0 = dt.datetime(2024, 1, 1, 8, 0)
SCHEMA = "entity string, source string, seq long, payload string, createdAt timestamp_ntz"


@pytest.mark.parametrize("written", list(itertools.product([True, False], repeat=3)))
def test_eight_outcome_combinations(spark, written):
    # A valid, made-up event delivery that every store accepts.
    batch = spark.createDataFrame([("events", "s", 1, '{"eventId":"e1","resourceId":"r"}', T0)], SCHEMA)
    validated = intake.validate(batch)
    receipt = intake.receipts(validated, *written).first()
    table, archive, document = written
    assert receipt["status"] == (200 if any(written) else 500)
    assert receipt["ok"] is any(written)
    assert (receipt["id"] == "e1") is table and (receipt["id"] is None) is (not table)
    assert (receipt["resp"] == "e1") is archive
    assert (receipt["externalId"] is not None) is document
    assert (receipt["error"] == "Unable to store data.") is (not any(written))
    errors = [None if ok else "boom" for ok in written]
    letters = intake.dead_letter_rows(validated, *errors).collect()
    assert sorted(r["sink"] for r in letters) == sorted(
        s for s, ok in zip(("table", "archive", "document"), written) if not ok
    )
