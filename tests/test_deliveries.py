"""Delivery parsing, validation, receipts, dead letters and the stores.

Every delivery below is made up for the test: small JSON bodies with the
shapes the landing files can hold (truncated text, arrays, repeated keys,
numbers where text is expected, and so on).
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from snaptally.plans import intake

T0 = dt.datetime(2024, 1, 1, 10, 0, 0, 123000)

# (entity, source, seq, payload, createdAt)
DELIVERIES = [
    ("events", "f1", 1, '{"eventId":"e1","eventTime":"2024-01-01T09:59:00.000Z","resourceId":"r1",'
                        '"userId":"u1","countryCode":"ES","eventType":"like","client":{"os":"x"},'
                        '"createdAt":"1999-01-01T00:00:00.000Z","extra":null}', T0),
    ("events", "f1", 2, '{"eventId":"e2","eventTime":"2024-01-01T10:00:00+01:00","resourceId":"r1",'
                        '"userId":123,"countryCode":" fr"}', T0),
    ("events", "f1", 3, '{"eventId":"e3","eventTime":"2024-01-01 08:00:00","resourceId":"r2"}', T0),
    ("events", "f1", 4, '{"eventId":"e4","eventTime":1704067200000,"resourceId":"r2"}', T0),
    ("events", "f1", 5, '{"eventId":"e5","eventTime":"yesterday"}', T0),
    ("events", "f1", 6, '{"eventId":"e6","eventTime":"2024-01-01T08:00:00Z","userId":{"id":1}}', T0),
    ("events", "f1", 7, '{"eventId":"e7","resourceId":"a","resourceId":"b"}', T0),
    ("events", "f1", 8, '{"eventId":"e8","eventTi', T0),
    ("events", "f1", 9, '[{"eventId":"e9"}]', T0),
    ("events", "f1", 10, '42', T0),
    ("events", "f1", 11, '', T0),
    ("events", "f1", 12, 'null', T0),
    ("events", "f1", 13, '{"resourceId":"r1"}', T0),
    ("events", "f1", 14, '{"eventId":null,"resourceId":"r1"}', T0),
    ("events", "f1", 15, '  {"eventId":"e15"}  ', T0),
    ("events", "f1", 16, '{"eventId":"e16","eventTime":""}', T0),
    ("resources", "f2", 1, '{"resourceId":"r1","resourceName":" A|b ","categoryId":"pets",'
                           '"providerId":"prv_1","promotion":"YES ","categoryName":"Pets"}', T0),
    ("resources", "f2", 2, '{"resourceId":"r2","promotion":0}', T0),
    ("resources", "f2", 3, '{"resourceId":"r3","promotion":1}', T0),
    ("resources", "f2", 4, '{"resourceId":"r4","promotion":"maybe"}', T0),
    ("resources", "f2", 5, '{"resourceId":"r5","promotion":2}', T0),
    ("resources", "f2", 6, '{"resourceId":"r6","promotion":null}', T0),
    ("users", "f3", 1, '{"userId":"u1","name":"Ana","email":"a@example.com","age":31.7}', T0),
    ("users", "f3", 2, '{"userId":"u2","age":" 42 "}', T0),
    ("users", "f3", 3, '{"userId":"u3","age":"old"}', T0),
    ("users", "f3", 4, '{"userId":"u4","age":-3.5}', T0),
    ("users", "f3", 5, '{"userId":"u5","age":"4.5"}', T0),
    ("users", "f3", 6, '{"userId":"u6","age":true}', T0),
    ("users", "f3", 7, '{"userId":"e1","name":"same id as an event"}', T0),
    ("categories", "f4", 1, '{"categoryId":"pets","categoryName":"  Pets "}', T0),
    ("categories", "f4", 2, '{"categoryId":["x"],"categoryName":"Bad"}', T0),
]
# A line read twice: identical in every column.
REPLAYED = DELIVERIES[0]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    rows = DELIVERIES + [REPLAYED]
    spark.createDataFrame(
        rows, "entity string, source string, seq long, payload string, createdAt timestamp_ntz"
    ).coalesce(1).write.parquet(f"{root}/intake_records.parquet")
    return root


def _by_key(df, *cols):
    return {(r["entity"], r["seq"]) if "entity" in r else r["seq"]: r for r in df.collect()}


def test_parse_flags_objects_and_ids(spark, landed):
    rows = _by_key(intake.parse_intake_records(spark, landed))
    assert len(rows) == len(DELIVERIES)
    for seq in (8, 9, 10, 11, 12):
        assert rows[("events", seq)]["is_object"] is False
        assert rows[("events", seq)]["field_count"] is None
        assert rows[("events", seq)]["record_id"] is None
    assert rows[("events", 15)]["is_object"] is True
    assert rows[("events", 7)]["field_count"] == 2
    assert rows[("events", 13)]["record_id"] is None
    assert rows[("events", 14)]["record_id"] is None
    assert rows[("events", 1)]["field_count"] == 9


def test_receipts_follow_each_store(spark, landed):
    rows = _by_key(intake.ingest_receipts(spark, landed))
    ok = rows[("events", 1)]
    assert (ok["table_ok"], ok["archive_ok"], ok["document_ok"], ok["status"], ok["id"]) == (
        True, True, True, 200, "e1")
    for seq in (8, 9, 10, 11, 12):
        r = rows[("events", seq)]
        assert (r["table_ok"], r["archive_ok"], r["document_ok"], r["status"], r["ok"]) == (
            False, False, False, 500, False)
    assert rows[("events", 4)]["table_ok"] is False  # epoch milliseconds
    assert rows[("events", 5)]["table_ok"] is False  # unparseable text
    assert rows[("events", 16)]["table_ok"] is False  # empty text
    assert rows[("events", 6)]["table_ok"] is False  # object in a text field
    assert rows[("events", 4)]["status"] == 200 and rows[("events", 4)]["id"] is None
    no_id = rows[("events", 13)]
    assert (no_id["table_ok"], no_id["archive_ok"], no_id["status"], no_id["id"]) == (True, False, 200, None)
    assert rows[("users", 3)]["table_ok"] is False
    assert rows[("users", 3)]["status"] == 200
    assert rows[("resources", 4)]["table_ok"] is False
    assert rows[("resources", 5)]["table_ok"] is False
    assert rows[("categories", 2)]["table_ok"] is False
    assert rows[("categories", 2)]["archive_ok"] is False


def test_dead_letters_one_per_rejecting_store(spark, landed, scratch):
    letters = intake.dead_letters(spark, landed, out_dir=scratch).collect()
    by = {}
    for r in letters:
        by.setdefault((r["entity"], r["seq"]), set()).add(r["sink"])
        assert r["error"]
    assert by[("events", 8)] == {"table", "archive", "document"}
    assert by[("events", 13)] == {"archive"}
    assert by[("users", 3)] == {"table"}
    assert ("events", 1) not in by
    payloads = {(r["entity"], r["seq"]): r["payload"] for r in letters}
    assert payloads[("events", 8)] == DELIVERIES[7][3]
    # a rerun with the same batch id replaces, it does not add
    again = intake.dead_letters(spark, landed, out_dir=scratch).count()
    assert again == len(letters)


def test_event_rows_convert_times_and_text(spark, landed):
    rows = {r["seq"]: r for r in intake.project_event_rows(spark, landed).collect()}
    assert rows[1]["eventTime"] == dt.datetime(2024, 1, 1, 9, 59)
    assert rows[1]["eventProcessingTime"] == T0
    assert rows[2]["eventTime"] == dt.datetime(2024, 1, 1, 9, 0)  # +01:00 to UTC
    assert rows[2]["userId"] == "123"
    assert rows[2]["countryCode"] == " fr"
    assert rows[3]["eventTime"] == dt.datetime(2024, 1, 1, 8, 0)  # no zone: UTC
    assert rows[7]["resourceId"] == "b"  # the last of a repeated key
    assert 4 not in rows and 5 not in rows and 6 not in rows and 16 not in rows


def test_event_rows_are_checked_without_parsing_again(spark, landed):
    plan = intake.project_event_rows(spark, landed)._jdf.queryExecution().optimizedPlan().toString()
    parsing = [line for line in plan.splitlines() if "parseJson" in line]
    assert parsing and not any("Filter" in line for line in parsing)


def test_event_rows_of_empty_and_missing_payloads(spark, tmp_path):
    rows = [("events", "s", 1, "{}", T0), ("events", "s", 1, "{}", T0), ("events", "s", 2, None, T0), ("users", "s", 3, "{}", T0)]
    schema = "entity string, source string, seq long, payload string, createdAt timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/intake_records.parquet")
    got = [tuple(r) for r in intake.project_event_rows(spark, str(tmp_path)).collect()]
    assert got == [("s", 1, None, None, T0, None, None, None)]


def test_resource_and_user_rows(spark, landed):
    res = {r["seq"]: r for r in intake.project_resource_rows(spark, landed).collect()}
    assert res[1]["promotion"] is True and res[1]["resourceName"] == " A|b "
    assert res[2]["promotion"] is False and res[3]["promotion"] is True
    assert res[6]["promotion"] is None
    assert 4 not in res and 5 not in res
    assert res[1]["createdAt"] == T0
    users = {r["seq"]: r for r in intake.project_user_rows(spark, landed).collect()}
    assert users[1]["age"] == 31 and users[2]["age"] == 42 and users[4]["age"] == -3
    assert 3 not in users and 5 not in users and 6 not in users


def test_stamped_payload_keeps_everything_but_the_client_stamp(spark, landed):
    rows = {(r["entity"], r["seq"]): r for r in intake.stamp_payloads(spark, landed).collect()}
    doc = json.loads(rows[("events", 1)]["payload"])
    assert doc["createdAt"] == "2024-01-01T10:00:00.123Z"
    assert doc["client"] == {"os": "x"} and "extra" in doc and doc["extra"] is None
    assert doc["eventType"] == "like"
    assert json.loads(rows[("events", 7)]["payload"])["resourceId"] == "b"
    assert ("events", 8) not in rows


def test_archive_keeps_entities_apart_and_uses_local_day(spark, tmp_path):
    root = str(tmp_path / "in")
    late = dt.datetime(2024, 1, 1, 23, 30)
    rows = [
        ("events", "s", 1, '{"eventId":"x1"}', late),
        ("users", "s", 1, '{"userId":"x1"}', late),
        ("users", "s", 2, '{"userId":"x1","name":"v2"}', late + dt.timedelta(minutes=5)),
        ("users", "s", 3, '{"userId":"x1","name":"v3"}', late + dt.timedelta(days=1)),
    ]
    spark.createDataFrame(
        rows, "entity string, source string, seq long, payload string, createdAt timestamp_ntz"
    ).write.parquet(f"{root}/intake_records.parquet")
    archived = intake.archive_raw_payloads(spark, root, tz="Europe/Madrid", out_dir=str(tmp_path / "a"))
    days = {(r["entity"], r["seq"]): r["day"] for r in archived.collect()}
    assert days[("events", 1)] == dt.date(2024, 1, 2)
    assert len(days) == 4
    latest = intake.latest_archive_versions(spark, root, tz="UTC").collect()
    users = sorted((r["day"], r["seq"]) for r in latest if r["entity"] == "users")
    assert users == [(dt.date(2024, 1, 1), 2), (dt.date(2024, 1, 2), 3)]
    docs = intake.document_records(spark, root, out_dir=str(tmp_path / "d")).collect()
    assert len({d["externalId"] for d in docs}) == 4
