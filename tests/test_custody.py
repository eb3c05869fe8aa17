"""Reconciliation of the ingest stores, and erasure of users from them."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from snaptally.plans import erasure, reconciliation
from snaptally.sinks import stores
from snaptally.sources.tables import read_intake

ID = {"events": "eventId", "resources": "resourceId", "users": "userId", "categories": "categoryId"}
TEXTS = {
    "events": ["eventId", "resourceId", "userId", "countryCode"],
    "resources": ["resourceId", "resourceName", "categoryId", "providerId"],
    "users": ["userId", "name", "email"],
    "categories": ["categoryId", "categoryName"],
}


class Number(str):
    """A JSON number by its text."""


def parsed(payload):
    try:
        value = json.loads(payload, parse_int=Number, parse_float=Number)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def table_takes(entity, value):
    if any(isinstance(value.get(name), (dict, list)) for name in TEXTS[entity]):
        return False
    time, promotion, age = value.get("eventTime"), value.get("promotion"), value.get("age")
    if entity == "events" and time is not None:
        try:
            dt.datetime.fromisoformat("" if isinstance(time, (Number, bool)) else time)
        except ValueError:
            return False
    if entity == "resources" and promotion is not None and not isinstance(promotion, bool):
        words = ("1", "0") if isinstance(promotion, Number) else ("true", "false", "yes", "no")
        if str(promotion).strip().lower() not in words:
            return False
    if entity == "users" and age is not None and not isinstance(age, Number):
        return isinstance(age, str) and re.fullmatch(r"\s*[+-]?\d+\s*", age) is not None
    return True


def lacking(deliveries):
    """Records that some store lacks, from plain loops over the deliveries."""
    documents, rows, days, archived = defaultdict(int), defaultdict(int), defaultdict(set), defaultdict(set)
    for entity, payload, day in deliveries:
        value = parsed(payload)
        if value is None:
            continue
        record_id = value.get(ID[entity])
        if isinstance(record_id, bool):
            record_id = str(record_id).lower()
        key = (entity, None if isinstance(record_id, (dict, list)) else record_id)
        documents[key] += 1
        rows[key] += table_takes(entity, value)
        days[key].add(day)
        if key[1] is not None:
            archived[key].add(day)
    return {
        key: (n, rows[key], len(days[key]), len(archived[key]))
        for key, n in documents.items()
        if rows[key] < n or len(archived[key]) < len(days[key])
    }


def report(rows):
    return {(r.entity, r.id): (r.documents, r.table_rows, r.document_days, r.archive_days) for r in rows.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stores_are_compared_by_what_they_hold(spark, request, folder, scratch):
    root = request.getfixturevalue(folder)
    got = report(reconciliation.reconcile_stores(spark, root, scratch))
    lines = read_intake(spark, root).dropDuplicates(["entity", "source", "seq"]).collect()
    assert got == lacking([(r.entity, r.payload, r.createdAt.date()) for r in lines]) and got

    # A record that a store lost is reported, though its receipt says that all is well.
    path = stores.store_path(scratch, stores.TABLES, "categories")
    table = spark.read.parquet(path)
    lost = table.where(F.col("categoryId").isNotNull()).first().categoryId
    kept = table.where(~F.col("categoryId").eqNullSafe(lost)).toPandas()
    spark.createDataFrame(kept, table.schema).drop("batch_id").write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path)
    now = report(reconciliation.compare_stores(spark, scratch))
    assert now["categories", lost][1] == 0 and now.keys() - got.keys() <= {("categories", lost)}


def test_stores_with_missing_ids_and_days_are_counted_together(spark, scratch):
    def write(rows, schema, *path):
        frame = spark.createDataFrame(rows, schema).coalesce(1)
        frame.write.format("json" if path[0] == stores.ARCHIVE else "parquet").save(stores.store_path(scratch, *path))

    one, two = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 2, 10)
    seen = [("users", "a", one), ("users", "a", one), ("users", "a", two), ("users", None, one), ("users", "b", one), ("users", "c", None)]
    write(seen, "entity string, id string, createdAt timestamp_ntz", stores.DOCUMENTS)
    archived = [("users", "a", one.date()), ("users", "b", one.date()), ("users", "d", one.date())]
    write(archived, "entity string, id string, day date", stores.ARCHIVE)
    write([("a",), ("a",), ("a",), (None,), ("b",)], "userId string", stores.TABLES, "users")

    found = reconciliation.compare_stores(spark, scratch)
    # One shuffle counts the days of all stores, another the records.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert report(found) == {("users", "a"): (3, 3, 2, 1), ("users", None): (1, 1, 1, 0), ("users", "c"): (1, 0, 0, 0)}


# Made-up payloads that name user 7, and some that do not.
NAMING_7 = ['{"userId": "7"}', '[{"userId":7}]', '{"userId" : 7, "userId": "8"}', '{"a": {"userId":\t"7"', '{"userId":7', '{"userId":"\\u0037"}']
OTHERS = ['{"userId": 77}', '{"userId": "7 "}', '{"userId": 7.5}', '{"id": "7"}', '{"a": "\\"userId\\": 7"}', "", '{"userId": null}']


def test_users_are_found_in_any_payload(spark):
    rows = spark.createDataFrame([(p,) for p in NAMING_7 + OTHERS], "payload string")
    named = rows.where(F.array_contains(erasure.users_in_payload(F.col("payload")), "7"))
    assert {r.payload for r in named.collect()} == set(NAMING_7)


def test_erased_users_are_gone_and_others_stay(spark, sf0001, scratch):
    asked = [*erasure.busiest_users(erasure.read_events(spark, sf0001), 2), "nobody", "nobody"]
    account = {(r.userId, r.store): r.erased for r in erasure.erase_users(spark, sf0001, asked, scratch).collect()}
    assert account.keys() == {(u, s) for u in asked for s in erasure.STORES}
    assert account["nobody", "events"] == 0 and account[asked[0], "events"] > 0
    for store, (read, _) in erasure.STORES.items():
        before, after = read(spark, sf0001), spark.read.parquet(f"{scratch}/{store}")
        assert after.exceptAll(before).count() == 0
        removed = before.exceptAll(after)
        assert removed.count() <= sum(n for (_, s), n in account.items() if s == store)
        assert store == "deliveries" or {r.userId for r in removed.select("userId").distinct().collect()} <= set(asked)


def test_a_leftover_fails_the_job(spark, scratch):
    row = [("events", "made-up.json", 1, '[{"userId": 7', None)]
    left = spark.createDataFrame(row, "entity string, source string, seq long, payload string, createdAt timestamp_ntz")
    with pytest.raises(erasure.UsersRemain):
        erasure.check_erased({"deliveries": left}, ["7"])
    erasure.check_erased({"deliveries": left}, ["8"])
