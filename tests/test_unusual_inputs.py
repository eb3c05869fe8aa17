"""Empty tables, payloads around the edge of what JSON allows, and reruns."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from snaptally.functions.payload import payload_fields
from snaptally.operators.decay import decayed_scores
from snaptally.plans import catalog, intake, sketches
from snaptally.schemas import TABLES
from snaptally.sources.tables import read_events

PAYLOADS = {
    '{"a":1}': True,
    ' \t{"a":1}\r\n': True,
    '{"a":1,"a":2}': True,
    "{}": True,
    '{"a":1}{}': False,
    '{"a":1} x': False,
    '{"a":1}] {}': False,
    '{"a":1},{"b":2}': False,
    '{"a":1},"x":{"b":2}': False,
    "[]": False,
    '[{"a":1}]': False,
    "null": False,
    '"text"': False,
    "": False,
    '{"a":': False,
}


def test_a_payload_is_exactly_one_object(spark):
    rows = spark.createDataFrame([(p,) for p in PAYLOADS], "payload string")
    got = {r.payload: r.ok for r in rows.select("payload", payload_fields().isNotNull().alias("ok")).collect()}
    assert got == PAYLOADS


@pytest.mark.parametrize("decay", [0.0, 0.05, 0.5, 0.99, 1.0])
def test_decay_over_long_histories(spark, decay):
    days = {0: 3, 1: 5, 90: 2, 400: 7, 900: 1}
    counts = spark.createDataFrame([("r", d, n) for d, n in days.items()], "resourceId string, d int, n long").select(
        "resourceId", F.date_add(F.lit("2024-01-01").cast("date"), F.col("d")).alias("day"), "n"
    )
    got = [r.score for r in decayed_scores(counts, counts.agg(F.max("day").alias("last_day")), decay).orderBy("day").collect()]
    score, want = 0.0, []
    for day in range(901):
        score = days.get(day, 0) + decay * score
        want.append(score)
    assert got == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_the_sample_ignores_how_files_are_split(spark, sf001):
    draws = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        draws.append(sorted(map(repr, sketches.sample_events(spark, sf001, 0.05).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert draws[0] == draws[1]
    assert len(draws[0]) == pytest.approx(0.05 * read_events(spark, sf001).count(), rel=0.2)


def test_equal_stamps_have_one_winner(spark):
    columns = "resourceId string, resourceName string, categoryId string, providerId string, promotion boolean, createdAt timestamp_ntz"
    rows = spark.sql("SELECT timestamp_ntz'2026-01-01 00:00:00' AS t")
    a, b = (rows.selectExpr("'r' AS resourceId", f"'{n}' AS resourceName", "'c' AS categoryId", "'p' AS providerId", "true AS promotion", "t AS createdAt") for n in "ab")
    none = spark.createDataFrame([], columns + ", source string, seq long")
    one, other = (intake.merged_resources(x.unionByName(y), none).collect() for x, y in ((a, b), (b, a)))
    assert one == other and one[0].candidates == 2


def test_exploration_reports_all_snapshots(spark, sf0001, scratch):
    listing = catalog.explore_catalog(spark, sf0001, scratch)
    assert listing.count() == catalog.category_resource_listing(spark, sf0001).count()
    schema = {r.field: r.type for r in spark.read.parquet(f"{scratch}/reports/schema_events").collect()}
    assert schema["resourceId"] == "string" and "eventProcessingTime" in schema
    assert spark.read.parquet(f"{scratch}/reports/listing_preview").count() == 20
    assert spark.read.parquet(f"{scratch}/reports/category_ids_preview").columns == ["categoryId"]


def test_no_dead_letters_for_clean_deliveries(spark, tmp_path):
    delivery = json.dumps({"categoryId": "c", "categoryName": "C"})
    rows = spark.sql(f"SELECT 'categories' AS entity, 'file' AS source, 1L AS seq, '{delivery}' AS payload, timestamp_ntz'2026-12-01 10:00:00.123456' AS createdAt")
    rows.write.parquet(f"{tmp_path}/in/intake_records.parquet")
    assert intake.dead_letters(spark, f"{tmp_path}/in").count() == 0
    archived = intake.archive_raw_payloads(spark, f"{tmp_path}/in").first()
    assert archived.createdAt.microsecond == 123456


def intake_folder(spark, folder, payloads, entity="users", step="1 microsecond"):
    """Deliveries with the given payloads, each arriving ``step`` after the one before."""
    rows = spark.createDataFrame(
        [(entity, "made-up.json", i, p) for i, p in enumerate(payloads, 1)], "entity string, source string, seq long, payload string"
    )
    stamp = F.expr(f"TIMESTAMP_NTZ '2026-12-01 10:00:00.000100' + seq * INTERVAL {step}")
    rows.withColumn("createdAt", stamp).write.mode("overwrite").parquet(f"{folder}/intake_records.parquet")
    return folder


def test_numbers_keep_their_json_text(spark, scratch):
    numbers = ["1.50", "1.0", "1e3", "-0", "1234567890" * 4 + "12", "1234567890" * 4 + "13", "7"]
    payloads = [f'{{"note": "\\\\\\" 5, [6]", "userId" :{n}, "name": {n},"age":3, "prefs": {{"userId": 9}}}}' for n in numbers]
    root = intake_folder(spark, scratch, [*payloads, '{"userId": "1.50", "name": "' + "x1 " * 20_000 + '"}'])
    assert [r.record_id for r in intake.parse_intake_records(spark, root).orderBy("seq").collect()] == [*numbers, "1.50"]
    rows = intake.project_user_rows(spark, root).orderBy("seq").collect()
    assert [(r.userId, r.name, r.age) for r in rows[:-1]] == [(n, n, 3) for n in numbers]
    assert intake.latest_archive_versions(spark, root).count() == len(numbers)


def test_stamps_keep_their_microseconds(spark, scratch):
    payloads = [f'{{"resourceId": "r", "resourceName": "{n}"}}' for n in ("older", "newer")]
    root = intake_folder(spark, scratch, payloads, "resources")
    rows = intake.project_resource_rows(spark, root).orderBy("seq").collect()
    assert [r.createdAt.microsecond for r in rows] == [101, 102]
    spark.createDataFrame([], TABLES["resources"]).write.parquet(f"{root}/resources.parquet")
    assert intake.upsert_resource_snapshot(spark, root).first().resourceName == "newer"
