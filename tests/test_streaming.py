"""Streaming jobs over several micro-batches equal their batch counterparts,
and a rerun from the same checkpoint adds nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snaptally.plans import engagement, intake, report
from snaptally.schemas import EVENTS
from snaptally.sources.tables import read_events, read_intake, read_resources
from snaptally.streaming import engagement as streaming
from snaptally.streaming import sessions
from tests.helpers import assert_same_rows, duckdb_rows

CUTS = [dt.datetime(2026, 9, 20), dt.datetime(2026, 10, 15), dt.datetime(2026, 11, 5)]


@pytest.fixture(scope="module")
def landing(spark, sf001, tmp_path_factory):
    """The sf0.01 events landed as four files in arrival order, plus the
    static resources and the intake records, in one folder."""
    root = str(tmp_path_factory.mktemp("landing"))
    events = read_events(spark, sf001)
    stamp = F.col("eventProcessingTime")
    bounds = [None, *CUTS, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = events
        if lo is not None:
            part = part.where(stamp >= F.lit(lo))
        if hi is not None:
            part = part.where(stamp < F.lit(hi))
        part.coalesce(1).write.mode("append").parquet(f"{root}/resource_events.parquet")
    read_resources(spark, sf001).write.parquet(f"{root}/resources.parquet")
    intake_rows = read_intake(spark, sf001)
    for day in range(1, 8):
        lo, hi = dt.datetime(2026, 12, day), dt.datetime(2026, 12, day + 1)
        part = intake_rows.where((F.col("createdAt") >= F.lit(lo)) & (F.col("createdAt") < F.lit(hi)))
        part.coalesce(1).write.mode("append").parquet(f"{root}/intake_records.parquet")
    return root


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_daily_counts_stream_equals_batch(spark, landing, sf001, scratch):
    batch = report.daily_resource_event_counts(spark, sf001)
    first = streaming.streaming_daily_resource_counts(spark, landing, scratch, max_files_per_trigger=1)
    assert _rows(first) == _rows(batch)
    again = streaming.streaming_daily_resource_counts(spark, landing, scratch, max_files_per_trigger=1)
    assert _rows(again) == _rows(batch)


def test_top_resources_stream_equals_batch(spark, landing, sf001, scratch):
    top = streaming.streaming_top_resources(spark, landing, scratch, max_files_per_trigger=1)
    assert _rows(top) == _rows(report.top_daily_resource_groups(spark, sf001))


def test_event_dedup_stream_equals_batch(spark, landing, sf001, scratch):
    got = streaming.streaming_event_dedup(spark, landing, scratch, max_files_per_trigger=1)
    want = engagement.first_arrivals(read_events(spark, sf001)).drop("copies")
    assert got.count() == got.select("eventId").distinct().count()
    assert _rows(got) == _rows(want)
    again = streaming.streaming_event_dedup(spark, landing, scratch, max_files_per_trigger=1)
    assert again.count() == want.count()


def test_user_sessions_stream_equals_batch(spark, landing, sf001, scratch):
    got = sessions.streaming_user_sessions(spark, landing, scratch, max_files_per_trigger=1)
    want = engagement.user_sessions(spark, sf001)
    assert _rows(got) == _rows(want)


def test_ingest_health_stream_equals_batch(spark, landing, sf001, scratch):
    got = streaming.streaming_ingest_health(spark, landing, scratch, max_files_per_trigger=2)
    raw = read_intake(spark, sf001).groupBy(
        F.date_trunc("hour", "createdAt").cast("timestamp_ntz").alias("hour"), "entity"
    ).agg(F.count(F.lit(1)).alias("rows"))
    parsed = intake.parse_intake_records(spark, sf001)
    per = parsed.groupBy(F.date_trunc("hour", "createdAt").cast("timestamp_ntz").alias("hour"), "entity").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(~F.col("is_object")).alias("not_object"),
        F.count_if(F.col("is_object") & F.col("record_id").isNull()).alias("no_id"),
    )
    want = raw.join(per, ["hour", "entity"]).select(
        "hour", "entity", "rows", "deliveries", "not_object", "no_id"
    )
    assert _rows(got) == _rows(want)


def test_event_time_windows_never_overcount(spark, landing, sf001, scratch):
    got = {r["hour"]: r["events"] for r in streaming.streaming_event_time_windows(
        spark, landing, scratch, max_files_per_trigger=1).collect()}
    exact = {
        r["hour"]: r["n"]
        for r in read_events(spark, sf001)
        .where(F.col("eventTime").isNotNull())
        .groupBy(F.date_trunc("hour", "eventTime").cast("timestamp_ntz").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    assert got
    for hour, n in got.items():
        assert n <= exact[hour]


@pytest.fixture(scope="module")
def shuffled(spark, sf001, tmp_path_factory):
    """The same events and deliveries landed as four files each, in no order of time."""
    root = str(tmp_path_factory.mktemp("shuffled"))
    for table, key in (("resource_events", "eventProcessingTime"), ("intake_records", "payload")):
        rows = spark.read.parquet(f"{sf001}/{table}.parquet")
        for part in (2, 0, 3, 1):
            chosen = rows.where(F.pmod(F.xxhash64(key), F.lit(4)) == part)
            chosen.coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")
    return root


def test_sessions_do_not_depend_on_the_order_of_arrival(spark, shuffled, sf001, scratch):
    want = _rows(engagement.user_sessions(spark, sf001))
    got = sessions.streaming_user_sessions(spark, shuffled, scratch, max_files_per_trigger=1)
    assert _rows(got) == want
    again = sessions.streaming_user_sessions(spark, shuffled, scratch, max_files_per_trigger=1)
    assert _rows(again) == want


def test_sessions_close_and_late_rows_correct_them(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    def at(day, hour, minute):
        return dt.datetime(2026, 3, day, hour, minute)

    def arrive(*rows):
        """Made-up events of (user, stamp, resource)."""
        given = {"userId": 0, "eventProcessingTime": 1, "resourceId": 2}
        full = [tuple(row[given[name]] if name in given else None for name in EVENTS.names) for row in rows]
        spark.createDataFrame(full, EVENTS).coalesce(1).write.mode("append").parquet(f"{landing}/resource_events.parquet")
        every = sessions.streaming_user_sessions(spark, landing, out)
        return {tuple(r) for r in every.collect()}, {tuple(r) for r in sessions.published_sessions(spark, out).collect()}

    # Two sessions around midnight, the second still open.
    a, b = ("u", at(1, 23, 0), at(1, 23, 10), 2, 1), ("u", at(2, 0, 5), at(2, 0, 5), 1, 1)
    every, closed = arrive(("u", at(1, 23, 0), "r"), ("u", at(1, 23, 10), "r"), ("u", at(2, 0, 5), "s"), (None, at(5, 0, 0), "r"))
    assert every == {a, b} and closed == {a}
    # Another user's event closes it.
    c = ("v", at(9, 8, 0), at(9, 8, 0), 1, 0)
    every, closed = arrive(("v", at(9, 8, 0), None))
    assert every == {a, b, c} and closed == {a, b}
    # A late row joins both, and a repeated one adds to the session without moving it.
    joined = ("u", at(1, 23, 0), at(2, 0, 5), 4, 2)
    every, closed = arrive(("u", at(1, 23, 38), "s"))
    assert every == {joined, c} and closed == {joined}
    every, closed = arrive(("u", at(1, 23, 38), "t"))
    assert every == {("u", at(1, 23, 0), at(2, 0, 5), 5, 3), c}


def test_a_batch_reads_the_days_around_its_events(spark, shuffled, scratch):
    sessions.streaming_user_sessions(spark, shuffled, scratch)
    events = read_events(spark, shuffled).where("eventProcessingTime >= '2026-10-01' AND eventProcessingTime < '2026-10-02'")
    stored = spark.read.parquet(f"{scratch}/sessions")
    near = stored.where(sessions._near(events, "30 minutes"))
    days = {r[0] for r in near.select("start_day").distinct().collect()}
    assert days and days <= {dt.date(2026, 9, 30), dt.date(2026, 10, 1), dt.date(2026, 10, 2)}


STREAMS_WITH_SQL = [
    (streaming.streaming_daily_resource_counts, streaming.STREAMING_DAILY_RESOURCE_COUNTS_SQL),
    (streaming.streaming_top_resources, streaming.STREAMING_TOP_RESOURCES_SQL),
    (streaming.streaming_event_dedup, streaming.STREAMING_EVENT_DEDUP_SQL),
    (sessions.streaming_user_sessions, sessions.STREAMING_USER_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", STREAMS_WITH_SQL, ids=[j.__name__ for j, _ in STREAMS_WITH_SQL])
def test_streams_match_reference_sql(spark, landing, sf001, scratch, job, sql):
    got = job(spark, landing, scratch, max_files_per_trigger=2)
    names, expected = duckdb_rows(sf001, sql)
    assert_same_rows(got, names, expected)
