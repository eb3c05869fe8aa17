"""Streaming views of the events and delivery streams.

Each job reads its input as a file stream with a declared schema, processes
everything available (resuming from its checkpoint) and returns the output
table as it stands afterwards. Pass the same ``out_dir`` to resume a previous
run; by default each run gets a fresh folder below the shared root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptally.config import configure, work_dir
from snaptally.entities import with_field_columns
from snaptally.functions.payload import payload_fields
from snaptally.functions.time import processing_day, utc_hour
from snaptally.operators.joins import EVENT_COLUMNS, pair_counts_with_resources
from snaptally.operators.ranking import top_k_global
from snaptally.plans import report
from snaptally.plans.engagement import FIRST_ARRIVAL_ORDER
from snaptally.entities import by_entity
from snaptally.sources.tables import read_resources, stream_table
from snaptally.sinks.stores import read_written
from snaptally.streaming.rollups import read_result, refresh_rollup, run_available

COUNT_COLUMNS = ["day", "categoryId", "resourceId", "n"]
COUNT_SCHEMA = "day date, categoryId string, resourceId string, n long"
HEALTH_SCHEMA = "hour timestamp_ntz, entity string, rows long, deliveries long, not_object long, no_id long"
GROUP_ORDER = [("n", True), ("day", False), ("categoryId", False), ("resourceId", False)]


def batch_resource_counts(batch: DataFrame, resources: DataFrame) -> DataFrame:
    """Partial n per (day, categoryId, resourceId) for one batch of events."""
    per_day = (
        batch.where(F.col("resourceId").isNotNull())
        .groupBy(processing_day().alias("day"), "resourceId")
        .agg(F.count("eventId").alias("n"))
    )
    return (
        pair_counts_with_resources(per_day, resources, ["categoryId"])
        .groupBy("day", "categoryId", "resourceId")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def _sum_counts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("day", "categoryId", "resourceId").agg(F.sum("n").cast("long").alias("n"))


def _update_counts(spark: SparkSession, root: str, out: str, top_k: int | None):
    resources = read_resources(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        configure(batch.sparkSession)
        touched = refresh_rollup(batch_resource_counts(batch, resources), batch_id, out, "day", _sum_counts)
        if top_k:
            _refresh_top(batch.sparkSession, out, touched, batch_id, top_k)

    return handle


def _refresh_top(spark: SparkSession, out: str, touched: DataFrame, batch_id: int, k: int) -> None:
    """Republish the top-k after a batch without rescanning every group.

    Counts only grow (events are appended), and only the touched days
    changed, so the new top-k lies within the previous top-k (minus the
    touched days, which are recomputed) plus the touched days' groups. The
    result is written under ``top/batch_id=<id>``; readers take the latest.
    """
    path = f"{out}/top"
    counts = read_result(spark, out, COUNT_SCHEMA).join(F.broadcast(touched), "day", "left_semi")
    previous = _latest_top(spark, path, before=batch_id)
    kept = previous.select(*COUNT_COLUMNS).join(F.broadcast(touched), "day", "left_anti")
    top = top_k_global(counts.unionByName(kept), GROUP_ORDER, k).select(
        F.col("rank").cast("int"), "day", "categoryId", "resourceId", "n",
        F.lit(int(batch_id)).cast("long").alias("batch_id"),
    )
    # At most k rows: one small file per batch.
    (
        top.coalesce(1).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


TOP_SCHEMA = "rank int, day date, categoryId string, resourceId string, n bigint, batch_id bigint"


def _latest_top(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The most recent published top-k (optionally from a batch before
    ``before``); empty when none was published yet."""
    tops = read_written(spark, path, TOP_SCHEMA)
    if before is not None:
        tops = tops.where(F.col("batch_id") < before)
    latest = tops.agg(F.max("batch_id").alias("batch_id"))
    # ``latest`` is a single row, so broadcasting it is bounded.
    chosen = tops.join(F.broadcast(latest), "batch_id", "left_semi")
    return chosen


def streaming_daily_resource_counts(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Event counts per (processing day, category, resource), kept up to date
    per micro-batch; resources is a static table."""
    out = out_dir or work_dir(spark, "streaming_daily_resource_counts")
    stream = stream_table(spark, root, "resource_events", max_files_per_trigger)
    run_available(stream, _update_counts(spark, root, out, None), f"{out}/_checkpoint")
    return read_result(spark, out, COUNT_SCHEMA)


def streaming_top_resources(
    spark: SparkSession, root: str, out_dir: str | None = None, k: int = 10,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The global top-k (day, category, resource) groups, republished after
    every micro-batch from the maintained counts."""
    out = out_dir or work_dir(spark, "streaming_top_resources")
    stream = stream_table(spark, root, "resource_events", max_files_per_trigger)
    run_available(stream, _update_counts(spark, root, out, k), f"{out}/_checkpoint")
    return _latest_top(spark, f"{out}/top").select("rank", "day", "categoryId", "resourceId", "n")


# --- ingest health --------------------------------------------------------------


def _health_facts(batch: DataFrame) -> DataFrame:
    """One slim row per delivered line: no payload, only what the health
    counters need."""
    parsed = with_field_columns(batch.withColumn("fields", payload_fields("payload")))
    record_id = by_entity(F.col("entity"), lambda spec: spec.record_id())
    return parsed.select(
        # Facts are kept and recomputed per arrival hour, so a micro-batch
        # re-reads only the hours it touched.
        F.date_format("createdAt", "yyyyMMddHH").alias("hour_key"),
        utc_hour("createdAt").alias("hour"),
        "entity",
        "source",
        "seq",
        F.col("fields").isNull().alias("not_object"),
        (F.col("fields").isNotNull() & record_id.isNull()).alias("no_id"),
    )


def _health_rollup(facts: DataFrame) -> DataFrame:
    delivery = F.struct("source", "seq")
    return facts.groupBy("hour_key", "hour", "entity").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(delivery).alias("deliveries"),
        F.count_distinct(F.when(F.col("not_object"), delivery)).alias("not_object"),
        F.count_distinct(F.when(F.col("no_id"), delivery)).alias("no_id"),
    )


def streaming_ingest_health(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per arrival hour and entity: rows (replays included), deliveries, and
    deliveries that are not objects or lack an id."""
    out = out_dir or work_dir(spark, "streaming_ingest_health")
    stream = stream_table(spark, root, "intake_records", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        configure(batch.sparkSession)
        refresh_rollup(_health_facts(batch), batch_id, out, "hour_key", _health_rollup)

    run_available(stream, handle, f"{out}/_checkpoint")
    return read_result(spark, out, HEALTH_SCHEMA)


# --- first arrivals ---------------------------------------------------------------


def streaming_event_dedup(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Pass on each event id's first arrival once, across batches and restarts.

    A streaming aggregation keeps, per event id in the state store, the first
    arrival seen so far (the least row by arrival stamp, then eventTime,
    resourceId, userId, countryCode) and the first and last micro-batch times
    that touched the id; ``current_timestamp()`` is the micro-batch's fixed
    time, stored in the offset log, so a replayed batch sees the same value.
    In update mode each batch hands over only the ids it touched; those whose
    first batch is this one are new and are appended. The work per batch is
    proportional to the batch, never to the ids emitted before. Output files
    are partitioned by batch_id and overwritten per batch, so a replay cannot
    emit an id twice.
    """
    out = out_dir or work_dir(spark, "streaming_event_dedup")
    table = f"{out}/result"
    stream = stream_table(spark, root, "resource_events", max_files_per_trigger)
    order = F.struct(*[F.col(c) for c in FIRST_ARRIVAL_ORDER])
    firsts = (
        stream.where(F.col("eventId").isNotNull())
        .withColumn("_batch_time", F.current_timestamp())
        .groupBy("eventId")
        .agg(
            F.min(order).alias("_first"),
            F.min("_batch_time").alias("_first_batch"),
            F.max("_batch_time").alias("_last_batch"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        configure(batch.sparkSession)
        new = batch.where(F.col("_first_batch") == F.col("_last_batch")).select(
            "eventId", *[F.col(f"_first.{c}").alias(c) for c in FIRST_ARRIVAL_ORDER]
        )
        (
            new.select(*EVENT_COLUMNS, F.lit(int(batch_id)).cast("long").alias("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table)
        )

    # Every id ever seen stays in the state, so it is kept on disk, not in memory.
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (
            firsts.writeStream.outputMode("update")
            .foreachBatch(handle)
            .option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set(provider, before)
    if query.exception() is not None:
        raise query.exception()
    schema = (
        "eventId string, eventTime timestamp_ntz, eventProcessingTime timestamp_ntz, "
        "resourceId string, userId string, countryCode string, batch_id long"
    )
    return read_written(spark, table, schema).select(*EVENT_COLUMNS)


# --- event-time windows ---------------------------------------------------------


def streaming_event_time_windows(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    lateness: str = "2 hours",
    clock_error: str = "1 hour",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly event counts by client event time. An hour is emitted once the
    watermark (latest event time seen minus ``lateness``) passes its end;
    events older than the watermark are dropped, and hours still open when the
    input ends are emitted by later runs. An event dated more than
    ``clock_error`` after its arrival comes from a wrong clock and is left out:
    it would move the watermark past everybody else's events.
    """
    out = out_dir or work_dir(spark, "streaming_event_time_windows")
    stream = stream_table(spark, root, "resource_events", max_files_per_trigger)
    windows = (
        stream.where(F.col("eventTime") <= F.col("eventProcessingTime") + F.expr(f"INTERVAL {clock_error}"))
        # Watermarks need TIMESTAMP; the session zone is UTC.
        .withColumn("_t", F.col("eventTime").cast("timestamp"))
        .withWatermark("_t", lateness)
        .groupBy(F.window("_t", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct("userId").alias("users_approx"))
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("hour"),
            F.col("w.end").cast("timestamp_ntz").alias("hour_end"),
            "events",
            "users_approx",
        )
    )
    query = (
        windows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out}/result")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(
        "hour timestamp_ntz, hour_end timestamp_ntz, events bigint, users_approx bigint"
    ).parquet(f"{out}/result")


# --- reference SQL (DuckDB, over views named like the stored tables) ---------
# Each stream, run to the end of its input, holds what these queries return
# over the same rows.

STREAMING_DAILY_RESOURCE_COUNTS_SQL = report.DAILY_RESOURCE_EVENT_COUNTS_SQL

STREAMING_TOP_RESOURCES_SQL = report.TOP_DAILY_RESOURCE_GROUPS_SQL

STREAMING_EVENT_DEDUP_SQL = """
SELECT eventId, eventTime, eventProcessingTime, resourceId, userId, countryCode FROM (
    SELECT *, row_number() OVER (PARTITION BY eventId ORDER BY eventProcessingTime ASC NULLS FIRST,
               eventTime ASC NULLS FIRST, resourceId ASC NULLS FIRST, userId ASC NULLS FIRST,
               countryCode ASC NULLS FIRST) AS rn
    FROM resource_events WHERE eventId IS NOT NULL
) WHERE rn = 1
"""
