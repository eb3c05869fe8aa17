"""Approximate and sampled views of the events table, in bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptally.functions.time import millis_between, processing_day
from snaptally.operators.sketches import approx_distinct, heavy_hitters
from snaptally.sources.tables import read_events


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    events = read_events(spark, root).withColumn("day", processing_day())
    out = approx_distinct(
        events, ["day"], "userId", log_entries=14, extra_aggs=[F.count(F.lit(1)).alias("events")]
    )
    return out.select("day", "events", F.col("userId_approx").alias("users_approx"))


def approx_resource_unique_users(spark: SparkSession, root: str) -> DataFrame:
    """Per resource: events and estimated distinct users. There is one sketch
    per resource in every partial aggregation, so the size matters: 4,096 hashes
    (32 KB at most) keep a 15% error more than nine standard errors away."""
    events = read_events(spark, root).where(F.col("resourceId").isNotNull())
    out = approx_distinct(
        events, ["resourceId"], "userId", extra_aggs=[F.count(F.lit(1)).alias("events")]
    )
    return out.select("resourceId", "events", F.col("userId_approx").alias("users_approx"))


def approx_arrival_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles (``percentile_approx``): rank error at most
    rows / accuracy, with a fixed-size summary per day."""
    events = read_events(spark, root).where(F.col("eventTime").isNotNull())
    lags = events.select(
        processing_day().alias("day"), millis_between("eventProcessingTime", "eventTime").alias("lag_ms")
    )
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "day",
        "rows",
        F.col("_q")[0].cast("long").alias("p50_ms"),
        F.col("_q")[1].cast("long").alias("p90_ms"),
        F.col("_q")[2].cast("long").alias("p99_ms"),
    )


def heavy_hitter_resources(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    events = read_events(spark, root)
    return heavy_hitters(events, "resourceId", share)


def sample_events(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability
    ``fraction``. The draw is a hash of the row's place in its file and the seed,
    so it does not depend on how the files are split among tasks."""
    events = read_events(spark, root)
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed))
    return events.where(F.pmod(place, F.lit(1 << 53)) < F.lit(int(fraction * (1 << 53))))
