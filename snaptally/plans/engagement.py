"""Engagement analytics over the stored events, resources, categories and users.

Every aggregation here is a ``groupBy`` with map-side partial aggregation, so a
hot resource or a bot user is reduced to one partial row per map task before
the shuffle. Distinct counts use Spark's two-phase distinct aggregation, which
shuffles on (group, value) and so spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from snaptally.functions.payload import strip_space
from snaptally.functions.time import millis_between, processing_day, utc_hour
from snaptally.operators.joins import EVENT_COLUMNS, pair_counts_with_resources
from snaptally.operators.percentiles import nearest_rank_percentiles
from snaptally.operators.ranking import top_k_per_group
from snaptally.operators.sessions import sessionize
from snaptally.schemas import EVENTS
from snaptally.sinks.stores import read_written
from snaptally.sources.tables import read_categories, read_events, read_resources, read_users


def normalized_country(col: str = "countryCode"):
    """Country code without outer white space, upper-cased; empty or null
    gives null."""
    c = F.upper(strip_space(F.col(col)))
    return F.when(c != "", c)


# --- catalog coverage --------------------------------------------------------


def resources_without_events(spark: SparkSession, root: str) -> DataFrame:
    resources = read_resources(spark, root).where(F.col("resourceId").isNotNull())
    # Distinct ids first: map-side partial dedup shrinks the events side to one
    # row per id and task before the anti-join shuffles it.
    seen = (
        read_events(spark, root)
        .select("resourceId")
        .where(F.col("resourceId").isNotNull())
        .distinct()
    )
    return (
        resources.join(seen, "resourceId", "left_anti")
        .groupBy("resourceId")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("createdAt").alias("first_created"))
    )


def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    """Events the report cannot count: null or unknown resource id."""
    # Summarise per resourceId first, so the anti-join moves one row per id
    # (a hot resource included) instead of every event.
    per_id = (
        read_events(spark, root)
        .groupBy("resourceId")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("eventProcessingTime").alias("first_seen"),
            F.max("eventProcessingTime").alias("last_seen"),
        )
    )
    known = read_resources(spark, root).select("resourceId").where(F.col("resourceId").isNotNull())
    orphans = per_id.join(known, "resourceId", "left_anti")
    return orphans.select(
        "resourceId",
        F.when(F.col("resourceId").isNull(), "null").otherwise("unknown").alias("reason"),
        "events",
        "first_seen",
        "last_seen",
    )


def category_catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    resources = read_resources(spark, root)
    named_ids = (
        read_categories(spark, root)
        .select("categoryId")
        .where(F.col("categoryId").isNotNull())
        .distinct()
        .withColumn("named", F.lit(True))
    )
    summary = resources.groupBy("categoryId").agg(
        F.count_distinct("resourceId").alias("resources"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("promotion")).alias("promoted_rows"),
        F.count_distinct("providerId").alias("providers"),
    )
    return summary.join(named_ids, "categoryId", "left").select(
        "categoryId",
        "resources",
        "rows",
        "promoted_rows",
        "providers",
        F.coalesce(F.col("named"), F.lit(False)).alias("named"),
    )


def resource_engagement_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per stored resource id (with or without events), each event row once."""
    ids = (
        read_resources(spark, root)
        .select("resourceId")
        .where(F.col("resourceId").isNotNull())
        .distinct()
    )
    totals = (
        read_events(spark, root)
        .where(F.col("resourceId").isNotNull())
        .groupBy("resourceId")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("eventId").alias("event_ids"),
            F.count_distinct("userId").alias("users"),
            F.min("eventProcessingTime").alias("first_seen"),
            F.max("eventProcessingTime").alias("last_seen"),
        )
    )
    zero = F.lit(0).cast("long")
    return ids.join(totals, "resourceId", "left").select(
        "resourceId",
        F.coalesce("events", zero).alias("events"),
        F.coalesce("event_ids", zero).alias("event_ids"),
        F.coalesce("users", zero).alias("users"),
        "first_seen",
        "last_seen",
    )


# --- daily breakdowns ----------------------------------------------------------


def _paired_daily(spark: SparkSession, root: str, attributes: list[str], extra_keys: list[str]):
    """Events pre-aggregated per (day, resourceId, extra keys) and paired with
    every resources row of the id. Each partial row carries its event count."""
    events = read_events(spark, root).where(F.col("resourceId").isNotNull())
    partial = events.groupBy(
        processing_day().alias("day"), "resourceId", *extra_keys
    ).agg(F.count(F.lit(1)).alias("_events"))
    return pair_counts_with_resources(partial, read_resources(spark, root), attributes)


def category_daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    pairs = _paired_daily(spark, root, ["categoryId"], ["userId"])
    return pairs.groupBy("day", "categoryId").agg(
        F.sum("_events").cast("long").alias("events"),
        F.count_distinct("userId").alias("users"),
    )


def provider_daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    pairs = _paired_daily(spark, root, ["providerId"], ["userId"])
    return pairs.groupBy("day", "providerId").agg(
        F.sum("_events").cast("long").alias("events"),
        F.count_distinct("resourceId").alias("resources"),
        F.count_distinct("userId").alias("users"),
    )


def promotion_daily_share(spark: SparkSession, root: str) -> DataFrame:
    pairs = _paired_daily(spark, root, ["promotion"], [])
    out = pairs.groupBy("day").agg(
        F.sum("_events").cast("long").alias("events"),
        F.coalesce(F.sum(F.when(F.col("promotion"), F.col("_events"))), F.lit(0))
        .cast("long")
        .alias("promoted"),
        F.coalesce(F.sum(F.when(F.col("promotion").isNull(), F.col("_events"))), F.lit(0))
        .cast("long")
        .alias("unknown"),
    )
    return out.withColumn("share", (F.col("promoted") / F.col("events")).cast("double"))


def country_daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    events = read_events(spark, root)
    return events.groupBy(processing_day().alias("day"), normalized_country().alias("country")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("userId").alias("users")
    )


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    events = read_events(spark, root)
    return events.groupBy(processing_day().alias("day")).agg(
        F.count_distinct("userId").alias("users"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("userId").isNull()).alias("anonymous"),
    )


def user_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    events = read_events(spark, root).where(F.col("userId").isNotNull())
    return events.groupBy("userId", processing_day().alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("resourceId").alias("resources"),
        F.min("eventProcessingTime").alias("first_seen"),
        F.max("eventProcessingTime").alias("last_seen"),
    )


def hourly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    events = read_events(spark, root)
    return events.groupBy(utc_hour("eventProcessingTime").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("eventId").alias("event_ids"),
        F.count_distinct("resourceId").alias("resources"),
    )


# --- arrival lag and lateness ------------------------------------------------


def _lags(spark: SparkSession, root: str) -> DataFrame:
    events = read_events(spark, root).where(F.col("eventTime").isNotNull())
    return events.select(
        processing_day().alias("day"),
        millis_between("eventProcessingTime", "eventTime").alias("lag_ms"),
    )


def event_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per processing day: lag count, min, max, mean and exact nearest-rank
    p50 and p99 of the client-to-arrival lag in milliseconds."""
    lags = _lags(spark, root)
    stats = lags.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("lag_ms").alias("min_ms"),
        F.max("lag_ms").alias("max_ms"),
        F.avg("lag_ms").cast("double").alias("mean_ms"),
    )
    pct = nearest_rank_percentiles(lags, ["day"], "lag_ms", {"p50_ms": 0.5, "p99_ms": 0.99})
    return stats.join(pct, "day").select(
        "day", "rows", "min_ms", "max_ms", "mean_ms", "p50_ms", "p99_ms"
    )


def late_events(spark: SparkSession, root: str, threshold: str = "1 hour") -> DataFrame:
    events = read_events(spark, root).where(F.col("eventTime").isNotNull())
    late = F.col("eventTime") < F.col("eventProcessingTime") - F.expr(f"INTERVAL {threshold}")
    future = F.col("eventTime") > F.col("eventProcessingTime")
    seconds = F.timestamp_diff("SECOND", F.col("eventTime"), F.col("eventProcessingTime"))
    return events.where(late | future).select(
        "eventId",
        "resourceId",
        "userId",
        "eventTime",
        "eventProcessingTime",
        F.when(future, "future").otherwise("late").alias("kind"),
        seconds.cast("long").alias("lag_seconds"),
    )


# --- duplicates --------------------------------------------------------------


def duplicate_event_ids(spark: SparkSession, root: str) -> DataFrame:
    events = read_events(spark, root).where(F.col("eventId").isNotNull())
    row = F.struct(*EVENT_COLUMNS)
    return (
        events.groupBy("eventId")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(row).alias("distinct_rows"),
            F.count_distinct("eventProcessingTime").alias("stamps"),
            F.min("eventProcessingTime").alias("first_seen"),
            F.max("eventProcessingTime").alias("last_seen"),
            F.count_distinct(processing_day()).alias("days"),
        )
        .where(F.col("rows") >= 2)
    )


FIRST_ARRIVAL_ORDER = ["eventProcessingTime", "eventTime", "resourceId", "userId", "countryCode"]


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per non-null eventId: the least eventProcessingTime, then the
    first by eventTime, resourceId, userId, countryCode with nulls first.

    ``min`` of a struct orders field by field with nulls first, so this is a
    plain hash aggregation with partial merging; no sort or window.
    """
    order = F.struct(*[F.col(c) for c in FIRST_ARRIVAL_ORDER])
    kept = (
        events.where(F.col("eventId").isNotNull())
        .groupBy("eventId")
        .agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("copies"))
    )
    return kept.select("eventId", *[F.col(f"_first.{c}").alias(c) for c in FIRST_ARRIVAL_ORDER], "copies").select(
        *EVENT_COLUMNS, "copies"
    )


def dedup_events(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the deduplicated events as a table split by processing day and
    return it as read back."""
    from snaptally.config import work_dir

    target = out_dir or work_dir(spark, "dedup_events")
    deduped = first_arrivals(read_events(spark, root)).withColumn("day", processing_day())
    # Range-partition by (day, eventId) so each task writes one or two day
    # folders: a plain partitioned write would open a file per task and day.
    (
        deduped.repartitionByRange("day", "eventId")
        .write.mode("overwrite")
        .partitionBy("day")
        .parquet(target)
    )
    stored = StructType([*EVENTS, StructField("copies", LongType()), StructField("day", DateType())])
    return read_written(spark, target, stored).select(*EVENT_COLUMNS, "copies")


# --- per-group rankings and users --------------------------------------------


def country_top_resources(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    events = read_events(spark, root).where(F.col("resourceId").isNotNull())
    counts = events.groupBy(normalized_country().alias("country"), "resourceId").agg(
        F.count(F.lit(1)).alias("events")
    )
    ranked = top_k_per_group(counts, ["country"], [("events", True), ("resourceId", False)], k)
    return ranked.select("country", F.col("rank").cast("int"), "resourceId", "events")


AGE_BANDS = [(13, 17, "13-17"), (18, 24, "18-24"), (25, 34, "25-34"), (35, 44, "35-44"),
             (45, 54, "45-54"), (55, 64, "55-64"), (65, 120, "65+")]


def known_ages(users: DataFrame) -> DataFrame:
    """userId -> age, for users whose every row carries the same non-null age."""
    return (
        users.where(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(
            F.count_distinct("age").alias("_ages"),
            F.count_if(F.col("age").isNull()).alias("_missing"),
            F.max("age").alias("age"),
        )
        .where((F.col("_ages") == 1) & (F.col("_missing") == 0))
        .select("userId", "age")
    )


def age_band(age):
    band = F.lit("invalid")
    for low, high, label in reversed(AGE_BANDS):
        band = F.when((age >= low) & (age <= high), label).otherwise(band)
    return F.when(age.isNull(), "unknown").otherwise(band)


def engagement_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Events are first reduced to (userId, events) so the join to user ages
    moves one row per user, not one per event."""
    per_user = read_events(spark, root).groupBy("userId").agg(F.count(F.lit(1)).alias("_events"))
    ages = known_ages(read_users(spark, root))
    banded = per_user.join(ages, "userId", "left").withColumn("band", age_band(F.col("age")))
    return banded.groupBy("band").agg(
        F.sum("_events").cast("long").alias("events"),
        F.count("userId").alias("users"),
    )


def user_sessions(spark: SparkSession, root: str, gap: str = "30 minutes") -> DataFrame:
    events = read_events(spark, root).where(F.col("userId").isNotNull())
    return sessionize(events, "userId", "eventProcessingTime", gap, "resourceId")


def resource_unique_users(spark: SparkSession, root: str) -> DataFrame:
    events = read_events(spark, root).where(F.col("resourceId").isNotNull())
    return events.groupBy("resourceId").agg(
        F.count_distinct("userId").alias("users"), F.count(F.lit(1)).alias("events")
    )


def daily_resource_counts(events: DataFrame) -> DataFrame:
    """n per (resourceId, processing day), non-null ids only."""
    return (
        events.where(F.col("resourceId").isNotNull())
        .groupBy("resourceId", processing_day().alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def resource_daily_change(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change, via a join to the previous calendar day's count
    (a missing day counts 0, which a row-wise lag would not see)."""
    counts = daily_resource_counts(read_events(spark, root))
    previous = counts.select(
        "resourceId", F.date_add("day", 1).alias("day"), F.col("n").alias("prev")
    )
    joined = counts.join(previous, ["resourceId", "day"], "left")
    prev = F.coalesce(F.col("prev"), F.lit(0)).cast("long")
    return joined.select("resourceId", "day", "n", prev.alias("prev"), (F.col("n") - prev).alias("change"))


def trending_decay_scores(spark: SparkSession, root: str, decay: float = 0.5) -> DataFrame:
    """score(r, d) = n(r, d) + decay * score(r, d - 1) on every calendar day from
    the resource's first active day to the table's last day."""
    from snaptally.operators.decay import decayed_scores

    events = read_events(spark, root)
    counts = daily_resource_counts(events)
    last_day = events.agg(F.max(processing_day()).alias("last_day"))
    return decayed_scores(counts, last_day, decay)


def co_engaged_resource_pairs(spark: SparkSession, root: str, min_users: int = 2) -> DataFrame:
    from snaptally.operators.cooccurrence import co_occurrence_counts

    events = read_events(spark, root).where(
        F.col("userId").isNotNull() & F.col("resourceId").isNotNull()
    )
    pairs = co_occurrence_counts(events, "userId", "resourceId", least=min_users)
    return pairs.select(
        F.col("item_a").alias("resource_a"), F.col("item_b").alias("resource_b"), "users"
    )



# --- cohorts and breakdowns ---------------------------------------------------


def resource_retention_cohorts(spark: SparkSession, root: str, weeks: int = 4) -> DataFrame:
    """Per resource and cohort week (the Monday of each user's first
    engagement with the resource): cohort size and how many of those users
    engaged with it again 1..``weeks`` weeks later.

    Activity is first reduced to distinct (resource, user, week) rows; the
    first week comes from a window over each (resource, user), so a hot
    resource is spread over its users rather than held by one task.
    """
    events = read_events(spark, root).where(
        F.col("resourceId").isNotNull() & F.col("userId").isNotNull()
    )
    activity = events.select(
        "resourceId", "userId", F.date_trunc("week", processing_day()).cast("date").alias("week")
    ).distinct()
    first = F.min("week").over(Window.partitionBy("resourceId", "userId"))
    offsets = activity.select(
        "resourceId",
        "userId",
        first.alias("cohort_week"),
        (F.datediff("week", first) / 7).cast("int").alias("offset"),
    )
    counts = offsets.groupBy("resourceId", "cohort_week").agg(
        F.count_if(F.col("offset") == 0).alias("users"),
        *[F.count_if(F.col("offset") == w).alias(f"week_{w}") for w in range(1, weeks + 1)],
    )
    return counts


def category_country_mix(spark: SparkSession, root: str) -> DataFrame:
    """Events per processing day, category and normalized client country,
    over (event, resources row) pairs."""
    pairs = _paired_daily_by(spark, root, ["categoryId"], normalized_country().alias("country"))
    return pairs.groupBy("day", "categoryId", "country").agg(
        F.sum("_events").cast("long").alias("events")
    )


def provider_top_resources(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k resources with the most paired events for each provider over all
    history (rank 1..k, ties broken by resourceId)."""
    events = read_events(spark, root).where(F.col("resourceId").isNotNull())
    per_resource = events.groupBy("resourceId").agg(F.count(F.lit(1)).alias("_events"))
    pairs = pair_counts_with_resources(per_resource, read_resources(spark, root), ["providerId"])
    totals = pairs.groupBy("providerId", "resourceId").agg(F.sum("_events").cast("long").alias("events"))
    ranked = top_k_per_group(totals, ["providerId"], [("events", True), ("resourceId", False)], k)
    return ranked.select("providerId", F.col("rank").cast("int"), "resourceId", "events")


def user_category_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Per user and category: the user's paired events in the category and
    their share of all the user's paired events, as input to recommendation
    and targeting. A null categoryId is a category of its own.

    Events are first reduced to (userId, resourceId) counts, so a bot or a hot
    resource crosses the shuffle as partial counts; after pairing, a user holds
    at most one row per category, which bounds the window that sums the
    user's total.
    """
    events = read_events(spark, root).where(
        F.col("resourceId").isNotNull() & F.col("userId").isNotNull()
    )
    per_resource = events.groupBy("userId", "resourceId").agg(F.count(F.lit(1)).alias("_events"))
    pairs = pair_counts_with_resources(per_resource, read_resources(spark, root), ["categoryId"])
    per_category = pairs.groupBy("userId", "categoryId").agg(
        F.sum("_events").cast("long").alias("events")
    )
    total = F.sum("events").over(Window.partitionBy("userId"))
    return per_category.withColumn("share", (F.col("events") / total).cast("double"))


def resource_promotion_lift(spark: SparkSession, root: str) -> DataFrame:
    """Events per resource before and after it was first stored as promoted,
    as daily rates, to measure what promotion brings.

    ``promoted_at`` is the earliest createdAt of a resources row of the id with
    promotion true. Each event row of the id counts once, before when its
    arrival stamp is earlier than ``promoted_at`` and after otherwise. Rates
    are per day of the events table's time span (first to last arrival stamp)
    on each side of ``promoted_at``; a side with no time in the span has a null
    rate, and ``lift`` (after / before) is null when the rate before is null or
    zero.

    Only the two needed event columns are shuffled; a resource with a large
    share of all events is split over several tasks by AQE's skewed-join
    handling, since the promoted side holds one row per resource.
    """
    all_events = read_events(spark, root)
    events = all_events.where(F.col("resourceId").isNotNull())
    promoted = (
        read_resources(spark, root)
        .where(F.col("promotion") & F.col("resourceId").isNotNull())
        .groupBy("resourceId")
        .agg(F.min("createdAt").alias("promoted_at"))
    )
    span = all_events.agg(
        F.min("eventProcessingTime").alias("_start"), F.max("eventProcessingTime").alias("_end")
    )
    start = span.select("_start").scalar()
    end = span.select("_end").scalar()
    stamps = events.select("resourceId", F.col("eventProcessingTime").alias("_t"))
    counts = promoted.join(stamps, "resourceId", "left").groupBy("resourceId", "promoted_at").agg(
        F.count_if(F.col("_t") < F.col("promoted_at")).alias("events_before"),
        F.count_if(F.col("_t") >= F.col("promoted_at")).alias("events_after"),
    )
    day_ms = 86_400_000.0

    def rate(n, earlier, later):
        ms = millis_between(later, earlier)
        return F.when(ms > 0, n / (ms / F.lit(day_ms))).cast("double")

    out = counts.select(
        "resourceId",
        "promoted_at",
        "events_before",
        "events_after",
        rate(F.col("events_before"), start, F.col("promoted_at")).alias("daily_before"),
        rate(F.col("events_after"), F.col("promoted_at"), end).alias("daily_after"),
    )
    return out.withColumn(
        "lift",
        F.when(F.col("daily_before") > 0, F.col("daily_after") / F.col("daily_before")).cast("double"),
    )


def _paired_daily_by(spark: SparkSession, root: str, attributes: list[str], key):
    """Like the daily pairing above, with one extra computed grouping key."""
    events = read_events(spark, root).where(F.col("resourceId").isNotNull())
    partial = events.groupBy(processing_day().alias("day"), "resourceId", key).agg(
        F.count(F.lit(1)).alias("_events")
    )
    return pair_counts_with_resources(partial, read_resources(spark, root), attributes)


# --- reference SQL (DuckDB, over views named like the stored tables) ---------

_DAY = "CAST(eventProcessingTime AS DATE)"
_COUNTRY = r"NULLIF(UPPER(regexp_replace(countryCode, '^\s+|\s+$', '', 'g')), '')"

RESOURCES_WITHOUT_EVENTS_SQL = """
SELECT resourceId, COUNT(*) AS "rows", MIN(createdAt) AS first_created
FROM resources r
WHERE resourceId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM resource_events e WHERE e.resourceId = r.resourceId)
GROUP BY 1
"""

ORPHAN_EVENTS_SQL = """
SELECT resourceId, CASE WHEN resourceId IS NULL THEN 'null' ELSE 'unknown' END AS reason,
       COUNT(*) AS events, MIN(eventProcessingTime) AS first_seen, MAX(eventProcessingTime) AS last_seen
FROM resource_events e
WHERE resourceId IS NULL
   OR NOT EXISTS (SELECT 1 FROM resources r WHERE r.resourceId = e.resourceId)
GROUP BY 1
"""

CATEGORY_CATALOG_SUMMARY_SQL = """
WITH s AS (
    SELECT categoryId, COUNT(DISTINCT resourceId) AS resources, COUNT(*) AS "rows",
           COUNT(*) FILTER (WHERE promotion) AS promoted_rows,
           COUNT(DISTINCT providerId) AS providers
    FROM resources GROUP BY 1
)
SELECT s.*, COALESCE(s.categoryId IN (SELECT categoryId FROM categories WHERE categoryId IS NOT NULL),
                     false) AS named
FROM s
"""

RESOURCE_ENGAGEMENT_TOTALS_SQL = """
WITH ids AS (SELECT DISTINCT resourceId FROM resources WHERE resourceId IS NOT NULL),
t AS (
    SELECT resourceId, COUNT(*) AS events, COUNT(DISTINCT eventId) AS event_ids,
           COUNT(DISTINCT userId) AS users, MIN(eventProcessingTime) AS first_seen,
           MAX(eventProcessingTime) AS last_seen
    FROM resource_events GROUP BY 1
)
SELECT ids.resourceId, COALESCE(t.events, 0) AS events, COALESCE(t.event_ids, 0) AS event_ids,
       COALESCE(t.users, 0) AS users, t.first_seen, t.last_seen
FROM ids LEFT JOIN t ON ids.resourceId = t.resourceId
"""

CATEGORY_DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(e.eventProcessingTime AS DATE) AS day, r.categoryId, COUNT(*) AS events,
       COUNT(DISTINCT e.userId) AS users
FROM resource_events e JOIN resources r ON e.resourceId = r.resourceId
GROUP BY 1, 2
"""

COUNTRY_DAILY_EVENT_COUNTS_SQL = f"""
SELECT {_DAY} AS day, {_COUNTRY} AS country, COUNT(*) AS events, COUNT(DISTINCT userId) AS users
FROM resource_events GROUP BY 1, 2
"""

PROVIDER_DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(e.eventProcessingTime AS DATE) AS day, r.providerId, COUNT(*) AS events,
       COUNT(DISTINCT e.resourceId) AS resources, COUNT(DISTINCT e.userId) AS users
FROM resource_events e JOIN resources r ON e.resourceId = r.resourceId
GROUP BY 1, 2
"""

PROMOTION_DAILY_SHARE_SQL = """
SELECT day, events, promoted, unknown, CAST(promoted AS DOUBLE) / events AS share FROM (
    SELECT CAST(e.eventProcessingTime AS DATE) AS day, COUNT(*) AS events,
           COUNT(*) FILTER (WHERE r.promotion) AS promoted,
           COUNT(*) FILTER (WHERE r.promotion IS NULL) AS unknown
    FROM resource_events e JOIN resources r ON e.resourceId = r.resourceId
    GROUP BY 1
)
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS day, COUNT(DISTINCT userId) AS users, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE userId IS NULL) AS anonymous
FROM resource_events GROUP BY 1
"""

USER_DAILY_ACTIVITY_SQL = f"""
SELECT userId, {_DAY} AS day, COUNT(*) AS events, COUNT(DISTINCT resourceId) AS resources,
       MIN(eventProcessingTime) AS first_seen, MAX(eventProcessingTime) AS last_seen
FROM resource_events WHERE userId IS NOT NULL GROUP BY 1, 2
"""

HOURLY_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', eventProcessingTime) AS hour, COUNT(*) AS events,
       COUNT(DISTINCT eventId) AS event_ids, COUNT(DISTINCT resourceId) AS resources
FROM resource_events GROUP BY 1
"""

EVENT_ARRIVAL_LAG_SQL = f"""
WITH l AS (
    SELECT {_DAY} AS day, epoch_ms(eventProcessingTime) - epoch_ms(eventTime) AS lag
    FROM resource_events WHERE eventTime IS NOT NULL
), r AS (
    SELECT day, lag, row_number() OVER (PARTITION BY day ORDER BY lag) AS rn,
           COUNT(*) OVER (PARTITION BY day) AS n
    FROM l
)
SELECT day, COUNT(*) AS "rows", MIN(lag) AS min_ms, MAX(lag) AS max_ms,
       AVG(lag)::DOUBLE AS mean_ms,
       MIN(lag) FILTER (WHERE rn >= CEIL(n * 0.5)) AS p50_ms,
       MIN(lag) FILTER (WHERE rn >= CEIL(n * 0.99)) AS p99_ms
FROM r GROUP BY 1
"""

LATE_EVENTS_SQL = """
SELECT eventId, resourceId, userId, eventTime, eventProcessingTime,
       CASE WHEN eventTime > eventProcessingTime THEN 'future' ELSE 'late' END AS kind,
       CAST(trunc((epoch_ms(eventProcessingTime) - epoch_ms(eventTime)) / 1000.0) AS BIGINT) AS lag_seconds
FROM resource_events
WHERE eventTime IS NOT NULL
  AND (eventTime < eventProcessingTime - INTERVAL 1 HOUR OR eventTime > eventProcessingTime)
"""

DUPLICATE_EVENT_IDS_SQL = f"""
WITH d AS (
    SELECT eventId, COUNT(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM resource_events WHERE eventId IS NOT NULL) GROUP BY 1
)
SELECT e.eventId, COUNT(*) AS "rows", MAX(d.distinct_rows) AS distinct_rows,
       COUNT(DISTINCT eventProcessingTime) AS stamps, MIN(eventProcessingTime) AS first_seen,
       MAX(eventProcessingTime) AS last_seen, COUNT(DISTINCT {_DAY}) AS days
FROM resource_events e JOIN d ON e.eventId = d.eventId
GROUP BY 1 HAVING COUNT(*) >= 2
"""

DEDUP_EVENTS_SQL = """
SELECT eventId, eventTime, eventProcessingTime, resourceId, userId, countryCode, copies FROM (
    SELECT *, row_number() OVER (PARTITION BY eventId ORDER BY eventProcessingTime ASC NULLS FIRST,
               eventTime ASC NULLS FIRST, resourceId ASC NULLS FIRST, userId ASC NULLS FIRST,
               countryCode ASC NULLS FIRST) AS rn,
           COUNT(*) OVER (PARTITION BY eventId) AS copies
    FROM resource_events WHERE eventId IS NOT NULL
) WHERE rn = 1
"""

COUNTRY_TOP_RESOURCES_SQL = f"""
WITH c AS (
    SELECT {_COUNTRY} AS country, resourceId, COUNT(*) AS events
    FROM resource_events WHERE resourceId IS NOT NULL GROUP BY 1, 2
)
SELECT country, CAST(rank AS INTEGER) AS rank, resourceId, events FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY events DESC, resourceId ASC NULLS FIRST) AS rank
    FROM c
) WHERE rank <= 5
"""

ENGAGEMENT_BY_AGE_BAND_SQL = """
WITH ages AS (
    SELECT userId, MAX(age) AS age FROM app_users WHERE userId IS NOT NULL GROUP BY 1
    HAVING COUNT(DISTINCT age) = 1 AND COUNT(*) FILTER (WHERE age IS NULL) = 0
), b AS (
    SELECT e.userId,
           CASE WHEN a.age IS NULL THEN 'unknown'
                WHEN a.age BETWEEN 13 AND 17 THEN '13-17'
                WHEN a.age BETWEEN 18 AND 24 THEN '18-24'
                WHEN a.age BETWEEN 25 AND 34 THEN '25-34'
                WHEN a.age BETWEEN 35 AND 44 THEN '35-44'
                WHEN a.age BETWEEN 45 AND 54 THEN '45-54'
                WHEN a.age BETWEEN 55 AND 64 THEN '55-64'
                WHEN a.age BETWEEN 65 AND 120 THEN '65+'
                ELSE 'invalid' END AS band
    FROM resource_events e LEFT JOIN ages a ON e.userId = a.userId
)
SELECT band, COUNT(*) AS events, COUNT(DISTINCT userId) AS users FROM b GROUP BY 1
"""

USER_SESSIONS_SQL = """
WITH f AS (
    SELECT userId, eventProcessingTime AS ts, resourceId,
           CASE WHEN lag(eventProcessingTime) OVER w IS NULL
                  OR eventProcessingTime > lag(eventProcessingTime) OVER w + INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS new
    FROM resource_events WHERE userId IS NOT NULL
    WINDOW w AS (PARTITION BY userId ORDER BY eventProcessingTime
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), g AS (
    SELECT *, SUM(new) OVER (PARTITION BY userId ORDER BY ts, new DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM f
)
SELECT userId, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS events,
       COUNT(DISTINCT resourceId) AS resources
FROM g GROUP BY userId, sid
"""

RESOURCE_UNIQUE_USERS_SQL = """
SELECT resourceId, COUNT(DISTINCT userId) AS users, COUNT(*) AS events
FROM resource_events WHERE resourceId IS NOT NULL GROUP BY 1
"""

_DAILY_RESOURCE_COUNTS = f"""
    SELECT resourceId, {_DAY} AS day, COUNT(*) AS n
    FROM resource_events WHERE resourceId IS NOT NULL GROUP BY 1, 2
"""

RESOURCE_DAILY_CHANGE_SQL = f"""
WITH c AS ({_DAILY_RESOURCE_COUNTS})
SELECT c.resourceId, c.day, c.n, COALESCE(p.n, 0) AS prev, c.n - COALESCE(p.n, 0) AS change
FROM c LEFT JOIN c p ON p.resourceId = c.resourceId AND p.day = c.day - 1
"""

CO_ENGAGED_RESOURCE_PAIRS_SQL = """
WITH u AS (
    SELECT DISTINCT userId, resourceId FROM resource_events
    WHERE userId IS NOT NULL AND resourceId IS NOT NULL
)
SELECT a.resourceId AS resource_a, b.resourceId AS resource_b, COUNT(*) AS users
FROM u a JOIN u b ON a.userId = b.userId AND a.resourceId < b.resourceId
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

TRENDING_DECAY_SCORES_SQL = f"""
WITH c AS ({_DAILY_RESOURCE_COUNTS}),
last AS (SELECT MAX({_DAY}) AS ld FROM resource_events),
f AS (SELECT resourceId, MIN(day) AS fd FROM c GROUP BY 1),
g AS (
    SELECT f.resourceId, CAST(unnest(generate_series(f.fd, last.ld, INTERVAL 1 DAY)) AS DATE) AS day
    FROM f, last
)
SELECT g.resourceId, g.day, COALESCE(MAX(CASE WHEN c.day = g.day THEN c.n END), 0) AS n,
       SUM(c.n * POWER(0.5, g.day - c.day)) AS score
FROM g JOIN c ON c.resourceId = g.resourceId AND c.day <= g.day
GROUP BY 1, 2
"""

RESOURCE_RETENTION_COHORTS_SQL = f"""
WITH a AS (
    SELECT DISTINCT resourceId, userId, CAST(date_trunc('week', {_DAY}) AS DATE) AS week
    FROM resource_events WHERE resourceId IS NOT NULL AND userId IS NOT NULL
), f AS (
    SELECT resourceId, userId, MIN(week) AS cohort_week FROM a GROUP BY 1, 2
), o AS (
    SELECT a.resourceId, f.cohort_week, CAST((a.week - f.cohort_week) / 7 AS INTEGER) AS off
    FROM a JOIN f ON a.resourceId = f.resourceId AND a.userId = f.userId
)
SELECT resourceId, cohort_week, COUNT(*) FILTER (WHERE off = 0) AS users,
       COUNT(*) FILTER (WHERE off = 1) AS week_1, COUNT(*) FILTER (WHERE off = 2) AS week_2,
       COUNT(*) FILTER (WHERE off = 3) AS week_3, COUNT(*) FILTER (WHERE off = 4) AS week_4
FROM o GROUP BY 1, 2
"""

CATEGORY_COUNTRY_MIX_SQL = f"""
SELECT CAST(e.eventProcessingTime AS DATE) AS day, r.categoryId,
       {_COUNTRY.replace("countryCode", "e.countryCode")} AS country, COUNT(*) AS events
FROM resource_events e JOIN resources r ON e.resourceId = r.resourceId
GROUP BY 1, 2, 3
"""

PROVIDER_TOP_RESOURCES_SQL = """
WITH t AS (
    SELECT r.providerId, e.resourceId, COUNT(*) AS events
    FROM resource_events e JOIN resources r ON e.resourceId = r.resourceId
    GROUP BY 1, 2
)
SELECT providerId, CAST(rank AS INTEGER) AS rank, resourceId, events FROM (
    SELECT *, row_number() OVER (PARTITION BY providerId ORDER BY events DESC, resourceId ASC NULLS FIRST) AS rank
    FROM t
) WHERE rank <= 5
"""

USER_CATEGORY_AFFINITY_SQL = """
WITH p AS (
    SELECT e.userId, r.categoryId, COUNT(*) AS events
    FROM resource_events e JOIN resources r ON e.resourceId = r.resourceId
    WHERE e.userId IS NOT NULL
    GROUP BY 1, 2
)
SELECT userId, categoryId, events, events / SUM(events) OVER (PARTITION BY userId) AS share FROM p
"""

RESOURCE_PROMOTION_LIFT_SQL = """
WITH p AS (
    SELECT resourceId, MIN(createdAt) AS promoted_at FROM resources
    WHERE promotion AND resourceId IS NOT NULL GROUP BY 1
), c AS (
    SELECT p.resourceId, p.promoted_at,
           COUNT(*) FILTER (WHERE e.eventProcessingTime < p.promoted_at) AS events_before,
           COUNT(*) FILTER (WHERE e.eventProcessingTime >= p.promoted_at) AS events_after
    FROM p LEFT JOIN resource_events e ON e.resourceId = p.resourceId
    GROUP BY 1, 2
), r AS (
    SELECT c.*,
           epoch_ms(c.promoted_at) - epoch_ms((SELECT MIN(eventProcessingTime) FROM resource_events)) AS ms_before,
           epoch_ms((SELECT MAX(eventProcessingTime) FROM resource_events)) - epoch_ms(c.promoted_at) AS ms_after
    FROM c
), d AS (
    SELECT resourceId, promoted_at, events_before, events_after,
           CASE WHEN ms_before > 0 THEN events_before / (ms_before / 86400000.0) END AS daily_before,
           CASE WHEN ms_after > 0 THEN events_after / (ms_after / 86400000.0) END AS daily_after
    FROM r
)
SELECT *, CASE WHEN daily_before > 0 THEN daily_after / daily_before END AS lift FROM d
"""
