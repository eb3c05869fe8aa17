"""The fact table for dashboards, and which resource users go to next.

Both start from each event's first arrival, so resends and repeated rows do not
count, and both look back in time: at the resource version in force, and at the
user's previous event.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptally.config import work_dir
from snaptally.functions.time import processing_day
from snaptally.operators.joins import count_values_with_null
from snaptally.operators.timelines import last_before
from snaptally.plans.engagement import EVENT_COLUMNS, first_arrivals, normalized_country
from snaptally.sinks.scratch import scratch_tables
from snaptally.sinks.stores import current_run, publish_run, read_written, write_new_table
from snaptally.sources.tables import read_categories, read_events, read_resources

FACTS = "facts"
QUARANTINE = "quarantine"

FACT_SCHEMA = (
    "eventId string, eventTime timestamp_ntz, eventProcessingTime timestamp_ntz, userId string, country string, "
    "resourceId string, resourceName string, categoryId string, categoryName string, providerId string, "
    "promotion boolean, day date"
)
FACT_COLUMNS = [
    "eventId", "day", "eventTime", "eventProcessingTime", "userId", "country", "resourceId", "resourceName",
    "categoryId", "categoryName", "providerId", "promotion",
]
QUARANTINE_SCHEMA = (
    "eventId string, eventTime timestamp_ntz, eventProcessingTime timestamp_ntz, resourceId string, userId string, "
    "countryCode string, reason string"
)

NO_EVENT_ID = "event id missing"
NO_RESOURCE_ID = "resource id missing"
UNKNOWN_RESOURCE = "resource unknown"

VERSION = ["resourceName", "categoryId", "providerId", "promotion"]
# Before every stamp: from here on, a resource's oldest version is in force.
ALWAYS = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def unambiguous_names(categories: DataFrame) -> DataFrame:
    """``categoryId`` and its only ``categoryName``; ids with several names are left out."""
    return (
        categories.where(F.col("categoryId").isNotNull())
        .groupBy("categoryId")
        .agg(count_values_with_null("categoryName").alias("_names"), F.max("categoryName").alias("categoryName"))
        .where(F.col("_names") == 1)
        .select("categoryId", "categoryName")
    )


def resource_versions(resources: DataFrame, categories: DataFrame) -> DataFrame:
    """``resourceId``, ``since`` and ``version``: one version per stamp, the oldest in force from the start.

    Of several rows with one stamp the first by name, category, provider and
    promotion counts, nulls first. The category's name is part of the version.
    """
    known = resources.where(F.col("resourceId").isNotNull())
    stamped = known.groupBy("resourceId", F.col("createdAt").alias("since")).agg(F.min(F.struct(*VERSION)).alias("_v"))
    oldest = known.groupBy("resourceId").agg(F.min(F.struct("createdAt", *VERSION)).alias("_v"))
    both = stamped.select("resourceId", "since", "_v.*").unionByName(
        oldest.select("resourceId", F.expr(ALWAYS).alias("since"), *[f"_v.{c}" for c in VERSION])
    )
    named = both.join(unambiguous_names(categories), "categoryId", "left")
    return named.select("resourceId", "since", F.struct(*VERSION, "categoryName").alias("version"))


def with_version_in_force(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``version``: the event's resource as it was on arrival; null for an unknown resource.

    Events and versions are put in one order per resource. Versions that begin
    at an event's stamp are in force for it.
    """
    timeline = events.withColumns({"_at": F.col("eventProcessingTime"), "_is_event": F.lit(True)}).unionByName(
        versions.withColumnsRenamed({"since": "_at"}).withColumn("_is_event", F.lit(False)), allowMissingColumns=True
    )
    found = last_before(timeline, "resourceId", "_at", "version", "_in_force", tie=("_is_event",))
    return found.where(F.col("_is_event")).select(*events.columns, F.col("_in_force").alias("version"))


def build_engagement_facts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each event once, with the resource version in force when it arrived.

    The facts are a table split by day. Beside it, ``quarantine`` keeps the rows
    without an event id and the events without a known resource, each with its
    reason. Each run writes both to a folder of its own below ``out_dir``; readers
    see them in place of the earlier run's once both are complete. Returns the
    facts as stored.
    """
    target = out_dir or work_dir(spark, "engagement_facts")
    run = uuid.uuid4().hex
    events = read_events(spark, root)
    versions = resource_versions(read_resources(spark, root), read_categories(spark, root))
    with scratch_tables(spark, "engagement_facts") as stored:
        firsts = stored(first_arrivals(events).select(*EVENT_COLUMNS), "first_arrivals")
        placed = stored(with_version_in_force(firsts, stored(versions, "versions")), "placed")
        _write_facts(placed, f"{target}/{run}/{FACTS}")
        refused = events.where(F.col("eventId").isNull()).select(*EVENT_COLUMNS, F.lit(NO_EVENT_ID).alias("reason"))
        for unusable, reason in (
            (firsts.where(F.col("resourceId").isNull()), NO_RESOURCE_ID),
            (placed.where(F.col("version").isNull()).drop("version"), UNKNOWN_RESOURCE),
        ):
            refused = refused.unionByName(unusable.withColumn("reason", F.lit(reason)))
        write_new_table(refused, f"{target}/{run}/{QUARANTINE}")
    publish_run(spark, target, run)
    return read_facts(spark, target)


def _write_facts(placed: DataFrame, path: str) -> None:
    facts = placed.where(F.col("version").isNotNull()).select(
        "eventId", "eventTime", "eventProcessingTime", "userId", normalized_country().alias("country"), "resourceId",
        *[f"version.{c}" for c in ("resourceName", "categoryId", "categoryName", "providerId", "promotion")],
        processing_day().alias("day"),
    )
    # Each task writes a few days, instead of a file for every day; large days are split.
    write_new_table(facts.hint("rebalance", "day"), path, ("day",))


def read_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The facts as the last complete run left them."""
    return read_written(spark, f"{current_run(spark, out_dir)}/{FACTS}", FACT_SCHEMA).select(*FACT_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows that the last complete run kept out of the facts."""
    return read_written(spark, f"{current_run(spark, out_dir)}/{QUARANTINE}", QUARANTINE_SCHEMA)


def resource_transitions(spark: SparkSession, root: str, gap: str = "30 minutes") -> DataFrame:
    """How often users went from one resource to another within ``gap``, and its share of all ways on."""
    firsts = first_arrivals(read_events(spark, root)).where("userId IS NOT NULL AND resourceId IS NOT NULL")
    visits = firsts.select("userId", "resourceId", "eventProcessingTime", "eventId")
    with scratch_tables(spark, "resource_transitions") as stored:
        counts = _count_steps(stored(visits, "visits"), gap)
        return write_new_table(counts, work_dir(spark, "resource_transitions"))


def _count_steps(visits: DataFrame, gap: str) -> DataFrame:
    visits = visits.withColumn("visit", F.struct("resourceId", "eventProcessingTime"))
    followed = last_before(visits, "userId", "eventProcessingTime", "visit", "previous", tie=("eventId",))
    steps = followed.where(
        (F.col("previous.resourceId") != F.col("resourceId"))
        & (F.col("eventProcessingTime") <= F.col("previous.eventProcessingTime") + F.expr(f"INTERVAL {gap}"))
    )
    # One row per user first, so that counting a busy pair's users needs no set of them.
    counts = (
        steps.groupBy(F.col("previous.resourceId").alias("from_resource"), F.col("resourceId").alias("to_resource"), "userId")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("from_resource", "to_resource")
        .agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("users"))
    )
    leaving = counts.groupBy("from_resource").agg(F.sum("transitions").alias("_all"))
    return counts.join(leaving, "from_resource").select(
        "from_resource", "to_resource", "transitions", "users", (F.col("transitions") / F.col("_all")).alias("share")
    )


# --- the same results in SQL ---------------------------------------------------

_FIRST_ARRIVALS = """
SELECT * FROM resource_events WHERE eventId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY eventId ORDER BY eventProcessingTime, eventTime NULLS FIRST,
  resourceId NULLS FIRST, userId NULLS FIRST, countryCode NULLS FIRST) = 1
"""

BUILD_ENGAGEMENT_FACTS_SQL = f"""
WITH firsts AS ({_FIRST_ARRIVALS}),
names AS (
  SELECT categoryId, max(categoryName) AS categoryName FROM categories WHERE categoryId IS NOT NULL GROUP BY categoryId
  HAVING count(DISTINCT categoryName) + max(CASE WHEN categoryName IS NULL THEN 1 ELSE 0 END) = 1
),
versions AS (
  SELECT e.eventId, e.eventTime, e.eventProcessingTime, e.userId, e.countryCode, r.*,
    row_number() OVER (PARTITION BY e.eventId ORDER BY
      r.createdAt > e.eventProcessingTime,
      CASE WHEN r.createdAt <= e.eventProcessingTime THEN r.createdAt END DESC,
      r.createdAt, r.resourceName NULLS FIRST, r.categoryId NULLS FIRST, r.providerId NULLS FIRST,
      r.promotion NULLS FIRST) AS place
  FROM firsts e JOIN resources r ON e.resourceId = r.resourceId
)
SELECT eventId, CAST(eventProcessingTime AS DATE) AS day, eventTime, eventProcessingTime, userId,
  nullif(upper(regexp_replace(countryCode, '^\\s+|\\s+$', '', 'g')), '') AS country,
  resourceId, resourceName, v.categoryId, categoryName, providerId, promotion
FROM versions v LEFT JOIN names n ON v.categoryId = n.categoryId
WHERE place = 1
"""

RESOURCE_TRANSITIONS_SQL = f"""
WITH firsts AS ({_FIRST_ARRIVALS}),
steps AS (
  SELECT userId, resourceId AS to_resource, eventProcessingTime AS arrived,
    lag(resourceId) OVER w AS from_resource, lag(eventProcessingTime) OVER w AS left_at
  FROM firsts WHERE userId IS NOT NULL AND resourceId IS NOT NULL
  WINDOW w AS (PARTITION BY userId ORDER BY eventProcessingTime, eventId)
)
SELECT from_resource, to_resource, count(*) AS transitions, count(DISTINCT userId) AS users,
  count(*) / sum(count(*)) OVER (PARTITION BY from_resource) AS share
FROM steps WHERE from_resource <> to_resource AND arrived <= left_at + INTERVAL 30 MINUTE
GROUP BY from_resource, to_resource
"""
