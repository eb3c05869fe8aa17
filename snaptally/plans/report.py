"""The top-ten engagement report and the queries around it.

The report counts events per (processing day, category, resource) over all
history, keeps the ten largest counts, labels them with the run date and looks
up the category and resource names, failing rather than guessing when a name is
ambiguous. It is published as dated, pipe-delimited text.

Plan shape: events are counted per (day, resourceId) first, so only partial
counts cross the shuffle and join to resources; the top-k is a
``TakeOrderedAndProject``; names are looked up after the limit, against the
dimension rows of the at most k kept keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptally.functions.report import REPORT_COLUMNS, report_file_name, report_line
from snaptally.functions.time import processing_day
from snaptally.operators.joins import (
    count_values_with_null,
    events_with_resources as pair_events_resources,
    guarded_lookup,
    pair_counts_with_resources,
)
from snaptally.operators.ranking import top_k_global, top_k_per_group
from snaptally.sinks.files import write_dated_text
from snaptally.sources.tables import read_categories, read_events, read_resources

GROUP_ORDER = [("n", True), ("day", False), ("categoryId", False), ("resourceId", False)]


def count_daily_resource_events(events: DataFrame, resources: DataFrame) -> DataFrame:
    """n = non-null eventIds per (processing day, categoryId, resourceId) over
    all (event, resources row) pairs; a group of only null ids has n = 0."""
    per_day = (
        events.where(F.col("resourceId").isNotNull())
        .groupBy(processing_day().alias("day"), "resourceId")
        .agg(F.count("eventId").alias("n"))
    )
    pairs = pair_counts_with_resources(per_day, resources, ["categoryId"])
    return pairs.groupBy("day", "categoryId", "resourceId").agg(
        F.sum("n").cast("long").alias("n")
    )


def top_groups(events: DataFrame, resources: DataFrame, k: int = 10) -> DataFrame:
    """The first k groups by n descending, then day, categoryId, resourceId
    ascending with nulls first; ``rank`` is the place from 1."""
    counts = count_daily_resource_events(events, resources)
    return top_k_global(counts, GROUP_ORDER, k).select(
        F.col("rank").cast("int").alias("rank"), "day", "categoryId", "resourceId", "n"
    )


def _run_date_column(run_date: str | dt.date | None):
    if run_date is None:
        return F.current_date()
    return F.lit(str(run_date)).cast("date")


def report_rows(
    events: DataFrame,
    resources: DataFrame,
    categories: DataFrame,
    run_date: str | dt.date | None = None,
    k: int = 10,
    top: DataFrame | None = None,
) -> DataFrame:
    """Report rows with their ``rank`` and counted ``day`` kept for ordering.

    position is the count, date the run date. Category names come from the
    distinct names in ``categories``, resource names from the resource's single
    row; two candidates fail the job when the rows are computed. ``top`` may be
    the already computed :func:`top_groups`.
    """
    top = top if top is not None else top_groups(events, resources, k)
    named = guarded_lookup(
        top, categories, "categoryId", "categoryName", "categoryName",
        distinct_values=True, what="category name",
    )
    named = guarded_lookup(
        named, resources, "resourceId", "resourceName", "resourceName",
        distinct_values=False, what="resources row",
    )
    return named.select(
        "rank",
        "day",
        F.col("n").alias("position"),
        _run_date_column(run_date).alias("date"),
        "categoryId",
        "categoryName",
        "resourceId",
        "resourceName",
    )


def top_resources(
    events: DataFrame,
    resources: DataFrame,
    categories: DataFrame,
    run_date: str | dt.date | None = None,
    k: int = 10,
) -> DataFrame:
    """The report as a DataFrame of its six columns, in report order."""
    rows = report_rows(events, resources, categories, run_date, k)
    return rows.orderBy("rank").select(*REPORT_COLUMNS)


def render_report(rows: DataFrame, run_date: str | dt.date | None = None) -> DataFrame:
    """One row: the published file name and the exact text (lines in report
    order, joined by newlines, none trailing; no rows give '')."""
    lines = rows.select("rank", report_line(*REPORT_COLUMNS).alias("line"))
    text = lines.agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("rank", "line"))), lambda x: x["line"]
            ),
            "\n",
        ).alias("text")
    )
    return text.select(report_file_name(_run_date_column(run_date)).alias("file_name"), "text")


# --- jobs over a folder of stored tables ------------------------------------


def _materialized_rows(spark: SparkSession, root: str, run: str, k: int) -> DataFrame:
    """Report rows over the stored tables, with the top-k groups computed once:
    the rows and both name lookups read the same cached at most k rows instead
    of each re-aggregating every (day, resource) group. The cache is tagged
    with a run id, so a later run never reuses rows computed from older files;
    a lost block is recomputed from lineage."""
    import uuid

    events, resources = read_events(spark, root), read_resources(spark, root)
    tagged = top_groups(events, resources, k).withColumn("_run", F.lit(uuid.uuid4().hex)).cache()
    top = tagged.drop("_run")
    return report_rows(events, resources, read_categories(spark, root), run, k, top=top)


def _resolved_run_date(spark: SparkSession, run_date):
    """One run date for both the rows and the file name (read once)."""
    if run_date is not None:
        return str(run_date)
    return str(spark.range(1).select(F.current_date()).first()[0])


def top_resources_report(
    spark: SparkSession,
    root: str,
    run_date: str | dt.date | None = None,
    out_dir: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Compute and publish the report; returns the published rows.

    The text is written under ``<out_dir>/<YYYY-MM-DD>.csv``, replacing that
    date's report only. ``out_dir`` defaults to a folder below the shared root.
    """
    from snaptally.config import work_dir

    run = _resolved_run_date(spark, run_date)
    # At most k rows: cached so the published text and the returned rows come
    # from one evaluation of the name lookups.
    rows = _materialized_rows(spark, root, run, k).cache()
    target = out_dir or work_dir(spark, "top_resources_report")
    published = rows.select("rank", report_line(*REPORT_COLUMNS).alias("line"))
    write_dated_text(published, target, run)
    return rows.orderBy("rank").select(*REPORT_COLUMNS)


def report_text(spark: SparkSession, root: str, run_date: str | dt.date | None = None) -> DataFrame:
    run = _resolved_run_date(spark, run_date)
    return render_report(_materialized_rows(spark, root, run, 10), run)


def top_daily_resource_groups(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return top_groups(read_events(spark, root), read_resources(spark, root), k)


def daily_resource_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return count_daily_resource_events(read_events(spark, root), read_resources(spark, root))


def events_with_resources(spark: SparkSession, root: str) -> DataFrame:
    return pair_events_resources(read_events(spark, root), read_resources(spark, root))


def distinct_category_names(spark: SparkSession, root: str) -> DataFrame:
    return read_categories(spark, root).select("categoryId", "categoryName").distinct()


def category_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Per category id used anywhere: how many distinct names it has (null is
    one), the name when unambiguous, and how many resources rows use it."""
    categories = read_categories(spark, root).where(F.col("categoryId").isNotNull())
    resources = read_resources(spark, root).where(F.col("categoryId").isNotNull())
    names = categories.groupBy("categoryId").agg(
        count_values_with_null("categoryName").alias("names"),
        F.max("categoryName").alias("_name"),
    )
    used = resources.groupBy("categoryId").agg(F.count(F.lit(1)).alias("resources"))
    both = names.join(used, "categoryId", "full_outer")
    n = F.coalesce(F.col("names"), F.lit(0)).cast("long")
    return both.select(
        "categoryId",
        n.alias("names"),
        F.when(n == 1, F.col("_name")).alias("categoryName"),
        (n > 1).alias("ambiguous"),
        F.coalesce(F.col("resources"), F.lit(0)).cast("long").alias("resources"),
    )


def duplicate_resource_rows(spark: SparkSession, root: str) -> DataFrame:
    """Resource ids stored on two or more rows."""
    resources = read_resources(spark, root).where(F.col("resourceId").isNotNull())
    row = F.struct(
        "resourceName", "categoryId", "providerId", "promotion", "createdAt"
    )
    # count_distinct skips a struct only when the struct itself is null, never
    # for null fields, so rows with nulls still count as their own values.
    return (
        resources.groupBy("resourceId")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(row).alias("distinct_rows"),
            F.count_distinct("resourceName").alias("names"),
            F.min("createdAt").alias("first_created"),
            F.max("createdAt").alias("last_created"),
        )
        .where(F.col("rows") >= 2)
    )


def daily_top_resources_per_category(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    counts = count_daily_resource_events(read_events(spark, root), read_resources(spark, root))
    ranked = top_k_per_group(
        counts, ["day", "categoryId"], [("n", True), ("resourceId", False)], k
    )
    return ranked.select("day", "categoryId", F.col("rank").cast("int"), "resourceId", "n")


def processing_vs_event_day(spark: SparkSession, root: str) -> DataFrame:
    events = read_events(spark, root)
    day = processing_day()
    event_day = F.to_date("eventTime")
    return events.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(event_day < day).alias("earlier"),
        F.count_if(event_day > day).alias("later"),
        F.count_if(F.col("eventTime").isNull()).alias("no_event_time"),
    )


# --- reference SQL (DuckDB, over views named like the stored tables) ---------

_COUNTS = """
    SELECT CAST(e.eventProcessingTime AS DATE) AS day, r.categoryId, r.resourceId,
           COUNT(e.eventId) AS n
    FROM resource_events e JOIN resources r ON e.resourceId = r.resourceId
    GROUP BY 1, 2, 3
"""

DAILY_RESOURCE_EVENT_COUNTS_SQL = _COUNTS

TOP_DAILY_RESOURCE_GROUPS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, day, categoryId, resourceId, n FROM (
    SELECT row_number() OVER (ORDER BY n DESC, day ASC NULLS FIRST,
               categoryId ASC NULLS FIRST, resourceId ASC NULLS FIRST) AS rank, *
    FROM ({_COUNTS})
) WHERE rank <= 10
"""

EVENTS_WITH_RESOURCES_SQL = """
SELECT e.eventId, e.eventTime, e.eventProcessingTime, e.resourceId, e.userId, e.countryCode,
       r.resourceName, r.categoryId, r.providerId, r.promotion, r.createdAt
FROM resource_events e JOIN resources r ON e.resourceId = r.resourceId
"""

DISTINCT_CATEGORY_NAMES_SQL = "SELECT DISTINCT categoryId, categoryName FROM categories"

CATEGORY_NAME_CONFLICTS_SQL = """
WITH ids AS (
    SELECT categoryId FROM categories WHERE categoryId IS NOT NULL
    UNION SELECT categoryId FROM resources WHERE categoryId IS NOT NULL
), names AS (
    SELECT categoryId,
           COUNT(DISTINCT categoryName) + MAX(CASE WHEN categoryName IS NULL THEN 1 ELSE 0 END) AS names,
           MAX(categoryName) AS name
    FROM categories WHERE categoryId IS NOT NULL GROUP BY 1
), used AS (
    SELECT categoryId, COUNT(*) AS resources FROM resources WHERE categoryId IS NOT NULL GROUP BY 1
)
SELECT i.categoryId, CAST(COALESCE(n.names, 0) AS BIGINT) AS names,
       CASE WHEN n.names = 1 THEN n.name END AS categoryName,
       COALESCE(n.names, 0) > 1 AS ambiguous,
       CAST(COALESCE(u.resources, 0) AS BIGINT) AS resources
FROM ids i LEFT JOIN names n ON i.categoryId = n.categoryId
LEFT JOIN used u ON i.categoryId = u.categoryId
"""

DUPLICATE_RESOURCE_ROWS_SQL = """
WITH d AS (
    SELECT resourceId, COUNT(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM resources WHERE resourceId IS NOT NULL) GROUP BY 1
)
SELECT r.resourceId, COUNT(*) AS "rows", MAX(d.distinct_rows) AS distinct_rows,
       COUNT(DISTINCT r.resourceName) AS names,
       MIN(r.createdAt) AS first_created, MAX(r.createdAt) AS last_created
FROM resources r JOIN d ON r.resourceId = d.resourceId
GROUP BY 1 HAVING COUNT(*) >= 2
"""

DAILY_TOP_RESOURCES_PER_CATEGORY_SQL = f"""
SELECT day, categoryId, CAST(rank AS INTEGER) AS rank, resourceId, n FROM (
    SELECT *, row_number() OVER (PARTITION BY day, categoryId
                                 ORDER BY n DESC, resourceId ASC NULLS FIRST) AS rank
    FROM ({_COUNTS})
) WHERE rank <= 10
"""

PROCESSING_VS_EVENT_DAY_SQL = """
SELECT CAST(eventProcessingTime AS DATE) AS day, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE CAST(eventTime AS DATE) < CAST(eventProcessingTime AS DATE)) AS earlier,
       COUNT(*) FILTER (WHERE CAST(eventTime AS DATE) > CAST(eventProcessingTime AS DATE)) AS later,
       COUNT(*) FILTER (WHERE eventTime IS NULL) AS no_event_time
FROM resource_events GROUP BY 1
"""
