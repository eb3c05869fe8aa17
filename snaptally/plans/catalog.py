"""Catalog exploration and the history of the append-only resources table.

``explore_catalog`` and ``snapshot_schema_profile`` work on JSON-lines
snapshots of the stored tables, read back with inferred schemas, as a catalog
export would be. The snapshot files are written by Spark from the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptally.operators.joins import categories_with_resources
from snaptally.schemas import CATEGORIES, EVENTS, RESOURCES
from snaptally.sources.snapshots import (
    profile_json_fields,
    read_snapshot,
    write_snapshots,
)
from snaptally.sources.tables import read_categories, read_resources

VERSION_COLUMNS = ["resourceName", "categoryId", "providerId", "promotion"]


def category_resource_listing(spark: SparkSession, root: str) -> DataFrame:
    return categories_with_resources(read_categories(spark, root), read_resources(spark, root))


def latest_resources(resources: DataFrame) -> DataFrame:
    """One row per non-null resourceId: greatest createdAt, ties broken by the
    first of resourceName, categoryId, providerId, promotion (nulls first).

    The ordering key is a struct compared field by field: descending createdAt
    is encoded as the negated epoch, and ``min`` of a struct puts nulls first.
    """
    order = F.struct(
        (-F.unix_micros(F.col("createdAt").cast("timestamp"))).alias("_t"),
        *[F.col(c) for c in VERSION_COLUMNS],
        F.col("createdAt"),
    )
    winner = (
        resources.where(F.col("resourceId").isNotNull())
        .groupBy("resourceId")
        .agg(F.min(order).alias("_w"), F.count(F.lit(1)).alias("versions"))
    )
    return winner.select(
        "resourceId",
        *[F.col(f"_w.{c}").alias(c) for c in VERSION_COLUMNS],
        F.col("_w.createdAt").alias("createdAt"),
        "versions",
    )


def latest_resource_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return latest_resources(read_resources(spark, root))


def resource_versions(resources: DataFrame, chunk_days: int = 1) -> DataFrame:
    """Validity intervals: consecutive rows with equal values form one version.

    Rows are ordered per resource by createdAt, then the version columns
    (nulls first). A window over a resource's whole history would sort a
    resource resent very often in one task, so the history is cut into chunks
    of ``chunk_days`` days: changes are flagged within each (resource, chunk),
    and a second window over each resource's chunk summaries (one row per
    chunk) decides whether a chunk's first row starts a version and numbers the
    versions across chunks. ``valid_to`` is found the same way.
    """
    # Identical rows sit next to each other in the order and never open a
    # version, so only distinct rows enter the windows.
    rows = (
        resources.where(F.col("resourceId").isNotNull())
        .select("resourceId", *VERSION_COLUMNS, "createdAt")
        .distinct()
    )
    values = F.struct(*VERSION_COLUMNS)
    # Rows without a stamp sort first, as a chunk of their own.
    day = F.unix_date(F.to_date("createdAt"))
    rows = rows.withColumn(
        "_chunk", F.coalesce(F.floor(day / F.lit(chunk_days)), F.lit(-(2**62))).cast("long")
    )
    order = [F.col("createdAt").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in VERSION_COLUMNS]]
    in_chunk = Window.partitionBy("resourceId", "_chunk").orderBy(*order)
    prev = F.lag(values).over(in_chunk)
    flagged = rows.select(
        "resourceId", "_chunk", *VERSION_COLUMNS, "createdAt",
        F.row_number().over(in_chunk).alias("_pos"),
        F.lead(F.lit(1)).over(in_chunk).isNull().alias("_last"),
        # A null-safe comparison: structs with equal fields (nulls equal) match.
        F.when(prev.isNotNull() & ~prev.eqNullSafe(values), 1).otherwise(0).alias("_change"),
    )

    # One row per (resource, chunk): its first and last values and the changes
    # inside it; the window over chunks carries the state across chunk edges.
    chunks = flagged.groupBy("resourceId", "_chunk").agg(
        F.max(F.when(F.col("_pos") == 1, values)).alias("_first"),
        F.max(F.when(F.col("_last"), values)).alias("_final"),
        F.sum("_change").alias("_changes"),
    )
    across = Window.partitionBy("resourceId").orderBy("_chunk")
    before = F.lag("_final").over(across)
    opens = F.when(before.isNull() | ~before.eqNullSafe(F.col("_first")), 1).otherwise(0)
    chunks = chunks.withColumn("_opens", opens).withColumn(
        "_offset",
        F.sum(F.col("_opens") + F.col("_changes")).over(across) - F.col("_opens") - F.col("_changes"),
    ).select("resourceId", "_chunk", "_opens", "_offset")

    starts = flagged.join(chunks, ["resourceId", "_chunk"]).withColumn(
        "_new", F.when(F.col("_pos") == 1, F.col("_opens")).otherwise(F.col("_change"))
    )
    numbered = starts.withColumn(
        "version",
        (F.col("_offset") + F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .cast("int"),
    )
    versions = numbered.where(F.col("_new") == 1).select(
        "resourceId", "_chunk", "version", *VERSION_COLUMNS, F.col("createdAt").alias("valid_from")
    )

    # valid_to: the next version's start, within the chunk or else the first
    # version of the next chunk that has one.
    firsts = versions.groupBy("resourceId", "_chunk").agg(F.min("valid_from").alias("_first_from"))
    firsts = firsts.withColumn("_next_from", F.lead("_first_from").over(across)).drop("_first_from")
    by_version = Window.partitionBy("resourceId", "_chunk").orderBy("version")
    has_next = F.lead(F.lit(1)).over(by_version).isNotNull()
    return (
        versions.join(firsts, ["resourceId", "_chunk"])
        .withColumn(
            "valid_to",
            F.when(has_next, F.lead("valid_from").over(by_version)).otherwise(F.col("_next_from")),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
        .drop("_chunk", "_next_from")
    )


def resource_change_history(spark: SparkSession, root: str) -> DataFrame:
    return resource_versions(read_resources(spark, root)).select(
        "resourceId", "version", *VERSION_COLUMNS, "valid_from", "valid_to", "is_current"
    )


# --- JSON snapshots -----------------------------------------------------------

SNAPSHOTS = {"categories": "categories", "resources": "resources", "events": "resource_events"}


def explore_catalog(spark: SparkSession, root: str, snapshot_dir: str | None = None) -> DataFrame:
    """Snapshot the three tables as JSON lines, read them back with inferred
    schemas, and list every category joined to its resources.

    The listing is returned. Beside the snapshots, in ``reports/<name>``, the run
    writes what :func:`describe_snapshots` finds: each snapshot's fields and
    types and the two previews.
    """
    folder = write_snapshots(spark, root, SNAPSHOTS, snapshot_dir)
    for name, report in describe_snapshots(spark, folder).items():
        report.coalesce(1).write.mode("overwrite").parquet(f"{folder}/reports/{name}")
    categories = read_snapshot(spark, folder, "categories", CATEGORIES)
    resources = read_snapshot(spark, folder, "resources", RESOURCES)
    listing = categories_with_resources(categories, resources)
    return listing.select(
        F.col("categoryId").cast("string"),
        F.col("categoryName").cast("string"),
        F.col("resourceId").cast("string"),
        F.col("resourceName").cast("string"),
        F.col("providerId").cast("string"),
        F.col("promotion").cast("boolean"),
        F.to_timestamp(F.col("createdAt").cast("string")).cast("timestamp_ntz").alias("createdAt"),
    )


def describe_snapshots(spark: SparkSession, folder: str, preview: int = 20) -> dict[str, DataFrame]:
    """The exploration's side outputs: each snapshot's inferred fields and
    types, a preview of the listing and a preview of resource category ids."""
    categories = read_snapshot(spark, folder, "categories", CATEGORIES)
    resources = read_snapshot(spark, folder, "resources", RESOURCES)
    events = read_snapshot(spark, folder, "events", EVENTS)
    out = {
        f"schema_{name}": spark.createDataFrame(
            [(f.name, f.dataType.simpleString()) for f in df.schema.fields], "field string, type string"
        )
        for name, df in (("categories", categories), ("resources", resources), ("events", events))
    }
    listing = categories_with_resources(categories, resources)
    out["listing_preview"] = listing.orderBy("categoryId", "resourceId").limit(preview)
    out["category_ids_preview"] = resources.select("categoryId").limit(preview)
    return out


def snapshot_schema_profile(spark: SparkSession, root: str, snapshot_dir: str | None = None) -> DataFrame:
    folder = write_snapshots(spark, root, SNAPSHOTS, snapshot_dir)
    return profile_json_fields(spark, folder, list(SNAPSHOTS))


# --- reference SQL (DuckDB, over views named like the stored tables) ---------

CATEGORY_RESOURCE_LISTING_SQL = """
SELECT c.categoryId, c.categoryName, r.resourceId, r.resourceName, r.providerId, r.promotion,
       r.createdAt
FROM categories c JOIN resources r ON c.categoryId = r.categoryId
"""

EXPLORE_CATALOG_SQL = CATEGORY_RESOURCE_LISTING_SQL

LATEST_RESOURCE_SNAPSHOT_SQL = """
SELECT resourceId, resourceName, categoryId, providerId, promotion, createdAt, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY resourceId ORDER BY createdAt DESC NULLS LAST,
               resourceName ASC NULLS FIRST, categoryId ASC NULLS FIRST,
               providerId ASC NULLS FIRST, promotion ASC NULLS FIRST) AS rn,
           COUNT(*) OVER (PARTITION BY resourceId) AS versions
    FROM resources WHERE resourceId IS NOT NULL
) WHERE rn = 1
"""

RESOURCE_CHANGE_HISTORY_SQL = """
WITH o AS (
    SELECT resourceId, resourceName, categoryId, providerId, promotion, createdAt,
           lag(resourceName) OVER w AS pn, lag(categoryId) OVER w AS pc,
           lag(providerId) OVER w AS pp, lag(promotion) OVER w AS pr,
           row_number() OVER w AS rn
    FROM resources WHERE resourceId IS NOT NULL
    WINDOW w AS (PARTITION BY resourceId ORDER BY createdAt ASC NULLS FIRST,
                 resourceName ASC NULLS FIRST, categoryId ASC NULLS FIRST,
                 providerId ASC NULLS FIRST, promotion ASC NULLS FIRST)
), v AS (
    SELECT * FROM o
    WHERE rn = 1 OR NOT (resourceName IS NOT DISTINCT FROM pn AND categoryId IS NOT DISTINCT FROM pc
                         AND providerId IS NOT DISTINCT FROM pp AND promotion IS NOT DISTINCT FROM pr)
)
SELECT resourceId, CAST(row_number() OVER (PARTITION BY resourceId ORDER BY rn) AS INTEGER) AS version,
       resourceName, categoryId, providerId, promotion, createdAt AS valid_from,
       lead(createdAt) OVER (PARTITION BY resourceId ORDER BY rn) AS valid_to,
       lead(createdAt) OVER (PARTITION BY resourceId ORDER BY rn) IS NULL AS is_current
FROM v
"""
