"""Joins between events, resources and categories.

Resources and categories are append-only, so one id can sit on several rows.
Pairings follow inner-join semantics exactly: an event pairs with every
resources row of its id, and ids compare as exact text.

No join here forces a broadcast of a growing table: Spark's size estimate and
AQE pick broadcast or sort-merge at run time. The only explicit broadcasts are
of top-k results, whose size is bounded by k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = [
    "eventId",
    "eventTime",
    "eventProcessingTime",
    "resourceId",
    "userId",
    "countryCode",
]
RESOURCE_ATTRIBUTES = ["resourceName", "categoryId", "providerId", "promotion", "createdAt"]


def events_with_resources(events: DataFrame, resources: DataFrame) -> DataFrame:
    """Every (event row, resources row) pair with equal resourceId."""
    res = resources.where(F.col("resourceId").isNotNull()).select(
        "resourceId", *RESOURCE_ATTRIBUTES
    )
    return events.join(res, "resourceId", "inner").select(
        *EVENT_COLUMNS, *RESOURCE_ATTRIBUTES
    )


def pair_counts_with_resources(
    counts: DataFrame, resources: DataFrame, attributes: list[str]
) -> DataFrame:
    """Join per-resourceId partial counts to every resources row of the id.

    Aggregating events before this join is what keeps the plan cheap at scale:
    only one row per (group, resourceId) crosses the shuffle, so a resource that
    draws a third of all events costs one partial row per map task instead of a
    third of the event table on one reducer. A resource on k rows still counts
    its events k times, as the pairing semantics require.
    """
    res = resources.where(F.col("resourceId").isNotNull()).select("resourceId", *attributes)
    return counts.join(res, "resourceId", "inner")


def categories_with_resources(categories: DataFrame, resources: DataFrame) -> DataFrame:
    """Every (categories row, resources row) pair with equal categoryId, keeping
    a single categoryId column."""
    cats = categories.where(F.col("categoryId").isNotNull()).select(
        "categoryId", "categoryName"
    )
    return cats.join(resources, "categoryId", "inner").select(
        "categoryId",
        "categoryName",
        "resourceId",
        "resourceName",
        "providerId",
        "promotion",
        "createdAt",
    )


def count_values_with_null(col: str) -> Column:
    """Number of distinct values of ``col``, a null counting as one value."""
    return F.count_distinct(F.col(col)) + F.max(F.col(col).isNull().cast("int"))


def guarded_lookup(
    keys: DataFrame,
    dimension: DataFrame,
    key: str,
    value: str,
    out: str,
    distinct_values: bool,
    what: str,
) -> DataFrame:
    """Attach ``dimension.value`` to each row of ``keys`` by ``key``, the way a
    scalar subquery would: no match gives null and more than one candidate
    fails the job.

    With ``distinct_values`` the candidates are the distinct values (null is a
    value of its own), otherwise they are the rows. The dimension is first cut
    down to the keys present in ``keys``, which is a small bounded set here (a
    top-k result), so the grouping touches only matching rows. The error is
    raised after the join, so only keys that are actually looked up can fail.
    """
    wanted = F.broadcast(keys.select(key).where(F.col(key).isNotNull()).distinct())
    candidates = dimension.select(key, value).join(wanted, key, "left_semi")
    counted = candidates.groupBy(key).agg(
        (count_values_with_null(value) if distinct_values else F.count(F.lit(1))).alias(
            "_matches"
        ),
        F.max(value).alias("_value"),
    )
    joined = keys.join(counted, key, "left")
    message = F.concat(F.lit(f"more than one {what} for {key} "), F.col(key))
    return joined.withColumn(
        out,
        F.when(F.col("_matches") > 1, F.raise_error(message)).otherwise(F.col("_value")),
    ).drop("_matches", "_value")


MAX_HOT_KEYS = 10_000


def join_to_unique(rows: DataFrame, found: DataFrame, key: str | list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``found``, which has each ``key`` at most once.

    Keys of more than one in ``MAX_HOT_KEYS`` rows are at most that many, so what
    was found for them is broadcast and their rows stay where they are. The rest
    is shuffled, and no key of it fills a task. Both inputs are read several
    times, so they should be stored tables.
    """
    keys = [key] if isinstance(key, str) else key
    average = rows.agg(F.count(F.lit(1)).alias("n")).select(F.floor(F.col("n") / MAX_HOT_KEYS)).scalar()
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = F.broadcast(counts.where(F.col("_rows") > average).select(*keys))
    few = rows.join(F.broadcast(found.join(hot, keys, "left_semi")), keys)
    return few.unionByName(rows.join(hot, keys, "left_anti").join(found, keys))
