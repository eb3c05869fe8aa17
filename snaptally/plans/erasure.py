"""Erases users from every store that holds their data, and proves it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptally.config import work_dir
from snaptally.operators.ranking import top_k_global
from snaptally.sinks.stores import write_new_table
from snaptally.sources.tables import read_events, read_intake, read_users

# The value of every "userId" key in a text, whether or not the text is whole JSON.
_NAMED_USER = r'"userId"\s*:\s*("[^"\\]*+(?:\\.[^"\\]*+)*+"|-?\d[\d.eE+-]*)'


class UsersRemain(RuntimeError):
    """Data of an erased user was found in a store that had just been written."""


def users_in_payload(payload: Column) -> Column:
    """All user ids that a delivered text names, as text; also from arrays, broken
    JSON, nested objects and keys that a later one replaces."""
    values = F.regexp_extract_all(payload, F.lit(_NAMED_USER), F.lit(1))
    text = F.transform(
        values, lambda v: F.when(v.startswith('"'), F.coalesce(F.try_parse_json(v).cast("string"), v)).otherwise(v)
    )
    return F.array_distinct(text)


# Each store's reader, and the users that a row of it holds data of.
STORES = {
    "events": (read_events, lambda: F.array("userId")),
    "users": (read_users, lambda: F.array("userId")),
    "deliveries": (read_intake, lambda: users_in_payload(F.col("payload"))),
}


def _found(rows: DataFrame, store: str, user_ids: list[str]) -> DataFrame:
    """Rows per requested user in a store."""
    named = rows.select(F.explode(STORES[store][1]()).alias("userId")).where(F.col("userId").isin(user_ids))
    return named.groupBy("userId").agg(F.count(F.lit(1)).alias("erased")).withColumn("store", F.lit(store))


def check_erased(written: dict[str, DataFrame], user_ids: list[str]) -> None:
    """Search stores for erased users once more; raises :class:`UsersRemain` if one is found."""
    left = reduce(DataFrame.unionByName, [_found(rows, store, user_ids) for store, rows in written.items()]).take(5)
    if left:
        raise UsersRemain(f"data of erased users remain: {[(r.store, r.erased) for r in left]}")


def busiest_users(events: DataFrame, k: int = 10) -> list[str]:
    """The ``k`` users with the most event rows, ties by id."""
    counts = events.where(F.col("userId").isNotNull()).groupBy("userId").agg(F.count(F.lit(1)).alias("n"))
    return [r.userId for r in top_k_global(counts, [("n", True), ("userId", False)], k).collect()]


def erase_users(
    spark: SparkSession, root: str, user_ids: list[str] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write events, users and deliveries anew below ``out_dir`` without the given users.

    Without ``user_ids`` the ten busiest users go. The tables in ``root`` stay as
    they are; the caller puts the new ones in their place. ``out_dir`` must not
    hold an earlier run. Returns the rows
    removed per user and store, after a second search of the written tables has
    found none.
    """
    target = out_dir or work_dir(spark, "erased_users")
    if user_ids is None:
        user_ids = busiest_users(read_events(spark, root))
    wanted = sorted(set(user_ids))
    requested = F.array(*[F.lit(u) for u in wanted]).cast("array<string>")
    written, counts = {}, []
    for store, (read, users) in STORES.items():
        rows = read(spark, root)
        # Null where no value matches but some are null: those rows stay too.
        hit = F.coalesce(F.arrays_overlap(users(), requested), F.lit(False))
        written[store] = write_new_table(rows.where(~hit), f"{target}/{store}")
        counts.append(_found(rows, store, wanted))
    check_erased(written, wanted)
    asked = spark.range(1).select(F.explode(requested).alias("userId"), F.array(*map(F.lit, STORES)).alias("store"))
    erased = asked.select("userId", F.explode("store").alias("store")).join(
        reduce(DataFrame.unionByName, counts), ["userId", "store"], "left"
    )
    return write_new_table(
        erased.select("userId", "store", F.coalesce("erased", F.lit(0)).alias("erased")), f"{target}/account"
    )


# --- the same results in SQL ---------------------------------------------------

ERASE_USERS_SQL = r"""
WITH asked AS (
  SELECT userId FROM resource_events WHERE userId IS NOT NULL GROUP BY userId ORDER BY count(*) DESC, userId LIMIT 10
),
named AS (
  SELECT 'events' AS store, userId FROM resource_events
  UNION ALL SELECT 'users', userId FROM app_users
  UNION ALL SELECT 'deliveries', unnest(list_distinct(list_transform(
    regexp_extract_all(payload, '"userId"\s*:\s*("[^"]*"|-?[0-9][0-9.eE+-]*)', 1), lambda v: trim(v, '"')))) FROM intake_records
)
SELECT a.userId, s.store, count(n.userId) AS erased
FROM asked a CROSS JOIN (SELECT DISTINCT store FROM named) s
LEFT JOIN named n ON n.userId = a.userId AND n.store = s.store
GROUP BY a.userId, s.store
"""
