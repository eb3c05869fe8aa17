"""Each row's predecessor in time, for keys of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_BUSY_KEYS = 1_000


def last_before(rows: DataFrame, key: str, time: str, value: str, into: str, tie: tuple[str, ...] = ()) -> DataFrame:
    """Add ``into``: the last non-null ``value`` before each row among the rows of its ``key``.

    Rows are ordered by ``time`` and then ``tie``, nulls first. Keys with more than one in
    ``MAX_BUSY_KEYS`` rows are at most that many; their rows are ordered hour by
    hour in tasks of their own, and each hour takes the last value of those
    before it. ``rows`` is read several times, so it should be a stored table.
    Rows with a null ``key`` are left out.
    """
    keyed = rows.where(F.col(key).isNotNull())
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    # The total is summed from the same counts, so that Spark makes them once for both.
    average = counts.agg(F.sum("_rows").alias("n")).select(F.floor(F.col("n") / MAX_BUSY_KEYS)).scalar()
    busy = counts.where(F.col("_rows") > average)
    hour = F.date_trunc("hour", time).cast("timestamp_ntz")
    sliced = keyed.join(F.broadcast(busy), key, "left").withColumn("_hour", F.when(F.col("_rows").isNotNull(), hour))
    order = [time, *tie]
    earlier = Window.partitionBy(key, "_hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = sliced.withColumn(into, F.last(value, ignorenulls=True).over(earlier))

    # The last value of each hour, handed on to the next hours that have rows.
    hours = (
        sliced.where(F.col("_hour").isNotNull())
        .groupBy(key, "_hour")
        .agg(F.max(F.when(F.col(value).isNotNull(), F.struct(*order, value))).alias("_last"))
    )
    before = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = hours.select(key, "_hour", F.last(f"_last.{value}", ignorenulls=True).over(before).alias("_carried"))
    return (
        within.join(handed_on, [key, "_hour"], "left")
        .withColumn(into, F.coalesce(into, "_carried"))
        .select(*rows.columns, into)
    )
