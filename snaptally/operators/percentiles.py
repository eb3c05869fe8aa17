"""Exact nearest-rank percentiles per group, without sorting a group in one task.

``percentile_disc`` keeps every distinct value of a group in one task's
memory, and a window over a group's values sorts them all in one task. Here
the work is split in two levels, both plain aggregations:

1. values are counted per (group, bucket), where the bucket is an
   order-preserving log-scale function of the value (``sub_buckets`` per
   doubling of the magnitude, so at most a few thousand buckets per group for
   64-bit values); cumulative counts over a group's buckets locate the bucket
   that holds each wanted rank;
2. only the rows of those target buckets (at most one per group and
   percentile) are counted per distinct value, and cumulative counts within
   each target bucket give the exact value.

A group with billions of rows thus costs a small window over its buckets and,
for each percentile, one over the distinct values of a single bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(value: Column, sub_buckets: int) -> Column:
    """A non-decreasing function of a numeric value: ranges of the value map to
    consecutive integers, finer near zero and coarser for large magnitudes."""
    v = value.cast("double")
    magnitude = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(float(sub_buckets))).cast("long")
    return F.when(v < 0, -magnitude - F.lit(1)).otherwise(magnitude)


def _rank(total: Column, p: float) -> Column:
    # Decimal arithmetic: 0.57 * 100 in floating point is 57.000000000000007,
    # whose ceiling would pick the wrong rank.
    return F.ceil(total.cast("decimal(20,0)") * F.lit(str(p)).cast("decimal(12,10)"))


def nearest_rank_percentiles(
    df: DataFrame,
    group: list[str],
    value: str,
    percentiles: dict[str, float],
    sub_buckets: int = 16,
) -> DataFrame:
    """For each group and each ``name -> p``: the smallest value with at least a
    fraction ``p`` of the group's non-null values at or below it. ``value`` is
    numeric; groups without non-null values have no row."""
    values = df.where(F.col(value).isNotNull()).select(
        *group, F.col(value), _bucket(F.col(value), sub_buckets).alias("_b")
    )

    # Level 1: cumulative counts over each group's buckets.
    buckets = values.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*group).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = buckets.select(
        *group,
        "_b",
        (F.sum("_c").over(running) - F.col("_c")).alias("_before"),
        F.sum("_c").over(running).alias("_upto"),
        F.sum("_c").over(Window.partitionBy(*group)).alias("_total"),
    )
    wanted = F.array(
        *[F.struct(F.lit(name).alias("name"), _rank(F.col("_total"), p).alias("rank"))
          for name, p in percentiles.items()]
    )
    targets = (
        cumulative.select(*group, "_b", "_before", "_upto", F.explode(wanted).alias("_w"))
        .where((F.col("_w.rank") > F.col("_before")) & (F.col("_w.rank") <= F.col("_upto")))
        .select(
            *group, "_b", F.col("_w.name").alias("_name"),
            (F.col("_w.rank") - F.col("_before")).alias("_need"),
        )
    )

    # Level 2: exact counts inside the target buckets only.
    chosen = targets.select(*group, "_b").distinct().alias("c")
    # null-safe keys: a null group key is a group of its own
    match = [F.col(f"v.{g}").eqNullSafe(F.col(f"c.{g}")) for g in group]
    inside = (
        values.alias("v")
        .join(chosen, [*match, F.col("v._b") == F.col("c._b")], "left_semi")
        .groupBy(*group, "_b", value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    within = Window.partitionBy(*group, "_b").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inside = inside.withColumn("_cum", F.sum("_c").over(within)).alias("i")
    keys = [F.col(f"i.{g}").eqNullSafe(F.col(f"t.{g}")) for g in group]
    picked = (
        inside.join(targets.alias("t"), [*keys, F.col("i._b") == F.col("t._b")])
        .where(F.col("i._cum") >= F.col("t._need"))
        .groupBy(*[F.col(f"t.{g}").alias(g) for g in group], F.col("t._name").alias("_name"))
        .agg(F.min(F.col(f"i.{value}")).alias("_v"))
    )
    return picked.groupBy(*group).agg(
        *[F.max(F.when(F.col("_name") == name, F.col("_v"))).alias(name) for name in percentiles]
    )
