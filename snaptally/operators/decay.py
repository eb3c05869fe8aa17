"""Exponentially decayed daily scores: score(d) = n(d) + decay * score(d - 1).

The recursion unrolls to score(d) = sum over d' <= d of n(d') * decay^(d - d').
Days are numbered within epochs short enough that every power of the decay
stays inside double range: inside an epoch the sum is a running window sum of
n(d') * decay^-(d' - epoch start), rescaled by decay^(d - epoch start); the
score carried from earlier epochs is the previous epoch's last score times
decay^(days since). One epoch back is enough: over a whole epoch a score shrinks
to about 1e-100 of itself.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def epoch_days(decay: float) -> int:
    """Days after which ``decay`` to that power is about 1e-100; 0 < decay <= 1."""
    return min(math.ceil(100 / max(-math.log10(decay), 1e-9)), 1 << 30)


def decayed_scores(counts: DataFrame, last_day: DataFrame, decay: float = 0.5) -> DataFrame:
    """``counts``: (resourceId, day, n) for days with n > 0; ``last_day``: one row
    holding the last day of data. Returns (resourceId, day, n, score) for every
    calendar day from each resource's first day to the last day. ``decay`` is from
    0 (the day's own count) to 1 (the count so far)."""
    if not 0 <= decay <= 1:
        raise ValueError(f"decay is {decay}; it must be from 0 to 1")
    # A decay of 0 would need 0^0; so small a one leaves no trace of other days.
    decay = max(float(decay), 1e-30)
    epoch = epoch_days(decay)
    first = counts.groupBy("resourceId").agg(F.min("day").alias("_first"))
    # The last day is attached as a scalar subquery, computed once.
    last = last_day.select("last_day").scalar()
    grid = first.select(
        "resourceId",
        "_first",
        F.explode(F.sequence(F.col("_first"), last)).alias("day"),
    )
    dense = grid.join(counts, ["resourceId", "day"], "left").select(
        "resourceId",
        "day",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.datediff("day", "_first").alias("_i"),
    )
    dense = dense.withColumn("_epoch", F.floor(F.col("_i") / epoch)).withColumn(
        "_j", F.col("_i") % epoch
    )
    base = F.lit(float(decay))
    within = Window.partitionBy("resourceId", "_epoch").orderBy("_j").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = dense.withColumn(
        "_local",
        F.sum(F.col("n") * F.pow(base, -F.col("_j"))).over(within) * F.pow(base, F.col("_j")),
    )
    # Score at the end of each epoch (local part only; older epochs have decayed
    # below double precision relative to it, see the module note).
    ends = (
        local.groupBy("resourceId", "_epoch")
        .agg(F.max_by("_local", "_j").alias("_end_local"), F.max("_j").alias("_end_j"))
        .select(
            "resourceId",
            (F.col("_epoch") + 1).alias("_epoch"),
            "_end_local",
            "_end_j",
        )
    )
    joined = local.join(ends, ["resourceId", "_epoch"], "left")
    carried = F.coalesce(
        F.col("_end_local") * F.pow(base, F.col("_j") + F.lit(epoch) - F.col("_end_j")), F.lit(0.0)
    )
    return joined.select(
        "resourceId", "day", "n", (F.col("_local") + carried).cast("double").alias("score")
    )
