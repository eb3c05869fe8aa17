"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

- Distinct counts use theta sketches. A group's state is the hashes of its
  values while they are few, so small groups are exact, and a sample of bounded
  size after that. One aggregation over the rows gives both.
- Heavy hitters use Misra-Gries summaries: each partition keeps at most
  ``capacity`` counters, updated batch by batch with vectorised pandas, and
  emits them; summaries are merged by summing. Every count is an undercount by
  at most N / (capacity + 1), so a threshold lowered by that much finds every
  heavy item and nothing far below it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(
    df: DataFrame, group: list[str], value: str, log_entries: int = 12, extra_aggs: list | None = None
) -> DataFrame:
    """``group`` columns, any ``extra_aggs`` and ``<value>_approx``: an estimate
    of the distinct non-null values per group, exact for fewer than
    2^``log_entries`` of them."""
    # A theta sketch skips empty text, so each value gets a letter in front.
    sketch = F.theta_sketch_agg(F.concat(F.lit("v"), F.col(value).cast("string")), log_entries)
    return df.groupBy(*group).agg(
        *(extra_aggs or []), F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long").alias(f"{value}_approx")
    )


def misra_gries_counts(
    df: DataFrame, item: str, capacity: int
) -> DataFrame:
    """(item, count, total): merged Misra-Gries counters per item and, on every
    row, N = the number of non-null items read. ``count`` undercounts the true
    frequency by at most N / (capacity + 1)."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            values = batch[item].dropna()
            if values.empty:
                continue
            counters = counters.add(values.value_counts(), fill_value=0)
            if len(counters) > capacity:
                # Mergeable-summary step: subtract the (capacity+1)-th largest
                # counter from all and drop the ones that reach zero.
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        yield pd.DataFrame({"item": counters.index.astype(str), "count": counters.astype("int64").values})

    summaries = df.select(item).mapInPandas(summarize, "item string, count long")
    merged = summaries.groupBy("item").agg(F.sum("count").alias("count"))
    # N is a plain count over the same column (a native pass), attached to
    # every item as a scalar subquery.
    total = df.agg(F.count(item)).scalar()
    return merged.withColumn("total", total)


def heavy_hitters(df: DataFrame, item: str, share: float, error: float = 0.001) -> DataFrame:
    """Items with at least ``share`` of the non-null rows, and none below
    ``0.9 * share``; ``count`` is within ``error * N`` of the exact count."""
    tolerance = min(error, 0.1 * share)
    capacity = math.ceil(1.0 / tolerance)
    counts = misra_gries_counts(df, item, capacity)
    slack = F.col("total") / F.lit(capacity + 1)
    return counts.where(F.col("count") >= F.col("total") * F.lit(share) - slack).select(
        F.col("item").alias(item), F.col("count").alias("events_approx")
    )
