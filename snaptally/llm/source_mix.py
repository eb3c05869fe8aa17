"""Mixing of sources to target weights.

Each source gets a target number of words. Its documents are then taken a
fractional number of times on average, and pivotal rounding makes the numbers
whole: two documents exchange words at random until one of them is whole, so a
source's total moves by less than one document.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptally.llm.tables import free_name, saved, word_count

# Documents rounded together in one task, and how many tasks' leftovers meet
# in one task of the next level.
GROUP_ROWS = 2_000
FAN_IN = 5_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: float = 3.0
) -> DataFrame:
    """Target words for each source in ``sizes`` (``source``, ``source_size``).

    Sources in code point order, null last, take the ``weights`` in turn and
    share the total size by them. A target stops at ``most_copies`` times its
    source's size, and what is over is shared again by weight among the others.

    The windows below run over one row for each source, not over documents.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (number % len(weights) + 1).cast("int"))
    limit = most_copies * F.col("source_size")
    weighed = sizes.withColumn("weight", weight).withColumn("limit", limit)
    # Sources reach their limits in the order of limit / weight. With the first
    # k at their limits, the rest get `level` words for each unit of weight. The
    # highest level that its source can take is where no further one is over.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    levels = weighed.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        / F.sum("weight").over(rest),
    )
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return levels.withColumn("level", F.max(open_level).over(everything)).select(
        "source",
        "source_size",
        F.coalesce(F.least(F.col("limit"), F.col("level") * F.col("weight")), F.col("limit")).alias("target"),
    )


def round_by_pivots(sizes: np.ndarray, masses: np.ndarray, draws: np.ndarray, last: bool) -> tuple[np.ndarray, int]:
    """Make each mass 0 or the document's whole size, keeping the sum.

    One document may stay in between; its index is returned (-1 for none). With
    ``last`` it is rounded at random too. Each mass keeps its expected value.
    """
    masses = masses.astype(float).tolist()
    sizes = sizes.astype(float).tolist()
    pivot = -1
    for i, draw in enumerate(draws.tolist()):
        if not 0 < masses[i] < sizes[i]:
            continue
        if pivot < 0:
            pivot = i
            continue
        j = pivot
        gain, loss = min(sizes[i] - masses[i], masses[j]), min(masses[i], sizes[j] - masses[j])
        if draw * (gain + loss) < loss:  # words go from the pivot to this document
            whole = masses[j] <= sizes[i] - masses[i]
            masses[i], masses[j] = (masses[i] + gain, 0.0) if whole else (sizes[i], masses[j] - gain)
        else:
            whole = masses[i] > sizes[j] - masses[j]
            masses[i], masses[j] = (masses[i] - loss, sizes[j]) if whole else (0.0, masses[j] + loss)
        open_ones = [k for k in (i, j) if 0 < masses[k] < sizes[k]]
        pivot = open_ones[0] if open_ones else -1
    if last and pivot >= 0:
        masses[pivot] = sizes[pivot] if draws[pivot] * sizes[pivot] < masses[pivot] else 0.0
        pivot = -1
    return np.array(masses), pivot


def _rounding(seed: int, last: bool):
    def round_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "size"], kind="stable").reset_index(drop=True)
        first = rows.iloc[0]
        draws = np.random.default_rng([seed, int(first["number"]), int(first["part"])]).random(len(rows))
        masses, pivot = round_by_pivots(rows["size"].to_numpy(), rows["mass"].to_numpy(), draws, last)
        rows["mass"] = masses
        rows["whole"] = np.arange(len(rows)) != pivot
        return rows

    return round_group


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    most_copies: float = 3.0,
    seed: int = 7,
    into: str = "mix",
) -> DataFrame:
    """Add a struct column ``into`` that says how often the mix takes each row.

    Its fields are ``size`` (words), ``source_size``, ``target`` (of the row's
    source, see :func:`source_targets`) and ``copies``. A source's copies add up
    to its target within one document, and no row is taken more than
    ``most_copies`` times, rounded up. The same rows give the same mix whatever
    their order. A null text has no words; null sources form one source, which
    comes last; rows without words are taken as often as the source's whole
    copies say, and add nothing.

    Groups of documents are rounded in parallel. Each leaves at most one
    undecided, and those meet in ever fewer groups until each source has one.
    """
    taken = [*docs.columns, into]
    row, size = free_name(taken, "_row"), free_name(taken, "_size")
    rows = saved(
        docs.withColumn(size, word_count(text)).withColumn(row, F.monotonically_increasing_id()), "sized_documents"
    )
    sizes = rows.groupBy(F.col(source).alias("source")).agg(
        F.sum(size).alias("source_size"), F.count("*").alias("rows")
    )
    numbered = saved(
        source_targets(sizes.select("source", "source_size"), weights, most_copies)
        .join(sizes.select(F.col("source").alias("same"), "rows"), F.col("source").eqNullSafe(F.col("same")))
        .drop("same")
        .withColumn("parts", F.ceil(F.col("rows") / GROUP_ROWS))
        .withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))),
        "source_targets",
    )
    wanted = _copies(F.col("source_size"), F.col("target"))
    planned = (
        rows.select(
            F.col(row).alias("row"), F.col(source).alias("of"), F.col(size).alias("size"), F.xxhash64(doc_id).alias("order")
        )
        .join(numbered, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("mass", (wanted - F.floor(wanted)) * F.col("size"))
        .withColumn("part", F.pmod(F.xxhash64("order", "size"), F.col("parts")))
    )
    undecided = planned.filter(F.col("mass") > 0).select("row", "order", "size", "number", "part", "mass")
    parts = numbered.agg(F.max("parts")).first()[0] or 1
    decided = None
    while True:
        last = parts <= 1
        level = saved(
            undecided.groupBy("number", "part").applyInPandas(
                _rounding(seed, last), "row long, order long, size long, number int, part long, mass double, whole boolean"
            ),
            "rounded_documents",
        )
        whole = level.filter("whole and mass > 0").select("row")
        decided = whole if decided is None else decided.unionByName(whole)
        if last:
            break
        undecided = level.filter("not whole").withColumn("part", F.floor(F.col("part") / FAN_IN)).drop("whole")
        parts = -(-parts // FAN_IN)
    more, share = free_name(taken, "_more"), free_name(taken, "_share")
    result = rows.join(decided.select(F.col("row").alias(row), F.lit(1).alias(more)), row, "left").join(
        numbered.select(F.struct("source", "source_size", "target").alias(share)),
        F.col(f"`{source}`").eqNullSafe(F.col(f"{share}.source")),
    )
    size_of_source, target = F.col(f"{share}.source_size"), F.col(f"{share}.target")
    return result.select(
        *docs.columns,
        F.struct(
            F.col(size).alias("size"),
            size_of_source.alias("source_size"),
            target.alias("target"),
            (F.floor(_copies(size_of_source, target)) + F.coalesce(more, F.lit(0))).cast("long").alias("copies"),
        ).alias(into),
    )


def _copies(source_size: Column, target: Column) -> Column:
    """How often each document of a source is taken on average."""
    return F.when(source_size > 0, target / source_size).otherwise(F.lit(0.0))


def take_copies(docs: DataFrame, mix: str = "mix") -> DataFrame:
    """Repeat each row as often as :func:`mix_sources` says, without its column."""
    copy = free_name(docs.columns, "_copy")
    return (
        docs.filter(F.col(f"`{mix}`.copies") > 0)
        .withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(f"`{mix}`.copies"))))
        .drop(copy, mix)
    )
