"""Top-k selections.

A global top-k is ``orderBy().limit()``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its k best rows and only those
reach the final merge, so no full sort or single-task shuffle of the input.
A per-group top-k is a window rank, with the input pre-aggregated so that each
window partition holds one row per candidate, not raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(spec: list[tuple[str, bool]]) -> list[Column]:
    """(column, descending) pairs -> sort columns with nulls first on ascending
    keys and nulls last on descending ones (SQL's defaults)."""
    cols = []
    for name, descending in spec:
        c = F.col(name)
        cols.append(c.desc_nulls_last() if descending else c.asc_nulls_first())
    return cols


def top_k_global(df: DataFrame, order: list[tuple[str, bool]], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered from 1 in ``rank``.

    The window that numbers the rows runs over the at most ``k`` kept rows.
    """
    cols = _order(order)
    top = df.orderBy(*cols).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*cols)))


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[tuple[str, bool]], k: int, rank: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k (no shared ranks) within each group, in ``order``."""
    w = Window.partitionBy(*group).orderBy(*_order(order))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
