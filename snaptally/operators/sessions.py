"""Gap-based sessionization that does not put a hot key in one task.

A window partitioned by user alone would sort a bot's whole history in one
task. Instead rows are counted per user and stamp, the stamps are cut into
hourly chunks and sessionized per (user, chunk) in parallel, and the resulting
pieces (a few per user and hour) are chained across chunk boundaries with a
second, small window. The counts and the distinct values travel with the
stamps and pieces, so the rows are read once and never joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_pieces(df: DataFrame, key: str, ts: str, gap: str, distinct_of: str, chunk: str = "hour") -> DataFrame:
    """The parts of sessions that lie within one ``chunk`` of time.

    Returns (key, _start, _end, _events, _values), where ``_values`` are the
    distinct non-null values of ``distinct_of``.
    """
    stamps = (
        df.groupBy(key, ts)
        .agg(F.count(F.lit(1)).alias("_events"), F.collect_set(distinct_of).alias("_values"))
        .withColumn("_chunk", F.date_trunc(chunk, F.col(ts)))
    )
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(ts)
    prev = F.lag(ts).over(in_chunk)
    return (
        stamps.withColumn("_new", F.when(prev.isNull() | (F.col(ts) > prev + F.expr(f"INTERVAL {gap}")), 1).otherwise(0))
        .withColumn("_piece", F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(key, "_chunk", "_piece")
        .agg(
            F.min(ts).alias("_start"),
            F.max(ts).alias("_end"),
            F.sum("_events").alias("_events"),
            F.array_distinct(F.flatten(F.collect_list("_values"))).alias("_values"),
        )
        .drop("_chunk", "_piece")
    )


def chain_pieces(pieces: DataFrame, key: str, gap: str) -> DataFrame:
    """``pieces`` with the number ``_session`` that those of one session share.

    A piece continues the session before it unless it starts more than ``gap``
    after all that came before. Pieces may overlap.
    """
    in_order = Window.partitionBy(key).orderBy("_start", "_end")
    reached = F.max("_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(reached.isNull() | (F.col("_start") > reached + F.expr(f"INTERVAL {gap}")), 1).otherwise(0)
    return pieces.withColumn("_new", new).withColumn(
        "_session", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def sessionize(df: DataFrame, key: str, ts: str, gap: str, distinct_of: str, chunk: str = "hour") -> DataFrame:
    """One row per session of each ``key``: a row starts a new session when it is
    the key's first or comes more than ``gap`` after the previous row. Rows with
    equal stamps share a session.

    Returns (key, session_start, session_end, events, resources), where
    ``resources`` counts distinct non-null ``distinct_of`` values.
    """
    chained = chain_pieces(session_pieces(df, key, ts, gap, distinct_of, chunk), key, gap).withColumn(
        "session_start", F.min("_start").over(Window.partitionBy(key, "_session"))
    )
    # A piece's events go with its first value, so that the distinct count
    # spreads over the values.
    values = chained.select(
        key, "session_start", "_end", "_events", F.posexplode_outer("_values").alias("_at", "_value")
    )
    return values.groupBy(key, "session_start").agg(
        F.max("_end").alias("session_end"),
        F.sum(F.when(F.coalesce("_at", F.lit(0)) == 0, F.col("_events")).otherwise(0)).alias("events"),
        F.count_distinct("_value").alias("resources"),
    )
