"""Sessions kept up to date over a stream whose rows come in any order.

Each micro-batch joins its events to the sessions that they touch and stores
the outcome: new and changed sessions, and a withdrawal for each that changed
its bounds. Sessions are stored by their first and last day, so a batch reads
those around its own events, however long the history is. A session closes once
the stream has moved past its end by more than the gap; a late row can still
extend a closed session or join two, and no event is ever in two of them.

Everything lives in tables with one folder for each batch: a repeated batch
replaces its own, and no row is dropped for being late.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptally.config import configure, work_dir
from snaptally.operators.sessions import chain_pieces, session_pieces
from snaptally.plans import engagement
from snaptally.sinks.stores import read_written
from snaptally.sources.tables import stream_table
from snaptally.streaming.rollups import run_available

STAMP = "eventProcessingTime"
# A row without events withdraws the session of these bounds.
SESSIONS_SCHEMA = (
    "userId string, session_start timestamp_ntz, session_end timestamp_ntz, events long, resources long, "
    "resource_ids array<string>, batch_id long, start_day date, end_day date"
)
BOUNDS = ["userId", "session_start", "session_end"]


def joined_spans(spans: list[tuple[date, date]]) -> list[tuple[date, date]]:
    """The same days in as few spans as possible."""
    joined: list[tuple[date, date]] = []
    for first, last in sorted(spans):
        if joined and first <= joined[-1][1] + timedelta(days=1):
            joined[-1] = joined[-1][0], max(joined[-1][1], last)
        else:
            joined.append((first, last))
    return joined


def _near(events: DataFrame, gap: str) -> Column:
    """Whether a stored session lies on a day that ``events`` can touch.

    The driver gets the distinct days of one batch.
    """
    reach = F.expr(f"INTERVAL {gap}")
    days = events.select(F.to_date(F.col(STAMP) - reach), F.to_date(F.col(STAMP) + reach)).distinct().collect()
    near = F.col("start_day").isNull()
    for first, last in joined_spans([tuple(row) for row in days if row[0]]):
        near |= (F.col("start_day") <= F.lit(last)) & (F.col("end_day") >= F.lit(first))
    return near


def _latest(stored: DataFrame, *columns: str) -> DataFrame:
    """The sessions in force: the last row for each user and bounds, unless it withdraws them."""
    last = stored.groupBy(*BOUNDS).agg(F.max_by(F.struct("events", *columns), "batch_id").alias("last"))
    return last.select(*BOUNDS, "last.*").where(F.col("events").isNotNull())


def _changes(events: DataFrame, stored: DataFrame, gap: str) -> DataFrame:
    """What ``events`` change in the ``stored`` sessions of their users."""
    old = _latest(stored.join(events.select("userId"), "userId", "left_semi"), "resource_ids").toDF(
        "userId", "_start", "_end", "_events", "_values"
    )
    new = session_pieces(events, "userId", STAMP, gap, "resourceId")
    chained = chain_pieces(
        new.withColumn("_stored", F.lit(False)).unionByName(old.withColumn("_stored", F.lit(True))), "userId", gap
    )
    whole = Window.partitionBy("userId", "_session")
    start, end = F.min("_start").over(whole), F.max("_end").over(whole)
    moved = F.col("_stored") & ~(F.col("_start").eqNullSafe(start) & F.col("_end").eqNullSafe(end))
    sessions = (
        chained.select("*", start.alias("session_start"), end.alias("session_end"), moved.alias("_moved"))
        .groupBy("userId", "session_start", "session_end")
        .agg(
            F.sum("_events").alias("events"),
            F.array_distinct(F.flatten(F.collect_list("_values"))).alias("resource_ids"),
            F.collect_list(F.when(F.col("_moved"), F.struct("_start", "_end"))).alias("_withdrawn"),
            F.every("_stored").alias("_same"),
        )
        .where(~F.col("_same"))
    )
    row = F.struct("session_start", "session_end", "events", "resource_ids")
    nothing = F.lit(None).cast("long").alias("events"), F.lit(None).cast("array<string>").alias("resource_ids")
    withdrawn = F.transform(
        "_withdrawn", lambda old: F.struct(old["_start"].alias("session_start"), old["_end"].alias("session_end"), *nothing)
    )
    return sessions.select("userId", F.inline(F.concat(F.array(row), withdrawn))).select(
        *BOUNDS,
        "events",
        F.when(F.col("events").isNotNull(), F.size("resource_ids")).cast("long").alias("resources"),
        "resource_ids",
        F.to_date("session_start").alias("start_day"),
        F.to_date("session_end").alias("end_day"),
    )


def _store_changes(batch: DataFrame, batch_id: int, out: str, gap: str) -> None:
    spark = configure(batch.sparkSession)
    events = batch.where(F.col("userId").isNotNull())
    # A repeated batch must not see what it or later ones stored.
    stored = read_written(spark, f"{out}/sessions", SESSIONS_SCHEMA).where(F.col("batch_id") < batch_id)
    changes = _changes(events, stored.where(_near(events, gap)), gap)
    (
        changes.hint("rebalance", "start_day", "end_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("start_day", "end_day")
        .parquet(f"{out}/sessions/batch_id={batch_id}")
    )


def published_sessions(spark: SparkSession, out_dir: str, gap: str = "30 minutes", with_open: bool = False) -> DataFrame:
    """The closed sessions as the batches so far left them, and the open ones if asked for.

    A session is open while the latest event of the stream is at most ``gap``
    after the session's end.
    """
    stored = read_written(spark, f"{out_dir}/sessions", SESSIONS_SCHEMA)
    sessions = _latest(stored, "resources")
    if with_open:
        return sessions
    latest = stored.agg(F.max("session_end")).scalar()
    return sessions.where(F.col("session_end") + F.expr(f"INTERVAL {gap}") < latest)


def streaming_user_sessions(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    gap: str = "30 minutes",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Sessionize the event stream per user; returns all sessions, those still
    open when the input ran out included.

    While the stream runs, :func:`published_sessions` gives those that have closed.
    """
    configure(spark)
    out = out_dir or work_dir(spark, "streaming_user_sessions")
    stream = stream_table(spark, root, "resource_events", max_files_per_trigger)
    run_available(stream, lambda batch, batch_id: _store_changes(batch, batch_id, out, gap), f"{out}/_checkpoint")
    return published_sessions(spark, out, gap, with_open=True)


# Reference SQL (DuckDB): run to the end of its input, the stream holds the
# sessions of the batch query over the same rows.
STREAMING_USER_SESSIONS_SQL = engagement.USER_SESSIONS_SQL
