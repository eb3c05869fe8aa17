"""Continuously maintained rollup tables over streams.

Pattern used by every rollup here, inside ``foreachBatch``:

1. the micro-batch is reduced to slim partial facts (already aggregated where
   the rollup allows), written under ``facts/`` partitioned by a day column and
   ``batch_id`` with dynamic partition overwrite, so a replayed batch replaces
   its own facts instead of adding to them;
2. only the days the batch touched are recomputed from the facts (partition
   pruning keeps the read to those days) and written over the same days of the
   result table.

No row is ever dropped for arriving late: a late row only makes its day be
recomputed. State lives in the facts table, not in a state store, so it
survives restarts along with the checkpoint and never needs a watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptally.config import configure
from snaptally.sinks.stores import read_written


def _write_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def refresh_rollup(
    facts: DataFrame,
    batch_id: int,
    root: str,
    day: str,
    rollup: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Store ``facts`` of one batch and recompute the touched partitions of
    ``<root>/result`` with ``rollup`` (facts -> result rows keeping the
    partition column named by ``day``). Returns the touched partition values."""
    spark = facts.sparkSession
    facts_path = f"{root}/facts"
    result_path = f"{root}/result"
    tagged = facts.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    _write_partitions(tagged, facts_path, [day, "batch_id"])
    stored_all = read_written(spark, facts_path, tagged.schema)
    # The days of this batch, read back from the facts just written (a
    # partition listing, not a recomputation of the batch): a handful of
    # values bounded by the batch's time span, so broadcasting them is bounded.
    touched = stored_all.where(F.col("batch_id") == int(batch_id)).select(day).distinct()
    stored = stored_all.drop("batch_id")
    affected = stored.join(F.broadcast(touched), day, "left_semi")
    _write_partitions(rollup(affected), result_path, [day])
    return touched


def run_available(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> None:
    """Process everything available now, resuming from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_result(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The maintained rows, with the columns of ``schema``; empty before the first batch."""
    configure(spark)
    names = [field.split()[0] for field in schema.split(",")]
    return read_written(spark, f"{root}/result", schema).select(*names)
