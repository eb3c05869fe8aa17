"""File sinks for published text."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_dated_text(lines: DataFrame, out_dir: str, run_date: str) -> str:
    """Write the ``line`` column, ordered by ``rank``, as headerless text under
    ``<out_dir>/<run_date>.csv``, replacing only that date's report.

    The input is a report of at most k rows, so gathering it into one ordered
    part file is bounded. An empty input still replaces the date's report with
    an empty one.
    """
    target = f"{out_dir.rstrip('/')}/{run_date}.csv"
    (
        lines.repartition(1)
        .sortWithinPartitions("rank")
        .select("line")
        .write.mode("overwrite")
        .text(target)
    )
    return target
