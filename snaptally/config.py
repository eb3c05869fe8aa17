"""Session settings the jobs rely on, and where jobs put what they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job needs, whatever the cluster defaults are:
# - timestamps are timestamp_ntz holding UTC, so text parsing and day
#   boundaries must be computed in UTC;
# - a delivered JSON object may repeat a top-level key, and the last value wins;
# - dynamic partition overwrite makes re-written micro-batches idempotent.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Long rows would make batches of Spark's default 10,000 rows too large for a worker.
BATCH_BYTES = 16 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit the bytes that Spark hands to Python at once, in this session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on; returns the same session."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables or checkpoints put them below it, so that every
    executor and a restarted driver can see them. Nothing here picks a
    machine-local folder: when the setting is missing the caller must set it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the "
            "driver and all executors before running jobs that write output"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder below the shared root for one run of the named job.

    Without ``run_id`` each call gets a new folder; pass the same ``run_id``
    to resume a streaming job from its checkpoint or to rerun into the same
    tables.
    """
    return f"{shared_root(spark)}/snaptally/{name}/{run_id or uuid.uuid4().hex}"
