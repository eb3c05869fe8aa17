"""The ingest stores: entity tables, raw archive, document table, receipts and
dead letters, each a Parquet or JSON-lines dataset under one output root.

Every write goes to the batch's own folder and replaces it, so re-writing a
batch - a replayed micro-batch after a failure, or a rerun of a batch job with
the same id - leaves none of its earlier rows, even when it has no rows now.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLES = "tables"
ARCHIVE = "archive"
DOCUMENTS = "documents"
RECEIPTS = "receipts"
DEAD_LETTERS = "dead_letters"

# Written and read to the microsecond.
STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def store_path(root: str, store: str, entity: str | None = None) -> str:
    base = f"{root.rstrip('/')}/{store}"
    return f"{base}/{entity}" if entity else base


def _write(df: DataFrame, path: str, batch_id: int, partitions: list[str], fmt: str = "parquet") -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("timestampNTZFormat", STAMP_FORMAT)
        .partitionBy(*partitions)
        .format(fmt)
        .save(f"{path}/batch_id={int(batch_id)}")
    )


def write_new_table(df: DataFrame, path: str, partitions: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new table and read it back; fails if ``path`` exists."""
    df.write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


RUNS_SCHEMA = "version long, run string"


def publish_run(spark: SparkSession, root: str, run: str) -> None:
    """Make ``<root>/<run>`` what :func:`current_run` names. Earlier runs keep their files."""
    done = read_written(spark, f"{root}/runs", RUNS_SCHEMA).agg(F.coalesce(F.max("version"), F.lit(0)) + 1)
    done.toDF("version").withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{root}/runs")


def current_run(spark: SparkSession, root: str) -> str:
    """The folder of the last published run."""
    last = read_written(spark, f"{root}/runs", RUNS_SCHEMA).agg(F.max_by("run", "version")).first()[0]
    return f"{root}/{last}"


def write_table_rows(rows: DataFrame, root: str, entity: str, batch_id: int) -> None:
    _write(rows, store_path(root, TABLES, entity), batch_id, [])


def write_archive(rows: DataFrame, root: str, batch_id: int) -> None:
    """JSON lines split by entity and local arrival day."""
    _write(rows, store_path(root, ARCHIVE), batch_id, ["entity", "day"], fmt="json")


def write_documents(rows: DataFrame, root: str, batch_id: int) -> None:
    _write(rows, store_path(root, DOCUMENTS), batch_id, ["entity"])


def write_receipts(rows: DataFrame, root: str, batch_id: int) -> None:
    """Receipts split by entity and arrival day, so that a later batch finds
    the receipts of its own days."""
    _write(rows, store_path(root, RECEIPTS), batch_id, ["entity", "day"])


def write_dead_letters(rows: DataFrame, root: str, batch_id: int) -> None:
    _write(rows, store_path(root, DEAD_LETTERS), batch_id, ["entity"])


def read_written(spark: SparkSession, path: str, schema: str | StructType, fmt: str = "parquet") -> DataFrame:
    """A dataset with a declared schema; empty while nothing has been written."""
    reader = spark.read.schema(schema).option("timestampNTZFormat", STAMP_FORMAT).format(fmt)
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_store(
    spark: SparkSession, root: str, store: str, schema: str, entity: str | None = None
) -> DataFrame:
    return read_written(spark, store_path(root, store, entity), schema, "json" if store == ARCHIVE else "parquet")
