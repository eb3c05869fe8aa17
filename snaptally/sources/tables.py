"""Readers for the stored tables, in batch and as streams.

``root`` is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaptally.config import configure
from snaptally.schemas import TABLES


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Batch scan of a stored table with its declared schema."""
    configure(spark)
    return spark.read.schema(TABLES[table]).parquet(table_path(root, table))


def read_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "resource_events")


def read_resources(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "resources")


def read_categories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "categories")


def read_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_users")


def read_intake(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "intake_records")


def stream_table(
    spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming scan of a stored table: every Parquet file that lands under
    ``<table>.parquet`` (or the single file of that name) becomes input.

    The schema is declared, as file streams require.
    """
    configure(spark)
    reader = spark.readStream.schema(TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, table)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A single landed file: watch its folder, matching only that file name.
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()
