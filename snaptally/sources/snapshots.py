"""JSON-lines snapshots of stored tables and their field profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from snaptally.config import configure, work_dir
from snaptally.functions.payload import json_type
from snaptally.sources.tables import read_table


# To the microsecond, so that a snapshot holds the values of its table.
STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def write_snapshots(
    spark: SparkSession, root: str, names: dict[str, str], folder: str | None = None
) -> str:
    """Write each stored table as JSON lines under ``<folder>/<name>``:
    timestamps as UTC ISO-8601 text, nulls written as JSON null."""
    folder = folder or work_dir(spark, "snapshots")
    for name, table in names.items():
        df = read_table(spark, root, table)
        cols = [
            F.date_format(f.name, STAMP_FORMAT).alias(f.name)
            if isinstance(f.dataType, (TimestampNTZType, TimestampType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
        (
            df.select(*cols)
            .write.mode("overwrite")
            .option("ignoreNullFields", "false")
            .json(f"{folder}/{name}")
        )
    return folder


def read_snapshot(spark: SparkSession, folder: str, name: str, expected: StructType | None = None) -> DataFrame:
    """A snapshot read back with the schema inferred from its files. Fields of
    ``expected`` that no line has, as in an empty snapshot, are null text."""
    configure(spark)
    found = spark.read.json(f"{folder}/{name}")
    missing = [field.name for field in expected or [] if field.name not in found.columns]
    return found.withColumns({column: F.lit(None).cast("string") for column in missing})


def profile_json_fields(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """(snapshot, field, json_type, null_rows, rows) for every top-level field.

    json_type is 'string', 'integer', 'number', 'boolean', 'object' or 'array'
    for the non-null values, or null when every value is null.
    """
    configure(spark)
    frames = [
        spark.read.text(f"{folder}/{name}").select(F.lit(name).alias("snapshot"), "value")
        for name in names
    ]
    lines = frames[0]
    for frame in frames[1:]:
        lines = lines.unionByName(frame)
    parsed = lines.select(
        "snapshot",
        F.expr("try_variant_get(try_parse_json(value), '$', 'map<string,variant>')").alias("m"),
    )
    rows = parsed.groupBy("snapshot").agg(F.count(F.lit(1)).alias("rows"))
    fields = parsed.select("snapshot", F.explode("m").alias("field", "v")).select(
        "snapshot", "field", json_type(F.col("v"), integers=True).alias("t")
    )
    profile = fields.groupBy("snapshot", "field").agg(
        F.count(F.when(F.col("t") != "null", 1)).alias("_present"),
        F.max(F.when(F.col("t") != "null", F.col("t"))).alias("json_type"),
    )
    return profile.join(rows, "snapshot").select(
        "snapshot",
        "field",
        "json_type",
        (F.col("rows") - F.col("_present")).alias("null_rows"),
        "rows",
    )
