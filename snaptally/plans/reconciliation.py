"""Finds records that some of the ingest stores lack.

Ingest reports success once any one store took a delivery, so the stores drift
apart. What each of them holds is counted per record; receipts are not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptally.config import configure, work_dir
from snaptally.entities import SPECS
from snaptally.plans.intake import ARCHIVE_SCHEMA, DOCUMENT_SCHEMA
from snaptally.sinks import stores
from snaptally.sources.tables import read_intake
from snaptally.streaming.ingest import ingest_batch

HELD_IN = (stores.DOCUMENTS, stores.TABLES, stores.ARCHIVE)


def _per_record(entries: DataFrame) -> DataFrame:
    """Entries and distinct days that each ``store`` has per (entity, id), counted day by day first."""
    daily = entries.groupBy("entity", "id", "day").agg(*[F.count_if(F.col("store") == s).alias(s) for s in HELD_IN])

    def days(store: str) -> Column:
        return F.count_if((F.col(store) > 0) & F.col("day").isNotNull())

    return daily.groupBy("entity", "id").agg(
        F.sum(stores.DOCUMENTS).alias("documents"),
        F.sum(stores.TABLES).alias("table_rows"),
        days(stores.DOCUMENTS).alias("document_days"),
        days(stores.ARCHIVE).alias("archive_days"),
    )


def compare_stores(spark: SparkSession, stores_dir: str) -> DataFrame:
    """Records with fewer table rows than documents, or fewer archived days than document days.

    One row per (entity, id); records without an id are counted together.
    """
    configure(spark)
    documents = stores.read_store(spark, stores_dir, stores.DOCUMENTS, DOCUMENT_SCHEMA)
    archive = stores.read_store(spark, stores_dir, stores.ARCHIVE, ARCHIVE_SCHEMA)
    held = [
        documents.select("entity", "id", F.to_date("createdAt").alias("day"), F.lit(stores.DOCUMENTS).alias("store")),
        archive.select("entity", "id", "day", F.lit(stores.ARCHIVE).alias("store")),
    ]
    for entity, spec in SPECS.items():
        table = stores.read_store(spark, stores_dir, stores.TABLES, f"`{spec.id_field}` string", entity)
        no_day = F.lit(None).cast("date").alias("day")
        held.append(
            table.select(
                F.lit(entity).alias("entity"), F.col(spec.id_field).alias("id"), no_day, F.lit(stores.TABLES).alias("store")
            )
        )
    # The stores are counted together, so that their records meet in one shuffle.
    return _per_record(reduce(DataFrame.unionByName, held)).where(
        "table_rows < documents OR archive_days < document_days"
    )


def reconcile_stores(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store all landed deliveries below ``out_dir`` and report the records that some store lacks."""
    target = out_dir or work_dir(spark, "reconciled_stores")
    ingest_batch(read_intake(spark, root), 0, target)
    return compare_stores(spark, target)
