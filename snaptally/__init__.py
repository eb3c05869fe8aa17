"""snaptally: content-engagement analytics on Spark.

Ingests event, resource, user and category deliveries (JSON) into typed tables,
a raw archive and a document table with per-delivery receipts, and computes the
engagement reports built on them: the published top-ten report, catalog
profiling, event analytics, sketches, streaming rollups and learned models.

Every job is a DataFrame plan; functions take DataFrames (or a SparkSession and
a folder of Parquet tables) and return DataFrames.
"""

from snaptally.config import configure, work_dir

__all__ = ["configure", "work_dir"]
