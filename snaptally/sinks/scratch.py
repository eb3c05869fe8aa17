"""Tables that a job writes for itself and removes when it is done."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from snaptally.config import work_dir
from snaptally.sinks.stores import write_new_table


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder in whatever file system holds it. Only for folders that the same run made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch_tables(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function that writes a table and reads it back; all of them go when the block ends.

    What the job returns must be stored elsewhere by then. Cutting a plan this way
    lets a lost executor repeat one step and not the whole job.
    """
    root = work_dir(spark, f"scratch/{job}")
    try:
        yield lambda df, name: write_new_table(df, f"{root}/{name}")
    finally:
        remove_folder(spark, root)
