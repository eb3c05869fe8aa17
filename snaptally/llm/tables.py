"""Intermediate tables and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptally.config import bound_batches, work_dir
from snaptally.sinks.scratch import remove_folder

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
WORD_GAP = r"[\x20\x09-\x0D]+"


def arrow_address(address: str) -> str:
    """An address as Spark writes it, in the form that Arrow's file systems know."""
    scheme, colon, rest = address.partition(":")
    if colon and scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    if colon and scheme == "dbfs":
        # Mounted as a folder on every machine.
        return f"/dbfs/{rest.lstrip('/')}"
    return address


def file_system(address: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system that holds ``address``, and the path in it, for use inside tasks.

    Object stores take their credentials, region and endpoint from the
    environment of the process (such as ``AWS_REGION``), not from Spark's settings.
    """
    return pyarrow.fs.FileSystem.from_uri(arrow_address(address))


_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


@contextmanager
def noting_tables(paths: list[str]) -> Iterator[None]:
    """Add the folder of every table that is stored in this block to ``paths``."""
    token = _noted.set(paths)
    try:
        yield
    finally:
        _noted.reset(token)


def new_table_dir(spark: SparkSession, name: str) -> str:
    """A folder below the shared checkpoint folder for one stored table."""
    path = work_dir(spark, f"llm/{name}")
    if (paths := _noted.get()) is not None:
        paths.append(path)
    return path


def remove_tables(paths: list[str], unless_read_by: DataFrame) -> None:
    """Remove the noted tables, but for those that ``unless_read_by`` still reads."""
    files = unless_read_by.inputFiles()
    kept = [path for path in paths if any(path.split("/snaptally/")[-1] in file for file in files)]
    for path in set(paths) - set(kept):
        remove_folder(unless_read_by.sparkSession, path)
    paths[:] = kept


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: later steps, and the retries after a lost executor,
    read the table instead of computing it again.
    """
    spark = df.sparkSession
    bound_batches(spark)
    path = new_table_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(taken: Iterable[str], wanted: str) -> str:
    """``wanted``, with underscores added until no name in ``taken`` equals it."""
    used = {name.lower() for name in taken}
    while wanted.lower() in used:
        wanted += "_"
    return wanted


def word_count(text: Column | str) -> Column:
    """Number of words, runs of characters other than white space; null has none."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return (
        F.when(text.isNull() | (trimmed == ""), F.lit(0))
        .otherwise(F.size(F.split(trimmed, WORD_GAP)))
        .cast("long")
    )


def read_documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The documents table of a tables folder, with only the named columns if any."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select(*columns) if columns else docs
