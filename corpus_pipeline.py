"""From raw documents to training-order token shards, one stored table after another.

Each stage takes all rows that the one before it kept and returns the columns of
``documents``; the last returns a row for each sequence of tokens written. A
stage's result has to be written before the next stage is called, which removes the
tables that earlier ones stored on their way.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from snaptally.llm.decontamination import drop_contaminated
from snaptally.llm.quality_rules import keep_quality
from snaptally.llm.queries import default_vocabulary
from snaptally.llm.shingle_join import drop_near_duplicates
from snaptally.llm.source_mix import mix_sources, take_copies
from snaptally.llm.tables import free_name, noting_tables, remove_tables, saved
from snaptally.llm.token_order import write_in_training_order

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_stored_on_the_way: list[str] = []


def tidy(stage: Stage) -> Stage:
    """The stage, made to remove the tables that earlier stages needed for their results."""

    @wraps(stage)
    def run_tidily(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        remove_tables(_stored_on_the_way, unless_read_by=docs)
        with noting_tables(_stored_on_the_way):
            return stage(spark, docs, tables_dir)

    return run_tidily


@tidy
def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules judge good."""
    return keep_quality(docs)


@tidy
def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return drop_near_duplicates(docs)


@tidy
def benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


@tidy
def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source gets its share of words."""
    mix = free_name(docs.columns, "mix")
    return take_copies(mix_sources(docs, into=mix), mix)


@tidy
def token_order(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in training order, as binary shards."""
    return write_in_training_order(docs, default_vocabulary())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_passages", benchmark_passages),
    ("source_mix", source_mix),
    ("token_order", token_order),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    results: list[str] = []
    for name, stage in STAGES:
        result = stage(spark, docs, tables_dir)
        with noting_tables(results):
            docs = saved(result, f"pipeline/{name}")
        remove_tables(results, unless_read_by=docs)
    remove_tables(_stored_on_the_way, unless_read_by=docs)
    return docs
