"""Corpus jobs over a tables folder: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptally.llm.chat_format import format_conversations, read_loss, read_turns, text_part
from snaptally.llm.decontamination import find_passages
from snaptally.llm.line_dedup import drop_shared_lines
from snaptally.llm.passage_dedup import repeated_passages
from snaptally.llm.phrases import collocations
from snaptally.llm.quality_classifier import score_quality
from snaptally.llm.quality_rules import judge_quality, measure_text
from snaptally.llm.repeated_strings import repeated_spans, without_spans
from snaptally.llm.shingle_join import similar_components
from snaptally.llm.source_mix import mix_sources
from snaptally.llm.tables import read_documents, saved
from snaptally.llm.token_order import write_in_training_order
from snaptally.llm.warc import page_id_of, read_archives, write_archives


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score from a model that learned the rules' votes."""
    return score_quality(read_documents(spark, tables_dir, "doc_id", "text"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts, the rules' posterior quality and the verdict."""
    docs = read_documents(spark, tables_dir, "doc_id", "text")
    measured = saved(measure_text(docs, "text", "rules").drop("text"), "measured_documents")
    c = F.col("rules")
    return judge_quality(measured, "rules").select(
        "doc_id",
        *(c[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        *(c[k].alias(k) for k in ("base_failed", "kept", "quality")),
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's lines, how many are dropped as shared, and the rest's digest."""
    docs = read_documents(spark, tables_dir, "doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words, its source's target and the words that the mix takes."""
    mixed = mix_sources(read_documents(spark, tables_dir, "doc_id", "text", "source"))
    m = F.col("mix")
    return mixed.select(
        "doc_id",
        m["size"].alias("size"),
        m["source_size"].alias("source_size"),
        m["target"].alias("target"),
        (m["size"] * m["copies"]).alias("taken"),
    )


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents tokenised and written in training order: one row for each sequence."""
    return write_in_training_order(read_documents(spark, tables_dir, "doc_id", "text"), default_vocabulary())


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages written to web archives, and what each record says when read back."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    id_type = pages.schema["page_id"].dataType
    return (
        read_archives(write_archives(pages), with_payload=False)
        .filter("is_last")
        .select(
            page_id_of("record_id").cast(id_type).alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            page_id_of("refers_to").cast(id_type).alias("refers_to"),
        )
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place in the documents where a benchmark passage occurs, exactly or nearly."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return find_passages(read_documents(spark, tables_dir, "doc_id", "text"), benchmark)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of texts that share at least 85% of their four-word shingles."""
    docs = read_documents(spark, tables_dir, "doc_id", "text")
    groups = similar_components(docs, width=4, similarity=0.85)
    return groups.select("doc_id", "n_shingles", "component_id")


def _span_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, starts, ends in zip(*(batch.column(name).to_pylist() for name in ("text", "starts", "ends"))):
            kept = without_spans(text, starts, ends)
            removed = sum(ends) - sum(starts)
            rows.append((len(kept) + removed, removed, len(starts), hashlib.sha256(kept).hexdigest()))
        columns = zip(*rows) if rows else [()] * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.record_batch(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's bytes, how many repeat an earlier document, and the rest's digest."""
    return _digests(repeated_spans(read_documents(spark, tables_dir, "doc_id", "text")))


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's bytes, how many are in passages of earlier documents, and the rest's digest."""
    return _digests(repeated_passages(read_documents(spark, tables_dir, "doc_id", "text")))


def _digests(spans: DataFrame) -> DataFrame:
    id_type = spans.schema["doc_id"].dataType.simpleString()
    return spans.mapInArrow(
        _span_digests, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 collocations of two or three words that stand out most in each language."""
    return collocations(read_documents(spark, tables_dir, "text", "lang"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Conversations of plain texts formatted for chat training, then read back and summed up.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Digests cover what was
    read: all turns, and the texts under the loss mask.
    """
    formatted = format_conversations(turns.withColumn("parts", text_part(F.col("text"))))
    read = formatted.select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_loss(F.col("formatted"), F.col("loss")), "").alias("trained"),
    )
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
