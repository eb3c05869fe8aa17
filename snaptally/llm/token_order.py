"""Tokenised corpora in training order, as binary shards of fixed-length sequences.

Documents are tokenised and packed into sequences of one length. A keyed
permutation gives every sequence its place in the training order without
shuffling a list of them, and each range of places becomes one file in which
sequence k starts at byte k times the stride. A trainer reads the files in
order and can resume at any place.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptally.config import work_dir
from snaptally.llm.tables import file_system, saved

# How the vocabulary's texts are cut before its merges apply.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MANIFEST = "manifest.json"


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def place_in_order(index: np.ndarray, total: int, key: int, rounds: int = 4) -> np.ndarray:
    """A permutation of 0 .. ``total`` - 1 chosen by ``key``, applied to ``index``.

    A Feistel network permutes the smallest square power of two that holds
    ``total``. An image outside the range is permuted again until it falls inside.
    """
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    shift = np.uint64(half)
    keys = np.random.default_rng(key).integers(0, 1 << 63, rounds, dtype=np.uint64)
    places = index.astype(np.uint64)
    outside = np.ones(len(places), bool)
    while outside.any():
        left, right = places[outside] >> shift, places[outside] & mask
        for round_key in keys:
            mixed = (right ^ round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        places[outside] = (left << shift) | right
        outside = places >= np.uint64(total)
    return places.astype(np.int64)


def _packed_sequences(vocabulary, length: int, end: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(vocabulary.value).encode_ordinary
        part = TaskContext.get().partitionId()
        buffer, owners, at, id_type = [], [], 0, None

        def sequence(tokens: list[int]) -> tuple:
            padded = np.full(length, end, np.uint16)
            padded[: len(tokens)] = tokens
            return part, at, len(tokens), padded.tobytes(), list(dict.fromkeys(owners))

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if not (text := text.as_py()):
                    continue
                tokens = encode(text)
                tokens.append(end)
                begin = 0
                while begin < len(tokens):
                    owners.append(doc_id)
                    taken = tokens[begin : begin + length - len(buffer)]
                    buffer += taken
                    begin += len(taken)
                    if len(buffer) == length:
                        rows.append(sequence(buffer))
                        buffer, owners = [], []
                        at += 1
            if rows:
                yield _sequence_batch(rows, id_type)
        if buffer:
            yield _sequence_batch([sequence(buffer)], id_type)

    return pack


def _sequence_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.list_(id_type))
    names = ["part", "at", "n_tokens", "tokens", "doc_ids"]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _write_shards(folder: str, length: int, per_shard: int):
    stride = 2 * length

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        zstd = pa.Codec("zstd")
        attempt = TaskContext.get().taskAttemptId()
        shard, out, partial = None, None, None

        def finish() -> None:
            # A shard appears under its name only when it is whole, so a lost
            # task leaves none half written and its repetition replaces it.
            if out is not None:
                out.close()
                files.move(partial, f"{root}/{shard_name(shard)}")

        for batch in batches:
            for number, tokens in zip(batch.column("shard").to_pylist(), batch.column("tokens")):
                if number != shard:
                    finish()
                    shard, partial = number, f"{root}/.{shard_name(number)}.{attempt}"
                    out = files.open_output_stream(partial, compression=None)
                out.write(zstd.decompress(tokens.as_buffer(), stride))
            yield batch.drop_columns(["tokens"])
        finish()

    return write


def shard_name(number: int) -> str:
    return f"shard-{number:08d}.bin"


def write_in_training_order(
    docs: DataFrame,
    vocabulary: str,
    doc_id: str = "doc_id",
    text: str = "text",
    out_dir: str | None = None,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    key: int = 1,
) -> DataFrame:
    """Tokenise ``docs`` and write them to ``out_dir`` as shards in training order.

    ``vocabulary`` is the path, as the driver sees it, of a byte-level BPE rank
    file with fewer than 65,536 ranks; the id after its last rank ends each
    document and fills the last sequence of each task. Ids are stored as
    unsigned 16-bit little-endian numbers. Rows without text add nothing,
    repeated rows are written as often as they occur, and an empty table gives
    no shard. Without ``out_dir`` a new folder below the checkpoint folder is used.

    Returns a row for each sequence: ``slot`` (its place in the order),
    ``shard``, ``byte_offset`` in the shard's file, ``n_tokens`` without
    filling, and ``doc_ids`` of the documents in it. See :func:`read_sequences`.
    """
    spark = docs.sparkSession
    out_dir = out_dir or work_dir(spark, "llm/token_shards")
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    end = len(ranks.splitlines())
    if end > 0xFFFF:
        raise ValueError(f"{vocabulary} has {end} ranks; 16-bit ids hold 65,535")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sequences = saved(
        rows.mapInArrow(
            _packed_sequences(spark.sparkContext.broadcast(ranks), sequence_length, end),
            T.StructType(
                [
                    T.StructField("part", T.IntegerType()),
                    T.StructField("at", T.LongType()),
                    T.StructField("n_tokens", T.IntegerType()),
                    T.StructField("tokens", T.BinaryType()),
                    T.StructField("doc_ids", T.ArrayType(rows.schema["doc_id"].dataType)),
                ]
            ),
        ),
        "token_sequences",
    )
    # One row for each task that packed sequences.
    counts = sequences.groupBy("part").agg(F.count("*").alias("sequences"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(
        counts.withColumn("start", F.coalesce(F.sum("sequences").over(before), F.lit(0))).coalesce(1), "sequence_starts"
    )
    total = starts.agg(F.sum("sequences")).first()[0] or 0

    @F.pandas_udf("long")
    def slot_of(index: pd.Series) -> pd.Series:
        return pd.Series(place_in_order(index.to_numpy(), total, key))

    # The stored table compresses many sequences together, which takes less room than
    # one by one. On their way to the shards they are in no order that would help.
    @F.pandas_udf("binary")
    def compressed(tokens: pd.Series) -> pd.Series:
        zstd = pa.Codec("zstd", compression_level=3)
        return tokens.map(lambda sequence: zstd.compress(sequence, asbytes=True))

    files, root = file_system(out_dir)
    files.create_dir(root, recursive=True)
    placed = (
        sequences.join(F.broadcast(starts.drop("sequences")), "part")
        .select("*", slot_of(F.col("start") + F.col("at")).alias("slot"), compressed("tokens").alias("packed"))
        .withColumn("shard", F.floor(F.col("slot") / sequences_per_shard))
        .withColumn("byte_offset", (F.col("slot") % sequences_per_shard) * 2 * sequence_length)
        .select("slot", "shard", "byte_offset", "n_tokens", "doc_ids", F.col("packed").alias("tokens"))
    )
    ordered = placed.repartitionByRange("shard").sortWithinPartitions("slot")
    written = saved(
        ordered.mapInArrow(
            _write_shards(out_dir, sequence_length, sequences_per_shard), ordered.drop("tokens").schema
        ),
        "training_order",
    )
    about = {
        "sequences": total,
        "sequence_length": sequence_length,
        "sequences_per_shard": sequences_per_shard,
        "end_of_document": end,
        "key": key,
    }
    with files.open_output_stream(f"{root}/{MANIFEST}", compression=None) as out:
        out.write(json.dumps(about).encode())
    return written


def read_sequences(folder: str, start: int = 0) -> Iterator[np.ndarray]:
    """The sequences of a folder of shards in training order, from place ``start`` on."""
    files, root = file_system(folder)
    with files.open_input_stream(f"{root}/{MANIFEST}", compression=None) as file:
        about = json.loads(file.read())
    stride = 2 * about["sequence_length"]
    slot = start
    while slot < about["sequences"]:
        shard, at = divmod(slot, about["sequences_per_shard"])
        with files.open_input_file(f"{root}/{shard_name(shard)}") as file:
            file.seek(at * stride)
            while data := file.read(stride):
                yield np.frombuffer(data, "<u2")
                slot += 1
