"""Removal of lines that many documents share.

Documents are compared through hashes of their lines. The hashes are dealt out
by range and sorted, equal ones next to each other with the latest document
first, so that one pass over each range finds which occurrence stays. What
comes back is a compressed bitmap of kept lines for each document, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptally.llm.tables import WHITE_SPACE, saved

DROP, OPEN, SETTLED = 0, 1, 2


def text_version(text: str) -> Column:
    """Tells apart rows that share an id but not their text."""
    return F.xxhash64(F.col(text))


def _line_keys(min_chars: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, digests, places = [], [], []
            for row, text in enumerate(batch.column("text")):
                found: dict[bytes, list[int]] = {}
                for at, line in enumerate((text.as_py() or "").split("\n")):
                    line = line.strip(WHITE_SPACE)
                    if len(line) >= min_chars:
                        # lower() of bytes changes A to Z only
                        key = hashlib.blake2b(line.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest()
                        found.setdefault(key, []).append(at)
                rows += [row] * len(found)
                digests += found.keys()
                places += found.values()
            picked = pa.array(rows, pa.int64())
            yield pa.record_batch(
                [
                    pa.array(digests, pa.binary()),
                    batch.column("doc_id").take(picked),
                    batch.column("version").take(picked),
                    pa.array(places, pa.list_(pa.int32())),
                ],
                names=["line_key", "doc_id", "version", "places"],
            )

    return keys


def _first_occurrences(min_documents: int):
    """Reads one range of sorted keys and says which rows lose their lines.

    At most ``min_documents`` documents are held back at a time. The range's
    first key may have begun in the range before, so its rows are passed on as
    OPEN; so are those of its last key while too few documents are seen.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = first = last = None
        documents, runs, held = 0, 0, []
        names = None
        for batch in batches:
            names = batch.schema
            rows: list[tuple] = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[0] != key:
                    key, first, last, documents, held = row[0], row[1], row[1], 1, []
                    runs += 1
                elif row[1] != last:
                    last = row[1]
                    documents += 1
                if runs == 1:
                    rows.append((*row, OPEN))
                elif documents < min_documents:
                    held.append(row)
                else:
                    if held:
                        rows.append((*held[0], SETTLED))
                        rows += [(*x, DROP) for x in held if x[1] != first]
                        held = []
                    rows.append((*row, DROP))
            yield _marks(rows, names)
        if held:
            yield _marks([(*x, OPEN) for x in held], names)

    return stream


def _marks(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * (len(schema) + 1)
    fields = [*schema, pa.field("mark", pa.int32())]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, fields)], names=[f.name for f in fields])


def _crossing_keys(marks: DataFrame, min_documents: int) -> DataFrame:
    """Shared keys with OPEN rows, two for each range at most, and their last document."""
    return (
        marks.filter(F.col("mark") != DROP)
        .groupBy("line_key")
        .agg(
            F.max("doc_id").alias("last_id"),
            F.count_distinct("doc_id").alias("ids"),
            F.max(F.col("doc_id").isNull().cast("int")).alias("without_id"),
            F.max(F.col("mark") == SETTLED).alias("settled"),
            F.max(F.col("mark") == OPEN).alias("open"),
        )
        .filter(F.col("open") & (F.col("settled") | (F.col("ids") + F.col("without_id") >= min_documents)))
    )


def _keep_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dropped_lines, bitmaps = [], []
        for n_lines, dropped in zip(batch.column("n_lines").to_pylist(), batch.column("dropped").to_pylist()):
            keep = np.ones(n_lines, bool)
            keep[dropped or []] = False
            dropped_lines.append(n_lines - int(keep.sum()))
            bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.record_batch(
            [
                *(batch.column(name) for name in ("doc_id", "version", "n_lines")),
                pa.array(dropped_lines, pa.int64()),
                pa.array(bitmaps, pa.binary()),
            ],
            names=["doc_id", "version", "n_lines", "n_dropped", "keep"],
        )


def shared_line_bitmaps(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Which lines each document keeps once shared lines stay only in their last document.

    Lines are compared without surrounding white space and with A to Z in lower
    case. A line of at least ``min_chars`` code points found in at least
    ``min_documents`` documents stays only in the document with the largest id.

    Returns one row for each distinct id and text: ``doc_id``, ``version`` (hash
    of the text), ``n_lines``, ``n_dropped`` and ``keep``, a zlib-compressed
    bitmap with the first line in the highest bit. A null or empty text is one
    empty line. Rows that share an id count as one document; rows without an id
    count as one document smaller than all others.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), text_version(text).alias("version"))
    id_type = rows.schema["doc_id"].dataType
    key_schema = T.StructType(
        [
            T.StructField("line_key", T.BinaryType()),
            T.StructField("doc_id", id_type),
            T.StructField("version", T.LongType()),
            T.StructField("places", T.ArrayType(T.IntegerType())),
        ]
    )
    keys = saved(rows.mapInArrow(_line_keys(min_chars), key_schema), "line_keys")
    order = [F.col("line_key"), F.col("doc_id").desc_nulls_last(), F.col("version")]
    marks = saved(
        keys.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_first_occurrences(min_documents), T.StructType([*key_schema, T.StructField("mark", T.IntegerType())])),
        "line_marks",
    )
    open_rows = (
        marks.filter(F.col("mark") == OPEN)
        .join(F.broadcast(_crossing_keys(marks, min_documents)), "line_key")
        .filter(~F.col("doc_id").eqNullSafe(F.col("last_id")))
    )
    columns = ["doc_id", "version", "places"]
    dropped = (
        marks.filter(F.col("mark") == DROP)
        .select(*columns)
        .unionByName(open_rows.select(*columns))
        .groupBy("doc_id", "version")
        .agg(F.flatten(F.collect_list("places")).alias("dropped"))
    )
    lines = rows.select(
        "doc_id", "version", F.coalesce(F.size(F.split("text", "\n")), F.lit(1)).cast("long").alias("n_lines")
    ).distinct()
    same = lines["doc_id"].eqNullSafe(dropped["doc_id"]) & (lines["version"] == dropped["version"])
    return lines.join(dropped, same, "left").select(lines["doc_id"], lines["version"], "n_lines", "dropped").mapInArrow(
        _keep_bitmaps,
        T.StructType(
            [
                T.StructField("doc_id", id_type),
                T.StructField("version", T.LongType()),
                T.StructField("n_lines", T.LongType()),
                T.StructField("n_dropped", T.LongType()),
                T.StructField("keep", T.BinaryType()),
            ]
        ),
    )


def kept_text(text: str | None, keep: bytes) -> str:
    """The lines of ``text`` that a bitmap of :func:`shared_line_bitmaps` keeps."""
    lines = (text or "").split("\n")
    kept = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines)).astype(bool)
    return text or "" if kept.all() else "\n".join(line for line, stays in zip(lines, kept) if stays)


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits: int) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` of every row of ``docs``.

    See :func:`shared_line_bitmaps` for the rule and for odd rows.
    """
    bitmaps = shared_line_bitmaps(docs, doc_id, text, **limits)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), text_version(text).alias("of"))
    joined = rows.join(bitmaps, rows["id"].eqNullSafe(bitmaps["doc_id"]) & (rows["of"] == bitmaps["version"]))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [kept_text(t.as_py(), k.as_py()) for t, k in zip(batch.column("text"), batch.column("keep"))]
            yield pa.record_batch(
                [*(batch.column(name) for name in ("id", "n_lines", "n_dropped")), pa.array(texts, pa.string())],
                names=["doc_id", "n_lines", "n_dropped", "text"],
            )

    return joined.select("id", "text", "keep", "n_lines", "n_dropped").mapInArrow(
        apply,
        T.StructType(
            [
                T.StructField("doc_id", rows.schema["id"].dataType),
                T.StructField("n_lines", T.LongType()),
                T.StructField("n_dropped", T.LongType()),
                T.StructField("text", T.StringType()),
            ]
        ),
    )
