"""Removal of byte strings that earlier documents already contain.

Suffix arrays find the repeats, one array for each shard. Equal strings must
meet in one shard, so texts are cut by their content: every window of
``LENGTH`` bytes belongs to the smallest hash among its short substrings, and
neighbouring windows with the same hash form a piece. Pieces are dealt out by
that hash, and only those whose hash occurs in two texts are looked at.

The texts themselves are stored once and never shuffled. What the shards find
for the texts of one stored partition is kept in a folder of its own, which
the task that reads the partition looks up.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptally.llm.group_tables import by_group, for_group, is_known
from snaptally.llm.suffix_array import begins_anew, suffix_array
from snaptally.llm.tables import saved
from snaptally.llm.text_windows import window_hashes, window_minima

GRAM = 16
LONGEST_PIECE = 1024
SHARD_BYTES = 1 << 20
LAST = (1 << 63) - 1


def _bytes(text: pa.StringScalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.empty(0, np.uint8)


def cut_by_content(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last (exclusive) window of each piece of ``text``, and the piece's hash.

    Equal windows get equal hashes wherever they occur.
    """
    if len(text) < length:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    least = window_minima(window_hashes(text, GRAM), length - GRAM + 1)
    begins = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    ends = np.append(begins[1:], len(least))
    if (ends - begins).max() > LONGEST_PIECE:
        begins = np.unique(np.concatenate([np.arange(b, e, LONGEST_PIECE) for b, e in zip(begins, ends)]))
        ends = np.append(begins[1:], len(least))
    return begins, ends, least[begins]


def _is_copy(copies: str, group: int, version: bytes, rank: int) -> bool:
    """Whether a document with a smaller id has the same text."""
    known = for_group(copies, group)
    if not known:
        return False
    at = bisect_left(known["version"], version)
    return at < len(known["version"]) and known["version"][at] == version and rank > known["first"][at]


def _texts(batch: pa.RecordBatch):
    small = (batch.column(name).to_pylist() for name in ("group", "version", "rank"))
    return zip(*small, batch.column("text"))


def _hashes(length: int, copies: str):
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_group: dict[int, list[np.ndarray]] = {}
            for group, version, rank, text in _texts(batch):
                if not _is_copy(copies, group, version, rank):
                    by_group.setdefault(group, []).append(np.unique(cut_by_content(_bytes(text), length)[2]))
            for group, found in by_group.items():
                values, texts = np.unique(np.concatenate(found), return_counts=True)
                # A second row stands for a hash that several texts here share.
                sent = np.repeat(values, np.minimum(texts, 2)).view(np.int64)
                yield pa.record_batch([pa.array(sent), pa.array(np.full(len(sent), group))], names=["hash", "group"])

    return hashes


def _shared_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by hash, those next to one with the same hash.

    Any second row means a second text, also one of the same group: each batch
    of a group sends its own rows.
    """
    held = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], 1)
        if rows.shape[1] < 2:
            held = rows
            continue
        pair = rows[0, 1:] == rows[0, :-1]
        shared = np.append(False, pair) | np.append(pair, False)
        # The last row is seen again beside the next batch's first.
        held = rows[:, -1:]
        yield pa.record_batch([pa.array(column) for column in rows[:, shared]], names=["hash", "group"])


def _shared_pieces(text: np.ndarray, length: int, shared: str, group: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """First window, hash and bytes of each piece whose hash is among the shared ones."""
    begins, ends, hashes = cut_by_content(text, length)
    hashes = hashes.view(np.int64)
    at = np.flatnonzero(is_known(shared, group, hashes))
    begins, data = begins[at], text.tobytes()
    return begins, hashes[at], [data[a:b] for a, b in zip(begins.tolist(), (ends[at] + length - 1).tolist())]


def _pieces(length: int, copies: str, shared: str):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple, list] = {}
            for group, version, rank, text in _texts(batch):
                if _is_copy(copies, group, version, rank):
                    continue
                _, hashes, parts = _shared_pieces(_bytes(text), length, shared, group)
                for piece_hash, piece in zip(hashes.tolist(), parts):
                    known = found.setdefault((piece_hash, piece, group), [rank, False])
                    if known[0] != rank:
                        known[:] = min(known[0], rank), True
            columns = [*zip(*found), *zip(*found.values())] if found else [()] * 5
            types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["hash", "piece", "group", "rank", "several"]
            )

    return pieces


def _first_owners(pieces: list[bytes], ranks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of ``pieces``, the smallest rank of a piece with an equal window.

    Returns the window's piece, its place there, and that rank, in text order.
    """
    # Byte 255 does not occur in UTF-8 and keeps the pieces apart.
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)
    windows = np.fromiter(map(len, pieces), np.int64, len(pieces)) - length + 1
    of = np.repeat(np.arange(len(pieces)), windows)
    place = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    # The window that starts at each byte of the text, if a whole one does.
    window = np.full(len(text), -1, np.int32)
    window[np.arange(len(of)) + of * length] = np.arange(len(of))
    order = suffix_array(text)
    in_order = window[order]
    order, in_order = order[in_order >= 0], in_order[in_order >= 0]
    starts = np.flatnonzero(begins_anew(text, order, length))
    least = np.minimum.reduceat(ranks[of[in_order]], starts)
    first = np.empty(len(of), np.int64)
    first[in_order] = np.repeat(least, np.diff(np.append(starts, len(order))))
    return of, place, first


def _repeats(length: int):
    def find(rows: pa.Table) -> pa.RecordBatch:
        distinct = rows.column("piece").combine_chunks().dictionary_encode()
        pieces, of = distinct.dictionary.to_pylist(), distinct.indices.to_numpy()
        own, group, several = (rows.column(name).to_numpy() for name in ("rank", "group", "several"))
        ranks = np.full(len(pieces), LAST)
        np.minimum.at(ranks, of, own)
        piece, place, first = _first_owners(pieces, ranks, length)
        begins = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (first[1:] != first[:-1])))
        ends = np.append(begins[1:], len(piece))
        low, high = np.searchsorted(piece[begins], of), np.searchsorted(piece[begins], of, "right")
        row = np.repeat(np.arange(len(of)), high - low)
        part = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(len(row))
        useful = (first[begins[part]] < own[row]) | several[row]
        row, part = row[useful], part[useful]
        # Spark gives all its Python workers the same seed, so their hashes of bytes agree.
        keys = np.fromiter(map(hash, pieces), np.int64, len(pieces))
        columns = [keys[of[row]], place[begins[part]], place[ends[part] - 1] + length, first[begins[part]], group[row]]
        return pa.record_batch([pa.array(c) for c in columns], names=["piece", "start", "end", "first", "group"])

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size < SHARD_BYTES:
                continue
            rows = pa.Table.from_batches(waiting)
            hashes = batch.column("hash").to_numpy()
            # The last hash may go on in the next batch.
            last = len(rows) - len(hashes) + int(np.searchsorted(hashes, hashes[-1]))
            if hashes[0] != hashes[-1] or (len(waiting) > 1 and waiting[-2].column("hash")[-1].as_py() != hashes[0]):
                yield find(rows.slice(0, last))
                waiting = [batch.slice(last - len(rows) + len(hashes))]
                size = waiting[0].nbytes
        if waiting and size:
            yield find(pa.Table.from_batches(waiting))

    return repeats


def _cleaned(length: int, copies: str, shared: str, repeats: str):
    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = [], []
            for group, version, rank, value in _texts(batch):
                text = _bytes(value)
                removed = np.zeros(len(text) + 2, np.int8)
                if _is_copy(copies, group, version, rank):
                    removed[1:-1] = len(text) >= length
                else:
                    known = for_group(repeats, group)
                    begins, _, pieces = _shared_pieces(text, length, shared, group) if known else (None, None, [])
                    if pieces:
                        keys = np.fromiter(map(hash, pieces), np.int64, len(pieces))
                        low = np.searchsorted(known["piece"], keys)
                        count = np.searchsorted(known["piece"], keys, "right") - low
                        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                        begin = np.repeat(begins, count) + 1
                        earlier = known["first"][row] < rank
                        row, begin = row[earlier], begin[earlier]
                        for start, end in zip((begin + known["start"][row]).tolist(), (begin + known["end"][row]).tolist()):
                            removed[start:end] = 1
                edges = np.diff(removed)
                starts.append(np.flatnonzero(edges == 1))
                ends.append(np.flatnonzero(edges == -1))
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("text"), pa.array(starts, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64()))],
                names=["doc_id", "text", "starts", "ends"],
            )

    return cleaned


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """The bytes of each text that repeat a string of an earlier document.

    A byte is covered if a string of ``length`` bytes around it also starts in a
    document with a smaller id, which must be a whole number. Texts are compared
    as they are, in UTF-8, and strings do not cross from one to the next.

    Returns ``doc_id``, ``text`` and the bounds of the covered runs, ``starts``
    and ``ends`` (exclusive), for every row. A null text is empty. Rows without
    id come after all others, and rows that share an id do not repeat each other.
    """
    texts = saved(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("rank"),
            F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("version"),
            F.spark_partition_id().cast("long").alias("group"),
            F.col(text).alias("text"),
        ),
        "texts",
    )
    heads = texts.select("version", "rank", "group")
    first = heads.groupBy("version").agg(F.min("rank").alias("first"), F.count("*").alias("rows")).filter("rows > 1")
    copies = by_group(heads.join(first, "version").select("version", "first", "group").distinct(), "copies")

    hashes = texts.select("group", "version", "rank", "text").mapInArrow(_hashes(length, copies), "hash long, group long")
    shared = hashes.repartition("hash").sortWithinPartitions("hash").mapInArrow(_shared_hashes, "hash long, group long")
    shared = by_group(shared, "shared_hashes")

    pieces = texts.select("group", "version", "rank", "text").mapInArrow(
        _pieces(length, copies, shared), "hash long, piece binary, group long, rank long, several boolean"
    )
    repeats = (
        pieces.repartition("hash")
        .sortWithinPartitions("hash")
        .mapInArrow(_repeats(length), "piece long, start long, end long, first long, group long")
    )
    repeats = by_group(repeats, "repeats")
    bounds = T.ArrayType(T.LongType())
    return texts.mapInArrow(
        _cleaned(length, copies, shared, repeats),
        T.StructType(
            [
                T.StructField("doc_id", texts.schema["doc_id"].dataType),
                T.StructField("text", T.StringType()),
                T.StructField("starts", bounds),
                T.StructField("ends", bounds),
            ]
        ),
    )


def without_spans(text: str | None, starts: list[int], ends: list[int]) -> bytes:
    """The bytes of ``text`` outside the spans."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))
