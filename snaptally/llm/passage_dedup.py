"""Removal of passages that earlier documents contain, exactly or nearly.

A passage may stand in the middle of a line, so paragraphs are not taken from
the layout: a text is cut where a hash of two neighbouring words is the smallest
around. Inside a copied passage the cuts fall at the same words as in the
original. MinHash bands bring similar paragraphs together, their shingles decide
whether they are, and components of similar paragraphs form clusters, of which
the earliest document keeps its own.

A short passage may lie between two cuts. Exact copies are therefore also found
by every run of ``RUN`` words, wherever it begins. Runs meet by the smallest hash
among their pieces, and only those that may be in two texts are compared.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptally.llm.components import connected_components
from snaptally.llm.group_tables import by_group, for_group, is_known
from snaptally.llm.tables import saved
from snaptally.llm.text_windows import mixed, window_hashes, window_minima

# A cut is the smallest hash among this many word pairs to either side.
REACH = 10
SHINGLE = 5
RUN, PIECE = 25, 8
BAND_ROWS = 2
LAST = (1 << 63) - 1
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def bands_for(similarity: float, recall: float) -> int:
    """Bands of ``BAND_ROWS`` minima needed to bring that share of pairs this similar together."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**BAND_ROWS))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def word_runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``RUN`` words, and the smallest among its pieces."""
    if len(hashes) < RUN:
        return (np.empty(0, np.int64),) * 2
    least = window_minima(window_hashes(hashes, PIECE), RUN - PIECE + 1)
    return window_hashes(hashes, RUN).view(np.int64), least.view(np.int64)


class Paragraphs:
    """The paragraphs of more than ``REACH`` words in a text, by numpy columns.

    ``words`` are the text's words in lower case, ``begins`` and ``ends`` (exclusive)
    number a paragraph's words, and ``keys`` are hashes of them.
    """

    def __init__(self, text: str | None):
        self.data = (text or "").encode("utf-8", "surrogatepass")
        self.words = self.data.lower().split()
        count = len(self.words)
        self.hashes = word_hashes(self.words)
        cuts = [0, count]
        if count > 1:
            with np.errstate(over="ignore"):
                pairs = mixed(self.hashes[:-1] * np.uint64(3) + self.hashes[1:])
            margin = np.full(REACH, (1 << 64) - 1, np.uint64)
            padded = np.concatenate([margin, pairs, margin])
            least = window_minima(padded, 2 * REACH + 1)
            cuts = np.unique(np.concatenate([[0, count], np.flatnonzero(pairs == least) + 1]))
        self.begins, self.ends = np.array(cuts[:-1], np.int64), np.array(cuts[1:], np.int64)
        long = self.ends - self.begins > REACH
        self.begins, self.ends = self.begins[long], self.ends[long]
        self.keys = np.array([hash(self.text(i)) for i in range(len(self.begins))], np.int64)

    def word_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each word of the text starts and stops, in bytes."""
        space = np.ones(len(self.data) + 2, bool)
        space[1:-1] = _SPACES[np.frombuffer(self.data, np.uint8)]
        edges = np.flatnonzero(space[1:] != space[:-1])
        return edges[::2], edges[1::2]

    def text(self, at: int) -> bytes:
        return b" ".join(self.words[self.begins[at] : self.ends[at]])

    def bands(self, count: int) -> np.ndarray:
        """``count`` band hashes for each paragraph."""
        if not len(self.begins):
            return np.empty((0, count), np.int64)
        # One entry more, so that the last paragraph's end is a valid index.
        shingles = np.zeros(len(self.words) - SHINGLE + 2, np.uint64)
        bounds = np.stack([self.begins, self.ends - SHINGLE + 1], 1).ravel()
        with np.errstate(over="ignore"):
            for at in range(SHINGLE):
                shingles[:-1] += self.hashes[at : at + len(shingles) - 1]
                shingles *= np.uint64(0x9E3779B97F4A7C15)
                shingles ^= shingles >> np.uint64(32)
            minima = np.minimum.reduceat(_factors(count * BAND_ROWS)[:, None] * shingles, bounds, 1)[:, ::2].T
            joined = minima[:, ::2] * np.uint64(3) + minima[:, 1::2] + np.arange(count, dtype=np.uint64)
        return mixed(joined).view(np.int64)


@lru_cache
def _factors(count: int) -> np.ndarray:
    """Odd numbers; the products with each put the shingles in another order."""
    return np.random.default_rng(5).integers(1 << 62, 1 << 63, count, dtype=np.uint64) | np.uint64(1)


def _texts(batch: pa.RecordBatch):
    return zip(batch.column("group").to_pylist(), batch.column("rank").to_pylist(), batch.column("text"))


def _banded(count: int):
    """Bands of paragraphs, and the pieces of runs as rows whose paragraph is the band itself."""

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, pieces = defaultdict(list), defaultdict(list)
            for group, rank, text in _texts(batch):
                paragraphs = Paragraphs(text.as_py())
                pieces[group].append(np.unique(word_runs(paragraphs.hashes)[1]))
                keys, first = np.unique(paragraphs.keys, return_index=True)
                if len(keys):
                    found[group].append((keys, paragraphs.bands(count)[first]))
            for group, parts in pieces.items():
                piece, texts = np.unique(np.concatenate(parts), return_counts=True)
                piece = np.repeat(piece, np.minimum(texts, 2))
                yield pa.record_batch(
                    [pa.array(piece), pa.array(piece), pa.array(np.full(len(piece), group))], names=["band", "paragraph", "group"]
                )
            for group, parts in found.items():
                keys, first, texts = np.unique(
                    np.concatenate([p[0] for p in parts]), return_index=True, return_counts=True
                )
                bands = np.concatenate([p[1] for p in parts])[first]
                # A second row stands for a paragraph that several texts here share.
                again = texts > 1
                band = np.concatenate([bands.ravel(), bands[again, 0]])
                key = np.concatenate([np.repeat(keys, count), keys[again]])
                yield pa.record_batch(
                    [pa.array(band), pa.array(key), pa.array(np.full(len(band), group))], names=["band", "paragraph", "group"]
                )

    return banded


def _colliding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted rows, those next to one with the same band.

    Any second row means a second text, also one of the same group: each batch
    of a group sends its own rows.
    """
    held = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], 1)
        if rows.shape[1]:
            pair = rows[0, 1:] == rows[0, :-1]
            meets = np.append(False, pair) | np.append(pair, False)
            held = rows[:, -1:]
            yield pa.record_batch([pa.array(column) for column in rows[:, meets]], names=["band", "paragraph", "group"])


def _shared_texts(folder: str):
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, list] = {}
            for group, rank, text in _texts(batch):
                if not for_group(folder, group):
                    continue
                paragraphs = Paragraphs(text.as_py())
                for at in np.flatnonzero(is_known(folder, group, paragraphs.keys)).tolist():
                    known = found.setdefault(int(paragraphs.keys[at]), [rank, None])
                    known[:] = min(known[0], rank), known[1] or paragraphs.text(at)
            ranks, words = zip(*found.values()) if found else ((), ())
            yield pa.record_batch(
                [pa.array(list(found), pa.int64()), pa.array(ranks, pa.int64()), pa.array(words, pa.binary())],
                names=["paragraph", "rank", "words"],
            )

    return texts


def _shared_runs(folder: str):
    """The runs of each group whose piece is in two texts, with their first and last document here."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = defaultdict(list)
            for group, rank, text in _texts(batch):
                if for_group(folder, group):
                    words = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
                    runs, pieces = word_runs(word_hashes(words))
                    runs = np.unique(runs[is_known(folder, group, pieces)])
                    if len(runs):
                        found[group].append((runs, np.full(len(runs), rank)))
            for group, parts in found.items():
                runs, ranks = (np.concatenate(p) for p in zip(*parts))
                order = np.argsort(runs, kind="stable")
                runs, ranks = runs[order], ranks[order]
                begins = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
                columns = [runs[begins], np.minimum.reduceat(ranks, begins), np.maximum.reduceat(ranks, begins)]
                yield pa.record_batch(
                    [pa.array(c) for c in (*columns, np.full(len(begins), group))], names=["run", "first", "last", "group"]
                )

    return shared


def _similar(similarity: float):
    """Links between the paragraphs of each band, in rows sorted by band."""

    def links(members: dict[int, bytes]) -> Iterator[tuple[int, int]]:
        holders, sizes = defaultdict(list), {}
        for paragraph, text in members.items():
            words = text.split()
            shingles = {tuple(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)}
            shared = defaultdict(int)
            for shingle in shingles:
                for other in holders[shingle]:
                    shared[other] += 1
                holders[shingle].append(paragraph)
            sizes[paragraph] = len(shingles)
            for other, count in shared.items():
                if count >= similarity * (len(shingles) + sizes[other] - count) - 1e-9:
                    yield paragraph, other

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band, members = None, {}
        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != band:
                    found += links(members)
                    band, members = row[0], {}
                members[row[1]] = row[2]
            yield _pairs(found)
        yield _pairs(list(links(members)))

    return similar


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _cleaned(folder: str, run_folder: str):
    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = [], []
            for group, rank, text in _texts(batch):
                paragraphs = Paragraphs(text.as_py())
                # How many removed parts begin at each word, less those that end before it.
                edges = np.zeros(len(paragraphs.words) + 1, np.int64)
                at = _earlier(folder, group, paragraphs.keys, rank)
                edges[paragraphs.begins[at]] += 1
                edges[paragraphs.ends[at]] -= 1
                at = _earlier(run_folder, group, window_hashes(paragraphs.hashes, RUN).view(np.int64), rank)
                edges[at] += 1
                edges[at + RUN] -= 1
                bounds = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False))
                word_starts, word_stops = paragraphs.word_bytes() if len(bounds) else (bounds, bounds)
                starts.append(word_starts[bounds[::2]])
                ends.append(word_stops[bounds[1::2] - 1])
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("text"), pa.array(starts, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64()))],
                names=["doc_id", "text", "starts", "ends"],
            )

    return cleaned


def _earlier(folder: str, group: int, keys: np.ndarray, rank: int) -> np.ndarray:
    """Which of ``keys`` a document before ``rank`` has."""
    at = np.flatnonzero(is_known(folder, group, keys))
    if not len(at):
        return at
    known = for_group(folder, group)
    return at[known["first"][np.searchsorted(next(iter(known.values())), keys[at])] < rank]


def repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8, recall: float = 0.99
) -> DataFrame:
    """The paragraphs of each text that an earlier document has too.

    Paragraphs are runs of 11 words or more between cuts that depend on the
    words alone; A to Z are compared in lower case. Two are similar if their
    five-word shingles have at least this Jaccard similarity, and bands are as
    many as bring the wanted share of such pairs together. The document with the
    smallest id, a whole number, keeps a paragraph of each cluster. Besides, every
    run of 25 words that an earlier document has is removed.

    Returns ``doc_id``, ``text`` and the bytes to remove, ``starts`` and ``ends``
    (exclusive), for every row. Null and short texts keep everything. Rows
    without id come last, and rows that share an id do not repeat each other.
    """
    texts = saved(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("rank"),
            F.spark_partition_id().cast("long").alias("group"),
            F.col(text).alias("text"),
        ),
        "texts",
    )
    rows = texts.select("group", "rank", "text")
    banded = rows.mapInArrow(_banded(bands_for(similarity, recall)), "band long, paragraph long, group long")
    colliding = saved(
        banded.repartition("band")
        .sortWithinPartitions("band")  # numbers of one column sort several times faster than pairs
        .mapInArrow(_colliding, "band long, paragraph long, group long"),
        "colliding_paragraphs",
    )
    pieces = colliding.filter("band = paragraph").select("band", "group").distinct()
    runs = rows.mapInArrow(_shared_runs(by_group(pieces, "shared_pieces")), "run long, first long, last long, group long")
    runs = runs.withColumn("first", F.min("first").over(Window.partitionBy("run"))).filter("first < last")
    runs = by_group(runs.select("run", "first", "group"), "first_runs")

    colliding = colliding.filter("band <> paragraph")
    places = colliding.select("paragraph", "group").distinct()
    shared = rows.mapInArrow(_shared_texts(by_group(places, "shared_paragraphs")), "paragraph long, rank long, words binary")
    shared = saved(
        shared.groupBy("paragraph").agg(F.min("rank").alias("rank"), F.first("words").alias("words")), "paragraph_texts"
    )
    # Exact copies are one paragraph; only bands with several need comparing.
    mixed_bands = (
        colliding.groupBy("band").agg(F.min("paragraph").alias("low"), F.max("paragraph").alias("high")).filter("low <> high")
    )
    members = colliding.select("band", "paragraph").distinct().join(mixed_bands.select("band"), "band")
    compared = members.join(shared.select("paragraph", "words"), "paragraph").select("band", "paragraph", "words")
    # Few bytes, but much to compare: a fixed number of tasks, so that they are not merged by size.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = compared.repartition(tasks, "band").sortWithinPartitions("band", "paragraph").mapInArrow(_similar(similarity), "a long, b long")
    roots = connected_components(links)
    clustered = shared.select("paragraph", "rank").join(
        roots.withColumnRenamed("node", "paragraph"), "paragraph", "left"
    )
    clustered = clustered.withColumn("root", F.coalesce("root", "paragraph"))
    first = clustered.groupBy("root").agg(F.min("rank").alias("first"))
    known = places.join(clustered.join(first, "root").select("paragraph", "first"), "paragraph")
    bounds = T.ArrayType(T.LongType())
    return texts.mapInArrow(
        _cleaned(by_group(known.select("paragraph", "first", "group"), "first_documents"), runs),
        T.StructType(
            [
                T.StructField("doc_id", texts.schema["doc_id"].dataType),
                T.StructField("text", T.StringType()),
                T.StructField("starts", bounds),
                T.StructField("ends", bounds),
            ]
        ),
    )
