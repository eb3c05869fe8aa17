"""Exact join of documents by the Jaccard similarity of their word shingles.

Jaccard distance is a metric, but whole documents make poor pivots: nearly all
texts lie at distance 1 from each other, so the triangle inequality would put
every document into every region. Regions are therefore found in two steps.

First, single shingles act as pivots. In a fixed order of all shingles, a set's
region is that of its first shingle. A set within distance r of it lacks at most
a share r of its shingles, so its first shingle is among the first few of the
other: each set is also placed into the regions of those. The smaller of two
similar sets shares even more of its own, so one of fewer shingles, its leading
ones, is among them. Regions that lead no set are left out.

Then each region is split by pivots among its members. Shingles are folded into
a short vector of counts, whose own Jaccard distance is a metric too and never
more than that of the sets. Members go to the nearest pivot and, if the triangle
inequality lets them have a partner there, to others; the parts are joined in
the same way until they are small. Pairs that remain are compared by longer
vectors, which grow with the text.

Pairs do not leave a region: many near copies would make too many. A region only
tells which of its members hang together by such pairs, and all texts that hang
together are a family. Every similar pair lies within one, so the members of a
family meet once more and are compared by their shingles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptally.llm.components import connected_components
from snaptally.llm.tables import free_name, saved
from snaptally.llm.text_windows import mixed

FOLDS = 32
# Shingles in more than this share of documents come last in the order of pivots.
COMMON_SHARE = 0.001
SMALL_REGION = 128
# Shingles for each count of the longer vectors.
PER_COUNT = 8
COMPARED_BYTES = 4 << 20
# Families of more texts are compared in blocks of about this many, two blocks at a time.
BLOCK_TEXTS = 512


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words, A to Z in lower case.

    A text with fewer words is one run; one without words has none. Spark gives
    all its Python workers the same seed, so their hashes of bytes agree.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    count = max(len(words) - width + 1, 1)
    shingles = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for at in range(min(width, len(words))):
            shingles = mixed(shingles + hashes[at : at + count])
    return np.unique(shingles)


def _members(width: int):
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), width) for text in batch.column("text")]
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            # A shingle common among all documents is common in some batch.
            frequent = [[] for _ in sets]
            if sets:
                shingles, found = np.unique(np.concatenate(sets), return_counts=True)
                often = found >= max(COMMON_SHARE * len(sets), 8)
                frequent[0] = [{"shingle": int(s), "found": int(n)} for s, n in zip(shingles[often].view(np.int64), found[often])]
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    batch.column("version"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(frequent, pa.list_(pa.struct([("shingle", pa.int64()), ("found", pa.int64())]))),
                ],
                names=["doc_id", "version", "n_shingles", "set_key", "frequent"],
            )

    return members


def _count_vector(shingles: np.ndarray) -> np.ndarray:
    """Shingles counted by hash, about ``PER_COUNT`` in each byte; the length is a power of two."""
    length = max(FOLDS, 1 << (len(shingles) // PER_COUNT).bit_length())
    while True:
        counted = np.bincount((shingles >> np.uint64(7)) % np.uint64(length), minlength=length)
        if counted.max() < 256:
            return counted.astype(np.uint8)
        length *= 2


def _folded(counts: np.ndarray, length: int) -> np.ndarray:
    """Count vectors of equal length (as bytes) as the rows of a matrix, added up to ``length`` columns."""
    longer = np.frombuffer(b"".join(counts), np.uint8).reshape(len(counts), -1, length)
    return longer.sum(1, dtype=np.int32)


def _folds(counts: np.ndarray) -> np.ndarray:
    """All vectors at the length that even the shortest has."""
    lengths = np.fromiter(map(len, counts), np.int64, len(counts))
    folds = np.empty((len(counts), FOLDS), np.int64)
    for length in np.unique(lengths):
        folds[lengths == length] = _folded(counts[lengths == length], FOLDS)
    return folds


def _near_by_counts(counts: np.ndarray, pairs: np.ndarray, radius: float) -> np.ndarray:
    """Which ``pairs`` (row numbers) stay within ``radius`` by their whole vectors."""
    lengths = np.fromiter(map(len, counts), np.int64, len(counts))[pairs]
    near = np.zeros(len(pairs), bool)
    for one, other in np.unique(lengths, axis=0):
        length = min(one, other)
        chosen = np.flatnonzero((lengths[:, 0] == one) & (lengths[:, 1] == other))
        step = max(COMPARED_BYTES // max(one, other), 1)
        for begin in range(0, len(chosen), step):
            at = chosen[begin : begin + step]
            a, b = (_folded(counts[pairs[at, side]], length) for side in (0, 1))
            apart = np.abs(a - b).sum(1)
            near[at] = 2 * apart <= (radius + 1e-9) * (a.sum(1) + b.sum(1) + apart)
    return near


def _placed(width: int, similarity: float, common):
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = common.value
        for batch in batches:
            regions, leading, counts = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                size = len(shingles)
                at = np.minimum(np.searchsorted(last, shingles), max(len(last) - 1, 0))
                is_common = last[at] == shingles if len(last) else np.zeros(size, bool)
                ordered = np.concatenate([shingles[~is_common], shingles[is_common]])
                regions.append(ordered[: size - math.ceil(similarity * size - 1e-9) + 1].view(np.int64))
                # A set of at least this size shares 2s / (1 + s) of these shingles or more.
                leading.append(size - math.ceil(2 * similarity / (1 + similarity) * size - 1e-9) + 1)
                counts.append(_count_vector(shingles).tobytes())
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    batch.column("version"),
                    pa.array(regions, pa.list_(pa.int64())),
                    pa.array(leading, pa.int32()),
                    pa.array(counts, pa.binary()),
                ],
                names=["doc_id", "version", "regions", "leading", "counts"],
            )

    return placed


def _distances(vectors: np.ndarray, sizes: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Jaccard distance of count vectors, from each to each pivot (by index)."""
    apart = np.abs(vectors[:, None, :] - vectors[None, pivots, :]).sum(2)
    both = sizes[:, None] + sizes[None, pivots]
    return 2 * apart / np.maximum(both + apart, 1)


def close_pairs(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Index pairs (larger, smaller) of count vectors at most ``radius`` apart."""
    sizes = vectors.sum(1)
    count = len(vectors)
    parts, found = [], []
    if count > SMALL_REGION:
        pivots = np.linspace(0, count - 1, 8).astype(int)
        far = np.stack([_distances(vectors, sizes, pivots[p : p + 1])[:, 0] for p in range(len(pivots))], 1)
        # A partner of a member of pivot p's part is at most 2 radius farther
        # from p than from its own nearest pivot.
        near = far <= far.min(1, keepdims=True) + 2 * radius + 1e-9
        parts = [np.flatnonzero(near[:, p]) for p in range(len(pivots))]
        if max(map(len, parts)) > 0.7 * count:
            parts = []
    if parts:
        for part in parts:
            if len(part) > 1:
                found.append(part[close_pairs(vectors[part], radius)])
        return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), int)
    for begin in range(0, count, 64):
        block = np.arange(begin, min(begin + 64, count))
        near = _distances(vectors[begin:], sizes[begin:], block - begin) <= radius + 1e-9
        larger, smaller = np.nonzero(near)
        keep = larger > smaller
        found.append(np.stack([larger[keep] + begin, smaller[keep] + begin], 1))
    return np.concatenate(found) if found else np.empty((0, 2), int)


def _roots(count: int, pairs: np.ndarray) -> np.ndarray:
    """For each of ``count`` numbers, the smallest that ``pairs`` link it to, itself included."""
    roots = np.arange(count)
    while len(pairs):
        low, high = np.sort(roots[pairs], 1).T
        apart = low < high
        if not apart.any():
            break
        pairs = pairs[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _join_regions(radius: float):
    """Links between the nodes in runs of equal ``region``, in batches sorted by it.

    Nodes joined by near pairs are linked to the first of them, not to each other.
    """

    def links_of(nodes, counts, folds) -> np.ndarray:
        pairs = close_pairs(folds, radius)
        roots = _roots(len(nodes), pairs[_near_by_counts(counts, pairs, radius)])
        linked = np.flatnonzero(roots != np.arange(len(nodes)))
        return np.stack([nodes[linked], nodes[roots[linked]]], 1)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in _with_end(batches):
            if batch is not None:
                columns = [batch.column(n).to_numpy(zero_copy_only=False) for n in ("region", "node", "counts")]
                columns.append(_folds(columns[-1]))
                waiting = columns if waiting is None else [np.concatenate(pair) for pair in zip(waiting, columns)]
            if waiting is None or not len(waiting[0]):
                continue
            region = waiting[0]
            starts = np.flatnonzero(np.concatenate([[True], region[1:] != region[:-1]]))
            # The last run may go on in the next batch.
            ends = np.append(starts[1:], len(region) if batch is None else starts[-1])
            runs = ends > starts + 1
            twos = starts[runs & (ends == starts + 2)]
            _, node, counts, fold = waiting
            apart = np.abs(fold[twos] - fold[twos + 1]).sum(1)
            both = fold[twos].sum(1) + fold[twos + 1].sum(1)
            near = twos[2 * apart <= (radius + 1e-9) * (both + apart)]
            near = near[_near_by_counts(counts, np.stack([near + 1, near], 1), radius)]
            found = [np.stack([node[near + 1], node[near]], 1)]
            for begin, end in zip(starts[runs & (ends > starts + 2)], ends[runs & (ends > starts + 2)]):
                found.append(links_of(*(column[begin:end] for column in (node, counts, fold))))
            pairs = np.concatenate(found)
            pairs = np.unique(np.stack([pairs.max(1), pairs.min(1)], 1), axis=0) if len(pairs) else pairs
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
            waiting = [c[starts[-1] :] for c in waiting]

    return join


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _similar_links(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set, the first that similar pairs link it to, itself included."""
    count = len(sets)
    sizes = np.fromiter(map(len, sets), np.int64, count)
    shared = np.zeros((count, count), np.float32)
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    columns = int((found > 1).sum())  # a shingle of one set only is shared by none
    number = np.cumsum(found > 1) - 1
    kept = found[column] > 1
    row, column = np.repeat(np.arange(count), sizes)[kept], number[column[kept]]
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    step = max(COMPARED_BYTES // count, 1)
    for begin in range(0, columns, step):
        low, high = np.searchsorted(column, (begin, begin + step))
        has = np.zeros((count, min(step, columns - begin)), np.float32)
        has[row[low:high], column[low:high] - begin] = 1
        shared += has @ has.T
    # Counts below 2 ** 24 are exact in this type.
    near = shared >= similarity * (sizes[:, None] + sizes - shared.astype(np.float64)) - 1e-9
    return _roots(count, np.argwhere(np.tril(near, -1)))


def _compared(width: int, similarity: float):
    """Links between similar texts; rows come by family and pair of blocks."""

    def links_of(nodes: list[int], sets: list[np.ndarray]) -> np.ndarray:
        roots = _similar_links(sets, similarity)
        linked = np.flatnonzero(roots != np.arange(len(nodes)))
        names = np.array(nodes, np.int64)
        return np.stack([names[linked], names[roots[linked]]], 1)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, nodes, sets = None, [], []
        for batch in _with_end(batches):
            found = [np.empty((0, 2), np.int64)]
            keys = [] if batch is None else zip(*(batch.column(n).to_pylist() for n in ("family", "low", "high", "node")))
            for (*key, node), text in zip(keys, [] if batch is None else batch.column("text")):
                if key != current:
                    if nodes:
                        found.append(links_of(nodes, sets))
                    current, nodes, sets = key, [], []
                elif node == nodes[-1]:
                    continue  # a repeated row
                nodes.append(node)
                sets.append(shingle_set(text.as_py(), width))
            if batch is None and nodes:
                found.append(links_of(nodes, sets))
            links = np.concatenate(found)
            yield pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return compared


def similar_components(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Groups of documents linked by shingle sets of at least this Jaccard similarity.

    Returns a row for each distinct id and text: ``doc_id``, ``version`` (hash of
    the text), ``n_shingles`` and ``component_id``, the smallest id that links
    lead to, itself included. A text with fewer than ``width`` words is one
    shingle. Without words it has none and stays alone. Ids may be null; a
    component of such rows only has a null ``component_id``. Rows that share an
    id and not the text are separate documents. All links are found.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("version"))
    id_fields = [T.StructField("doc_id", rows.schema["doc_id"].dataType), T.StructField("version", T.LongType())]
    frequent_type = "array<struct<shingle:long,found:long>>"
    members = saved(
        rows.mapInArrow(
            _members(width),
            T.StructType(
                [
                    *id_fields,
                    T.StructField("n_shingles", T.LongType()),
                    T.StructField("set_key", T.BinaryType()),
                    T.StructField("frequent", T._parse_datatype_string(frequent_type)),
                ]
            ),
        ),
        "shingle_sets",
    )
    documents = members.count()
    # At most the average set's size divided by COMMON_SHARE, whatever the corpus.
    common = (
        members.select(F.inline("frequent")).groupBy("shingle").agg(F.sum("found").alias("found"))
        .filter(F.col("found") >= COMMON_SHARE * documents).select("shingle").toPandas()["shingle"]
    )
    common = spark.sparkContext.broadcast(np.sort(common.to_numpy(np.int64).view(np.uint64)))

    # Documents with equal sets are one node of the graph, seen through one of them.
    nodes = saved(
        members.filter("set_key is not null")
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "version")).alias("first"))
        .select("set_key", F.col("first.doc_id").alias("first_id"), F.col("first.version").alias("first_version"))
        .withColumn("node", F.monotonically_increasing_id()),
        "shingle_nodes",
    )
    sketches = rows.mapInArrow(
        _placed(width, similarity, common),
        T.StructType(
            [
                *id_fields,
                T.StructField("regions", T.ArrayType(T.LongType())),
                T.StructField("leading", T.IntegerType()),
                T.StructField("counts", T.BinaryType()),
            ]
        ),
    )
    sketches = saved(sketches.join(nodes, _is_first()).select("node", "regions", "leading", "counts"), "shingle_sketches")
    links = _links(rows, nodes, sketches, width, similarity)

    found = members.drop("frequent").distinct().join(nodes.select("set_key", "node"), "set_key", "left")
    found = found.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    found = saved(found.select("doc_id", "version", "n_shingles", "root"), "grouped_documents")
    smallest = found.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "root", "left").select(
        "doc_id",
        "version",
        "n_shingles",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def _is_first() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("version").eqNullSafe(F.col("first_version")))


def _links(rows: DataFrame, nodes: DataFrame, sketches: DataFrame, width: int, similarity: float) -> DataFrame:
    """Pairs of nodes (``a``, ``b``) that are similar, enough of them to connect every component."""
    radius = 1 - similarity
    places = sketches.select(F.posexplode("regions").alias("at", "region"), "node", "leading")
    places = places.select("region", "node", (F.col("at") < F.col("leading")).alias("leads"))
    shared = places.repartition("region").sortWithinPartitions("region").mapInArrow(_shared_regions, "region long, node long")
    regions = saved(shared.join(sketches.select("node", "counts"), "node"), "shingle_regions")
    ordered = regions.repartition("region").sortWithinPartitions("region", "node")
    near = saved(ordered.mapInArrow(_join_regions(radius), "a long, b long").distinct(), "near_texts")
    families = saved(connected_components(near).withColumnRenamed("root", "family"), "text_families")

    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), "blocks")
    # Each block meets every other one; in a family of two or more it need not meet itself alone.
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda o: (o != F.col("block")) | (F.col("blocks") == 1))
    placed = (
        families.join(sizes, "family")
        .withColumn("block", block)
        .select("node", "family", "block", F.explode(others).alias("other"))
        .select("node", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    involved = nodes.join(families.select("node"), "node")
    texts = rows.join(involved, _is_first()).select("node", "text")
    meeting = texts.join(placed, "node").repartition("family", "low", "high").sortWithinPartitions("family", "low", "high", "node")
    return saved(
        meeting.select("family", "low", "high", "node", "text").mapInArrow(_compared(width, similarity), "a long, b long"),
        "similar_texts",
    )


def drop_near_duplicates(
    docs: DataFrame, text: str = "text", width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """``docs`` with one row, the first, of each group of similar texts.

    Groups are those of :func:`similar_components`. Rows without words all stay.
    """
    row = free_name(docs.columns, "_row")
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    groups = similar_components(rows, row, text, width, similarity)
    return rows.join(groups.filter("doc_id = component_id").select(F.col("doc_id").alias(row)), row, "left_semi").drop(row)


def _shared_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by region, those whose region has another row and leads a set."""
    held = None
    for batch in _with_end(batches):
        columns = [] if batch is None else [batch.column(n).to_numpy(zero_copy_only=False) for n in ("region", "node", "leads")]
        if held is not None:
            columns = [np.concatenate(p) for p in zip(held, columns)] if columns else held
        if not columns or not len(columns[0]):
            continue
        region, node, leads = columns
        starts = np.flatnonzero(np.append(True, region[1:] != region[:-1]))
        sizes = np.diff(np.append(starts, len(region)))
        useful = np.repeat((sizes > 1) & np.logical_or.reduceat(leads, starts), sizes)
        # The last region may go on in the next batch.
        done = len(region) if batch is None else starts[-1]
        yield pa.record_batch([pa.array(column[:done][useful[:done]]) for column in (region, node)], names=["region", "node"])
        held = [column[done:] for column in columns]
