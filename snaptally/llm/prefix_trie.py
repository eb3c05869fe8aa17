"""The trie of conversations that begin alike, with totals for every subtree.

A node is a distinct sequence of first turns. Totals run up the trie in bands of
fixed height: within a band every node adds to its ancestors there directly, and
the band's top nodes, once complete, are nodes of a smaller trie that is summed
in the same way. So no node is copied more than ``height`` times, and the number
of steps grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.llm.tables import saved
from snaptally.operators.joins import join_to_unique

ROOT = bytes(16)
IDS_PER_PIECE = 65_536

_PATHS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("depth", pa.int64()),
        ("node", pa.binary()),
        ("chars", pa.int64()),
        ("up", pa.list_(pa.list_(pa.binary()))),
        ("is_end", pa.bool_()),
    ]
)


def _paths(height: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Name the node that each turn of a conversation leads to.

    Rows come by conversation and turn, each conversation led by a row without a
    turn. ``up`` lists ancestors: first those at every depth of the parent's band,
    then, for nodes at the top of a band, the tops of bands above, and so on.
    """

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        depth, node, bands, held = 0, ROOT, {}, None
        for batch in batches:
            rows = [held] if held else []
            for conv_id, digest, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "chars"))):
                if digest is None:
                    depth, node, bands, up = 0, ROOT, defaultdict(lambda: [ROOT]), []
                else:
                    depth, up, step = depth + 1, [], 1
                    node = hashlib.blake2b(node + digest, digest_size=16).digest()
                    while depth % step == 0:
                        band = bands[step]
                        up.append(band)
                        # A new list for each node, since the rows before keep theirs.
                        bands[step] = [node] if depth % (step * height) == 0 else [*band, node]
                        step *= height
                if rows:
                    rows[-1][5] = digest is None
                rows.append([conv_id, depth, node, chars, up, True])
            held = rows.pop() if rows else None
            if rows:
                yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*rows), _PATHS)], schema=_PATHS)
        if held:
            yield pa.record_batch([pa.array([c], t.type) for c, t in zip(held, _PATHS)], schema=_PATHS)

    return paths


def _subtree_totals(values: DataFrame, level: int, height: int, deepest: int) -> DataFrame:
    """``node`` with its ``leaves`` and ``saved`` summed over its subtree.

    ``values`` is a stored table of the nodes whose depth is a multiple of
    ``height ** level``, with the totals of what lies between them.
    """
    if deepest < height**level:
        return values.select("node", "leaves", "saved")  # only the root is left
    above = F.get("up", F.lit(level))
    on_top = F.col("depth") % height ** (level + 1) == 0
    tops = saved(
        values.select(
            F.when(on_top, F.col("node")).otherwise(F.get(above, F.lit(0))).alias("node"),
            F.when(on_top, F.col("depth")).alias("depth"),
            F.when(on_top, F.col("up")).alias("up"),
            "leaves",
            "saved",
        )
        .groupBy("node")
        .agg(
            F.max("depth").alias("depth"),
            F.any_value("up", True).alias("up"),
            F.sum("leaves").alias("leaves"),
            F.sum("saved").alias("saved"),
        ),
        "trie_tops",
    )
    complete = _subtree_totals(tops, level + 1, height, deepest)
    within = values.filter(~on_top)
    givers = within.select("up", "leaves", "saved").unionByName(
        tops.filter("depth > 0").select("node", "up").join(complete, "node").select("up", "leaves", "saved")
    )
    # The first ancestor is the top of its band and complete already.
    given = givers.select(F.explode(F.slice(above, 2, height)).alias("node"), "leaves", "saved")
    return (
        within.select("node", "leaves", "saved")
        .unionByName(given)
        .groupBy("node")
        .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        .unionByName(complete)
    )


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces joined by commas; rows come by node and piece."""
    current, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node == current:
                digest.update(b"," + ids.encode())
                continue
            if current is not None:
                done.append((current, digest.hexdigest()))
            current, digest = node, hashlib.sha256(ids.encode())
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
    if current is not None:
        yield pa.record_batch([pa.array([current]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def _end_digests(paths: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at a node.

    Copies of one conversation may be a large part of all, so their ids are first
    joined in pieces of bounded size, and a task only runs through the pieces.
    """
    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")
    pieces = (
        paths.filter("is_end")
        .groupBy("node", piece)
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )
    in_order = pieces.repartition("node").sortWithinPartitions("node", "piece")
    return in_order.mapInArrow(_digest_lists, "node binary, ends_sha256 string")


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    height: int = 16,
) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    Conversations are all ids in ``turns`` and, where given, ``conversations``,
    which may have some without turns; ids are whole numbers. Columns: ``conv_id``,
    the smallest member; ``depth``, turns in the sequence; ``parent_conv_id``, the
    smallest member of the sequence without its last turn; ``n_convs``, members;
    ``n_children``; ``n_leaves``, childless nodes below it, itself included;
    ``saved_tokens``, characters that need not be read again if each last turn in
    the subtree is read once for all members; ``ends_sha256``, digest of the ids
    of members without further turns, in order.

    Turns are taken by number, nulls first; those of equal number by role and a
    digest of the text, and repeated rows are turns of their own. A null role or
    text is empty. Rows without an id are left out. No conversations, no rows.
    """
    rows = turns.select(
        F.col(f"`{conversation}`").cast("long").alias("conv_id"),
        F.col(f"`{turn}`").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    ).filter("conv_id IS NOT NULL")
    ids = rows.select("conv_id")
    if conversations is not None:
        named = conversations.select(F.col(f"`{conversation}`").cast("long").alias("conv_id"))
        ids = ids.unionByName(named.filter("conv_id IS NOT NULL"))
    spelled = F.concat_ws(":", F.length("role"), "role", "text")
    rows = rows.select(
        "conv_id", "turn", "role", F.unhex(F.sha2(spelled, 256)).alias("digest"), F.length("text").cast("long").alias("chars")
    )
    marked = rows.unionByName(ids.distinct().withColumn("chars", F.lit(0).cast("long")), allowMissingColumns=True)
    # By hash: where both sides of the union lie by conversation already, Spark would leave
    # out a shuffle by conversation, but may still merge the partitions of each side differently.
    paths = saved(
        marked.repartition(F.xxhash64("conv_id"))
        .sortWithinPartitions("conv_id", F.col("digest").isNotNull(), "turn", "role", "digest")
        .select("conv_id", "digest", "chars")
        .mapInArrow(_paths(height), "conv_id long, depth long, node binary, chars long, up array<array<binary>>, is_end boolean"),
        "conversation_paths",
    )
    nodes = saved(
        paths.groupBy("node")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.any_value("depth").alias("depth"),
            F.any_value("chars").alias("chars"),
            F.any_value("up").alias("up"),
        )
        .withColumn("parent", F.element_at(F.get("up", F.lit(0)), -1)),
        "trie_nodes",
    )
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    values = saved(
        nodes.join(children, "node", "left").select(
            "node",
            "depth",
            "up",
            F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
            F.col("n_children").isNull().cast("long").alias("leaves"),
            ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        ),
        "trie_values",
    )
    deepest = values.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_totals(values, 0, height, deepest)
    summed = saved(
        nodes.select("node", "parent", "conv_id", "depth", "n_convs")
        .join(values.select("node", "n_children"), "node")
        .join(totals, "node")
        .join(_end_digests(paths), "node", "left")
        .select(
            "parent",
            "conv_id",
            "depth",
            "n_convs",
            "n_children",
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        ),
        "trie_totals",
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    root = summed.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return (
        join_to_unique(summed.filter("depth > 0"), parents, "parent")
        .unionByName(root)
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
        )
    )
