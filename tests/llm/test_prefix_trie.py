import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from snaptally.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(turns, ids):
    """The trie's rows from plain dictionaries; turn numbers must be unique within a conversation."""
    by_conv = {c: [] for c in ids}
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            by_conv.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(by_conv):
        path = tuple(t[2:] for t in sorted(by_conv[conv]))
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
        ends[path].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    return sorted(
        (
            convs[0],
            len(path),
            members[path[:-1]][0] if path else None,
            len(convs),
            children.get(path, 0),
            leaves[path],
            saved[path],
            hashlib.sha256(",".join(map(str, ends.get(path, []))).encode()).hexdigest(),
        )
        for path, convs in members.items()
    )


def rows_of(spark, turns, ids=(), **options):
    named = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    return sorted(tuple(r) for r in prefix_trie(spark.createDataFrame(turns, SCHEMA), named, **options).collect())


# Few different made-up texts, so that many conversations begin alike.
def talk(seed, conversations, longest, texts):
    rng = random.Random(seed)
    return [
        (conv, turn, rng.choice(["user", "assistant"]), "é" * rng.randrange(texts), None)
        for conv in range(conversations)
        for turn in range(rng.randrange(longest))
    ]


@pytest.mark.parametrize("height", [2, 16])
def test_totals_equal_brute_force(spark, height):
    turns = talk(1, 60, 12, 2)
    turns += [(500 + c, t, "user", "same", None) for c in range(3) for t in range(37 + c)]
    ids = [*range(60), 9_000_000]
    assert rows_of(spark, turns, ids, height=height) == brute_force(turns, ids)


def test_turns_that_lie_by_conversation_already(spark):
    turns = talk(3, 400, 12, 2)
    in_order = Window.partitionBy("conv_id").orderBy("turn")
    numbered = spark.createDataFrame(turns, SCHEMA).withColumn("turn", F.row_number().over(in_order).cast("long"))
    # Small enough that partitions are merged, and by their sizes.
    small = {
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    before = {name: spark.conf.get(name) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        assert sorted(tuple(r) for r in prefix_trie(numbered).collect()) == brute_force(turns, [])
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_long_lists_of_equal_conversations(spark):
    turns = [(c * 40_000, 0, "user", "hi", None) for c in range(50)]
    assert rows_of(spark, turns) == brute_force(turns, [])


def test_odd_rows(spark):
    turns = [
        (1, None, "user", "first", "x"),
        (1, 0, None, None, "x"),
        (2, 3, "user", "first", "x"),
        (2, 4, "", "", "x"),
        (None, 1, "user", "no id", "x"),
        (-3, 1, "a:b", "c", "x"),
        (-4, 1, "a", "b:c", "x"),
    ]
    assert rows_of(spark, turns) == brute_force(turns, [])
    repeated = [(7, 0, "user", "twice", "x")] * 2
    assert {r[1] for r in rows_of(spark, repeated)} == {0, 1, 2}
    assert rows_of(spark, turns[:0]) == []
