import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from snaptally.llm import group_tables, shingle_join
from snaptally.llm.components import connected_components
from snaptally.llm.line_dedup import OPEN, SETTLED, _crossing_keys, drop_shared_lines, kept_text, shared_line_bitmaps
from snaptally.llm.passage_dedup import Paragraphs, repeated_passages
from snaptally.llm.repeated_strings import repeated_spans, without_spans
from snaptally.llm.shingle_join import close_pairs, drop_near_duplicates, similar_components
from snaptally.llm.suffix_array import begins_anew, common_prefixes, suffix_array

from .texts import ODD, frame, prose

LINE = "This made-up line is longer than forty characters."


def test_shared_lines_stay_in_the_last_document(spark):
    rows = [*ODD, *((i, f"{LINE}\nown line {i}\n  {LINE.upper()} ") for i in range(7)), (50, "short\nshort")]
    got = {(r.doc_id, r.text): r for r in drop_shared_lines(frame(spark, rows)).collect()}
    for i in range(6):
        assert got[i, f"own line {i}"].n_dropped == 2
    assert got[6, f"{LINE}\nown line 6\n  {LINE.upper()} "].n_dropped == 0
    assert got[50, "short\nshort"].n_lines == 2
    assert got[900, ""].n_lines == 1
    assert sum(r.n_dropped for r in got.values()) == 12


def test_a_line_in_most_documents_crosses_ranges(spark):
    rows = frame(spark, [(i, f"{LINE}\n{i}") for i in range(3000)]).repartition(8)
    bitmaps = shared_line_bitmaps(rows).collect()
    assert {r.doc_id for r in bitmaps if not r.n_dropped} == {2999}
    assert kept_text(f"{LINE}\n5", next(r.keep for r in bitmaps if r.doc_id == 5)) == "5"
    assert shared_line_bitmaps(rows.limit(0)).count() == 0


def test_only_keys_with_open_rows_cross_ranges(spark):
    rows = [("inside", 9, SETTLED), ("across", 8, SETTLED), ("across", 3, OPEN), ("rare", 2, OPEN)]
    marks = spark.createDataFrame(rows, "line_key string, doc_id long, mark int")
    assert [(r.line_key, r.last_id) for r in _crossing_keys(marks, 5).collect()] == [("across", 8)]


def components_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 440)]
    links += [(1000, i) for i in range(1001, 1100)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components_of({n for a, b in links if a != b for n in (a, b)}, links)
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_pivots_lose_no_pair():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 40, (30, 32))
    vectors = np.maximum(centres[rng.integers(0, 30, 500)] + rng.integers(-3, 4, (500, 32)), 0)
    got = {tuple(p) for p in close_pairs(vectors, 0.15).tolist()}
    want = {
        (i, j)
        for i in range(500)
        for j in range(i)
        if np.minimum(vectors[i], vectors[j]).sum() >= 0.85 * np.maximum(vectors[i], vectors[j]).sum()
    }
    assert got == want and len(want) > 100


def shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


@pytest.mark.parametrize(("width", "similarity"), [(4, 0.85), (5, 0.8)])
def test_similar_documents_equal_brute_force(spark, width, similarity):
    rng = random.Random(width)
    rows = [r for r in ODD if r[0] is not None and r[0] != 905]
    for at in range(150):
        words = prose(at % 25, 80).split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(80)] = f"edit{rng.randrange(9)}"
        rows.append((at, " ".join(words)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_components(frame(spark, rows), width=width, similarity=similarity).collect()}
    sets = {r[0]: shingles(r[1], width) for r in rows}
    links = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])
    ]
    roots = components_of(sets, links)
    assert got == {i: (len(s), roots[i]) for i, s in sets.items()}


def test_a_region_of_near_copies_gives_few_links():
    rng = np.random.default_rng(2)
    counts = [(rng.integers(0, 2, 32) + 9).astype(np.uint8).tobytes() for _ in range(300)]
    columns = {"region": [7] * 300, "node": list(range(300)), "group": list(range(300)), "counts": counts}
    links = pa.Table.from_batches(shingle_join._join_regions(0.15)(iter([pa.record_batch(columns)]))).to_pylist()
    assert sorted(link["a"] for link in links) == list(range(1, 300))


def test_regions_that_lead_no_set_are_left_out():
    rows = [(1, 10, True), (2, 10, False), (2, 11, False), (3, 10, True), (3, 11, False), (3, 12, False), (4, 11, False), (4, 12, True)]
    batches = [pa.record_batch([pa.array(c) for c in zip(*part)], names=["region", "node", "leads"]) for part in (rows[:4], rows[4:])]
    left = pa.Table.from_batches(shingle_join._shared_regions(iter(batches))).to_pylist()
    assert [(r["region"], r["node"]) for r in left] == [(3, 10), (3, 11), (3, 12), (4, 11), (4, 12)]


def test_large_families_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_TEXTS", 8)
    rng = random.Random(3)
    rows = []
    for at in range(120):
        words = prose(0, 120).split()
        for _ in range(rng.randrange(2, 6)):
            words[rng.randrange(120)] = f"edit{rng.randrange(40)}"
        rows.append((at, " ".join(words)))
    sets = {i: shingles(text, 4) for i, text in rows}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    roots = components_of(sets, links)
    got = {r.doc_id: r.component_id for r in similar_components(frame(spark, [*rows, rows[5]]), width=4, similarity=0.85).collect()}
    assert got == roots and 1 < len(set(roots.values())) < 120


def test_one_of_each_group_stays(spark):
    rows = [*ODD, *((i, prose(i % 5, 60)) for i in range(40))]
    kept = drop_near_duplicates(frame(spark, rows))
    texts = [r.text for r in kept.collect()]
    assert kept.columns == frame(spark, rows).columns
    assert sorted(t for t in texts if t and t.strip()) == sorted({r[1] for r in rows if r[1] and r[1].strip()})
    assert drop_near_duplicates(frame(spark, ODD).limit(0)).count() == 0


def test_suffix_arrays_equal_plain_sorting():
    rng = random.Random(2)
    for _ in range(300):
        text = bytes(rng.choice(b"ab\x00\xff") for _ in range(rng.randrange(1, 50)))
        order = suffix_array(np.frombuffer(text, np.uint8))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(np.frombuffer(text, np.uint8), order)
        for before, at in zip(order, order[1:]):
            a, b = text[before:], text[at:]
            assert shared[at] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


@pytest.mark.parametrize("length", [3, 8, 13, 50])
def test_neighbours_in_order_that_begin_alike(length):
    rng = random.Random(length)
    text = bytes(rng.choice(b"ab") for _ in range(40)) * 3 + bytes(rng.choice(b"ab\xff") for _ in range(200))
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    order = order[order <= len(text) - length]
    begins = [text[at : at + length] for at in order]
    assert begins_anew(data, order, length).tolist() == [True, *(a != b for a, b in zip(begins, begins[1:]))]


def test_hashes_known_for_a_group(monkeypatch):
    hashes = np.random.default_rng(4).integers(-(1 << 63), 1 << 63, 3000)
    tables = {("found", 1): {"hash": np.sort(hashes[:1000])}}
    monkeypatch.setattr(group_tables, "for_group", lambda folder, group: tables.get((folder, group), {}))
    assert group_tables.is_known("found", 1, hashes).tolist() == [True] * 1000 + [False] * 2000
    assert not group_tables.is_known("found", 2, hashes).any()


def removed_by_brute_force(rows, length=50):
    first, kept = {}, {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        covered = set()
        for at in range(len(data) - length + 1):
            if first.setdefault(data[at : at + length], doc_id) < doc_id:
                covered |= set(range(at, at + length))
        kept[doc_id] = bytes(b for i, b in enumerate(data) if i not in covered)
    return kept


def test_repeated_strings_equal_brute_force(spark):
    passages = [prose(500 + i, 12) for i in range(6)]
    rows = [(i, f"{prose(i, 30)} {passages[i % 6]} {prose(i + 100, 20)}"[: 40 + 9 * i]) for i in range(40)]
    rows += [(60, rows[20][1]), (61, "é" * 200), (62, "é" * 90), (63, "ab" * 3000), (64, "ab" * 40), (65, None), (66, "")]
    spans = repeated_spans(frame(spark, rows)).collect()
    assert {r.doc_id: without_spans(r.text, r.starts, r.ends) for r in spans} == removed_by_brute_force(rows)


@pytest.fixture()
def small_batches(spark):
    """Python workers get two rows at a time."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "2")
    yield
    spark.conf.set(name, before)


def test_strings_shared_by_distant_rows_of_one_partition(spark, small_batches):
    rows = [(i, f"{prose(i, 30)} {prose(500 + i % 6, 12)} {prose(i + 100, 20)}") for i in range(12)]
    spans = repeated_spans(frame(spark, rows).coalesce(1)).collect()
    assert sum(bool(r.starts) for r in spans) == 6
    assert {r.doc_id: without_spans(r.text, r.starts, r.ends) for r in spans} == removed_by_brute_force(rows)


def test_repeated_strings_on_odd_rows(spark):
    got = repeated_spans(frame(spark, ODD)).collect()
    assert len(got) == len(ODD) and not any(r.starts for r in got)
    assert repeated_spans(frame(spark, ODD).limit(0)).count() == 0


def test_passages_inside_other_text_are_found(spark):
    passage = prose(77, 70)
    rows = [*ODD, *((i, f"{prose(i, 40)} {passage} {prose(i + 300, 40)}") for i in range(20))]
    rows += [(i, prose(i, 120)) for i in range(100, 140)]
    removed = defaultdict(int)
    for row in repeated_passages(frame(spark, rows)).collect():
        removed[row.doc_id] += sum(row.ends) - sum(row.starts)
        kept = without_spans(row.text, row.starts, row.ends)
        if row.doc_id in range(1, 20):
            assert len(kept) < len(row.text.encode()) - len(passage) / 3
            assert hashlib.sha256(kept).hexdigest()
    assert {i for i, n in removed.items() if n} == set(range(1, 20))
    assert repeated_passages(frame(spark, ODD).limit(0)).count() == 0


def test_passages_shared_by_distant_rows_of_one_partition(spark, small_batches):
    rows = frame(spark, [(i, prose(i % 6, 120)) for i in range(12)]).coalesce(1)
    removed = {r.doc_id: sum(r.ends) - sum(r.starts) for r in repeated_passages(rows).collect()}
    assert {i for i, n in removed.items() if n} == set(range(6, 12))


def test_words_are_found_in_the_bytes():
    for text in ("", " ", "one", " Zwölf  Wörter\n\there ", *(row[1] for row in ODD if row[1])):
        starts, stops = Paragraphs(text).word_bytes()
        assert [text.encode()[a:b] for a, b in zip(starts, stops)] == text.encode().split()


def test_short_passages_are_removed_whole(spark):
    passages = [prose(700 + i, 25 + i) for i in range(36)]
    rows = [(i + at, f"{prose(i + at, 30)} {p} {prose(i + at + 300, 30)}") for i, p in enumerate(passages) for at in (0, 100)]
    for row in repeated_passages(frame(spark, rows)).collect():
        if row.doc_id < 100:
            assert not row.starts
        else:
            passage = passages[row.doc_id - 100]
            at = row.text.index(passage)
            assert any(a <= at and at + len(passage) <= b for a, b in zip(row.starts, row.ends))
            assert sum(row.ends) - sum(row.starts) < len(passage) + 60
