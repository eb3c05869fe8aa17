import base64
import hashlib
import io
import os
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snaptally.llm import decontamination
from snaptally.llm.decontamination import GRAM, Passages, _codes, _full_bands, _matches, drop_contaminated, find_passages
from snaptally.llm.source_mix import mix_sources, round_by_pivots, source_targets, take_copies
from snaptally.llm.tables import arrow_address, noting_tables
from snaptally.llm.text_windows import window_hashes
from snaptally.llm.token_order import _encoding, place_in_order, read_sequences, write_in_training_order
from snaptally.llm.warc import page_id_of, read_archives, read_chunks, write_archives

from .texts import ODD, frame, prose


def test_places_are_a_permutation():
    for total in (1, 2, 3, 64, 1000, 4097):
        placed = place_in_order(np.arange(total), total, key=5)
        assert sorted(placed) == list(range(total))
    assert (place_in_order(np.arange(1000), 1000, 1) != place_in_order(np.arange(1000), 1000, 2)).any()


def test_token_shards_round_trip(spark, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [*ODD, *((i, prose(i, 50 + 7 * i)) for i in range(60))]
    about = write_in_training_order(
        frame(spark, rows), vocabulary, out_dir=str(tmp_path), sequence_length=64, sequences_per_shard=50
    ).collect()
    sequences = list(read_sequences(str(tmp_path)))
    assert sorted(r.slot for r in about) == list(range(len(sequences)))
    assert all((a == b).all() for a, b in zip(sequences[70:], read_sequences(str(tmp_path), start=70), strict=True))
    with open(vocabulary, "rb") as file:
        encoding = _encoding(file.read())
    want = sorted(r[1] for r in rows if r[1])
    end = 50256
    # Documents that fit into one sequence come back whole.
    texts = set()
    for row in about:
        parts = np.split(sequences[row.slot], np.flatnonzero(sequences[row.slot] == end) + 1)
        texts |= {encoding.decode(p[:-1].tolist()) for p in parts if len(p) > 1 and p[-1] == end}
    assert {t for t in want if len(encoding.encode_ordinary(t)) < 10} <= texts
    assert sum(r.n_tokens for r in about) == sum(len(encoding.encode_ordinary(t)) + 1 for t in want)


def test_stored_sequences_are_compressed_together(spark, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = frame(spark, [(i, prose(i, 400)) for i in range(200)]).coalesce(1)
    paths = []
    with noting_tables(paths):
        write_in_training_order(docs, vocabulary, out_dir=str(tmp_path), sequence_length=256)
    folder = next(path for path in paths if "token_sequences" in path)
    stored = sum(file.stat().st_size for file in Path(folder).glob("*.parquet"))
    zstd = pa.Codec("zstd", compression_level=3)
    assert stored < sum(len(zstd.compress(s.tobytes(), asbytes=True)) for s in read_sequences(str(tmp_path)))


def test_no_tokens(spark, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert write_in_training_order(frame(spark, ODD[:2]), vocabulary, out_dir=str(tmp_path)).count() == 0
    assert list(read_sequences(str(tmp_path))) == []


def test_archives_round_trip(spark, tmp_path):
    large = "<p>" + "long page " * 300_000
    pages = [(1, "http://a/", "same"), (2, "http://b/ü x", "same"), (3, None, None), (4, "u", ""), (5, "u", large), (None, "u", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = write_archives(table, out_dir=str(tmp_path))
    assert archives.agg(F.sum("records")).first()[0] == len(pages)
    chunks = read_archives(archives).withColumn("id", page_id_of("record_id")).collect()
    whole = {}
    for row in sorted(chunks, key=lambda r: r.chunk_number):
        whole.setdefault(row.id, []).append(row)
    assert b"".join(bytes(r.chunk) for r in whole["5"]) == large.encode() and len(whole["5"]) > 2
    last = {i: rows[-1] for i, rows in whole.items()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = last[None if page_id is None else str(page_id)]
        assert row.is_last and row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: r.record_type for i, r in last.items()} == {
        "1": "response", "2": "revisit", "3": "response", "4": "revisit", "5": "response", None: "revisit"
    }
    assert write_archives(table.limit(0), out_dir=str(tmp_path / "none")).count() == 0


def test_a_cut_archive_is_noticed():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: x\r\nContent-Length: 99\r\n\r\nHTTP/1.1 200 OK\r\n\r\nshort"
    with pytest.raises(EOFError):
        list(read_chunks(io.BytesIO(record)))


def warc_record(kind, content_type, block, **more):
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{kind}>", "Content-Type": content_type, "Content-Length": len(block), **more}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def test_records_of_all_types_are_read():
    # A made-up archive as crawlers write them.
    http = "application/http; msgtype=response"
    archive = (
        warc_record("warcinfo", "application/warc-fields", b"software: made up\r\n\r\nformat: WARC\r\n")
        + warc_record("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n")
        + warc_record("response", http, b"HTTP/1.1 200 OK\r\nX: \xff\r\n\r\n<p>page\r\n\r\nWARC/1.1")
        + warc_record("metadata", "application/warc-fields", b"")
        + warc_record("revisit", http, b"", **{"WARC-Refers-To": "<response>"})
        + warc_record("resource", "application/http", b"a head without end")
    )
    got = list(read_chunks(io.BytesIO(archive), chunk_bytes=16))
    whole = {}
    for record_id, _, _, _, chunk, *_ in got:
        whole[record_id] = whole.get(record_id, b"") + (chunk or b"")
    assert whole == {
        "<warcinfo>": b"software: made up\r\n\r\nformat: WARC\r\n",
        "<request>": b"",
        "<response>": b"<p>page\r\n\r\nWARC/1.1",
        "<metadata>": b"",
        "<revisit>": b"",
        "<resource>": b"",
    }
    assert [row[1:] for row in got if row[1] == "revisit"] == [("revisit", "<response>", 0, None, None, None, True)]
    assert sum(row[-1] for row in got) == 6
    with pytest.raises(ValueError, match="expected a WARC record"):
        list(read_chunks(io.BytesIO(b"<html>")))


def test_addresses_of_object_stores():
    assert arrow_address("s3a://bucket/a b/c") == "s3://bucket/a b/c"
    assert arrow_address("dbfs:/corpus/x") == "/dbfs/corpus/x"
    assert arrow_address("/local/a:b") == "/local/a:b"
    assert arrow_address("hdfs://name:8020/x") == "hdfs://name:8020/x"


def bands_by_brute_force(text, passages):
    counts = Counter()
    for item, codes in enumerate(passages.codes):
        width = int(passages.edits[item]) + 1
        grams = [codes[p : p + GRAM].tobytes() for p in range(len(codes) - GRAM + 1)]
        for place, gram in enumerate(grams):
            at = [i for i in range(len(text) - GRAM + 1) if text[i : i + GRAM].tobytes() == gram]
            for band in {b for i in at for b in ((i - place) // width, (i - place) // width - 1)}:
                counts[item, band] += 1
    return {key for key, n in counts.items() if n >= passages.needed[key[0]]}


def test_bands_with_enough_shared_strings(monkeypatch):
    passages = Passages.of([(0, prose(1, 9)), (1, "x = 1" + " " * 40 + prose(2, 4)), (2, "-=" * 20)], edit_rate=0.05)
    text = _codes(f"{prose(3, 20)} {prose(1, 9)}{' ' * 150}{prose(2, 4)} {'-=' * 60} {prose(1, 9)[:40]}")
    want = bands_by_brute_force(text, passages)
    for pairs in (7, 1 << 17):
        monkeypatch.setattr(decontamination, "PAIRS_AT_ONCE", pairs)
        got = list(_full_bands(window_hashes(text, GRAM), passages, passages.slots()))
        assert want <= set(got) and len(got) == len(set(got))


def test_repetitive_texts_need_little_memory():
    passages = Passages.of([(0, prose(1, 30) + " " * 400 + prose(2, 30))], edit_rate=0.05)
    slots, text = passages.slots(), _codes(" " * 200_000 + prose(1, 30) + " " * 400 + prose(2, 30))
    tracemalloc.start()
    found = _matches(text, passages, slots)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (0, 200_000, len(text), 0) in found
    assert peak < 150 << 20


def test_edited_passages_are_found(spark):
    passages = [(i, prose(900 + i, 40)) for i in range(5)]
    benchmark = spark.createDataFrame([*passages, (7, None), (8, "tiny")], "item_id long, text string")
    edited = passages[1][1][:60] + "q" + passages[1][1][61:100] + passages[1][1][103:]
    rows = [*ODD, (1, f"{prose(1, 50)} {passages[0][1].upper()} {prose(2, 9)}"), (2, f"{prose(3, 5000)}\n{edited}"), (3, prose(4, 300))]
    found = find_passages(frame(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 0, 0), (2, 1, 4)}
    text = rows[-3][1]
    assert next(text[r.start : r.end] for r in found if r.doc_id == 1) == passages[0][1].upper()
    clean = drop_contaminated(frame(spark, rows), benchmark)
    assert clean.count() == len(rows) - 2
    assert find_passages(frame(spark, rows), benchmark.limit(0)).count() == 0


def test_targets_share_the_total_by_weight(spark):
    sizes = [("a", 10), ("b", 1000), ("c", 500), (None, 90)]
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()}
    # a stops at 30; the other 1,570 words go 2 : 1 : 5, and the last, at 270, stops as well
    assert got == {"a": 30, None: 270, "b": pytest.approx(1300 * 2 / 3), "c": pytest.approx(1300 / 3)}


def test_rounding_keeps_sums_and_expectations():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 50, 200)
    total = np.zeros(200)
    for _ in range(2000):
        masses, left = round_by_pivots(sizes, sizes * 0.3, rng.random(200), last=True)
        assert left == -1 and set(np.unique(masses / sizes)) <= {0.0, 1.0}
        assert abs(masses.sum() - 0.3 * sizes.sum()) <= 50
        total += masses / sizes
    assert np.abs(total / 2000 - 0.3).max() < 0.06


def test_mix_meets_targets_and_repeats(spark):
    rows = [*ODD, *((i, prose(i, 20 + i % 60), f"s{i % 5}") for i in range(600))]
    docs = frame(spark, rows)
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        taken = sum(r.mix.size * r.mix.copies for r in own)
        assert abs(taken - own[0].mix.target) <= max(r.mix.size for r in own)
        assert all(r.mix.copies <= 3 for r in own)
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted((str(r.doc_id), r.mix.copies) for r in mixed) == sorted((str(r.doc_id), r.mix.copies) for r in again)
    assert take_copies(mix_sources(docs)).count() == sum(r.mix.copies for r in mixed)
    assert mix_sources(docs.limit(0)).count() == 0
