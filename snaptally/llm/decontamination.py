"""Search for benchmark passages in documents, allowing a few edits.

A passage of m characters that occurs with at most k edits shares at least
m - q + 1 - k q of its q-character strings with the text, and the places where
they are shared lie on diagonals at most k apart. So shared strings are counted
in overlapping bands of diagonals, and only bands with enough of them are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptally.llm.tables import bound_batches, free_name, saved
from snaptally.llm.text_windows import window_hashes

GRAM = 12
# Characters of benchmark passages that every worker holds at once.
BLOCK_CHARS = 4_000_000
# Characters of text searched at once.
PIECE_CHARS = 1_000_000
# Shared strings counted at once, and the longest run of one string taken as a whole.
PAIRS_AT_ONCE = 1 << 17
LONGEST_RUN = 64
_SLOT_BITS = 22


def _codes(text: str) -> np.ndarray:
    """Code points, with A to Z in lower case and white space as blanks."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    codes[(codes >= 65) & (codes <= 90)] += 32
    codes[(codes >= 9) & (codes <= 13)] = 32
    return codes


def _letters(codes: np.ndarray) -> np.ndarray:
    """How often each character occurs, with code points folded to 256."""
    return np.bincount(codes & 255, minlength=256)


@dataclass
class Passages:
    """A block of passages, with their strings of ``GRAM`` characters sorted by hash."""

    ids: list
    codes: list[np.ndarray]
    letters: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple], edit_rate: float) -> Passages:
        ids = [row[0] for row in rows]
        codes = [_codes(row[1]) for row in rows]
        lengths = np.array([len(c) for c in codes], np.int64)
        # As many edits as still leave one shared string for certain.
        edits = np.minimum((lengths * edit_rate).astype(np.int64), (lengths - GRAM) // GRAM)
        hashes = [window_hashes(c, GRAM) for c in codes]
        item = np.repeat(np.arange(len(codes)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes])
        flat = np.concatenate(hashes)
        order = np.argsort(flat, kind="stable")
        return cls(ids, codes, [_letters(c) for c in codes], edits, lengths - GRAM + 1 - edits * GRAM, flat[order], item[order], place[order])

    def slots(self) -> np.ndarray:
        """Which leading bits of a hash occur at all: a quick first test."""
        seen = np.zeros(1 << _SLOT_BITS, bool)
        seen[self.hashes >> np.uint64(64 - _SLOT_BITS)] = True
        return seen


def _fewest_edits(passage: np.ndarray, text: np.ndarray, free_start: bool) -> tuple[int, int]:
    """Edits between ``passage`` and the best part of ``text``, and where the part ends.

    ``text`` is a band little longer than the passage. The part starts anywhere
    if ``free_start``, else at 0.
    """
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64) if free_start else steps.copy()
    for at, code in enumerate(passage):
        below = row + 1
        below[1:] = np.minimum(below[1:], row[:-1] + (text != code))
        row = np.minimum.accumulate(below - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


def _full_bands(hashes: np.ndarray, passages: Passages, slots: np.ndarray) -> Iterator[tuple[int, int]]:
    """(passage, band) wherever a text with these string hashes shares enough strings.

    Each diagonal is in two bands, so that any ``edits`` + 1 neighbours share one.
    Shared strings are counted in slices of the text's order, and a band's count
    is dropped once the text is past it, so that repetitive texts need no more memory.
    """
    at = np.flatnonzero(slots[hashes >> np.uint64(64 - _SLOT_BITS)])
    if not len(at):
        return
    # A row of blanks or dashes repeats one string: neighbours are taken as a run.
    new = np.append(True, (np.diff(at) > 1) | (hashes[at[1:]] != hashes[at[:-1]]) | (at[1:] % LONGEST_RUN == 0))
    first, last = at[new], at[np.append(new[1:], True)]
    low = np.searchsorted(passages.hashes, hashes[first], "left")
    upto = np.cumsum(np.searchsorted(passages.hashes, hashes[first], "right") - low)
    longest = max(map(len, passages.codes))
    low_band, bands_each = -longest - 2, len(hashes) + longest + 4
    lengths = np.array([len(codes) for codes in passages.codes])
    keys, shared = np.empty(0, np.int64), np.empty(0, np.int64)
    for begin in range(0, int(upto[-1]), PAIRS_AT_ONCE):
        pair = np.arange(begin, min(begin + PAIRS_AT_ONCE, int(upto[-1])))
        run = np.searchsorted(upto, pair, "right")
        entry = low[run] + pair - np.append(0, upto)[run]
        item, place = passages.item[entry], passages.place[entry]
        width = passages.edits[item] + 1
        band = (first[run] - place) // width - 1
        count = (last[run] - place) // width - band + 1
        found = np.repeat(item * bands_each + band - low_band - np.cumsum(count) + count, count) + np.arange(count.sum())
        keys, of = np.unique(np.concatenate([keys, found]), return_inverse=True)
        shared = np.bincount(of, np.concatenate([shared, np.ones(len(found), np.int64)])).astype(np.int64)
        item, band = keys // bands_each, keys % bands_each + low_band
        done = (band + 2) * (passages.edits[item] + 1) + lengths[item] <= first[run[-1]]
        done |= pair[-1] + 1 == upto[-1]
        full = done & (shared >= passages.needed[item])
        yield from zip(item[full].tolist(), band[full].tolist())
        keys, shared = keys[~done], shared[~done]


def _matches(text: np.ndarray, passages: Passages, slots: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(passage, start, end, edits) of the occurrences in one piece of text."""
    found = {}
    for which, band_at in _full_bands(window_hashes(text, GRAM), passages, slots):
        passage, most = passages.codes[which], int(passages.edits[which])
        begin = max(band_at * (most + 1), 0)
        window = text[begin : max((band_at + 2) * (most + 1), 0) + len(passage) + most]
        same = window.tobytes().find(passage.tobytes())
        if same >= 0 and same % 4 == 0:
            end = begin + same // 4 + len(passage)
            found[which, end] = (which, end - len(passage), end, 0)
            continue
        # Each edit supplies one missing character at most.
        if np.maximum(passages.letters[which] - _letters(window), 0).sum() > most:
            continue
        edits, end = _fewest_edits(passage, window, free_start=True)
        if edits <= most and edits < found.get((which, begin + end), (0, 0, 0, most + 1))[3]:
            backward, length = _fewest_edits(passage[::-1], window[:end][::-1], free_start=False)
            found[which, begin + end] = (which, begin + end - length, begin + end, edits)
    return list(found.values())


def _search(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages: Passages = shared.value
        slots = passages.slots()
        overlap = max(map(len, passages.codes)) * 2
        for batch in batches:
            rows, found = [], set()
            for row, text in enumerate(batch.column("text")):
                codes = _codes(text.as_py() or "")
                # Long texts are searched in pieces that overlap by more than a passage.
                for start in range(0, max(len(codes) - overlap, 1), PIECE_CHARS):
                    for item, begin, end, edits in _matches(codes[start : start + PIECE_CHARS + overlap], passages, slots):
                        if (row, item, begin + start) not in found:
                            found.add((row, item, begin + start))
                            rows.append((row, item, begin + start, end + start, edits))
            which, item, begin, end, edits = zip(*rows) if rows else [()] * 5
            yield pa.record_batch(
                [
                    batch.column("doc_id").take(pa.array(which, pa.int64())),
                    pa.array(item, pa.int32()),
                    pa.array(begin, pa.int64()),
                    pa.array(end, pa.int64()),
                    pa.array(edits, pa.int32()),
                ],
                names=["doc_id", "item", "start", "end", "edits"],
            )

    return search


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    edit_rate: float = 0.05,
) -> DataFrame:
    """Where passages of ``benchmark`` occur in ``docs``, up to ``edit_rate`` edits a character.

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (code points in the
    text) and ``edits``, one row for each occurrence in each row of ``docs``.
    Upper and lower case A to Z count as equal, and so do all kinds of white
    space. Null texts hold nothing; passages of fewer than 12 characters are not
    searched for, since they say little by themselves.

    The passages are searched for in blocks of bounded size, each of which is
    sent to all workers and compared with every document.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).filter(
        F.length("text") >= GRAM
    )
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type, item_type = rows.schema["doc_id"].dataType, items.schema["item_id"].dataType
    columns = [T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("edits", T.IntegerType())]
    found = spark.createDataFrame([], T.StructType([T.StructField("doc_id", id_type), T.StructField("item_id", item_type), *columns]))
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    for block in range(blocks):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        passages = [tuple(row) for row in chosen.collect()]
        if not passages:
            continue
        hits = rows.mapInArrow(
            _search(spark.sparkContext.broadcast(Passages.of(passages, edit_rate))),
            T.StructType([T.StructField("doc_id", id_type), T.StructField("item", T.IntegerType()), *columns]),
        )
        names = spark.createDataFrame(
            [(at, row[0]) for at, row in enumerate(passages)],
            T.StructType([T.StructField("item", T.IntegerType()), T.StructField("item_id", item_type)]),
        )
        found = found.unionByName(hits.join(F.broadcast(names), "item").drop("item"))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **search) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_passages` finds nothing, with the same columns."""
    row = free_name(docs.columns, "_row")
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    hits = find_passages(rows, benchmark, doc_id=row, text=text, **search).select(F.col("doc_id").alias(row)).distinct()
    return rows.join(saved(hits, "contaminated_rows"), row, "left_anti").drop(row)
