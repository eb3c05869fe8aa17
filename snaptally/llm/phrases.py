"""Collocations: phrases whose words stand together more often than their counts suggest.

Frequent phrases are found by dynamic itemset counting. The documents lie in a few
shards, scanned again and again in a circle. Words are counted from the first scan
on; a longer phrase joins in as soon as both phrases of one word less in it have been
seen often enough, and is counted until it has been too, or has met every shard. What
is known so far is held as hashes, which may let a rare phrase through but lose none;
one last scan counts the phrases found by their exact text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptally.llm.tables import bound_batches, new_table_dir, saved
from snaptally.llm.text_windows import mixed
from snaptally.operators.joins import join_to_unique

# What each byte of a text counts as: letters A to Z lower-cased, tabs as blanks,
# and all characters that end a piece of text as line feeds.
_BLANK, _BREAK = 32, 10
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[ord("A") : ord("Z") + 1] += 32
_BYTES[ord("\t")] = _BLANK
_BYTES[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK

SLICE_BYTES = 8 << 20
# Each frequent phrase sets up to three bits in one 64-bit word of a table; where they stand in its hash.
BITS_PER_PHRASE = 16
MAX_TABLE_WORDS = 1 << 24
_BIT_AT = (46, 52, 58)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

# For each length, tables of bits for the phrases found, by the scan from which longer phrases may hold them.
Known = dict[int, list[tuple[int, np.ndarray]]]


class _Words:
    """The words of some text: for each, its number among the distinct ones and their hash."""

    def __init__(self, chars: np.ndarray, starts_text: np.ndarray, langs: np.ndarray, names: pa.Array):
        """``chars`` are the bytes of texts that begin at ``starts_text``; ``langs`` number their languages in ``names``."""
        in_word = (chars != _BLANK) & (chars != _BREAK)
        begins, ends = in_word.copy(), in_word.copy()
        begins[1:] &= ~in_word[:-1]
        ends[:-1] &= ~in_word[1:]
        begins[starts_text] = in_word[starts_text]
        ends[starts_text[1:] - 1] = in_word[starts_text[1:] - 1]
        begins = np.flatnonzero(begins)
        offsets = np.concatenate([[0], np.cumsum(np.flatnonzero(ends) + 1 - begins)])
        words = pa.Array.from_buffers(
            pa.large_binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(chars[in_word])]
        ).dictionary_encode()
        of_text = langs[np.searchsorted(starts_text, begins, side="right") - 1]
        numbers, distinct = pd.factorize(of_text * len(words.dictionary) + words.indices.to_numpy())
        self.number = numbers.astype(np.int64)
        self.count = len(distinct)
        lang, word = np.divmod(distinct, max(len(words.dictionary), 1))
        self.lang, self.text = names.take(pa.array(lang)), words.dictionary.take(pa.array(word))
        of_word = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False))
        of_lang = pd.util.hash_array(names.to_numpy(zero_copy_only=False))
        self.hash = mixed(of_word[word] ^ mixed(of_lang[lang]))[self.number] if len(word) else np.empty(0, np.uint64)
        # Whether the word and the next are in one piece.
        self.joined = np.ones(len(begins), bool)
        breaks = np.concatenate([np.flatnonzero(chars == _BREAK), starts_text])
        after = np.searchsorted(begins, breaks)
        self.joined[after[after > 0] - 1] = False
        self.joined[-1:] = False


def _read_words(batch: pa.RecordBatch) -> Iterator[_Words]:
    """The words of a batch's ``text``, in slices that end where a piece of text does."""
    texts = batch.column("text").cast(pa.large_binary())
    langs = batch.column("lang").dictionary_encode()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return
    chars = _BYTES[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    some = np.diff(offsets) > 0
    starts, codes = (offsets[:-1] - offsets[0])[some], langs.indices.to_numpy()[some].astype(np.int64)
    breaks = np.union1d(np.flatnonzero(chars == _BREAK), starts[1:])
    begin = 0
    while begin < len(chars):
        cut = np.searchsorted(breaks, begin + SLICE_BYTES)
        end = int(breaks[cut]) if cut < len(breaks) else len(chars)
        first, last = np.searchsorted(starts, begin, side="right") - 1, np.searchsorted(starts, end)
        within = np.maximum(starts[first:last], begin) - begin
        yield _Words(chars[begin:end], within, codes[first:last], langs.dictionary)
        begin = end


def _look_up(known: Known, size: int, hashes: np.ndarray) -> np.ndarray:
    """The scan from which longer phrases may hold each phrase; 0: it is not known."""
    found = np.zeros(len(hashes), np.uint8)
    if size not in known:
        return found
    bits = np.zeros(len(hashes), np.uint64)
    for at in _BIT_AT:
        bits |= np.uint64(1) << (hashes >> np.uint64(at) & np.uint64(63))
    for scan, table in reversed(known[size]):
        found[table[hashes & np.uint64(len(table) - 1)] & bits == bits] = scan
    return found


def _phrases(words: _Words, known: Known, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: hashes by first word, the scan from which each is counted (0: never) and when it was known."""
    hashes = words.hash
    since = np.zeros(len(hashes), np.uint8)
    found = _look_up(known, 1, hashes)
    yield 1, hashes, since, found
    possible = words.joined[:-1]
    for size in range(2, longest + 1):
        if len(hashes) < 2:
            return
        left, right = found[:-1], found[1:]
        since = np.where((left > 0) & (right > 0) & possible, np.maximum(left, right), 0).astype(np.uint8)
        hashes = mixed(hashes[:-1] * _FACTOR + words.hash[size - 1 :])
        found, at = np.zeros(len(hashes), np.uint8), np.flatnonzero(since)
        found[at] = _look_up(known, size, hashes[at])
        possible = np.True_
        yield size, hashes, since, found


def _counter(shared, scan: int, shards: int, longest: int) -> Callable:
    """Counts by hash the phrases that take part in a scan and are not known to be frequent yet."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _read_words(batch):
                for size, hashes, since, found in _phrases(words, shared.value, longest):
                    taking_part = (found == 0) & (scan < since.astype(int) + shards) & ((since > 0) | (size == 1))
                    at = np.flatnonzero(taking_part)
                    if not len(at):
                        continue
                    numbers, distinct = pd.factorize(hashes[at])
                    first = np.empty(len(distinct), np.int64)
                    first[numbers[::-1]] = at[::-1]
                    yield pa.record_batch(
                        [
                            pa.array(np.full(len(distinct), size, np.int8)),
                            pa.array(since[first].astype(np.int8)),
                            pa.array(distinct.view(np.int64)),
                            pa.array(np.bincount(numbers)),
                        ],
                        names=["size", "since", "hash", "n"],
                    )

    return count


def _exact_counter(shared, longest: int) -> Callable:
    """Counts by text the phrases known to be frequent, and all words (as length 0)."""

    def rows(size: int, langs: pa.Array, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        langs, phrases = langs.cast(pa.string()), phrases.cast(pa.string())
        columns = [pa.array(np.full(len(counts), size, np.int8)), langs, phrases, pa.array(counts)]
        return pa.record_batch(columns, names=["size", "lang", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _read_words(batch):
                totals = pa.table({"lang": words.lang, "n": np.bincount(words.number, minlength=words.count)})
                totals = totals.group_by("lang").aggregate([("n", "sum")]).combine_chunks()
                for part in totals.to_batches():
                    yield rows(0, part["lang"], pa.array([""] * len(part)), part["n_sum"].to_numpy())
                for size, _, _, found in _phrases(words, shared.value, longest):
                    at = np.flatnonzero(found)
                    if not len(at):
                        continue
                    numbers, distinct = pd.factorize(words.number[at])
                    for more in range(1, size):
                        numbers, distinct = pd.factorize(numbers * words.count + words.number[at + more])
                    first = np.empty(len(distinct), np.int64)
                    first[numbers] = at
                    spelled = [words.text.take(pa.array(words.number[first + i])) for i in range(size)]
                    phrases = pc.binary_join_element_wise(*spelled, pa.scalar(b" ", pa.large_binary()))
                    yield rows(size, words.lang.take(pa.array(words.number[first])), phrases, np.bincount(numbers))

    return count


def _add_known(known: Known, reached: DataFrame, scan: int) -> set[int]:
    """Note the phrases that reached the threshold in a scan; returns their lengths.

    What comes to the driver, and later to each task, is two to four bytes for each phrase.
    """
    bits = F.lit(0).cast("long")
    for start in _BIT_AT:
        place = F.call_function("shiftrightunsigned", F.col("hash"), F.lit(start)).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    grown = {row["size"]: row["count"] for row in reached.groupBy("size").count().collect()}
    for size, count in grown.items():
        words = 1 << (count * BITS_PER_PHRASE // 64).bit_length()
        table = np.zeros(min(max(words, 1 << 10), MAX_TABLE_WORDS), np.uint64)
        rows = (
            reached.filter(F.col("size") == size)
            .groupBy(F.col("hash").bitwiseAND(len(table) - 1).alias("at"))
            .agg(F.bit_or(bits).alias("bits"))
            .toArrow()
        )
        table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        known.setdefault(size, []).append((scan + 1, table))
    return set(grown)


def frequent_phrases(
    docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10, shards: int = 2
) -> DataFrame:
    """Exact counts of all phrases of up to ``longest`` words found ``least`` times in a language.

    Columns: ``size`` (words), ``lang``, ``phrase`` (words joined by blanks) and
    ``n``. Rows of ``size`` 0 count all words of a language. Up to ``longest + 1``
    times the documents are read in all, whatever the number of ``shards``.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    path = new_table_dir(spark, "phrase_shards")
    texts = docs.select(
        F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
        (F.monotonically_increasing_id() % shards).cast("int").alias("shard"),
    )
    texts.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    stored = spark.read.schema(texts.schema).parquet(path)

    known: Known = {}
    scan, end, open_counts = 0, shards, None
    while scan < end:
        shared = spark.sparkContext.broadcast(known)
        counts = (
            stored.filter(F.col("shard") == scan % shards)
            .select("lang", "text")
            .mapInArrow(_counter(shared, scan, shards, longest), "size byte, since byte, hash long, n long")
        )
        if open_counts is not None:
            counts = counts.unionByName(open_counts)
        counts = counts.groupBy("size", "since", "hash").agg(F.sum("n").alias("n"))
        # Those whose circle is complete are done with, frequent or not.
        still_open = F.col("since") + shards > scan + 1
        counts = saved(counts.filter((F.col("n") >= least) | still_open), "phrase_counts")
        grown = _add_known(known, counts.filter(F.col("n") >= least), scan)
        if any(size < longest for size in grown):
            end = scan + 1 + shards
        open_counts = counts.filter((F.col("n") < least) & still_open)
        shared.unpersist()
        scan += 1

    shared = spark.sparkContext.broadcast(known)
    counted = stored.select("lang", "text").mapInArrow(
        _exact_counter(shared, longest), "size byte, lang string, phrase string, n long"
    )
    exact = counted.groupBy("size", "lang", "phrase").agg(F.sum("n").alias("n"))
    result = saved(exact.filter((F.col("n") >= least) | (F.col("size") == 0)), "frequent_phrases")
    shared.unpersist()
    return result


def _best(rows: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows of each language, ranked; a language's rows are thinned out in many tasks first."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    for parts in (1024, 32):
        part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
        window = Window.partitionBy("lang", part).orderBy(*order)
        rows = rows.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(
        F.col("rank") <= k
    )


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    longest: int = 3,
    least: int = 10,
    top: int = 2_000,
    inside: int = 50,
) -> DataFrame:
    """The ``top`` collocations of each language.

    Texts are lower-cased (A to Z) and end a piece at ``.,;:!?`` and line ends;
    words are what blanks and tabs separate, and a phrase lies within one piece.
    Phrases of 2 to ``longest`` words found ``least`` times score
    ``1000000 * a * a / (l * r)``, rounded down: ``a`` is the phrase's count, ``l`` and
    ``r`` those of its two parts where it is cut to score lowest, after the fewest
    words if several cuts do. A phrase is left out if a longer frequent one has it in at least
    ``inside`` percent of its places. Columns: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``.

    A null text is empty and a null language ``und``; repeated rows count each time,
    other columns are ignored, and texts of any length are read in slices. Ties
    are ranked by count and then by phrase. No documents, no rows.
    """
    counts = frequent_phrases(docs, text, lang, longest, least)
    phrases = counts.filter("size >= 2").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    n_words = F.size("words")

    # Phrases that mostly stand inside a longer one.
    runs = F.flatten(
        F.transform(
            F.sequence(F.lit(2), n_words - 1),
            lambda size: F.transform(
                F.sequence(F.lit(1), n_words - size + 1),
                lambda at: F.array_join(F.slice("words", at, size), " "),
            ),
        )
    )
    covered = (
        phrases.filter(n_words > 2)
        .select("lang", F.explode(runs).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    kept = phrases.join(covered, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a"))
    )

    cut = F.explode(F.sequence(F.lit(1), n_words - 1)).alias("cut")
    parts = kept.select("lang", "phrase", "a", "words", cut).select(
        "lang",
        "phrase",
        "a",
        "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, n_words), " ").alias("right"),
    )
    known = counts.filter("size >= 1")
    for part, count in (("left", "l"), ("right", "r")):
        found = known.select("lang", F.col("phrase").alias(part), F.col("n").alias(count))
        parts = join_to_unique(saved(parts, "phrase_parts"), found, ["lang", part])

    def exact(name: str):
        return F.col(name).cast("decimal(15,0)")

    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * exact("a") * exact("a"), exact("l") * exact("r"))
    scored = (
        parts.groupBy("lang", "phrase")
        .agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
        .select("lang", "phrase", "a", "lowest.*")
    )
    totals = counts.filter("size = 0").select("lang", "n")
    return _best(scored, top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
