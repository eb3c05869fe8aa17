import pickle
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from snaptally.llm import phrases
from snaptally.llm.phrases import collocations, frequent_phrases

SCHEMA = "doc_id long, text string, lang string, n string"


def count_phrases(rows, longest):
    counts = Counter()
    for _, text, lang, _ in rows:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    return counts


def brute_force(rows, longest=3, least=10, top=2000):
    f = count_phrases(rows, longest)
    n = Counter()
    for key, count in f.items():
        n[key[0]] += count if len(key) == 2 else 0
    frequent = {key: a for key, a in f.items() if len(key) > 2 and a >= least}
    dropped = {
        (key[0], *key[i : i + size])
        for key, longer in frequent.items()
        for size in range(2, len(key) - 1)
        for i in range(1, len(key) - size + 1)
        if 100 * longer >= 50 * f[(key[0], *key[i : i + size])]
    }
    by_lang = defaultdict(list)
    for (lang, *words), a in frequent.items():
        if (lang, *words) in dropped:
            continue
        cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        by_lang[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return [
        (lang, rank, phrase.decode(), -a, l, r, n[lang], -score)
        for lang in sorted(by_lang)
        for rank, (score, a, phrase, l, r) in enumerate(sorted(by_lang[lang])[:top], 1)
    ]


# Made-up sentences over few words, with odd separators, letters and blanks.
def chatter(seed, documents):
    rng = random.Random(seed)
    words = ["New", "york", "the", "THE", "été", "Été", "a\xa0b", "x-y", "漢字", "of"] + [f"w{i}" for i in range(30)]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", " ! "]
    return [
        (i, "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(120))), rng.choice(["en", "de", None]), "x")
        for i in range(documents)
    ]


ODD = [(None, None, None, None), (1, "", "en", None), (2, " .,\t\n", "en", None), (3, "New york " * 5000, "en", None), (3, "New york", "EN", None)]


def result(spark, rows, **options):
    got = collocations(spark.createDataFrame(rows, SCHEMA), **options)
    return sorted(tuple(r) for r in got.collect())


def test_collocations_equal_brute_force(spark):
    rows = chatter(1, 1500) + ODD
    want = brute_force(rows)
    assert result(spark, rows) == want and len(want) > 300
    assert result(spark, rows, top=20) == brute_force(rows, top=20)
    assert result(spark, rows[:0]) == []


@pytest.mark.parametrize("shards", [1, 3])
def test_no_frequent_phrase_is_lost(spark, monkeypatch, shards):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 1000)
    rows = chatter(2, 500) + ODD
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {(r.lang, *r.phrase.split(" ")): r.n for r in frequent_phrases(docs, longest=4, least=12, shards=shards).filter("size > 0").collect()}
    want = {key: n for key, n in count_phrases(rows, 4).items() if n >= 12}
    assert got == want and max(map(len, want)) == 5


def test_known_phrases_take_few_bytes(spark):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 400_000)
    rows = spark.createDataFrame([(h,) for h in hashes[:200_000].tolist()], "hash long").selectExpr("2Y AS size", "hash")
    known = {}
    assert phrases._add_known(known, rows.limit(150_000), 0) == {2}
    assert phrases._add_known(known, rows, 1) == {2}
    found = phrases._look_up(known, 2, hashes.view(np.uint64))
    assert (found[:200_000] > 0).all() and set(found) == {0, 1, 2}
    assert (found[200_000:] > 0).mean() < 0.03
    assert len(pickle.dumps(known)) < 10 * 200_000


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3_000_000_001, 9_000_000_007, 8_000_000_011
    exact = spark.sql(
        f"SELECT (CAST(1000000 AS DECIMAL(7,0)) * CAST({a} AS DECIMAL(15,0)) * CAST({a} AS DECIMAL(15,0)))"
        f" div (CAST({l} AS DECIMAL(15,0)) * CAST({r} AS DECIMAL(15,0))) AS score"
    ).first()
    assert exact.score == 1_000_000 * a * a // (l * r)
