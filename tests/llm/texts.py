"""Made-up documents for the tests, and rows that are odd in some way."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, extra string"


def prose(seed: int, words: int, vocabulary: int = 4000) -> str:
    """Invented sentences of the given length."""
    rng = random.Random(seed)
    common = ["the", "of", "and", "to", "in", "is", "that", "for"]
    out = []
    for at in range(words):
        n = rng.randrange(vocabulary)
        word = rng.choice(common) if rng.random() < 0.35 else f"{'bcdfgklmnprst'[n % 13]}{'aeiou'[n % 5]}{'bdgklmnprst'[n % 11]}{'aeiou'[n // 7 % 5]}{'lnrst'[n // 35 % 5]}{'aeiouy'[n // 175 % 6]}"
        out.append(word + (". " if at % 11 == 10 else " "))
    return "".join(out).strip()


# Nulls, blanks, a repeated row, one very long text and other alphabets.
ODD = [
    (900, None, "a", "x"),
    (901, "", "a", "x"),
    (902, " \t\n ", None, None),
    (None, "a document without an id", "b", "x"),
    (903, "repeated row", "b", "x"),
    (903, "repeated row", "b", "x"),
    (904, "один два три четыре пять 六 七 🙂 " * 3, "c", "x"),
    (905, prose(99, 30_000), "c", "x"),
    (906, "single", "c", "x"),
]


def frame(spark, rows: list[tuple]):
    """Rows of (doc_id, text[, source[, extra]]) as a table."""
    return spark.createDataFrame([(*r, *[None] * (4 - len(r))) for r in rows], SCHEMA)
