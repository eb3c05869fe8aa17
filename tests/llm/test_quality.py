import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snaptally.llm.quality_classifier import score_quality
from snaptally.llm.quality_rules import judge_quality, keep_quality, measure_text
from snaptally.llm.tables import saved
from snaptally.llm.weak_labels import fit_label_model

from ..conftest import data_dir
from .texts import ODD, frame, prose


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\f\r")]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark):
    rows = [*ODD, (1, "a b c a b c x\na b c x\na b c x"), (2, "a a a a"), (3, "#1 | $5\n\n\n*"), (4, prose(1, 900, 20))]
    got = measure_text(frame(spark, rows), "text", "m").select("text", "m.*").collect()
    for row in got:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts(row.text)


def made_up_junk(seed):
    """Text spoiled on purpose: shouted, or full of symbols."""
    words = prose(seed, 120).split()
    return " ".join(w.upper() + "!!" for w in words) if seed % 2 else " ".join(w + "###" for w in words)


def test_junk_goes_and_prose_stays(spark):
    rows = [*ODD, *((i, prose(i, 120)) for i in range(80)), *((i, made_up_junk(i)) for i in range(100, 120))]
    kept = {r.doc_id for r in keep_quality(frame(spark, rows)).collect()}
    assert set(range(80)) <= kept
    assert not kept & {*range(100, 120), 900, 901, 902, 903, 906}


def test_a_clashing_column_and_an_empty_table(spark):
    docs = frame(spark, [(1, prose(1, 100))]).withColumn("_quality", F.lit(1)).withColumn("_words", F.lit("w"))
    assert keep_quality(docs).collect() == docs.collect()
    assert keep_quality(docs.limit(0)).count() == 0


def test_accuracies_are_recovered(spark):
    # Three rules that are right in 9 of 10 cases, on 4,000 rows of which 3 in 4 are good.
    def vote(name):
        return F.when(F.rand(hash(name) % 97) < 0.9, F.col("good")).otherwise(1 - F.col("good")).alias(name)

    rows = spark.range(4000).select((F.col("id") % 4 > 0).cast("int").alias("good")).select(*map(vote, "abc"))
    model = fit_label_model(saved(rows, "votes"), ["a", "b", "c"])
    assert model.good_share == pytest.approx(0.75, abs=0.05)
    assert all(a == pytest.approx(0.9, abs=0.05) for pair in model.accuracy.values() for a in pair)


@pytest.mark.parametrize("operator", ["rules", "classifier"])
def test_agrees_with_human_labels(spark, operator):
    root = data_dir("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    if operator == "rules":
        measured = saved(measure_text(docs, "text", "m").drop("text"), "measured")
        judged = judge_quality(measured, "m").filter("m.n_words >= 50").select("doc_id", "m.kept")
    else:
        judged = score_quality(docs)
    share = judged.join(labels, "doc_id").groupBy("good").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    share = {r.good: r.kept for r in share.collect()}
    assert share[1] > 0.95 and share[0] < 0.1


def test_classifier_on_odd_rows(spark):
    scores = score_quality(frame(spark, ODD)).collect()
    assert len(scores) == len(ODD)
    assert all(r.score == 0 and not r.kept for r in scores if r.doc_id in (900, 901, 902))
    assert score_quality(frame(spark, ODD).limit(0)).count() == 0
