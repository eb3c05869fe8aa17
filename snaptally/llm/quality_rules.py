"""Quality rules with weak supervision, in DataFrame functions only.

A document need not pass every rule. Each rule votes or abstains, the label
model weighs the votes, and the posterior probability of quality decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.llm.tables import WHITE_SPACE, WORD_GAP, free_name, saved
from snaptally.llm.weak_labels import fit_label_model

# Very common short words of English, French, German and Spanish prose.
FUNCTION_WORDS = """
a an and are as at be by for from in is it of on or than that the this to was with
au avec ce dans de des du elle en est et il la le les ou par pas pour que qui sur un une
auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
al como con de del el en es la las los no para por que se su un una y
""".split()

MIN_WORDS = 50

RULES = ("symbols", "repetition", "shouting", "function_words", "word_length", "repeated_lines")


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, F.lit(0)).when(good, F.lit(1)).cast("tinyint")


def measure_text(docs: DataFrame, text: str, into: str) -> DataFrame:
    """Add a struct column ``into`` with the text's counts and the rules' votes.

    Counts (long): ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line) and ``n_repeat_words`` (words inside a three-word sequence that
    occurs twice or more). A null or blank text has no words and gets no votes.
    """
    taken = [*docs.columns, into]
    words, lines, bits, low_bits, grams, repeats = (
        free_name(taken, f"_{x}") for x in ("words", "lines", "bits", "low_bits", "grams", "repeats")
    )
    body = F.col(text)
    trimmed = F.btrim(body, F.lit(WHITE_SPACE))
    n = F.size(words)

    # A sequence's hash in the high bits and its position in the low ones, so
    # that one sort of longs brings equal sequences together. Only as many
    # bits as the text's length needs go to the position.
    staged = (
        docs.withColumn(
            words,
            F.when(body.isNull() | (trimmed == ""), F.array().cast("array<string>")).otherwise(
                F.split(trimmed, WORD_GAP)
            ),
        )
        .withColumn(bits, F.length(F.bin(n)))
        .withColumn(lines, F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""))
    )
    packed = F.transform(
        words,
        lambda word, i: F.call_function(
            "shiftleft", F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)), F.col(bits)
        ).bitwiseOR(i.cast("long")),
    )
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(bits)) - 1
    staged = staged.withColumn(grams, F.sort_array(F.slice(packed, 1, F.greatest(n - 2, F.lit(0))))).withColumn(
        low_bits, low
    )
    # Neighbours that differ in the position bits only are one sequence found twice.
    twice = F.zip_with(
        grams,
        F.slice(grams, 2, F.greatest(F.size(grams), F.lit(1))),
        lambda a, b: F.when(
            a.bitwiseXOR(b) <= F.col(low_bits),
            F.when(a.bitwiseXOR(b) >= 0, F.array(a.bitwiseAND(F.col(low_bits)), b.bitwiseAND(F.col(low_bits)))),
        ),
    )
    positions = F.array_distinct(F.flatten(F.filter(twice, lambda pair: pair.isNotNull())))
    staged = staged.withColumn(repeats, F.sort_array(positions))
    # Each repeated sequence covers three words; the next may cover some of them too.
    covered = F.aggregate(
        repeats,
        F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("words")),
        lambda acc, at: F.struct(
            at.alias("last"), (acc["words"] + F.least(F.lit(3).cast("long"), at - acc["last"])).alias("words")
        ),
        lambda acc: acc["words"],
    )

    function_words = F.filter(words, lambda w: w.isin(FUNCTION_WORDS))
    counts = {
        "n_words": n,
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.coalesce(F.regexp_count(body, F.lit("[#*$%&|<>]")), F.lit(0)),
        "n_lines": F.coalesce(F.size(lines), F.lit(0)),
        "n_dup_lines": F.when(body.isNull(), 0).otherwise(F.size(lines) - F.size(F.array_distinct(lines))),
        "n_repeat_words": covered,
        "n_shouted": F.coalesce(F.regexp_count(body, F.lit(r"\p{Lu}{2,}")), F.lit(0)),
        "n_function_words": F.size(function_words),
    }
    measured = free_name(taken, "_counts")
    staged = staged.withColumn(measured, F.struct(*(c.cast("long").alias(k) for k, c in counts.items())))
    c = {k: F.col(f"`{measured}`.{k}") for k in counts}
    some = c["n_words"] > 0
    per_word = c["word_chars"] / c["n_words"]
    votes = {
        "symbols": _vote(c["n_symbols"] >= 0.1 * c["n_words"], c["n_symbols"] <= 0.03 * c["n_words"]),
        "repetition": _vote(c["n_repeat_words"] >= 0.3 * c["n_words"], c["n_repeat_words"] <= 0.1 * c["n_words"]),
        "shouting": _vote(c["n_shouted"] >= 0.4 * c["n_words"], c["n_shouted"] <= 0.1 * c["n_words"]),
        "function_words": _vote(
            c["n_function_words"] < 0.03 * c["n_words"], c["n_function_words"] >= 0.1 * c["n_words"]
        ),
        "word_length": _vote((per_word < 2) | (per_word > 12), (per_word >= 3) & (per_word <= 8)),
        "repeated_lines": _vote(c["n_dup_lines"] >= 0.3 * c["n_lines"], c["n_dup_lines"] <= 0.05 * c["n_lines"]),
    }
    return staged.withColumn(
        into,
        F.struct(*(c[k].alias(k) for k in counts), *(F.when(some, votes[r]).alias(r) for r in RULES)),
    ).drop(words, lines, bits, low_bits, grams, repeats, measured)


def judge_quality(measured: DataFrame, counts: str, threshold: float = 0.5) -> DataFrame:
    """Turn the votes in struct column ``counts`` into verdicts.

    ``measured`` must be a stored table, since it is read twice: once to fit the
    label model over all rows, once to apply it. Fields added to ``counts``:
    ``base_failed`` (fewer than 50 words, or more than half of the words
    repeated), ``quality`` (posterior probability) and ``kept`` (not
    ``base_failed``, and ``quality`` at least ``threshold``).
    """
    model = fit_label_model(measured.select(f"`{counts}`.*"), RULES)
    c = F.col(f"`{counts}`")
    base_failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
    quality = model.posterior({rule: c[rule] for rule in RULES})
    return measured.withColumn(
        counts,
        c.withField("base_failed", base_failed)
        .withField("quality", quality)
        .withField("kept", ~base_failed & (quality >= threshold)),
    )


def keep_quality(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text the rules judge good, with the same columns.

    Rows are judged one by one: repeated rows share a fate, nulls in other
    columns do not matter, and null, blank or short texts are rejected. An
    empty table stays empty.
    """
    into = free_name(docs.columns, "_quality")
    measured = saved(measure_text(docs, text, into), "measured_documents")
    return judge_quality(measured, into, threshold).filter(F.col(f"`{into}`.kept")).drop(into)
