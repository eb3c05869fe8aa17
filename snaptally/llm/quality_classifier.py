"""A quality classifier trained without labelled documents.

The quality rules label the corpus by vote (see ``weak_labels``), and a linear
model over hashed words learns those labels. It sees what the rules do not look
at, so it also judges texts on which they abstain.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.llm.quality_rules import RULES, measure_text
from snaptally.llm.tables import WHITE_SPACE, WORD_GAP, saved
from snaptally.llm.weak_labels import LabelModel, fit_label_model

FEATURES = 1 << 16


def _tokens(text: Column) -> Column:
    """The text's words, their shapes, and how many of the words differ, in tenths.

    A shape has A, a and 0 for runs of capitals, small letters and digits.
    """
    shape = F.regexp_replace(text, r"\p{Lu}+", "A")
    shape = F.regexp_replace(F.regexp_replace(shape, r"\p{Ll}+", "a"), r"\p{N}+", "0")
    words = F.array_distinct(F.split(F.btrim(F.lower(text), F.lit(WHITE_SPACE)), WORD_GAP))
    shapes = F.split(F.btrim(shape, F.lit(WHITE_SPACE)), WORD_GAP)
    variety = F.concat(F.lit("variety "), F.floor(10 * F.size(words) / F.size(shapes)).cast("string"))
    return F.concat(words, F.array_distinct(shapes), F.array(variety))


def _with_features(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``features``: which hashed tokens occur."""
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="tokens", outputCol="features")
    return hashed.transform(docs.withColumn("tokens", _tokens(F.coalesce("text", F.lit(""))))).drop("text", "tokens")


def train_scorer(docs: DataFrame, labels: LabelModel, training_rows: int = 20_000) -> LogisticRegressionModel | None:
    """Fit the linear model on about ``training_rows`` of the rows of ``docs`` (column ``text``).

    The sample is chosen by a hash of the text, so it is the same in every run.
    Each document counts as good and as bad in the shares that ``labels`` gives.
    Returns None if there is nothing to learn from.
    """
    total = docs.count()
    if not total:
        return None
    chosen = docs.select("text").filter(
        F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) < 1_000_000 * training_rows / total
    )
    votes = measure_text(chosen, "text", "rules")
    # A text that mostly repeats itself is bad whatever the other rules say.
    quality = F.when(F.col("rules.n_repeat_words") * 2 > F.col("rules.n_words"), 0.0).otherwise(
        labels.posterior({rule: F.col(f"rules.{rule}") for rule in RULES})
    )
    judged = votes.filter("rules.n_words > 0").select("text", quality.alias("quality"))
    examples = saved(_with_features(judged), "training_examples").select(
        "features",
        F.explode(
            F.array(
                F.struct(F.lit(1.0).alias("label"), F.col("quality").alias("weight")),
                F.struct(F.lit(0.0).alias("label"), (1 - F.col("quality")).alias("weight")),
            )
        ).alias("as"),
    )
    examples = examples.select("features", "as.*").filter("weight > 0.001")
    if examples.isEmpty():
        return None
    learner = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50, standardization=False)
    return learner.fit(examples)


def score_quality(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    threshold: float = 0.5,
    training_rows: int = 20_000,
) -> DataFrame:
    """``doc_id``, ``score`` (probability of good quality) and ``kept`` for each row of ``docs``.

    The rules' accuracies are estimated over all rows; the scorer is fitted on a
    sample of ``training_rows`` of them and applied to all. A null or blank text
    scores 0. Equal texts get equal scores, and an empty table gives no rows.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    labels = fit_label_model(measure_text(rows, "text", "rules").select("rules.*"), RULES)
    scorer = train_scorer(rows, labels, training_rows)
    blank = F.coalesce(F.btrim("text", F.lit(WHITE_SPACE)), F.lit("")) == ""
    if scorer is None:
        scored = rows.select("doc_id", F.when(blank, 0.0).otherwise(F.lit(labels.good_share)).alias("score"))
    else:
        probability = vector_to_array("probability")[1]
        scored = scorer.transform(_with_features(rows.withColumn("blank", blank))).select(
            "doc_id", F.when(F.col("blank"), 0.0).otherwise(probability).alias("score")
        )
    return scored.withColumn("kept", F.col("score") >= threshold)
