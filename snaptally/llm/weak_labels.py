"""Label model for weak supervision.

Several rules vote 1 (good), 0 (bad) or null (no opinion) on each row. Nobody
knows the true labels, so expectation-maximisation estimates how often each
rule is right from how the rules agree, and the votes weighted by that give
each row's probability of being good.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.llm.tables import saved

# Where the estimate starts, and where a rule seldom heard stays: a rule looks
# for one defect, so it rarely blames a good row but misses many bad ones.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY = (0.95, 0.5)
PRIOR_VOTES = 10.0


@dataclass(frozen=True)
class LabelModel:
    """``accuracy`` maps a rule to its share of right votes on (good, bad) rows."""

    good_share: float
    accuracy: Mapping[str, tuple[float, float]]

    def posterior(self, votes: Mapping[str, Column]) -> Column:
        """Probability that a row with these votes is good."""
        odds = [F.lit(math.log(self.good_share / (1 - self.good_share)))]
        for rule, vote in votes.items():
            on_good, on_bad = self.accuracy[rule]
            odds.append(
                F.when(vote == 1, F.lit(math.log(on_good / (1 - on_bad))))
                .when(vote == 0, F.lit(math.log((1 - on_good) / on_bad)))
                .otherwise(F.lit(0.0))
            )
        return 1 / (1 + F.exp(-reduce(add, odds)))


def fit_label_model(
    rows: DataFrame, rules: Sequence[str], max_steps: int = 50, tolerance: float = 1e-4
) -> LabelModel:
    """Estimate the rules' accuracies over all ``rows``, whose columns ``rules`` hold votes.

    The rows are first counted by vote pattern. There are at most 3 to the
    power of the number of rules of those, whatever the corpus size, and every
    step reads only them. Without rows the starting model is returned.
    """
    patterns = saved(rows.groupBy(*rules).agg(F.count("*").alias("rows")).coalesce(1), "vote_patterns")
    votes = {rule: F.col(rule) for rule in rules}
    model = LabelModel(PRIOR_GOOD_SHARE, {rule: PRIOR_ACCURACY for rule in rules})
    for _ in range(max_steps):
        good = F.col("rows") * F.col("p")
        bad = F.col("rows") * (1 - F.col("p"))
        sums = (
            patterns.withColumn("p", model.posterior(votes))
            .agg(
                F.sum("rows").alias("rows"),
                F.sum(good).alias("good"),
                *(F.sum(F.when(F.col(r) == 1, good)).alias(f"{r}_good_right") for r in rules),
                *(F.sum(F.when(F.col(r).isNotNull(), good)).alias(f"{r}_good") for r in rules),
                *(F.sum(F.when(F.col(r) == 0, bad)).alias(f"{r}_bad_right") for r in rules),
                *(F.sum(F.when(F.col(r).isNotNull(), bad)).alias(f"{r}_bad") for r in rules),
            )
            .first()
        )

        def share(right: str, heard: str, prior: float) -> float:
            return ((sums[right] or 0.0) + prior * PRIOR_VOTES) / ((sums[heard] or 0.0) + PRIOR_VOTES)

        accuracy = {}
        for r in rules:
            on_good = min(share(f"{r}_good_right", f"{r}_good", PRIOR_ACCURACY[0]), 0.999)
            on_bad = min(share(f"{r}_bad_right", f"{r}_bad", PRIOR_ACCURACY[1]), 0.999)
            # A vote never counts for the opposite of what it says; otherwise
            # good and bad could swap their meaning.
            accuracy[r] = (on_good, max(on_bad, 1 - on_good))
        fitted = LabelModel(min(max(share("good", "rows", PRIOR_GOOD_SHARE), 0.01), 0.99), accuracy)
        moved = max(
            abs(fitted.good_share - model.good_share),
            *(abs(a - b) for r in rules for a, b in zip(fitted.accuracy[r], model.accuracy[r])),
        )
        model = fitted
        if moved < tolerance:
            break
    return model
