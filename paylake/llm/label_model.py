"""Estimate the accuracy of labelling rules without ground truth (Dawid and Skene, 1979).

A vote is 1 for good, -1 for bad and 0 for abstain. Each rule has separate accuracies for good and
bad documents, since passing a rule that detects only one kind of defect is weak evidence of quality.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Priors, as (success, failure) pseudo-counts added to the observed counts. They keep the
# estimates stable on a corpus that is tiny or contains only one class.
_PRIOR_GOOD_SHARE = (4, 1)
_PRIOR_ON_GOOD = (49, 1)
_PRIOR_ON_BAD = (4, 6)
# Cap accuracy so that one rule's negative vote can be outvoted, regardless of corpus size.
_MAX_ACCURACY = 0.999
_MAX_STEPS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model holding the share of good documents and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: dict[str, float]
    accuracy_on_bad: dict[str, float]

    @classmethod
    def fit(cls, votes: DataFrame) -> LabelModel:
        """Fit the model by expectation-maximisation on a DataFrame with one vote column per rule.

        Uses all rows but collects only the count of each vote combination. Spark computes the
        counts in one pass, and there are at most ``3 ** n`` combinations for ``n`` rules.
        """
        rule_names = votes.columns
        combinations = sorted(votes.groupBy(*rule_names).count().collect())
        matrix = np.array(combinations).reshape(-1, len(rule_names) + 1)
        counts = matrix[:, -1]
        positive_votes = matrix[:, :-1] > 0
        negative_votes = matrix[:, :-1] < 0
        posterior = 0.25 ** negative_votes.sum(axis=1)
        for _ in range(_MAX_STEPS):
            n_good = counts * posterior
            n_bad = counts * (1 - posterior)
            good_share = _smoothed_rate(n_good.sum(), n_bad.sum(), _PRIOR_GOOD_SHARE)
            sensitivity = _smoothed_rate(
                n_good @ positive_votes, n_good @ negative_votes, _PRIOR_ON_GOOD
            )
            sensitivity = np.minimum(sensitivity, _MAX_ACCURACY)
            specificity = _smoothed_rate(
                n_bad @ negative_votes, n_bad @ positive_votes, _PRIOR_ON_BAD
            )
            # A rule may be uninformative, but a negative vote must never increase the posterior.
            specificity = np.maximum(specificity, 1 - sensitivity)
            log_odds = (
                np.log(good_share / (1 - good_share))
                + positive_votes @ np.log(sensitivity / (1 - specificity))
                + negative_votes @ np.log((1 - sensitivity) / specificity)
            )
            previous_posterior = posterior
            posterior = 1 / (1 + np.exp(-log_odds))
            if np.allclose(posterior, previous_posterior, rtol=0, atol=_TOLERANCE):
                break
        return cls(
            float(good_share),
            _to_named_dict(rule_names, sensitivity),
            _to_named_dict(rule_names, specificity),
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given a struct of its votes."""
        log_odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule_name, sensitivity in self.accuracy_on_good.items():
            specificity = self.accuracy_on_bad[rule_name]
            log_odds += (
                F.when(votes[rule_name] > 0, math.log(sensitivity / (1 - specificity)))
                .when(votes[rule_name] < 0, math.log((1 - sensitivity) / specificity))
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def _smoothed_rate(
    successes: np.ndarray, failures: np.ndarray, prior: tuple[int, int]
) -> np.ndarray:
    return (successes + prior[0]) / (successes + failures + sum(prior))


def _to_named_dict(names: Sequence[str], values: np.ndarray) -> dict[str, float]:
    return dict(zip(names, values.tolist()))
