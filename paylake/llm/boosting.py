"""Gradient-boosted trees for binary classification, scored as a native column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BINS = 32
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 1e-3


@dataclass(frozen=True)
class Split:
    """An internal tree node. Leaves are floats that are added to the log odds."""

    feature: str
    threshold: float
    up_to: Split | float
    above: Split | float


@dataclass(frozen=True)
class Booster:
    """Hyperparameters for Newton boosting with logistic loss on binned features.

    Trees are trained in driver memory on a hash-based sample of at most ``max_rows`` labelled rows.
    """

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    min_leaf_rows: int = 5
    max_rows: int = 200_000

    def fit(
        self, df: DataFrame, features: Sequence[str], label: str, key: str
    ) -> Column:
        """Train the model and return an expression for the probability that ``label`` is true.

        ``features`` must be non-null, and ``key`` identifies rows for sampling. If there are no
        training rows, the probability is 0.5.
        """
        columns = [F.col(name).cast("double") for name in (*features, label)]
        hash_fraction = F.xxhash64(key) / 2.0**64 + 0.5
        sample = df.where(hash_fraction * df.count() <= self.max_rows).orderBy(
            hash_fraction, label
        )
        matrix = np.array(sample.select(*columns).take(self.max_rows)).reshape(
            -1, len(columns)
        )
        log_odds = " + ".join(
            map(_tree_to_sql, self.grow(matrix[:, :-1], matrix[:, -1], features))
        )
        return 1 / (1 + F.exp(-F.expr(log_odds)))

    def grow(
        self, values: np.ndarray, labels: np.ndarray, features: Sequence[str]
    ) -> list[Split | float]:
        """Train trees whose outputs sum to the log odds. The first is the constant base score."""
        base_score = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        if not len(labels):
            return [base_score]
        builder = _TreeBuilder(self, values, features)
        trees = [base_score]
        log_odds = np.full(len(labels), base_score)
        ones = np.ones(len(labels))
        for _ in range(self.trees):
            predicted = 1 / (1 + np.exp(-log_odds))
            stats = np.stack([labels - predicted, predicted * (1 - predicted), ones])
            trees.append(
                builder.grow(np.arange(len(labels)), stats, log_odds, self.depth)
            )
        return trees


class _TreeBuilder:
    """Builds trees on features that are quantile-binned once up front."""

    def __init__(self, settings: Booster, values: np.ndarray, features: Sequence[str]):
        self._settings = settings
        self._features = features
        self._edges = np.quantile(
            values, np.arange(1, _BINS) / _BINS, axis=0, method="lower"
        ).T
        self._bins = np.array(
            [np.searchsorted(*pair) for pair in zip(self._edges, values.T)]
        )

    def grow(
        self,
        row_indices: np.ndarray,
        stats: np.ndarray,
        log_odds: np.ndarray,
        depth: int,
    ) -> Split | float:
        """Build a tree for ``row_indices`` and add its leaf values to ``log_odds`` in place.

        ``stats`` holds each row's negative gradient, its Hessian and a constant 1 for counting.
        """
        node_stats = stats[:, row_indices]
        if depth and (best_split := self._best_split(row_indices, node_stats)):
            feature, split_bin = best_split
            is_left = self._bins[feature, row_indices] <= split_bin
            child_indices = row_indices[is_left], row_indices[~is_left]
            children = [
                self.grow(indices, stats, log_odds, depth - 1)
                for indices in child_indices
            ]
            return Split(
                self._features[feature],
                float(self._edges[feature, split_bin]),
                *children,
            )
        gradient, hessian, _ = node_stats.sum(axis=1)
        leaf_value = float(
            self._settings.learning_rate * gradient / (hessian + _L2_REGULARIZATION)
        )
        log_odds[row_indices] += leaf_value
        return leaf_value

    def _best_split(
        self, row_indices: np.ndarray, stats: np.ndarray
    ) -> tuple[int, int] | None:
        columns = [bins[row_indices] for bins in self._bins]
        hist = np.array(
            [[np.bincount(bins, stat, _BINS) for bins in columns] for stat in stats]
        )
        left = hist.cumsum(axis=2)
        parent = left[:, :, -1:]
        right = parent - left
        gain = (
            _structure_score(left) + _structure_score(right) - _structure_score(parent)
        )
        gain[np.minimum(left[2], right[2]) < self._settings.min_leaf_rows] = 0
        return divmod(int(gain.argmax()), _BINS) if gain.max() > _MIN_GAIN else None


def _structure_score(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_REGULARIZATION)


def _tree_to_sql(tree: Split | float) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    left = _tree_to_sql(tree.up_to)
    right = _tree_to_sql(tree.above)
    return f"if(`{tree.feature}` <= {tree.threshold!r}D, {left}, {right})"
