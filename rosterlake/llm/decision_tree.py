"""A small binary decision tree classifier that is evaluated as a Spark expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    """Internal tree node. Rows with ``feature <= threshold`` go to ``low``, the rest to ``high``.

    A leaf is represented by its boolean prediction.
    """

    feature: str
    threshold: float
    low: Split | bool
    high: Split | bool


Tree = Split | bool


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float]:
    """Return the lowest weighted Gini impurity of any split on ``values``, and its threshold."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    low_counts = np.arange(min_samples_leaf, len(values) - min_samples_leaf + 1)
    low_counts = low_counts[values[low_counts - 1] < values[low_counts]]
    if not len(low_counts):
        return np.inf, 0.0
    low_positives = cum_positives[low_counts - 1]
    child_counts = (
        (low_counts, low_positives),
        (len(values) - low_counts, cum_positives[-1] - low_positives),
    )
    impurities = sum(
        n_positive * (n_rows - n_positive) / n_rows
        for n_rows, n_positive in child_counts
    )
    split_idx = low_counts[impurities.argmin()]
    return float(impurities.min()), float(values[split_idx - 1] + values[split_idx]) / 2


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_samples_leaf: int,
) -> Tree:
    """Fit a decision tree by greedily minimising Gini impurity.

    Ties between splits go to the earlier feature. A leaf with tied labels predicts ``True``.
    """
    majority_label = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_label
    splits = {
        name: _find_best_split(values, labels, min_samples_leaf)
        for name, values in features.items()
    }
    feature = min(splits, key=lambda name: splits[name][0])
    impurity, threshold = splits[feature]
    if impurity == np.inf:
        return majority_label

    def fit_subtree(mask: np.ndarray) -> Tree:
        subset = {name: values[mask] for name, values in features.items()}
        return fit_tree(subset, labels[mask], max_depth - 1, min_samples_leaf)

    low = fit_subtree(features[feature] <= threshold)
    high = fit_subtree(features[feature] > threshold)
    return low if low == high else Split(feature, threshold, low, high)


def verdict(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Build a boolean column with the tree's prediction for the given feature expressions."""
    if isinstance(tree, bool):
        return lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return when(is_low, verdict(tree.low, features)).otherwise(
        verdict(tree.high, features)
    )
