"""A binary decision tree for small datasets, lightweight enough to run in the task that computes the features."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """Internal node that routes a row to ``low`` if its ``feature`` is at most ``threshold``, else to ``high``."""

    feature: int
    threshold: float
    low: Split | bool
    high: Split | bool


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a tree by minimizing Gini impurity, with ties going to the first feature. Leaves hold the majority label."""
    majority = bool(2 * labels.sum() > len(labels))
    n_samples = len(labels)
    if max_depth == 0 or n_samples < 2 * min_leaf or labels.all() or not labels.any():
        return majority
    order = np.argsort(features.T, axis=1, kind="stable")
    sorted_values = np.take_along_axis(features.T, order, axis=1)
    n_low = np.arange(1, n_samples)
    n_pos_low = np.cumsum(labels[order], axis=1)[:, :-1]
    n_high = n_samples - n_low
    n_pos_high = labels.sum() - n_pos_low
    impurity = (
        n_pos_low * (n_low - n_pos_low) / n_low
        + n_pos_high * (n_high - n_pos_high) / n_high
    )
    impurity[
        (sorted_values[:, :-1] == sorted_values[:, 1:])
        | (np.minimum(n_low, n_high) < min_leaf)
    ] = np.inf
    feature, split_index = np.unravel_index(impurity.argmin(), impurity.shape)
    if np.isinf(impurity[feature, split_index]):
        return majority
    threshold = float(sorted_values[feature, split_index : split_index + 2].mean())
    is_low = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(int(feature), threshold, low, high)


def predict_row(tree: Tree, features: Sequence[float]) -> bool:
    """Predict the label for a single row of features."""
    while not isinstance(tree, bool):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree
