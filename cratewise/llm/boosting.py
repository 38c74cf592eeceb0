"""Gradient-boosted trees trained on a small table of distinct feature rows and compiled to one SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cratewise.llm.arrays import sigmoid

_RIDGE = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    feature: int
    at_most: float
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble whose predictions sum to a log-odds margin."""

    trees: Sequence[Split | float]

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def sql(self, feature_exprs: Sequence[str]) -> str:
        """Build the SQL expression for the margin, given one expression per feature."""

        def to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node!r}D"
            return f"IF({feature_exprs[node.feature]} <= {node.at_most!r}D, {to_sql(node.low)}, {to_sql(node.high)})"

        return f"aggregate(array({', '.join(map(to_sql, self.trees))}), 0D, (total, leaf) -> total + leaf)"


def fit_trees(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    n_trees: int,
    depth: int,
    rate: float,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss.

    Each row represents ``totals`` examples, of which ``positives`` have a positive label.
    """
    trees, margins = [], np.zeros(len(features))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                features,
                positives - totals * probs,
                totals * probs * (1 - probs),
                depth,
                rate,
            )
        )
        margins += _predict_tree(trees[-1], features)
    return BoostedTrees(trees)


def threshold_for_precision(
    margins: np.ndarray, positives: np.ndarray, totals: np.ndarray, precision: float
) -> float:
    """Return the lowest non-negative margin threshold that achieves ``precision``, or infinity if none does."""
    thresholds = np.unique(np.append(margins[margins > 0], 0.0))
    for threshold in thresholds:
        is_selected = margins >= threshold
        if (
            is_selected.any()
            and positives[is_selected].sum() >= precision * totals[is_selected].sum()
        ):
            return float(threshold)
    return float("inf")


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    rate: float,
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + _RIDGE) + _MIN_GAIN
    best_split = None
    for feature, column in enumerate(features.T if depth else ()):
        values, bins = np.unique(column, return_inverse=True)
        left_residual, left_hessian = (
            np.cumsum(np.bincount(bins, weights))[:-1]
            for weights in (residuals, hessians)
        )
        gains = left_residual**2 / (left_hessian + _RIDGE) + (
            residual_sum - left_residual
        ) ** 2 / (hessian_sum - left_hessian + _RIDGE)
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = (feature, float(values[gains.argmax() :][:2].mean()))
    if best_split is None:
        return float(rate * residual_sum / (hessian_sum + _RIDGE))
    is_left = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1, rate)
        for mask in (is_left, ~is_left)
    )
    return Split(*best_split, *children)


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(node, Split):
        return node
    is_left = features[:, node.feature] <= node.at_most
    return np.where(
        is_left, _predict_tree(node.low, features), _predict_tree(node.high, features)
    )
