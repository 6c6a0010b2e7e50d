"""Gradient-boosted trees over integer features, evaluated as a SQL expression.

Training data is aggregated to one row per distinct feature vector, with its total and positive
example counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SplitNode:
    feature: int
    limit: float
    low: SplitNode | float
    high: SplitNode | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of the positive class."""

    trees: list[SplitNode | float]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        counts: np.ndarray,
        positives: np.ndarray,
        n_trees: int = 40,
        depth: int = 4,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit trees sequentially, each as a Newton step on the current ensemble's logistic loss."""
        margins, trees = np.zeros(len(features)), []

        def build_tree(rows: np.ndarray, remaining_depth: int) -> SplitNode | float:
            split = (
                _find_best_split(features[rows], residuals[rows], hessians[rows])
                if remaining_depth
                else None
            )
            if split is None:
                leaf_value = (
                    learning_rate * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                margins[rows] += leaf_value
                return float(leaf_value)
            is_low = features[rows, split[0]] < split[1]
            return SplitNode(
                *split,
                build_tree(rows[is_low], remaining_depth - 1),
                build_tree(rows[~is_low], remaining_depth - 1),
            )

        for _ in range(n_trees):
            probs = sigmoid(margins)
            residuals, hessians = positives - counts * probs, counts * probs * (
                1 - probs
            )
            trees.append(build_tree(np.arange(len(features)), depth))
        return cls(trees)

    def margin_sql(self, features: str) -> str:
        """Return SQL that computes the log-odds from the SQL array expression `features`."""

        def to_sql(node: SplitNode | float) -> str:
            if not isinstance(node, SplitNode):
                return f"{node:.6f}D"
            is_low = f"{features}[{node.feature}] < {node.limit}D"
            return f"if({is_low}, {to_sql(node.low)}, {to_sql(node.high)})"

        return f"({' + '.join(map(to_sql, self.trees))})"


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_platt_scaling(
    margins: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds.

    A weak prior regularizes the fit toward the identity mapping when there is little data.
    """
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    coefficients = prior.copy()
    for _ in range(100):
        probs = sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (positives - counts * probs) - (coefficients - prior)
        hessian = (inputs.T * counts * probs * (1 - probs)) @ inputs + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(4 * np.abs(step).max(), 1)
    return float(coefficients[0]), float(coefficients[1])


def _find_best_split(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[int, float] | None:
    """Return the feature and threshold with the highest gain, or None if the gain is too small."""

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + 1)

    best_split = None
    best_score = score_leaf(residuals.sum(), hessians.sum()) + 0.1
    for feature, column in enumerate(features.T):
        values, bins = np.unique(column, return_inverse=True)
        low_residual, low_hessian = (
            np.bincount(bins, x).cumsum()[:-1] for x in (residuals, hessians)
        )
        scores = score_leaf(low_residual, low_hessian) + score_leaf(
            residuals.sum() - low_residual, hessians.sum() - low_hessian
        )
        if len(scores) and scores.max() > best_score:
            index = scores.argmax()
            best_split = (feature, float(values[index : index + 2].mean()))
            best_score = scores[index]
    return best_split
