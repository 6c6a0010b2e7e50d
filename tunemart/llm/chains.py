"""Classifier chains of sparse logistic regressions, fitted on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_SWEEPS = 200
_TOLERANCE = 1e-3
_ACTIVE_SET_BATCH_SIZE = 32
_L2_PENALTY = 1e-2


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A sparse binary matrix in coordinate (COO) format, sorted by feature index."""

    rows: np.ndarray
    features: np.ndarray
    n_rows: int
    n_features: int

    @classmethod
    def of(
        cls, rows: np.ndarray, features: np.ndarray, n_rows: int, n_features: int
    ) -> SparseBinaryMatrix:
        """Build a matrix with a one at each (row, feature) coordinate, ignoring duplicates."""
        flat_indices = np.unique(features.astype(np.int64) * n_rows + rows)
        features, rows = np.divmod(flat_indices, max(n_rows, 1))
        return cls(rows, features, n_rows, n_features)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.features], self.n_rows)

    def sums_by_feature(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.features, values[self.rows], self.n_features)

    def rows_with(self, feature: int) -> np.ndarray:
        return self.rows[slice(*np.searchsorted(self.features, [feature, feature + 1]))]


@dataclass(frozen=True)
class CategoryClassifier:
    """A single-category model with weights for features, the intercept and upstream probabilities."""

    weights: np.ndarray
    chain_weights: np.ndarray

    def predict(
        self, feature_matrix: SparseBinaryMatrix, upstream_probs: np.ndarray
    ) -> np.ndarray:
        return _sigmoid(
            feature_matrix.times(self.weights)
            + _add_intercept(upstream_probs) @ self.chain_weights
        )

    @classmethod
    def fit(
        cls,
        feature_matrix: SparseBinaryMatrix,
        upstream_probs: np.ndarray,
        labels: np.ndarray,
        l1: float,
    ) -> CategoryClassifier:
        """Fit an L1-regularised logistic regression on the rows whose label is not NaN.

        Feature weights are constrained to be non-negative, so padding a text with benign words
        cannot cancel out evidence for a category. Coordinate descent updates the active features
        (those with non-zero weights) and the inactive features with the largest gradients.
        """
        is_labelled = ~np.isnan(labels)
        targets = np.nan_to_num(labels)
        dense_features = _add_intercept(upstream_probs)
        weights = np.zeros(feature_matrix.n_features)
        chain_weights = np.zeros(dense_features.shape[1])
        margins = np.zeros(feature_matrix.n_rows)
        for _ in range(_MAX_SWEEPS):
            probs = _sigmoid(margins)
            hessian = (
                dense_features.T * is_labelled * probs * (1 - probs)
            ) @ dense_features
            chain_gradient = (
                dense_features.T @ (is_labelled * (targets - probs))
                - _L2_PENALTY * chain_weights
            )
            step = np.linalg.solve(
                hessian + _L2_PENALTY * np.eye(len(chain_gradient)), chain_gradient
            )
            step /= max(np.abs(step).max(), 1)
            chain_weights += step
            margins += dense_features @ step
            max_delta = np.abs(step).max()

            gradients = feature_matrix.sums_by_feature(
                is_labelled * (targets - _sigmoid(margins))
            )
            candidates = np.flatnonzero((gradients > l1) & (weights == 0))
            top_candidates = candidates[
                np.argsort(-gradients[candidates], kind="stable")[
                    :_ACTIVE_SET_BATCH_SIZE
                ]
            ]
            for feature in (*np.flatnonzero(weights), *top_candidates):
                rows = feature_matrix.rows_with(feature)
                probs = _sigmoid(margins[rows])
                gradient = is_labelled[rows] @ (targets[rows] - probs) - l1
                delta = gradient / (
                    is_labelled[rows] @ (probs * (1 - probs)) + _L2_PENALTY
                )
                delta = max(min(delta, 1), -min(weights[feature], 1))
                weights[feature] += delta
                margins[rows] += delta
                max_delta = max(max_delta, abs(delta))
            if max_delta < _TOLERANCE:
                break
        return cls(weights, chain_weights)


def fit_chain(
    feature_matrix: SparseBinaryMatrix,
    labels: np.ndarray,
    fold_ids: np.ndarray,
    l1: float,
) -> tuple[list[CategoryClassifier], np.ndarray]:
    """Return a fitted classifier per column of `labels` and each row's out-of-fold probabilities.

    Each classifier trains on the out-of-fold predictions of those before it. These match the
    uncertainty seen at inference time, which avoids overfitting to upstream predictions.
    """
    classifiers = []
    oof_probs = np.empty((feature_matrix.n_rows, 0))
    for category_labels in labels.T:
        category_probs = np.zeros(feature_matrix.n_rows)
        for fold_id in np.unique(fold_ids):
            holdout_mask = fold_ids == fold_id
            classifier = CategoryClassifier.fit(
                feature_matrix,
                oof_probs,
                np.where(holdout_mask, np.nan, category_labels),
                l1,
            )
            category_probs[holdout_mask] = classifier.predict(
                feature_matrix, oof_probs
            )[holdout_mask]
        classifiers.append(
            CategoryClassifier.fit(feature_matrix, oof_probs, category_labels, l1)
        )
        oof_probs = np.column_stack([oof_probs, category_probs])
    return classifiers, oof_probs


def predict_chain(
    classifiers: list[CategoryClassifier], feature_matrix: SparseBinaryMatrix
) -> np.ndarray:
    """Return one probability column per classifier, passing each the upstream predictions."""
    probs = np.empty((feature_matrix.n_rows, 0))
    for classifier in classifiers:
        probs = np.column_stack([probs, classifier.predict(feature_matrix, probs)])
    return probs


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])
