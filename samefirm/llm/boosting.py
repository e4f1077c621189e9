"""Gradient-boosted trees (Friedman, 2001), fitted on a small sample and evaluated as SQL."""

from collections.abc import Sequence

import numpy as np

from samefirm.llm.fitting import sigmoid

N_TREES, DEPTH, RATE = 40, 4, 0.4

_L2_PENALTY = 1.0


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    n_trees: int = N_TREES,
    depth: int = DEPTH,
    learning_rate: float = RATE,
) -> str:
    """Fit trees and return a SQL expression over ``feature_names`` for the positive log odds.

    Each tree takes one Newton step on the logistic loss of the preceding trees.
    """
    return _boost(
        features,
        labels,
        np.ones(len(labels), bool),
        feature_names,
        n_trees,
        depth,
        learning_rate,
    )[0]


def out_of_fold_margins(
    features: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each row's log odds using trees fitted on all other ``folds``."""
    margins = np.zeros(len(labels))
    feature_names = [""] * features.shape[1]
    for fold in np.unique(folds):
        _, all_margins = _boost(
            features, labels, folds != fold, feature_names, N_TREES, DEPTH, RATE
        )
        margins[folds == fold] = all_margins[folds == fold]
    return margins


def _boost(
    features: np.ndarray,
    labels: np.ndarray,
    is_training: np.ndarray,
    feature_names: Sequence[str],
    n_trees: int,
    depth: int,
    learning_rate: float,
) -> tuple[str, np.ndarray]:
    """Fit on deduplicated, count-weighted rows and return the SQL and every row's log odds."""
    distinct, inverse = np.unique(
        np.column_stack([labels, features]), axis=0, return_inverse=True
    )
    labels, features, counts = (
        distinct[:, 0],
        distinct[:, 1:],
        np.bincount(inverse, is_training),
    )
    feature_bins = [np.unique(column, return_inverse=True) for column in features.T]
    margins = np.zeros(len(labels))

    def grow_tree(
        rows: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
    ) -> str:
        split = (
            _best_split(feature_bins, rows, residuals[rows], hessians[rows])
            if depth
            else None
        )
        if split is None:
            leaf_value = round(
                float(
                    learning_rate
                    * residuals[rows].sum()
                    / (hessians[rows].sum() + _L2_PENALTY)
                ),
                5,
            )
            margins[rows] += leaf_value
            return f"{leaf_value:.5f}D"
        column, threshold = split
        is_left = features[rows, column] <= threshold
        left, right = (
            grow_tree(rows[mask], residuals, hessians, depth - 1)
            for mask in (is_left, ~is_left)
        )
        return f"if({feature_names[column]} <= {threshold}, {left}, {right})"

    trees = []
    for _ in range(n_trees):
        predicted = sigmoid(margins)
        residuals, hessians = counts * (labels - predicted), counts * predicted * (
            1 - predicted
        )
        trees.append(grow_tree(np.arange(len(labels)), residuals, hessians, depth))
    return " + ".join(trees), margins[inverse]


def _best_split(
    feature_bins: Sequence[tuple[np.ndarray, np.ndarray]],
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[int, float] | None:
    """Return the best split's column and ``<=`` threshold, or ``None`` if no split reduces loss."""
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best = None
    best_gain = residual_sum**2 / (hessian_sum + _L2_PENALTY) + 1e-6
    for column, (values, bin_ids) in enumerate(feature_bins):
        left_residual = np.bincount(bin_ids[rows], residuals, 1).cumsum()
        left_hessian = np.bincount(bin_ids[rows], hessians, 1).cumsum()
        gains = left_residual**2 / (left_hessian + _L2_PENALTY)
        gains += (residual_sum - left_residual) ** 2 / (
            hessian_sum - left_hessian + _L2_PENALTY
        )
        if gains.max() > best_gain:
            best = (column, values[gains.argmax()].item())
            best_gain = gains.max()
    return best
