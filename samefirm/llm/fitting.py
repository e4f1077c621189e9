"""Optimizers for small models trained on bounded samples."""

from collections.abc import Callable, Sequence

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place using Adam (Kingma and Ba, 2015) with learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate
            * min(1, 2 - 2 * (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            weights, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method and return its weights, intercept last."""
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probabilities = sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix
        gradient = design_matrix.T @ (probabilities - labels) + l2_penalty * weights
        weights -= np.linalg.solve(
            hessian + l2_penalty * np.eye(len(weights)), gradient
        )
    return weights
