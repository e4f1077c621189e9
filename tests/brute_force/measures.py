"""Reference evaluation metrics for sets of pairs, and in-memory logistic regression."""

from statistics import fmean

import numpy as np

from samefirm.columns import FEATURES


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def pair_metrics(predicted, actual):
    """Return ``(tp, fp, fn, precision, recall, F0.5)`` for predicted versus actual pairs."""
    predicted, actual = set(predicted), set(actual)
    tp = len(predicted & actual)
    p = safe_divide(tp, len(predicted))
    r = safe_divide(tp, len(actual))
    return (
        tp,
        len(predicted) - tp,
        len(actual) - tp,
        p,
        r,
        1 / (0.8 / p + 0.2 / r) if tp else None,
    )


def entity_score(predicted, actual):
    return pair_metrics(predicted, actual)[-1] or float(not predicted and not actual)


def recall_metrics(candidates, truth):
    """Compute candidate recall against the ground truth.

    Returns macro recall, micro recall, the number of entities with true matches, the number of
    those with zero recall, and the mean number of candidates per entity.
    """
    counts = [
        (len(ids & candidates.get(anchor, set())), len(ids))
        for anchor, ids in truth.items()
        if ids
    ]
    return (
        safe_divide(sum(tp / n_true for tp, n_true in counts), len(counts)),
        safe_divide(sum(tp for tp, _ in counts), sum(n_true for _, n_true in counts)),
        len(counts),
        sum(not tp for tp, _ in counts),
        fmean([len(candidates.get(anchor, ())) for anchor in truth] or [0]),
    )


class LogisticProblem:
    """Class-balanced, L2-regularized logistic regression on pairs. The last weight is the bias."""

    def __init__(self, linkage, pairs):
        rows = [[*linkage.features(pair).values(), 1] for pair in pairs]
        self.x = np.nan_to_num(np.array(rows, float))
        self.y = np.array([pair in linkage.true_pairs for pair in pairs], int)
        self.balance = len(pairs) / (2 * np.bincount(self.y)[self.y])
        self.ridge = np.diag([1.0] * len(FEATURES) + [0.0])

    def objective(self, weights):
        w = np.array([weights[name] for name in [*FEATURES, "bias"]])
        losses = np.logaddexp(0, self.x @ w * (1 - 2 * self.y))
        return w @ self.ridge @ w / 2 + self.balance @ losses

    def minimiser(self):
        w = np.zeros(self.x.shape[1])
        for _ in range(40):
            p = (1 + np.tanh(self.x @ w / 2)) / 2
            hessian = self.ridge + (self.x.T * self.balance * p * (1 - p)) @ self.x
            gradient = self.ridge @ w + self.x.T @ (self.balance * (p - self.y))
            w -= np.linalg.solve(hessian, gradient)
        return dict(zip([*FEATURES, "bias"], w.tolist()))
