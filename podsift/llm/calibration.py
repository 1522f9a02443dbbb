"""Probability calibration for raw scores."""

from dataclasses import dataclass

import numpy as np

NEWTON_STEPS = 50


@dataclass(frozen=True)
class Isotonic:
    """A non-decreasing mapping from scores to probabilities, linear between knots and constant outside their range."""

    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


def fit_isotonic(
    scores: np.ndarray, n_rows: np.ndarray, n_positive: np.ndarray
) -> Isotonic:
    """Fit isotonic regression (pool adjacent violators) to a histogram of distinct scores in ascending order."""
    pools = []
    for score, count, positives in zip(
        scores.tolist(), n_rows.tolist(), n_positive.tolist(), strict=True
    ):
        min_score = score
        while pools and pools[-1][3] * count >= positives * pools[-1][2]:
            min_score, _, prev_count, prev_positives = pools.pop()
            count, positives = count + prev_count, positives + prev_positives
        pools.append((min_score, score, count, positives))
    knots = {
        bound: positives / count
        for low, high, count, positives in pools
        for bound in (low, high)
    }
    return Isotonic(np.array(list(knots)), np.array(list(knots.values())))


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model over a small number of features."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(features @ self.weights + self.bias)))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> Logistic:
    """Minimize the log loss with Newton's method. The L2 penalty keeps the weights finite for separable classes."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge, weights = l2_penalty * np.eye(design.shape[1]), np.zeros(design.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design @ candidate)).sum()
            + candidate @ ridge @ candidate / 2
        )

    for _ in range(NEWTON_STEPS):
        probabilities = Logistic(weights[:-1], weights[-1])(features)
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + ridge
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - ridge @ weights
        )
        weights = min(
            (weights + step / 4**n_backtracks for n_backtracks in range(5)), key=loss
        )
    return Logistic(weights[:-1], float(weights[-1]))
