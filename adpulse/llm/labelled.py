"""Helpers of the trained document scorers: fitting a score to a probability."""

from __future__ import annotations

import numpy as np


def logistic(features: np.ndarray, label: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a ridge logistic regression, the intercept (not penalised) last."""
    x = np.column_stack([features, np.ones(len(label))])
    beta, penalty = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, ridge), 1e-6)

    def loss(b: np.ndarray) -> float:
        z = x @ b
        return float(weight @ (np.logaddexp(0, z) - label * z) + penalty @ b**2 / 2)

    for _ in range(100):
        p = probability(x @ beta)
        gradient = x.T @ (weight * (p - label)) + penalty * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, gradient)
        size = 1.0
        while loss(beta - size * step) > loss(beta) and size > 1e-6:
            size /= 2
        beta = beta - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return beta


def probability(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(np.asarray(z, float) / 2))
