"""Small linear classifiers fitted in numpy on bounded samples."""

from __future__ import annotations

import numpy as np


def fit_svm(x: np.ndarray, sign: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights (bias last) of a linear SVM with squared hinge loss.

    ``sign`` holds +1 and -1; the two classes weigh the same whatever their
    sizes.  Solved by accelerated gradient descent with a safe step length.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weight = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum())).astype(x.dtype)
    v = np.ones(x.shape[1], x.dtype)
    for _ in range(20):  # largest curvature, by power iteration
        v = x.T @ (weight * (x @ v))
        top = np.linalg.norm(v)
        v /= max(top, 1e-12)
    step = 1 / (2.2 * top + penalty)
    w = previous = np.zeros(x.shape[1], x.dtype)
    for t in range(steps):
        ahead = w + (t / (t + 3)) * (w - previous)
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        previous, w = w, ahead - step * (penalty * ahead - 2 * x.T @ (weight * sign * slack))
    return w


def fit_logistic(x: np.ndarray, target: np.ndarray, weight: np.ndarray, penalty: float = 1.0,
                 steps: int = 50) -> np.ndarray:
    """Weights (bias last) of a logistic regression on soft targets, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3 * penalty
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - target)) + ridge * w
        curvature = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(ridge)
        move = np.linalg.solve(curvature, gradient)
        w -= move * min(1.0, 5 / max(np.abs(move).max(), 1e-12))
        if np.abs(move).max() < 1e-6:
            break
    return w
