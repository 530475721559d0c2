"""Logistic regression in numpy, for samples that fit on one machine."""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray | None = None,
                 l1: float = 0.0, l2: float = 1e-4, steps: int = 600) -> tuple[np.ndarray, float]:
    """Coefficients and intercept by accelerated proximal gradient descent; ``l1`` keeps few coefficients."""
    s = np.ones(len(y)) if weights is None else weights
    s = s / s.sum()
    x1 = np.hstack([x, np.ones((len(x), 1))])
    w = z = np.zeros(x1.shape[1])
    # The largest curvature, by power iteration, sets the step.
    v = np.ones(len(w))
    for _ in range(20):
        v = x1.T @ (s * (x1 @ v))
        v /= np.linalg.norm(v) or 1
    step, t = 1 / (0.25 * v @ (x1.T @ (s * (x1 @ v))) * 1.05 + l2 + 1e-12), 1.0
    penalised = np.append(np.ones(len(w) - 1), 0)
    for _ in range(steps):
        new = z - step * (x1.T @ (s * (sigmoid(x1 @ z) - y)) + l2 * penalised * z)
        new = np.sign(new) * np.maximum(np.abs(new) - step * l1 * penalised, 0)
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        w, z = new, new + (last - 1) / t * (new - w)
    return w[:-1], float(w[-1])
