"""Calibration of one-dimensional scores as chances."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through scores ``x`` with labels ``y``, both labels weighing the same.

    Without rows of both labels the curve is flat at their smoothed share.
    """
    positive = int(y.sum())
    if not len(y) or positive in (0, len(y)):
        share = (positive + 0.5) / (len(y) + 1)
        return 0.0, float(np.log(share / (1 - share)))
    spread = float(x.std()) or 1.0
    z = np.stack([x / spread, np.ones(len(x))], axis=1)
    weight = np.where(y == 1, 0.5 / positive, 0.5 / (len(y) - positive))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        hessian = (z * (weight * p * (1 - p))[:, None]).T @ z + np.diag([penalty * 0.1, 1e-6])
        step = np.linalg.solve(hessian, z.T @ (weight * (y - p)) - np.array([penalty * 0.1, 1e-6]) * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / spread), float(w[1])


def chance(x: np.ndarray, slope: float, intercept: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * x + intercept, -50, 50)))
