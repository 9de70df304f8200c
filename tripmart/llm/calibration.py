"""Turning a classifier's raw scores into probabilities."""

from __future__ import annotations

import numpy as np


def logistic_curve(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits 0/1 labels best; labels of one class give a flat curve.

    A small penalty keeps the curve finite when the scores separate the classes.
    """
    if len(np.unique(labels)) < 2:
        return 0.0, float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    center, spread = scores.mean(), scores.std() or 1.0
    inputs = np.column_stack([(scores - center) / spread, np.ones(len(scores))])
    weights, ridge = np.zeros(2), 0.01 * np.eye(2)
    for _ in range(60):  # damped Newton steps
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -35, 35)))
        step = np.linalg.solve((inputs.T * (p * (1 - p))) @ inputs + ridge, inputs.T @ (labels - p) - ridge @ weights)
        weights += step * min(1.0, 2 / (np.abs(step).max() + 1e-12))
    return float(weights[0] / spread), float(weights[1] - weights[0] * center / spread)
