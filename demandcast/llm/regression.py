"""A small logistic regression for models with a few features."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.01,
                 counts: np.ndarray | None = None) -> np.ndarray:
    """Weights of a logistic regression with a light ridge, by Newton steps.

    ``labels`` may be probabilities; ``counts`` says how often each row occurs (default: once).
    """
    weights = np.zeros(features.shape[1])
    counts = np.ones(len(features)) if counts is None else counts
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counts * (p - labels)) + ridge * weights
        curvature = (features * (counts * p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        weights = weights - np.linalg.solve(curvature, slope)
    return weights
