"""Logistic regression on small in-memory datasets, used for score calibration."""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    l2_penalty: float,
    sample_counts: np.ndarray | float = 1.0,
    prior: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit logistic regression weights to ``targets`` in [0, 1] using Newton's method with step halving.

    Row ``i`` represents ``sample_counts[i]`` examples, and ``l2_penalty`` regularises the weights towards ``prior``.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.sum(sample_counts * (np.logaddexp(0, logits) - targets * logits))
        return log_loss + l2_penalty / 2 * np.sum((weights - prior) ** 2)

    weights = np.zeros(features.shape[1]) + prior
    for _ in range(_MAX_ITERATIONS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (
            sample_counts * (probabilities - targets)
        ) + l2_penalty * (weights - prior)
        hessian = (
            features.T * (sample_counts * probabilities * (1 - probabilities))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
