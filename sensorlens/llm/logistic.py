"""Logistic regression on a small table of counts pre-aggregated in Spark."""

import numpy as np

_MAX_ITERATIONS = 200


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    positive_counts: np.ndarray,
    negative_counts: np.ndarray,
    ridge: float = 1.0,
) -> np.ndarray:
    """Fit L2-regularized weights with damped Newton steps, given label counts per feature row."""
    weights = np.zeros(features.shape[1])
    total_counts = positive_counts + negative_counts
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = (total_counts * probs - positive_counts) @ features + ridge * weights
        hessian = (features.T * (total_counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        max_abs_step = np.abs(step).max()
        weights -= step / max(1.0, max_abs_step)
        if max_abs_step < 1e-9:
            break
    return weights
