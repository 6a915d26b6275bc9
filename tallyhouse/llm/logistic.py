"""Logistic regression on a bounded sample."""

import numpy as np

MAX_ITERATIONS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Return the weights that minimise L2-regularized logistic loss, using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + l2_penalty * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + l2_penalty * weights
        hessian = (features.T * (probs * (1 - probs))) @ features + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
