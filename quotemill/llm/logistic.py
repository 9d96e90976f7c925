"""Logistic regression on a bounded sample of rows with few features."""

import numpy as np

MAX_ITERATIONS = 100


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(0.5 * margin))


def logit(probability: np.ndarray) -> np.ndarray:
    """Convert probabilities to log-odds."""
    return np.log(probability) - np.log1p(-probability)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Minimise the total logistic loss plus the L2 term ``penalty / 2 * ||weights - prior||^2``.

    Uses Newton's method with step halving. Empty input returns the prior, which defaults to 0.
    """
    weights = prior = np.zeros(features.shape[1]) if prior is None else prior

    def loss(candidate: np.ndarray) -> float:
        margins = features @ candidate
        delta = candidate - prior
        return (
            np.logaddexp(0, margins) - labels * margins
        ).sum() + penalty * delta @ delta / 2

    for _ in range(MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + penalty * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features + penalty * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def fit_calibration(
    margins: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit the slope and intercept that map margins to log-odds (Platt scaling).

    Both are regularised towards the identity mapping, and the slope is kept positive to preserve
    the ranking of the margins.
    """
    features = np.column_stack([margins, np.ones(len(margins))])
    slope, intercept = fit_logistic(
        features, labels, penalty, prior=np.array([1.0, 0.0])
    )
    return np.array([max(slope, 1e-3), intercept])
