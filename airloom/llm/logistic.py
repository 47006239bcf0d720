"""Logistic regression on a bounded in-memory dataset, with sample weights and soft labels."""

import numpy as np

_MAX_ITERATIONS = 60


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray | float = 1.0,
    ridge: float = 0.01,
    lasso: float = 0.0,
) -> np.ndarray:
    """Fit with damped Newton steps and return the feature coefficients followed by the intercept.

    ``targets`` are probabilities. The lasso penalty is approximated by an iteratively reweighted
    ridge penalty.
    """
    design = np.column_stack([features, np.ones(len(features))])
    coefs = np.zeros(design.shape[1])
    penalty = np.full(design.shape[1], ridge)
    penalty[:-1] += lasso

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        log_loss = weights * (np.logaddexp(0, logits) - targets * logits)
        return log_loss.sum() + penalty @ candidate**2 / 2

    for _ in range(_MAX_ITERATIONS):
        predicted = sigmoid(design @ coefs)
        gradient = design.T @ (weights * (predicted - targets)) + penalty * coefs
        weighted_design = (
            design * np.sqrt(weights * predicted * (1 - predicted))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
        penalty[:-1] = ridge + lasso / np.maximum(np.abs(coefs[:-1]), 1e-3)
        if np.abs(step).max() < 5e-3:
            break
    return coefs
