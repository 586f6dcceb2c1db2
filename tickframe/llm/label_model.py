"""Weak supervision label model, trained on vote pattern counts without ground truth labels.

Votes are 1 (positive), -1 (negative) or 0 (abstain). Each row represents ``counts`` candidates.
"""

import numpy as np

from tickframe.llm.boosting import sigmoid

_PRIOR_ACCURACY, _PRIOR_VOTES = 0.85, 4.0
_LEAST_ACCURACY, _GREATEST_ACCURACY = 0.55, 0.99
_CONVERGENCE_TOLERANCE = 1e-7
_RIDGE_PENALTY = 0.02


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy on non-abstaining votes by expectation-maximisation.

    Assumes labelers err independently and are better than chance (Dawid and Skene, 1979). A single
    vote carries no information about its accuracy, so only candidates with multiple votes are used.
    """
    weights = counts * (np.abs(votes).sum(axis=1) > 1)
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    while True:
        posteriors = compute_posteriors(votes, accuracies)[:, None]
        expected_correct = weights @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        total_votes = weights @ np.abs(votes)
        updated = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            total_votes + _PRIOR_VOTES
        )
        updated = updated.clip(_LEAST_ACCURACY, _GREATEST_ACCURACY)
        if np.abs(updated - accuracies).max() < _CONVERGENCE_TOLERANCE:
            return updated
        accuracies = updated


def compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each candidate is positive, under a uniform prior."""
    return sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression weights to soft ``targets`` using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        penalty = _RIDGE_PENALTY / 2 * weights @ weights
        return counts @ (np.logaddexp(0, margins) - targets * margins) + penalty

    weights = np.zeros(features.shape[1])
    while True:
        predicted = sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (predicted - targets)) + _RIDGE_PENALTY * weights
        )
        hessian = features.T * (counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        while loss(weights - step) >= loss(weights):
            step /= 2
            if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
                return weights
        weights = weights - step
