"""Fit small models to aggregated pattern counts.

When every feature takes a few discrete values, one ``groupBy`` reduces a corpus of any size to a bounded-size
table of pattern counts. Fitting to that table is exact and needs no further pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# The weight of a labeler's prior accuracy, as a pseudo-count of votes, and the lower bound on its estimated accuracy.
PRIOR_VOTE_COUNT = 20
MIN_ACCURACY = 0.6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_weighted_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression to ``targets`` between 0 and 1. Returns the coefficients and final loss."""

    def loss(beta: np.ndarray) -> float:
        log_odds = features @ beta
        return (
            counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + penalty * beta @ beta / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ coefficients)
        gradient = (counts * (probs - targets)) @ features + penalty * coefficients
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + penalty * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-10 * (1 + loss(coefficients)):
            break
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients = coefficients - step
    return coefficients, loss(coefficients)


@dataclass(frozen=True)
class LabelModel:
    """A model of each labeler's accuracy when it does not abstain (Dawid and Skene, 1979).

    Votes are 1 (positive), -1 (negative) or 0 (abstain). Examples with no positive vote are treated as negative. The
    rest use a fixed class prior of 0.5: if it were learned too, a positive-only labeler would appear always correct.
    """

    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, assumed: Sequence[float]
    ) -> LabelModel:
        """Estimate accuracies from vote pattern counts by expectation-maximisation, using ``assumed`` as priors."""
        assumed = np.array(assumed)
        counts = counts * (np.count_nonzero(votes, axis=1) > 1)
        accuracies = assumed
        for _ in range(1000):
            probs = sigmoid(cls(accuracies).log_odds(votes))
            correct = (
                (counts * probs) @ (votes > 0)
                + (counts * (1 - probs)) @ (votes < 0)
                + assumed * PRIOR_VOTE_COUNT
            )
            previous = accuracies
            accuracies = (correct / (counts @ (votes != 0) + PRIOR_VOTE_COUNT)).clip(
                min=MIN_ACCURACY
            )
            if np.allclose(accuracies, previous, 0, 1e-9):
                break
        return cls(accuracies)

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row of votes."""
        return votes @ np.log(self.accuracies / (1 - self.accuracies))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        return sigmoid(self.log_odds(votes)) * (votes > 0).any(axis=1)
