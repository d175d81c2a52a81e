"""Weak supervision: estimate each noisy labeler's reliability, then train a classifier on the soft labels.

Both models are fitted on distinct rows weighted by their counts, so the cost depends on the
number of possible distinct rows rather than on the size of the dataset.
"""

import warnings
from dataclasses import dataclass

import numpy as np

from tapewise.models.convergence import ConvergenceError

# The priors are this reliability per labeler and a 0.5 base rate per group, each with a pseudocount of PRIOR_ROWS.
PRIOR_RELIABILITY = 0.85
PRIOR_ROWS = 20

# Clip estimates so that no labeler is worse than chance or perfect, and no base rate outweighs a reliable vote.
RELIABILITY_LIMITS = (0.5, 0.999)
BASE_RATE_LIMITS = (0.3, 0.7)

TOLERANCE = 1e-6
MAX_STEPS = 100_000
L2_PENALTY = 1e-3


@dataclass(frozen=True)
class LabelModel:
    """Generative label model with a ``reliability`` (accuracy) per labeler and a positive ``base_rate`` per group."""

    reliability: np.ndarray
    base_rate: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, groups: np.ndarray, counts: np.ndarray
    ) -> "LabelModel":
        """Fit by expectation-maximisation on rows of ``votes`` (1, 0 or -1 per labeler) and one-hot ``groups``."""
        model = cls(
            np.full(votes.shape[1], PRIOR_RELIABILITY), np.full(groups.shape[1], 0.5)
        )
        for _ in range(MAX_STEPS):
            expected_positives = counts * model.posterior(votes, groups)
            correct_votes = expected_positives @ (votes > 0) + (
                counts - expected_positives
            ) @ (votes < 0)
            total_votes = counts @ (votes != 0)
            reliability = (
                (correct_votes + PRIOR_ROWS * PRIOR_RELIABILITY)
                / (total_votes + PRIOR_ROWS)
            ).clip(*RELIABILITY_LIMITS)
            base_rate = (
                (expected_positives @ groups + PRIOR_ROWS / 2)
                / (counts @ groups + PRIOR_ROWS)
            ).clip(*BASE_RATE_LIMITS)
            max_change = max(
                np.abs(reliability - model.reliability).max(),
                np.abs(base_rate - model.base_rate).max(),
            )
            model = cls(reliability, base_rate)
            if max_change < TOLERANCE:
                return model
        warnings.warn(
            f"the labelers' reliabilities did not settle in {MAX_STEPS} steps",
            ConvergenceError,
            stacklevel=2,
        )
        return model

    def posterior(self, votes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each row is positive."""
        return sigmoid(np.hstack([votes, groups]) @ self.log_odds())

    def log_odds(self) -> np.ndarray:
        """Return the log-odds weight of each labeler's vote, followed by that of each group."""
        probabilities = np.concatenate([self.reliability, self.base_rate])
        return np.log(probabilities) - np.log1p(-probabilities)


def fit_classifier(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on soft labels, with an L2 penalty towards ``prior``, and return its weights."""
    weights = prior
    l2_strength = max(1.0, L2_PENALTY * counts.sum())

    def loss(candidate_weights: np.ndarray) -> float:
        logits = features @ candidate_weights
        return (
            counts @ (np.logaddexp(0, logits) - soft_labels * logits)
            + l2_strength * np.sum((candidate_weights - prior) ** 2) / 2
        )

    for _ in range(MAX_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - soft_labels)) + l2_strength * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + l2_strength * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < TOLERANCE:
            return weights
    warnings.warn(
        f"the classifier did not settle in {MAX_STEPS} steps",
        ConvergenceError,
        stacklevel=2,
    )
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
