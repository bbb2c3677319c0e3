"""Logistic regression for positive-unlabelled (PU) learning.

Uses the non-negative risk estimator of Kiryo, Niu, du Plessis and Sugiyama (NeurIPS 2017). The class prior comes
from the best bin estimator of Garg, Wu, Smola, Balakrishnan and Lipton (NeurIPS 2021).
"""

from dataclasses import dataclass

import numpy as np

_STEPS = 400
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4
# Clip features to this many standard deviations from the mean, so that no single feature dominates a prediction.
_FEATURE_LIMIT = 6.0


@dataclass(frozen=True)
class LogisticModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            _build_design_matrix(features, self.centre, self.scale) @ self.weights
        )


def fit_contrast(positive: np.ndarray, unlabelled: np.ndarray) -> LogisticModel:
    """Fit a positive-vs-unlabelled classifier. Its scores rank like true class probabilities but are uncalibrated."""
    return _minimise(positive, unlabelled, positive_weight=1.0, prior=0.0)


def fit_non_negative(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> LogisticModel:
    """Fit a non-negative PU model of P(positive), where `prior` is the positive fraction of the unlabelled data."""
    return _minimise(positive, unlabelled, positive_weight=prior, prior=prior)


def estimate_prior(
    positive_counts: np.ndarray, unlabelled_counts: np.ndarray, confidence: float = 0.9
) -> float:
    """Estimate the fraction of positives in the unlabelled data from histograms of `fit_contrast` scores.

    Above a high enough threshold all examples are positive, so the ratio of unlabelled to positive tail probabilities
    equals the prior. The threshold is chosen to minimise the upper confidence bound on that ratio.
    """
    sample_sizes = np.array([positive_counts.sum(), unlabelled_counts.sum()])
    positive_tail, unlabelled_tail = (
        np.cumsum([positive_counts[::-1], unlabelled_counts[::-1]], axis=1)
        / sample_sizes[:, None]
    )
    error_margin = np.sqrt(np.log(4 / (1 - confidence)) / (2 * sample_sizes)).sum()
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    best_bin = np.argmin((unlabelled_tail + error_margin) / positive_tail)
    return float(min(unlabelled_tail[best_bin] / positive_tail[best_bin], 1.0))


def _minimise(
    positive: np.ndarray, unlabelled: np.ndarray, positive_weight: float, prior: float
) -> LogisticModel:
    """Minimise `positive_weight * loss(P as 1) + max(0, loss(U as 0) - prior * loss(P as 0))` with Adam.

    The second term estimates the risk on the negative class, which has no labelled examples. A value below zero
    indicates overfitting, in which case the step performs gradient ascent on that term only.
    """
    centre = unlabelled.mean(axis=0)
    scale = np.maximum(unlabelled.std(axis=0), 1e-2)
    x_positive, x_unlabelled = (
        _build_design_matrix(features, centre, scale)
        for features in (positive, unlabelled)
    )
    weights, first_moment, second_moment = np.zeros((3, x_positive.shape[1]))
    for step in range(1, _STEPS + 1):
        positive_logits = x_positive @ weights
        unlabelled_logits = x_unlabelled @ weights
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        positive_as_negative_grad = (
            _sigmoid(positive_logits) @ x_positive / len(x_positive)
        )
        negative_risk_grad = (
            _sigmoid(unlabelled_logits) @ x_unlabelled / len(x_unlabelled)
            - prior * positive_as_negative_grad
        )
        if negative_risk >= 0:
            grad = (
                positive_weight * (positive_as_negative_grad - x_positive.mean(axis=0))
                + negative_risk_grad
            )
        else:
            grad = -negative_risk_grad
        grad += _WEIGHT_DECAY * weights
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS) * direction
    return LogisticModel(centre, scale, weights)


def _build_design_matrix(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    standardised = np.clip((features - centre) / scale, -_FEATURE_LIMIT, _FEATURE_LIMIT)
    return np.column_stack([standardised, np.ones(len(features))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
