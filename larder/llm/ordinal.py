"""Cumulative-link ordinal regression: P(grade > k) = sigmoid(w.x - threshold k).

Raters agree more on whether a text is harmful than on how harmful it is. If labels are treated as
exact, a clearly harmful text with a mild grade pulls the shared weights down, causing false
negatives on subtle texts. The fit therefore models label noise: a fraction of the grades above the
lowest may be random guesses among those grades. This guess rate is also estimated, and falls to 0
when the features explain the grades.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

NUM_STEPS = 400
LEARNING_RATE = 0.2
# Adam decay rates for the first and second moments of the gradient.
DECAY, SQUARE_DECAY = 0.9, 0.99

# Initial estimate of the fraction of grades that are guesses.
INITIAL_GUESS_RATE = 0.5


class OrdinalScale(NamedTuple):
    """Parameters that map a score to the probabilities of grades 0, 1, ..."""

    thresholds: np.ndarray
    guesses: np.ndarray
    """For each grade, the fraction of examples above grade 0 assigned to it by a guess."""

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of each grade for each score."""
        prob_above = _sigmoid(scores[:, None] - self.thresholds)
        clean_probs = -np.diff(prob_above, prepend=1, append=0)
        clean_probs[:, 1:] *= 1 - self.guesses.sum()
        return clean_probs + (1 - clean_probs[:, :1]) * self.guesses


def fit(
    rows: np.ndarray,
    features: np.ndarray,
    grades: np.ndarray,
    counts: np.ndarray,
    l1_penalty: np.ndarray,
    l2_penalty: float,
    dropout: float = 0.0,
) -> tuple[np.ndarray, OrdinalScale]:
    """Fit non-negative weights and ascending thresholds by penalised maximum likelihood.

    Example `rows[i]` has feature `features[i]`. `counts` holds each example's frequency weight, and
    `grades` must contain every value from 0 to the highest. `l1_penalty` is given per feature.
    Thresholds are parameterised as the first threshold and the log gaps, which keeps them ordered.

    Each step masks a `dropout` fraction of the entries, so that features which usually co-occur
    become predictive on their own. Examples score higher without dropout, so the thresholds are
    then refitted on the unmasked examples.
    """
    feature_count = len(l1_penalty)
    threshold_count = int(grades.max(initial=0))
    rng = np.random.default_rng(0)
    dropout_likelihood = _Likelihood(grades, counts)
    full_likelihood = _Likelihood(grades, counts)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, spacing = np.split(parameters, [feature_count])
        keep_mask = rng.random(len(rows)) >= dropout
        scores = np.bincount(rows, weights[features] * keep_mask, len(grades))
        score_grad, spacing_grad = dropout_likelihood.step(scores, spacing)
        weight_grad = np.bincount(features, score_grad[rows] * keep_mask, feature_count)
        return np.concatenate(
            [weight_grad + l1_penalty + l2_penalty * weights, spacing_grad]
        )

    lower_bounds = np.repeat([0, -np.inf], [feature_count, threshold_count])
    weights, spacing = np.split(
        _minimize_adam(compute_gradient, np.zeros(len(lower_bounds)), lower_bounds),
        [feature_count],
    )
    full_scores = np.bincount(rows, weights[features], len(grades))
    spacing = _minimize_adam(
        lambda x: full_likelihood.step(full_scores, x)[1], spacing, -np.inf
    )
    return weights, OrdinalScale(_thresholds(spacing), full_likelihood.guesses)


class _Likelihood:
    """Likelihood of the observed grades, with guess rates fitted by expectation-maximisation."""

    def __init__(self, grades: np.ndarray, counts: np.ndarray):
        self._grades, self._counts = grades, counts
        positive_counts = counts * (grades > 0)
        self._shares = positive_counts / max(positive_counts.sum(), 1)
        self.guesses = INITIAL_GUESS_RATE * np.bincount(grades, self._shares, 1)

    def step(
        self, scores: np.ndarray, spacing: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update the guess rates and return `_gradients`, weighting each grade by the posterior
        probability that it is not a guess. A guess only implies the example is above grade 0.
        """
        grades, bounds = self._grades, _bounds(spacing)
        grade_prob = _sigmoid(scores - bounds[grades]) - _sigmoid(
            scores - bounds[grades + 1]
        )
        guess_prob = self.guesses[grades] * _sigmoid(scores - bounds[1])
        guess_posterior = guess_prob / (
            guess_prob + (1 - self.guesses.sum()) * grade_prob + 1e-12
        )
        self.guesses = np.bincount(grades, self._shares * guess_posterior, 1)

        exact_grads = _gradients(
            scores, spacing, grades, grades, self._counts * (1 - guess_posterior)
        )
        grade_range = np.minimum(grades, 1), np.minimum(grades, 1) * len(spacing)
        censored_grads = _gradients(
            scores, spacing, *grade_range, self._counts * guess_posterior
        )
        return exact_grads[0] + censored_grads[0], exact_grads[1] + censored_grads[1]


def _minimize_adam(
    gradient_fn: Callable, parameters: np.ndarray, lower_bounds: np.ndarray | float
) -> np.ndarray:
    """Run Adam with linear learning rate decay, clipping parameters to their lower bounds."""
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, NUM_STEPS + 1):
        gradient = gradient_fn(parameters)
        first_moment += (1 - DECAY) * (gradient - first_moment)
        second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - DECAY**step)
            / (np.sqrt(second_moment / (1 - SQUARE_DECAY**step)) + 1e-9)
        )
        parameters = np.maximum(
            parameters - LEARNING_RATE * (1 - step / NUM_STEPS) * direction,
            lower_bounds,
        )
    return parameters


def _thresholds(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([spacing[:1], np.exp(spacing[1:])]))


def _bounds(spacing: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], _thresholds(spacing), [np.inf]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _gradients(
    scores: np.ndarray,
    spacing: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of -log P(low <= grade <= high) with respect to scores and spacing."""
    bounds = _bounds(spacing)
    lower, upper = bounds[low], bounds[high + 1]
    prob_above_lower = _sigmoid(scores - lower)
    prob_above_upper = _sigmoid(scores - upper)
    gap_term = -np.exp(lower - upper) / np.expm1(lower - upper)
    lower_grad = np.bincount(
        low, counts * (1 - prob_above_lower + gap_term), len(bounds)
    )
    neg_upper_grad = np.bincount(
        high + 1, counts * (prob_above_upper + gap_term), len(bounds)
    )
    spacing_grad = np.cumsum((lower_grad - neg_upper_grad)[-2:0:-1], dtype=float)[::-1]
    spacing_grad[1:] *= np.exp(spacing[1:])
    return counts * (prob_above_lower + prob_above_upper - 1), spacing_grad
