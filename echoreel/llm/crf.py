"""A binary linear-chain conditional random field (CRF), vectorised over sequences of any length.

A labelling's score is the sum of the emission scores of its tagged tokens, plus a transition weight
(``bond``) for each adjacent tagged pair. Sequences are concatenated into one array, and ``follows``
marks the tokens that continue a sequence.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Clip log-odds so that odds, and products of a few of them, stay within double-precision range.
_LOG_LIMIT = 60.0


class Posterior(NamedTuple):
    """Per-token marginals, the expected number of adjacent tagged pairs, and the log normaliser."""

    marginals: np.ndarray
    bonds: float
    log_normaliser: float


class Examples(NamedTuple):
    """A batch of sequences with ground-truth ``tags`` and active (token, feature) index pairs."""

    follows: np.ndarray
    tags: np.ndarray
    tokens: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ChainWeights:
    """CRF parameters: feature weights, a shared token ``bias`` and the transition weight ``bond``."""

    features: np.ndarray
    bias: float
    bond: float


def forward_backward(
    emissions: np.ndarray, transition: float, follows: np.ndarray
) -> Posterior:
    """Compute the exact posterior over all labellings with the forward-backward algorithm."""
    odds = np.exp(np.clip(emissions, -_LOG_LIMIT, _LOG_LIMIT))
    transition_factors = np.where(
        follows, np.exp(np.clip(transition, -_LOG_LIMIT, _LOG_LIMIT)), 1.0
    )
    ones = np.ones(len(odds))
    forward = _solve_recurrence(odds * transition_factors, odds, ones)
    backward = _solve_recurrence(
        (odds * np.roll(transition_factors, -1))[::-1], odds[::-1], ones
    )[::-1]
    posterior_odds = forward * backward / odds
    marginals = posterior_odds / (1 + posterior_odds)
    prev_tag_odds = np.roll(forward, 1) * transition_factors * follows
    expected_pairs = marginals @ (prev_tag_odds / (1 + prev_tag_odds))
    # Add back the clipped score; otherwise exceeding the limit would appear to improve the fit.
    excess = marginals @ (emissions - _LOG_LIMIT).clip(0) + expected_pairs * max(
        transition - _LOG_LIMIT, 0
    )
    return Posterior(marginals, expected_pairs, np.log1p(forward).sum() + excess)


def fit_chain(
    batches: Sequence[Examples], n_features: int, penalty: float
) -> ChainWeights:
    """Fit CRF weights by maximum likelihood with an L2 ``penalty``.

    Batches are processed one at a time, so working memory is bounded by a single batch.
    """

    def count_features(
        batch: Examples, tag_probs: np.ndarray, pair_count: float
    ) -> np.ndarray:
        feature_counts = np.bincount(
            batch.features, tag_probs.take(batch.tokens), n_features
        )
        return np.append(feature_counts, [tag_probs.sum(), pair_count])

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = weights @ (penalty * weights / 2 - observed_counts)
        gradient = penalty * weights - observed_counts
        for batch in batches:
            emissions = np.bincount(
                batch.tokens, weights.take(batch.features), len(batch.tags)
            )
            posterior = forward_backward(
                emissions + weights[-2], weights[-1], batch.follows
            )
            loss += posterior.log_normaliser
            gradient += count_features(batch, posterior.marginals, posterior.bonds)
        return loss, gradient

    observed_counts = sum(
        count_features(
            batch,
            batch.tags,
            np.count_nonzero(batch.tags & np.roll(batch.tags, 1) & batch.follows),
        )
        for batch in batches
    )
    initial_weights = np.zeros(n_features + 2)
    initial_weights[-2] = np.log(
        (observed_counts[-2] + 0.5) / (sum(len(batch.tags) for batch in batches) + 1)
    )
    weights = _minimise_lbfgs(
        compute_loss_and_gradient, initial_weights, scale=1 / (observed_counts + 1)
    )
    return ChainWeights(weights[:-2], float(weights[-2]), float(weights[-1]))


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t-1] + b[t]) / (c[t] * x[t-1] + 1)``, starting from 0.

    This is the forward pass expressed in odds. Two steps compose into one of the same form, so
    pairing adjacent steps halves the problem and a sequence needs only O(log n) array operations.
    """
    if len(a) < 2:
        return b
    a1, b1, c1 = a[:-1:2], b[:-1:2], c[:-1:2]
    a2, b2, c2 = a[1::2], b[1::2], c[1::2]
    norm = 1 / (c2 * b1 + 1)
    x = b.copy()
    x[1::2] = _solve_recurrence(
        (a2 * a1 + b2 * c1) * norm, (a2 * b1 + b2) * norm, (c2 * a1 + c1) * norm
    )
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    scale: np.ndarray,
) -> np.ndarray:
    """Minimise a convex loss with L-BFGS, stopping once a step improves it by 0.5% or less."""
    loss, gradient = loss_fn(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=12)
    while True:
        step = -_newton_step(gradient, history, scale)
        while (trial := loss_fn(point + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= 0.005 * loss:
            return point + step
        history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial


def _newton_step(gradient: np.ndarray, history: deque, scale: np.ndarray) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append((step @ gradient) / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        scale = scale * (step @ grad_diff) / (grad_diff @ (scale * grad_diff))
    direction = scale * gradient
    for step, grad_diff in history:
        direction = direction + step * (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        )
    return direction
