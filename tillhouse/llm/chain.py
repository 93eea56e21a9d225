"""Batched forward-backward algorithm for a binary linear-chain conditional random field (CRF).

A label sequence's score is the sum of ``emission_scores`` over its tagged tokens plus ``transition_weight``
for each pair of adjacent tagged tokens. With two labels this is fully general: the other transition weights
can be absorbed into the emission scores. A label sequence's probability is proportional to exp(score).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Marginals(NamedTuple):
    tagged: np.ndarray
    """The probability that a token is tagged."""
    continued: np.ndarray
    """The probability that both a token and the previous token are tagged."""


def forward_backward(
    emission_scores: np.ndarray, has_prev: np.ndarray, transition_weight: float
) -> Marginals:
    """Compute marginals for concatenated sequences. ``has_prev`` is false for the first token of each sequence."""
    odds = np.exp(np.clip(emission_scores, -50, 50))
    transition_factor = np.exp(transition_weight)
    forward = _compute_messages(odds, has_prev, transition_factor)
    backward = _compute_messages(
        odds[::-1], np.roll(has_prev, -1)[::-1], transition_factor
    )[::-1]
    forward_odds = odds * forward
    posterior_odds = forward_odds * backward
    tagged = posterior_odds / (1 + posterior_odds)
    prev_odds = transition_factor * np.roll(forward_odds, 1) * has_prev
    return Marginals(tagged, tagged * prev_odds / (1 + prev_odds))


def _compute_messages(
    odds: np.ndarray, has_prev: np.ndarray, transition_factor: float
) -> np.ndarray:
    """Compute each token's incoming message: the factor by which preceding tokens scale its odds.

    Each message depends only on the previous one, so all are computed in one vectorized pass and
    only the successors of changed messages are recomputed until convergence. A token's influence
    decays within a few positions.
    """

    def propagate(forward_odds: np.ndarray) -> np.ndarray:
        return (1 + transition_factor * forward_odds) / (1 + forward_odds)

    messages = np.where(has_prev, propagate(np.roll(odds, 1)), 1.0)
    has_next = np.roll(has_prev, -1)
    changed_indices = np.flatnonzero(has_prev & has_next)
    while len(changed_indices):
        successors = changed_indices + 1
        updated = propagate(odds[changed_indices] * messages[changed_indices])
        has_changed = np.abs(updated - messages[successors]) > 1e-10 * updated
        messages[successors] = updated
        changed_indices = successors[has_changed & has_next[successors]]
    return messages
