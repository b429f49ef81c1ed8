"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) token tagging.

A sequence is a matrix with one row of feature indices per token. Every sequence is implicitly
preceded and followed by an OUTSIDE tag.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_BATCH_SIZE = 64
_LEARNING_RATE = 0.3


class LinearChainCRF(NamedTuple):
    """CRF parameters: emission weights (feature x tag) and transition weights (tag x next tag)."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag for each token."""
        return sum(
            self.weights.take(column, axis=0) for column in np.moveaxis(features, -1, 0)
        )

    def decode(self, features: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequence, using Viterbi decoding with exact pruning.

        A BEGIN/INSIDE span is on the best path only if it outscores tagging those tokens OUTSIDE.
        Each token's contribution to that gain has an upper bound, so a token must be OUTSIDE if no
        span containing it has bounds that sum to a gain. Those tokens split the sequence, and
        Viterbi runs only on the remaining segments.
        """
        emissions = self.emissions(features)
        outside_transition = self.transitions[OUTSIDE, OUTSIDE]
        max_scores = emissions + self.transitions.max(axis=0)
        bounds = (
            np.maximum(max_scores[:, BEGIN], max_scores[:, INSIDE])
            - emissions[:, OUTSIDE]
        )
        totals = np.concatenate([[0], np.cumsum(bounds - outside_transition)])
        best_gain = np.maximum.accumulate(totals[:0:-1])[::-1] - np.minimum.accumulate(
            totals[:-1]
        )
        is_candidate = (
            best_gain + self.transitions[BEGIN:, OUTSIDE].max() >= outside_transition
        )

        tags = np.full(len(emissions), OUTSIDE)
        if is_candidate.any():
            boundaries = np.flatnonzero(
                np.diff(is_candidate, prepend=False, append=False)
            )
            for start, end in boundaries.reshape(-1, 2):
                tags[start:end] = viterbi(emissions[start:end], self.transitions)
        return tags


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Return the highest-scoring tag path, assuming an OUTSIDE tag before and after it."""
    scores = transitions[OUTSIDE] + emissions[0]
    backpointers = []
    for emission in emissions[1:]:
        candidate_scores = scores[:, None] + transitions
        backpointers.append(candidate_scores.argmax(axis=0))
        scores = candidate_scores.max(axis=0) + emission
    path = [(scores + transitions[:, OUTSIDE]).argmax()]
    for prev_tags in reversed(backpointers):
        path.append(prev_tags[path[-1]])
    return path[::-1]


def fit(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    feature_count: int,
    epochs: int,
    rng: np.random.Generator,
) -> LinearChainCRF:
    """Fit a CRF to (features, tags) sequences by maximum likelihood, using mini-batch AdaGrad."""
    model = LinearChainCRF(
        np.zeros((feature_count, len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
    )
    grad_sq_sums = [np.ones_like(param) for param in model]
    for _ in range(epochs):
        order = rng.permutation(len(sequences))
        for start in range(0, len(order), _BATCH_SIZE):
            batch = [sequences[i] for i in order[start : start + _BATCH_SIZE]]
            for param, grad_sq_sum, grad in zip(
                model, grad_sq_sums, compute_likelihood_gradient(model, batch)
            ):
                grad_sq_sum += grad**2
                param += _LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
    return model


def compute_likelihood_gradient(
    model: LinearChainCRF, batch: Sequence[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return observed minus expected feature and transition counts, using forward-backward."""
    features, tags = (np.concatenate(arrays) for arrays in zip(*batch))
    lengths = np.array([len(seq_tags) for _, seq_tags in batch])
    positions = np.arange(-1, lengths.max() + 1)
    is_token = (positions >= 0) & (positions < lengths[:, None])
    one_hot = np.eye(len(TAGS))
    # Padding is constrained to OUTSIDE, which also provides each sequence's start and end states.
    observed = np.tile(one_hot[OUTSIDE], (*is_token.shape, 1))
    potentials = observed.copy()
    emissions = model.emissions(features)
    observed[is_token] = one_hot[tags]
    potentials[is_token] = np.exp(emissions - emissions.max(axis=1, keepdims=True))

    exp_transitions = np.exp(model.transitions)
    forward = potentials.copy()
    backward = potentials.copy()
    for t in range(1, len(positions)):
        forward[:, t] *= forward[:, t - 1] @ exp_transitions
        forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
        backward[:, -1 - t] *= backward[:, -t] @ exp_transitions.T
        backward[:, -1 - t] /= backward[:, -1 - t].sum(axis=1, keepdims=True)
    expected = forward[:, :-1, :, None] * exp_transitions * backward[:, 1:, None, :]
    expected /= expected.sum(axis=(2, 3), keepdims=True)

    residuals = observed[:, :-1, :, None] * observed[:, 1:, None, :] - expected
    token_grads = np.repeat(
        residuals.sum(axis=2)[is_token[:, 1:]], features.shape[1], axis=0
    )
    tag_grads = [
        np.bincount(features.ravel(), column, len(model.weights))
        for column in token_grads.T
    ]
    return np.stack(tag_grads, axis=1), residuals.sum(axis=(0, 1))
