"""A linear-chain conditional random field (CRF) with BIO tags: begin, inside and outside.

Sequences are concatenated into flat arrays, and each recursion is vectorized across all of them.
Every sequence is implicitly preceded and followed by an OUTSIDE token. Only score differences
matter, so the OUTSIDE emission is fixed at zero and only the other two tags have weights.
"""

from typing import NamedTuple

import numpy as np

from vaxtally.llm.batches import lengths_to_offsets, concatenate_ranges
from vaxtally.llm.optimizer import Adam

OUTSIDE, BEGIN, INSIDE = range(3)

_SEQUENCES_PER_STEP = 128
_TRAINING_STEPS = 300
_PENALTY = 1e-4


class CrfModel(NamedTuple):
    """CRF parameters: ``weights`` by (feature, tag) and ``transitions`` by (tag, next tag)."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores per token and tag. ``features`` has one row per template."""
        scores = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.weights.take(template, axis=0)
        return np.pad(scores, ((0, 0), (1, 0)))


def fit(
    features: np.ndarray, tags: np.ndarray, offsets: np.ndarray, n_features: int
) -> CrfModel:
    """Maximize the L2-regularized log-likelihood of the tags over random mini-batches."""
    feature_ids, dense_ids = np.unique(features, return_inverse=True)
    model = CrfModel(np.zeros((len(feature_ids), 2)), np.zeros((3, 3)))
    rng = np.random.default_rng(0)
    lengths = np.diff(offsets)
    optimizer = Adam(model, 0.2, _TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        batch = rng.choice(np.flatnonzero(lengths), _SEQUENCES_PER_STEP)
        token_idx = concatenate_ranges(offsets[batch], lengths[batch])
        gradients = compute_gradient(
            model,
            dense_ids[:, token_idx],
            tags[token_idx],
            lengths_to_offsets(lengths[batch]),
        )
        optimizer.descend(
            [
                grad / len(batch) + _PENALTY * param
                for grad, param in zip(gradients, model)
            ]
        )

    weights = np.zeros((n_features, 2), np.float32)
    weights[feature_ids] = model.weights
    return CrfModel(weights, model.transitions)


def compute_gradient(
    model: CrfModel, features: np.ndarray, tags: np.ndarray, offsets: np.ndarray
) -> CrfModel:
    """Compute the negative log-likelihood gradient with the forward-backward algorithm.

    The gradient is the expected counts minus the observed counts.
    """
    emissions = model.emissions(features)
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(model.transitions)
    first = offsets[:-1]
    last = offsets[1:] - 1
    steps = _steps(offsets)

    alpha = np.empty_like(exp_emissions)
    beta = np.empty_like(exp_emissions)
    alpha[first], beta[last] = (
        exp_transitions[OUTSIDE] * exp_emissions[first],
        exp_transitions[:, OUTSIDE],
    )
    for idx in steps[1:]:
        alpha[idx] = _normalize_rows(
            alpha[idx - 1] @ exp_transitions * exp_emissions[idx]
        )
    for idx in reversed(steps[1:]):
        beta[idx - 1] = _normalize_rows(
            (beta[idx] * exp_emissions[idx]) @ exp_transitions.T
        )

    observed = np.eye(3)[tags]
    emission_grad = _normalize_rows(alpha * beta) - observed
    non_first = np.delete(np.arange(len(tags)), first)
    prefix = alpha[non_first - 1]
    suffix = (beta * exp_emissions)[non_first]
    prefix = prefix / (prefix @ exp_transitions * suffix).sum(axis=1, keepdims=True)
    transition_grad = (
        prefix.T @ suffix * exp_transitions
        - observed[non_first - 1].T @ observed[non_first]
    )
    transition_grad[OUTSIDE] += emission_grad[first].sum(axis=0)
    transition_grad[:, OUTSIDE] += emission_grad[last].sum(axis=0)

    weight_grads = [
        np.bincount(
            features.ravel(),
            np.tile(emission_grad[:, tag], len(features)),
            len(model.weights),
        )
        for tag in (BEGIN, INSIDE)
    ]
    return CrfModel(np.stack(weight_grads, axis=1), transition_grad)


def decode(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the exact highest-scoring tags for each sequence.

    A token must be OUTSIDE on the best path if no transition gain can offset the emission loss of
    another tag. This prunes nearly all prose tokens, so Viterbi runs only on the remaining spans.
    """
    in_out_scores = transitions.T[:, :, None] + transitions[:, None, :]
    max_gains = (in_out_scores - in_out_scores[OUTSIDE]).max(axis=(1, 2))
    candidates = np.flatnonzero(
        (emissions[:, BEGIN] + max_gains[BEGIN] >= 0)
        | (emissions[:, INSIDE] + max_gains[INSIDE] >= 0)
    )
    is_span_start = (np.diff(candidates, prepend=-2) > 1) | np.isin(candidates, offsets)
    span_offsets = np.append(np.flatnonzero(is_span_start), len(candidates))

    tags = np.full(len(emissions), OUTSIDE, np.int8)
    tags[candidates] = _viterbi(emissions[candidates], transitions, span_offsets)
    return tags


def _viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    first = offsets[:-1]
    last = offsets[1:] - 1
    steps = _steps(offsets)
    best_scores = emissions.astype(np.float64)
    best_scores[first] += transitions[OUTSIDE]
    backpointers = np.zeros(best_scores.shape, np.int8)
    for idx in steps[1:]:
        path_scores = best_scores[idx - 1, :, None] + transitions
        backpointers[idx] = path_scores.argmax(axis=1)
        best_scores[idx] += path_scores.max(axis=1)

    tags = np.zeros(len(best_scores), np.int8)
    tags[last] = (best_scores[last] + transitions[:, OUTSIDE]).argmax(axis=1)
    for idx in reversed(steps[1:]):
        tags[idx - 1] = backpointers[idx, tags[idx]]
    return tags


def _steps(offsets: np.ndarray) -> list[np.ndarray]:
    """Group token indices by time step: all first tokens, then all second tokens, and so on."""
    steps, idx, ends = [], offsets[:-1], offsets[1:]
    while len(idx):
        steps.append(idx)
        has_next = idx + 1 < ends
        idx, ends = idx[has_next] + 1, ends[has_next]
    return steps


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
