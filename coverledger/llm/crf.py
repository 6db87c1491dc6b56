"""A batched linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Every token has one feature index per template. For training, sequences are packed in time-major order, longest
first, so each step of the forward-backward algorithm is one vectorized operation over all active sequences.
Decoding processes fixed-size token windows and carries scores across window boundaries, so it finds the exact best
path for a sequence of any length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from coverledger.llm.arrays import lengths_to_offsets

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_TOLERANCE = 1e-4
_LBFGS_HISTORY_SIZE = 10
_CACHE_BLOCK_TOKENS = 512
_WINDOW_TOKENS = 1 << 16
_LANE_TOKENS = 120


class PackedSequences:
    """Time-major layout of non-empty sequences with the given lengths.

    ``order`` indexes all first tokens, then all second tokens, and so on. For each position after the first, ``steps``
    holds two slices into ``order``: the tokens at that position and their predecessors.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        offsets = lengths_to_offsets(batch_sizes)
        positions = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        sequence_starts = lengths_to_offsets(lengths)[
            np.argsort(-lengths, kind="stable")
        ]
        self.order = (
            sequence_starts[np.arange(len(positions)) - offsets[positions]] + positions
        )
        bounds = offsets.tolist()
        self.steps = [
            (slice(b, c), slice(a, a + c - b))
            for a, b, c in zip(bounds, bounds[1:], bounds[2:])
        ]


@dataclass(frozen=True)
class Crf:
    """A CRF model with emission weights per (feature, label) and transition scores per (label, next label).

    A score of negative infinity forbids a transition. A label that cannot follow label 0 cannot start a sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(
        self, get_features: Callable[[slice], np.ndarray], lengths: np.ndarray
    ) -> np.ndarray:
        """Return the best label for each token using the Viterbi algorithm.

        ``get_features`` returns the features for a slice of tokens, with one row per template. The forward pass
        checkpoints only each window's initial scores. The backward pass recomputes one window's scores at a time from
        its checkpoint and backtracks through it.
        """
        offsets = lengths_to_offsets(lengths)
        is_start = np.zeros(offsets[-1] + 1, bool)
        is_start[offsets] = True
        windows = [
            slice(start, min(start + _WINDOW_TOKENS, offsets[-1]))
            for start in range(0, offsets[-1], _WINDOW_TOKENS)
        ]
        checkpoints = [np.zeros(len(self.transitions))]
        for window in windows[:-1]:
            tail = slice(
                max(window.start, offsets[offsets.searchsorted(window.stop) - 1]),
                window.stop,
            )
            checkpoints.append(
                self._scores(get_features(tail), is_start[tail], checkpoints[-1])[
                    -1
                ].copy()
            )
        labels = np.zeros(offsets[-1] + 1, np.int32)
        for window, checkpoint in reversed(list(zip(windows, checkpoints))):
            scores = self._scores(get_features(window), is_start[window], checkpoint)
            labels[window] = self._path(
                scores, is_start[1:][window], labels[window.stop]
            )
        return labels[:-1]

    def _scores(
        self, features: np.ndarray, is_start: np.ndarray, initial_scores: np.ndarray
    ) -> np.ndarray:
        """Compute the Viterbi score of each label at each token, relative to the score of label 0."""
        emissions = _emissions(self.weights, features)
        transitions = self.transitions[:, :, None]
        start_transitions = np.where(np.isneginf(transitions[0]), transitions[0], 0)

        def forward_step(
            prev_scores: np.ndarray, token_indices: np.ndarray
        ) -> np.ndarray:
            best_incoming = (prev_scores.T.copy()[:, None] + transitions).max(axis=0)
            scores = np.where(
                is_start[token_indices], start_transitions, best_incoming
            ) + emissions.take(token_indices, axis=1)
            return (scores - scores[0]).T

        return _solve_recurrence(
            forward_step, initial_scores.astype(emissions.dtype), len(is_start)
        )

    def _path(
        self, scores: np.ndarray, is_end: np.ndarray, next_label: int
    ) -> np.ndarray:
        """Backtrack the best label path from ``next_label``, the label that follows the last token."""

        def backtrack_step(
            next_labels: np.ndarray, reverse_indices: np.ndarray
        ) -> np.ndarray:
            transition_scores = np.where(
                is_end[~reverse_indices, None], 0, self.transitions.T[next_labels[:, 0]]
            )
            return (scores[~reverse_indices] + transition_scores).argmax(
                axis=1, keepdims=True
            )

        return _solve_recurrence(backtrack_step, np.array([next_label]), len(is_end))[
            ::-1, 0
        ]


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    penalty: float,
) -> Crf:
    """Fit a CRF to ``labels`` by L2-regularized maximum likelihood. ``shape`` is ``(n_features, n_labels)``."""
    objective = negative_log_likelihood(features, lengths, labels, shape, penalty)
    params = _minimise_lbfgs(objective, np.zeros((sum(shape), shape[1])))
    weights, transitions = np.split(params.astype(np.float32), [shape[0]])
    # Scores relative to label 0 give the same best path and stay small regardless of sequence length.
    return Crf(weights - weights[:, :1], transitions - transitions[0, 0])


def negative_log_likelihood(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    penalty: float,
) -> Objective:
    """Build an objective that maps feature weights stacked on transitions to the regularized loss and its gradient."""
    packed = PackedSequences(lengths)
    features, labels = (
        features.take(packed.order, axis=1).astype(np.intp),
        labels[packed.order],
    )
    n_features, n_labels = shape
    observed = np.zeros((n_features + n_labels, n_labels))
    np.add.at(observed, (features, labels), 1)
    for curr, prev in packed.steps:
        np.add.at(observed, (n_features + labels[prev], labels[curr]), 1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = _emissions(params, features)
        exp_transitions = np.exp(params[n_features:])
        max_scores = scores.max(axis=0)
        exp_emissions = np.exp(scores - max_scores)
        scales = exp_emissions.sum(axis=0)
        forward = exp_emissions / scales
        backward = np.ones_like(exp_emissions)
        for curr, prev in packed.steps:
            unscaled_forward = (
                np.einsum("ab,at->bt", exp_transitions, forward[:, prev])
                * exp_emissions[:, curr]
            )
            scales[curr] = unscaled_forward.sum(axis=0)
            forward[:, curr] = unscaled_forward / scales[curr]
        expected = np.zeros_like(params)
        for curr, prev in reversed(packed.steps):
            message = exp_emissions[:, curr] * backward[:, curr] / scales[curr]
            backward[:, prev] = np.einsum("ab,bt->at", exp_transitions, message)
            expected[n_features:] += (
                np.einsum("at,bt->ab", forward[:, prev], message) * exp_transitions
            )
        for label, marginals in enumerate(forward * backward):
            expected[:n_features, label] = sum(
                np.bincount(row, marginals, n_features) for row in features
            )
        loss = (
            np.log(scales).sum()
            + max_scores.sum()
            + _dot(params, penalty / 2 * params - observed)
        )
        return loss, expected - observed + penalty * params

    return objective


def _solve_recurrence(
    step_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    initial_state: np.ndarray,
    count: int,
) -> np.ndarray:
    """Compute the ``count`` states after ``initial_state`` by applying ``step_fn(previous_states, indices)``.

    The sequence is split into short lanes that run in parallel from a guessed state. Each lane is then recomputed from
    the actual final state of the previous lane until its states stop changing, continuing into later lanes if needed.
    Viterbi paths merge quickly, so this converges in a few steps.
    """
    states = np.tile(initial_state, (count + 1, 1))
    for step in range(min(_LANE_TOKENS, count)):
        indices = np.arange(step, count, _LANE_TOKENS)
        states[indices + 1] = step_fn(states[indices], indices)
    indices = np.arange(_LANE_TOKENS, count, _LANE_TOKENS)
    while len(indices):
        corrected = step_fn(states[indices], indices)
        changed = (corrected != states[indices + 1]).any(axis=1)
        states[indices + 1] = corrected
        indices = indices[changed & (indices + 1 < count)] + 1
    return states[1:]


def _emissions(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute emission scores with shape ``(n_labels, n_tokens)``."""
    scores = np.empty((weights.shape[1], features.shape[1]), weights.dtype)
    for start in range(0, features.shape[1], _CACHE_BLOCK_TOKENS):
        block = slice(start, start + _CACHE_BLOCK_TOKENS)
        scores[:, block] = weights.take(features[:, block], axis=0).sum(axis=0).T
    return scores


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Frobenius inner product of two matrices.

    Like all products in this module, it avoids BLAS, whose threading overhead outweighs the gain on arrays this small.
    """
    return np.einsum("ab,ab->", left, right)


def _minimise_lbfgs(objective: Objective, params: np.ndarray) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the relative loss improvement is within tolerance."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    while True:
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(_dot(param_delta, step) / _dot(param_delta, grad_delta))
            step -= alphas[-1] * grad_delta
        step *= scale
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step += (
                alpha - _dot(grad_delta, step) / _dot(param_delta, grad_delta)
            ) * param_delta
        with np.errstate(all="ignore"):
            while (
                not -np.inf
                < (trial := objective(params + step))[0]
                <= loss + 1e-4 * _dot(gradient, step)
            ):
                step /= 2
        if loss - trial[0] <= _TOLERANCE * max(trial[0], 1):
            return params + step
        grad_delta = trial[1] - gradient
        history.append((step, grad_delta))
        scale = _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
        params, (loss, gradient) = params + step, trial
