"""A linear-chain conditional random field (Lafferty et al., 2001) on hashed features.

Sequences are concatenated into one token array and processed together, one position per vectorised
NumPy step. Tag 0 means "outside"; each sequence has an implicit outside token at both ends.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from aisleflow.llm.arrays import softmax, find_segments

OUTSIDE_TAG = 0
FEATURE_BITS = 20


def _group_tokens_by_position(is_start: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each position, ordered by descending sequence length."""
    starts, lengths = find_segments(is_start[1:])
    starts = starts[np.argsort(-lengths, kind="stable")]
    active_counts = len(starts) - np.bincount(lengths).cumsum()[:-1]
    return [starts[:count] + position for position, count in enumerate(active_counts)]


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return each token's tag on the best path. ``is_start`` marks each sequence's first token."""
    tags = np.zeros(len(emissions), np.int64)
    if not len(tags):
        return tags
    steps = _group_tokens_by_position(is_start)
    path_scores = emissions.copy()
    path_scores[steps[0]] += transitions[OUTSIDE_TAG]
    for tokens in steps[1:]:
        prev_scores = np.ascontiguousarray(path_scores[tokens - 1].T)
        path_scores[tokens] += (prev_scores[:, None] + transitions[:, :, None]).max(0).T
    next_tags = np.full(len(steps[0]), OUTSIDE_TAG)
    for tokens in reversed(steps):
        scores = path_scores[tokens] + transitions.T[next_tags[: len(tokens)]]
        next_tags[: len(tokens)] = tags[tokens] = scores.argmax(1)
    return tags


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's marginal tag probabilities and the expected transition counts."""
    steps = _group_tokens_by_position(is_start)
    emission_probs = softmax(emissions)
    exp_transitions = np.exp(transitions)
    prev_forward = np.zeros_like(emission_probs)
    prev_forward[is_start, OUTSIDE_TAG] = 1
    for tokens in steps[1:]:
        forward = (
            prev_forward[tokens - 1] @ exp_transitions * emission_probs[tokens - 1]
        )
        prev_forward[tokens] = forward / forward.sum(1, keepdims=True)
    suffix_scores = emission_probs * exp_transitions[:, OUTSIDE_TAG]
    for tokens in reversed(steps[1:]):
        backward = suffix_scores[tokens] @ exp_transitions.T
        suffix_scores[tokens - 1] = (
            emission_probs[tokens - 1] * backward / backward.sum(1, keepdims=True)
        )
    prefix_scores = prev_forward @ exp_transitions
    suffix_scores /= (prefix_scores * suffix_scores).sum(1, keepdims=True)
    marginals = prefix_scores * suffix_scores
    expected_counts = prev_forward.T @ suffix_scores * exp_transitions
    expected_counts[:, OUTSIDE_TAG] += marginals[np.roll(is_start, -1)].sum(0)
    return marginals, expected_counts


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - FEATURE_BITS)).view(np.int64)


@dataclass(frozen=True)
class Crf:
    """CRF emission and transition weights. Row 0 of ``weights`` is reserved for unseen features."""

    rows: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Sequence[np.ndarray],
        is_start: np.ndarray,
        tags: np.ndarray,
        tag_count: int,
        l2_penalty: float = 0.05,
        epochs: int = 60,
    ) -> "Crf":
        """Maximise the L2-penalised likelihood of the tags using AdaGrad.

        Each array in ``features`` holds one 64-bit hash per token.
        """
        seen_buckets = np.unique(_slots(np.concatenate(features)))
        rows = np.zeros(1 << FEATURE_BITS, np.min_scalar_type(len(seen_buckets)))
        rows[seen_buckets] = np.arange(1, len(seen_buckets) + 1)
        parameters = np.zeros(
            (len(seen_buckets) + 1 + tag_count, tag_count), np.float32
        )
        crf = cls(rows, parameters[:-tag_count], parameters[-tag_count:])
        if not len(tags):
            return crf
        observed_counts = np.zeros((tag_count, tag_count))
        np.add.at(
            observed_counts,
            (np.where(is_start, OUTSIDE_TAG, np.roll(tags, 1)), tags),
            1,
        )
        np.add.at(observed_counts, (tags[np.roll(is_start, -1)], OUTSIDE_TAG), 1)
        feature_rows = rows[_slots(np.concatenate(features))].astype(np.int64)
        grad_sq_sum = np.full_like(parameters, 1e-3)
        for _ in range(epochs):
            errors, expected_counts = forward_backward(
                crf.emissions(features), crf.transitions, is_start
            )
            errors[np.arange(len(tags)), tags] -= 1
            tag_gradients = [
                np.bincount(feature_rows, np.tile(error, len(features)))
                for error in errors.T
            ]
            gradient = (
                np.vstack(
                    [np.stack(tag_gradients, 1), expected_counts - observed_counts]
                )
                + l2_penalty * parameters
            )
            grad_sq_sum += gradient**2
            parameters -= gradient / np.sqrt(grad_sq_sum)
        return crf

    def emissions(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the emission score of each tag for each token."""
        scores = np.zeros((len(features[0]), len(self.transitions)), np.float32)
        for hashes in features:
            scores += self.weights.take(self.rows.take(_slots(hashes)), 0)
        return scores

    def surely_outside(self, emissions: np.ndarray) -> np.ndarray:
        """Flag tokens whose outside score leads by a margin that no two transitions can overcome.

        These tokens are tagged outside on the best path, so long sequences can be split at them
        without affecting the result.
        """
        transitions = self.transitions
        max_gains = (transitions - transitions[:, [OUTSIDE_TAG]]).max(0) + (
            transitions - transitions[OUTSIDE_TAG]
        ).max(1)
        return (emissions + max_gains <= emissions[:, [OUTSIDE_TAG]]).all(1)

    def decode(
        self, features: Sequence[np.ndarray], is_start: np.ndarray
    ) -> np.ndarray:
        """Return the most likely tags using Viterbi decoding."""
        emissions = self.emissions(features)
        candidates = np.flatnonzero(~self.surely_outside(emissions))
        tags = np.full(len(emissions), OUTSIDE_TAG)
        is_segment_start = is_start[candidates] | (np.diff(candidates, prepend=-2) > 1)
        tags[candidates] = viterbi(
            emissions[candidates], self.transitions, is_segment_start
        )
        return tags
