"""A linear-chain conditional random field (Lafferty et al., 2001) for BIO (begin, inside, outside) tagging.

Sequences are concatenated into one token array and processed as a batch, one position at a time. Each sequence
implicitly starts and ends in the OUTSIDE state.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from emberline.llm.words import lookup_indices

OUTSIDE, BEGIN, INSIDE = range(3)


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF tagger.

    `weights[f]` holds the BEGIN and INSIDE weights of `features[f]`. Unknown features map to a final row of zeros.
    """

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        bounds: np.ndarray,
        n_steps: int = 60,
        l2_penalty: float = 0.05,
    ) -> ChainCrf:
        """Maximize the L2-regularized conditional likelihood of `tags` using Adam.

        `features` holds 64-bit feature ids, with one row per template and one column per token. Features that
        occur only once are dropped.
        """
        feature_ids, counts = np.unique(features, return_counts=True)
        feature_ids = feature_ids[counts > 1]
        feature_indices = lookup_indices(features.ravel(), feature_ids).reshape(
            features.shape
        ) % (len(feature_ids) + 1)
        sequences = _SequenceBatch(bounds[:-1], np.diff(bounds))
        observed = np.eye(3)[tags]
        observed_transitions = sequences.moves(observed)
        parameters = np.zeros(2 * len(feature_ids) + 9)
        unpack = lambda: (
            np.vstack([parameters[9:].reshape(-1, 2), [0, 0]]),
            parameters[:9].reshape(3, 3),
        )
        momentum = np.zeros_like(parameters)
        variance = np.zeros_like(parameters)
        for step in range(1, n_steps + 1):
            weights, transitions = unpack()
            expected, expected_transitions = sequences.marginals(
                _compute_emissions(weights, feature_indices), transitions
            )
            residuals = expected - observed
            feature_gradients = [
                sum(
                    np.bincount(row, residuals[:, tag], len(weights))
                    for row in feature_indices
                )[:-1]
                for tag in (BEGIN, INSIDE)
            ]
            gradient = np.concatenate(
                [
                    (expected_transitions - observed_transitions).ravel(),
                    np.stack(feature_gradients, axis=1).ravel(),
                ]
            )
            gradient += l2_penalty * parameters
            momentum += 0.2 * (gradient - momentum)
            variance += 0.1 * (gradient**2 - variance)
            parameters -= (
                0.25
                * momentum
                / (1 - 0.8**step)
                / (np.sqrt(variance / (1 - 0.9**step)) + 0.1)
            )
        weights, transitions = unpack()
        return cls(feature_ids, weights.astype(np.float32), transitions)

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag for each token."""
        return _compute_emissions(
            self.weights,
            lookup_indices(features.ravel(), self.features).reshape(features.shape),
        )

    def decode(self, emissions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags for each sequence using Viterbi decoding.

        A span of non-OUTSIDE tags can be on the best path only if it scores at least as high as tagging the whole
        span OUTSIDE. Prefix sums of an upper bound on that gain prune most tokens. Pruned tokens are tagged OUTSIDE
        and split the sequences into short segments, which are decoded as a batch.
        """
        relative_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_inner_score = relative_transitions[1:, 1:].max()
        boundary_score = (
            relative_transitions[OUTSIDE, 1:].max()
            + relative_transitions[1:, OUTSIDE].max()
            - max_inner_score
        )
        prefix_gains = np.concatenate(
            [
                [0],
                np.cumsum(
                    emissions[:, 1:].max(axis=1)
                    - emissions[:, OUTSIDE]
                    + max_inner_score
                ),
            ]
        )
        max_span_gain = (
            np.maximum.accumulate(prefix_gains[::-1])[::-1][1:]
            - np.minimum.accumulate(prefix_gains)[:-1]
        )
        candidates = np.flatnonzero(max_span_gain + boundary_score > -1e-6)
        starts = np.flatnonzero(
            (np.diff(candidates, prepend=-2) > 1) | np.isin(candidates, bounds)
        )
        tags = np.zeros(len(emissions), np.int8)
        segments = _SequenceBatch(starts, np.diff(starts, append=len(candidates)))
        tags[candidates] = segments.viterbi(emissions[candidates], self.transitions)
        return tags


def _compute_emissions(weights: np.ndarray, feature_indices: np.ndarray) -> np.ndarray:
    scores = np.zeros((feature_indices.shape[1], 3))
    scores[:, 1:] = sum(weights.take(row, axis=0) for row in feature_indices)
    return scores


class _SequenceBatch:
    """A batch of variable-length token sequences.

    `later_steps[p]` holds the index of the token at position `p + 1` in every sequence that is long enough.
    """

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        self.firsts = starts[order]
        lengths = lengths[order]
        self.lasts = self.firsts + lengths - 1
        n_active = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0)))
        self.later_steps = [
            self.firsts[:n] + position for position, n in enumerate(n_active, start=1)
        ]
        self.later = np.concatenate([np.empty(0, np.int64), *self.later_steps])

    def moves(self, tags: np.ndarray) -> np.ndarray:
        """Return the matrix of transition counts for one-hot `tags`."""
        return self._with_ends(tags[self.later - 1].T @ tags[self.later], tags)

    def marginals(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag probabilities and expected transition counts with the forward-backward algorithm."""
        normalize = lambda rows: rows / rows.sum(axis=1, keepdims=True)
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        exp_transitions = np.exp(transitions)
        forward = np.ones_like(exp_emissions)
        backward = np.ones_like(exp_emissions)
        forward[self.firsts] = normalize(
            exp_transitions[OUTSIDE] * exp_emissions[self.firsts]
        )
        for tokens in self.later_steps:
            forward[tokens] = normalize(
                forward[tokens - 1] @ exp_transitions * exp_emissions[tokens]
            )
        backward[self.lasts] = exp_transitions[:, OUTSIDE]
        for tokens in reversed(self.later_steps):
            backward[tokens - 1] = normalize(
                (backward[tokens] * exp_emissions[tokens]) @ exp_transitions.T
            )
        prefix_scores = forward[self.later - 1]
        suffix_scores = (backward * exp_emissions)[self.later]
        normalizers = (prefix_scores @ exp_transitions * suffix_scores).sum(
            axis=1, keepdims=True
        )
        tag_probs = normalize(forward * backward)
        return tag_probs, self._with_ends(
            exp_transitions * ((prefix_scores / normalizers).T @ suffix_scores),
            tag_probs,
        )

    def viterbi(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return each token's tag on the highest-scoring path, breaking ties by lowest tag index."""
        path_scores = emissions.copy()
        backpointers = np.zeros(emissions.shape, np.int8)
        path_scores[self.firsts] += transitions[OUTSIDE]
        for tokens in self.later_steps:
            candidate_scores = path_scores[tokens - 1][:, :, None] + transitions
            backpointers[tokens] = candidate_scores.argmax(axis=1)
            path_scores[tokens] += candidate_scores.max(axis=1)
        tags = np.zeros(len(emissions), np.int8)
        tags[self.lasts] = (path_scores[self.lasts] + transitions[:, OUTSIDE]).argmax(
            axis=1
        )
        for tokens in reversed(self.later_steps):
            tags[tokens - 1] = backpointers[tokens, tags[tokens]]
        return tags

    def _with_ends(self, transition_counts: np.ndarray, tags: np.ndarray) -> np.ndarray:
        transition_counts[OUTSIDE] += tags[self.firsts].sum(axis=0)
        transition_counts[:, OUTSIDE] += tags[self.lasts].sum(axis=0)
        return transition_counts
