"""The forward-backward algorithm for summing over all segmentations of words into vocabulary pieces."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from foresift.llm.arrays import from_blobs, run_offsets

WORD_START = ord(" ")


class PieceTrie:
    """A byte-level trie of pieces. They must include every single byte and contain ``WORD_START`` only at the start."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.n_pieces = len(pieces)
        self.following = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        for prefix in prefixes[1:]:
            self.following[states[prefix[:-1]], prefix[-1]] = states[prefix]
        self.piece = np.full(len(states), -1, np.int32)
        self.piece[[states[piece] for piece in pieces]] = np.arange(len(pieces))


class Lattice:
    """A segmentation lattice over a batch of words, with an edge from ``starts`` to ``ends`` per piece occurrence.

    Positions that no edge crosses split the lattice into independent segments. All segments are processed together, one
    byte per step, so the number of steps is the length of the longest segment.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        data, offsets = from_blobs(words)
        data = np.insert(data, offsets, WORD_START)
        self.word_offsets = offsets + np.arange(len(offsets))
        self.size = len(data) - 1
        starts = np.arange(self.size, dtype=np.int32)
        states = trie.following[0, data[:-1]]
        max_ends = starts.copy()
        edges = []
        while len(starts):
            length = len(edges) + 1
            piece_ids = trie.piece[states]
            matched = np.flatnonzero(piece_ids >= 0)
            edges.append(
                (starts[matched], starts[matched] + length, piece_ids[matched])
            )
            max_ends[starts[matched]] = starts[matched] + length
            states = trie.following[states, data[starts + length]]
            starts = starts[states > 0]
            states = states[states > 0]
        self.starts, self.ends, self.pieces = map(np.concatenate, zip(*edges))
        is_segment_end = np.maximum.accumulate(max_ends) == np.arange(1, self.size + 1)
        self.cuts = np.concatenate([[0], np.flatnonzero(is_segment_end) + 1])
        segment_idx = (np.cumsum(is_segment_end) - is_segment_end)[self.starts]
        self._opening, self._closing = (
            self.cuts[segment_idx],
            self.cuts[segment_idx + 1],
        )
        self._before = np.where(self.starts == self._opening, 0, self.starts)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute log-likelihoods of shape (words, models) from log-probabilities of shape (pieces, models)."""
        forward = self._forward(log_probabilities, self.pieces)
        return np.add.reduceat(
            forward[self.cuts[1:]], np.searchsorted(self.cuts, self.word_offsets[:-1])
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, model_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece per model, given one model id and one weight for each word."""
        word_idx = np.repeat(np.arange(len(model_ids)), np.diff(self.word_offsets))[
            self.starts
        ]
        score_idx = self.pieces * log_probabilities.shape[1] + model_ids[word_idx]
        scores = log_probabilities.ravel()
        end_nodes = np.where(self.ends == self._closing, self.size, self.ends)
        forward = self._forward(scores, score_idx)
        backward = self._sweep(
            end_nodes, self.starts, self._closing - self.starts, scores, score_idx
        )
        posterior = np.exp(
            forward[self._before]
            + scores[score_idx]
            + backward[end_nodes]
            - forward[self._closing]
        )
        return np.bincount(
            score_idx, posterior * weights[word_idx], len(scores)
        ).reshape(log_probabilities.shape)

    def _forward(self, scores: np.ndarray, score_idx: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._before, self.ends, self.ends - self._opening, scores, score_idx
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
        scores: np.ndarray,
        score_idx: np.ndarray,
    ) -> np.ndarray:
        """Return the log-sum-exp over all paths to each node. Nodes with no incoming edge get 0, the empty path."""
        order = np.argsort(steps * (self.size + 1) + targets)
        sources = sources[order]
        targets = targets[order]
        score_idx = score_idx[order]
        path_scores = np.zeros((self.size + 1, *scores.shape[1:]))
        for start, end in pairwise(run_offsets(steps[order])):
            target_offsets = run_offsets(targets[start:end])[:-1]
            terms = path_scores.take(sources[start:end], axis=0) + scores.take(
                score_idx[start:end], axis=0
            )
            path_scores[targets[start + target_offsets]] = np.logaddexp.reduceat(
                terms, target_offsets
            )
        return path_scores
