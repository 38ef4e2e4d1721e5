"""A Jaccard join of two bounded collections of sets: index one in a prefix tree and probe it with the other."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from foresift.llm.arrays import lengths_to_offsets, owners

# Maximum number of cells in the token-by-probe membership matrix.
MAX_CELLS = 1 << 25
# Penalty weight for a token that two sets must not share, large enough to outweigh any overlap.
FORBIDDEN = -(2.0**36)


@dataclass(frozen=True)
class TokenSet:
    """A set of ``size`` elements, encoded as ascending ``tokens``.

    ``weights`` gives the number of elements each token represents. The remaining elements are unique to this set.
    """

    size: int
    tokens: np.ndarray
    weights: np.ndarray


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = left[:length] != right[:length]
    return int(mismatches.argmax()) if mismatches.any() else length


class PrefixTree:
    """A path-compressed trie. Its leaves are the sets in lexicographic ``order``, and a node is a range of leaves."""

    def __init__(self, sets: Sequence[TokenSet]) -> None:
        self.order = sorted(
            range(len(sets)),
            key=lambda index: sets[index].tokens.astype(">i8").tobytes(),
        )
        leaves = [sets[index] for index in self.order]
        self._tokens, codes = np.unique(
            np.concatenate([leaf.tokens for leaf in leaves]), return_inverse=True
        )
        self._weights = np.zeros(len(self._tokens))
        self._weights[codes] = np.concatenate([leaf.weights for leaf in leaves])
        self._paths = [
            codes[start:end]
            for start, end in pairwise(
                lengths_to_offsets([len(leaf.tokens) for leaf in leaves])
            )
        ]
        self._forks = np.array(
            [
                _common_prefix_length(*neighbours)
                for neighbours in pairwise(self._paths)
            ],
            int,
        )
        self._sizes = np.array([leaf.size for leaf in leaves])
        self._lengths = np.array([leaf.weights.sum() for leaf in leaves])

    def join(
        self,
        probes: Sequence[TokenSet],
        percent: int,
        first_token: int,
        only_later: bool = False,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, probe indices) for pairs with a Jaccard similarity of at least ``percent`` percent.

        Pairs that share a token less than ``first_token`` are excluded. Use ``only_later`` for a self-join: the probes
        must be the tree's own sets in its ``order``, and each pair is reported once.
        """
        weights = np.where(self._tokens < first_token, FORBIDDEN, self._weights)
        batch_size = max(MAX_CELLS // len(self._tokens), 1)
        for start in range(0, len(probes), batch_size):
            probe_indices = np.arange(start, min(start + batch_size, len(probes)))
            leaf_limits = (
                probe_indices
                if only_later
                else np.full(len(probe_indices), len(self.order))
            )
            for leaf, matches in self._walk(
                probes[start : start + batch_size], leaf_limits, weights, percent
            ):
                yield self.order[leaf], start + matches

    def _walk(
        self,
        probes: Sequence[TokenSet],
        leaf_limits: np.ndarray,
        weights: np.ndarray,
        percent: int,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the trie depth-first, comparing each probe with the leaves before its index in ``leaf_limits``.

        The overlap along an edge is computed once and reused for all leaves below it.
        """
        offsets = lengths_to_offsets([len(probe.tokens) for probe in probes])
        tokens = np.concatenate([probe.tokens for probe in probes])
        codes = self._tokens.searchsorted(tokens)
        in_tree = self._tokens.take(codes, mode="clip") == tokens
        probe_indices = owners(offsets)[in_tree]
        codes = codes[in_tree]
        membership = np.zeros((len(self._tokens), len(probes)), bool)
        membership[codes, probe_indices] = True
        packed_keys = probe_indices << 32 | codes
        cum_weights = lengths_to_offsets(self._weights[codes])
        end_weights = cum_weights[
            packed_keys.searchsorted(np.arange(1, len(probes) + 1) << 32)
        ]
        sizes = np.array([probe.size for probe in probes])
        n_forbidden = np.count_nonzero(weights < 0)

        stack = [
            (0, len(self.order), 0, 0.0, np.arange(len(probes)), np.zeros(len(probes)))
        ]
        while stack:
            low, high, depth, prefix_weight, candidates, overlaps = stack.pop()
            path = self._paths[low]
            branch_depth = (
                self._forks[low : high - 1].min() if high - low > 1 else len(path)
            )
            # The forbidden tokens eliminate most probes, so split the edge after them to prune early.
            forbidden_end = path.searchsorted(n_forbidden)
            stop = (
                forbidden_end if depth < forbidden_end < branch_depth else branch_depth
            )
            edge = path[depth:stop]
            matches = (
                membership[edge][:, candidates]
                if 8 * len(candidates) > len(probes)
                else membership[edge[:, None], candidates]
            )
            overlaps, prefix_weight = (
                overlaps + weights[edge] @ matches,
                prefix_weight + self._weights[edge].sum(),
            )
            suffix_weights = (
                end_weights[candidates]
                - cum_weights[
                    packed_keys.searchsorted(
                        candidates << 32 | (path[stop - 1] + 1 if stop else 0)
                    )
                ]
            )
            max_overlaps = overlaps + np.minimum(
                suffix_weights, self._lengths[low:high].max() - prefix_weight
            )
            can_match = (100 + percent) * max_overlaps >= percent * (
                sizes[candidates] + self._sizes[low:high].min()
            )
            can_match &= leaf_limits[candidates] > low
            candidates, overlaps = candidates[can_match], overlaps[can_match]
            if len(candidates) and high - low == 1 and stop == branch_depth:
                yield low, candidates
            elif len(candidates):
                child_bounds = [
                    low,
                    *(low + 1 + np.flatnonzero(self._forks[low : high - 1] == stop)),
                    high,
                ]
                stack += [
                    (*bounds, stop, prefix_weight, candidates, overlaps)
                    for bounds in pairwise(child_bounds)
                ]
