"""A run-length Burrows-Wheeler (BWT) index with suffix samples at run boundaries (Gagie, Navarro and Prezza, 2018).

Matching statistics are computed from right to left, following Boucher et al. (2021). A match is extended while the BWT
symbol equals the next pattern byte. On a mismatch, the search jumps to the previous or next run of that byte, whichever
has the sample with the longer common prefix.
"""

import numpy as np
import pyarrow as pa

from foresift.llm.arrays import changes, sliding_uint64, from_blobs, run_offsets
from foresift.llm.ranked_bits import RankedBits

# Sentinel bytes that never occur in valid UTF-8.
STRING_END, SECTION_END = 0xFE, 0xFF


def build_suffix_array(text: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """Build a suffix array sorted by section and then lexicographically, using prefix doubling on tied suffixes."""
    prefix_len = min((64 - int(sections[-1]).bit_length()) // 8, 7)
    keys = (
        sliding_uint64(text, ">")[:-1] >> 64 - 8 * prefix_len
        | sections.astype(np.uint64) << 8 * prefix_len
    )
    suffix_array = np.arange(len(text), dtype=np.int32)
    ranks = np.zeros(len(text), np.int32)
    tied = suffix_array.copy()
    while len(tied):
        order = np.argsort(keys)
        suffixes = suffix_array[tied][order]
        is_group_start = changes(keys[order])
        suffix_array[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes].astype(np.int64) << 32 | ranks[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array


class RunLengthIndex:
    """An index of byte strings partitioned by ascending ``sections`` ids. Each pattern is matched in one section."""

    def __init__(self, strings: pa.Array, sections: np.ndarray) -> None:
        data, offsets = from_blobs(strings)
        text = np.insert(
            data,
            offsets[1:],
            np.where(np.append(changes(sections)[1:], True), SECTION_END, STRING_END),
        )
        sections = np.repeat(sections.astype(np.int32), np.diff(offsets) + 1)
        suffix_array = build_suffix_array(text, sections)
        bwt = sections << 8 | text[suffix_array - 1]

        self._text = sliding_uint64(text)
        self._run_ends = RankedBits.of(changes(bwt)[1:])
        self._rows = run_offsets(bwt)
        self._symbols = bwt[self._rows[:-1]]
        self._first_samples, self._last_samples = (
            suffix_array[self._rows[:-1]],
            suffix_array[self._rows[1:] - 1],
        )
        self._by_symbol = np.sort(
            self._symbols.astype(np.int64) << 32 | np.arange(self.n_runs)
        )
        runs = self._by_symbol & 0xFFFFFFFF
        lengths = np.diff(self._rows)[runs]
        # The LF mapping shifts every row in a run by the same offset.
        self._moves = np.zeros(self.n_runs, np.int32)
        self._moves[runs] = np.cumsum(lengths) - lengths - self._rows[runs]

    @property
    def n_runs(self) -> int:
        """The number of BWT runs, which does not grow with repeated content."""
        return len(self._symbols)

    def matching_statistics(
        self, patterns: pa.Array, sections: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each pattern position, within that pattern's section."""
        data, offsets = from_blobs(patterns)
        words = sliding_uint64(data)
        statistics = np.zeros(len(data), np.int32)
        longest_first = np.argsort(-np.diff(offsets))
        sizes = np.diff(offsets)[longest_first]
        ends = offsets[1:][longest_first]
        sections = sections[longest_first]
        rows = np.zeros(len(sizes), np.int64)
        lengths = np.zeros(len(sizes), np.int64)
        for step, n_active in enumerate(
            np.searchsorted(-sizes, -np.arange(sizes.max(initial=0))), 1
        ):
            rows = rows[:n_active]
            lengths = lengths[:n_active]
            pos = ends[:n_active] - step
            symbols = sections[:n_active] << 8 | data[pos]
            runs = self._run_ends.rank(rows)
            mismatched = np.flatnonzero(self._symbols[runs] != symbols)
            if len(mismatched):
                runs[mismatched], rows[mismatched], lengths[mismatched] = self._jump(
                    symbols[mismatched],
                    runs[mismatched],
                    words,
                    pos[mismatched] + 1,
                    lengths[mismatched],
                )
            rows += self._moves[runs]
            lengths += 1
            statistics[pos] = lengths
        return statistics

    def _jump(
        self,
        symbols: np.ndarray,
        runs: np.ndarray,
        words: np.ndarray,
        pos: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select the previous or next run of each symbol, whichever preserves the longer match.

        Returns the run, its closest row, and the remaining match length, which is -1 if the symbol has no run.
        """
        insert_idx = self._by_symbol.searchsorted(symbols << 32 | runs)
        prev_runs, next_runs = (
            self._by_symbol.take([insert_idx - 1, insert_idx], mode="clip") & 0xFFFFFFFF
        )
        prev_lcp, next_lcp = (
            self._agreement(
                samples[run_idx],
                words,
                pos,
                np.where(self._symbols[run_idx] == symbols, lengths, -1),
            )
            for run_idx, samples in (
                (prev_runs, self._last_samples),
                (next_runs, self._first_samples),
            )
        )
        rows = np.where(
            prev_lcp > next_lcp, self._rows[prev_runs + 1] - 1, self._rows[next_runs]
        )
        return (
            np.where(prev_lcp > next_lcp, prev_runs, next_runs),
            rows,
            np.maximum(prev_lcp, next_lcp),
        )

    def _agreement(
        self,
        samples: np.ndarray,
        words: np.ndarray,
        pos: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return the common prefix length of the text at ``samples`` and the patterns at ``pos``, up to ``limits``."""
        lcp = np.zeros_like(limits)
        active = np.flatnonzero(limits > 0)
        offset = 0
        while len(active):
            diff_bits = (
                self._text[samples[active] + offset] ^ words[pos[active] + offset]
            )
            lcp[active] += np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
            offset += 8
            active = active[(diff_bits == 0) & (limits[active] > offset)]
        return np.minimum(lcp, limits)
