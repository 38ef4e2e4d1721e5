"""A bit vector with constant-time rank queries."""

from dataclasses import dataclass

import numpy as np

WORDS_PER_BLOCK = 1024


@dataclass(frozen=True)
class RankedBits:
    """Bits packed into 64-bit ``words``, with an absolute rank per block and a block-relative rank per word."""

    words: np.ndarray
    before_block: np.ndarray
    before_word: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "RankedBits":
        """Pack a boolean array, padding by at least one bit so that rank is also defined at ``len(bits)``."""
        words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(words)
        ranks = np.cumsum(popcounts, dtype="<i8") - popcounts
        block_ranks = ranks[::WORDS_PER_BLOCK].copy()
        return cls(
            words,
            block_ranks,
            (ranks - block_ranks[np.arange(len(words)) // WORDS_PER_BLOCK]).astype(
                "<u2"
            ),
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        low_bits = (
            self.words[word_idx]
            & (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        )
        return (
            self.before_block[word_idx // WORDS_PER_BLOCK]
            + self.before_word[word_idx]
            + np.bitwise_count(low_bits)
        )

    def between(self, start: int, end: int) -> np.ndarray:
        """Return the bits in ``[start, end)`` as booleans."""
        bits = np.unpackbits(
            self.words.view(np.uint8)[start // 8 : end // 8 + 1], bitorder="little"
        )
        return bits[start % 8 :][: end - start].view(bool)
