"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Level 0 stores the lowest chunk of bits of every value. Each higher level stores the next chunk of only the values that
need more bits. A continuation bitmap per level marks those values, and a rank query gives their next-level position.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from foresift.llm.ranked_bits import WORDS_PER_BLOCK, RankedBits

# Chunk width in bits -> storage dtype. 4-bit chunks are packed two per byte, low nibble first.
CHUNK_TYPES = {4: "u1", 8: "u1", 16: "<u2"}
# Cost of one continuation bit, including the amortised rank directory overhead.
CONTINUATION_BITS = 1.25


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimise the encoded size of the values, lowest level first."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    step = min(CHUNK_TYPES)
    best: dict[int, tuple[float, list[int]]] = {}
    for shift in reversed(range(0, max_bits, step)):
        count = np.count_nonzero(values >= 1 << shift) if shift else len(values)
        candidates = []
        for width in CHUNK_TYPES:
            bits, widths = best.get(shift + width, (0, []))
            candidates.append(
                (
                    count * (width + CONTINUATION_BITS * bool(widths)) + bits,
                    [width, *widths],
                )
            )
        best[shift] = min(candidates)
    return best[0][1]


@dataclass(frozen=True)
class Level:
    """One level of ``count`` chunks of ``width`` bits. ``more`` is the continuation bitmap, None on the last level."""

    width: int
    count: int
    chunks: np.ndarray
    more: RankedBits | None

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the chunk at each position."""
        chunks = (
            self.chunks[positions >> 1] >> (positions & 1) * 4 & 15
            if self.width == 4
            else self.chunks[positions]
        )
        return chunks.astype(np.uint32)

    def between(self, start: int, end: int) -> np.ndarray:
        """Return the chunks in the range ``[start, end)``."""
        if self.width > 4:
            return self.chunks[start:end].astype(np.uint32)
        packed = self.chunks[start // 2 : end // 2 + 1]
        return (
            np.stack([packed & 15, packed >> 4], axis=1)
            .ravel()[start % 2 :][: end - start]
            .astype(np.uint32)
        )


class ArrayReader:
    """Sequential zero-copy reader of 8-byte-aligned arrays in a buffer."""

    def __init__(self, buffer) -> None:
        self._buffer, self._at = buffer, 0

    def take(self, dtype: str, count: int) -> np.ndarray:
        """Read the next array and advance past its padding."""
        values = np.frombuffer(self._buffer, dtype, count, self._at)
        self._at += values.nbytes + -values.nbytes % 8
        return values


@dataclass(frozen=True)
class AddressableCodes:
    """A compressed sequence of unsigned 32-bit integers with random access."""

    levels: list[Level]

    @classmethod
    def encode(cls, values: np.ndarray) -> "AddressableCodes":
        """Encode the values into levels using the optimal chunk widths."""
        levels = []
        for width in optimal_chunk_widths(values):
            chunks = values.astype(CHUNK_TYPES[width])
            if width == 4:
                chunks = np.pad(chunks & 15, (0, len(chunks) % 2))
                chunks = chunks[::2] | chunks[1::2] << 4
            has_more = values >= 1 << width
            levels.append(
                Level(
                    width,
                    len(values),
                    chunks,
                    RankedBits.of(has_more) if has_more.any() else None,
                )
            )
            values = values[np.flatnonzero(has_more)] >> width
        return cls(levels)

    def __len__(self) -> int:
        return self.levels[0].count

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at the given positions. Each costs one chunk read and one rank query per level it spans."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError(f"Positions must lie between 0 and {len(self) - 1}.")
        values = np.zeros(len(positions), np.uint32)
        pending = np.arange(len(positions))
        shift = 0
        for level in self.levels:
            values[pending] |= level.at(positions) << shift
            if level.more:
                has_more = level.more.at(positions)
                pending = pending[has_more]
                positions = level.more.rank(positions[has_more])
                shift = shift + level.width
        return values

    def between(self, start: int, end: int) -> np.ndarray:
        """Decode the values in ``[start, end)``, which maps to a contiguous range on every level."""
        level, *higher_levels = self.levels
        values = level.between(start, end)
        if higher_levels:
            high_bits = AddressableCodes(higher_levels).between(
                *level.more.rank(np.array([start, end]))
            )
            values[np.flatnonzero(level.more.between(start, end))] |= (
                high_bits << level.width
            )
        return values

    def arrays(self) -> Iterator[np.ndarray]:
        """Yield the arrays to serialise: level count, then each level's width, count, chunks, bitmap and directory."""
        yield np.array([len(self.levels)], "<i8")
        for level in self.levels:
            yield from (np.array([level.width, level.count], "<i8"), level.chunks)
            if level.more:
                yield from (
                    level.more.words,
                    level.more.before_block,
                    level.more.before_word,
                )

    @classmethod
    def read(cls, reader: ArrayReader) -> "AddressableCodes":
        """Deserialise the output of :meth:`arrays` as a zero-copy view."""
        levels, [n_levels] = [], reader.take("<i8", 1)
        for level_no in range(1, n_levels + 1):
            width, count = reader.take("<i8", 2).tolist()
            chunks = reader.take(
                CHUNK_TYPES[width], (count + 1) // 2 if width == 4 else count
            )
            n_words = count // 64 + 1
            bitmap_layout = (
                ("<u8", n_words),
                ("<i8", -(-n_words // WORDS_PER_BLOCK)),
                ("<u2", n_words),
            )
            bitmap = (
                RankedBits(*(reader.take(*spec) for spec in bitmap_layout))
                if level_no < n_levels
                else None
            )
            levels.append(Level(width, count, chunks, bitmap))
        return cls(levels)
