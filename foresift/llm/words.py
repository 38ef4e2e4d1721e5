"""Vectorized word splitting and shingling for batches of texts."""

import re
import string
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from foresift.llm.arrays import (
    GOLDEN_RATIO_64,
    from_blobs,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    to_blobs,
)

WHITESPACE = string.whitespace
ASCII_NON_LETTERS = "".join(chr(code) for code in range(128) if not chr(code).isalpha())
ASCII_NON_ALPHANUMERICS = "".join(
    chr(code) for code in range(128) if not chr(code).isalnum()
)
# Unicode character name prefixes of the scripts that do not separate words with spaces.
UNSPACED_SCRIPTS = (
    "CJK",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)
_NON_LATIN_RE = re.compile("[^\0-\x7fÀ-ÖØ-öø-ɏ]+")
CACHE_BYTES = 100_000_000
CACHE_ENTRY_BYTES = 130


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded token sequences: ``codes`` index into ``vocabulary``, and ``offsets`` index into ``codes``."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> "Tokens":
        """Dictionary-encode ``tokens``."""
        encoded = tokens.dictionary_encode()
        return cls(encoded.indices.to_numpy(), encoded.dictionary, offsets)


def split_words(texts: pa.Array, separators: str = WHITESPACE) -> Tokens:
    """Split each text into non-empty words on any of the ASCII ``separators``."""
    data, offsets = from_blobs(texts)
    is_word_byte = bytes(chr(code) not in separators for code in range(256))
    in_word = np.frombuffer(data.tobytes().translate(is_word_byte), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = np.frombuffer(
        data.tobytes().translate(None, separators.encode()), np.uint8
    )
    return Tokens.of(
        to_blobs(word_bytes, lengths_to_offsets(ends - starts + 1), pa.string()),
        np.searchsorted(starts, offsets),
    )


class _LazyTranslationTable(dict):
    """A lazily populated table for ``str.translate``."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if unicodedata.category(char)[0] not in "LMN":
            return self.setdefault(code, "" if char == "\N{SOFT HYPHEN}" else " ")
        return self.setdefault(
            code,
            (
                f" {char} "
                if unicodedata.name(char, "").startswith(UNSPACED_SCRIPTS)
                else char
            ),
        )


def unicode_words(texts: pa.Array) -> Tokens:
    """Split texts into runs of Unicode letters, marks and numerals. In unspaced scripts, each character is a word."""
    table = _LazyTranslationTable()
    segmented = [
        _NON_LATIN_RE.sub(lambda match: match[0].translate(table), text)
        for text in texts.to_pylist()
    ]
    return split_words(pa.array(segmented, pa.string()), ASCII_NON_ALPHANUMERICS)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def shingle_hashes(words: Tokens, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word shingles and per-text offsets. A shorter non-empty text is one shingle."""
    n_words = np.diff(words.offsets)
    padded = np.zeros(len(words.codes) + size * (len(n_words) + 1), np.uint64)
    padded[np.arange(len(words.codes)) + size * owners(words.offsets)] = hash_strings(
        words.vocabulary
    )[words.codes]
    rolling_hashes = np.zeros(len(padded) - size, np.uint64)
    for i in range(size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[i : i + len(rolling_hashes)]
    n_shingles = np.maximum(n_words - size + 1, n_words > 0)
    starts = words.offsets[:-1] + size * np.arange(len(n_words))
    return mix64(rolling_hashes[concat_ranges(starts, n_shingles)]), lengths_to_offsets(
        n_shingles
    )


class WordCache:
    """Memoizes an expensive word-to-bytes function until full. Frequent words appear early, so they get cached."""

    def __init__(self, compute: Callable[[list[str]], list[bytes]]) -> None:
        self._compute = compute
        self._known: dict[str, bytes] = {}
        self._room = CACHE_BYTES

    def __call__(self, vocabulary: pa.Array) -> pa.Array:
        """Return the value for each distinct word in ``vocabulary``, computing only the cache misses."""
        words = vocabulary.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self._known.get, words))
        miss_idx = [i for i, value in enumerate(values) if value is None]
        new_words = [words[i] for i in miss_idx]
        new_values = self._compute(new_words) if new_words else []
        for i, value in zip(miss_idx, new_values):
            values[i] = value
        if self._room > 0:
            self._known.update(zip(new_words, new_values))
            self._room -= (
                sum(map(len, new_words))
                + sum(map(len, new_values))
                + CACHE_ENTRY_BYTES * len(new_words)
            )
        return pa.array(values, pa.binary())
