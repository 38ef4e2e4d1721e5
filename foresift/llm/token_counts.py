"""Count tokens per text without a shuffle, using an Arrow function that returns only lengths.

Long texts are split at safe boundaries: spaces at which the tokenizer always starts a new token, so that the counts
of the parts are additive. The parts form batches of roughly equal byte size, even when text lengths are skewed. The
same boundaries split a batch into words, and only distinct, uncached words are passed to the library's batch encoder.
"""

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from foresift.llm.arrays import from_blobs, chunk_ranges, sums, to_blobs
from foresift.llm.documents import document_id, sanitized_text
from foresift.llm.tasks import CHUNK_BYTES, cache_per_worker
from foresift.llm.tokenizer import ENCODINGS_PER_CALL
from foresift.llm.words import WordCache

_PROBE_TEXT = " It's one,  Two.\tOr \r\n3 WORDS!! of the Élan? été 's 1.5 ( x ) "

BatchEncoder = Callable[[list[str]], list[list[int]]]


def _load_batch_encoder(suffix: str, content: bytes) -> tuple[BatchEncoder, list[str]]:
    """Load a vocabulary file and return its batch encoder and the tokens that might span a space."""
    if suffix == ".model":
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = (
            piece.replace("▁", " ")
            for piece in map(model.id_to_piece, range(model.get_piece_size()))
        )
        return lambda texts: model.encode(texts, num_threads=1), [
            piece for piece in pieces if " " in piece.lstrip()
        ]
    # Disable parallelism by default because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return (
        lambda texts: [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        added_tokens,
    )


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return the positions of the spaces in UTF-8 ``data`` that follow a visible character.

    All non-ASCII whitespace lies in U+0080-U+00BF or U+1000-U+3FFF, so spaces after those characters are excluded.
    """
    spaces = np.flatnonzero(data[3:] == 0x20) + 3
    prev1, prev2, prev3 = (data[spaces - lag] for lag in (1, 2, 3))
    return spaces[
        (prev1 > 0x20)
        & (prev1 != 0x7F)
        & (prev2 != 0xC2)
        & ((prev3 < 0xE1) | (prev3 > 0xE3))
    ]


class TokenCounter:
    """Counts tokens in batches of about ``batch_bytes``, matching the counts of the tokenizer library.

    A probe text determines whether a part must keep its leading space or drop it because the tokenizer adds its own.
    If neither option preserves the tokenization, texts are encoded without splitting.
    """

    def __init__(
        self, suffix: str, content: bytes, batch_bytes: int = CHUNK_BYTES
    ) -> None:
        self._encode, spanning_tokens = _load_batch_encoder(suffix, content)
        self._batch_bytes, self._cache = batch_bytes, WordCache(self._packed_lengths)
        probe = " and ".join([*spanning_tokens, _PROBE_TEXT])
        for self._drops_space in (False, True, None):
            words, _ = self._words(pa.array([probe]))
            if [list(chain(*self._encode(words.to_pylist())))] == self._encode([probe]):
                break

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        data = from_blobs(texts)[0]
        size = self._batch_bytes
        split_points = [
            i + pos
            for i in range(size, len(data), size)
            for pos in find_safe_split_points(data[i : i + size])[:1]
        ]
        parts, part_offsets = self._split(texts, np.array(split_points, np.int64))
        counts = np.zeros(len(parts), np.int64)
        for start, end in chunk_ranges(from_blobs(parts)[1], size):
            counts[start:end] = self._count_batch(parts[start:end])
        return sums(counts, part_offsets)

    def _split(
        self, texts: pa.Array, spaces: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Split texts at ``spaces``, except at their first or last byte. Return the parts and per-text offsets."""
        data, offsets = from_blobs(texts)
        text_idx = offsets.searchsorted(spaces, "right") - 1
        is_interior = (spaces > offsets[text_idx]) & (
            spaces + 1 < offsets[text_idx + 1]
        )
        spaces = spaces[is_interior & (self._drops_space is not None)]
        n_prior_splits = spaces.searchsorted(offsets)
        bounds = np.insert(spaces, n_prior_splits, offsets)
        if self._drops_space:
            data = np.delete(data, spaces)
            bounds = bounds - spaces.searchsorted(bounds)
        return to_blobs(data, bounds, pa.string()), n_prior_splits + np.arange(
            len(offsets)
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return self._split(texts, find_safe_split_points(from_blobs(texts)[0]))

    def _count_batch(self, parts: pa.Array) -> np.ndarray:
        words, word_offsets = self._words(parts)
        encoded = words.dictionary_encode()
        lengths, _ = from_blobs(self._cache(encoded.dictionary), "<u4")
        return sums(lengths[encoded.indices.to_numpy()], word_offsets)

    def _packed_lengths(self, words: list[str]) -> list[bytes]:
        batches = (
            words[i : i + ENCODINGS_PER_CALL]
            for i in range(0, len(words), ENCODINGS_PER_CALL)
        )
        return [
            len(ids).to_bytes(4, "little")
            for batch in batches
            for ids in self._encode(batch)
        ]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 2048,
    batch_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``).

    ``tokenizer_path`` is a ``.json`` file of the tokenizers library or a SentencePiece ``.model``, and is read on the
    driver. No special tokens are added, and any that appear in a text get the library's default handling. Texts are
    never truncated or padded. A null text is treated as empty and has no tokens. Every input row produces an output
    row, including duplicates and rows with a null id. Other columns are ignored. Empty input returns no rows.
    """
    path = Path(tokenizer_path)
    if path.suffix not in (".json", ".model") or batch_bytes < 1:
        raise ValueError(
            "Counting needs a .json or .model vocabulary, and batches of at least one byte."
        )
    get_counter = cache_per_worker(
        docs.sparkSession, TokenCounter, path.suffix, path.read_bytes(), batch_bytes
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes = np.diff(from_blobs(batch["text"])[1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "n_tokens": get_counter()(batch["text"]),
                }
            )

    counts = docs.select(document_id(), sanitized_text()).mapInArrow(
        count_partition, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)
