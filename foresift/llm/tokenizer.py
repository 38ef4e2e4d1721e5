"""Encode texts as token ids using a vocabulary file of the ``tokenizers`` library."""

import os
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from foresift.llm.arrays import from_blobs, sums, to_blobs
from foresift.llm.tasks import cache_per_worker
from foresift.llm.words import Tokens, WordCache, split_words

# Each encoding takes about 1 KB, so the batch size is capped to bound memory use.
ENCODINGS_PER_CALL = 2048
_PUNCTUATION = b'.,;:!?)"#$%&*'
_PROBE_TEXT = (
    " It's one,  Two.\tOr\r\n3 WORDS!! a.b c:d) Élan? e;f g\" h#$ i% j&k l* 1.5 m,'s "
)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def _normalize_word_forms(texts: pa.Array) -> pa.Array:
    """Lowercase word-initial capitals and insert a space between an ASCII letter and the punctuation after it."""
    data, offsets = from_blobs(texts)
    data = data.copy()
    data[1:] |= ((data[:-1] <= ord(" ")) & (data[1:] - ord("A") < 26)).view(
        np.uint8
    ) << 5
    is_punct = bytes(byte in _PUNCTUATION for byte in range(256))
    before_punct = np.flatnonzero(
        np.frombuffer(data[1:].tobytes().translate(is_punct), bool)
    )
    insert_idx = before_punct[(data[before_punct] | 32) - ord("a") < 26] + 1
    return to_blobs(
        np.insert(data, insert_idx, ord(" ")),
        offsets + insert_idx.searchsorted(offsets),
        pa.string(),
    )


class Encoder:
    """Encodes whole texts without adding special tokens.

    Many tokenizers ignore case and whitespace and split words from punctuation. If a probe text confirms that this one
    does, words are normalized and cached, so that variants of the same word are encoded only once.
    """

    def __init__(self, definition: str) -> None:
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [_PROBE_TEXT, *added_tokens, *map(str.capitalize, added_tokens)]
        )
        encoded_text, *encoded_words = self._encode(
            [probe, *_normalize_word_forms(pa.array([probe]))[0].as_py().split()]
        )
        self._cache = (
            WordCache(self._encode) if encoded_text == b"".join(encoded_words) else None
        )

    @property
    def vocabulary_size(self) -> int:
        """The number of distinct token ids."""
        return self._tokenizer.get_vocab_size()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their per-text offsets."""
        units = self._units(texts)
        ids, offsets = from_blobs(units.vocabulary.take(units.codes), np.uint32)
        return ids, offsets[units.offsets]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        units = self._units(texts)
        return sums(
            np.diff(from_blobs(units.vocabulary, np.uint32)[1])[units.codes],
            units.offsets,
        )

    def _units(self, texts: pa.Array) -> Tokens:
        """Encode texts as packed ids: one entry per word, or one per text if the tokenizer is whitespace-sensitive."""
        if self._cache is None:
            packed_ids = pa.array(self._encode(texts.to_pylist()), pa.binary())
            return Tokens(np.arange(len(texts)), packed_ids, np.arange(len(texts) + 1))
        words = split_words(_normalize_word_forms(texts))
        return Tokens(words.codes, self._cache(words.vocabulary), words.offsets)

    def _encode(self, strings: list[str]) -> list[bytes]:
        batches = (
            strings[i : i + ENCODINGS_PER_CALL]
            for i in range(0, len(strings), ENCODINGS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        return [
            array("I", enc.ids).tobytes()
            for batch in batches
            for enc in encode(batch, add_special_tokens=False)
        ]


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Return a getter for a per-worker :class:`Encoder`. The file is read on the driver; executors need no copy."""
    return cache_per_worker(spark, Encoder, Path(path).read_text(encoding="utf-8"))
