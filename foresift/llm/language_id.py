"""Language identification using unigram models over a fixed vocabulary of word pieces.

Each language has its own probabilities for the same pieces, learned by expectation maximisation (Kudo, 2018). The
likelihood of a text sums over all its segmentations. Texts are lowercased, and ASCII digits and punctuation delimit
words like whitespace. No piece crosses a word boundary, so each distinct word is scored only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, lit, struct

from foresift.functions import constant
from foresift.llm.arrays import from_blobs, run_offsets, sums, to_blobs
from foresift.llm.documents import sanitized_text
from foresift.llm.segmentations import Lattice, PieceTrie
from foresift.llm.tasks import chunks, cache_per_worker, partial_sum_by_key
from foresift.llm.words import ASCII_NON_LETTERS, Tokens, WordCache, split_words
from foresift.sources.workspace import store

UNDETERMINED = "und"
# Bounds the model size (languages x pieces), because it is collected to the driver and broadcast.
MAX_LANGUAGES = 500
# Fraction of each language's probability mass that is spread uniformly over all pieces.
SMOOTHING = 1e-3
LATTICE_BYTES = 1 << 17


def read_pieces(path: str) -> list[bytes]:
    """Load a SentencePiece model's lowercase pieces, with the word marker as a space, and add all single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (
        model.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(model.get_piece_size())
    )
    valid_pieces = (
        p
        for p in pieces
        if p == p.lower() and set(p.removeprefix(" ")).isdisjoint(ASCII_NON_LETTERS)
    )
    return sorted(
        {piece.encode() for piece in valid_pieces}
        | {bytes([byte]) for byte in range(256)}
    )


def _words(texts: pa.Array) -> Tokens:
    return split_words(pc.utf8_lower(texts), ASCII_NON_LETTERS)


class _Scorer:
    def __init__(
        self, pieces: list[bytes], log_probabilities: np.ndarray, log_priors: np.ndarray
    ) -> None:
        self._trie = PieceTrie(pieces)
        self._log_probabilities = log_probabilities
        self._log_priors = log_priors
        self._cache = WordCache(self._word_scores)

    def _word_scores(self, words: list[str]) -> list[bytes]:
        batches = chunks([pa.record_batch({"word": words})], "word", LATTICE_BYTES)
        lattices = (Lattice(self._trie, batch["word"]) for batch in batches)
        scores = np.concatenate(
            [lattice.log_likelihoods(self._log_probabilities) for lattice in lattices]
        )
        blobs = to_blobs(
            scores.astype(np.float32).ravel(),
            np.arange(len(words) + 1) * scores.shape[1],
        )
        return blobs.to_numpy(zero_copy_only=False).tolist()

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return posterior probabilities with a row per text and a column per language.

        Words are not independent, so the log scores of an n-word text are divided by sqrt(n).
        """
        words = _words(texts)
        scores = from_blobs(self._cache(words.vocabulary), np.float32)[0].reshape(
            -1, len(self._log_priors)
        )
        log_joint = (
            np.stack(
                [sums(column[words.codes], words.offsets) for column in scores.T],
                axis=1,
            )
            + self._log_priors
        )
        log_joint /= np.sqrt(np.maximum(np.diff(words.offsets), 1))[:, None]
        return np.exp(log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True))


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model. ``log_probabilities`` has a row per piece and a column per language."""

    languages: list[str]
    pieces: list[bytes]
    log_probabilities: np.ndarray
    log_priors: np.ndarray

    def prediction(self, spark: SparkSession) -> Column:
        """Predict the language of the ``text`` column as a struct of ``lang_pred`` and its probability, ``score``.

        The result is ``UNDETERMINED`` with a score of 0 if the text has no letters or the model has no languages. Ties
        go to the language whose name sorts first.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        scorer = cache_per_worker(
            spark, _Scorer, self.pieces, self.log_probabilities, self.log_priors
        )
        labels = np.array([*self.languages, UNDETERMINED])

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            batches = chunks([pa.record_batch({"text": texts})])
            posteriors = np.concatenate(
                [scorer().posteriors(batch["text"]) for batch in batches]
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            predicted = labels[np.where(has_letter, posteriors.argmax(axis=1), -1)]
            return pa.StructArray.from_arrays(
                [predicted, posteriors.max(axis=1) * has_letter], ["lang_pred", "score"]
            )

        return predict(sanitized_text())


def _count_words(labelled: DataFrame, languages: list[str]) -> DataFrame:
    def count_chunk_words(chunk: pa.RecordBatch) -> pa.Table:
        words = _words(chunk["text"])
        keys = np.sort(
            np.repeat(chunk["language"].to_numpy() << 32, np.diff(words.offsets))
            | words.codes
        )
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        return pa.table(
            {
                "language": keys >> 32,
                "word": words.vocabulary.take(keys & 0xFFFFFFFF),
                "n": np.diff(runs),
            }
        )

    language_idx = array_position(constant(languages, "array<string>"), col("lang")) - 1
    partial_counts = labelled.select(language_idx.alias("language"), "text").mapInArrow(
        lambda batches: partial_sum_by_key(
            map(count_chunk_words, chunks(batches)), ["language", "word"]
        ),
        "language long, word string, n long",
    )
    return store(partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n")))


def train_language_model(
    docs: DataFrame,
    pieces: list[bytes],
    n_iterations: int = 3,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    The corpus is scanned once to count words. EM starts from uniform probabilities, and each of the ``n_iterations``
    reads only the distinct words. The model is broadcast, so more than ``max_languages`` labels raise ``ValueError``.
    """
    spark = docs.sparkSession
    labelled = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitized_text()
    )
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values.")
    word_counts = _count_words(labelled, list(doc_counts))
    trie = cache_per_worker(spark, PieceTrie, pieces)

    def run_em_step(log_probabilities: np.ndarray) -> np.ndarray:
        model_bc = spark.sparkContext.broadcast(log_probabilities)

        def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            expected = np.zeros_like(model_bc.value)
            for chunk in chunks(batches, "word", LATTICE_BYTES):
                lattice = Lattice(trie(), chunk["word"])
                expected += lattice.expected_counts(
                    model_bc.value, chunk["language"].to_numpy(), chunk["n"].to_numpy()
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(expected), "uses": expected[expected != 0]}
            )

        totals = (
            word_counts.mapInArrow(run_e_step, "cell long, uses double")
            .groupBy("cell")
            .sum("uses")
            .toArrow()
        )
        expected = np.zeros_like(log_probabilities)
        expected.flat[totals[0].to_numpy()] = totals[1].to_numpy()
        return np.log(
            (1 - SMOOTHING) * expected / np.maximum(expected.sum(axis=0), 1)
            + SMOOTHING / len(pieces)
        )

    log_probabilities = np.full((len(pieces), len(doc_counts)), -np.log(len(pieces)))
    for _ in range(n_iterations if doc_counts else 0):
        log_probabilities = run_em_step(log_probabilities)
    counts = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        list(doc_counts), pieces, log_probabilities, np.log(counts / counts.sum())
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows classified as one of the model's languages with at least ``min_score``, which must be positive."""
    return docs.filter(model.prediction(docs.sparkSession).score >= min_score)
