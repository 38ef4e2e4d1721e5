"""Test the forward algorithm against brute-force segmentation, and check prediction accuracy on held-out data."""

import numpy as np
import pyarrow as pa
import pytest

from foresift.llm.language_id import (
    SMOOTHING,
    filter_known_languages,
    read_pieces,
    train_language_model,
)
from foresift.llm.queries import PIECE_VOCABULARY, predicted_languages
from foresift.llm.segmentations import Lattice, PieceTrie
from foresift.llm.tokenizer import resolve_vocabulary_path
from tests.llm.conftest import make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, data_dir, read_pandas_table

PIECES = [b" ", b"a", b"b", b"c", b" a", b"ab", b"ba", b" aba", b"abab", b"bb"]


def iter_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in iter_segmentations(data[len(piece) :])
            )


def test_lattice_sums_over_all_segmentations():
    words = ["ababab", "c", "abbacab", "ba"]
    model_ids = np.array([0, 1, 1, 0])
    weights = np.array([1, 2, 3, 4])
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    likelihoods = []
    expected_counts = np.zeros_like(piece_probs)
    for word, model_id, weight in zip(words, model_ids, weights):
        paths = list(iter_segmentations(f" {word}".encode()))
        path_probs = np.array([piece_probs[path].prod(axis=0) for path in paths])
        likelihoods.append(path_probs.sum(axis=0))
        for path, path_prob in zip(paths, path_probs[:, model_id]):
            np.add.at(
                expected_counts[:, model_id],
                path,
                weight * path_prob / likelihoods[-1][model_id],
            )
    lattice = Lattice(PieceTrie(PIECES), pa.array(words))
    assert lattice.log_likelihoods(np.log(piece_probs)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(
        np.log(piece_probs), model_ids, weights
    ) == pytest.approx(expected_counts)


def test_held_out_accuracy(spark):
    predictions_pdf = predicted_languages(spark, data_dir("sf0.01")).toPandas()
    held_out_pdf = predictions_pdf.merge(
        read_pandas_table(data_dir("sf0.01"), "documents")
    ).query("held_out")
    assert 200 < len(held_out_pdf) < 300 and predictions_pdf.score.between(0, 1).all()
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.97


def test_handles_edge_case_rows(spark, corpus):
    languages = ["en", "de", "el"]
    docs_df = corpus(
        [
            (n, generate_text(n, 30, languages[n % 3]), languages[n % 3], "web")
            for n in range(30)
        ]
        + make_edge_case_rows()
    )
    model = train_language_model(
        docs_df, read_pieces(resolve_vocabulary_path(PIECE_VOCABULARY))
    )
    assert np.exp(model.log_probabilities).sum(axis=0) == pytest.approx(1)
    unseen_rows = [
        (1, generate_text(77, 8, "el").upper()),
        (2, generate_text(78, 8, "de")),
        (None, generate_text(79, 8)),
        (3, None),
        (4, "4 € 😀"),
    ]
    predictions_df = corpus(unseen_rows).select(
        "doc_id", model.prediction(spark).lang_pred
    )
    assert_rows_equal(
        predictions_df, [(1, "el"), (2, "de"), (None, "en"), (3, "und"), (4, "und")]
    )
    filtered_df = filter_known_languages(
        corpus(make_edge_case_rows()), model, min_score=0.01
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select(docs_df.columns[:4]),
        [row for row in make_edge_case_rows() if any(map(str.isalpha, row[1] or ""))],
    )


def test_predicts_undetermined_without_training_rows(spark, corpus):
    model = train_language_model(
        corpus([]), read_pieces(resolve_vocabulary_path(PIECE_VOCABULARY))
    )
    assert corpus([(1, "text")]).select(model.prediction(spark)).first()[0] == (
        "und",
        0.0,
    )
    assert filter_known_languages(corpus([]), model).count() == 0


def test_training_and_prediction_match_brute_force(spark, corpus):
    training_texts = {"x": "abab ab abab", "y": "bba c ba", "z": "bba c ba"}
    texts = ["ab aba", "Cb, ba"]

    def score_segmentations(text, piece_probs):
        paths_by_word = [
            list(iter_segmentations(b" " + word))
            for word in text.lower().replace(",", "").encode().split()
        ]
        return [
            [(path, piece_probs[path].prod()) for path in paths]
            for paths in paths_by_word
        ]

    def train_reference_model(text):
        piece_probs = np.full(len(PIECES), 1 / len(PIECES))
        for _ in range(2):
            expected_counts = np.zeros(len(PIECES))
            for scored_paths in score_segmentations(text, piece_probs):
                for path, path_prob in scored_paths:
                    np.add.at(
                        expected_counts,
                        path,
                        path_prob / sum(prob for _, prob in scored_paths),
                    )
            piece_probs = (
                1 - SMOOTHING
            ) * expected_counts / expected_counts.sum() + SMOOTHING / len(PIECES)
        return piece_probs

    docs_df = corpus([(1, text, lang, None) for lang, text in training_texts.items()])
    model = train_language_model(docs_df, PIECES, 2)
    reference_models = list(map(train_reference_model, training_texts.values()))
    expected = []
    assert np.exp(model.log_probabilities.T) == pytest.approx(
        np.array(reference_models)
    )
    # The languages y and z are tied.
    for text, language in zip(texts, "xy"):
        likelihoods = [
            np.prod(
                [
                    sum(prob for _, prob in scored_paths)
                    for scored_paths in score_segmentations(text, piece_probs)
                ]
            )
            for piece_probs in reference_models
        ]
        scaled_likelihoods = np.array(likelihoods) ** (1 / np.sqrt(len(text.split())))
        expected.append((language, max(scaled_likelihoods) / sum(scaled_likelihoods)))
    predictions_df = corpus(list(enumerate(texts))).select(
        model.prediction(spark).alias("found")
    )
    assert_rows_equal(predictions_df.select("found.*"), expected, 1e-5)
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(docs_df, PIECES, max_languages=2)
