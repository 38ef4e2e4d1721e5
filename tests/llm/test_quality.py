"""Test the quality rules against SQL and NumPy references, and the classifier on held-out data."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from foresift.llm import ordinal_regression
from foresift.llm.ordinal_regression import fit_cumulative_link
from foresift.llm.quality_grades import train_grade_model
from foresift.llm.quality_rules import COUNT_COLUMNS, evaluate_quality, text_counts
from foresift.llm.queries import GOOD, labels_to_grades, quality_outliers
from foresift.llm.robust_covariance import with_robust_distances
from foresift.sources.tables import read_table
from tests.llm.conftest import make_edge_case_rows, generate_text
from tests.support import (
    assert_rows_equal,
    data_dir,
    fetch_duckdb_rows,
    read_pandas_table,
)


def test_text_counts_match_hand_computed_values(corpus):
    rows = [
        (1, None),
        (2, "é#\t<b>\n \n \né#\t<b>\né#"),
        (3, "a a a a a a"),
        (4, "a b c d e x a b c d e y A b c d e"),
    ]
    expected = [
        (1, 0, 0, 0, 0, 0),
        (2, 5, 12, 7, 1, 0),
        (3, 6, 6, 0, 0, 6),
        (4, 17, 17, 0, 0, 10),
    ]
    assert_rows_equal(
        text_counts(corpus(rows), "doc_id").select("doc_id", *COUNT_COLUMNS), expected
    )


def test_counts_match_sql_and_kept_flags_match_labels(spark, without_python):
    input_dir = data_dir("sf0.01")
    result_df = quality_outliers(spark, input_dir)
    assert_rows_equal(
        result_df.drop("kept", "distance"),
        fetch_duckdb_rows(input_dir, "foresift.llm", "text_counts"),
    )
    labelled_pdf = (
        result_df.toPandas()
        .merge(read_pandas_table(input_dir, "labels"))
        .query("not base_failed")
    )
    keep_rates = labelled_pdf.groupby("quality").kept.mean()
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.05


def test_robust_distances_resist_masking_by_clustered_outliers(table):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 360.0], [360.0, 400.0]])
    inliers = rng.multivariate_normal([0, 0], covariance, 2000)
    points = np.concatenate([inliers, rng.normal([40, -40], 3, (500, 2))])
    rows = [
        (cohort, n, x + shift, y)
        for cohort, shift in (("a", 0), ("b", 900))
        for n, (x, y) in enumerate(points)
    ]
    df = table(
        [*rows, (None, 0, 1.0, 1.0)], "cohort string, id long, x double, y double"
    )
    actual = with_robust_distances(df, ["x", "y"]).toPandas().sort_values("id")
    expected = np.sqrt(
        np.einsum("ij,jk,ik->i", points, np.linalg.inv(covariance + np.eye(2)), points)
    )
    for cohort in "ab":
        assert actual.distance[actual.cohort == cohort].tolist() == pytest.approx(
            expected, rel=0.08, abs=0.1
        )
    assert actual.distance[actual.cohort.isna()].isna().all()


def test_quality_uses_per_source_baselines_and_handles_edge_cases(corpus):
    regular_rows = [(n, generate_text(n, 60), "en", None) for n in range(30)]
    uppercase_rows = [
        (100 + n, generate_text(n, 60).upper(), "en", "telegrams") for n in range(30)
    ]
    small_source_rows = [
        (200 + n, generate_text(n, 60, "de"), None, f"site {n}") for n in range(30)
    ]
    outliers = [
        (300, generate_text(1, 60).upper(), "en", None),
        (301, generate_text(1, 60, "de").replace(" ", "### "), None, "new"),
    ]
    results = evaluate_quality(
        corpus(
            regular_rows
            + uppercase_rows
            + small_source_rows
            + outliers
            + make_edge_case_rows()
        )
    ).collect()
    assert len(results) == 92 + len(make_edge_case_rows())
    assert {row.doc_id for row in results if row.base_failed} == {
        9001,
        9002,
        9003,
        None,
        -7,
        9006,
        9007,
    }
    assert {row.doc_id for row in results if not row.base_failed and not row.kept} == {
        300,
        301,
    }
    assert all((row.distance is None) == row.base_failed for row in results)


def test_robust_distances_match_exhaustive_search_with_25_percent_outliers(table):
    rng = np.random.default_rng(1)
    points = np.vstack(
        [
            rng.normal(0, 10, (9, 2)) @ [[1, 0.8], [0, 0.6]],
            [[40, -40], [45, -38], [-30, 50]],
        ]
    )

    def fit_subset(subset, support_fraction):
        cutoff = -2 * np.log(1 - support_fraction)
        consistency_factor = support_fraction / (
            1 - np.exp(-cutoff / 2) * (1 + cutoff / 2)
        )
        covariance = consistency_factor * np.cov(subset.T, ddof=0) + np.eye(2)
        centered = points - subset.mean(axis=0)
        return (
            np.linalg.det(covariance),
            (centered @ np.linalg.inv(covariance) * centered).sum(axis=1).tolist(),
        )

    _, raw_sq_distances = min(
        fit_subset(np.array(subset), 0.75) for subset in combinations(points, 9)
    )
    _, sq_distances = fit_subset(
        points[np.array(raw_sq_distances) <= -2 * np.log(0.025)], 0.975
    )
    df = table(
        [("all", n, *point) for n, point in enumerate(points)],
        "cohort string, id int, x double, y double",
    )
    assert_rows_equal(
        with_robust_distances(df, ["x", "y"]).select("id", "distance"),
        enumerate(np.sqrt(sq_distances)),
        1e-6,
    )


def test_cumulative_link_likelihood_is_no_worse_than_grid_search():
    has_feature, grades = np.repeat(
        [[0, 0, 0, 1, 1, 1], [0, 1, 2, 0, 1, 2]], [30, 15, 5, 8, 12, 30], axis=1
    )

    def log_likelihood(weight, low, high):
        cumulative_probs = 1 / (
            1
            + np.exp(
                weight * has_feature[:, None] - np.array([-np.inf, low, high, np.inf])
            )
        )
        return np.log(
            np.diff(cumulative_probs)[np.arange(len(has_feature)), grades]
        ).sum()

    fitted = fit_cumulative_link(
        np.zeros(has_feature.sum(), int),
        np.cumsum([0, *has_feature]),
        grades,
        np.full(1, 100.0),
    )
    grid = product(
        np.arange(0, 4, 0.1), np.arange(-0.5, 1, 0.1), np.arange(1.1, 3, 0.1)
    )
    assert (
        log_likelihood(*np.concatenate(fitted))
        >= max(log_likelihood(*point) for point in grid) - 1e-3
    )


def test_cumulative_link_recovers_weights_and_thresholds(monkeypatch):
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-1.0, 0.5, 2.0])
    features = rng.random((20_000, 4)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fit_args = (
        np.nonzero(features)[1],
        np.cumsum([0, *features.sum(axis=1)]),
        grades,
        np.full(4, 10.0),
    )
    assert np.concatenate(fit_cumulative_link(*fit_args)) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )
    monkeypatch.setattr(ordinal_regression, "MAX_STEPS", 2)
    with pytest.raises(ArithmeticError):
        fit_cumulative_link(*fit_args)


def test_classifier_rejects_held_out_low_quality_and_toxic_documents(spark):
    docs, labels = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    ratings = labels_to_grades(labels)
    held_out = xxhash64("doc_id") % 3 == 0
    scored = train_grade_model(docs, ratings.where(~held_out)).score(
        docs, min_grade=GOOD
    )
    by_grade = (
        scored.join(ratings.where(held_out), "doc_id")
        .toPandas()
        .groupby("grade")
        .mean()
    )
    assert by_grade.kept[GOOD] > 0.97 and (by_grade.kept[:GOOD] < 0.1).all(), by_grade
    assert by_grade.expected_grade.is_monotonic_increasing


def test_classifier_detects_toxicity_in_long_documents(corpus, table):
    # The insults are made up for the test.
    rng = random.Random(0)
    insults = [f"{letter}oaf" for letter in "bcdfgjkmnp"]

    def inject_insults(text, count):
        words = text.split()
        for i, pos in enumerate(rng.sample(range(len(words)), count)):
            words[pos] = insults[(i + len(text)) % len(insults)]
        return " ".join(words)

    train_rows = [
        (
            n,
            (
                generate_text(n, 100)
                if n % 3
                else inject_insults(generate_text(n, 100), 4)
            ),
        )
        for n in range(600)
    ]
    ratings = table([(n, int(n % 3 > 0)) for n in range(600)], "doc_id long, grade int")
    clean = generate_text(1000, 20_000)
    toxic = inject_insults(generate_text(1001, 100), 6)
    texts = [
        clean,
        inject_insults(clean, 190),
        f"{toxic} {clean}",
        f"{clean} {toxic} {clean}",
        f"{clean} {toxic}",
    ]
    scored = train_grade_model(corpus(train_rows), ratings).score(
        corpus(list(enumerate(texts))), min_grade=1
    )
    assert_rows_equal(
        scored.select("doc_id", "kept"), [(n, n == 0) for n in range(len(texts))]
    )


def test_classifier_handles_edge_cases_with_capped_training_sample(corpus, table):
    word_by_grade = {1: "awful", 3: "passable", 5: "splendid"}
    grades = random.Random(0).choices(list(word_by_grade), k=300)
    docs = corpus(
        [
            (n, f"{generate_text(n, 20)} {word_by_grade[grade]}")
            for n, grade in enumerate(grades)
        ]
        + make_edge_case_rows()
    )
    ratings = table(
        [*enumerate(grades), (0, grades[0]), (None, 5), (1, None), (777_777, 9)],
        "doc_id long, grade int",
    )
    model = train_grade_model(docs, ratings, max_examples=200, max_entries=3500)
    scored = model.score(docs, min_grade=3).collect()
    assert model.grades.tolist() == [1, 3, 5] and len(scored) == docs.count()
    assert all(1 <= row.expected_grade <= 5 for row in scored)
    assert all(
        row.kept == (grades[row.doc_id] >= 3)
        for row in scored
        if row.doc_id in range(300)
    )


def test_empty_tables_and_a_single_grade(corpus, table):
    assert evaluate_quality(corpus([])).count() == 0
    docs = corpus([(1, "text")])
    ratings = table([(1, 4)], "doc_id long, grade int")
    assert_rows_equal(
        train_grade_model(docs, ratings).score(docs, min_grade=5),
        [(1, 4.0, 0.0, False)],
    )
    untrained = train_grade_model(corpus([]), ratings)
    assert_rows_equal(untrained.score(docs, min_grade=1), [(1, None, None, True)])
    assert untrained.score(corpus([]), min_grade=1).count() == 0
