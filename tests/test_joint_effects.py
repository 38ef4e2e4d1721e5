"""Test categorical effects fitted by backfitting against a dense, one-hot encoded reference fit."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from foresift.functions.text import MISSING_CATEGORY
from foresift.models import NotConverged, backfitting
from foresift.models.linear import fit_linear_model
from foresift.plans.marketing.choices import (
    ATTRIBUTES,
    prepare_answered_offers,
    choice_part_worths,
)
from foresift.plans.marketing.uplift import offer_part_worths
from foresift.sources.tables import read_table
from tests.support import data_dir


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def fit_dense_reference(
    pdf, labels, numeric, categorical, family="binomial", weights=1.0, shrinkage=30
):
    """Fit a GLM by Fisher scoring; return each row's linear predictor and the centred effects by feature and level."""
    standardised = (pdf[numeric] - pdf[numeric].mean()) / pdf[numeric].std(ddof=0)
    one_hot = pd.concat(
        {
            name: pd.get_dummies(pdf[name].astype(str), dtype=float)
            for name in categorical
        },
        axis=1,
    )
    design = np.column_stack([np.ones(len(pdf)), standardised, one_hot])
    weights = weights * np.ones(len(pdf))
    labels = np.asarray(labels, float)
    fisher_info = {"binomial": lambda mu: mu * (1 - mu), "poisson": lambda mu: mu}
    fisher_info = fisher_info.get(family, lambda mu: mu**0)
    ridge = (
        shrinkage
        * weights.mean()
        * fisher_info(np.average(labels, weights=weights))
        * np.eye(design.shape[1])
    )
    ridge[0, 0], coefficients = 0, np.zeros(design.shape[1])
    for _ in range(15):
        means = (sigmoid if family == "binomial" else np.exp)(design @ coefficients)
        gradients = weights * (labels - means) / (means if family == "gamma" else 1)
        hessian = design.T * (weights * fisher_info(means)) @ design + ridge
        coefficients += np.linalg.solve(
            hessian, gradients @ design - ridge @ coefficients
        )
    effects = pd.Series(coefficients[1 + len(numeric) :], one_hot.columns)
    return design @ coefficients, effects - (effects * one_hot.mean()).groupby(
        level=0
    ).transform("sum")


@pytest.mark.parametrize(
    "family, dense_levels",
    [("binomial", 256), ("poisson", 12), ("gamma", 12), ("binomial", 3)],
)
def test_correlated_and_nested_categories_match_dense_fit(spark, family, dense_levels):
    rng, n = np.random.default_rng(0), 4000
    postcode = np.where(rng.random(n) < 1 / 3, 0, rng.integers(0, 40, n))
    pdf = pd.DataFrame(
        {"postcode": postcode, "town": postcode // 5, "weight": rng.uniform(0.5, 2, n)}
    )
    pdf["x"] = np.where(rng.random(n) < 0.7, pdf["town"] % 3, rng.integers(0, 3, n))
    pdf["age"] = postcode / 10 + rng.uniform(-1, 1, n)
    true_predictor = (
        rng.normal(0, 0.5, 40)[postcode] - 0.6 * pdf["x"] + 0.3 * pdf["age"]
    ).to_numpy()
    outcomes = {
        "binomial": rng.random(n) < sigmoid(true_predictor),
        "poisson": rng.poisson(np.exp(true_predictor)),
    }
    pdf["y"] = outcomes.get(family, rng.gamma(2, np.exp(true_predictor) / 2)).astype(
        float
    )
    categorical = ["postcode", "town", "x"]
    df = spark.createDataFrame(pdf.reset_index()).coalesce(2)

    model = fit_linear_model(
        df,
        col("y"),
        ["age"],
        categorical,
        family,
        col("weight"),
        dense_levels=dense_levels,
    )
    predictor, effects = fit_dense_reference(
        pdf, pdf["y"], ["age"], categorical, family, pdf["weight"].to_numpy()
    )
    actual = model.levels.toPandas().set_index(["feature", "level"])["effect"]
    assert len(actual) == 51 and actual[effects.index].to_numpy() == pytest.approx(
        effects.to_numpy(), abs=0.005
    )
    scores = model.transform(df).toPandas().sort_values("index")["score"].to_numpy()
    assert scores == pytest.approx(
        (sigmoid if family == "binomial" else np.exp)(predictor), rel=0.005
    )


def test_part_worths_control_for_channel_confounding(spark, tables_dir):
    rng, n = np.random.default_rng(0), 30_000
    is_web = rng.random(n) < 0.5
    is_large = rng.random(n) < np.where(is_web, 0.9, 0.1)
    offers = pd.DataFrame(
        {"treatment_ind": 1, "offer_value": 10 + 10 * is_large, "offer_cost": 1}
    )
    offers["distribution_channel"] = np.where(is_web, "web", "post")
    offers["binary_response"] = (
        rng.random(n) < sigmoid(-1 + 2 * is_web - 0.5 * is_large)
    ).astype(int)
    part_worths = offer_part_worths(
        spark, tables_dir(policies=offers.to_dict("records"))
    ).toPandas()
    part_worths = part_worths.set_index(["attribute", "level"])["part_worth"]
    attributes = ["offer_value", "distribution_channel"]
    _, effects = fit_dense_reference(
        offers, offers["binary_response"], [], attributes, shrinkage=1e-3
    )
    assert part_worths["offer_value", "20"] - part_worths["offer_value", "10"] < -0.4
    assert part_worths[effects.index].to_numpy() == pytest.approx(
        effects.to_numpy(), abs=0.01
    )


def test_choice_part_worths_match_dense_fit_and_partial_dependence(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    attributes = list(ATTRIBUTES)
    actual = (
        choice_part_worths(spark, input_dir, str(tmp_path))
        .toPandas()
        .set_index(["attribute", "level"])
    )
    offers = prepare_answered_offers(
        read_table(spark, input_dir, "offer_choices"), attributes, 0.2
    ).toPandas()
    offers = offers.fillna(MISSING_CATEGORY)
    training = offers[~offers["held_out"]]
    predictor, effects = fit_dense_reference(
        training, training["chosen"], [], attributes
    )
    assert len(actual) == len(effects) > 150
    assert actual["part_worth"][effects.index].to_numpy() == pytest.approx(
        effects.to_numpy(), abs=1e-3
    )

    contributions = pd.DataFrame(
        {name: offers[name].map(effects[name]).fillna(0) for name in attributes}
    )
    log_odds = contributions.sum(axis=1) + predictor.mean()
    probabilities = [
        sigmoid(log_odds - contributions[name] + effect).mean()
        for (name, _), effect in effects.items()
    ]
    assert actual["choice_probability"][effects.index].tolist() == pytest.approx(
        probabilities, abs=5e-4
    )
    importance = actual.groupby("attribute")["importance"].first()
    assert (
        importance.sum() == pytest.approx(1)
        and importance["case_color"] < 0.05 < importance["price"]
    )
    assert len(pd.read_parquet(tmp_path / "holdout_accuracy")) == 1


def test_unanswered_survey_returns_no_part_worths(spark, tables_dir):
    assert (
        choice_part_worths(
            spark, tables_dir(offer_choices=[{"offer_id": 1, "respondent_id": 1}])
        ).count()
        == 0
    )


def test_perfect_separation_gives_finite_fit_or_raises_not_converged(
    spark, monkeypatch
):
    df = spark.range(50_000, numPartitions=2).selectExpr(
        "id % 500 = 0 AS rare", "int(rare) AS y"
    )
    scores = dict(
        fit_linear_model(df, col("y"), [], ["rare"])
        .transform(df.distinct())["y", "score"]
        .collect()
    )
    assert scores[0] < 0.001 and 0.99 < scores[1] < 1
    monkeypatch.setattr(backfitting, "MAX_SWEEPS", 2)
    with pytest.raises(NotConverged):
        fit_linear_model(df, col("y"), [], ["rare"])
