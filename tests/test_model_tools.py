"""Test hyperparameter search, feature selection, and model import, explanation and export."""

import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import expr

from foresift.models.noise_screen import NOISE_COLUMNS
from foresift.models.saved import load_model, save_python_model
from foresift.models.search import build_constraint_table, sample_trials
from foresift.models.tariff import Tariff, fit_tariff
from foresift.operators.scoring import FormulaModel, score_rows
from foresift.operators.surrogates import local_surrogates
from foresift.plans.insurance.portfolio import (
    CLAIM_RISK_MODEL,
    local_surrogate_explanations,
    partial_dependence_binned,
)
from foresift.plans.insurance.pricing import insurance_rating_table
from foresift.plans.marketing.response import (
    hyperparameter_search,
    robust_feature_selection,
)
from foresift.sources.tables import read_table
from tests.support import assert_rows_equal, data_dir, read_pandas_table

LARGE_DATA_DIR = data_dir("sf0.1")


def log_loss(probabilities, labels):
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def test_search_outperforms_base_rate_and_saves_loadable_model(spark, tmp_path):
    labelled = read_pandas_table(LARGE_DATA_DIR, "policies").query(
        "binary_response in (0, 1)"
    )[["policy_id", "binary_response"]]
    scored = (
        hyperparameter_search(spark, LARGE_DATA_DIR, str(tmp_path), trials=3)
        .toPandas()
        .merge(labelled)
    )
    assert (
        len(scored) == 3 * len(labelled)
        and (scored.groupby("policy_id")["fold"].nunique() == 1).all()
    )
    for _, trial in scored.groupby("trial"):
        assert np.allclose(
            trial["cv_log_loss"],
            log_loss(trial["probability"], trial["binary_response"]),
        )
    [best_loss] = set(scored.query("is_best")["cv_log_loss"])
    assert best_loss == scored["cv_log_loss"].min()
    assert best_loss <= 0.96 * log_loss(
        labelled["binary_response"].mean(), labelled["binary_response"]
    )
    rescored = score_rows(
        read_table(spark, LARGE_DATA_DIR, "policies"),
        load_model(spark, f"{tmp_path}/best_model"),
    )
    rescored = rescored.select("policy_id", "score").toPandas().merge(labelled)
    assert log_loss(rescored["score"], rescored["binary_response"]) < best_loss


def test_rerun_overwrites_saved_model_and_encodes_every_level(
    spark, tables_dir, tmp_path
):
    rows = [
        {"policy_id": n, "vehicle_make": f"make {n % 100}", "binary_response": n % 2}
        for n in range(2000)
    ]
    input_dir = tables_dir(
        policies=[*rows, {"policy_id": -1, "vehicle_make": "unseen"}]
    )
    space = {"n_trees": [5]}
    hyperparameter_search(
        spark, tables_dir(policies=rows[:1]), str(tmp_path), space=space, trials=1
    )
    hyperparameter_search(spark, input_dir, str(tmp_path), space=space, trials=1)
    scored = score_rows(
        read_table(spark, input_dir, "policies"),
        load_model(spark, f"{tmp_path}/best_model"),
    ).toPandas()
    assert len(scored) == 2001 and scored["score"].between(0, 1).all()
    by_label = scored.groupby("binary_response")["score"]
    assert by_label.max()[0] < 0.5 < by_label.min()[1]


@pytest.mark.parametrize(
    "space",
    [{"max_depth": [3.5]}, {"row_share": {"min": 0.5, "max": 2}}, {"colour": [1]}],
)
def test_rejects_invalid_search_space(space):
    with pytest.raises(ValueError, match="constraints"):
        sample_trials(space, 5, seed=0)


def test_constraints_flatten_to_rows_and_trials_are_unique(spark):
    expected = [
        ("float", "0.1", 0.001, 1.0, None),
        ("choice", "0.1", None, None, ["auto"]),
    ]
    assert_rows_equal(
        build_constraint_table(spark)
        .where("parameter = 'learning_rate'")
        .drop("parameter"),
        expected,
    )
    trials = sample_trials(
        {"max_depth": {"min": 2, "max": 4}, "learning_rate": ["auto"]}, 9, seed=0
    )
    assert sorted(trial["max_depth"] for trial in trials) == [2, 3, 4]


def test_feature_selection_keeps_features_ranked_above_noise(spark, tmp_path):
    ranking = (
        robust_feature_selection(spark, LARGE_DATA_DIR, str(tmp_path))
        .toPandas()
        .set_index("feature")
    )
    noise = ranking.loc[list(NOISE_COLUMNS)]
    assert (
        ranking.loc[
            ["customer_tenure", "treatment_ind", "distribution_channel"],
            "impact_median",
        ].min()
        > 0.005
    )
    assert noise["impact_median"].abs().max() < 0.001
    selected_features = set(
        ranking.index[ranking["impact_rank"] < noise["impact_rank"].max()]
    ) - set(NOISE_COLUMNS)
    assert set(ranking.query("selected").index) == selected_features
    reduced_df = spark.read.parquet(f"{tmp_path}/reduced_training")
    assert set(reduced_df.columns) == {
        "policy_id",
        "binary_response",
        *selected_features,
    }
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("seed_impacts", "run_log")
    ] == [110, 10]


def test_imported_models_score_any_table_with_required_columns(spark, table, tmp_path):
    training_df = spark.range(20).selectExpr("id AS x", "int(id > 9) AS label")
    stages = [
        VectorAssembler(inputCols=["x"], outputCol="features"),
        DecisionTreeClassifier(maxDepth=1),
    ]
    Pipeline(stages=stages).fit(training_df).save(f"{tmp_path}/tree")
    rule_model = SimpleNamespace(
        feature_names_in_=["x"],
        predict_proba=lambda x: np.column_stack([x <= 9, x > 9]),
    )
    save_python_model(spark, rule_model, f"{tmp_path}/rule")
    df = table([(3, "kept"), (15, "too")], "x long, prediction string")
    for model in (load_model(spark, f"{tmp_path}/{name}") for name in ("tree", "rule")):
        assert_rows_equal(score_rows(df, model), [(3, "kept", 0.0), (15, "too", 1.0)])
        with pytest.raises(ValueError, match="x"):
            score_rows(df.drop("x"), model)
    with pytest.raises(FileNotFoundError):
        load_model(spark, f"{tmp_path}/absent")


def test_surrogate_recovers_linear_model(table):
    model = FormulaModel(["a", "fixed"], lambda: {"score": expr("3 * a + fixed")})
    df = table([(1.0, 5.0), (5.0, 5.0), (math.nan, 5.0)], "a double, fixed double")
    assert_rows_equal(
        local_surrogates(df, model, 500).drop("a", "fixed"),
        [(8.0, 8.0, 6.0, 0.0), (20.0, 20.0, 6.0, 0.0)],
    )


def test_surrogate_weights_approximate_asymptotic_values(spark):
    actual = local_surrogate_explanations(spark, data_dir("sf0.01")).toPandas()
    features = actual.merge(read_pandas_table(data_dir("sf0.01"), "policies"))[
        list(CLAIM_RISK_MODEL.inputs)
    ].to_numpy(float)
    # Kernel-weighted samples are normally distributed around a point between the feature means and the policy's values.
    policy_weight = 1 / (1 + 0.75**2 * 3)
    coefficients = np.array([-0.02, 0.3, -0.05])
    nodes, weights = np.polynomial.hermite_e.hermegauss(30)
    logit_means = (
        -1
        + (features.mean(axis=0) * (1 - policy_weight) + features * policy_weight)
        @ coefficients
    )
    logit_std = (
        np.linalg.norm(coefficients * features.std(axis=0)) * (1 - policy_weight) ** 0.5
    )
    scores = 1 / (1 + np.exp(-logit_means[:, None] - nodes * logit_std))
    expected = np.outer(
        scores * (1 - scores) @ weights / weights.sum(),
        coefficients * features.std(axis=0),
    )
    assert (
        np.abs(actual.filter(like="_weight") - expected).max(axis=1) < 0.003
    ).mean() >= 0.99


@pytest.mark.parametrize("cells_per_task", [0, 100])
def test_tariff_recovers_exact_relativities_after_file_round_trip(
    spark, table, tmp_path, cells_per_task
):
    zones = {"a": 1.0, ' odd, "one"\n': 2.0, "": 0.5, None: 0.0}
    rows = [
        (zone, age, 1.0, 1e6 * zones[zone] * age)
        for zone in [*zones, "a"]
        for age in (1, 1, 3)
    ]
    policies = table(rows, "zone string, age int, exposure double, loss double")
    fit_tariff(policies, ["zone", "age"], cells_per_task).write(f"{tmp_path}/rates")
    tariff = Tariff.read(spark, f"{tmp_path}/rates")
    expected = [
        ("zone", "==Missing==" if zone is None else zone, relativity)
        for zone, relativity in zones.items()
    ]
    assert_rows_equal(
        tariff.relativities, [*expected, ("age", "1", 1.0), ("age", "3", 3.0)]
    )
    assert_rows_equal(
        tariff.priced(policies).select("price"), [row[-1:] for row in rows]
    )


def test_manually_edited_rating_table_is_parsed_and_validated(spark, table, tmp_path):
    csv_path = tmp_path / "edited.csv"
    csv_path.write_text(
        "base_rate, 100,\r\n,,\r\nfactor_name,level_name,relativity\r\nzone,a,1.5\r\n"
    )
    priced = Tariff.read(spark, str(csv_path)).priced(
        table([("a", 2.0), ("new", 1.0)], "zone string, exposure double")
    )
    assert_rows_equal(priced.select("price"), [(300.0,), (100.0,)])
    csv_path.write_text("base_rate,100\n\nzone,a,1.5\nzone,b,much\n")
    with pytest.raises(ValueError, match="'b'"):
        Tariff.read(spark, str(csv_path))


def test_fitted_loss_matches_observed_loss_per_level(spark, rough_dir):
    levels = insurance_rating_table(spark, rough_dir).toPandas()
    assert (
        (levels["fitted_loss"] - levels["loss"]).abs() <= 0.001 * levels["loss"] + 1
    ).all()
    assert ((levels["relativity"] == 0) == (levels["loss"] == 0)).all()
    sorted_levels = levels.query("loss > 0").sort_values(
        ["n_policies", "level_name"], ascending=[False, True]
    )
    assert list(sorted_levels.groupby("factor_name")["relativity"].first()) == [1.0] * 4


def test_zero_loss_gives_zero_rates(table):
    policies = table(
        [("a", 1, 1.0, 0.0)], "zone string, age int, exposure double, loss double"
    )
    tariff = fit_tariff(policies, ["zone", "age"])
    assert [
        tariff.base_rate,
        *(row.relativity for row in tariff.relativities.collect()),
    ] == [0, 0, 0]


@pytest.mark.parametrize(
    "job, n_rows",
    [
        (hyperparameter_search, 10),
        (robust_feature_selection, 11),
        (local_surrogate_explanations, 0),
        (partial_dependence_binned, 0),
        (insurance_rating_table, 0),
    ],
)
def test_jobs_handle_empty_input_and_single_mostly_null_policy(
    spark, tables_dir, job, n_rows
):
    assert job(spark, tables_dir(policies=[])).count() == 0
    assert (
        len(
            job(
                spark, tables_dir(policies=[{"policy_id": 1, "binary_response": 1}])
            ).collect()
        )
        == n_rows
    )
