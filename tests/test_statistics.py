"""Validate regressions and statistical tests against dense NumPy implementations of the textbook formulas."""

import math
from itertools import product
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from foresift.functions.distributions import chi_square_p, t_critical_value
from foresift.models.diagnostics import compute_influence, diagnose_linear_model
from foresift.models.grouped import fit_per_group, solve_least_squares
from foresift.models.inference import fit_logistic
from foresift.models.linear import LinearModel, fit_linear_model
from foresift.operators.series_tests import (
    collect_series,
    residual_diagnostics,
    stationarity,
)
from foresift.plans.demand.diagnostics import residual_tests, stationarity_tests
from foresift.plans.insurance.diagnostics import (
    PREMIUM_FACTORS,
    box_tidwell_test,
    cooks_distance,
    regression_diagnostics,
)
from foresift.plans.insurance.portfolio import (
    PARAMETERS,
    pareto_front,
    pareto_reliability,
)
from foresift.plans.marketing.uplift import propensity_weighted_effect
from tests.support import assert_rows_equal, data_dir, read_pandas_table

MEDIUM_DATA_DIR = data_dir("sf0.01")


def add_intercept(features):
    return np.column_stack([np.ones(len(features)), np.asarray(features, dtype=float)])


def compute_ols_residuals(features, target):
    design = add_intercept(features)
    return target - design @ np.linalg.lstsq(design, target)[0]


def r_squared(features, target):
    return 1 - compute_ols_residuals(features, target).var() / target.var()


def logistic(features, label):
    design = add_intercept(features)
    beta = np.zeros(features.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        covariance = np.linalg.inv(design.T * (p * (1 - p)) @ design)
        beta += covariance @ design.T @ (np.asarray(label) - p)
    return beta, covariance, p


def build_lag_matrix(values, lags):
    return np.column_stack(
        [values[lags - lag : len(values) - lag] for lag in range(lags + 1)]
    )


def test_residual_statistics_match_reference(spark, tmp_path):
    forecasts = (
        read_pandas_table(MEDIUM_DATA_DIR, "demand_forecasts")
        .query("run_name == 'backtest'")
        .drop(columns="sku_category")
    )
    joined = (
        forecasts.merge(read_pandas_table(MEDIUM_DATA_DIR, "store_demand"))
        .drop_duplicates()
        .sort_values("week_start")
    )
    expected = []
    for store_sku, residuals in (
        (joined["units"] - joined["prediction"]).dropna().groupby(joined["store_sku"])
    ):
        e, n = residuals.to_numpy(), len(residuals)
        if n >= 30 and np.ptp(e):
            d, lags = e - e.mean(), np.arange(1, 11)
            r = np.array([d[lag:] @ d[:-lag] for lag in lags]) / (d @ d)
            cdf, survival = (
                np.array(
                    [
                        math.erfc(sign * z / 2**0.5) / 2
                        for z in np.sort(d) / e.std(ddof=1)
                    ]
                )
                for sign in (-1, 1)
            )
            squares = build_lag_matrix(e**2, 10)
            is_solvable = np.linalg.matrix_rank(
                add_intercept(squares[:, 1:])
            ) == 11 and np.ptp(squares[:, 0])
            expected.append(
                (
                    *(
                        store_sku,
                        n,
                        np.sum(np.diff(e) ** 2) / (e @ e),
                        n * (n + 2) * np.sum(r**2 / (n - lags)),
                        n * r @ r,
                    ),
                    n
                    / 6
                    * (
                        np.mean(d**3) ** 2 / e.var() ** 3
                        + (np.mean(d**4) / e.var() ** 2 - 3) ** 2 / 4
                    ),
                    -n
                    - np.mean(
                        (2 * np.arange(1, n + 1) - 1) * np.log(cdf * survival[::-1])
                    ),
                    (
                        (n - 10) * r_squared(squares[:, 1:], squares[:, 0])
                        if is_solvable
                        else None
                    ),
                )
            )
    assert_rows_equal(
        residual_tests(spark, MEDIUM_DATA_DIR, str(tmp_path)), expected, 1e-6
    )
    saved = spark.read.parquet(str(tmp_path / "residual_tests")).toPandas()
    assert (
        np.allclose(saved["jarque_bera_p"], np.exp(-saved["jarque_bera"] / 2))
        and saved["anderson_darling_p"].between(0, 1).all()
    )


def test_adf_and_kpss_statistics_match_reference(spark):
    demand = (
        read_pandas_table(MEDIUM_DATA_DIR, "store_demand")
        .drop_duplicates()
        .dropna(subset="units")
        .sort_values("week_start")
    )
    expected = []
    for store_sku, units in demand.groupby("store_sku")["units"]:
        y, n = units.to_numpy(), len(units)
        if n < 30 or units.nunique() < 10:
            continue

        def build_adf_inputs(lags, offset):
            lagged_diffs = build_lag_matrix(np.diff(y), offset)
            return (
                np.column_stack([y[offset:-1], lagged_diffs[:, 1 : lags + 1]]),
                lagged_diffs[:, 0],
            )

        max_lags = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
        lags = min(
            range(max_lags + 1),
            key=lambda p: (n - 1 - max_lags)
            * np.log(compute_ols_residuals(*build_adf_inputs(p, max_lags)).var())
            + 2 * p,
        )
        features, y_diff = build_adf_inputs(lags, lags)
        design, d = add_intercept(features), y - y.mean()
        residual_var = np.sum(compute_ols_residuals(features, y_diff) ** 2) / (
            len(y_diff) - lags - 2
        )
        adf_stat = np.linalg.lstsq(design, y_diff)[0][1] / np.sqrt(
            residual_var * np.linalg.inv(design.T @ design)[1, 1]
        )
        long_run_var = (
            d @ d
            + 2 * sum((1 - k / (lags + 1)) * d[k:] @ d[:-k] for k in range(1, lags + 1))
        ) / n
        expected.append(
            (
                store_sku,
                n,
                lags,
                adf_stat,
                np.sum(np.cumsum(d) ** 2) / n**2 / long_run_var,
            )
        )
    assert_rows_equal(stationarity_tests(spark, MEDIUM_DATA_DIR), expected, 1e-6)


def test_degenerate_series_return_null_statistics(table):
    rows = [
        (name, n, value)
        for n in range(40)
        for name, value in (("line", 2.0 * n), ("flat", 1.0), ("swing", (-1.0) ** n))
    ]
    series = collect_series(
        table(rows + [("short", 0, 1.0)], "name string, n int, value double"),
        ["name"],
        "n",
        "value",
    )
    assert_rows_equal(
        stationarity(series).select("name", "n_lags", "adf_stat", "kpss_stat"),
        [("line", None, None, None)],
    )
    assert_rows_equal(
        residual_diagnostics(series).select("name", "arch_lm"),
        [("line", None), ("swing", None)],
    )


def test_regression_diagnostics(spark, rough_dir):
    features = list(PREMIUM_FACTORS[:-1])
    policies = read_pandas_table(rough_dir, "policies")[[*features, "current_premium"]]
    policies = policies[np.isfinite(policies).all(axis=1)]
    n = len(policies)
    aux_r2 = r_squared(
        policies[features],
        compute_ols_residuals(policies[features], policies["current_premium"]) ** 2,
    )
    expected = [
        (
            "vif",
            name,
            1 / (1 - r_squared(policies[features].drop(columns=name), policies[name])),
            n,
        )
        for name in features
    ]
    assert_rows_equal(
        regression_diagnostics(spark, rough_dir),
        [
            *expected,
            (
                "breusch_pagan",
                "current_premium",
                aux_r2 / (1 - aux_r2) * (n - 6) / 5,
                n,
            ),
        ],
        1e-7,
    )


def test_collinear_columns_return_null_statistics(spark):
    df = spark.range(50).selectExpr(
        "id / 10 AS a",
        "sin(id) AS b",
        "3 * a - b + 1000 AS c",
        "cos(id) AS d",
        "tan(id) AS y",
    )
    assert {
        row["statistic"]
        for row in diagnose_linear_model(df, "y", list("abcd")).collect()
    } == {None}


def read_labelled_policies(input_dir, features):
    policies = read_pandas_table(input_dir, "policies")
    return policies[
        policies["binary_response"].isin([0, 1])
        & np.isfinite(policies[features]).all(axis=1)
    ]


def test_box_tidwell(spark, rough_dir):
    features = ["sum_insured", "engine_capacity", "current_premium"]
    policies = read_labelled_policies(rough_dir, features).query(
        " and ".join(f"{name} > 0" for name in features)
    )
    beta, covariance, _ = logistic(
        np.hstack(
            [policies[features], policies[features] * np.log(policies[features])]
        ),
        policies["binary_response"],
    )
    estimates = zip(features, beta[4:], np.sqrt(np.diag(covariance))[4:])
    expected = [
        (
            name,
            len(policies),
            coef,
            std_err,
            coef / std_err,
            2 * NormalDist().cdf(-abs(coef / std_err)),
        )
        for name, coef, std_err in estimates
    ]
    assert_rows_equal(box_tidwell_test(spark, rough_dir), expected, 1e-7)


def test_cooks_distance(spark, rough_dir):
    features = ["customer_tenure", "sum_insured", "engine_capacity"]
    policies = read_labelled_policies(rough_dir, features)
    (_, covariance, p), design = logistic(
        policies[features], policies["binary_response"]
    ), add_intercept(policies[features])
    leverage = p * (1 - p) * np.sum(design @ covariance * design, axis=1)
    distance = (
        (policies["binary_response"] - p) ** 2
        / (p * (1 - p))
        * leverage
        / (4 * (1 - leverage) ** 2)
    )
    assert_rows_equal(
        cooks_distance(spark, rough_dir),
        zip(policies["policy_id"], p, leverage, distance, distance > 4 / len(policies)),
    )


def test_propensity_weights(spark, rough_dir):
    policies = read_labelled_policies(rough_dir, ["customer_tenure"]).query(
        "treatment_ind in (0, 1)"
    )
    policies = policies.assign(dealer=policies["distribution_channel"] == "dealer")
    p = logistic(policies[["customer_tenure", "dealer"]], policies["treatment_ind"])[2]
    treatment_rate = policies["treatment_ind"].mean()
    policies["weight"] = np.where(
        policies["treatment_ind"] == 1,
        treatment_rate / p,
        (1 - treatment_rate) / (1 - p),
    )
    mean_specs = list(
        product(["binary_response", "customer_tenure", "dealer"], [None, "weight"])
    )
    expected = [
        (
            int(arm),
            len(group),
            group["weight"].sum(),
            *(
                np.average(group[value_col], weights=group.get(weight_col))
                for value_col, weight_col in mean_specs
            ),
        )
        for arm, group in policies.groupby("treatment_ind")
    ]
    assert_rows_equal(propensity_weighted_effect(spark, rough_dir), expected)


@pytest.mark.parametrize(
    "label, second",
    [
        ("id > 30", "sin(id)"),
        ("id % 10 = 0 OR id % 3 = 0", "int(id % 10 = 0)"),
        ("id % 3 = 0", "2 * id"),
        ("true", "sin(id)"),
    ],
    ids=["separated", "partly separated", "collinear", "one class"],
)
def test_fit_logistic_returns_none_without_unique_solution(spark, label, second):
    df = spark.range(60, numPartitions=1).selectExpr(
        "id", f"{second} AS x", f"int({label}) AS y"
    )
    assert fit_logistic(df, "y", ["id", "x"]) is None


def test_preserves_rows_with_undefined_influence(spark):
    df = spark.range(3).selectExpr("id", "1 AS y")
    assert_rows_equal(
        compute_influence(df, ["id"], "y", ["id"]),
        [(n, None, None, None, None) for n in range(3)],
    )


def test_fit_per_group_recovers_coefficients(spark):
    df = spark.range(4000).selectExpr(
        "nullif(least(id % 9, 2), 0) AS key",
        "if(id = 5, NULL, sin(id)) AS a",
        "cos(3 * id) AS b",
        "7D AS flat",
        "1 + 2 * a - nvl(key, 0) * b AS y",
    )
    models = fit_per_group(df, ["key"], ["a", "b", "flat"], "y", ridge=0.0)
    assert_rows_equal(
        models.select("key", "intercept", "coefficients.*"),
        [(key, 1.0, 2.0, -(key or 0.0), 0.0) for key in (None, 1, 2)],
    )


def test_non_negative_least_squares_matches_exhaustive_subset_search():
    rng = np.random.default_rng(0)
    for _ in range(30):
        matrix = add_intercept(rng.normal(size=(30, 6)) @ rng.normal(size=(6, 6)))
        gram = matrix.T @ matrix
        solutions = [
            solve_least_squares(gram, np.flatnonzero(mask), 0.0)
            for mask in product([0, 1], repeat=5)
        ]
        expected = min(
            (s for s in solutions if s[1:].min() >= 0),
            key=lambda s: np.sum((matrix[:, :-1] @ s - matrix[:, -1]) ** 2),
        )
        assert np.allclose(
            solve_least_squares(gram, range(5), 0.0, range(5)), expected, atol=1e-6
        )


def test_linear_model_round_trips_and_handles_unseen_input(spark, table, tmp_path):
    train_df = spark.range(600).selectExpr(
        "id % 7 AS `odd name`",
        "if(id % 2 = 0, 'it''s', 'b') AS kind",
        "int(id % 10 < 4 AND id % 2 = 0) AS y",
    )
    fit_linear_model(train_df, col("y"), ["odd name"], ["kind"]).save(
        spark, str(tmp_path)
    )
    model = LinearModel.load(spark, str(tmp_path))
    test_df = table(
        [
            (3.0, train_df.first()["kind"]),
            (3.0, "b"),
            (math.nan, None),
            (math.inf, "new"),
        ],
        "`odd name` double, kind string",
    )
    scores, top_features = zip(
        *model.transform(test_df).select("score", "top_feature").collect()
    )
    assert (
        scores[0] > 0.25 > 0.15 > scores[1]
        and top_features[:2] == ("kind", "kind")
        and all(0 < score < 1 for score in scores)
    )
    untrained_model = fit_linear_model(train_df.where("y = 2"), col("y"), ["odd name"])
    assert untrained_model.transform(test_df).select(
        "score", "top_feature"
    ).first() == (0.5, "odd name")


def test_linear_model_fits_rare_level_of_high_cardinality_feature(spark):
    frequent_levels_df = spark.range(199 * 50).selectExpr(
        "id % 199 AS airport", "int(id DIV 199 < 5) AS late"
    )
    train_df = frequent_levels_df.union(
        spark.range(40).selectExpr("199", "int(id < 36)")
    )
    model = fit_linear_model(train_df, col("late"), [], ["airport"])
    scores = dict(
        model.transform(train_df.select("airport").distinct())
        .drop("top_feature")
        .collect()
    )
    # With one ridge coefficient per level, the expected score p solves 36 - 40 p = 30 * 0.09 * (logit p - logit 0.1).
    assert scores.pop(199) == pytest.approx(0.696, abs=0.005)
    assert list(scores.values()) == pytest.approx([0.1] * 199, abs=0.01)


def test_pareto_reliability(spark, rough_dir):
    front = read_pandas_table(rough_dir, "policies").merge(
        pareto_front(spark, rough_dir).select("policy_id").toPandas()
    )
    samples = {name: front[name][np.isfinite(front[name])] for name in PARAMETERS}
    max_cv = max(x.std() / abs(x.mean()) for x in samples.values())
    expected = []
    for name, x in samples.items():
        margin = t_critical_value(0.95, len(x) - 1) * x.sem()
        cv = x.std() / abs(x.mean())
        expected.append(
            (
                name,
                len(x),
                x.mean(),
                x.std(),
                np.ptp(x),
                cv,
                x.mean() - margin,
                x.mean() + margin,
                1 - cv / max_cv,
            )
        )
    assert_rows_equal(pareto_reliability(spark, rough_dir), expected)


def test_distributions_match_published_tables():
    for dof, critical_value in {
        1: 12.7062047362,
        2: 4.3026527297,
        5: 2.5705818356,
        30: 2.0422724563,
        1000: 1.9623390808,
    }.items():
        assert t_critical_value(0.95, dof) == pytest.approx(critical_value, abs=1e-9)
    assert 0 < t_critical_value(0.95, 1000) - t_critical_value(0.95, 1001) < 3e-6
    for dof, critical_value in {
        1: 3.841458821,
        2: 5.991464547,
        5: 11.070497694,
        10: 18.307038053,
    }.items():
        assert chi_square_p(critical_value, dof) == pytest.approx(0.05)
