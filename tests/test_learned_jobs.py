"""Test ML jobs for holdout accuracy, data leakage and robustness to dirty input."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from foresift.plans.aviation.delays import flight_delay_model
from foresift.plans.demand.factory import demand_forecast_factory
from foresift.plans.demand.intervals import adaptive_conformal_intervals
from foresift.plans.finance.planning import segment_plan_forecast
from foresift.plans.finance.trading import volume_profile_forecast
from foresift.plans.insurance.pricing import insurance_loss_model
from foresift.plans.lending.defaults import feature_reduction_loop, loan_default_scoring
from foresift.plans.lending.fraud import fraud_feature_impact, fraud_score_upsert
from foresift.plans.marketing.attribution import (
    CONTRIBUTION_COLUMNS,
    channel_roas,
    marketing_attribution,
)
from foresift.plans.marketing.mix_features import SPEND_COLUMNS
from foresift.plans.marketing.uplift import (
    offer_part_worths,
    treatment_balance,
    uplift_model,
)
from foresift.plans.monitoring.health import deployment_risk_forecast
from foresift.plans.retail.recommendations import basket_recommendations
from tests.support import (
    compute_roc_auc,
    assert_rows_equal,
    data_dir,
    read_pandas_table,
    read_rows,
    parse_dates_strict,
)

LARGE = data_dir("sf0.1")
MEDIUM = data_dir("sf0.01")


def read_finite_demand(input_dir):
    demand = read_pandas_table(input_dir, "store_demand").drop_duplicates(
        ["store_sku", "week_start"]
    )
    return demand[np.isfinite(demand["units"])].sort_values("week_start")[
        ["store_sku", "week_start", "units"]
    ]


def test_loan_default_model_meets_holdout_auc_threshold(spark, tmp_path):
    loans = read_pandas_table(LARGE, "loans")
    holdout = loans[parse_dates_strict(loans["loan_date"]) >= "2023-10-01"]
    scored = holdout.merge(
        loan_default_scoring(spark, LARGE, str(tmp_path)).toPandas(),
        how="outer",
        validate="1:1",
    )
    assert (
        len(scored) == len(holdout)
        and scored["probability"].between(0, 1).all()
        and scored["top_feature"].nunique() > 3
    )
    labelled = scored.dropna(subset="bad_loan")
    assert (
        compute_roc_auc(labelled["probability"], labelled["bad_loan"] == "Yes") >= 0.65
    )
    assert (tmp_path / "default_model" / "_SUCCESS").exists()


def test_loan_default_scores_ignore_holdout_labels_and_future_transactions(
    spark, rough_dir, tables_dir
):
    loans = [
        {**row, "bad_loan": "Yes"} if (row["loan_date"] or "") >= "2023-10" else row
        for row in read_rows(rough_dir, "loans")
    ]
    future_transactions = [
        {
            "customer_id": row["customer_id"],
            "txn_date": "2023-12-31",
            "amount": 1e6,
            "description": "spree",
        }
        for row in loans
    ]
    modified_dir = tables_dir(
        loans=loans,
        loan_profiles=read_rows(rough_dir, "loan_profiles"),
        loan_transactions=read_rows(rough_dir, "loan_transactions")
        + future_transactions * 9,
    )
    assert_rows_equal(
        loan_default_scoring(spark, modified_dir),
        loan_default_scoring(spark, rough_dir).collect(),
    )


def test_feature_reduction_shrinks_feature_sets_and_selects_lowest_mse(spark):
    steps = feature_reduction_loop(spark, MEDIUM).toPandas().sort_values("step")
    feature_sets = [set(features.split(",")) for features in steps["features"]]
    assert len(feature_sets) > 3 and all(
        current < previous for previous, current in zip(feature_sets, feature_sets[1:])
    )
    assert list(steps[steps["is_best"]]["validation_mse"]) == [
        steps["validation_mse"].min()
    ]


def test_fraud_score_upsert_detects_fraud_and_is_idempotent(spark, tmp_path):
    scored = fraud_score_upsert(spark, LARGE, str(tmp_path)).toPandas()
    loans = read_pandas_table(LARGE, "loans")
    fraud_customer_ids = read_pandas_table(LARGE, "loan_profiles").query(
        "fraud_case == 1"
    )["customer_id"]
    assert sorted(scored["loan_id"]) == sorted(
        loans.query("loan_status == 'pending'").dropna(subset="loaner_id")["loan_id"]
    )
    assert (
        0.75
        <= compute_roc_auc(
            scored["probability"], scored["customer_id"].isin(fraud_customer_ids)
        )
        < 0.999
    )
    assert (scored["flagged"] == (scored["probability"] > 0.45)).all()
    model_files = sorted((tmp_path / "models").rglob("part-*"))
    assert_rows_equal(
        fraud_score_upsert(spark, LARGE, str(tmp_path)), scored.itertuples(index=False)
    )
    assert sorted((tmp_path / "models").rglob("part-*")) == model_files


def test_flight_delay_model_meets_holdout_auc_threshold(spark):
    flights = read_pandas_table(LARGE, "flights").drop_duplicates("flight_id")
    holdout = flights[
        parse_dates_strict(flights["flight_date"], "%m/%d/%Y") >= "2024-02-01"
    ]
    scored = holdout.merge(
        flight_delay_model(spark, LARGE).toPandas(), how="outer", validate="1:1"
    )
    assert len(scored) == len(holdout) and scored["probability"].between(0, 1).all()
    labelled = scored.dropna(subset="delay_30")
    assert compute_roc_auc(labelled["probability"], labelled["delay_30"]) >= 0.6


def test_recommendations_outperform_popularity_baseline(spark):
    recommendations = (
        basket_recommendations(spark, MEDIUM)
        .toPandas()
        .sort_values(["customer_id", "rec_rank"])
    )
    purchases = read_pandas_table(MEDIUM, "loan_transactions").rename(
        columns={"description": "product"}
    )
    purchases = (
        purchases.assign(day=parse_dates_strict(purchases["txn_date"]))[
            ["customer_id", "day", "product"]
        ]
        .dropna()
        .drop_duplicates()
    )
    training = purchases.query("day < '2023-10-01'")
    holdout = (
        purchases.query("day >= '2023-10-01'").drop(columns="day").drop_duplicates()
    )
    by_customer = recommendations.groupby("customer_id")
    assert (
        set(by_customer.groups) == set(training["customer_id"])
        and (by_customer["product"].nunique() == 3).all()
    )
    assert (
        recommendations["probability"].between(0, 1).all()
        and not (by_customer["probability"].diff() > 0).any()
    )
    bestsellers = training["product"].value_counts().index[:3]
    baseline_hits = (
        holdout["product"].isin(bestsellers)
        & holdout["customer_id"].isin(training["customer_id"])
    ).sum()
    assert len(recommendations.merge(holdout)) >= 1.1 * baseline_hits >= 330


def test_demand_forecasts_outperform_naive_baseline(spark):
    forecasts = demand_forecast_factory(spark, LARGE).toPandas()
    demand = read_finite_demand(LARGE)
    history = demand[
        demand["week_start"] <= demand["week_start"].max() - timedelta(days=28)
    ]
    assert (
        len(forecasts) == 4 * history["store_sku"].nunique()
        and np.isfinite(forecasts["prediction"]).all()
    )
    backtest = forecasts.merge(demand)
    naive = backtest["store_sku"].map(history.groupby("store_sku")["units"].last())
    assert (backtest["prediction"] - backtest["units"]).abs().mean() <= 0.95 * (
        naive - backtest["units"]
    ).abs().mean()


def test_demand_forecasts_ignore_future_data_and_append_each_run(
    spark, rough_dir, tables_dir, tmp_path
):
    rows = read_rows(rough_dir, "store_demand")
    cutoff = max(row["week_start"] for row in rows) - timedelta(days=28)
    modified_dir = tables_dir(
        store_demand=[
            {**r, "units": 1e6, "sku_category": "x"} if r["week_start"] > cutoff else r
            for r in rows
        ]
    )
    first_run = demand_forecast_factory(spark, rough_dir, str(tmp_path)).collect()
    assert_rows_equal(
        demand_forecast_factory(spark, modified_dir, str(tmp_path)), first_run
    )
    assert (
        spark.read.parquet(str(tmp_path / "run_log"))
        .select("run_id")
        .distinct()
        .count()
        == 2
    )
    assert spark.read.parquet(str(tmp_path / "predictions")).count() == 2 * len(
        first_run
    )


def test_adaptive_intervals_meet_coverage_and_scale_with_errors(spark):
    backtest = (
        adaptive_conformal_intervals(spark, LARGE)
        .toPandas()
        .merge(read_finite_demand(LARGE))
    )
    assert (
        backtest["week_start"].min() >= date(2022, 2, 1)
        and (backtest["error_scale"] > 0).all()
    )
    assert (
        0.84
        <= backtest["units"]
        .between(backtest["lower_bound"], backtest["upper_bound"])
        .mean()
        <= 0.96
    )
    assert (
        backtest["error_scale"].corr((backtest["units"] - backtest["prediction"]).abs())
        > 0
    )


def test_plan_forecast_extrapolates_stable_segments(spark, tables_dir, tmp_path):
    months = pd.date_range("2020-01-01", "2023-01-01", freq="MS")
    orders = [(1, month, 300.0 if month.month == 12 else 100.0) for month in months] + [
        (2, months[20], 50.0),
        (3, months[-1], 9.0),
    ]
    input_dir = tables_dir(
        orders=[
            dict(zip(("o_custkey", "o_orderdate", "o_totalprice"), order), o_orderkey=n)
            for n, order in enumerate(orders)
        ],
        customer=[
            {"c_custkey": n, "c_mktsegment": name}
            for n, name in enumerate(["steady", "ended", "new"], 1)
        ],
    )
    expected = [
        ("steady", 1400.0, 1400.0, 1400.0, 0.0, 0.0),
        ("ended", 0.0, 0.0, 50.0, None, -100.0),
    ]
    assert_rows_equal(segment_plan_forecast(spark, input_dir, str(tmp_path)), expected)
    plan = (
        spark.read.parquet(str(tmp_path / "monthly_plan"))
        .where("is_total AND is_forecast")
        .toPandas()
    )
    assert len(plan) == 12 and plan.loc[
        plan["revenue"].idxmax(), "month_start"
    ] == date(2023, 12, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_volume_profiles_outperform_previous_day_baseline(spark, scale):
    profiles = (
        volume_profile_forecast(spark, data_dir(scale))
        .toPandas()
        .set_index(["symbol", "minute_of_day"])
    )
    trades = read_pandas_table(data_dir(scale), "events").query("value > 0")
    days = trades["ts"].dt.normalize()

    def compute_volume_shares(day):
        day_trades = trades[days == day]
        volumes = day_trades.groupby(
            ["event_type", day_trades["ts"].dt.hour * 60 + day_trades["ts"].dt.minute]
        )["value"].sum()
        return (volumes / volumes.groupby(level=0).transform("sum")).reindex(
            profiles.index, fill_value=0.0
        )

    assert len(profiles) == 5 * 1440 and profiles["predicted_share"].min() >= 0
    assert np.allclose(
        profiles.groupby("symbol")["predicted_share"].sum(), 1
    ) and np.allclose(profiles["actual_share"], compute_volume_shares(days.max()))
    errors = [
        ((forecast - profiles["actual_share"]) ** 2).mean()
        for forecast in (
            profiles["predicted_share"],
            compute_volume_shares(days.max() - timedelta(days=1)),
        )
    ]
    assert errors[0] <= errors[1]


def test_attribution_explains_revenue_and_credits_only_recent_spend(spark):
    weeks = read_pandas_table(MEDIUM, "marketing_weeks").drop_duplicates(
        ["market_id", "week_start"]
    )
    joined = weeks.merge(marketing_attribution(spark, MEDIUM).toPandas()).sort_values(
        "week_start"
    )
    assert np.allclose(
        joined[list(CONTRIBUTION_COLUMNS)].sum(axis=1),
        joined["predicted"] - joined["baseline"],
    )
    for spend_col, contribution_col in zip(SPEND_COLUMNS, CONTRIBUTION_COLUMNS):
        recent_spend_weeks = (
            (joined[spend_col] > 0)
            .groupby(joined["market_id"])
            .transform(lambda has_spend: has_spend.rolling(12, min_periods=1).sum())
        )
        assert (
            joined[contribution_col].min() >= 0
            and not joined[contribution_col][recent_spend_weeks == 0].any()
        )
    explained_variance = [
        1 - (m["revenue"] - m["predicted"]).var() / m["revenue"].var()
        for _, m in joined.groupby("market_id")
    ]
    assert np.median(explained_variance) >= 0.5

    roas = channel_roas(spark, MEDIUM).toPandas()
    roas_totals = roas.groupby("market_id").sum(numeric_only=True)
    attribution_totals = joined.groupby("market_id")[["effect", "revenue"]].sum()
    assert np.allclose(
        roas_totals["contribution"], attribution_totals["effect"]
    ) and np.allclose(roas_totals.query("spend > 0")["spend_pct"], 100)
    assert (
        roas_totals["contribution"]
        .between(0, attribution_totals["revenue"], inclusive="neither")
        .mean()
        >= 0.9
    )
    assert roas.query("spend == 0")["roas"].isna().all()


def test_uplift_model_ranks_by_treatment_effect(spark):
    scored = (
        uplift_model(spark, LARGE)
        .toPandas()
        .merge(read_pandas_table(LARGE, "policies")[["policy_id", "binary_response"]])
    )
    response_rates = (
        scored.groupby([scored["uplift"] > scored["uplift"].median(), "treatment_ind"])[
            "binary_response"
        ]
        .mean()
        .unstack()
    )
    assert (response_rates[1] - response_rates[0]).diff().iloc[-1] >= 0.1


def test_uplift_ignores_treatment_and_response_of_scored_rows(
    spark, rough_dir, tables_dir
):
    def perturb_scored_row(row):
        is_scored = row["effective_date"] >= date(2023, 1, 1) and row[
            "treatment_ind"
        ] in (0, 1)
        return (
            {**row, "treatment_ind": 1 - row["treatment_ind"], "binary_response": 1}
            if is_scored
            else row
        )

    expected = uplift_model(spark, rough_dir).drop("treatment_ind").collect()
    assert all(0 <= row["p0"] <= 1 and 0 <= row["p1"] <= 1 for row in expected)
    modified_dir = tables_dir(
        policies=list(map(perturb_scored_row, read_rows(rough_dir, "policies")))
    )
    assert_rows_equal(uplift_model(spark, modified_dir).drop("treatment_ind"), expected)


def test_loss_model_is_calibrated_and_meets_claim_auc_threshold(spark):
    priced = (
        insurance_loss_model(spark, LARGE)
        .toPandas()
        .merge(read_pandas_table(LARGE, "policies")[["policy_id", "claim_count"]])
    )
    actual_to_expected = priced["loss"].sum() / priced["expected_loss"].sum()
    assert 0.8 <= actual_to_expected <= 1.25 and (
        priced[["frequency", "severity"]] > 0
    ).all(axis=None)
    assert np.allclose(
        priced["premium"],
        (priced["frequency"] * priced["severity"] + 150) / 0.7 * actual_to_expected,
    )
    assert compute_roc_auc(priced["frequency"], priced["claim_count"] > 0) >= 0.6


@pytest.mark.parametrize(
    "job",
    [
        insurance_loss_model,
        marketing_attribution,
        adaptive_conformal_intervals,
        flight_delay_model,
    ],
)
def test_predictions_are_finite_on_dirty_input(spark, rough_dir, job):
    numeric_output = job(spark, rough_dir).toPandas().select_dtypes("number")
    assert len(numeric_output) and np.isfinite(numeric_output).all(axis=None)


def test_fraud_model_relies_on_graph_features(spark):
    impacts = fraud_feature_impact(spark, MEDIUM).toPandas().set_index("feature")
    assert (impacts["impact_min"] <= impacts["impact_median"]).all() and (
        impacts["impact_median"] <= impacts["impact_max"]
    ).all()
    assert impacts["impact_min"].filter(like="fraud").max() > abs(
        impacts.loc["loan_type", "impact_median"]
    )


def test_risk_forecast_flags_only_the_failing_deployment(spark, tables_dir):
    days = pd.date_range("2024-02-01", "2024-04-05")
    log_rows = [
        {
            "request_id": 2 * n + is_failing,
            "deployment_id": deployment_id,
            "ts": day,
            "status_code": 500 if is_failing else 200,
            "cache_hit": True,
        }
        for n, day in enumerate(days)
        for is_failing, deployment_id in enumerate(["sound", "broken"])
    ]
    risks = deployment_risk_forecast(
        spark, tables_dir(prediction_log=log_rows)
    ).toPandas()
    assert (
        len(risks) == 10
        and (
            (risks["failure_risk"] > 0.5) == (risks["deployment_id"] == "broken")
        ).all()
    )
    assert (risks["drop_risk"] < 0.05).all()


def test_weighting_balances_confounding_channel(spark):
    shares = treatment_balance(spark, MEDIUM).toPandas()
    assert np.allclose(
        shares.groupby(["dimension", "treatment_ind"])[
            ["raw_share", "weighted_share"]
        ].sum(),
        1,
    )
    dealer_shares = shares.query("segment == 'dealer'")
    assert np.ptp(dealer_shares["weighted_share"]) < 0.1 * np.ptp(
        dealer_shares["raw_share"]
    )


def test_part_worths_identify_predictive_attribute(spark, tables_dir):
    offers = [
        {
            "treatment_ind": 1,
            "offer_value": 5 + n % 2,
            "offer_cost": n % 3,
            "binary_response": int(n % 7 < (5 if n % 2 else 2)),
        }
        for n in range(840)
    ]
    part_worths = (
        offer_part_worths(spark, tables_dir(policies=offers))
        .toPandas()
        .set_index(["attribute", "level"])
    )
    assert part_worths.loc[("offer_value", "6"), "part_worth"] == pytest.approx(
        np.log(5 / 2), abs=0.1
    )
    assert np.allclose(
        part_worths.loc["offer_cost", ["part_worth", "importance"]], 0, atol=1e-6
    )


def test_part_worths_include_every_level(spark, tables_dir):
    rng = np.random.default_rng(0)
    values = [*np.arange(6000) % 60, 99]
    costs = rng.integers(0, 3, 6001)
    offers = [
        {
            "treatment_ind": 1,
            "offer_value": value,
            "offer_cost": cost,
            "binary_response": int(responded),
        }
        for value, cost in zip(values, costs)
        for responded in [rng.random() < (0.6 if value >= 40 else 0.2)]
    ]
    part_worths = offer_part_worths(spark, tables_dir(policies=offers)).toPandas()
    by_value = (
        part_worths.query("attribute == 'offer_value'")
        .astype({"level": int})
        .set_index("level")
        .sort_index()
    )
    assert len(by_value) == 61 and by_value["share_of_offers"].sum() == pytest.approx(1)
    assert (
        by_value.loc[40:59, "part_worth"].min() > by_value.loc[:39, "part_worth"].max()
    )
    assert part_worths.query("attribute == 'offer_cost'")["importance"].max() < 0.03
