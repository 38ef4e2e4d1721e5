"""Test jobs against hand-computed results on small inputs covering ties, nulls and boundary values."""

import json
import logging
import math
from datetime import date, datetime

import pytest

from foresift.functions.distributions import shapiro_wilk_p
from foresift.operators.dictionary import describe_columns
from foresift.operators.hierarchy import compare_on_holdout
from foresift.operators.profiling import type_suggestions
from foresift.operators.reshape import strengths_by_feature
from foresift.operators.signals import spectral_summaries
from foresift.plans.aviation.delays import flight_panel_features
from foresift.plans.churn.framing import churn_labels_monthly
from foresift.plans.corpus.conversations import conversation_assembly
from foresift.plans.demand.assembly import cold_start_assembly
from foresift.plans.demand.hierarchy import reconciliation_holdout_report
from foresift.plans.demand.intervals import conformal_intervals
from foresift.plans.exchange.declarations import (
    declared_feature_discovery,
    run_discovery,
)
from foresift.plans.finance.trading import volume_profile_bars
from foresift.plans.governance.leaderboards import (
    feature_group_impact,
    project_leaderboard,
)
from foresift.plans.insurance.portfolio import partial_dependence_binned
from foresift.plans.insurance.sites import build_scoring_grid, site_exclusion_grid
from foresift.plans.lending.fraud import fraud_graph_features
from foresift.plans.monitoring.accuracy import profit_threshold
from foresift.plans.monitoring.explanations import explanation_columns_gather
from foresift.plans.monitoring.health import feature_drift_daily
from foresift.sources.locations import Location
from tests.support import assert_rows_equal


def make_dict_rows(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def test_leaderboard_respects_metric_sort_direction(spark, tables_dir):
    scores = [
        (metric, score)
        for metric in ("R Squared", "Gini Norm", "RMSE")
        for score in (0.1, 0.3, 0.5, 0.9)
    ]
    assets = [
        (f"m{n}", "model", metric, metric, score)
        for n, (metric, score) in enumerate(scores)
    ]
    data_dir = tables_dir(
        ml_assets=make_dict_rows(
            "asset_id asset_type project_id metric validation_score", *assets
        )
    )
    top_models = (
        project_leaderboard(spark, data_dir)
        .filter("model_rank = 1")
        .select("metric", "validation_score")
    )
    assert_rows_equal(
        top_models, [("R Squared", 0.9), ("Gini Norm", 0.9), ("RMSE", 0.1)]
    )


def test_feature_impacts_are_grouped_by_mapping_table(spark, tables_dir, tmp_path):
    (tmp_path / "groups.csv").write_text(
        "feature,feature_group\nage,Person\nsex,Person\n"
    )
    impacts = [
        ("age", 2.0),
        ("age", 2.0),
        ("sex", -1.0),
        ("Age", 0.5),
        (None, 0.5),
        ("x", math.nan),
    ]
    models = [("a", "model", impacts), ("b", "model", [("age", 1.0), ("x", -1.0)])]
    data_dir = tables_dir(
        ml_assets=make_dict_rows("asset_id asset_type impacts", *models)
    )
    expected = [
        *[("a", "Person", 3.0, 0.75), ("a", "Other Features", 1.0, 0.25)],
        *[("b", "Person", 1.0, None), ("b", "Other Features", -1.0, None)],
    ]
    actual = feature_group_impact(
        spark, data_dir, Location.parse(f"csv-lines:{tmp_path}/groups.csv")
    )
    assert_rows_equal(actual.drop("project_id"), expected)


def test_gathered_explanations_preserve_position_and_case(spark, tables_dir, tmp_path):
    explanations = [("age", 1.0), None, ("Age", None), ("age", 3.0)]
    data_dir = tables_dir(
        prediction_log=make_dict_rows(
            "request_id explanations", (1, explanations), (1, explanations), (2, None)
        )
    )
    assert_rows_equal(
        explanation_columns_gather(spark, data_dir, str(tmp_path)),
        [(1, "Age", 2, None), (1, "age", 3, 3.0)],
    )
    assert len(spark.read.parquet(f"{tmp_path}/flat_explanations").columns) == 2 + 2 * 4
    wide_df = spark.read.parquet(f"{tmp_path}/strengths_by_feature")
    assert wide_df.columns == [
        "request_id",
        "deployment_id",
        "strength_Age",
        "strength_age_2",
    ]
    assert_rows_equal(wide_df, [(1, None, None, 3.0), (2, None, None, None)])
    flat_df = spark.read.parquet(f"{tmp_path}/flat_explanations")
    groups = strengths_by_feature(
        flat_df, "explanations_feature_{}", "explanations_strength_{}", width=1
    )
    assert [group.columns[2:] for group in groups] == [
        ["strength_Age"],
        ["strength_age"],
    ]


def test_binning_merges_duplicate_edges_and_skips_empty_bins_without_renumbering(
    spark, tables_dir
):
    policies = make_dict_rows(
        "customer_tenure no_claim_bonus",
        *[(tenure, 10) for tenure in (0, 0, 0, 0, 3, 3, 9, None)],
    )
    bins = partial_dependence_binned(spark, tables_dir(policies=policies))
    expected = [
        ("width", 1, 0, 3, 6),
        ("width", 3, 6, 9, 1),
        ("quantile", 1, 0, 3, 6),
        ("quantile", 2, 3, 9, 1),
    ]
    assert_rows_equal(
        bins.select("binning", "bin_index", "bin_lower", "bin_upper", "n"), expected
    )


def test_scoring_grid_handles_concave_polygon(spark, table, tmp_path):
    vertices = [(100, 0), (140, 0), (140, 10), (115, 10), (115, 45), (100, 45)]
    regions = table(
        [("L", vertices)], "name string, outline array<struct<x: long, y: long>>"
    )
    interior_cells = {(x, 0) for x in range(4)} | {(0, y) for y in range(4)}
    boundary_cells = {(1, 1), (2, 1), (3, 1), (1, 2), (1, 3)}
    expected = [
        ("L", x, y, 10.5 + x, 0.5 + y, (x, y) in interior_cells)
        for x, y in interior_cells | boundary_cells
    ]
    assert_rows_equal(
        build_scoring_grid(regions, ["name"], 10, 10, str(tmp_path)), expected
    )
    assert spark.read.parquet(f"{tmp_path}/scoring_cells").count() == len(
        interior_cells
    )


def test_exclusion_grid_includes_empty_cells_in_bounding_box(spark, tables_dir):
    data_dir = tables_dir(
        policies=make_dict_rows(
            "longitude latitude claim_count", (0.5, 0.5, 1), (1.2, 0.2, 0)
        )
    )
    cells = site_exclusion_grid(
        spark, data_dir, cells_per_degree=1, box=(0, 0, 2.5, 0.5)
    )
    assert_rows_equal(cells, [(1, 0, 1.5, 0.5, 1), (2, 0, 2.5, 0.5, 0)])


def test_spectral_summaries_of_silence_impulse_and_sinusoid(table):
    tone = [math.cos(math.pi * i / 2) for i in range(400)]
    signals = table(
        [(0, [0.0] * 8), (1, [2.0]), (2, tone), (3, []), (4, [None])],
        "id int, signal array<double>",
    )
    silence, impulse, sinusoid = (
        spectral_summaries(signals, ["id"], "signal", 16, 16).orderBy("id").collect()
    )
    assert (silence.n_frames, silence.centroid_max_value, silence.rolloff_mean) == (
        3,
        0,
        0,
    )
    assert (impulse.n_frames, impulse.centroid_std, impulse.rolloff_mean) == (
        1,
        None,
        7,
    )
    assert [
        impulse.centroid_mean,
        impulse.bandwidth_2_mean**2,
        impulse.flatness_mean,
    ] == pytest.approx([4, 60 / 9, 1])
    assert [
        sinusoid.centroid_median,
        sinusoid.bandwidth_3_median**3,
        sinusoid.rolloff_median,
    ] == pytest.approx([4, 0.5, 5])


def test_shapiro_wilk_matches_published_values():
    # Reference data: weights of 11 men from the original Shapiro-Wilk paper, and mpg from mtcars (Motor Trend, 1974).
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    mpg = [
        21.0,
        21.0,
        22.8,
        21.4,
        18.7,
        18.1,
        14.3,
        24.4,
        22.8,
        19.2,
        17.8,
        16.4,
        17.3,
        15.2,
        10.4,
        10.4,
    ]
    mpg += [
        14.7,
        32.4,
        30.4,
        33.9,
        21.5,
        15.5,
        15.2,
        13.3,
        19.2,
        27.3,
        26.0,
        30.4,
        15.8,
        19.7,
        15.0,
        21.4,
    ]
    assert list(map(shapiro_wilk_p, (weights, mpg, [1, 2, 4]))) == pytest.approx(
        [0.0067, 0.1229, 0.6369], abs=1e-4
    )


def test_data_dictionary_profiles_and_ranks_columns(spark):
    df = spark.range(6000).selectExpr(
        "element_at(array('b', 'a', NULL), int(id % 3 + 1)) AS `a word`",
        "if(id < 4000, id, double('nan')) AS even",
        "bit_count(xxhash64(id)) AS bell",
        "if(id = 0, NULL, id % 2) AS flag",
        "string(NULL) AS nothing",
    )
    profiles = describe_columns(df).orderBy("report_rank").collect()
    assert [
        (*row[:6], len(json.loads(row.sample_values)), *row[7:]) for row in profiles
    ] == [
        ("nothing", "string", 6000, 0, None, None, 0, None, "High", 1),
        ("a word", "string", 2000, 2, "a", 2000, 2, None, "High", 2),
        ("even", "double", 2000, 4000, None, None, 5, True, "High", 3),
        ("flag", "bigint", 1, 2, None, None, 2, None, "Low", 4),
        (
            "bell",
            "int",
            0,
            df.select("bell").distinct().count(),
            None,
            None,
            5,
            False,
            None,
            5,
        ),
    ]


def test_trailing_decimal_point_is_inferred_as_float(table):
    assert_rows_equal(
        type_suggestions(table([("5.",), ("6.5",)], "amount string")),
        [("amount", 2, "float")],
    )


def test_holdout_comparison_keeps_leaf_forecasts_non_negative(table):
    forecasts = table(
        [(None, 2.0), ("a", 10.0), ("b", 1.0)], "shop string, base double"
    )
    actuals = table([(None, 7.0), ("a", 6.0), ("b", 1.0)], "shop string, actual double")
    expected = [
        *[("base", 0, 2, 11.0, 2.0, 1.0), ("base", 1, 1, 2.0, 5.0, 1.0)],
        *[("bottom_up", 0, 2, 11.0, 2.0, 1.0), ("bottom_up", 1, 1, 11.0, 4.0, 0.8)],
        *[("ols", 0, 2, 6.0, 0.5, 0.25), ("ols", 1, 1, 6.0, 1.0, 0.2)],
    ]
    assert_rows_equal(
        compare_on_holdout(forecasts, actuals, ["shop"]).drop("similarity"), expected
    )


@pytest.mark.parametrize("weeks", [1, 3])
def test_holdout_report_requires_one_week_of_history(spark, tables_dir, weeks):
    demand = [
        ("s_k", "r", "s", "k", date(2022, 1, 3 + 7 * n), [2.0, 4.0, 9.0][n])
        for n in range(weeks)
    ]
    data_dir = tables_dir(
        store_demand=make_dict_rows(
            "store_sku store_region store sku week_start units", *demand
        )
    )
    expected = [
        (name, level, 1, 3.0, 6.0, 1.0, None)
        for name in ("base", "bottom_up", "ols")
        for level in range(4)
    ]
    assert_rows_equal(
        reconciliation_holdout_report(spark, data_dir), expected if weeks > 1 else []
    )


def test_declared_features_are_point_in_time_correct(spark, tables_dir, tmp_path):
    order_specs = [(1, 1, 0.1), (2, 2, 0.2), (3, 31, 5.0), (4, 31, 7.0)]
    orders = [
        (key, 7, datetime(2020, 1, day), price) for key, day, price in order_specs
    ]
    data_dir = tables_dir(
        orders=make_dict_rows("o_orderkey o_custkey o_orderdate o_totalprice", *orders),
        customer=make_dict_rows("c_custkey c_acctbal", (7, 50.0)),
    )
    features = declared_feature_discovery(spark, data_dir).orderBy("o_orderkey")
    actual = features.select(
        "customer_c_acctbal", "earlier_n_365d", "earlier_o_totalprice_sum_30d"
    ).collect()
    assert actual == [(50.0, 0, None), (50.0, 0, 0.1), (50.0, 2, 0.3), (50.0, 2, 0.3)]
    (tmp_path / "wrong.json").write_text(
        '{"prediction_point": "day", "relationships": [{"tabel": "orders"}]}'
    )
    with pytest.raises(ValueError, match="tabel"):
        run_discovery(
            spark, tmp_path / "wrong.json", {}, Location("parquet", f"{tmp_path}/out")
        )


def test_page_files_are_concatenated_in_numeric_order(spark, tmp_path):
    for name, text in {
        "report_10.txt": "end",
        "report_2.txt": "start",
        "notes.txt": "no page",
    }.items():
        (tmp_path / name).write_text(text)
    assert_rows_equal(
        conversation_assembly(spark, str(tmp_path), "*.txt"),
        [("report", 2, 10, "start\n\nend")],
    )


def test_cold_start_falls_back_to_category_mean_and_reports_all_series_types(
    spark, tables_dir, tmp_path, caplog
):
    week = date(2022, 10, 3)
    series_types = {"old": "ongoing", **{f"new {n}": f"kind {n}" for n in range(60)}}
    demand = [
        (series, week, series_type, "tea", 4.0)
        for series, series_type in series_types.items()
    ]
    forecasts = [
        (series, week, run, "tea", 1.0)
        for series in series_types
        for run in ("warm_cold", "warm_cold_inp")
    ]
    forecasts += [("old", week, "ongoing", "tea", 6.0)] * 2 + [
        ("other", week, "ongoing", "tea", 10.0)
    ]
    data_dir = tables_dir(
        store_demand=make_dict_rows(
            "store_sku week_start series_type sku_category units", *demand
        ),
        demand_forecasts=make_dict_rows(
            "store_sku week_start run_name sku_category prediction", *forecasts
        ),
    )
    with caplog.at_level(logging.INFO, "foresift"):
        combined = cold_start_assembly(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        combined.select("pred_ongoing", "pred_combined"),
        [(6.0, 6.0)] + [(8.0, 1.0)] * 60,
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rmse_report").filter("series_type = 'kind 7'"),
        [("kind 7", 4, 3, 3, 3)],
    )
    assert sum(message.startswith("RMSE") for message in caplog.messages) == 62


def test_churn_labels_exclude_first_month_and_incomplete_horizons(spark, tables_dir):
    order_specs = [
        (1, 1, 1),
        (1, 2, 1),
        (1, 2, 28),
        (1, 6, 30),
        (1, 7, 1),
        (2, 10, 1),
        (None, 12, 1),
    ]
    orders = [
        (n, customer, datetime(2021, month, day))
        for n, (customer, month, day) in enumerate(order_specs)
    ]
    labels = churn_labels_monthly(
        spark,
        tables_dir(orders=make_dict_rows("o_orderkey o_custkey o_orderdate", *orders)),
    )
    assert_rows_equal(
        labels,
        [
            (1, date(2021, month, 1), *((2, 0, 1) if month == 3 else (2, 1, 0)))
            for month in (3, 4, 5)
        ],
    )


def test_fraud_features_count_edges_and_lenders(spark, tables_dir, tmp_path):
    loans = [
        (1, 1, 9, 2, "pending"),
        (2, 1, None, 2, "rejected"),
        (3, 2, 9, 2, "rejected"),
        (4, 3, 8, None, None),
    ]
    data_dir = tables_dir(
        loans=make_dict_rows(
            "loan_id customer_id loaner_id cosigner_id loan_status", *loans
        ),
        loan_profiles=make_dict_rows(
            "customer_id fraud_case credit_score",
            (1, 0, "1000"),
            (2, 0, "99"),
            (2, 1, "700"),
        ),
    )
    expected = [
        (1, 1, 0, 4, 1, 1, 1, -9999, 1, "", "holdout"),
        (3, 2, 1, 3, 0, 0, 1, 700, 1, "", "train"),
        (4, 3, 0, 1, 0, 0, 0, -9999, 0, "", "train"),
    ]
    assert_rows_equal(fraud_graph_features(spark, data_dir, str(tmp_path)), expected)
    assert [
        spark.read.csv(f"{tmp_path}/fraud_{split}", header=True).count()
        for split in ("train", "holdout")
    ] == [2, 1]


def test_drift_starts_on_day_eight_and_assigns_ties_to_lower_bin(spark, tables_dir):
    requests = [(1, 5.0, "web"), (7, 5.0, "web"), (8, 6.0, None), (8, 6.0, None)]
    log = [
        (n, "d", datetime(2024, 3, day, 23), (amount, 0, channel), 0.5)
        for n, (day, amount, channel) in enumerate(requests)
    ]
    data_dir = tables_dir(
        prediction_log=make_dict_rows(
            "request_id deployment_id ts features score", *log, log[0]
        )
    )
    drift_metrics = (4 / 3 * math.log(5), 2 / 3)
    expected = [
        ("amount", *drift_metrics, "red"),
        ("channel", *drift_metrics, "orange"),
        ("score", 0.0, 0.0, "green"),
    ]
    assert_rows_equal(
        feature_drift_daily(spark, data_dir).select(
            "feature", "psi", "dissimilarity", "risk"
        ),
        expected,
    )


def test_conformal_intervals_interpolate_and_repair_crossed_quantiles(
    spark, tables_dir, caplog
):
    week = date(2022, 1, 3)
    forecasts = [(series, week, "backtest", 10.0, 9.0, 11.0) for series in "abc"]
    forecasts.append(("z", week, "first model", 50.0, 60.0, 40.0))
    data_dir = tables_dir(
        store_demand=make_dict_rows(
            "store_sku week_start units",
            ("a", week, 10.0),
            ("b", week, 20.0),
            ("c", week, None),
        ),
        demand_forecasts=make_dict_rows(
            "store_sku week_start run_name prediction q05 q95", *forecasts, forecasts[0]
        ),
    )
    with caplog.at_level(logging.INFO, "foresift"):
        intervals = conformal_intervals(spark, data_dir).drop("store_sku", "week_start")
    assert_rows_equal(
        intervals,
        [("absolute", 41.0, 59.0), ("signed", 50.5, 59.5), ("quantile", 33.0, 67.0)],
    )
    assert "Crossed quantiles repaired: {'forecasts': 1}" in caplog.messages
    assert sum(message.startswith("Intervals") for message in caplog.messages) == 3


def test_profit_ties_resolve_to_highest_threshold(spark, tables_dir):
    scores = [
        (3, 0.9, 1),
        (3, 0.5, 0),
        (3, 0.5, 0),
        (3, 0.5, 0),
        (3, 0.2, 1),
        (3, 1.5, 1),
        (4, 0.9, 0),
        (4, 0.8, 1),
    ]
    log = [
        (n, "d", "m", datetime(2024, month, 1), score, actual)
        for n, (month, score, actual) in enumerate(scores)
    ]
    data_dir = tables_dir(
        prediction_log=make_dict_rows(
            "request_id deployment_id model_name ts score actual", *log, log[4]
        )
    )
    assert_rows_equal(
        profit_threshold(spark, data_dir), [("d", "m", 0.9, -250, -250, 2)]
    )


def test_lookback_window_ends_two_days_before_flight(spark, tables_dir):
    rows = [
        (1, "01/06/2024", 100, True),
        (2, "01/07/2024", 40, True),
        (3, "01/08/2024", None, None),
    ]
    rows += [
        (4, "01/08/2024", 0, False),
        (5, "01/09/2024", 900, True),
        (6, "01/10/2024", 5, False),
        (7, "1/8/2024"),
    ]
    flights = [
        {**row, "carrier_code": "c"}
        for row in make_dict_rows("flight_id flight_date delay_minutes delay_30", *rows)
    ]
    features = (
        flight_panel_features(spark, tables_dir(flights=flights * 2))
        .filter("flight_id > 5")
        .collect()
    )
    expected = [
        (6, 3, 20.0, 40, 0.5, 4, 140 / 3, 100, 2 / 3, 0, None),
        (7, *[0, None, None, None] * 2, 0, None),
    ]
    assert_rows_equal([(row.flight_id, *row[2:12]) for row in features], expected)


def test_detailed_bars_include_mean_and_first_volume(spark, tables_dir):
    trades = [
        ("s", datetime(2024, 1, 1, 9, 0, second), value)
        for second, value in ((5, 4.0), (5, 3.0), (9, 2.0))
    ]
    bars = volume_profile_bars(
        spark,
        tables_dir(events=make_dict_rows("event_type ts value", *trades)),
        detailed=True,
    )
    assert_rows_equal(
        bars.select("n_trades", "volume_mean", "volume_first"), [(3, 3.0, 3.0)]
    )
