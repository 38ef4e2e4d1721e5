"""Check reporting jobs against hand-computed results on small inputs, and verify their output tables."""

import math
from datetime import date, datetime, timedelta

import pytest

from foresift.operators.reshape import normalize_scored_columns
from foresift.plans.demand.assembly import what_if_scenarios
from foresift.plans.marketing.mix_features import (
    marketing_mix_features,
    named_carry_over,
)
from foresift.plans.monitoring.health import deployment_health_daily
from foresift.plans.monitoring.variants import variant_trace_summary
from foresift.plans.quality.profiles import data_dictionary
from foresift.plans.signals.waveforms import spectral_features
from foresift.sources.locations import Location
from tests.support import assert_rows_equal


def week(offset):
    return date(2024, 1, 1) + timedelta(weeks=offset)


def make_requests(*rows):
    fields = ("request_id", "status_code", "response_ms", "score", "actual")
    common_fields = {"deployment_id": "d", "model_name": "m", "cache_hit": True}
    return [
        dict(zip(fields, row), ts=datetime(2024, 3, day), **common_fields)
        for day, *row in rows
    ]


def test_variant_summary_deduplicates_requests_and_evaluates_only_valid_labels(
    spark, tables_dir
):
    prediction_log = make_requests(
        (1, 1, 200, 10, 0.5, 1),
        (1, 1, 200, 10, 0.5, 1),
        (1, 2, 200, 30, 0.4, 1),
        (1, 3, 500, None, 0.2, 7),
    )
    assert_rows_equal(
        variant_trace_summary(spark, tables_dir(prediction_log=prediction_log)),
        [("d", "m", 3, 2, 0.5, 20.0)],
    )


def test_deployment_health_flags_service_failure_and_day_before_metric_drop(
    spark, tables_dir
):
    healthy_requests = make_requests((1, 1, 200, 10, 0.9, 1), (1, 2, 200, 30, 0.1, 0))
    degraded_requests = make_requests(
        (2, 3, 200, 10, 0.2, 1), (2, 4, 200, 20, 0.8, 0), (2, 5, 503, 2000, None, None)
    )
    health = deployment_health_daily(
        spark, tables_dir(prediction_log=healthy_requests + degraded_requests)
    )
    columns = [
        "n_requests",
        "server_error_rate",
        "response_median",
        "auc",
        "f1",
        "service_fail",
        "significant_drop",
    ]
    assert_rows_equal(
        health[columns],
        [(2, 0.0, 20.0, 1.0, 1.0, 0, 1), (3, 1 / 3, 20.0, 0.0, 0.0, 1, 0)],
    )


def test_channel_adstock_parameters_are_parsed_from_feature_name(spark, tables_dir):
    weeks = [
        {
            "market_id": 1,
            "week_start": week(n),
            "revenue": 10.0 * n,
            "tv_spend": spend,
            "ooh_spend": spend,
        }
        for n, spend in enumerate([40.0, 0.0, 0.0])
    ]
    tuned_feature_names = ["tv_spend (L=3, P=1, D=0_5)"]
    features = marketing_mix_features(
        spark, tables_dir(marketing_weeks=weeks), None, 2, 0, 0.25, tuned_feature_names
    )
    expected = [(None, 10.0, 32.0), (0.0, 20.0, 8.0), (10.0, 10.0, 0.0)]
    assert_rows_equal(features["revenue_lag_1", "tv_adstock", "ooh_adstock"], expected)
    with pytest.raises(ValueError, match="printer"):
        named_carry_over("printer (L=3, P=1, D=0_5)")


def test_scenarios_read_export_with_merge_suffixes(spark, tables_dir, tmp_path):
    header = "store_sku_x,store_sku_y,week_start,run_name,units_PREDICTION,PREDICTION_80_LOW,offset_y"
    (tmp_path / "export.csv").write_text(
        f"{header}\na,z,{week(1)},promo_off,2.5,1,0\na,z,{week(1)},promo_on,4.0,1,0\n"
    )
    export = Location("csv", f"{tmp_path}/export.csv")
    assert normalize_scored_columns(export.read(spark)).columns[3:] == [
        "prediction",
        "prediction_80_low",
        "offset_y",
    ]
    input_dir = tables_dir(
        store_demand=[{"store_sku": "a", "week_start": week(0), "units": 3.0}]
    )
    scenarios = what_if_scenarios(spark, input_dir, export=export)
    assert_rows_equal(
        scenarios["store_sku", "units", "promo_gain"],
        [("a", 3.0, None), ("a", None, 1.5)],
    )


def test_saved_data_dictionary_ranks_columns_by_missing_values(
    spark, tables_dir, tmp_path
):
    input_dir = tables_dir(labels=[{"doc_id": 1, "quality": 1}, {"doc_id": 2}])
    result = data_dictionary(spark, input_dir, str(tmp_path), table="labels")
    saved = spark.read.parquet(f"{tmp_path}/data_dictionary")
    assert saved.columns == result.columns
    assert_rows_equal(
        saved["report_rank", "column_name"],
        [(1, "toxic"), (2, "quality"), (3, "doc_id")],
    )


def test_spectral_features_are_saved_as_one_row_per_signal(spark, rough_dir, tmp_path):
    measure_counts = (
        spectral_features(spark, rough_dir, str(tmp_path))
        .groupBy("measure")
        .count()
        .collect()
    )
    saved = spark.read.parquet(f"{tmp_path}/spectral_features")
    assert {n for _, n in measure_counts} == {saved.count()}
    assert all(
        any(column.startswith(measure) for column in saved.columns)
        for measure, _ in measure_counts
    )
