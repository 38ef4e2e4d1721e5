"""Tests for segmentation and multi-objective search, with dense pairwise NumPy reference computations."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from foresift.models.segments import find_segments
from foresift.models.trade_offs import Objective, Range, search_trade_offs
from foresift.operators.scoring import FormulaModel, PandasModel
from foresift.plans.marketing.budgets import SPEND_COLUMNS, multi_objective_search
from tests.support import assert_rows_equal, data_dir, read_pandas_table

MEDIUM_DATA_DIR = data_dir("sf0.01")


def squared_distances(points):
    squared_norms = (points**2).sum(axis=1)
    return squared_norms[:, None] + squared_norms - 2 * points @ points.T


def nearest(points, k=10):
    return np.argsort(
        squared_distances(points) + np.diag(np.full(len(points), np.inf))
    )[:, :k]


def test_silhouette_is_zero_for_single_segment_and_singletons(table):
    df = table(
        [("c", 1.0, "x"), ("b", None, "x"), ("a", np.inf, None)],
        "name string, `a.b` double, kind string",
    )
    output_cols = ["name", "segment_id", "segment_size", "silhouette"]
    assert_rows_equal(
        find_segments(df, "name", ["kind"]).members[output_cols],
        [(name, 0, 3, 0.0) for name in "abc"],
    )
    assert_rows_equal(
        find_segments(df, "name").members[output_cols],
        [("a", 0, 1, 0.0), ("b", 1, 2, 1.0), ("c", 1, 2, 1.0)],
    )


def dominated_area(costs, gains):
    order = np.argsort(costs)
    return np.diff(costs[order], append=1) @ np.maximum.accumulate(gains[order])


def test_budget_trials_approximate_true_pareto_front(spark, tmp_path):
    spend_cols = list(SPEND_COLUMNS)
    weeks = read_pandas_table(MEDIUM_DATA_DIR, "marketing_weeks").drop_duplicates(
        ["market_id", "week_start"]
    )
    weeks = weeks[
        np.isfinite(weeks[["revenue", *spend_cols]]).all(axis=1)
        & (weeks[spend_cols] >= 0).all(axis=1)
    ]
    all_trials = multi_objective_search(
        spark, MEDIUM_DATA_DIR, str(tmp_path)
    ).toPandas()
    hypervolume_ratios = []
    for market_id, market_weeks in (
        weeks.groupby("market_id")
        .filter(lambda group: len(group) >= 30)
        .groupby("market_id")
    ):
        trials = all_trials[all_trials["market_id"] == market_id]
        low = market_weeks[spend_cols].min()
        high = market_weeks[spend_cols].max()
        intercept, *slopes = np.linalg.lstsq(
            np.insert(np.sqrt(market_weeks[spend_cols].to_numpy()), 0, 1, axis=1),
            market_weeks["revenue"],
        )[0]
        cost = trials[spend_cols].sum(axis=1).to_numpy()
        gain = (np.sqrt(trials[spend_cols]) @ slopes).to_numpy()
        assert sorted(trials["trial"]) == list(range(1, 101)) and np.allclose(
            trials["total_spend"], cost
        )
        assert np.allclose(trials["predicted_revenue"], intercept + gain, rtol=1e-7)
        steps = (trials[spend_cols] - low) * 100
        assert np.allclose(steps, steps.round().abs(), rtol=0, atol=1e-5) and (
            trials[spend_cols] <= high
        ).all(axis=None)
        objectives = np.column_stack(
            [trials["total_spend"], -trials["predicted_revenue"]]
        )
        is_dominated = (
            (objectives <= objectives[:, None]).all(axis=2)
            & (objectives < objectives[:, None]).any(axis=2)
        ).any(axis=1)
        assert list(trials["is_pareto"]) == list(~is_dominated)

        optimal_spend = np.clip(
            np.outer(np.geomspace(1e-4, 1e4, 4000), np.maximum(slopes, 0)) ** 2,
            low.values,
            high.values,
        )
        min_gain = np.sqrt(np.where(np.greater(slopes, 0), low, high)) @ slopes
        max_hypervolume = dominated_area(
            optimal_spend.sum(axis=1) / high.sum(),
            np.sqrt(optimal_spend) @ slopes - min_gain,
        )
        hypervolume_ratios.append(
            dominated_area(cost / high.sum(), gain - min_gain) / max_hypervolume
        )
    assert (
        len(all_trials) == 100 * len(hypervolume_ratios)
        and np.mean(hypervolume_ratios) >= 0.9
    )
    assert (
        len(pd.read_parquet(tmp_path / "pareto_trials"))
        == all_trials["is_pareto"].sum()
    )


def test_search_fixes_other_features_at_mean_and_supports_custom_objectives(
    table, tmp_path
):
    product_model = PandasModel(["x", "other"], lambda pdf: pdf["x"] * pdf["other"])
    objectives = [
        Objective("product", product_model, lambda score: F.abs(score - 12), weight=3),
        Objective("size", FormulaModel(["x"], lambda: {"score": col("x")})),
    ]
    df = table([(9.0, 2.0), (9.0, 4.0), (1.0, None)], "x double, other double")
    trials = search_trade_offs(
        df, objectives, {"x": Range(2, None, 1)}, str(tmp_path), trials=61
    )
    assert trials.count() == 61
    assert_rows_equal(
        trials.where("is_pareto").select("x", "product").distinct(),
        [(2.0, 6.0), (3.0, 9.0), (4.0, 12.0)],
    )
    with pytest.raises(ValueError, match="2 to 30"):
        search_trade_offs(df, objectives[:1], {"x": Range()}, str(tmp_path))
