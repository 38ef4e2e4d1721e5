"""Tests for jobs with randomized, approximate or pseudonymized results, and for the side outputs that jobs write."""

import math
import re
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from foresift.operators.scoring import (
    FormulaModel,
    PandasModel,
    permutation_impacts,
    score_rows,
)
from foresift.operators.synthetic import generate_table
from foresift.plans.exchange.tables import synthetic_table
from foresift.plans.lending.defaults import split_assignment
from foresift.plans.lending.fraud import fraud_graph_features
from foresift.plans.lending.segments import borrower_sample
from foresift.plans.monitoring import explanations
from foresift.plans.quality.profiles import approx_column_profile
from foresift.sources.files import read_csv
from tests.support import (
    assert_rows_equal,
    data_dir,
    fetch_duckdb_rows,
    read_pandas_table,
    read_rows,
)


def assert_proportion_close(mask, expected):
    assert abs(np.mean(mask) - expected) <= 5 * math.sqrt(
        expected * (1 - expected) / len(mask)
    )


def test_splits_have_expected_proportions_and_are_independent(spark):
    splits = split_assignment(spark, data_dir("sf0.1")).toPandas()
    customers = splits[["customer_id", "group_fold"]].drop_duplicates()
    assert customers["customer_id"].is_unique
    for fold, proportion in enumerate([0.2] + [0.16] * 5):
        assert_proportion_close(customers["group_fold"] == fold, proportion)
        assert_proportion_close(splits[splits["strat_fold"] == fold]["in_sample"], 0.1)
        assert_proportion_close(
            splits[splits["group_fold"] == fold]["strat_fold"] == fold, proportion
        )
    for _, stratum in splits.groupby("bad_loan", dropna=False):
        holdout_size, *fold_sizes = np.bincount(stratum["strat_fold"])
        assert (
            abs(holdout_size - 0.2 * len(stratum)) <= 1
            and len(fold_sizes) == 5
            and np.ptp(fold_sizes) <= 1
        )


def test_sampling_is_independent_of_row_order(spark, rough_dir, tables_dir):
    reversed_dir = tables_dir(
        **{
            name: read_rows(rough_dir, name)[::-1]
            for name in ("loans", "loan_profiles")
        }
    )
    assert_rows_equal(
        split_assignment(spark, reversed_dir),
        split_assignment(spark, rough_dir).collect(),
    )
    sample = borrower_sample(spark, rough_dir, rows=30).toPandas()
    assert sample["customer_id"].nunique() == 30 and sample.notna().all(axis=None)
    assert_rows_equal(
        borrower_sample(spark, reversed_dir, rows=30), sample.itertuples(index=False)
    )


def test_generated_columns_match_specs(spark):
    table = synthetic_table(spark, data_dir("sf0.1")).toPandas()
    assert sorted(table["row_id"]) == list(
        range(1, len(read_pandas_table(data_dir("sf0.1"), "policies")) + 1)
    )
    quantity = table["quantity"].dropna()
    day_offsets = table["created"].map(lambda day: (day - date(2023, 1, 1)).days)
    assert (
        set(quantity) == set(range(101))
        and set(day_offsets) == set(range(365))
        and table["ratio"].between(0, 1).all()
    )
    expected_proportions = [
        (table["flag"], 0.5),
        (table["quantity"].isna(), 0.1),
        (quantity < 30, 30 / 101),
        (table["ratio"] < 0.3, 0.3),
        (table["flag"] & (table["ratio"] < 0.5), 0.25),
        (table["code"].str[0] == table["code"].str[1], 1 / 26),
        *(
            (table["tier"] == tier, proportion)
            for tier, proportion in zip("abc", (0.7, 0.2, 0.1))
        ),
    ]
    for mask, proportion in expected_proportions:
        assert_proportion_close(mask, proportion)
    assert table["token"].is_unique and table["note"].str.len().between(1, 200).all()
    for col_name, pattern in {
        "code": "[a-z]{8}",
        "token": "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
        "note": "[a-z]+( [a-z]+)*",
    }.items():
        assert table[col_name].str.fullmatch(pattern).all()


def test_generated_rows_depend_only_on_seed(spark):
    column_specs = [
        {"name": datatype, "datatype": datatype, "options": None}
        for datatype in ("id", "name", "word", "text", "uuid")
    ]
    baseline_rows = generate_table(spark, column_specs, 5, seed=1).collect()
    assert re.fullmatch("[A-Z][a-z]+ [A-Z][a-z]+", baseline_rows[0]["name"])
    assert_rows_equal(
        generate_table(spark, column_specs, 500, seed=1).where("row_id <= 5"),
        baseline_rows,
    )
    assert generate_table(spark, column_specs, 5, seed=2).collect() != baseline_rows


@pytest.mark.parametrize(
    "datatype, options",
    [
        ("colour", "{}"),
        ("list", '{"values": [1, 2], "weights": [1]}'),
        ("int", '{"smallest": 1}'),
        ("bool", '{"null_probability": 2}'),
        ("int", "{"),
    ],
)
def test_rejects_invalid_column_specs(spark, datatype, options):
    with pytest.raises(ValueError, match="Cannot generate the column 'x'"):
        generate_table(
            spark, [{"name": "x", "datatype": datatype, "options": options}], 1
        )


def test_approximate_profile_is_within_error_bounds(spark):
    transactions = read_pandas_table(data_dir("sf0.1"), "loan_transactions")
    profile = approx_column_profile(spark, data_dir("sf0.1")).collect()
    assert [row["column_name"] for row in profile] == list(transactions)
    for col_name, null_count, non_null_count, distinct_count, *quantiles in profile:
        values = transactions[col_name].dropna()
        assert (null_count, non_null_count) == (
            len(transactions) - len(values),
            len(values),
        ) and distinct_count == pytest.approx(values.nunique(), rel=0.05)
        for probability, value in zip((0.25, 0.5, 0.75, 0.99), quantiles):
            if col_name == "amount":
                assert (values < value).mean() - 0.005 <= probability <= (
                    values <= value
                ).mean() + 0.005 and value in set(values)
            else:
                assert value is None


def test_export_flattens_requests_and_pseudonymizes_usernames(
    spark, rough_dir, tmp_path, monkeypatch
):
    expected = sorted(
        fetch_duckdb_rows(rough_dir, explanations.__package__, "flattened_requests"),
        key=lambda row: row[0],
    )
    export_df = explanations.request_log_export(
        spark, rough_dir, str(tmp_path), secret="made-up secret"
    ).orderBy("request_id")
    assert_rows_equal(export_df.drop("user_alias"), [row[:-1] for row in expected])
    usernames = [row[-1] for row in expected]
    aliases = [row["user_alias"] for row in export_df.collect()]
    assert len(set(zip(usernames, aliases))) == len(set(usernames)) == len(
        set(aliases)
    ) and set(usernames) & set(aliases) == {None}
    assert "username" not in pd.read_parquet(tmp_path / "request_export")

    def export_aliases(secret):
        monkeypatch.setenv(explanations.SECRET_ENV_VAR, secret)
        return {
            row["user_alias"]
            for row in explanations.request_log_export(spark, rough_dir).collect()
        }

    assert export_aliases("made-up secret") == set(aliases) and export_aliases(
        ""
    ) & set(aliases) == {None}


def test_fraud_features_are_written_to_train_and_holdout_dirs(
    spark, rough_dir, tmp_path
):
    features_df = fraud_graph_features(spark, rough_dir, str(tmp_path))
    for split in ("train", "holdout"):
        written_df = read_csv(
            spark, str(tmp_path / f"fraud_{split}"), features_df.schema
        ).fillna("")
        assert_rows_equal(
            written_df, features_df.where(col("split_name") == split).collect()
        )


def test_pandas_model_scores_rows_and_requires_input_columns(table):
    model = PandasModel(["a", "b"], lambda pdf: pdf["a"] * pdf["b"].str.len())
    assert_rows_equal(
        score_rows(table([(2.0, "abc"), (None, "x")], "a double, b string"), model),
        [(2.0, "abc", 6.0), (None, "x", None)],
    )
    with pytest.raises(ValueError, match=r"\['b'\]"):
        score_rows(table([], "a double"), model)


def test_permutation_impact_equals_twice_explained_variance(spark):
    df = spark.range(20_000).selectExpr(
        "id", "id % 2 AS a", "sin(id) AS b", "id % 5 AS unused", "4 * a + b AS y"
    )
    model = FormulaModel(["a", "b", "unused"], lambda: {"score": expr("4 * a + b")})
    impacts = permutation_impacts(
        df, ["id"], model, expr("pow(score - y, 2)"), repeats=2
    )
    assert_rows_equal(
        impacts,
        [
            (repeat, *impact)
            for repeat in (1, 2)
            for impact in (("a", 8.0), ("b", 1.0), ("unused", 0.0))
        ],
        0.04,
    )
