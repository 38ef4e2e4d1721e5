"""Point-in-time features match a row-by-row reference, with no data leakage at or after the cutoff."""

import json
import logging
import random
from collections import Counter
from dataclasses import fields
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from foresift.operators.point_in_time.categories import (
    window_value_counts,
    window_variety,
)
from foresift.operators.point_in_time.discovery import (
    FeatureSwitches,
    Relationship,
    discover_features,
)
from foresift.operators.point_in_time.history import History, Lookback
from foresift.operators.point_in_time.medians import window_medians
from foresift.operators.point_in_time.moments import window_statistics
from foresift.plans.lending import recipe
from foresift.plans.retail.baskets import basket_history_features
from foresift.sources.files import write_csv
from foresift.sources.locations import Location
from foresift.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    fetch_duckdb_rows,
    read_pandas_table,
    read_rows,
    parse_dates_strict,
)

HOUR = timedelta(hours=1)
STATISTICS = ["sum", "min", "max", "avg", "std", "skewness", "kurtosis", "median"]


def reference_statistics(values):
    if not len(values):
        return [None] * len(STATISTICS)
    z = (values - values.mean()) / (values.std() or 1)
    higher_moments = (
        [np.mean(z**3), np.mean(z**4) - 3] if len(set(values)) > 2 else [None, None]
    )
    return [
        values.sum(),
        values.min(),
        values.max(),
        values.mean(),
        values.std(),
        *higher_moments,
        np.median(values),
    ]


def test_statistics_match_row_by_row_reference(table):
    rng = random.Random(2)
    start = datetime(1969, 12, 30)
    event_hours = [
        (rng.choice([1, 1, 1, 2, 3, None]), rng.randrange(120)) for _ in range(260)
    ]
    events = [
        (key, hour, rng.choice([None, 1e6, 1e6 + 1, 1e6 + rng.randrange(9)]))
        for key, hour in event_hours
    ]
    cutoffs = [
        (row_id, rng.choice([1, 2, 3, 4, None]), rng.randrange(130))
        for row_id in range(80)
    ]
    lookbacks = [Lookback(6 * HOUR), Lookback(30 * HOUR, 2 * HOUR)]
    history = History(
        table(
            [
                (row_id, key, start + hour * HOUR + HOUR / 2)
                for row_id, key, hour in cutoffs
            ],
            "id int, key int, at timestamp_ntz",
        ),
        table(
            [(key, start + hour * HOUR + HOUR / 3, x) for key, hour, x in events],
            "key long, ts timestamp_ntz, x double",
        ),
        *(["key"], "at", "ts", lookbacks, HOUR),
    ).narrowed()
    summaries = window_statistics(
        history, {"x": STATISTICS[:-1], "age": STATISTICS, "gap": STATISTICS}
    )
    features = history.attach(summaries, window_medians(history, ["x"]))

    expected = []
    for row_id, key, cutoff in cutoffs:
        row = [row_id]
        for window in lookbacks:
            window_events = [
                e
                for e in events
                if key
                and e[0] == key
                and window.end < (cutoff - e[1]) * HOUR <= window.start
            ]
            times = np.sort([hour for _, hour, _ in window_events])
            amounts = np.array([x for *_, x in window_events if x is not None])
            row += [
                len(window_events),
                *reference_statistics(amounts),
                *reference_statistics((cutoff - times) / 24),
                *reference_statistics(np.diff(times) / 24),
            ]
        expected.append(row)
    feature_names = [
        "n",
        *(
            f"{measure}_{name}"
            for measure in ("x", "age", "gap")
            for name in STATISTICS
        ),
    ]
    assert_rows_equal(
        features.select(
            "id", *(f"{name}_{w.label}" for w in lookbacks for name in feature_names)
        ),
        expected,
        1e-7,
    )


def test_window_variety_matches_value_count_summaries(spark, rough_dir):
    loans, transactions = (
        read_table(spark, rough_dir, name) for name in ("loans", "loan_transactions")
    )
    history = recipe.build_transaction_history(
        loans, transactions, [Lookback.days(5, 2), Lookback.days(30, 1)]
    )
    expected = window_value_counts(history, recipe.transaction_attributes()).drop(
        "value_counts"
    )
    assert_rows_equal(
        window_variety(history, recipe.transaction_attributes()), expected.collect()
    )


def test_features_are_exact_for_frequent_intraday_orders(spark, tables_dir):
    rng = random.Random(4)
    start = datetime(2024, 1, 1)
    orders = [
        {
            "o_orderkey": n,
            "o_custkey": rng.choice([1, 1, 1, 2, n]),
            "o_orderdate": start + rng.random() * 1500 * HOUR,
        }
        for n in range(500)
    ]
    line_items = [
        {
            "l_orderkey": n % 450,
            "l_partkey": rng.randrange(900),
            "l_extendedprice": rng.expovariate(0.01),
            "l_shipdate": start,
        }
        for n in range(1200)
    ]
    input_dir = tables_dir(orders=orders, lineitem=line_items)
    orders_df = read_table(spark, input_dir, "orders")
    minute_history = History(
        orders_df,
        orders_df,
        ["o_custkey"],
        "o_orderdate",
        "o_orderdate",
        [Lookback.days(31, 1)],
        HOUR / 60,
    )
    assert minute_history.cell_widths() == [1, 16, 256, 4096, 65536]
    assert_matches_sql(
        basket_history_features, basket_history_features(spark, input_dir), input_dir
    )


def test_invalid_lookbacks_are_rejected(table):
    df = table([], "key int, day date")
    with pytest.raises(ValueError, match="start > end"):
        Lookback.days(1, 1)
    with pytest.raises(ValueError, match="multiples"):
        History(df, df, ["key"], "day", "day", [Lookback(36 * HOUR)])
    with pytest.raises(ValueError, match="names"):
        History(df, df, ["key"], "day", "day", [Lookback.days(7), Lookback.days(7, 1)])


def iter_thirty_day_windows(input_dir):
    loans = read_pandas_table(input_dir, "loans")
    transactions = read_pandas_table(input_dir, "loan_transactions")
    transactions["day"] = parse_dates_strict(transactions["txn_date"])
    for loan, cutoff in zip(loans.itertuples(), parse_dates_strict(loans["loan_date"])):
        customer_txns = transactions[transactions["customer_id"] == loan.customer_id]
        yield loan.loan_id, customer_txns[
            (customer_txns["day"] < cutoff)
            & (customer_txns["day"] >= cutoff - timedelta(days=30))
        ]


def test_recipe_reads_csv_and_catalog_inputs_and_saves_every_feature(
    spark, rough_dir, tmp_path, caplog
):
    write_csv(
        read_table(spark, rough_dir, "loans").where(
            "loan_date NOT RLIKE '^2023-1-5|\\n'"
        ),
        str(tmp_path / "loans"),
    )
    read_table(spark, rough_dir, "loan_profiles").createOrReplaceTempView("applicants")
    inputs = {
        "applications": Location("csv", f"file:{tmp_path}/loans"),
        "loan_profiles": Location("table", "applicants"),
        "loan_transactions": Location(
            "parquet", f"{rough_dir}/loan_transactions.parquet"
        ),
    }
    with caplog.at_level(logging.INFO, "foresift"):
        saved = recipe.run_feature_recipe(
            spark, inputs, Location("csv", str(tmp_path / "features"))
        )
    assert (
        "Input applications" in caplog.text
        and f"Saved {inputs['applications'].read(spark).count()} rows" in caplog.text
    )
    for row in saved.where("n_30d > 0").collect():
        assert (
            sum(json.loads(row["description_value_counts_30d"]).values())
            == row["n_30d"]
        )
    assert {
        "account_token_value_counts_7d",
        "weekday_entropy_30d",
        "monthday_most_frequent_7d",
    } <= set(saved.columns)
    with pytest.raises(ValueError, match="loan_transactions"):
        recipe.run_feature_recipe(
            spark, dict(list(inputs.items())[:2]), Location("table", "unused")
        )


def test_string_amounts_are_compared_numerically(table):
    loans = table([(1, "2023-03-02")], "customer_id int, loan_date string")
    rows = [(1, "2023-03-01", amount) for amount in ("9.5", "10.5", "nan", "n/a")]
    history = recipe.build_transaction_history(
        loans,
        table(rows, "customer_id int, txn_date string, amount string"),
        [Lookback.days(7)],
    )
    statistics = window_statistics(history, {"amount": ["min", "max", "missing"]})
    assert_rows_equal(statistics.drop(*history.point_columns), [(4, 9.5, 10.5, 2)])


def test_recipe_features_match_reference(spark, rough_dir):
    result = recipe.loan_feature_recipe(spark, rough_dir)
    rows_by_loan = {row["loan_id"]: row for row in result.collect()}
    feature_names = [
        name.removesuffix("_7d") for name in result.columns if name.endswith("_7d")
    ]
    actual = [
        (loan_id, days, *(row[f"{name}_{days}d"] for name in feature_names))
        for loan_id, row in rows_by_loan.items()
        for days in (7, 30)
    ]
    assert_rows_equal(
        actual,
        fetch_duckdb_rows(rough_dir, recipe.__package__, "loan_window_statistics"),
    )

    profiles = read_rows(rough_dir, "loan_profiles")
    for loan_id, window in iter_thirty_day_windows(rough_dir):
        row, latest_amounts = (
            rows_by_loan[loan_id],
            window[window["day"] == window["day"].max()]["amount"].dropna(),
        )
        assert row["amount_missing_30d"] == (
            window["amount"].isna().sum() if len(window) else None
        )
        assert row["amount_latest_30d"] in (list(latest_amounts) or [None])
        customer_profiles = [
            p for p in profiles if p["customer_id"] == row["customer_id"]
        ] or [dict.fromkeys(recipe.PROFILE_COLUMNS)]
        assert any(
            all(str(row[name]) == str(profile[name]) for name in recipe.PROFILE_COLUMNS)
            for profile in customer_profiles
        )
        assert row["title_words"] == (
            None if row["emp_title"] is None else len(row["emp_title"].split(" "))
        )


def test_approximate_features_stay_within_error_bounds(spark, rough_dir, tables_dir):
    rng = random.Random(3)
    hot_key_txns = [
        {
            "customer_id": 1,
            "txn_date": f"2023-06-{rng.randint(1, 30):02d}",
            "amount": rng.expovariate(0.01),
            "description": f"shop {n // 7}",
        }
        for n in range(60_000)
    ]
    input_dir = tables_dir(
        loans=read_rows(rough_dir, "loans"),
        loan_transactions=read_rows(rough_dir, "loan_transactions") + hot_key_txns,
    )
    rows_by_loan = {
        row["loan_id"]: row
        for row in recipe.approx_window_features(spark, input_dir).collect()
    }
    for loan_id, window in iter_thirty_day_windows(input_dir):
        row, amounts, distinct_count = (
            rows_by_loan[loan_id],
            np.sort(window["amount"].dropna()),
            window["description"].nunique(),
        )
        assert row["n_txns"] == len(window)
        assert abs(row["n_descriptions"] - distinct_count) <= 0.1 * distinct_count
        if num_amounts := len(amounts):
            assert (
                amounts[-(-48 * num_amounts // 100) - 1]
                <= row["amount_median"]
                <= amounts[52 * num_amounts // 100]
            )
        else:
            assert row["amount_median"] is None


@pytest.fixture
def shop(table):
    orders = [
        (1, 7, datetime(2024, 1, 8, 9), "web", "gift wrap please"),
        (2, 7, datetime(2024, 1, 9, 17), None, "gift"),
        (3, 7, datetime(2024, 1, 10, 8), "leak", "leak"),
    ]
    line_items = [
        (1, "tea", 2.0, date(2024, 1, 9)),
        (1, "tea", 4.0, None),
        (2, "jam", float("nan"), None),
        (3, "leak", 99.0, None),
    ]
    return table(
        [(7, datetime(2024, 1, 10, 12)), (8, datetime(2024, 1, 10, 12))],
        "buyer int, at timestamp_ntz",
    ), {
        "orders": table(
            orders,
            "order_id int, customer int, placed timestamp_ntz, channel string, note string",
        ),
        "lines": table(
            line_items, "order_no int, product string, price double, shipped date"
        ),
        "people": table(
            [(7, date(2024, 1, 1), date(2024, 1, 3))] * 2,
            "person int, joined date, verified date",
        ),
    }


SHOP_RELATIONSHIPS = [
    Relationship(
        "orders",
        {"buyer": "customer"},
        time_column="placed",
        lookbacks=[Lookback.days(7)],
        texts=["note"],
        ignored=["order_id"],
    ),
    Relationship("lines", {"order_id": "order_no"}, parent="orders"),
    Relationship("people", {"buyer": "person"}),
]


def test_discovery_over_two_hops(shop):
    primary, tables = shop
    matched_row, unmatched_row = sorted(
        discover_features(
            primary, "at", tables, SHOP_RELATIONSHIPS, FeatureSwitches.everything()
        ).collect()
    )
    expected = {
        "orders_n_7d": 2,
        "orders_age_avg_7d": 1.5,
        "orders_gap_max_7d": 1.0,
        "orders_note_words_sum_7d": 4,
        "orders_channel_missing_7d": 1,
        "orders_placed_hour_most_frequent_7d": "17",
        "lines_n_7d": 3,
        "lines_price_median_7d": 3.0,
        "lines_price_std_7d": 1.0,
        "lines_price_missing_7d": 1,
        "lines_product_most_frequent_7d": "tea",
        "lines_days_placed_to_shipped_max_7d": 0.625,
        "people_joined_age": 9.0,
        "people_joined_weekday": 0,
        "people_days_joined_to_verified": 2.0,
    }
    assert {name: matched_row[name] for name in expected} == expected
    assert json.loads(matched_row["orders_note_token_value_counts_7d"]) == Counter(
        "gift wrap please gift".split()
    )
    assert json.loads(matched_row["lines_product_price_totals_7d"]) == {
        "tea": 6.0,
        "jam": None,
    }
    assert "leak" not in str(matched_row)
    assert (
        unmatched_row["orders_n_7d"],
        unmatched_row["lines_product_n_unique_7d"],
        unmatched_row["lines_price_sum_7d"],
    ) == (0, 0, None)


def test_feature_switches_control_output_columns(shop):
    primary, tables = shop
    assert len(fields(FeatureSwitches)) == 24
    features = discover_features(
        primary,
        "at",
        tables,
        SHOP_RELATIONSHIPS[:2],
        FeatureSwitches.only("numeric_maximum", "entropy"),
    )
    assert features.columns == [
        "buyer",
        "at",
        "orders_channel_entropy_7d",
        "lines_price_max_7d",
        "lines_product_entropy_7d",
    ]


@pytest.mark.parametrize(
    "relationship, complaint",
    [
        (Relationship("unknown", {"buyer": "id"}), "No table"),
        (
            Relationship("lines", {"order_id": "order_no"}, parent="orders"),
            "declared before",
        ),
        (
            Relationship("orders", {"buyer": "customer"}, time_column="placed"),
            "lookbacks",
        ),
        (Relationship("people", {"buyer": "nobody"}), "nobody"),
    ],
)
def test_invalid_relationships_are_rejected(shop, relationship, complaint):
    with pytest.raises(ValueError, match=complaint):
        discover_features(shop[0], "at", shop[1], [relationship])


def test_discovery_lookback_ends_one_day_before_loan_date(spark, rough_dir):
    result = recipe.configured_feature_discovery(spark, rough_dir)
    assert "profile_fraud_case" not in result.columns
    rows_by_loan = {row["loan_id"]: row for row in result.collect()}
    profile_customer_ids = set(
        read_pandas_table(rough_dir, "loan_profiles")["customer_id"]
    )
    for loan_id, window in iter_thirty_day_windows(rough_dir):
        row = rows_by_loan[loan_id]
        expected_txns = window[
            (window["day"] < pd.Timestamp(row["cutoff"]) - timedelta(days=1))
            & (row["customer_id"] in profile_customer_ids)
        ]
        assert row["txn_n_30d"] == len(expected_txns)
        assert row["txn_amount_median_30d"] == (
            pytest.approx(expected_txns["amount"].median())
            if expected_txns["amount"].count()
            else None
        )
