"""Edge-case tests for column expressions and small reshaping helpers."""

import hashlib
import hmac
import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, lit

from foresift.functions import arrays, dates, geometry, numeric, text
from foresift.functions.json import json_field, json_integer
from foresift.functions.sql_helpers import register_sql_helpers
from foresift.operators.filters import RowFilter
from foresift.operators.reshape import (
    explanation_strength,
    fill_by_type,
    flatten,
    gather_explanations,
)
from foresift.operators.series import Adstock, find_date_issues, resample, time_bars
from foresift.plans.healthcare.appointments import build_no_show_features
from tests.support import assert_rows_equal


@pytest.fixture
def check(table):
    """Assert that an expression over the column ``x`` maps each input to the expected output."""

    def assert_expression(expression, data_type, cases):
        inputs = table(enumerate(value for value, _ in cases), f"id int, x {data_type}")
        assert_rows_equal(
            inputs.select("id", expression),
            enumerate(expected for _, expected in cases),
        )

    return assert_expression


def test_parse_date_requires_valid_date_and_exact_format(check):
    invalid_dates = [
        "2023-02-29",
        "2023-1-05",
        " 2023-01-05",
        "2023-01-05\n",
        "2023-01-05T",
        "+023-01-05",
        "0000-01-01",
        "２０２３-01-05",
        "",
        None,
    ]
    check(
        dates.parse_date("x"),
        "string",
        [
            ("2024-02-29", date(2024, 2, 29)),
            *((value, None) for value in invalid_dates),
        ],
    )
    check(
        dates.parse_date("x", "dd/MM/yy"),
        "string",
        [("29/02/00", date(2000, 2, 29)), ("01/13/99", None), ("01/01/1999", None)],
    )
    check(
        dates.parse_date("x", "dd.MM.yyyy"),
        "string",
        [("10.10.1582", date(1582, 10, 10)), ("10x10x2020", None)],
    )
    timestamp_cases = [
        ("2020-01-01 23:59:59", date(2020, 1, 1)),
        ("2020-01-01 24:00:00", None),
        ("2020-01-01", None),
    ]
    check(dates.parse_date("x", "yyyy-MM-dd HH:mm:ss"), "string", timestamp_cases)


def test_floor_timestamp_rounds_down_before_and_after_epoch(check):
    cases = [
        (datetime(2024, 5, 5, 9, 14, 59, 999_999), datetime(2024, 5, 5, 9, 10)),
        (datetime(1969, 12, 31, 23, 59), datetime(1969, 12, 31, 23, 55)),
    ]
    check(dates.floor_timestamp("x", timedelta(minutes=5)), "timestamp_ntz", cases)


def test_numeric_functions_propagate_missing_values(check):
    values = [-math.inf, -1.0, 0.2, 1.0, math.inf, math.nan, None]
    check(
        numeric.finite_or_default("x"),
        "double",
        list(zip(values, [None, -1.0, 0.2, 1.0, None, None, None])),
    )
    check(
        numeric.clip("x", 0, 0.5),
        "double",
        list(zip(values, [0.0, 0.0, 0.2, 0.5, 0.5, math.nan, None])),
    )
    check(
        numeric.equal_width_bin("x", -1, 1, 10),
        "double",
        list(zip(values, [None, 1, 7, 10, None, None, None])),
    )
    check(numeric.stable_round(col("x") + 0.2) == 0.3, "double", [(0.1, True)])


def test_case_flags_match_python_str_methods(check):
    values = [
        "abc",
        "ABC",
        "Abc Déf",
        "aBc",
        "A1",
        "123",
        "",
        "O'Neil",
        "McDonald",
        "Straße",
        "ΑΒΓ",
        "漢字",
        "漢A",
        "x-Ray",
    ]
    expected_flags = [
        (value.islower(), value.isupper(), value.istitle()) for value in values
    ]
    check(
        array(*text.case_flags("x").values()),
        "string",
        [
            (value, (*flags, not any(flags)))
            for value, flags in zip(values, expected_flags)
        ],
    )


@pytest.mark.parametrize("secret", ["made-up secret", "long made-up secret " * 9])
def test_pseudonymize_matches_hmac_sha256(check, secret):
    names = ["Ann", "ann", "", "é"]
    digests = [
        hmac.new(secret.encode(), name.encode(), hashlib.sha256).hexdigest()
        for name in names
    ]
    check(
        text.pseudonymize("x", secret), "string", [*zip(names, digests), (None, None)]
    )


def test_terms_are_replaced_literally_in_one_pass(check):
    check(
        text.replace_terms("x", ["a.b", "a.b+", "$"], "$1\\"),
        "string",
        [("a.b+ axb $", "$1\\ axb $1\\")],
    )


def test_json_extraction_requires_valid_json_and_matching_type(check):
    invalid_inputs = [
        '{"k": 1.0}',
        '{"k": 1e2}',
        '{"k": "7"}',
        '{"k": true}',
        '{"a": {"k": 7}}',
        '{"k": 7} x',
        '{"k": 7}]',
        "{'k': 7}",
        "",
        None,
    ]
    cases = [
        (' {"k": -7} ', -7.0),
        ('{"k": 100000000000000000000}', 1e20),
        *((value, None) for value in invalid_inputs),
    ]
    cases += [
        ('{"a": 1, "a": 2, "k": 3}', 3.0),
        ('{"k": 7, "a": tru}', None),
        ('{"k": 7, "a": NaN}', None),
        ("[7]", None),
    ]
    cases += [
        ('{"k": 7}}', None),
        ('{"k": 7}{"k": 8}', None),
        ('{"k": 7,}', None),
        ('{"k": 07}', None),
        ('{"k": 7', None),
    ]
    check(json_integer("x", "k"), "string", cases)
    check(
        json_field("x", "$.score['0']", "double"),
        "string",
        [('{"score": {"0": 0.25}}', 0.25), ('{"score": {"0": "high"}}', None)],
    )


def test_array_functions(check):
    x = col("x")
    repaired = arrays.uncross_quantiles({0.25: x[0], 0.5: x[1], 0.75: x[2]})
    check(
        array(*repaired.values()),
        "array<double>",
        [([1.0, 2.0, 9.0], (1.0, 2.0, 9.0)), ([4.0, 0.0, 8.0], (2.0, 4.0, 6.0))],
    )
    check(
        arrays.top_labels({"c": x[0], "b": x[1], "a": x[2]}, 2),
        "array<double>",
        [([1.0, 3.0, 1.0], ("b", "a")), ([1.0, None, None], ("c",))],
    )
    check(
        arrays.cosine_similarity(x, array(lit(1.0), lit(0.0))),
        "array<double>",
        [([3.0, 4.0], 0.6), ([0.0, 0.0], None)],
    )
    check(
        arrays.sorted_mode(x)["value"], "array<int>", [([1, 2, 2, 3, 3], 2), ([], None)]
    )


def test_sql_helpers(spark):
    register_sql_helpers(spark)
    result = spark.sql("""SELECT top_key(counts), counts_entropy(counts),
            counts_json(merge_counts(array(counts, NULL, map('z', 5L, 'a', 1L)))),
            tokens('Ça va, x 42_b'), stable_round(0.1D + 0.2D) = 0.3D, counts_entropy(value_counts(array()))
        FROM (SELECT value_counts(array('b', 'a', NULL, 'b', 'a')) AS counts)""")
    entropy = -0.8 * math.log(0.4) - 0.2 * math.log(0.2)
    assert_rows_equal(
        result,
        [
            (
                "a",
                entropy,
                '{"==Missing==":1,"a":3,"b":2,"z":5}',
                ["ça", "va", "42_b"],
                True,
                None,
            )
        ],
    )


def test_nested_columns_are_flattened(table):
    nested_df = table(
        [({"day": 1}, [{"p": 0.5}]), (None, None)],
        "period struct<day: int>, tails array<struct<p: double>>",
    )
    flat_df = flatten(nested_df, {"tails": 2})
    assert flat_df.columns == ["period_day", "tails_0_p", "tails_1_p"]
    assert_rows_equal(flat_df, [(1, 0.5, None), (None, None, None)])


def test_explanation_strength_sums_across_numbered_columns(table):
    wide_df = table(
        [("age", 0.5, "age", -0.2), ("income", 1.0, None, None)],
        "why_1 string, size_1 double, why_2 string, size_2 double",
    )
    assert_rows_equal(
        wide_df.select(
            explanation_strength(
                gather_explanations(wide_df, "why_{}", "size_{}"), "age"
            )
        ),
        [(0.3,), (0.0,)],
    )


def test_missing_values_are_filled_by_type(table):
    df = table([(None, math.nan, None, None)], "`a.b` int, c double, d string, e date")
    assert_rows_equal(fill_by_type(df), [(-9999, -9999.0, "", None)])


def test_nulls_match_neither_include_nor_exclude_filters(table):
    df = table(
        [
            (1, "a", ["x", None]),
            (2, None, None),
            (3, "b", [None]),
            (4, "a", ["x", "y"]),
        ],
        "id int, kind string, tags array<string>",
    )
    cases = [
        (RowFilter(), [1, 2, 3, 4]),
        (RowFilter(exclude={"kind": ["a"]}, has_none={"tags": ["y"]}), [2, 3]),
        (RowFilter(has_any={"tags": ["x", "z"]}, between={"id": (0, 1)}), [1]),
        (RowFilter(include={"kind": ["a", "b"]}, has_all={"tags": ["x", "y"]}), [4]),
    ]
    for row_filter, expected in cases:
        assert_rows_equal(df.filter(row_filter.condition()).select("id"), zip(expected))


def test_find_date_issues_infers_monthly_quarterly_and_yearly_frequency(table):
    dates_by_series = {
        "month starts": ["2023-01-01", "2023-02-01", "2023-04-01", "2023-05-01"],
        "month ends": [
            "2023-12-31",
            "2024-01-31",
            "2024-03-31",
            "2024-04-30",
            "2024-05-31",
            "2024-06-02",
        ],
        "quarter ends": ["2022-03-31", "2022-06-30", "2022-12-31"],
        "years": ["2020-07-01", "2021-07-01"],
        "single": ["2020-07-01", "2020-07-01"],
    }
    df = table(
        [
            (name, date.fromisoformat(day))
            for name, days in dates_by_series.items()
            for day in days
        ],
        "name string, day date",
    )
    expected = [
        ("month starts", date(2023, 3, 1), "missing", 30),
        ("month ends", date(2024, 2, 29), "missing", 31),
        ("month ends", date(2024, 6, 2), "extra", 31),
        ("quarter ends", date(2022, 9, 30), "missing", 91),
        ("years", date(2020, 7, 1), "extra", 365),
        ("years", date(2021, 1, 1), "missing", 365),
        ("years", date(2021, 7, 1), "extra", 365),
    ]
    assert_rows_equal(find_date_issues(df, ["name"], "day"), expected)


def test_weekly_resampling_forward_fills_categories(table):
    events = table(
        [
            (1, date(2024, 1, 7), 2.0, "b"),
            (1, date(2024, 1, 7), 3.0, "a"),
            (1, date(2024, 1, 15), None, None),
        ],
        "id int, day date, x double, kind string",
    )
    expected = [
        (1, date(2024, 1, 1), 2, 5.0, "a"),
        (1, date(2024, 1, 8), 0, 0.0, "a"),
        (1, date(2024, 1, 15), 1, 0.0, "a"),
    ]
    assert_rows_equal(
        resample(events, ["id"], "day", "week", ["x"], ["kind"]), expected
    )


def test_time_bar_lags_and_leads_cross_day_boundaries(table):
    starts = [
        datetime(2024, 1, day, 9, 5 * n)
        for day, n_bars in enumerate([7, 1, 3, 1, 10], 1)
        for n in range(n_bars)
    ]
    ticks = [
        ("x", start + timedelta(seconds=n), 1.0)
        for i, start in enumerate(starts, 1)
        for n in range(i)
    ]
    bars = time_bars(
        table(ticks, "id string, ts timestamp_ntz, v double"),
        ["id"],
        "ts",
        "v",
        timedelta(minutes=5),
        2,
    )
    expected = [
        [n if 1 <= n <= len(starts) else None for n in range(i - 1, i + 4)]
        for i in range(len(starts))
    ]
    assert_rows_equal(
        bars.select(
            "trades_bwd_2", "trades_bwd_1", "n_trades", "trades_fwd_1", "trades_fwd_2"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "setting", [(4, 4, 0.5), (4, -1, 0.5), (4, 1, 1.0), (4, 1, 0.0)]
)
def test_adstock_rejects_invalid_parameters(setting):
    with pytest.raises(ValueError, match="carry-over"):
        Adstock(*setting)


def test_no_show_rates_use_only_history_before_cutoff(table):
    before = date(2023, 12, 31)
    after = date(2024, 1, 5)
    visits = [
        (1, before, True, 0.0),
        (1, before, None, 0.0),
        (1, after, True, 4.0),
        (2, after, True, 0.5),
        (3, after, False, None),
    ]
    appointments = table(
        visits, "patient int, starts_at date, no_show boolean, clinic_x double"
    ).withColumns(
        {
            "booked_at": lit(before),
            "clinic_y": lit(5.0),
            "home_area": geometry.box(*map(lit, (0, 0, 1, 1))),
        }
    )
    assert_rows_equal(
        build_no_show_features(appointments, date(2024, 1, 1)),
        [(1, 5, 5.0, 0.5), (2, 5, 4.0, 0.0), (3, 5, None, 0.0)],
    )
