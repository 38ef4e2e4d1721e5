"""Shared test helpers for reading test tables, querying them with DuckDB, and comparing rows within a tolerance."""

import json
import math
import os
from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from importlib.resources import files
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from foresift.catalog import Job, load_expected_sql


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_pandas_table(input_dir: str, table: str) -> pd.DataFrame:
    """Read a Parquet table into a pandas DataFrame."""
    return pq.read_table(f"{input_dir}/{table}.parquet").to_pandas()


def run_duckdb_query(input_dir: str, sql: str):
    """Run a DuckDB query over the tables in ``input_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            if path.stem in sql:
                parquet_path = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{parquet_path}')"
                )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if type(value) in (float, int):
        return value
    if isinstance(value, Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, str) and value.startswith('{"'):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value.item() if isinstance(value, np.generic) else value


def _rank(value) -> tuple:
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.6g}"))
    return (
        (0, 0)
        if value is None
        else (2, tuple(map(_rank, value)) if isinstance(value, tuple) else value)
    )


def _sort_rows(rows: list[tuple], inexact_columns: set[int]) -> list[tuple]:
    """Sort rows by the columns that are compared exactly, using ``inexact_columns`` only to break ties."""

    def exact_key(row: tuple) -> tuple:
        return _rank(
            tuple(value for i, value in enumerate(row) if i not in inexact_columns)
        )

    return sorted(
        (
            rows
            if len(set(map(exact_key, rows))) == len(rows)
            else sorted(rows, key=_rank)
        ),
        key=exact_key,
    )


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if None not in (left, right) and (
        isinstance(left, float) or isinstance(right, float)
    ):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-8,
) -> None:
    """Assert that two collections of rows are equal, ignoring order and comparing floats within ``tolerance``."""
    if isinstance(actual, DataFrame):
        actual = zip(*(values.to_pylist() for values in actual.toArrow().columns))
    normalized = [
        [_normalize_value(tuple(row)) for row in rows] for rows in (actual, expected)
    ]
    inexact_columns = {
        i
        for rows in normalized
        for row in rows
        for i, value in enumerate(row)
        if isinstance(value, (float, tuple))
    }
    actual_rows, expected_rows = (
        _sort_rows(rows, inexact_columns) for rows in normalized
    )
    diffs = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not _values_match(a, b, tolerance)
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}; first difference: {diffs[:1]}"
    assert (
        not diffs
    ), f"{len(diffs)} of {len(actual_rows)} rows differ, first:\n found {diffs[0][0]}\nwanted {diffs[0][1]}"


def assert_matches_sql(job: Job, result: DataFrame, input_dir: str) -> None:
    """Assert that a job's result has the same columns and rows as its reference SQL query."""
    expected = run_duckdb_query(input_dir, load_expected_sql(job))
    assert result.columns == expected.column_names
    assert_rows_equal(result, zip(*(values.to_pylist() for values in expected.columns)))


def compute_roc_auc(scores: Sequence[float], labels: Sequence[bool]) -> float:
    """Compute the area under the ROC curve using the rank-sum formula."""
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    labels = np.asarray(labels, dtype=bool)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def read_rows(input_dir: str, table: str) -> list[dict]:
    """Read a Parquet table as a list of dicts, for tests that modify rows."""
    return pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()


def fetch_duckdb_rows(input_dir: str, package: str, name: str) -> list[tuple]:
    """Run the packaged SQL file ``name`` and return its rows, for jobs whose SQL covers only part of the result."""
    result = run_duckdb_query(
        input_dir, (files(package) / f"{name}.sql").read_text(encoding="utf-8")
    )
    return list(zip(*(values.to_pylist() for values in result.columns)))


def parse_dates_strict(
    date_strings: pd.Series, date_format: str = "%Y-%m-%d"
) -> pd.Series:
    """Parse dates that match ``date_format`` exactly, returning NaT for all other values."""
    dates = pd.to_datetime(date_strings, format=date_format, errors="coerce")
    return dates.where(dates.dt.strftime(date_format) == date_strings)
