"""Tests for file, table and database round trips, and recovery from a partially failed job."""

import uuid
from datetime import date
from types import SimpleNamespace

import pytest
from foresift.plans.signals.waveforms import signal_statistics
from foresift.sources.files import clean_column_names, read_matrix
from foresift.sources.keyed_table import BatchTable
from foresift.sources.locations import Location
from foresift.sources.workspace import (
    resolve_job_folder,
    materialize,
    get_shared_folder,
)
from tests.support import assert_rows_equal

# Synthetic strings covering whitespace, quoting, escaping and Unicode edge cases.
TEXTS = [
    " padded ",
    'say "hi"; ok, \\"',
    "two\nlines",
    "windows\r\nline\r",
    "#hash",
    "漢字 😀",
    "null",
    "\\",
    '"',
]


@pytest.mark.parametrize("kind", ["csv", "parquet", "table"])
def test_location_overwrite_round_trip(table, tmp_path, kind):
    location = Location.parse(
        f"{kind}:{'round_trip' if kind == 'table' else tmp_path.as_uri()}"
    )
    location.overwrite(table([(0, "old")], "id int, text string"))
    rows = [*enumerate(TEXTS), (None, None)]
    assert_rows_equal(location.overwrite(table(rows, "id int, text string")), rows)


def test_invalid_locations_are_rejected(spark, tmp_path):
    for spec in ("xml:file", "csv:", "loans"):
        with pytest.raises(ValueError, match="KIND:ADDRESS"):
            Location.parse(spec)
    for spec in (f"csv:{tmp_path}/absent", "table:absent"):
        with pytest.raises(FileNotFoundError):
            Location.parse(spec).read(spark)


def test_column_names_are_cleaned_without_collisions(spark):
    df = spark.range(1).selectExpr(
        "1 AS ` unit price ($) `", "2 AS `unit.price`", "3 AS `%`", "4 AS `été`"
    )
    assert clean_column_names(df).columns == [
        "unit_price",
        "unit_price_2",
        "column",
        "été",
    ]


def test_read_matrix_preserves_line_order(spark, tmp_path):
    (tmp_path / "x.txt").write_text("  1.0  2e0\t6 \n\n4 oops 4\n-1 1\n")
    expected = [
        ("x.txt", 1, [1.0, 2.0, 6.0]),
        ("x.txt", 2, [4.0, None, 4.0]),
        ("x.txt", 3, [-1.0, 1.0]),
    ]
    assert_rows_equal(read_matrix(spark, str(tmp_path)), expected)
    assert_rows_equal(
        signal_statistics(spark, str(tmp_path), "*.txt").select(
            "line_no", "mean", "median"
        ),
        [(1, 3.0, 2.0), (3, 0.0, 0.0)],
    )


def test_batches_are_appended_exactly_once(spark, table, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), "n int")
    assert batch_table.append(table([(1,)], "n int"), 1) and batch_table.append(
        table([(2,)], "n int"), 10
    )
    with pytest.raises(Exception, match="stopped"):
        batch_table.append(
            spark.range(1).selectExpr("int(raise_error('stopped')) AS n"), 2
        )
    assert not batch_table.append(table([(9,)], "n int"), 1) and batch_table.append(
        table([(3,)], "n int"), 2
    )
    assert_rows_equal(batch_table.read(), [(1,), (2,), (3,)])


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert (
        checkpoint_dir in spark.sparkContext.getCheckpointDir()
        and resolve_job_folder(spark).startswith(checkpoint_dir)
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
