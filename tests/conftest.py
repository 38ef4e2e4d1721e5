"""Shared fixtures, including a Spark session configured so small inputs use the same code paths as large ones."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from foresift.operators.skew import MIN_HOT_ROWS_SETTING, SMALL_LOOKUP_SETTING
from foresift.session import build_session
from tests.event_log import event_log_settings
from tests.rough_tables import write_dirty_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2kb",
        MIN_HOT_ROWS_SETTING: "20",
        SMALL_LOOKUP_SETTING: "-1",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.maxMetadataStringLength": "300",
        **event_log_settings(tmp_path_factory.mktemp("events")),
    }
    session = build_session("foresift tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_tables(data_dir("sf0.001"), folder)
    return str(folder)


@pytest.fixture
def table(spark):
    """Build a small DataFrame through Arrow, which distinguishes NaN from null and needs no Python workers."""

    def create_df(rows, schema):
        empty_df = spark.createDataFrame([], schema).limit(0)
        rows = [dict(zip(empty_df.columns, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(rows, empty_df.toArrow().schema), empty_df.schema
        )

    return create_df


@pytest.fixture
def tables_dir(tmp_path_factory):
    """Write Parquet input tables from row dicts, filling omitted columns with nulls."""

    def write_tables(**tables):
        folder = tmp_path_factory.mktemp("tables")
        for name, rows in tables.items():
            schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
            pq.write_table(
                pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet"
            )
        return str(folder)

    return write_tables
