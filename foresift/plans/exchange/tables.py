"""Tables for external systems: batch scoring output and synthetic test data."""

import logging
import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import avg, count

from foresift.catalog import job
from foresift.functions.json import json_integer
from foresift.functions.numeric import finite_or_default, flag, null_to_zero, sigmoid
from foresift.models.saved import load_model
from foresift.operators.scoring import FormulaModel, RowModel, score_rows
from foresift.operators.synthetic import generate_table
from foresift.sources.locations import Location, parquet_tables
from foresift.sources.tables import read_table, save_table, spread
from foresift.sources.workspace import resolve_job_folder

logger = logging.getLogger(__name__)

LONG_SESSION_THRESHOLD = 20
SPECIFICATION_FIELDS = ("name", "datatype", "options")
MAX_GENERATED_COLUMNS = 10_000
EXAMPLE_SPECIFICATION = (
    ("flag", "bool", "{}"),
    ("quantity", "int", '{"min_value": 0, "max_value": 100, "null_probability": 0.1}'),
    ("ratio", "float", "{}"),
    ("code", "str", '{"length": 8}'),
    ("tier", "list", '{"values": ["a", "b", "c"], "weights": [0.7, 0.2, 0.1]}'),
    ("created", "date", '{"start_date": "2023-01-01", "end_date": "2023-12-31"}'),
    ("token", "uuid", "{}"),
    ("note", "text", '{"length": 200}'),
)


def _build_engagement_columns() -> dict[str, Column]:
    value = finite_or_default("value", 0.0)
    k = null_to_zero(json_integer("props", "k"))
    long_session = flag(value > LONG_SESSION_THRESHOLD)
    log_odds = -3 + 0.01 * value + 0.02 * k + 0.5 * long_session
    return {
        "long_session": long_session,
        "p_true": sigmoid(log_odds),
        "p_false": sigmoid(-log_odds),
    }


ENGAGEMENT_MODEL = FormulaModel(("value", "props"), _build_engagement_columns)


def run_scoring(
    spark: SparkSession,
    source: Location,
    model: RowModel,
    output: Location,
    score: str = "score",
) -> DataFrame:
    """Add the model's columns to the source rows, overwrite ``output`` and log the mean of the ``score`` column."""
    start_time = time.perf_counter()
    observation = Observation()
    scored = score_rows(spread(source.read(spark)), model)
    saved_table = output.overwrite(
        scored.observe(observation, count("*").alias("rows"), avg(score).alias("mean"))
    )
    elapsed = time.perf_counter() - start_time
    logger.info(
        "Scored %d rows in %.1f s; the mean score is %s",
        observation.get["rows"],
        elapsed,
        observation.get["mean"],
    )
    return saved_table


def score_with_saved_model(
    spark: SparkSession, source: Location, model_path: str, output: Location
) -> DataFrame:
    """Add a ``score`` to the source rows using any model that ``models.saved`` can load, and overwrite ``output``."""
    return run_scoring(spark, source, load_model(spark, model_path), output)


@job
def batch_score_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the engagement model to every event and overwrite the scored table."""
    output = Location(
        "parquet", f"{resolve_job_folder(spark, output_dir)}/scored_events"
    )
    scored = run_scoring(
        spark,
        parquet_tables(data_dir, "events")["events"],
        ENGAGEMENT_MODEL,
        output,
        score="p_true",
    )
    return scored.select("event_id", "user_id", "long_session", "p_true", "p_false")


def read_specification(spark: SparkSession, source: Location) -> list:
    """Read a column specification as rows of ``name``, ``datatype`` and JSON ``options``."""
    schema = ", ".join(f"{field} string" for field in SPECIFICATION_FIELDS)
    rows = (
        source.read(spark, schema)
        .select(*SPECIFICATION_FIELDS)
        .take(MAX_GENERATED_COLUMNS + 1)
    )
    if len(rows) > MAX_GENERATED_COLUMNS:
        raise ValueError(
            f"{source} specifies more than {MAX_GENERATED_COLUMNS} columns."
        )
    return rows


@job
def synthetic_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    specification: Location | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate a test table with the row count of ``policies``, from the given or the example column specification."""
    example_specs = [
        dict(zip(SPECIFICATION_FIELDS, row)) for row in EXAMPLE_SPECIFICATION
    ]
    column_specs = (
        read_specification(spark, specification) if specification else example_specs
    )
    table = generate_table(
        spark, column_specs, read_table(spark, data_dir, "policies").count(), seed
    )
    return save_table(table, f"{resolve_job_folder(spark, output_dir)}/synthetic")
