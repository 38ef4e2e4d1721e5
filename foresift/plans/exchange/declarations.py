"""Feature discovery over named tables, configured by a JSON file that declares their relationships.

See ``order_features.json`` in this package for an example. ``relationships`` take the fields of ``Relationship``; a
lookback is a start and an optional end, and durations are written like ``30d``, ``12h``, ``5m`` or ``1s``. ``switches``
override the defaults of ``FeatureSwitches``, and ``dates`` gives the format of each table's string date columns.
"""

import json
import re
from collections.abc import Mapping
from datetime import timedelta
from importlib.resources import as_file, files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from foresift.catalog import job
from foresift.functions import quoted
from foresift.functions.dates import parse_date
from foresift.functions.numeric import stable_round
from foresift.operators.point_in_time.discovery import (
    FeatureSwitches,
    Relationship,
    discover_features,
)
from foresift.operators.point_in_time.history import UNITS, Lookback
from foresift.operators.profiling import columns_of_type
from foresift.sources.locations import Location, parquet_tables, read_inputs
from foresift.sources.tables import require_columns
from foresift.sources.workspace import resolve_job_folder


def _parse_duration(text: str) -> timedelta:
    if not (match := re.fullmatch(rf"(\d+)([{''.join(UNITS)}])", str(text))):
        raise ValueError(
            f"A duration is a number and one of {list(UNITS)}, not {text!r}."
        )
    return int(match[1]) * UNITS[match[2]]


def _parse_relationship(declared: Mapping) -> Relationship:
    lookbacks = [
        Lookback(*map(_parse_duration, bounds))
        for bounds in declared.get("lookbacks", [])
    ]
    return Relationship(
        **{
            **declared,
            "lookbacks": lookbacks,
            "rounding": _parse_duration(declared.get("rounding", "1d")),
        }
    )


def run_discovery(
    spark: SparkSession,
    declaration_path: Path | str,
    inputs: Mapping[str, Location],
    output: Location,
) -> DataFrame:
    """Add the declared features to the first input and save it, rounding derived doubles for reproducibility."""
    config = json.loads(Path(declaration_path).read_text(encoding="utf-8"))
    try:
        prediction_point = config["prediction_point"]
        switches = FeatureSwitches(**config.get("switches", {}))
        relationships = list(map(_parse_relationship, config["relationships"]))
    except (KeyError, TypeError) as exc:
        raise ValueError(
            f"The declaration {declaration_path} has a missing or unknown field: {exc}"
        ) from exc
    tables = read_inputs(spark, inputs)
    for name, table in tables.items():
        date_formats = config.get("dates", {}).get(name, {})
        tables[name] = table.withColumns(
            {
                column: parse_date(quoted(column), fmt)
                for column, fmt in date_formats.items()
            }
        )
    primary = next(iter(tables.values()))
    require_columns(primary, [prediction_point], "The primary table")
    features = discover_features(
        primary, prediction_point, tables, relationships, switches
    )
    derived_columns = columns_of_type(features, DoubleType, skip=primary.columns)
    return output.overwrite(
        features.withColumns(
            {name: stable_round(quoted(name)) for name in derived_columns}
        )
    )


@job
def declared_feature_discovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the bundled declaration, which derives features for each order from its customer and their order history."""
    output = Location(
        "parquet", f"{resolve_job_folder(spark, output_dir)}/order_features"
    )
    with as_file(files(__package__) / "order_features.json") as declaration_path:
        return run_discovery(
            spark,
            declaration_path,
            parquet_tables(data_dir, "orders", "customer"),
            output,
        )
