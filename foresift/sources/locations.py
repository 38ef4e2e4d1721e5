"""Input and output locations specified on the command line, such as ``csv:s3a://bucket/loans``."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foresift.sources.files import read_csv, write_csv
from foresift.sources.tables import save_table
from foresift.sources.workspace import glob_paths

logger = logging.getLogger(__name__)

CSV_KINDS = ("csv", "csv-lines")
KINDS = ("parquet", *CSV_KINDS, "table")


@dataclass(frozen=True)
class Location:
    """A Parquet or CSV path or URI, or the name of a catalog table.

    ``csv-lines`` assumes that no field contains a line break, so large files can be split across tasks.
    """

    kind: str
    address: str
    delimiter: str = ","

    def __post_init__(self) -> None:
        if self.kind not in KINDS or not self.address:
            raise ValueError(
                f"Expected KIND:ADDRESS with a kind from {KINDS}, got '{self}'."
            )

    def __str__(self) -> str:
        return f"{self.kind}:{self.address}"

    @classmethod
    def parse(cls, spec: str) -> "Location":
        """Read ``KIND:ADDRESS``."""
        kind, _, address = spec.partition(":")
        return cls(kind.lower(), address)

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the data at this location. ``schema`` applies only to CSV; the other kinds store their own schema."""
        if self.kind == "table":
            if not spark.catalog.tableExists(self.address):
                raise FileNotFoundError(f"The catalog has no table {self.address}.")
            return spark.table(self.address)
        if not glob_paths(spark, self.address):
            raise FileNotFoundError(f"There is nothing at {self.address}.")
        if self.kind in CSV_KINDS:
            return read_csv(
                spark,
                self.address,
                schema,
                sep=self.delimiter,
                multiLine=self.kind == "csv",
            )
        return spark.read.parquet(self.address)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite this location with ``df`` and read the result back."""
        if self.kind == "parquet":
            return save_table(df, self.address)
        if self.kind in CSV_KINDS:
            write_csv(df, self.address, sep=self.delimiter)
        else:
            df.write.mode("overwrite").saveAsTable(self.address)
        return self.read(df.sparkSession, df.schema)


def parquet_tables(data_dir: str, *table_names: str) -> dict[str, Location]:
    """Map each table name to its location at ``<data_dir>/<name>.parquet``."""
    return {
        name: Location("parquet", f"{data_dir.rstrip('/')}/{name}.parquet")
        for name in table_names
    }


def read_inputs(
    spark: SparkSession, inputs: Mapping[str, Location]
) -> dict[str, DataFrame]:
    """Read every input and log its row count and schema, so that invalid inputs fail fast."""
    if not inputs:
        raise ValueError(
            "At least one input is needed; the first is the primary table."
        )
    input_dfs = {name: location.read(spark) for name, location in inputs.items()}
    for name, df in input_dfs.items():
        logger.info(
            "Input %s (%s): %d rows of %s",
            name,
            inputs[name],
            df.count(),
            df.schema.simpleString(),
        )
    return input_dfs
