"""Run user-supplied SQL feature scripts whose statements each end with a ``/* BLOCK END -- description */`` comment."""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass
from importlib.resources import as_file, files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.udtf import UserDefinedTableFunction

from foresift.catalog import job
from foresift.functions import quoted
from foresift.functions.sql_helpers import (
    expand_aggregates,
    expand_counts_by,
    register_sql_helpers,
)
from foresift.functions.table_functions import make_sessionize_udtf
from foresift.sources.locations import Location, parquet_tables, read_inputs
from foresift.sources.workspace import resolve_job_folder

logger = logging.getLogger(__name__)

PRIMARY_VIEW = "primary_table"
# Also match string literals and quoted identifiers so that comment markers inside them are ignored.
QUOTED_OR_COMMENT = re.compile(
    r"""\b[rR]'[^']*'|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|(?P<comment>--[^\n]*|/\*.*?\*/)""",
    re.DOTALL,
)
BLOCK_END = re.compile(r"/\*\s*BLOCK END\s*--(?P<description>.*)\*/", re.DOTALL)


@dataclass(frozen=True)
class Block:
    """A single SQL statement from a script, with comments stripped and query hints preserved."""

    description: str
    statement: str


def _strip_comments(text: str) -> str:
    """Strip non-hint comments, because Spark nests block comments and continues line comments after a backslash."""
    return QUOTED_OR_COMMENT.sub(
        lambda match: " " if match["comment"] and match[0][:3] != "/*+" else match[0],
        text,
    )


def split_script(script: str) -> list[Block]:
    """Split a script into ordered statements, skipping empty and comment-only blocks."""
    blocks, start = [], 0
    for match in QUOTED_OR_COMMENT.finditer(script):
        if end_marker := BLOCK_END.fullmatch(match[0]):
            blocks.append(
                Block(
                    " ".join(end_marker["description"].split()),
                    _strip_comments(script[start : match.start()]),
                )
            )
            start = match.end()
    blocks.append(Block("Final statement", _strip_comments(script[start:])))
    return [block for block in blocks if re.search(r"[^\s;]", block.statement)]


def run_script(
    spark: SparkSession,
    script_path: Path | str,
    inputs: Mapping[str, Location],
    output: Location,
    table_functions: Mapping[str, UserDefinedTableFunction] | None = None,
) -> DataFrame:
    """Run a script file over named inputs and save the result of its last statement.

    Each input is exposed as a view under its name, and the first also as ``primary_table``. The functions in
    ``functions.sql_helpers`` and the UDTFs in ``table_functions`` are registered under their names.
    """
    blocks = split_script(Path(script_path).read_text(encoding="utf-8"))
    if not blocks:
        raise ValueError(f"The script {script_path} holds no statement.")
    tables = read_inputs(spark, inputs)
    for name, table in {**tables, PRIMARY_VIEW: next(iter(tables.values()))}.items():
        if inputs.get(name) != Location("table", name):
            table.createOrReplaceTempView(quoted(name))
    register_sql_helpers(spark)
    for name, function in (table_functions or {}).items():
        spark.udtf.register(name, function)
    for block_number, block in enumerate(blocks, 1):
        logger.info("Block %d of %d: %s", block_number, len(blocks), block.description)
        result = spark.sql(expand_aggregates(expand_counts_by(block.statement)))
    return output.overwrite(result)


@job
def sql_script_runner(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the bundled feature script, which summarizes each borrower's loans and spending habits."""
    output = Location(
        "parquet", f"{resolve_job_folder(spark, output_dir)}/customer_habits"
    )
    with as_file(files(__package__) / "customer_habits.script.sql") as script_path:
        return run_script(
            spark,
            script_path,
            parquet_tables(data_dir, "loans", "loan_transactions"),
            output,
        )


@job
def sql_script_aggregates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the bundled script that sessionizes each customer's transactions with a UDTF and counts their purchases."""
    output = Location(
        "parquet", f"{resolve_job_folder(spark, output_dir)}/customer_spells"
    )
    table_functions = {"spells": make_sessionize_udtf("customer_id", "bigint")}
    with as_file(files(__package__) / "customer_spells.script.sql") as script_path:
        return run_script(
            spark,
            script_path,
            parquet_tables(data_dir, "loan_transactions"),
            output,
            table_functions,
        )
