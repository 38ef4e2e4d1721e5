"""Command-line interface. See ``python -m foresift --help``; the same entry point works with ``spark-submit``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from foresift.catalog import all_jobs
from foresift.functions.table_functions import load_table_functions
from foresift.operators.synthetic import generate_table
from foresift.plans.exchange.declarations import run_discovery
from foresift.plans.exchange.scripts import run_script
from foresift.plans.exchange.tables import read_specification, score_with_saved_model
from foresift.plans.lending.recipe import run_feature_recipe
from foresift.plans.quality.profiles import run_quality_report
from foresift.session import build_session
from foresift.sources.locations import Location
from foresift.sources.workspace import scratch

LOCATION_METAVAR = "KIND:ADDRESS"
OPTION_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    Location: Location.parse,
}


def _parse_location(text: str) -> Location:
    try:
        return Location.parse(text)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _parse_key_value(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not (name.isidentifier() and value):
        raise argparse.ArgumentTypeError(f"Expected NAME=VALUE, got {text!r}.")
    return name, value


def _parse_named_location(text: str) -> tuple[str, Location]:
    name, value = _parse_key_value(text)
    return name, _parse_location(value)


def _existing_file(text: str) -> Path:
    if not Path(text).is_file():
        raise argparse.ArgumentTypeError(f"There is no file {text}.")
    return Path(text)


def _parse_job_options(job_name: str, raw_options: Sequence[tuple[str, str]]) -> dict:
    """Parse a job's keyword arguments according to their type annotations. Lists are parsed as JSON."""
    parameters = dict(
        list(inspect.signature(all_jobs()[job_name]).parameters.items())[2:]
    )
    options = {}
    for option, raw_value in raw_options:
        if option not in parameters:
            raise ValueError(
                f"{job_name} has no option {option!r}; it has {list(parameters)}."
            )
        annotation = parameters[option].annotation
        option_types = (
            get_args(annotation) if type(None) in get_args(annotation) else [annotation]
        )
        options[option] = OPTION_PARSERS.get(option_types[0], json.loads)(raw_value)
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="foresift",
        description="Spark jobs for the data work around predictive models.",
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser("run", help="run a job on a folder of Parquet tables")
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("data_dir")
    run.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="e.g. output_dir=out",
    )
    run.add_argument(
        "--output",
        type=_parse_location,
        metavar=LOCATION_METAVAR,
        help="also save the result that the job returns",
    )

    recipe = subparsers.add_parser(
        "recipe",
        help="derive loan features from loans, loan_profiles and loan_transactions",
    )
    script = subparsers.add_parser("script", help="run a multi-block SQL script")
    script.add_argument("script", type=_existing_file)
    script.add_argument(
        "--functions",
        type=_existing_file,
        help="a Python file with table functions for the script",
    )
    discover = subparsers.add_parser(
        "discover", help="derive point-in-time features from a declaration"
    )
    discover.add_argument("declaration", type=_existing_file)
    for subparser in (recipe, script, discover):
        subparser.add_argument(
            "--input",
            type=_parse_named_location,
            action="append",
            required=True,
            metavar=f"NAME={LOCATION_METAVAR}",
            help="primary first",
        )

    quality = subparsers.add_parser(
        "quality", help="write the data-quality report of any table"
    )
    quality.add_argument(
        "--identifier",
        action="append",
        default=[],
        help="a numeric column that is not a measure",
    )
    score = subparsers.add_parser("score", help="score a table with a saved model")
    score.add_argument(
        "--model",
        required=True,
        help="a saved model: Spark ML, pickled, or this library's own",
    )
    generate = subparsers.add_parser(
        "generate", help="generate a table from a specification of its columns"
    )
    generate.add_argument("--rows", type=int, required=True)
    generate.add_argument("--seed", type=int, default=0)
    for subparser in (quality, score, generate):
        subparser.add_argument("source", type=_parse_location, metavar=LOCATION_METAVAR)
    for subparser in (recipe, script, discover, quality, score, generate):
        subparser.add_argument(
            "--output", type=_parse_location, required=True, metavar=LOCATION_METAVAR
        )
    return parser


def _execute(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    match args.command:
        case "recipe":
            return run_feature_recipe(spark, dict(args.input), args.output)
        case "script":
            udtfs = load_table_functions(args.functions) if args.functions else {}
            return run_script(spark, args.script, dict(args.input), args.output, udtfs)
        case "discover":
            return run_discovery(spark, args.declaration, dict(args.input), args.output)
        case "quality":
            return run_quality_report(spark, args.source, args.output, args.identifier)
        case "score":
            return score_with_saved_model(spark, args.source, args.model, args.output)
        case "generate":
            specification = read_specification(spark, args.source)
            return args.output.overwrite(
                generate_table(spark, specification, args.rows, args.seed)
            )
    result_df = all_jobs()[args.job](
        spark, args.data_dir, **_parse_job_options(args.job, args.set)
    )
    return args.output.overwrite(result_df) if args.output else result_df


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the command, and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in all_jobs().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(master=args.master, hive=args.hive)
    with scratch(spark):
        try:
            result_df = _execute(spark, args)
        except (
            ValueError,
            FileNotFoundError,
            FileExistsError,
            AnalysisException,
        ) as exc:
            parser.error(str(exc))
        if args.show:
            result_df.show(args.show)
