"""Job registry and lookup of the reference SQL that defines each job's expected output."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir)`` as a CLI job under its function name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name, sorted by module."""
    for package in map(
        importlib.import_module, ("foresift.plans", "foresift.streaming")
    ):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items(), key=lambda entry: entry[1].__module__))


def load_expected_sql(function: Job) -> str | None:
    """Load the DuckDB query from ``<job name>.sql`` next to the job's module, or return None if there is none."""
    path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None
