"""Column expressions. All except ``distributions`` run in the JVM and work with ANSI mode on or off."""

from collections.abc import Callable, Iterable
from json import dumps

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, get, lit, transform

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a SQL identifier. Column names in user tables may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Add a numeric suffix to duplicate names, comparing them case-insensitively as Spark does."""
    unique_names: dict[str, str] = {}
    for base_name in names:
        name, suffix = base_name, 1
        while name.lower() in unique_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` once instead of in every conditional branch."""
    return get(transform(array(expr), func), 0)


def constant(value: list | dict, data_type: str) -> Column:
    """Build a single ``data_type`` literal from a list or dict, avoiding a JVM call per element."""
    return from_json(lit(dumps(value)), data_type)
