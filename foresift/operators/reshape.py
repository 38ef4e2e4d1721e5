"""Reshaping operators: totals and margins, flattening nested columns, pivoting and unpivoting."""

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    exists,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType, StructType

from foresift.functions import (
    ColumnOrName,
    column,
    deduplicate_names,
    evaluate_once,
    quoted,
)
from foresift.functions.arrays import array_sum
from foresift.functions.numeric import is_finite

ALL = "All"
MAX_PIVOT_COLUMNS = 1_000


def with_margins(
    df: DataFrame,
    grains: Mapping[str, Sequence[str]],
    *aggregates: Column,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Aggregate at several grains in one pass, including the ``keep`` columns in every grouping.

    ``grains`` maps each grain name to the string columns to group by. The result holds that name in ``grain``, and
    ``All`` in each rolled-up dimension.
    """
    dimensions = list(
        dict.fromkeys(name for group_cols in grains.values() for name in group_cols)
    )
    grouping_sets = [
        struct(
            lit(grain).alias("grain"),
            *(
                (col(name) if name in group_cols else lit(ALL)).alias(name)
                for name in dimensions
            ),
        )
        for grain, group_cols in grains.items()
    ]
    others = [quoted(name) for name in df.columns if name not in dimensions]
    return (
        df.select(*others, inline(array(*grouping_sets)))
        .groupBy("grain", *dimensions, *keep)
        .agg(*aggregates)
    )


def melt(
    df: DataFrame,
    keep: Sequence[str],
    label_col: str,
    values_by_label: Mapping[object, Mapping[str, ColumnOrName]],
) -> DataFrame:
    """Unpivot to one row per input row and label. Unlike ``unpivot``, this supports multiple value columns."""
    entries = [
        struct(
            lit(label).alias(label_col),
            *(column(value).alias(field) for field, value in values.items()),
        )
        for label, values in values_by_label.items()
    ]
    return df.select(*keep, inline(array(*entries)))


def pivot_values(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    value: ColumnOrName,
    output_names: Mapping[object, str],
) -> DataFrame:
    """Pivot the labels in ``output_names`` into columns.

    Each column gets a ``has_<name>`` flag to distinguish a null value from a missing row. Rows with the same keys and
    label must be exact duplicates.
    """
    aggregates = []
    for label, name in output_names.items():
        matches = col(label_col) == label
        aggregates += [
            F.max(when(matches, column(value))).alias(name),
            bool_or(matches).alias(f"has_{name}"),
        ]
    return (
        df.filter(col(label_col).isin(list(output_names)))
        .groupBy(*keys)
        .agg(*aggregates)
    )


def flatten(df: DataFrame, array_lengths: Mapping[str, int] | None = None) -> DataFrame:
    """Flatten structs into ``<column>_<field>``, and the arrays in ``array_lengths`` into ``<column>_<index>``."""

    def flatten_column(value: Column, name: str, data_type: DataType) -> list[Column]:
        if isinstance(data_type, StructType):
            children = [
                (value[field.name], f"{name}_{field.name}", field.dataType)
                for field in data_type
            ]
        elif isinstance(data_type, ArrayType) and name in (array_lengths or {}):
            children = [
                (get(value, i), f"{name}_{i}", data_type.elementType)
                for i in range(array_lengths[name])
            ]
        else:
            return [value.alias(name)]
        return [leaf for child in children for leaf in flatten_column(*child)]

    return df.select(
        *(
            leaf
            for f in df.schema
            for leaf in flatten_column(col(quoted(f.name)), f.name, f.dataType)
        )
    )


def gather_explanations(
    df: DataFrame, feature_template: str, strength_template: str
) -> Column:
    """Combine numbered column pairs into an array of (``feature``, ``list_index``, ``strength``) structs.

    The templates are column names with a placeholder for the number, such as ``reason_{}_feature``.
    """
    pattern = re.escape(feature_template).replace(r"\{\}", r"(\d+)")
    indices = sorted(
        (match[1] for name in df.columns if (match := re.fullmatch(pattern, name))),
        key=int,
    )
    if not indices:
        raise ValueError(f"No column is named like {feature_template!r}.")
    pairs = [
        struct(
            col(quoted(feature_template.format(index))).cast("string").alias("feature"),
            lit(int(index)).alias("list_index"),
            col(quoted(strength_template.format(index)))
            .cast("double")
            .alias("strength"),
        )
        for index in indices
    ]
    return F.filter(array(*pairs), lambda pair: pair["feature"].isNotNull())


def last_explanations(explanations: Column) -> Column:
    """Deduplicate an array from :func:`gather_explanations`, keeping the last entry for each feature."""

    def deduplicate(entries: Column) -> Column:
        def is_last(entry: Column) -> Column:
            return ~exists(
                entries,
                lambda other: (other.feature == entry.feature) & (other > entry),
            )

        return F.filter(entries, is_last)

    return evaluate_once(explanations, deduplicate)


def strengths_by_feature(
    df: DataFrame,
    feature_template: str,
    strength_template: str,
    width: int = MAX_PIVOT_COLUMNS,
) -> Iterator[DataFrame]:
    """Pivot numbered feature and strength column pairs into one ``strength_<feature>`` column per feature.

    Features are sorted and split into batches of at most ``width``. Yields one DataFrame per batch, and always at
    least one.
    """
    entries = last_explanations(
        gather_explanations(df, feature_template, strength_template)
    )
    pattern = "|".join(
        re.escape(tmpl).replace(r"\{\}", r"\d+")
        for tmpl in (feature_template, strength_template)
    )
    passthrough_cols = [name for name in df.columns if not re.fullmatch(pattern, name)]
    with_strengths = df.withColumn(
        "_strengths", map_from_arrays(entries.feature, entries.strength)
    )

    def pivot_features(features: list[str]) -> DataFrame:
        wide = with_strengths.select(
            *map(quoted, passthrough_cols),
            *(col("_strengths")[name] for name in features),
        )
        return wide.toDF(
            *deduplicate_names(
                [*passthrough_cols, *(f"strength_{name}" for name in features)]
            )
        )

    names = (
        name
        for (name,) in df.select(explode(entries.feature))
        .distinct()
        .orderBy("col")
        .toLocalIterator()
    )
    yield pivot_features(list(islice(names, width)))
    while batch := list(islice(names, width)):
        yield pivot_features(batch)


def explanation_strength(explanations: ColumnOrName, feature: str) -> Column:
    """Sum the finite strengths for ``feature`` in an array of explanations, returning 0 if there are none."""
    matching = F.filter(
        explanations,
        lambda entry: (entry["feature"] == feature) & is_finite(entry["strength"]),
    )
    return coalesce(array_sum(matching["strength"]), lit(0.0))


def fill_by_type(
    df: DataFrame, numeric_fill: float = -9999, string_fill: str = ""
) -> DataFrame:
    """Fill missing numbers with a sentinel and missing strings with a default, for consumers that reject nulls."""
    defaults = {NumericType: numeric_fill, StringType: string_fill}
    fill_values = {
        quoted(f.name): fill
        for f in df.schema
        for dtype, fill in defaults.items()
        if isinstance(f.dataType, dtype)
    }
    return df.fillna(fill_values) if fill_values else df


def normalize_scored_columns(df: DataFrame) -> DataFrame:
    """Normalize column names after a scoring service's output has been merged with its input.

    For each ``<name>_x`` and ``<name>_y`` pair, keep the first as ``<name>`` and drop the second. Rename the single
    ``<target>_PREDICTION`` column to ``prediction``, and lowercase the ``PREDICTION_...`` interval column names.
    """
    duplicate_cols = [
        name[:-2]
        for name in df.columns
        if name.endswith("_x") and f"{name[:-2]}_y" in df.columns
    ]
    predictions = [name for name in df.columns if name.endswith("_PREDICTION")]
    if len(predictions) > 1:
        raise ValueError(f"Expected one column of predictions, found {predictions}.")
    intervals = {
        name: name.lower() for name in df.columns if name.startswith("PREDICTION_")
    }
    renames = (
        {f"{name}_x": name for name in duplicate_cols}
        | dict.fromkeys(predictions, "prediction")
        | intervals
    )
    return df.drop(*(f"{name}_y" for name in duplicate_cols)).withColumnsRenamed(
        renames
    )
