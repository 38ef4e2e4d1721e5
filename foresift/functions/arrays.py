"""Functions for array columns that store vectors, sorted samples and ordered lists."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    ceil,
    collect_list,
    floor,
    forall,
    get,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from foresift.functions import ColumnOrName, column
from foresift.functions.numeric import is_finite


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of an array's elements as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def vector_sum(vector: ColumnOrName) -> Column:
    """Aggregate function: return the element-wise sum of vectors, which must be non-null and of equal length."""
    return vector_to_array(Summarizer.sum(array_to_vector(column(vector))))


def array_all_finite(values: ColumnOrName) -> Column:
    """Check that an array contains no null, NaN or infinite elements."""
    return forall(values, lambda value: value.isNotNull() & is_finite(value))


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two vectors of equal length."""
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def cosine_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the cosine similarity of two vectors, or null if either is a zero vector."""
    return try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))


def interpolate(lower: Column, upper: Column, fraction: Column) -> Column:
    """Interpolate linearly from ``lower`` to ``upper``, returning exactly ``lower`` if they are equal."""
    return when((fraction == 0) | (lower == upper), lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def sorted_quantile(sorted_values: ColumnOrName, quantile: float) -> Column:
    """Return the linearly interpolated quantile of an array sorted in ascending order, or null if it is empty."""
    position = (array_size(sorted_values) - 1) * quantile
    lower, upper = (
        get(sorted_values, round_fn(position).cast("int")).cast("double")
        for round_fn in (floor, ceil)
    )
    return interpolate(lower, upper, position - floor(position))


def sorted_mode(sorted_values: ColumnOrName) -> Column:
    """Return the mode (``value``) and its count (``length``) for an array sorted in ascending order.

    Ties resolve to the smallest value.
    """

    def update_mode(acc: Column, i: Column) -> Column:
        candidate = struct(
            (acc["length"] + 1).alias("length"), get(sorted_values, i).alias("value")
        )
        return when(
            get(sorted_values, i) == get(sorted_values, i - acc["length"]), candidate
        ).otherwise(acc)

    initial = struct(lit(0).alias("length"), get(sorted_values, 0).alias("value"))
    return aggregate(sequence(lit(0), array_size(sorted_values)), initial, update_mode)


def uncross_quantiles(forecasts: Mapping[float, Column]) -> dict[float, Column]:
    """Fix quantile crossing in forecasts keyed by quantile level.

    In rows where the forecasts cross, they are treated as a sample and replaced by its empirical quantiles.
    """
    values = array(*(forecasts[quantile] for quantile in sorted(forecasts)))
    sorted_values = sort_array(values)
    return {
        quantile: when(values == sorted_values, forecast).otherwise(
            sorted_quantile(sorted_values, quantile)
        )
        for quantile, forecast in forecasts.items()
    }


def top_labels(scores: Mapping[str, Column], k: int) -> Column:
    """Return each row's top ``k`` labels by descending score, then ascending label. Null scores are skipped."""
    entries = array(
        *(
            struct((-score).alias("rank"), lit(name).alias("name"))
            for name, score in scores.items()
        )
    )
    return F.slice(
        sort_array(F.filter(entries, lambda entry: entry["rank"].isNotNull()))["name"],
        1,
        k,
    )


def ordered_concat(
    text: ColumnOrName, order: Sequence[ColumnOrName], separator: str
) -> Column:
    """Aggregate function: concatenate non-null strings, sorted ascending by ``order`` and then by value.

    Returns an empty string if the group has no non-null values.
    """
    text = column(text)
    entry = struct(
        *(column(key).alias(f"key_{i}") for i, key in enumerate(order)),
        text.alias("text"),
    )
    return array_join(
        sort_array(collect_list(when(text.isNotNull(), entry)))["text"], separator
    )
