"""One least-squares model per group, for groups of any size.

Each task pre-aggregates its rows into one small cross-product matrix per group. Only these matrices are shuffled, and
every model for a group, on any subset of the features, is solved from their sum.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    isnull,
    lit,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from foresift.functions import ColumnOrName, column
from foresift.functions.arrays import vector_sum
from foresift.functions.numeric import sum_columns
from foresift.operators.batches import from_matrix, group_rows, to_matrix, to_numbers

GROUPS_PER_FLUSH = 10_000


def cross_products(
    df: DataFrame,
    keys: Sequence[str],
    vector: ColumnOrName,
    weight: ColumnOrName | None = None,
) -> DataFrame:
    """Compute each group's weighted cross-product matrix of ``vector`` with a leading 1, flattened into ``products``.

    Rows with a null or non-finite value or weight are skipped. Null keys are grouped like any other value.
    """
    input_df = df.select(
        struct(lit(0).alias("_any"), *keys).alias("key"),
        concat(array(lit(1.0)), column(vector).cast("array<double>")).alias("row"),
        (lit(1.0) if weight is None else column(weight).cast("double")).alias("weight"),
        xxhash64(lit(0), *(part for key in keys for part in (isnull(key), key))).alias(
            "label"
        ),
    )

    def flush(totals: dict) -> pa.RecordBatch:
        group_keys, products = zip(*totals.values())
        totals.clear()
        return pa.record_batch(
            {
                "key": pa.concat_arrays(group_keys),
                "products": from_matrix(np.stack(products)),
            }
        )

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            matrix = to_matrix(batch["row"])
            weights = to_numbers(batch["weight"])
            key_hashes = to_numbers(batch["label"])
            valid_indices = np.flatnonzero(
                np.isfinite(matrix).all(axis=1) & np.isfinite(weights)
            )
            for members in group_rows(key_hashes[valid_indices]):
                indices = valid_indices[members]
                key_hash = key_hashes[indices[0]]
                if key_hash not in totals:
                    totals[key_hash] = [batch["key"].take(indices[:1]), 0.0]
                totals[key_hash][1] += (
                    (matrix[indices].T * weights[indices]) @ matrix[indices]
                ).ravel()
            if len(totals) >= GROUPS_PER_FLUSH:
                yield flush(totals)
        if totals:
            yield flush(totals)

    schema = StructType(
        [input_df.schema["key"], StructField("products", ArrayType(DoubleType()))]
    )
    sums_df = (
        input_df.mapInArrow(accumulate, schema)
        .groupBy("key")
        .agg(vector_sum("products").alias("products"))
    )
    return sums_df.select(*(col("key")[key].alias(key) for key in keys), "products")


def mean_and_covariance(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the means and covariance matrix from a square matrix of :func:`cross_products`."""
    means = products[0, 1:] / products[0, 0]
    return means, products[1:, 1:] / products[0, 0] - np.outer(means, means)


def solve_least_squares(
    products: np.ndarray,
    subset: Sequence[int],
    ridge: float,
    non_negative: Sequence[int] = (),
) -> np.ndarray:
    """Solve for the intercept and one coefficient per feature, from cross products whose last variable is the target.

    ``ridge`` is the penalty on the correlation scale. Features that are constant or not in ``subset`` get 0.
    """
    slopes = np.zeros(len(products) - 2)
    if not products[0, 0] > 0 or not np.isfinite(products).all():
        return np.append(0.0, slopes)
    means, covariance = mean_and_covariance(products)
    subset = np.array(
        [i for i in subset if covariance[i, i] > 1e-12 * means[i] ** 2], dtype=int
    )
    scale = np.sqrt(covariance[subset, subset])
    system = covariance[np.ix_(subset, subset)] / np.outer(scale, scale) + max(
        ridge, 1e-10
    ) * np.eye(len(subset))
    slopes[subset] = (
        _bounded_solve(
            system, covariance[subset, -1] / scale, np.isin(subset, non_negative)
        )
        / scale
    )
    return np.append(means[-1] - slopes @ means[:-1], slopes)


def _bounded_solve(
    system: np.ndarray, rhs: np.ndarray, bounded: np.ndarray
) -> np.ndarray:
    """Minimise a positive definite quadratic with ``bounded`` entries non-negative, by Murty's principal pivoting."""
    free = ~bounded
    tolerance = 1e-10 * np.abs(rhs).max(initial=0.0)
    visited = set()
    while True:
        solution = np.zeros(len(rhs))
        solution[free] = np.linalg.solve(system[np.ix_(free, free)], rhs[free])
        violations = bounded & np.where(
            free, solution < 0, system @ solution - rhs < -tolerance
        )
        if not violations.any() or free.tobytes() in visited:
            return np.where(bounded, np.maximum(solution, 0.0), solution)
        visited.add(free.tobytes())
        free[np.argmax(violations)] ^= True


def fit_per_group(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: ColumnOrName,
    weight: ColumnOrName | None = None,
    ridge: float = 1e-3,
    non_negative: Sequence[str] = (),
    candidates: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Fit a ridge regression per group and per named subset of ``features`` in ``candidates`` (by default, all).

    Returns the keys, ``candidate``, ``intercept`` and ``coefficients``, a struct with one field per feature.
    """
    candidates = candidates or {"all": features}
    subsets = [
        [features.index(name) for name in names] for names in candidates.values()
    ]
    bounded = [features.index(name) for name in non_negative]
    matrix_size = len(features) + 2

    @arrow_udf("array<array<double>>")
    def solve(products: pa.Array) -> pa.Array:
        matrices = to_matrix(products).reshape(-1, matrix_size, matrix_size)
        return pa.array(
            [
                [solve_least_squares(mat, subset, ridge, bounded) for subset in subsets]
                for mat in matrices
            ]
        )

    solutions_df = cross_products(df, keys, array(*features, target), weight).select(
        *keys, posexplode(solve("products")).alias("position", "solution")
    )
    return solutions_df.select(
        *keys,
        lit(list(candidates))[col("position")].alias("candidate"),
        col("solution")[0].alias("intercept"),
        struct(
            *(col("solution")[i + 1].alias(name) for i, name in enumerate(features))
        ).alias("coefficients"),
    )


def feature_contribution(features: Sequence[str]) -> Column:
    """Return the contribution of ``features`` to predictions for rows joined to their :func:`fit_per_group` model."""
    return sum_columns(col("coefficients")[name] * col(name) for name in features)


def group_prediction(features: Sequence[str]) -> Column:
    """Return the prediction for rows joined to their :func:`fit_per_group` model."""
    return col("intercept") + feature_contribution(features)
