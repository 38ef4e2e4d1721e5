"""Recursive feature elimination, using importance ranks aggregated across cross-validation folds."""

import logging
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

from foresift.models.grouped import (
    mean_and_covariance,
    cross_products,
    solve_least_squares,
)
from foresift.models.linear import Design
from foresift.sources.workspace import materialize

logger = logging.getLogger(__name__)

STEP_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        "n_features": pa.int32(),
        "validation_mse": pa.float64(),
        "is_best": pa.bool_(),
        "features": pa.string(),
    }
)


def _cross_validate(
    fold_grams: Sequence[np.ndarray],
    feature_indices: Mapping[str, np.ndarray],
    shrinkage: float,
    nonnegative_indices: Sequence[int],
) -> tuple[float, np.ndarray]:
    """Cross-validate from per-fold Gram matrices, returning the validation MSE and each fold's feature importances.

    Importance is the increase in validation error if the feature were permuted, which has a closed form for a linear
    model.
    """
    total_gram = sum(fold_grams)
    squared_error = 0.0
    importances = []
    for validation_gram in fold_grams:
        coefs = solve_least_squares(
            total_gram - validation_gram,
            np.concatenate(list(feature_indices.values())),
            shrinkage / total_gram[0, 0],
            nonnegative_indices,
        )
        residual_coefs = np.append(-coefs, 1.0)
        squared_error += residual_coefs @ validation_gram @ residual_coefs
        covariance, slopes = mean_and_covariance(validation_gram)[1], coefs[1:]
        importances.append(
            [
                2
                * slopes[idx]
                @ (
                    covariance[np.ix_(idx, idx)] @ slopes[idx]
                    + covariance[idx] @ residual_coefs[1:]
                )
                for idx in feature_indices.values()
            ]
        )
    return squared_error / total_gram[0, 0], np.array(importances)


def _shortlist_features(
    features: Sequence[str], importances: np.ndarray, importance_fraction: float
) -> list[str]:
    """Return the top features by median rank, always dropping at least one.

    The number kept is the number that fit within ``importance_fraction`` of the cumulative importance.
    """
    cumulative_importance = np.cumsum(np.sort(importances.sum(axis=0))[::-1])
    n_selected = np.clip(
        np.sum(
            cumulative_importance <= importance_fraction * cumulative_importance.max()
        ),
        1,
        len(features) - 1,
    )
    median_ranks = np.median(
        (-importances).argsort(axis=1, kind="stable").argsort(axis=1), axis=0
    )
    return [features[i] for i in median_ranks.argsort(kind="stable")[:n_selected]]


def reduce_features(
    train_df: DataFrame,
    label: Column,
    numeric: Sequence[str],
    categorical: Sequence[str],
    fold: Column,
    importance_fraction: float = 0.95,
    patience: int = 3,
    shrinkage: float = 30.0,
) -> DataFrame:
    """Eliminate features recursively, returning one row per feature subset evaluated.

    Starts from the full set and stops early once ``patience`` subsets have scored worse than the best so far.

    ``label`` must be 0 or 1, and ``fold`` should have few distinct values. Spark computes each fold's Gram matrix in
    one pass over the encoded rows. Every ridge regression is trained and validated from those matrices, so additional
    steps need no further passes.
    """
    prepared_df = train_df.withColumns(
        {"_label": label.cast("double"), "_weight": lit(1.0), "_fold": fold}
    )
    labelled_df = materialize(prepared_df.filter("_label IS NOT NULL"))
    design = Design.learn(labelled_df, numeric).with_categories(categorical, shrinkage)
    feature_indices = {
        term.feature: np.array([i]) for i, term in enumerate(design.terms)
    }
    cross_products_df = cross_products(
        design.rows,
        ["_fold"],
        array(*(term.standardised() for term in design.terms), "_label"),
    )
    fold_grams = [
        np.reshape(products, (len(feature_indices) + 2, -1))
        for _, products in sorted(cross_products_df.collect())
    ]

    features, steps, best_mse = list(feature_indices), [], np.inf
    while features and patience:
        mse, importances = _cross_validate(
            fold_grams,
            {name: feature_indices[name] for name in features},
            shrinkage,
            design.rising,
        )
        logger.info(
            "Step %d: %d features have a validation error of %.5f",
            len(steps),
            len(features),
            mse,
        )
        steps.append(
            {
                "step": len(steps),
                "n_features": len(features),
                "validation_mse": mse,
                "features": ",".join(features),
            }
        )
        if mse <= best_mse:
            best_mse, best_step = mse, steps[-1]
        else:
            patience -= 1
        features = _shortlist_features(features, importances, importance_fraction)
    step_rows = [{**step, "is_best": step is best_step} for step in steps]
    return train_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(step_rows, STEP_SCHEMA)
    ).coalesce(1)
