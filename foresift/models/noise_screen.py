"""Feature selection against a noise baseline: keep features whose permutation importance exceeds a random column's.

The logistic regressions for all seeds and folds are fitted together on the full dataset, with one pass per Newton step.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
)
from pyspark.sql.types import NumericType

from foresift.functions import quoted
from foresift.functions.arrays import vector_sum
from foresift.functions.draws import random_bits, standard_normal, uniform_below
from foresift.models import NotConverged
from foresift.models.linear import MAX_DEVIATIONS, Design
from foresift.operators.batches import from_matrix, group_rows, to_matrix, to_numbers
from foresift.operators.profiling import columns_of_type
from foresift.operators.sampling import with_stratified_fold
from foresift.sources.tables import require_columns, save_table
from foresift.sources.workspace import materialize

NOISE_COLUMNS = ("error_1", "error_2", "error_3")
PENALTY = 10.0
MAX_NEWTON_STEPS = 50
STEP_TOLERANCE = 1e-3
# Categorical features with at most this many levels are one-hot encoded in every model.
INDICATOR_LEVELS = 32
# Values are permuted within random buckets of about this many held-out rows.
BATCH_ROWS = 200_000


def _fit_folds(
    df: DataFrame, n_seeds: int, n_folds: int, lower_bounds: np.ndarray
) -> np.ndarray:
    """Return coefficients for each seed and fold, fitted on that seed's other folds subject to ``lower_bounds``."""
    n_coefs = len(lower_bounds)
    coefs = np.zeros((n_seeds, n_folds, n_coefs))
    for _ in range(MAX_NEWTON_STEPS):

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for seed_batch in map(
                    batch.take, group_rows(to_numbers(batch["seed"]))
                ):
                    x, seed = to_matrix(seed_batch["x"]), seed_batch["seed"][0].as_py()
                    probabilities = np.exp(-np.logaddexp(0, -coefs[seed] @ x.T))
                    train_mask = (
                        to_numbers(seed_batch["fold"])
                        != np.arange(1, n_folds + 1)[:, None]
                    )
                    gradients = (
                        train_mask * (to_numbers(seed_batch["_label"]) - probabilities)
                    ) @ x
                    hessians = [
                        (x.T * row_weights) @ x
                        for row_weights in train_mask
                        * probabilities
                        * (1 - probabilities)
                    ]
                    augmented = np.concatenate([hessians, gradients[..., None]], axis=2)
                    yield pa.record_batch(
                        {"seed": [seed], "sums": from_matrix(augmented.reshape(1, -1))}
                    )

        totals_df = (
            df.mapInArrow(compute_partial_sums, "seed long, sums array<double>")
            .groupBy("seed")
            .agg(vector_sum("sums"))
        )
        systems = np.zeros((n_seeds, n_folds, n_coefs, n_coefs + 1))
        for seed, seed_sums in totals_df.collect():
            systems[seed].flat = seed_sums
        gradients = systems[..., -1:] - PENALTY * coefs[..., None]
        free_mask = (coefs > lower_bounds)[..., None] | (gradients > 0)
        hessians = systems[..., :-1] * free_mask * free_mask.mT + PENALTY * np.eye(
            n_coefs
        )
        prev_coefs, coefs = coefs, np.maximum(
            coefs + np.linalg.solve(hessians, gradients * free_mask)[..., 0],
            lower_bounds,
        )
        if np.abs(coefs - prev_coefs).max() < STEP_TOLERANCE:
            return coefs
    raise NotConverged(
        f"The cross-validated models have not settled after {MAX_NEWTON_STEPS} steps."
    )


def compute_permutation_importance(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    feature_cols: Sequence[str],
    n_seeds: int,
    n_folds: int,
    max_deviations: float = MAX_DEVIATIONS,
) -> DataFrame:
    """Return, per ``seed``, the ``cv_log_loss`` and each ``feature``'s ``impact``: the loss increase when permuted."""
    labelled_df = df.select(
        *map(quoted, [*id_cols, *feature_cols]),
        col(quoted(label_col)).cast("double").alias("_label"),
    )
    numeric = [
        name for name in feature_cols if name in columns_of_type(df, NumericType)
    ]
    categorical = [name for name in feature_cols if name not in numeric]
    train_df = materialize(labelled_df.withColumn("_weight", lit(1.0)))
    design = Design.learn(train_df, numeric, max_deviations).with_categories(
        categorical, indicators=INDICATOR_LEVELS
    )
    x = array(*(term.standardised() for term in design.terms), lit(1.0)).alias("x")
    term_to_feature = np.eye(len(feature_cols) + 1)[
        [*(feature_cols.index(term.feature) for term in design.terms), -1]
    ]
    replicated_df = design.rows.select(*id_cols, "_label", x).withColumn(
        "seed", explode(lit(list(range(n_seeds))))
    )
    sampling_keys = ["seed", *id_cols]
    folds_df = materialize(
        with_stratified_fold(
            replicated_df, sampling_keys, ["seed", "_label"], n_folds, 0.0, 0, "fold"
        )
    )
    lower_bounds = np.array(
        [0 if i in design.rising else -np.inf for i in range(len(term_to_feature))]
    )
    coefs = _fit_folds(folds_df, n_seeds, n_folds, lower_bounds)

    def compute_permuted_losses(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("_place")
        fold_coefs = coefs[bucket["seed"][0].as_py(), bucket["fold"][0].as_py() - 1]
        signs = 1 - 2 * to_numbers(bucket["_label"])
        effects = to_matrix(bucket["x"]) * fold_coefs @ term_to_feature
        # Permute by taking the previous row's effect. The last column is the intercept, so it gives the baseline loss.
        permuted_logits = (
            effects.sum(axis=1, keepdims=True) - effects + np.roll(effects, 1, axis=0)
        )
        loss_sums = np.logaddexp(0, signs[:, None] * permuted_logits).sum(
            axis=0, keepdims=True
        )
        return pa.table(
            {
                "seed": bucket["seed"][:1],
                "n": [len(bucket)],
                "losses": from_matrix(loss_sums),
            }
        )

    bucket_id = uniform_below(
        design.n // n_folds // BATCH_ROWS + 1, 0, "lot", *sampling_keys
    )
    by_bucket = folds_df.withColumns(
        {"_lot": bucket_id, "_place": random_bits(0, "place", *sampling_keys)}
    ).groupBy("seed", "fold", "_lot")
    losses_by_seed = by_bucket.applyInArrow(
        compute_permuted_losses, "seed int, n long, losses array<double>"
    ).groupBy("seed")
    totals_df = losses_by_seed.agg(
        F.sum("n").alias("n"), vector_sum("losses").alias("losses")
    )
    return totals_df.select(
        "*", posexplode(lit(list(feature_cols))).alias("at", "feature")
    ).selectExpr(
        "seed",
        "element_at(losses, -1) / n AS cv_log_loss",
        "feature",
        "losses[at] / n - cv_log_loss AS impact",
    )


def select_against_noise(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    feature_cols: Sequence[str],
    output_dir: str,
    n_seeds: int = 10,
    n_folds: int = 10,
    max_deviations: float = MAX_DEVIATIONS,
) -> DataFrame:
    """Rank ``feature_cols`` and ``NOISE_COLUMNS`` by median permutation importance.

    Features ranked above the lowest noise column are marked ``selected``. Only rows whose ``label_col`` is 0 or 1 are
    used. Writes the per-seed importances and loss, the ranking and the reduced training table to ``output_dir``.
    The models clip numeric features to ``max_deviations`` standard deviations from their mean.
    """
    require_columns(df, [*id_cols, label_col, *feature_cols])
    labelled_df = df.filter(col(quoted(label_col)).isin(0, 1))
    with_noise_df = labelled_df.withColumns(
        {name: standard_normal(0, name, *id_cols) for name in NOISE_COLUMNS}
    )
    importance_df = compute_permutation_importance(
        with_noise_df,
        id_cols,
        label_col,
        [*feature_cols, *NOISE_COLUMNS],
        n_seeds,
        n_folds,
        max_deviations,
    )
    importance_df = save_table(importance_df, f"{output_dir}/seed_impacts")
    save_table(
        importance_df.select("seed", "cv_log_loss").distinct(), f"{output_dir}/run_log"
    )

    agg_exprs = (
        expr(f"{name}(impact) AS impact_{name}") for name in ("min", "median", "max")
    )
    # Unpartitioned windows are safe here: there is only one row per feature.
    rank_window = Window.orderBy(desc("impact_median"), desc("impact_max"), "feature")
    at_or_above_noise = bool_or(col("feature").isin(*NOISE_COLUMNS)).over(
        rank_window.rowsBetween(0, Window.unboundedFollowing)
    )
    ranking_exprs = {
        "impact_rank": row_number().over(rank_window),
        "selected": at_or_above_noise & ~col("feature").isin(*NOISE_COLUMNS),
    }
    ranking_df = save_table(
        importance_df.groupBy("feature").agg(*agg_exprs).withColumns(ranking_exprs),
        f"{output_dir}/feature_ranking",
    )
    selected_features = {
        row["feature"] for row in ranking_df.filter("selected").collect()
    }
    output_cols = [
        *id_cols,
        *(name for name in feature_cols if name in selected_features),
        label_col,
    ]
    save_table(
        labelled_df.select(*map(quoted, output_cols)), f"{output_dir}/reduced_training"
    )
    return ranking_df
