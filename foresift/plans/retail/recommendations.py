"""Next-basket recommendations from each customer's purchase history, smoothed with a global popularity prior.

A product that appears in ``c`` of a customer's ``n`` baskets and in a fraction ``p`` of all baskets has probability
``(c + s * p) / (n + s)``. The smoothing strength ``s`` is tuned by cross-validation.
"""

import logging
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
)

from foresift.catalog import job
from foresift.functions.dates import parse_date
from foresift.functions.numeric import null_to_zero
from foresift.operators.ranking import top_k_per_group
from foresift.operators.sampling import group_fold
from foresift.sources.tables import read_table, save_table
from foresift.sources.workspace import resolve_job_folder, materialize

logger = logging.getLogger(__name__)

TRAINING_UNTIL = date(2023, 10, 1)
SMOOTHING_STRENGTHS = (1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0, 128.0)
NUM_FOLDS = 5


def _tune_smoothing_strength(
    purchase_history: DataFrame, candidates: DataFrame, strengths: Sequence[float]
) -> float:
    """Select the smoothing strength that best predicts each customer's last basket from their earlier baskets.

    Cross-validation folds are grouped by customer. The squared error over all candidates expands into sums over the
    products a customer purchased, which avoids generating rows for unpurchased products.
    """
    in_last_basket = (col("last_bought") == col("last_basket")).cast("int")
    train_count = col("bought") - in_last_basket
    prior = col("share")
    terms = {
        "own_squared": train_count * train_count,
        "own_by_crowd": train_count * prior,
        "own_hits": train_count * in_last_basket,
        "crowd_hits": prior * in_last_basket,
        "last_size": in_last_basket,
    }
    sums = (
        purchase_history.filter("baskets > 1")
        .groupBy("customer_id", "baskets")
        .agg(*(null_to_zero(F.sum(term)).alias(name) for name, term in terms.items()))
        .withColumn("crowd_squared", candidates.agg(F.sum(prior * prior)).scalar())
    )

    def sum_squared_errors(strength: float) -> Column:
        denominator = col("baskets") - 1 + strength
        squares = (
            col("own_squared")
            + 2 * strength * col("own_by_crowd")
            + strength**2 * col("crowd_squared")
        )
        cross_term = col("own_hits") + strength * col("crowd_hits")
        return F.sum(
            squares / denominator**2 - 2 * cross_term / denominator + col("last_size")
        )

    errors = map(sum_squared_errors, strengths)
    fold = group_fold(["customer_id"], NUM_FOLDS, holdout=0.0, seed=0)
    by_fold = np.array(
        sorted(sums.groupBy(fold).agg(count("*"), *errors).collect())
    ).reshape(-1, len(strengths) + 2)
    total_errors = by_fold[:, 2:].sum(axis=0)
    for fold_id, num_customers, *validation_errors in by_fold:
        best_index = np.argmin(total_errors - validation_errors)
        logger.info(
            "Fold %d: strength %g, squared error %.4f per basket",
            fold_id,
            strengths[best_index],
            validation_errors[best_index] / num_customers,
        )
    return strengths[np.argmin(total_errors)]


def recommend(
    purchases: DataFrame, max_candidates: int = 500, top_k: int = 3
) -> DataFrame:
    """Return each customer's ``top_k`` products by purchase probability, out of the ``max_candidates`` most popular.

    ``purchases`` must have ``customer_id``, ``day`` and ``product`` columns.
    """
    items = materialize(
        purchases.select("customer_id", "day", "product").dropna().distinct()
    )
    customers = materialize(
        items.groupBy("customer_id").agg(
            count_distinct("day").alias("baskets"), F.max("day").alias("last_basket")
        )
    )
    top_products = (
        items.groupBy("product")
        .count()
        .orderBy(desc("count"), "product")
        .limit(max_candidates)
    )
    candidates = materialize(
        top_products.select(
            "product",
            (col("count") / customers.agg(F.sum("baskets")).scalar()).alias("share"),
        )
    )
    # Safe to broadcast: the candidate table has at most max_candidates rows.
    purchase_stats = items.join(broadcast(candidates), "product").groupBy(
        "customer_id", "product", "share"
    )
    purchase_stats = purchase_stats.agg(
        count("*").alias("bought"), F.max("day").alias("last_bought")
    )
    purchase_history = materialize(
        customers.join(purchase_stats, "customer_id", "left")
    )
    strength = _tune_smoothing_strength(
        purchase_history, candidates, SMOOTHING_STRENGTHS
    )

    # Products a customer never purchased are ranked by popularity alone, so only the global top_k can be recommended.
    fallback_products = (
        candidates.orderBy(desc("share"), "product")
        .limit(top_k)
        .agg(collect_list(struct("product", "share")))
    )
    fallback_pairs = customers.withColumn(
        "favourites", fallback_products.scalar()
    ).select("customer_id", "baskets", inline("favourites"))
    candidate_pairs = purchase_history.dropna(subset=["product"]).unionByName(
        fallback_pairs.withColumn("bought", lit(0)), allowMissingColumns=True
    )
    probability = (col("bought") + strength * col("share")) / (
        col("baskets") + strength
    )
    scored = candidate_pairs.groupBy("customer_id", "product").agg(
        F.max(probability).alias("probability")
    )
    ranked = top_k_per_group(
        scored, ["customer_id"], [desc("probability"), "product"], top_k, "rec_rank"
    )
    return ranked.select("customer_id", "rec_rank", "product", "probability")


@job
def basket_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_until: date = TRAINING_UNTIL,
) -> DataFrame:
    """Recommend the three products most likely to be in each customer's next basket."""
    purchases = read_table(spark, data_dir, "loan_transactions").select(
        "customer_id",
        parse_date("txn_date").alias("day"),
        col("description").alias("product"),
    )
    recommendations = recommend(purchases.filter(col("day") < training_until))
    return save_table(
        recommendations, f"{resolve_job_folder(spark, output_dir)}/recommendations"
    )
