"""Fraud features from the graph of customers, cosigners, loans and lenders, and scoring of pending loans.

Graph paths are counted rather than enumerated, so a lender with a million loans adds just one count per customer.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from foresift.catalog import job
from foresift.functions.numeric import flag
from foresift.models.linear import MAX_DEVIATIONS, LinearModel, fit_linear_model
from foresift.operators.joins import join_all
from foresift.operators.scoring import permutation_impacts
from foresift.operators.skew import HotKeys, find_hot_keys, salted_join
from foresift.sources.files import write_csv
from foresift.sources.keyed_table import KeyedTable
from foresift.sources.tables import read_table, save_table
from foresift.sources.workspace import (
    is_write_complete,
    resolve_job_folder,
    materialize,
)

logger = logging.getLogger(__name__)

CUSTOMER_KEYS = ["customer_id"]
COSIGNER_KEYS = ["cosigner_id"]
LOANER_KEYS = ["loaner_id"]
UNKNOWN_SCORE = -9999
FLAG_THRESHOLD = 0.45
MODEL_NAME = "fraud_graph"
GRAPH_COLUMNS = (
    "loan_id",
    "customer_id",
    "fraud",
    "degree",
    "fraud_neighbors",
    "fraud_loaner_loans",
    "rejected_loans",
    "credit_score",
    "loaner_rejected",
    "loan_type",
    "split_name",
)
# To avoid target leakage, no input depends on the customer's own label: lender fraud rates use only other customers.
MODEL_INPUTS = {
    "log_balance": "log1p(abs(balance))",
    "log_degree": "ln(degree)",
    "log_fraud_neighbors": "log1p(fraud_neighbors)",
    "fraud_neighbor_share": "fraud_neighbors / (neighbors + 1)",
    "rejected_share": "rejected_loans / own_loans",
    "log_rejected_loans": "log1p(rejected_loans)",
    "known_credit_score": f"nullif(credit_score, {UNKNOWN_SCORE})",
    "loaner_rejected_share": "loaner_rejected / loaner_loans",
    "loaner_fraud_share": "(loaner_fraud_loans - fraud * shared_loans) / (loaner_loans - shared_loans + 5)",
    "mean_loaner_fraud_share": "others_fraud_share",
}


def _aggregate_customer_profiles(profiles: DataFrame) -> DataFrame:
    credit_score = when(
        col("credit_score").rlike(r"\A[0-9]{1,3}\z"),
        col("credit_score").try_cast("int"),
    )
    return profiles.groupBy(*CUSTOMER_KEYS).agg(
        F.max(flag(col("fraud_case") == 1)).alias("fraud"),
        F.max(credit_score).alias("credit_score"),
    )


def _compute_cosigner_features(
    loans: DataFrame,
    customers: DataFrame,
    hot_customers: HotKeys,
    hot_cosigners: HotKeys,
) -> DataFrame:
    """Count each person's ``cosigned`` loans (as borrower or cosigner), ``neighbors`` and ``fraud_neighbors``."""
    cosigner_edges = (
        loans.filter("cosigner_id <> customer_id")
        .groupBy(*CUSTOMER_KEYS, *COSIGNER_KEYS)
        .agg(count("*").alias("edges"))
    )
    fraud_customers = customers.filter("fraud = 1").select(*CUSTOMER_KEYS, "fraud")
    by_cosigner = salted_join(
        cosigner_edges,
        fraud_customers.toDF(*COSIGNER_KEYS, "fraud"),
        COSIGNER_KEYS,
        "left",
        hot_cosigners,
    )
    by_customer = salted_join(
        cosigner_edges, fraud_customers, CUSTOMER_KEYS, "left", hot_customers
    )
    bidirectional_edges = by_cosigner.selectExpr(
        "customer_id", "cosigner_id AS other", "edges", "fraud"
    ).unionByName(
        by_customer.selectExpr(
            "cosigner_id AS customer_id", "customer_id AS other", "edges", "fraud"
        )
    )
    neighbors = bidirectional_edges.groupBy(*CUSTOMER_KEYS, "other").agg(
        F.sum("edges").alias("edges"), F.max("fraud").alias("fraud")
    )
    return neighbors.groupBy(*CUSTOMER_KEYS).agg(
        F.sum("edges").alias("cosigned"),
        count("*").alias("neighbors"),
        count("fraud").alias("fraud_neighbors"),
    )


def build_graph_features(loans: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``GRAPH_COLUMNS`` and the extra counts needed by ``MODEL_INPUTS`` for each loan that has a lender."""
    pair_keys = [*CUSTOMER_KEYS, *LOANER_KEYS]
    customers = _aggregate_customer_profiles(profiles)
    hot_customers, hot_lenders, hot_pairs, hot_cosigners = find_hot_keys(
        loans, CUSTOMER_KEYS, LOANER_KEYS, pair_keys, COSIGNER_KEYS
    )
    pair_counts = loans.groupBy(*pair_keys).agg(
        count("*").alias("shared_loans"),
        count_if(col("loan_status") == "rejected").alias("rejected"),
    )
    pairs_with_profiles = salted_join(
        pair_counts, customers, CUSTOMER_KEYS, "left", hot_customers
    )
    pair_stats = materialize(
        pairs_with_profiles.fillna({"fraud": 0, "credit_score": UNKNOWN_SCORE})
    )
    customer_totals = pair_stats.groupBy(*CUSTOMER_KEYS).agg(
        expr("sum(shared_loans) AS own_loans"), expr("sum(rejected) AS rejected_loans")
    )
    lender_totals = pair_stats.groupBy(*LOANER_KEYS).agg(
        F.sum("shared_loans").alias("loaner_loans"),
        F.sum("rejected").alias("loaner_rejected"),
        expr("sum(fraud * shared_loans) AS loaner_fraud_loans"),
    )
    with_lender_totals = materialize(
        salted_join(pair_stats, lender_totals, LOANER_KEYS, hot=hot_lenders).drop(
            "rejected"
        )
    )
    # Exclude a fraudulent customer's only loan with a lender: a path to it must start from another of their loans.
    lender_fraud_features = with_lender_totals.groupBy(*CUSTOMER_KEYS).agg(
        expr(
            "sum(loaner_fraud_loans - if(shared_loans = 1, fraud, 0)) AS fraud_loaner_loans"
        ),
        expr(f"avg({MODEL_INPUTS['loaner_fraud_share']}) AS others_fraud_share"),
    )

    cosigner_features = _compute_cosigner_features(
        loans, customers, hot_customers, hot_cosigners
    )
    customer_features = join_all(
        [lender_fraud_features, customer_totals, cosigner_features],
        CUSTOMER_KEYS,
        "left",
    ).fillna(0, cosigner_features.columns[1:])
    pair_features = salted_join(
        with_lender_totals, customer_features, CUSTOMER_KEYS, hot=hot_customers
    )
    return salted_join(loans, pair_features, pair_keys, hot=hot_pairs).withColumns(
        {
            "degree": col("own_loans") + col("cosigned"),
            "loan_type": coalesce("loan_type", lit("")),
            "split_name": when(col("loan_status") == "pending", "holdout").otherwise(
                "train"
            ),
        }
    )


def _read_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_graph_features(
        read_table(spark, data_dir, "loans"),
        read_table(spark, data_dir, "loan_profiles"),
    )


def _build_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    feature_exprs = (f"{formula} AS {name}" for name, formula in MODEL_INPUTS.items())
    passthrough_columns = ("loan_id", "customer_id", "fraud", "loan_type", "split_name")
    return materialize(
        _read_graph_features(spark, data_dir).selectExpr(
            *passthrough_columns, *feature_exprs
        )
    )


def _train_fraud_model(features: DataFrame, max_deviations: float) -> LinearModel:
    train_df = features.filter("split_name = 'train'")
    return fit_linear_model(
        train_df,
        col("fraud"),
        list(MODEL_INPUTS),
        ["loan_type"],
        max_deviations=max_deviations,
    )


@job
def fraud_graph_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute lending graph features for each loan and write the training and holdout splits as CSV."""
    folder = resolve_job_folder(spark, output_dir)
    features = materialize(_read_graph_features(spark, data_dir).select(*GRAPH_COLUMNS))
    for split in ("train", "holdout"):
        write_csv(
            features.filter(col("split_name") == split), f"{folder}/fraud_{split}"
        )
    return features


@job
def fraud_score_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
    max_deviations: float = MAX_DEVIATIONS,
) -> DataFrame:
    """Score pending loans, flag likely fraud, and upsert the scores into the prediction table.

    The model is trained only if the output folder has no saved model. The upsert is idempotent and runs
    ``deliveries`` times to simulate scheduler retries.
    """
    folder = resolve_job_folder(spark, output_dir)
    features = _build_model_inputs(spark, data_dir)
    model_path = f"{folder}/models/{MODEL_NAME}"
    if not is_write_complete(spark, model_path):
        _train_fraud_model(features, max_deviations).save(spark, model_path)
    model = LinearModel.load(spark, model_path)

    scored = model.transform(
        features.filter("split_name = 'holdout'"), "probability"
    ).select(
        "loan_id",
        "customer_id",
        "probability",
        flag(col("probability") > FLAG_THRESHOLD).alias("flagged"),
        "top_feature",
        lit(MODEL_NAME).alias("model_name"),
    )
    holdout = save_table(scored, f"{folder}/scored_holdout")
    predictions = KeyedTable(
        spark, f"{folder}/fraud_predictions", holdout.schema, ["loan_id", "model_name"]
    )
    for _ in range(deliveries):
        predictions.upsert(holdout)
    logger.info("Flagged %d pending loans", holdout.filter("flagged = 1").count())
    return predictions.read().filter(col("model_name") == MODEL_NAME).drop("model_name")


@job
def fraud_feature_impact(
    spark: SparkSession,
    data_dir: str,
    repeats: int = 5,
    max_deviations: float = MAX_DEVIATIONS,
) -> DataFrame:
    """Compute the fraud model's permutation feature importance on pending loans over repeated permutations.

    If a feature's minimum impact on the Brier score is not positive, its importance may be due to chance.
    """
    features = _build_model_inputs(spark, data_dir)
    holdout = features.filter("split_name = 'holdout'")
    loss = expr("pow(score - fraud, 2)")
    impacts = permutation_impacts(
        holdout,
        ["loan_id"],
        _train_fraud_model(features, max_deviations),
        loss,
        repeats,
    )
    return impacts.groupBy("feature").agg(
        *(
            expr(f"{statistic}(impact) AS impact_{statistic}")
            for statistic in ("min", "median", "max")
        )
    )
