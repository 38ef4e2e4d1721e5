"""Loan default prediction: leakage-free training data, scoring, feature selection and fold assignment."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower, trim, when

from foresift.catalog import job
from foresift.functions.numeric import finite_or_default, null_to_zero
from foresift.models.linear import (
    MAX_DEVIATIONS,
    LinearModel,
    fit_linear_model,
    shrunk_effect,
)
from foresift.models.selection import reduce_features
from foresift.operators.classification import holdout_report
from foresift.operators.joins import lookup_join
from foresift.operators.point_in_time.history import History, Lookback
from foresift.operators.point_in_time.moments import window_statistics
from foresift.operators.sampling import group_fold, in_sample, with_stratified_fold
from foresift.operators.skew import salted_join, with_group_aggregates
from foresift.plans.lending.recipe import CUSTOMER_KEYS, build_transaction_history
from foresift.sources.tables import log_report, read_table, save_table
from foresift.sources.workspace import resolve_job_folder, materialize

SCORING_FROM = date(2023, 10, 1)
# Yesterday's transactions may not have been booked when an application is scored, so the windows end a day early.
LOOKBACKS = tuple(Lookback.days(start, 1) for start in (7, 14, 30))
NUMERIC_PROFILE_COLUMNS = (
    "annual_inc",
    "installment",
    "int_rate",
    "loan_amnt",
    "credit_score",
)
CATEGORICAL_PROFILE_COLUMNS = (
    "grade",
    "home_ownership",
    "purpose",
    "loan_term",
    "verification_status",
)
SHRINKAGE = 300


@dataclass(frozen=True)
class ModellingTable:
    """A materialized table with one row per dated loan, plus its numeric and categorical feature names."""

    rows: DataFrame
    numeric: list[str]
    categorical: list[str]


def loan_default_label() -> Column:
    """Return the default label: 1 for a bad loan, 0 for a good loan, null if the outcome is unknown."""
    return when(col("bad_loan") == "Yes", 1).when(col("bad_loan") == "No", 0)


def purchase_risk(history: History, label_cutoff: date) -> DataFrame:
    """Sum the default log-odds effects of the distinct purchase categories in each prediction point's windows.

    To avoid leakage, each category is target-encoded using only loans that other customers took out after such a
    purchase and before ``label_cutoff``.
    """
    point_keys = history.point_columns
    customer_purchase_keys = [*CUSTOMER_KEYS, "purchase"]
    train_points = history.slotted_points().filter(col("cutoff") < label_cutoff)
    outcomes = train_points.groupBy(*point_keys).agg(
        count(loan_default_label()).alias("n"), F.sum(loan_default_label()).alias("bad")
    )
    [base_rate] = train_points.agg(
        (null_to_zero(F.sum(loan_default_label())) + 0.5)
        / (count(loan_default_label()) + 1)
    ).first()
    daily_purchases = (
        history.slotted()
        .select(*CUSTOMER_KEYS, "_slot", lower(trim("description")).alias("purchase"))
        .dropna()
    )
    point_purchases = materialize(
        history.pairs(daily_purchases.distinct())
        .select(*point_keys, "purchase")
        .distinct()
    )
    grouped_outcomes = salted_join(
        point_purchases, outcomes, point_keys, "left"
    ).groupBy(*customer_purchase_keys)
    outcome_counts = materialize(
        grouped_outcomes.agg(
            *(null_to_zero(F.sum(name)).alias(name) for name in ("n", "bad"))
        )
    )
    with_totals = with_group_aggregates(
        outcome_counts, ["purchase"], all_n=F.sum("n"), all_bad=F.sum("bad")
    )
    effect = shrunk_effect(
        expr("all_bad - bad"), expr("all_n - n"), base_rate, SHRINKAGE
    ).alias("effect")
    purchase_effects = salted_join(
        point_purchases,
        with_totals.select(*customer_purchase_keys, effect),
        customer_purchase_keys,
    )
    return purchase_effects.groupBy(*point_keys).agg(
        F.sum("effect").alias("purchase_risk")
    )


def build_modelling_table(
    loans: DataFrame, profiles: DataFrame, transactions: DataFrame, label_cutoff: date
) -> ModellingTable:
    """Build the loan default model's features, using the same logic for training and scoring.

    Features only use outcomes of loans dated before ``label_cutoff``. Numeric features get a signed log transform
    because incomes and amounts are heavy-tailed.
    """
    events = transactions.withColumn("amount", finite_or_default("amount")).drop(
        "account_id"
    )
    history = build_transaction_history(loans, events, LOOKBACKS)
    transaction_stats = window_statistics(
        history, {"amount": ["sum", "avg", "max", "std"]}
    )
    cleaned_profiles = profiles.select(
        *CUSTOMER_KEYS,
        *(col(name).try_cast("double").alias(name) for name in NUMERIC_PROFILE_COLUMNS),
        *(lower(trim(name)).alias(name) for name in CATEGORICAL_PROFILE_COLUMNS),
    )
    dated_loans = history.points.select(
        "loan_id", "customer_id", "bad_loan", "cutoff"
    ).dropna(subset=["cutoff"])
    zero_fill_columns = [
        "purchase_risk",
        *(name for name in transaction_stats.columns if "_sum_" in name),
    ]
    loans_with_profiles = lookup_join(dated_loans, cleaned_profiles, CUSTOMER_KEYS)
    features = history.attach(
        transaction_stats,
        purchase_risk(history, label_cutoff),
        to=loans_with_profiles,
        zero=zero_fill_columns,
    )
    numeric_columns = [
        *NUMERIC_PROFILE_COLUMNS,
        "purchase_risk",
        *transaction_stats.drop(*history.point_columns).columns,
    ]
    signed_log_exprs = [
        f"signum(`{name}`) * log1p(abs(`{name}`)) AS `{name}`"
        for name in numeric_columns
    ]
    materialized = materialize(
        features.selectExpr(
            *dated_loans.columns, *CATEGORICAL_PROFILE_COLUMNS, *signed_log_exprs
        )
    )
    return ModellingTable(
        materialized, numeric_columns, list(CATEGORICAL_PROFILE_COLUMNS)
    )


def _read_modelling_table(
    spark: SparkSession, data_dir: str, label_cutoff: date
) -> ModellingTable:
    tables = (
        read_table(spark, data_dir, name)
        for name in ("loans", "loan_profiles", "loan_transactions")
    )
    return build_modelling_table(*tables, label_cutoff)


@job
def loan_default_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring_from: date = SCORING_FROM,
    max_deviations: float = MAX_DEVIATIONS,
) -> DataFrame:
    """Train a loan default model on earlier loans, then score later loans and report each score's top feature."""
    folder = resolve_job_folder(spark, output_dir)
    table = _read_modelling_table(spark, data_dir, scoring_from)
    in_scoring_period = col("cutoff") >= scoring_from
    trained_model = fit_linear_model(
        table.rows.filter(~in_scoring_period),
        loan_default_label(),
        table.numeric,
        table.categorical,
        shrinkage=SHRINKAGE,
        max_deviations=max_deviations,
    )
    trained_model.save(spark, f"{folder}/default_model")

    model = LinearModel.load(spark, f"{folder}/default_model")
    output_columns = (
        "loan_id",
        "customer_id",
        "cutoff",
        "bad_loan",
        "probability",
        "top_feature",
    )
    scored = model.transform(table.rows.filter(in_scoring_period), "probability")
    scores = save_table(scored.select(*output_columns), f"{folder}/default_scores")
    log_report(
        "Holdout accuracy", holdout_report(scores, "probability", loan_default_label())
    )
    return scores.drop("cutoff", "bad_loan")


@job
def feature_reduction_loop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Iteratively eliminate features from the loan default model while its cross-validated score improves."""
    table = _read_modelling_table(spark, data_dir, SCORING_FROM)
    fold = group_fold(CUSTOMER_KEYS, folds=5, holdout=0.0, seed=0)
    steps = reduce_features(
        table.rows, loan_default_label(), table.numeric, table.categorical, fold
    )
    return save_table(steps, f"{resolve_job_folder(spark, output_dir)}/feature_lists")


@job
def split_assignment(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Assign each loan a fold grouped by customer, a fold stratified by outcome, and a 10% sample flag."""
    loans = read_table(spark, data_dir, "loans").select(
        "loan_id", "customer_id", "bad_loan"
    )
    stratified = with_stratified_fold(
        loans,
        ["loan_id"],
        ["bad_loan"],
        folds=5,
        holdout=0.2,
        seed=seed,
        name="strat_fold",
    )
    return stratified.select(
        *loans.columns,
        group_fold(CUSTOMER_KEYS, folds=5, holdout=0.2, seed=seed).alias("group_fold"),
        "strat_fold",
        in_sample(["loan_id"], 0.1, seed).alias("in_sample"),
    )
