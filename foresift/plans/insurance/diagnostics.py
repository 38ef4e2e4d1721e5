"""Diagnostics for linear and logistic regression models of the portfolio."""

from pyspark.sql import DataFrame, SparkSession

from foresift.catalog import job
from foresift.models.diagnostics import (
    compute_influence,
    diagnose_linear_model,
    linearity_of_log_odds,
)
from foresift.sources.tables import read_table

PREMIUM_FACTORS = (
    "sum_insured",
    "no_claim_bonus",
    "model_year",
    "engine_capacity",
    "customer_tenure",
    "postcode_annual_km",
)


@job
def regression_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a linear model of the premium for multicollinearity and heteroscedasticity."""
    return diagnose_linear_model(
        read_table(spark, data_dir, "policies"), "current_premium", PREMIUM_FACTORS
    )


@job
def box_tidwell_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the log-odds of responding to the offer are linear in sum insured, engine size and premium."""
    features = ["sum_insured", "engine_capacity", "current_premium"]
    return linearity_of_log_odds(
        read_table(spark, data_dir, "policies"), "binary_response", features
    )


@job
def cooks_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use Cook's distance to find the most influential policies in a logistic model of the response."""
    features = ["customer_tenure", "sum_insured", "engine_capacity"]
    return compute_influence(
        read_table(spark, data_dir, "policies"),
        ["policy_id"],
        "binary_response",
        features,
    )
