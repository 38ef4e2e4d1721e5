"""Car insurance pricing: rating data preparation, frequency-severity modelling and repricing impact analysis."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    floor,
    greatest,
    lit,
    log,
    try_divide,
    try_subtract,
    when,
    year,
)

from foresift.catalog import job
from foresift.functions import ColumnOrName, column
from foresift.functions.numeric import (
    clip,
    equal_width_bin,
    is_finite,
    nan_to_null,
    null_to_zero,
)
from foresift.models.linear import MAX_DEVIATIONS, fit_linear_model
from foresift.models.tariff import LEVEL_KEYS, Tariff, fit_tariff, level_totals
from foresift.operators.ordered import distribution_bin, running_totals
from foresift.operators.skew import salted_join, with_group_aggregates
from foresift.sources.files import write_csv
from foresift.sources.tables import read_table, save_table
from foresift.sources.workspace import resolve_job_folder, materialize

PRICING_FROM = date(2023, 1, 1)
CLAIM_CAP = 15_000.0
FIXED_EXPENSE = 150.0
# Fraction of the premium available for claims and fixed expenses, after commission and profit.
PERMISSIBLE_LOSS_RATIO = 0.7
NUMERIC_RATING_FACTORS = (
    "driver_age",
    "vehicle_age",
    "ncb_offset",
    "engine_capacity",
    "log_sum_insured",
    "customer_tenure",
)
SEGMENT_COLUMNS = ("vehicle_make", "distribution_channel", "gender")


def rating_table(policies: DataFrame) -> DataFrame:
    """Add ``exposure`` in years, capped ``loss``, ``uw_year``, ages, the no-claim bonus log offset and ``severity``."""
    loss = clip(null_to_zero(nan_to_null("incurred_claims")), 0.0, CLAIM_CAP)
    return policies.withColumns(
        {
            "exposure": (datediff("end_date", "effective_date") + 1) / 365,
            "loss": loss,
            "uw_year": year("effective_date"),
            "vehicle_age": clip(try_subtract(year("effective_date"), "model_year"), 0),
            "driver_age": floor(
                datediff("effective_date", "driver_dob") / 365.2425
            ).cast("int"),
            "ncb_offset": log((100.0 - col("no_claim_bonus")) / 100),
            "severity": when(
                (loss > 0) & (col("claim_count") > 0), loss / col("claim_count")
            ),
        }
    )


def technical_premium(expected_loss: ColumnOrName) -> Column:
    """Return the premium required to cover the expected loss and all expenses."""
    return (column(expected_loss) + FIXED_EXPENSE) / PERMISSIBLE_LOSS_RATIO


def with_balanced_premium(
    policies: DataFrame, expected_loss: str, output_column: str
) -> DataFrame:
    """Add the technical premium, scaled by the portfolio's actual-to-expected loss ratio to correct model bias."""
    balanced = with_group_aggregates(
        policies, [], _balance=try_divide(F.sum("loss"), F.sum(expected_loss))
    )
    return balanced.withColumn(
        output_column, technical_premium(expected_loss) * col("_balance")
    ).drop("_balance")


def _read_earning_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    policies = rating_table(read_table(spark, data_dir, "policies"))
    valid_policies = policies.filter(is_finite("current_premium")).filter(
        "current_premium > 0 AND exposure > 0"
    )
    return valid_policies.selectExpr(
        "policy_id",
        "effective_date",
        *SEGMENT_COLUMNS,
        "exposure",
        "loss",
        "current_premium * exposure AS earned_premium",
    )


@job
def insurance_rating_prep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the policies for rating, and write the training tables for claim frequency and claim severity."""
    folder = resolve_job_folder(spark, output_dir)
    policies = rating_table(read_table(spark, data_dir, "policies"))
    derived_columns = [
        "policy_id",
        "exposure",
        "loss",
        "uw_year",
        "vehicle_age",
        "driver_age",
        "ncb_offset",
        "severity",
    ]
    source_columns = [
        *SEGMENT_COLUMNS,
        "sum_insured",
        "engine_capacity",
        "customer_tenure",
        "claim_count",
    ]
    frequency_training = save_table(
        policies.filter("exposure > 0 OR exposure IS NULL").select(
            *derived_columns, *source_columns
        ),
        f"{folder}/frequency_training",
    )
    save_table(
        frequency_training.dropna(subset=["severity"]), f"{folder}/severity_training"
    )
    return frequency_training.select(derived_columns)


@job
def insurance_loss_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pricing_from: date = PRICING_FROM,
    max_deviations: float = MAX_DEVIATIONS,
) -> DataFrame:
    """Fit Poisson frequency and gamma severity models on historical policies, and price those from ``pricing_from``."""
    folder = resolve_job_folder(spark, output_dir)
    in_pricing_period = col("effective_date") >= pricing_from
    policies = (
        rating_table(read_table(spark, data_dir, "policies"))
        .filter("exposure > 0")
        .withColumns(
            {
                "claims": greatest("claim_count", lit(0)),
                "log_sum_insured": log("sum_insured"),
                "age_band": floor(col("driver_age") / 5),
            }
        )
    )
    fit = partial(
        fit_linear_model,
        policies.filter(~in_pricing_period),
        numeric=NUMERIC_RATING_FACTORS,
        categorical=[*SEGMENT_COLUMNS, "age_band"],
        max_deviations=max_deviations,
    )
    models = {
        "rate": fit(
            F.expr("claims / exposure"),
            family="poisson",
            weight=col("exposure"),
            shrinkage=150,
        ),
        "severity": fit(
            col("severity"), family="gamma", weight=col("claims"), shrinkage=100
        ),
    }
    pricing_policies = policies.filter(in_pricing_period)
    for name, model in models.items():
        model.save(spark, f"{folder}/{name}_model")
        pricing_policies = model.transform(pricing_policies, name)
    predictions = pricing_policies.selectExpr(
        "policy_id", "exposure", "loss", "rate * exposure AS frequency", "severity"
    )
    expected_losses = materialize(
        predictions.withColumn("expected_loss", F.expr("frequency * severity"))
    )
    return save_table(
        with_balanced_premium(expected_losses, "expected_loss", "premium"),
        f"{folder}/priced_policies",
    )


@job
def insurance_pricing_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pricing_from: date = PRICING_FROM,
) -> DataFrame:
    """Reprice later policies using historical loss rates by make, and compare current and new loss ratios by segment."""
    policies = _read_earning_policies(spark, data_dir)
    in_pricing_period = col("effective_date") >= pricing_from
    history = policies.filter(~in_pricing_period)
    loss_rate = F.expr("try_divide(sum(loss), sum(exposure)) AS rate")
    rated = salted_join(
        policies.filter(in_pricing_period),
        history.groupBy("vehicle_make").agg(loss_rate),
        ["vehicle_make"],
        "left",
        null_safe=True,
    )
    expected_losses = materialize(
        rated.withColumn(
            "expected",
            col("exposure") * coalesce("rate", history.agg(loss_rate).scalar()),
        )
    )
    priced = with_balanced_premium(expected_losses, "expected", "new_premium")
    write_csv(priced, f"{resolve_job_folder(spark, output_dir)}/priced_policies")
    amount_columns = ["loss", "earned_premium", "new_premium"]
    segments = priced.unpivot(
        amount_columns, list(SEGMENT_COLUMNS), "dimension", "segment"
    ).dropna(subset=["segment"])
    return (
        segments.groupBy("dimension", "segment")
        .agg(*(F.sum(name).alias(name) for name in amount_columns))
        .selectExpr(
            "*",
            "try_divide(loss, earned_premium) AS loss_ratio_current",
            "try_divide(loss, new_premium) AS loss_ratio_new",
            "try_divide(new_premium, earned_premium) - 1 AS premium_change",
        )
    )


@job
def premium_dislocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the impact of repricing as a histogram of premium changes and by expected loss decile."""
    rated = with_group_aggregates(
        _read_earning_policies(spark, data_dir),
        ["vehicle_make"],
        rate=F.expr("sum(loss) / sum(exposure)"),
    )
    policies = materialize(
        rated.selectExpr("exposure * rate AS expected", "earned_premium AS earned")
    )
    agg_exprs = {
        "n": "count(*)",
        "expected_sum": "sum(expected)",
        "earned_sum": "sum(earned)",
        "ratios": "sum(expected / earned)",
    }
    aggs = [F.expr(expr).alias(name) for name, expr in agg_exprs.items()]
    premium_change = clip(technical_premium("expected") / col("earned") - 1, -1.0, 1.0)
    by_change = policies.groupBy(
        lit("change").alias("chart"),
        equal_width_bin(premium_change, -1, 1, 10).alias("bin"),
    ).agg(*aggs)
    cumulative = running_totals(
        policies.groupBy("expected").agg(*aggs), [], ["expected"], ["n"]
    )
    by_decile = cumulative.groupBy(
        lit("decile").alias("chart"), distribution_bin(10).alias("bin")
    )
    return by_change.unionByName(
        by_decile.agg(*(F.sum(name).alias(name) for name in agg_exprs))
    ).selectExpr(
        "chart",
        "bin",
        "n AS n_policies",
        "expected_sum",
        "earned_sum",
        "ratios / n AS mean_ratio",
    )


@job
def claim_size_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical CDF of claim sizes and the share of total losses retained under a cap at each size."""
    claims = (
        read_table(spark, data_dir, "policies")
        .filter(is_finite("incurred_claims"))
        .filter("claim_count > 0 AND incurred_claims > 0")
    )
    size_counts = claims.groupBy(col("incurred_claims").alias("claim_size")).agg(
        count("*").alias("n")
    )
    cumulative = running_totals(
        size_counts.withColumn("paid", F.expr("claim_size * n")),
        [],
        ["claim_size"],
        ["n", "paid"],
    )
    retained_share = (
        "least((paid_running + claim_size * (n_total - n_running)) / paid_total, 1D)"
    )
    return cumulative.selectExpr(
        "claim_size",
        "n AS n_policies",
        "n_running / n_total AS ecdf",
        f"if(n_running = n_total, 1D, {retained_share}) AS retained_share",
    )


@job
def insurance_rating_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factors: Sequence[str] = (*SEGMENT_COLUMNS, "no_claim_bonus"),
    rating_file: str | None = None,
) -> DataFrame:
    """Fit and export a multiplicative tariff, price policies from it, and compare fitted and actual loss per level.

    If ``rating_file`` is given (e.g. a manually edited export), skip fitting and price the policies from that file.
    """
    folder = resolve_job_folder(spark, output_dir)
    policies = rating_table(read_table(spark, data_dir, "policies")).filter(
        "exposure > 0"
    )
    if not rating_file:
        rating_file = f"{folder}/rating_table"
        fit_tariff(policies, factors).write(rating_file)
    tariff = Tariff.read(spark, rating_file)
    factors = tariff.factors or factors
    priced = tariff.priced(policies.select("policy_id", *factors, "exposure", "loss"))
    prices = save_table(priced, f"{folder}/tariff_prices").withColumn(
        "n_policies", lit(1)
    )
    totals = level_totals(prices, factors, ["n_policies", "exposure", "loss", "price"])
    return totals.join(tariff.relativities, LEVEL_KEYS, "left").select(
        *(*LEVEL_KEYS, "n_policies", "exposure", "loss"),
        lit(tariff.base_rate).alias("base_rate"),
        F.expr("coalesce(relativity, 1D) AS relativity"),
        col("price").alias("fitted_loss"),
    )
