"""Frame churn as a prediction problem: prediction points, churn labels and trailing usage features."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_sub,
    explode,
    least,
    lit,
    sequence,
    to_date,
)

from foresift.catalog import job
from foresift.functions.dates import month_number, month_start, parse_date, week_start
from foresift.functions.numeric import finite_or_default, flag, null_to_zero
from foresift.operators.series import PERIODS, fill_periods, series_window, trailing_sum
from foresift.sources.tables import read_table
from foresift.sources.workspace import materialize


def purchase_churn_labels(
    purchases: DataFrame, customer_col: str, time_col: str, months: int = 3
) -> DataFrame:
    """Label churn at each month start (``pred_point``) for customers with a purchase in the preceding ``months``.

    ``churn`` is 1 if they make no purchase in the following ``months``. Each customer's first month is excluded as
    incomplete, and the table's last ``months`` are excluded as too recent to label.
    """
    purchase_dates = purchases.select(
        customer_col, to_date(time_col).alias("day")
    ).dropna()
    last_month = purchase_dates.agg(
        month_number(date_sub(add_months(F.max("day"), -months), 1))
    ).scalar()
    monthly = (
        purchase_dates.groupBy(customer_col, month_number("day").alias("month"))
        .agg(count("*").alias("purchases"))
        .withColumns(
            {
                "first_month": F.min("month").over(Window.partitionBy(customer_col)),
                "last_month": last_month,
            }
        )
        .filter("month > first_month AND month <= last_month")
    )
    calendar = fill_periods(
        monthly,
        [customer_col],
        "month",
        until=least(col("month") + months, "last_month"),
    )
    window = series_window([customer_col], "month")
    future_purchases = null_to_zero(
        F.sum("purchases").over(window.rangeBetween(0, months - 1))
    )
    labelled = calendar.select(
        customer_col,
        month_start("month").alias("pred_point"),
        trailing_sum("purchases", months, window).alias(f"last_{months}"),
        future_purchases.alias(f"next_{months}"),
        flag(future_purchases == 0).alias("churn"),
    )
    return labelled.filter(col(f"last_{months}") > 0)


def weekly_usage(
    start_dates: DataFrame,
    usage: DataFrame,
    account_col: str,
    lookbacks: tuple[int, ...] = (4, 12),
) -> DataFrame:
    """Build a gap-filled weekly series per account, from its ``start`` to the latest usage ``day`` of any account.

    Returns each week's total ``amount`` and, for each value in ``lookbacks``, the total over that many preceding weeks.
    """
    to_week, to_monday = PERIODS["week"]
    daily = materialize(
        usage.dropna(subset=["day"])
        .groupBy(account_col, "day")
        .agg(F.sum(finite_or_default("amount")).alias("amount"))
    )
    as_of_date = daily.agg(F.max("day")).scalar()
    start_rows = start_dates.filter(col("start") <= as_of_date).selectExpr(
        account_col, "start AS day", "double(NULL) AS amount"
    )
    usage_rows = (
        daily.join(start_dates, account_col)
        .filter("day >= start")
        .select(start_rows.columns)
    )
    weekly = (
        usage_rows.unionByName(start_rows)
        .groupBy(account_col, to_week("day").alias("week"))
        .agg(F.sum("amount").alias("week_amount"))
    )
    calendar = fill_periods(
        weekly.withColumn("today", as_of_date),
        [account_col],
        "week",
        until=to_week("today"),
    )
    trailing_sums = (
        trailing_sum("week_amount", n, series_window([account_col], "week")).alias(
            f"last_{n}_weeks"
        )
        for n in lookbacks
    )
    return calendar.select(
        account_col,
        to_monday("week").alias("week_start"),
        "week_amount",
        *trailing_sums,
    )


@job
def churn_labels_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly churn labels for recently active customers, where churn is no orders in the next three months."""
    return purchase_churn_labels(
        read_table(spark, data_dir, "orders"), "o_custkey", "o_orderdate"
    )


@job
def renewal_prediction_points(
    spark: SparkSession, data_dir: str, points: int = 9, weeks_apart: int = 4
) -> DataFrame:
    """Generate prediction dates (Mondays) before each renewal, so a model can be trained on every lead time."""
    renewals = read_table(spark, data_dir, "policies").dropna(subset=["end_date"])
    lead_times = explode(
        sequence(lit(weeks_apart), lit(points * weeks_apart), lit(weeks_apart))
    )
    exploded = renewals.select(
        "policy_id",
        lead_times.alias("weeks_to_renewal"),
        week_start("end_date").alias("renewal_week"),
    )
    return exploded.withColumn(
        "pred_point", date_sub("renewal_week", col("weeks_to_renewal") * 7)
    )


@job
def weekly_usage_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borrower's weekly spending since their first loan, with trailing 4- and 12-week totals."""
    loans, transactions = (
        read_table(spark, data_dir, name) for name in ("loans", "loan_transactions")
    )
    start_dates = loans.groupBy("customer_id").agg(
        F.min(parse_date("loan_date")).alias("start")
    )
    return weekly_usage(
        start_dates,
        transactions.withColumn("day", parse_date("txn_date")),
        "customer_id",
    )
