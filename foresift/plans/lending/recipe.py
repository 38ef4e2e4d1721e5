"""Point-in-time features for loan applications, built from applicant profiles and prior transactions."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dayofmonth,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    rtrim,
    weekday,
    when,
    xxhash64,
)

from foresift.catalog import job
from foresift.functions.dates import parse_date
from foresift.functions.numeric import finite_or_default, nan_to_null
from foresift.functions.text import category_label, tokens, word_count
from foresift.operators.joins import lookup_join
from foresift.operators.point_in_time.categories import window_value_counts
from foresift.operators.point_in_time.discovery import (
    FeatureSwitches,
    Relationship,
    discover_features,
)
from foresift.operators.point_in_time.history import History, Lookback
from foresift.operators.point_in_time.medians import window_medians
from foresift.operators.point_in_time.moments import AGE, GAP, window_statistics
from foresift.sources.locations import Location, parquet_tables, read_inputs
from foresift.sources.tables import read_table, require_columns, save_table
from foresift.sources.workspace import resolve_job_folder

logger = logging.getLogger(__name__)

CUSTOMER_KEYS = ["customer_id"]
LOOKBACKS = (Lookback.days(7), Lookback.days(30))
PROFILE_COLUMNS = (
    "addr_state",
    "annual_inc",
    "emp_length",
    "emp_title",
    "funded_amnt",
    "grade",
    "home_ownership",
    "installment",
    "int_rate",
    "loan_amnt",
    "purpose",
    "sub_grade",
    "loan_term",
    "verification_status",
    "zip_code",
)
# The KLL quantile sketch is exact up to this many values; beyond that, its rank error is well under 1%.
SKETCH_SIZE = 800
NUMERIC_STATISTICS = ("sum", "min", "max", "avg", "std")
CATEGORY_STATISTICS = ("n_unique", "most_frequent", "entropy", "value_counts")
NUMERIC_COLUMNS = (
    *("loan_id", "customer_id", "bad_loan", "cutoff", *PROFILE_COLUMNS, "title_words"),
    *(
        f"{name}_{lookback.label}"
        for lookback in LOOKBACKS
        for name in (
            "n",
            *(
                f"{column}_{stat}"
                for column in ("amount", AGE, GAP)
                for stat in (*NUMERIC_STATISTICS[:4], "median", "std")
            ),
        )
    ),
    *("amount_missing_30d", "amount_latest_30d"),
)


def with_loan_cutoff(loans: DataFrame) -> DataFrame:
    """Add each loan's prediction point as ``cutoff``, or null if ``loan_date`` is invalid."""
    return loans.withColumn("cutoff", parse_date("loan_date"))


def parse_transactions(transactions: DataFrame) -> DataFrame:
    """Parse ``txn_date`` as a date and ``amount`` as a double, replacing invalid values with null.

    Both may arrive as strings: a single ``nan`` in a CSV file causes the whole column to be inferred as a string.
    """
    amount = nan_to_null(col("amount").try_cast("double"))
    return transactions.withColumns(
        {"txn_date": parse_date("txn_date"), "amount": amount}
    )


def build_transaction_history(
    loans: DataFrame, transactions: DataFrame, lookbacks: Sequence[Lookback]
) -> History:
    """Build the point-in-time history of transactions available at each loan's cutoff."""
    return History(
        with_loan_cutoff(loans),
        parse_transactions(transactions),
        CUSTOMER_KEYS,
        "cutoff",
        "txn_date",
        lookbacks,
    ).narrowed()


def transaction_attributes() -> dict[str, Column]:
    """Return the categorical transaction attributes to count per window, each as an array column."""
    return {
        "description": array(category_label("description")),
        "weekday": array(category_label(weekday("txn_date"))),
        "monthday": array(category_label(dayofmonth("txn_date"))),
        "account_token": tokens("account_id"),
    }


def derive_loan_features(
    loans: DataFrame, profiles: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return one row per loan with ``NUMERIC_COLUMNS`` followed by each window's categorical and token features."""
    require_columns(
        loans, ["loan_id", "customer_id", "loan_date", "bad_loan"], "The primary table"
    )
    require_columns(profiles, [*CUSTOMER_KEYS, *PROFILE_COLUMNS], "The profile table")
    require_columns(
        transactions,
        [*CUSTOMER_KEYS, "account_id", "txn_date", "amount", "description"],
        "The transaction table",
    )
    history = build_transaction_history(loans, transactions, LOOKBACKS)
    attributes = transaction_attributes()
    timing_stats = [*NUMERIC_STATISTICS, "median"]
    numeric_features = window_statistics(
        history,
        {
            "amount": [*NUMERIC_STATISTICS, "missing", "latest"],
            AGE: timing_stats,
            GAP: timing_stats,
        },
    )
    categorical_features = history.widen(
        window_value_counts(history, attributes),
        dict.fromkeys(attributes, CATEGORY_STATISTICS),
    )
    primary_df = history.points.select("loan_id", "customer_id", "bad_loan", "cutoff")
    loans_with_profiles = lookup_join(
        primary_df, profiles.select(*CUSTOMER_KEYS, *PROFILE_COLUMNS), CUSTOMER_KEYS
    )
    medians = window_medians(history, ["amount"])
    features = history.attach(
        numeric_features, medians, categorical_features, to=loans_with_profiles
    )
    return features.withColumn("title_words", word_count("emp_title")).select(
        *NUMERIC_COLUMNS,
        *(
            name
            for name in categorical_features.columns
            if name not in history.point_columns
        ),
    )


def run_feature_recipe(
    spark: SparkSession, inputs: Mapping[str, Location], output: Location
) -> DataFrame:
    """Derive and save features. ``inputs`` must list loans first, then ``loan_profiles`` and ``loan_transactions``."""
    secondary_names = ("loan_profiles", "loan_transactions")
    if not set(secondary_names) <= set(list(inputs)[1:]):
        raise ValueError(
            f"After the loans, the recipe needs inputs named {secondary_names}; it got {list(inputs)}."
        )
    tables = read_inputs(spark, inputs)
    saved = output.overwrite(
        derive_loan_features(
            next(iter(tables.values())), *(tables[name] for name in secondary_names)
        )
    )
    logger.info("Saved %d rows of features to %s", saved.count(), output)
    return saved


@job
def loan_feature_recipe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each loan's profile and its 7- and 30-day transaction features, and return ``NUMERIC_COLUMNS``."""
    inputs = parquet_tables(data_dir, "loans", "loan_profiles", "loan_transactions")
    output = Location(
        "parquet", f"{resolve_job_folder(spark, output_dir)}/loan_features"
    )
    return run_feature_recipe(spark, inputs, output).select(*NUMERIC_COLUMNS)


@job
def loan_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts of transaction descriptions, days and account tokens in each loan's 7- and 30-day windows."""
    loans, transactions = (
        read_table(spark, data_dir, name) for name in ("loans", "loan_transactions")
    )
    history = build_transaction_history(loans, transactions, LOOKBACKS)
    features = history.attach(
        window_value_counts(history, transaction_attributes())
    ).dropna(subset=["attribute"])
    window_days = rtrim("window", lit("d")).cast("int").alias("window_days")
    return features.select(
        "loan_id", window_days, "attribute", "n_values", *CATEGORY_STATISTICS
    )


@job
def approx_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each loan's 30-day median amount and distinct description count from fixed-size daily sketches."""
    loans, transactions = (
        read_table(spark, data_dir, name) for name in ("loans", "loan_transactions")
    )
    history = build_transaction_history(
        loans, transactions.drop("account_id"), [Lookback.days(30)]
    )
    daily_sketches = history.cells(
        count("*").alias("n"),
        when(
            count(finite_or_default("amount")) > 0,
            kll_sketch_agg_double(finite_or_default("amount"), SKETCH_SIZE),
        ).alias("amounts"),
        hll_sketch_agg(
            when(col("description").isNotNull(), xxhash64("description"))
        ).alias("descriptions"),
    )
    median = kll_sketch_get_quantile_double(kll_merge_agg_double("amounts"), lit(0.5))
    features = daily_sketches.groupBy(*history.point_columns).agg(
        F.sum("n").alias("n_txns"),
        when(count("amounts") > 0, median).alias("amount_median"),
        hll_sketch_estimate(hll_union_agg("descriptions")).alias("n_descriptions"),
    )
    return history.attach(features, zero=["n_txns", "n_descriptions"]).select(
        "loan_id", *features.columns[2:]
    )


@job
def configured_feature_discovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive all feature types from the declared loan-to-profile and profile-to-transaction relationships."""
    profiles = read_table(spark, data_dir, "loan_profiles").withColumn(
        "move_in_date", parse_date("move_in_date")
    )
    tables = {
        "profile": profiles,
        "txn": parse_transactions(read_table(spark, data_dir, "loan_transactions")),
    }
    join_keys = {"customer_id": "customer_id"}
    relationships = [
        Relationship(
            "profile", join_keys, texts=["emp_title"], ignored=["fraud_case", "email"]
        ),
        Relationship(
            "txn",
            join_keys,
            parent="profile",
            time_column="txn_date",
            lookbacks=[Lookback.days(start, 1) for start in (7, 14, 30)],
            texts=["account_id"],
        ),
    ]
    loans = with_loan_cutoff(read_table(spark, data_dir, "loans")).select(
        "loan_id", "customer_id", "bad_loan", "cutoff"
    )
    features = discover_features(
        loans, "cutoff", tables, relationships, FeatureSwitches.everything()
    )
    return save_table(
        features, f"{resolve_job_folder(spark, output_dir)}/discovered_features"
    )
