"""Revenue attribution to advertising channels, using one marketing-mix model per market.

Each channel has several adstock features with non-negative coefficients, so each market gets its own response curve
and predicted revenue never decreases with spend. The model is additive: a channel's contribution equals the revenue
lost by setting its spend to zero, and the contributions sum to the total advertising effect.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    try_divide,
)

from foresift.catalog import job
from foresift.functions.numeric import sum_columns, finite_or_default, null_to_zero
from foresift.models.grouped import (
    fit_per_group,
    group_prediction,
    feature_contribution,
)
from foresift.operators.reshape import melt
from foresift.operators.series import (
    Adstock,
    repartition_by_series,
    recent_values,
    series_window,
)
from foresift.plans.marketing.mix_features import (
    CHANNELS,
    MARKET_KEYS,
    MARKET_WEEK_KEYS,
    SPEND_COLUMNS,
    read_market_weeks,
)
from foresift.sources.tables import save_table
from foresift.sources.workspace import resolve_job_folder, materialize

MIN_WEEKS = 52
CARRY_OVER_SHAPES = {
    "immediate": Adstock(4, 0, 0.3),
    "delayed": Adstock(8, 1, 0.7),
    "lasting": Adstock(12, 3, 0.8),
}
MEDIA_FEATURES = {
    channel: [f"{channel}_{shape}" for shape in CARRY_OVER_SHAPES]
    for channel in CHANNELS
}
CONTROL_FEATURE_EXPRS = {
    "trend": "unix_date(week_start) / 365.25",
    "has_holiday": "int(holiday IS NOT NULL)",
    "competitors": "competitor_sales",
    **{
        f"{trig_fn}_{n}": f"{trig_fn}({2 * n} * pi() * dayofyear(week_start) / 365.25)"
        for trig_fn in ("sin", "cos")
        for n in (1, 2)
    },
}
CONTRIBUTION_COLUMNS = tuple(f"{channel}_contribution" for channel in CHANNELS)


def attribute_revenue(weekly_df: DataFrame) -> DataFrame:
    """Return weekly cleaned spend, ``baseline`` and channel contributions for markets with enough history."""
    market_window = Window.partitionBy(*MARKET_KEYS)
    window = series_window(MARKET_KEYS, "week_start")
    competitor_sales = finite_or_default("competitor_sales")
    cleaned = (
        repartition_by_series(weekly_df, MARKET_KEYS)
        .select(
            *MARKET_WEEK_KEYS,
            "holiday",
            finite_or_default("revenue").alias("revenue"),
            count(finite_or_default("revenue"))
            .over(market_window)
            .alias("known_weeks"),
            coalesce(
                competitor_sales,
                null_to_zero(avg(competitor_sales).over(market_window)),
            ).alias("competitor_sales"),
            *(
                greatest(finite_or_default(spend), lit(0.0)).alias(spend)
                for spend in SPEND_COLUMNS
            ),
        )
        .filter(col("known_weeks") >= MIN_WEEKS)
    )
    max_length = max(shape.length for shape in CARRY_OVER_SHAPES.values())
    with_spend_lags = cleaned.withColumns(
        {
            channel: recent_values(spend, max_length, window)
            for channel, spend in zip(CHANNELS, SPEND_COLUMNS)
        }
    )
    features = materialize(
        with_spend_lags.select(
            *MARKET_WEEK_KEYS,
            "revenue",
            *SPEND_COLUMNS,
            *(
                expr(formula).cast("double").alias(name)
                for name, formula in CONTROL_FEATURE_EXPRS.items()
            ),
            *(
                shape.adstock(channel).alias(f"{channel}_{name}")
                for channel in CHANNELS
                for name, shape in CARRY_OVER_SHAPES.items()
            ),
        )
    )
    media_columns = [name for names in MEDIA_FEATURES.values() for name in names]
    models = fit_per_group(
        features,
        MARKET_KEYS,
        [*CONTROL_FEATURE_EXPRS, *media_columns],
        "revenue",
        non_negative=media_columns,
    )
    return features.join(models, MARKET_KEYS).select(
        *MARKET_WEEK_KEYS,
        *SPEND_COLUMNS,
        group_prediction(list(CONTROL_FEATURE_EXPRS)).alias("baseline"),
        *(
            feature_contribution(MEDIA_FEATURES[channel]).alias(name)
            for channel, name in zip(CHANNELS, CONTRIBUTION_COLUMNS)
        ),
    )


def _read_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribute_revenue(
        read_market_weeks(
            spark, data_dir, "revenue", "holiday", "competitor_sales", *SPEND_COLUMNS
        )
    )


@job
def marketing_attribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompose predicted weekly revenue into a no-advertising baseline and per-channel contributions."""
    total_effect = sum_columns(map(col, CONTRIBUTION_COLUMNS))
    weekly_attribution = _read_attribution(spark, data_dir).select(
        *MARKET_WEEK_KEYS,
        (col("baseline") + total_effect).alias("predicted"),
        "baseline",
        total_effect.alias("effect"),
        *CONTRIBUTION_COLUMNS,
    )
    saved = save_table(
        weekly_attribution,
        f"{resolve_job_folder(spark, output_dir)}/weekly_attribution",
    )
    exceeds_tolerance = F.abs(
        col("predicted") - col("baseline") - total_effect
    ) > 1e-9 * (F.abs("baseline") + total_effect)
    invalid_row = saved.filter(
        (least("effect", *CONTRIBUTION_COLUMNS) < 0) | exceeds_tolerance
    ).first()
    if invalid_row:
        raise ValueError(
            f"Contributions must not be negative and must add up to the effect, but found {invalid_row}."
        )
    return saved


@job
def channel_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's share of spend, share of attributed revenue, and return on ad spend (ROAS)."""
    totals = (
        _read_attribution(spark, data_dir)
        .groupBy(*MARKET_KEYS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*SPEND_COLUMNS, *CONTRIBUTION_COLUMNS)
            )
        )
    )
    metrics_by_channel = {
        channel: {
            "spend": spend,
            "spend_pct": 100 * try_divide(spend, sum_columns(map(col, SPEND_COLUMNS))),
            "contribution": contribution,
            "contribution_pct": 100
            * try_divide(contribution, sum_columns(map(col, CONTRIBUTION_COLUMNS))),
            "roas": try_divide(contribution, spend),
        }
        for channel, spend, contribution in zip(
            CHANNELS, SPEND_COLUMNS, CONTRIBUTION_COLUMNS
        )
    }
    return melt(totals, MARKET_KEYS, "channel", metrics_by_channel)
