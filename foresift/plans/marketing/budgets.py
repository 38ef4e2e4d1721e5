"""Advertising budget optimization: allocate spend across channels to maximize revenue for a given cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, sqrt

from foresift.catalog import job
from foresift.functions.numeric import sum_columns, all_finite
from foresift.models.grouped import fit_per_group
from foresift.models.trade_offs import Objective, Range, search_trade_offs
from foresift.operators.scoring import FormulaModel
from foresift.sources.tables import read_table
from foresift.sources.workspace import resolve_job_folder, materialize_with_size_stats

MARKET_KEYS = ["market_id"]
SPEND_COLUMNS = ("tv_spend", "ooh_spend", "print_spend", "search_spend", "social_spend")


@job
def multi_objective_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = 100,
    min_weeks: int = 30,
) -> DataFrame:
    """Search each market's budget allocations for the best trade-offs between high revenue and low total spend.

    A market needs at least ``min_weeks`` weeks with finite revenue and non-negative spend. Revenue is regressed on the
    square root of each channel's spend to model diminishing returns. Spend is bounded by the market's observed range.
    """
    weekly_df = (
        read_table(spark, data_dir, "marketing_weeks")
        .select(*MARKET_KEYS, "week_start", "revenue", *SPEND_COLUMNS)
        .distinct()
    )
    valid_df = materialize_with_size_stats(
        weekly_df.filter(
            all_finite("revenue", *SPEND_COLUMNS) & (least(*SPEND_COLUMNS) >= 0)
        )
    )
    eligible_markets = (
        valid_df.groupBy(*MARKET_KEYS).count().filter(col("count") >= min_weeks)
    )
    sqrt_spend_df = valid_df.withColumns({name: sqrt(name) for name in SPEND_COLUMNS})
    fits = fit_per_group(
        sqrt_spend_df, MARKET_KEYS, list(SPEND_COLUMNS), "revenue", ridge=0.0
    ).join(eligible_markets, MARKET_KEYS, "left_semi")
    slope_columns = {name: f"{name}_slope" for name in SPEND_COLUMNS}
    models = fits.select(
        *MARKET_KEYS,
        "intercept",
        *(
            col("coefficients")[name].alias(slope_columns[name])
            for name in SPEND_COLUMNS
        ),
    )

    revenue = col("intercept") + sum_columns(
        col(slope_columns[name]) * sqrt(name) for name in SPEND_COLUMNS
    )
    revenue_model = FormulaModel(
        [*SPEND_COLUMNS, "intercept", *slope_columns.values()],
        lambda: {"score": revenue},
    )
    cost_model = FormulaModel(
        SPEND_COLUMNS, lambda: {"score": sum_columns(map(col, SPEND_COLUMNS))}
    )
    objectives = [
        Objective("total_spend", cost_model),
        Objective("predicted_revenue", revenue_model, "maximize"),
    ]
    ranges = dict.fromkeys(SPEND_COLUMNS, Range(step=0.01))
    folder = resolve_job_folder(spark, output_dir)
    return search_trade_offs(
        valid_df.join(models, MARKET_KEYS),
        objectives,
        ranges,
        folder,
        trials,
        MARKET_KEYS,
    )
