"""Train one demand model per product category, selected from several candidates by backtest error.

Features and targets are normalized by each series' scale so that low- and high-volume series can share a model.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    expr,
    greatest,
    lead,
    lit,
    max_by,
    now,
    sequence,
    sort_array,
    when,
)

from foresift.catalog import job
from foresift.functions.arrays import sorted_quantile
from foresift.functions.numeric import clip, finite_or_default
from foresift.models.grouped import fit_per_group, group_prediction
from foresift.operators.forecast_errors import error_metrics
from foresift.operators.ranking import first_per_group
from foresift.operators.series import repartition_by_series, series_window
from foresift.operators.skew import HotKeys, find_hot_keys, null_safe_join, salted_join
from foresift.plans.demand.inputs import SERIES_KEYS, SERIES_WEEK_KEYS, read_demand
from foresift.sources.tables import append_table, log_report, save_table
from foresift.sources.workspace import resolve_job_folder, materialize

CATEGORY_KEYS = ["sku_category"]
HORIZON_WEEKS = 4
BACKTEST_DAYS = 84
# Clip targets at this multiple of the series' scale so that outliers do not dominate the squared error.
MAX_SCALED_TARGET = 3.0

LEVEL_FEATURES = {
    name: f"{name}_units / scale" for name in ("last", "median", "short", "long")
}
PROMOTION_FEATURES = {
    "promo": "promo",
    "promo_short": "promo * short_units / scale",
    "promo_long": "promo * long_units / scale",
}
SEASONAL_FEATURES = {
    f"{trig_fn}_{name}": f"{trig_fn}(2 * pi() * dayofyear({date_column}) / 365.25)"
    for trig_fn in ("sin", "cos")
    for name, date_column in (("target", "week_start"), ("origin", "origin"))
}
FEATURES = LEVEL_FEATURES | PROMOTION_FEATURES | SEASONAL_FEATURES
CANDIDATE_FEATURE_SETS = {
    "level": [*LEVEL_FEATURES],
    "promotion": [*LEVEL_FEATURES, *PROMOTION_FEATURES],
    "seasonal": [*FEATURES],
}


def build_forecast_examples(demand: DataFrame) -> DataFrame:
    """Build an example per observed week and ``distance``, with ``FEATURES`` as of that week and the target ``units``.

    Examples from a series' last observed week are flagged ``is_forecast`` and target weeks after the forecast ``point``.
    """
    forecast_point = demand.agg(
        date_sub(F.max("week_start"), 7 * HORIZON_WEEKS)
    ).scalar()
    window = series_window(SERIES_KEYS, "week_start")
    history = (
        repartition_by_series(demand, SERIES_KEYS)
        .withColumn("point", forecast_point)
        .filter("week_start <= point")
        .withColumn(
            "sku_category",
            max_by("sku_category", "week_start").over(Window.partitionBy(*SERIES_KEYS)),
        )
        .dropna(subset=["units"])
    )

    def rolling_agg(aggregate: Column, window_size: int) -> Column:
        return aggregate.over(window.rowsBetween(1 - window_size, 0))

    def rolling_baseline(window_size: int) -> Column:
        return coalesce(
            rolling_agg(avg(when(col("promo") == 0, col("units"))), window_size),
            rolling_agg(avg("units"), window_size),
        )

    origins = history.withColumn(
        "latest", sort_array(rolling_agg(collect_list("units"), 8))
    ).select(
        *SERIES_KEYS,
        *CATEGORY_KEYS,
        "point",
        col("week_start").alias("origin"),
        lead("week_start").over(window).isNull().alias("is_forecast"),
        col("units").alias("last_units"),
        sorted_quantile("latest", 0.5).alias("median_units"),
        rolling_baseline(4).alias("short_units"),
        rolling_baseline(13).alias("long_units"),
        (rolling_agg(avg(F.abs("units")), 13) + 1).alias("scale"),
    )
    target_weeks = origins.withColumn(
        "distance", explode(sequence(lit(1), lit(HORIZON_WEEKS)))
    ).withColumn(
        "week_start", expr("date_add(if(is_forecast, point, origin), 7 * distance)")
    )
    examples = target_weeks.join(
        demand.select(*SERIES_WEEK_KEYS, "units", "promo"), SERIES_WEEK_KEYS, "left"
    ).fillna({"promo": 0})
    return examples.filter(
        "is_forecast OR (week_start <= point AND units IS NOT NULL)"
    ).selectExpr(
        *SERIES_WEEK_KEYS,
        *CATEGORY_KEYS,
        *("point", "origin", "distance", "is_forecast", "scale", "units"),
        *(f"double({formula}) AS {name}" for name, formula in FEATURES.items()),
    )


def _forecast() -> Column:
    return greatest(
        coalesce(finite_or_default(group_prediction(list(FEATURES))), "median")
        * col("scale"),
        lit(0.0),
    )


def train_category_models(
    examples: DataFrame, hot_keys: HotKeys, max_scaled_target: float = MAX_SCALED_TARGET
) -> DataFrame:
    """Return each category's candidate with the lowest ``backtest_mae`` on the latest weeks, refitted on all weeks."""
    training = examples.filter("NOT is_forecast")
    split_date = date_sub("point", BACKTEST_DAYS)
    stages = when(
        col("week_start") <= split_date, lit(["backtest", "final"])
    ).otherwise(lit(["final"]))
    target = clip(col("units") / col("scale"), -max_scaled_target, max_scaled_target)
    training_by_stage = training.withColumn("stage", explode(stages))
    models = materialize(
        fit_per_group(
            training_by_stage,
            [*CATEGORY_KEYS, "stage"],
            list(FEATURES),
            target,
            weight="scale",
            ridge=0.01,
            candidates=CANDIDATE_FEATURE_SETS,
        )
    )
    validation = training.filter(col("origin") >= split_date)
    errors = (
        salted_join(
            validation,
            models.filter("stage = 'backtest'"),
            CATEGORY_KEYS,
            hot=hot_keys,
            null_safe=True,
        )
        .groupBy(*CATEGORY_KEYS, "candidate")
        .agg(F.round(avg(F.abs(_forecast() - col("units"))), 6).alias("backtest_mae"))
    )
    final_models = null_safe_join(
        models.filter("stage = 'final'").drop("stage"),
        errors,
        [*CATEGORY_KEYS, "candidate"],
        "left",
    )
    return first_per_group(
        final_models, CATEGORY_KEYS, [asc_nulls_last("backtest_mae"), "candidate"]
    )


@job
def demand_forecast_factory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_scaled_target: float = MAX_SCALED_TARGET,
) -> DataFrame:
    """Train one model per product category and forecast every series over the table's last four weeks.

    Each run saves its models and appends to the run log and the prediction table under its own ``run_id``.
    Training targets are clipped at ``max_scaled_target`` times the series' scale.
    """
    folder = resolve_job_folder(spark, output_dir)
    run_id = uuid.uuid4().hex
    promo = when(col("promo_max") > 0, 1).otherwise(0).alias("promo")
    demand = materialize(
        read_demand(
            spark,
            data_dir,
            finite_or_default("units").alias("units"),
            promo,
            *CATEGORY_KEYS,
        )
    )
    examples = materialize(build_forecast_examples(demand))
    [hot_keys] = find_hot_keys(demand, CATEGORY_KEYS)
    best_models = train_category_models(examples, hot_keys, max_scaled_target)
    models = save_table(best_models, f"{folder}/models/{run_id}")
    run_id_column = lit(run_id).alias("run_id")
    append_table(
        models.select(
            run_id_column,
            now().alias("trained_at"),
            *CATEGORY_KEYS,
            "candidate",
            "backtest_mae",
        ),
        f"{folder}/run_log",
    )

    scoring_input = salted_join(
        examples.filter("is_forecast"),
        models,
        CATEGORY_KEYS,
        "left",
        hot_keys,
        null_safe=True,
    )
    forecasts = materialize(
        scoring_input.select(
            *SERIES_KEYS,
            "distance",
            "week_start",
            *CATEGORY_KEYS,
            _forecast().alias("prediction"),
            "units",
        )
    )
    append_table(
        forecasts.drop("units").select(run_id_column, "*"), f"{folder}/predictions"
    )
    log_report(
        "Forecast error",
        forecasts.agg(
            *error_metrics("units", "prediction", "n", "rmse", "mae", "smape")
        ),
    )
    return forecasts.drop("units")
