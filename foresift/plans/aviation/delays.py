"""Departure delay jobs: rolling history features, a delay classifier and summary reports."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    greatest,
    lit,
    nullif,
    substring_index,
    weekday,
)

from foresift.catalog import job
from foresift.functions.arrays import top_labels
from foresift.functions.dates import parse_date
from foresift.functions.numeric import scale_to_total
from foresift.models.linear import MAX_DEVIATIONS, fit_linear_model
from foresift.operators.ranking import most_frequent_values, collapse_rare_values
from foresift.operators.reshape import with_margins
from foresift.operators.series import scale_by_group_maximum
from foresift.operators.skew import salted_join, with_group_aggregates
from foresift.sources.tables import read_table, save_table
from foresift.sources.workspace import (
    resolve_job_folder,
    materialize,
    materialize_with_size_stats,
)

Panels = Mapping[str, tuple[Sequence[str], Sequence[int]]]

SCORING_START_DATE = date(2024, 2, 1)
# Panel name -> (key columns, lookback windows in days).
PANELS = {
    "carrier": (["carrier_code"], (3, 10)),
    "origin": (["origin_airport"], (3, 10)),
    "dest": (["destination_airport"], (3, 10)),
    "hub": (["origin_airport", "carrier_code"], (14,)),
}
DELAY_CAUSES = ("carrier", "weather", "airspace", "security", "aircraft")
MODEL_PANELS = {name: PANELS[name] for name in ("carrier", "origin")}
# Daily metric -> (partial aggregate expression, function that merges the partial aggregates).
DAILY_AGGREGATES = {
    "flights": ("count(*)", "sum"),
    "minutes": ("sum(delay_minutes)", "sum"),
    "timed": ("count(delay_minutes)", "sum"),
    "longest": ("max(delay_minutes)", "max"),
    "late": ("sum(delayed)", "sum"),
    "labelled": ("count(delayed)", "sum"),
}
FEATURES = {
    "n": "sum(flights) {over}",
    "avg": "try_divide(sum(minutes) {over}, sum(timed) {over})",
    "max": "max(longest) {over}",
    "rate": "try_divide(sum(late) {over}, sum(labelled) {over})",
}


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated flights with ``flight_day``, the scheduled ``hour`` and a 0/1 ``delayed`` label."""
    return (
        read_table(spark, data_dir, "flights")
        .select(
            "flight_id",
            parse_date("flight_date", "MM/dd/yyyy").alias("flight_day"),
            substring_index("scheduled_time", ":", 1).try_cast("int").alias("hour"),
            *("carrier_code", "origin_airport", "destination_airport", "delay_minutes"),
            col("delay_30").cast("int").alias("delayed"),
        )
        .distinct()
    )


def _build_panel_features(
    route_stats: DataFrame, panel: str, keys: Sequence[str], lookbacks: Sequence[int]
) -> DataFrame:
    """Compute rolling features per panel key and day. Window partition size is bounded by the number of days."""
    merge_exprs = (
        F.expr(f"{merge_fn}({name}) AS {name}")
        for name, (_, merge_fn) in DAILY_AGGREGATES.items()
    )
    daily_stats = (
        route_stats.dropna(subset=[*keys, "flight_day"])
        .groupBy(*keys, "flight_day")
        .agg(*merge_exprs)
    )
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY flight_day"
    return daily_stats.selectExpr(
        *keys,
        "flight_day",
        *(
            template.format(
                over=f"OVER ({window_spec} RANGE BETWEEN {days} PRECEDING AND 2 PRECEDING)"
            )
            + f" AS {panel}_{name}_{days}d"
            for days in lookbacks
            for name, template in FEATURES.items()
        ),
    )


def with_delay_history(flights: DataFrame, panels: Panels) -> DataFrame:
    """Add ``<panel>_<feature>_<days>d`` columns to materialized flights.

    Windows end two days before the flight because the previous day's outcomes may still be pending. All panels are
    computed from, and joined back to, the daily route aggregates, so the flights are joined only once.
    """
    join_keys = [
        *dict.fromkeys(key for keys, _ in panels.values() for key in keys),
        "flight_day",
    ]
    agg_exprs = (
        F.expr(f"{expr} AS {name}") for name, (expr, _) in DAILY_AGGREGATES.items()
    )
    route_stats = materialize_with_size_stats(
        flights.groupBy(*join_keys).agg(*agg_exprs)
    )
    features = route_stats.select(*join_keys)
    for panel, (keys, lookbacks) in panels.items():
        features = features.join(
            _build_panel_features(route_stats, panel, keys, lookbacks),
            [*keys, "flight_day"],
            "left",
        )
    count_cols = [
        f"{panel}_n_{days}d"
        for panel, (_, lookbacks) in panels.items()
        for days in lookbacks
    ]
    return salted_join(
        flights, features.fillna(0, count_cols), join_keys, "left", null_safe=True
    )


@job
def flight_panel_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each flight's rolling delay features by carrier, origin, destination and hub, without target leakage."""
    flights = materialize(read_flights(spark, data_dir))
    features = with_delay_history(flights, PANELS)
    feature_cols = [name for name in features.columns if name not in flights.columns]
    return save_table(
        features.select("flight_id", "flight_day", *feature_cols),
        f"{resolve_job_folder(spark, output_dir)}/flight_features",
    )


@job
def flight_delay_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring_from: date = SCORING_START_DATE,
    max_deviations: float = MAX_DEVIATIONS,
) -> DataFrame:
    """Train a departure delay model on earlier flights' schedules and recent delay rates, then score later flights."""
    job_dir = resolve_job_folder(spark, output_dir)
    flights = materialize(read_flights(spark, data_dir).dropna(subset=["flight_day"]))
    rate_cols = [
        f"{panel}_rate_{days}d"
        for panel, (_, lookbacks) in MODEL_PANELS.items()
        for days in lookbacks
    ]
    features = materialize(
        with_delay_history(flights, MODEL_PANELS).select(
            *flights.columns, *rate_cols, weekday("flight_day").alias("weekday")
        )
    )
    in_scoring_period = col("flight_day") >= scoring_from
    categorical_cols = [
        "weekday",
        "carrier_code",
        "origin_airport",
        "destination_airport",
    ]
    model = fit_linear_model(
        features.filter(~in_scoring_period),
        col("delayed"),
        ["hour", *rate_cols],
        categorical_cols,
        shrinkage=100,
        max_deviations=max_deviations,
    )
    model.save(spark, f"{job_dir}/delay_model")
    scores = model.transform(features.filter(in_scoring_period), "probability")
    return save_table(
        scores.select("flight_id", "flight_day", "probability"),
        f"{job_dir}/delay_scores",
    )


@job
def flight_delay_crosstab(
    spark: SparkSession, data_dir: str, named_origins: int = 10
) -> DataFrame:
    """Cross-tabulate delays by origin and carrier with margins, collapsing all but the busiest origins into one."""
    flights = read_table(spark, data_dir, "flights").selectExpr(
        "flight_id",
        "origin_airport AS origin",
        "carrier_code AS carrier",
        "delay_30",
        "delay_minutes",
    )
    delay_stats = materialize(
        flights.dropna(subset=["origin", "carrier"])
        .distinct()
        .groupBy("origin", "carrier")
        .agg(
            count("*").alias("flights"),
            count_if("delay_30").alias("delayed"),
            count("delay_30").alias("labelled"),
            F.sum("delay_minutes").alias("minutes"),
            count("delay_minutes").alias("timed"),
        )
    )
    top_origins = most_frequent_values(
        delay_stats, "origin", named_origins, weight="flights"
    )
    crosstab = with_margins(
        delay_stats.withColumn("origin", collapse_rare_values("origin", top_origins)),
        {
            "cell": ["origin", "carrier"],
            "origin": ["origin"],
            "carrier": ["carrier"],
            "total": [],
        },
        F.sum("flights").alias("n_flights"),
        F.sum("delayed").alias("n_delayed"),
        F.expr("try_divide(sum(delayed), sum(labelled)) AS delayed_rate"),
        F.expr("try_divide(sum(minutes), sum(timed)) AS avg_delay"),
    )
    with_origin_totals = with_group_aggregates(
        crosstab, ["grain", "origin"], from_origin=F.sum("n_flights")
    )
    return with_origin_totals.select(
        *crosstab.columns, F.expr("100 * n_flights / from_origin AS origin_pct")
    )


@job
def delay_cause_breakdown(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Allocate each flight's delay across its causes, list the top causes, and compare it with the carrier maximum."""
    cause_minutes = {
        cause: greatest(f"delay_{cause}", lit(0.0)) for cause in DELAY_CAUSES
    }
    flights = read_table(spark, data_dir, "flights").filter(
        "delay_30 AND delay_minutes > 0"
    )
    delayed_flights = materialize(
        flights.select(
            "flight_id",
            "carrier_code",
            "delay_minutes",
            *(f"delay_{cause}" for cause in DELAY_CAUSES),
        ).distinct()
    )
    main_causes = top_labels(
        {cause: nullif(minutes, lit(0.0)) for cause, minutes in cause_minutes.items()},
        top,
    )
    return scale_by_group_maximum(
        delayed_flights, ["carrier_code"], "delay_minutes", "share_of_worst"
    ).select(
        *("flight_id", "carrier_code", "delay_minutes", "share_of_worst"),
        array_join(main_causes, ",").alias("main_causes"),
        *(
            minutes.alias(f"{cause}_minutes")
            for cause, minutes in scale_to_total(cause_minutes, "delay_minutes").items()
        ),
    )
