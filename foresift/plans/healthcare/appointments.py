"""Feature engineering for appointment no-show prediction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, datediff, to_date

from foresift.functions.geometry import distance_to_box
from foresift.functions.numeric import flag
from foresift.operators.skew import salted_join
from foresift.sources.tables import require_columns
from foresift.sources.workspace import materialize

INPUT_COLUMNS = (
    "patient",
    "booked_at",
    "starts_at",
    "no_show",
    "home_area",
    "clinic_x",
    "clinic_y",
)


def build_no_show_features(appointments: DataFrame, history_until: date) -> DataFrame:
    """Return appointments on or after ``history_until``, with ``lead_days``, ``distance`` and ``past_no_show``.

    Distance is measured from the clinic to the nearest point of the patient's ``home_area`` bounding box. The no-show
    rate uses only appointments before ``history_until`` and is 0 for new patients. ``patient`` and any columns not in
    ``INPUT_COLUMNS`` are passed through.
    """
    require_columns(appointments, INPUT_COLUMNS, "The table of appointments")
    passthrough_columns = [
        name for name in appointments.columns if name not in INPUT_COLUMNS[1:]
    ]
    features = materialize(
        appointments.select(
            *passthrough_columns,
            datediff("starts_at", "booked_at").alias("lead_days"),
            distance_to_box("clinic_x", "clinic_y", "home_area").alias("distance"),
            flag(col("no_show")).alias("_missed"),
            (to_date("starts_at") < history_until).alias("_past"),
        )
    )
    no_show_rates = (
        features.filter("_past")
        .groupBy("patient")
        .agg(avg("_missed").alias("past_no_show"))
    )
    upcoming = salted_join(
        features.filter("NOT _past"), no_show_rates, ["patient"], "left"
    ).fillna({"past_no_show": 0.0})
    return upcoming.select(
        *passthrough_columns, "lead_days", "distance", "past_no_show"
    )
