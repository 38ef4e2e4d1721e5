"""Windowed statistics for categorical values and tokens.

Both public functions take each attribute as an array of values per event and ignore nulls. They return one row per
key, cutoff, ``window`` label and ``attribute``.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    log,
    map_from_entries,
    sort_array,
    struct,
    to_json,
)

from foresift.functions import quoted
from foresift.operators.point_in_time.history import (
    History,
    cell_start,
    split_by_weight,
)


def _tally() -> list[Column]:
    """Return mergeable partial aggregates over distinct values and their counts ``n``."""
    return [
        F.sum("n").alias("n_values"),
        count("*").alias("n_unique"),
        F.sum(col("n") * log("n")).alias("concentration"),
        F.min(struct(-col("n"), "value")).alias("top"),
    ]


def _statistics(aggregates: DataFrame) -> DataFrame:
    return aggregates.selectExpr(
        "* EXCEPT (top, concentration)",
        "top.value AS most_frequent",
        "if(n_unique = 1, 0D, ln(n_values) - concentration / n_values) AS entropy",
    )


@split_by_weight
def window_variety(history: History, attributes: Mapping[str, Column]) -> DataFrame:
    """Compute ``n_values``, ``n_unique``, ``most_frequent`` (the smallest value on ties) and ``entropy`` in nats.

    As the cutoff advances, a value's count changes only when one of its events enters or leaves the window. Values are
    aggregated per interval between consecutive changes, and only these partial aggregates are joined to the cutoffs.
    """
    count_deltas = [
        struct(
            lit(lookback.label).alias("window"),
            (col("_slot") + offset // history.step + 1).alias("since"),
            lit(delta).alias("change"),
        )
        for lookback in history.lookbacks
        for offset, delta in ((lookback.end, 1), (lookback.start, -1))
    ]
    series_keys = [*history.keys, "window", "attribute"]
    value_window = Window.partitionBy(*series_keys, "value").orderBy("since")
    intervals = (
        history.values(attributes)
        .select("*", inline(array(*count_deltas)))
        .groupBy(*series_keys, "value", "since")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "n": F.sum("change").over(value_window),
                "until": lead("since").over(value_window),
            }
        )
        .filter("n > 0")
        .groupBy(*series_keys, "since", "until")
        .agg(*_tally())
    )
    return _statistics(_split_intervals_by_cell(history, intervals, series_keys))


def _split_intervals_by_cell(
    history: History, intervals: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Split intervals over successively finer cells that contain a cutoff, merging those that span a whole cell."""
    widths = history.cell_widths()[::-1]
    endpoint_cells = (
        cell_start(endpoint, widths[0]) for endpoint in (col("since"), col("until") - 1)
    )
    segments = intervals.withColumn(
        "_cell", explode(array_distinct(array(*endpoint_cells)))
    )
    merge_exprs = [
        *(
            F.sum(name).alias(name)
            for name in ("n_values", "n_unique", "concentration")
        ),
        F.min("top").alias("top"),
    ]
    for outer_width, width in pairwise(widths):
        cells = history.distinct_cutoffs().select(
            *history.keys, cell_start(col("_cutoff"), width).alias("_cell")
        )
        cells = cells.distinct().withColumn(
            "_outer", cell_start(col("_cell"), outer_width)
        )
        segments = (
            history.join_cells(
                segments.withColumnRenamed("_cell", "_outer"),
                cells,
                [*history.keys, "_outer"],
            )
            .withColumns(
                {
                    "since": greatest("since", "_cell"),
                    "until": least("until", col("_cell") + width),
                }
            )
            .filter("since < until")
            .groupBy(*series_keys, "_cell", "since", "until")
            .agg(*merge_exprs)
        )
    return segments.select(
        *history.keys,
        col("_cell").alias("_cutoff"),
        *segments.drop(*history.keys, "_cell", "since", "until").columns,
    )


@split_by_weight
def window_value_counts(
    history: History, attributes: Mapping[str, Column], totals: Sequence[str] = ()
) -> DataFrame:
    """Compute the :func:`window_variety` statistics plus ``value_counts``, a JSON object mapping values to counts.

    Each event column in ``totals`` is summed per value into an additional JSON object, ``<column>_totals``. The cost
    grows with the size of these objects.
    """

    def collect_json_map(measure_col: str) -> Column:
        entries = collect_list(struct(col("value").cast("string"), measure_col))
        return to_json(map_from_entries(sort_array(entries)))

    group_keys = [*history.point_columns, "window", "attribute"]
    aliases = {name: f"_total_{i}" for i, name in enumerate(totals)}
    sum_exprs = [F.sum(alias).alias(alias) for alias in aliases.values()]
    values = history.values(
        attributes, {alias: col(quoted(name)) for name, alias in aliases.items()}
    )
    slot_counts = values.groupBy(*history.keys, "_slot", "attribute", "value").agg(
        count("*").alias("n"), *sum_exprs
    )
    window_counts = (
        history.by_window(slot_counts)
        .groupBy(*group_keys, "value")
        .agg(F.sum("n").alias("n"), *sum_exprs)
    )
    json_totals = [
        collect_json_map(alias).alias(f"{name}_totals")
        for name, alias in aliases.items()
    ]
    return _statistics(
        window_counts.groupBy(*group_keys).agg(
            *_tally(), collect_json_map("n").alias("value_counts"), *json_totals
        )
    )
