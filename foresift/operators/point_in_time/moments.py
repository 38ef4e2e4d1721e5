"""Counts, sums, min/max and moments per window, merged from partial aggregates of each slot or range of slots.

All windows share one join and one aggregation: a slot's summary is null for windows that do not contain it.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    lag,
    lit,
    max_by,
    percentile,
    size,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from foresift.functions import quoted
from foresift.functions.numeric import null_to_zero
from foresift.operators.point_in_time.history import (
    DAY,
    History,
    Lookback,
    split_by_weight,
)

# Built-in timing measures, both in days: the time from an event to the cutoff, and the time since the previous event
# in the same window.
AGE = "age"
GAP = "gap"

# Partial aggregates per slot. m2 to m4 are the sums of the 2nd to 4th powers of the deviations from the slot's mean.
SLOT_AGGREGATES = {
    "count": F.count,
    "total": F.sum,
    "lowest": F.min,
    "highest": F.max,
    "m2": lambda x: var_pop(x) * F.count(x),
    "m3": lambda x: null_to_zero(F.skewness(x)) * var_pop(x) ** 1.5 * F.count(x),
    "m4": lambda x: null_to_zero(F.kurtosis(x) + 3) * var_pop(x) ** 2 * F.count(x),
    "kinds": count_distinct,
}
# Distinct counts on multiple columns trigger another shuffle. Light keys have few enough values to use collect_set.
LIGHT_SLOT_AGGREGATES = SLOT_AGGREGATES | {
    "kinds": lambda x: size(array_distinct(collect_set(x)))
}
# Maps each statistic, a method of _SlotSummaryMerger, to the partial aggregates it requires.
STATISTICS = {
    "sum": ["total"],
    "min": ["lowest"],
    "max": ["highest"],
    "avg": ["count", "total"],
    "std": ["count", "total", "lowest", "highest", "m2"],
    "skewness": list(SLOT_AGGREGATES),
    "kurtosis": list(SLOT_AGGREGATES),
    "missing": ["count"],
    "latest": ["highest"],
    "median": ["count", "lowest"],
}


@dataclass(frozen=True)
class _SlotSummaryMerger:
    """Merges ``slot`` summaries into window statistics. ``window`` holds the mean, min and max across all slots."""

    slot: Column
    window: Column

    def sum(self) -> Column:
        return F.sum(self.slot["total"])

    def min(self) -> Column:
        return F.min(self.slot["lowest"])

    def max(self) -> Column:
        return F.max(self.slot["highest"])

    def avg(self) -> Column:
        return self._per_value(self.slot["total"])

    def std(self) -> Column:
        return when(self.min() == self.max(), 0.0).otherwise(
            sqrt(self._central_moment(2))
        )

    def skewness(self) -> Column:
        return self._standard_moment(3)

    def kurtosis(self) -> Column:
        return self._standard_moment(4) - 3

    def missing(self) -> Column:
        return F.sum(col("_rows") - self.slot["count"])

    def latest(self) -> Column:
        return max_by(self.slot["highest"], when(self.slot.isNotNull(), col("_slot")))

    def median(self) -> Column:
        return percentile(self.slot["lowest"], 0.5, null_to_zero(self.slot["count"]))

    def _per_value(self, term: Column) -> Column:
        return try_divide(F.sum(term), F.sum(self.slot["count"]))

    def _central_moment(self, order: int) -> Column:
        """Compute a central moment, using the binomial theorem to shift each slot's moments to the window mean."""
        delta = try_divide(self.slot["total"], self.slot["count"]) - self.window["mean"]
        shifted_sum = self.slot["count"] * delta**order + self.slot[f"m{order}"]
        for k in range(2, order):
            shifted_sum += (
                math.comb(order, k) * self.slot[f"m{k}"] * delta ** (order - k)
            )
        return self._per_value(shifted_sum)

    def _standard_moment(self, order: int) -> Column:
        def is_interior(value: Column) -> Column:
            return (value > self.window["lowest"]) & (value < self.window["highest"])

        has_three_distinct = (
            (self.slot["kinds"] > 2)
            | is_interior(self.slot["lowest"])
            | is_interior(self.slot["highest"])
        )
        moment = try_divide(
            self._central_moment(order), self._central_moment(2) ** (order / 2)
        )
        return when(bool_or(has_three_distinct), moment)


@split_by_weight
def window_statistics(
    history: History, measures: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the event count ``n_<window>`` and ``<measure>_<statistic>_<window>`` for the requested ``STATISTICS``.

    Measures are event columns, with null for missing values, or ``AGE`` and ``GAP``. Only those two support ``median``
    here, because each of their slot summaries holds a single value. ``std``, ``skewness`` and ``kurtosis`` are
    population statistics, and the last two require at least three distinct values. ``latest`` is the maximum value in
    the window's last non-empty slot.
    """
    aliases = {
        name: f"_stored_{i}"
        for i, name in enumerate(measures)
        if measures[name] and name not in (AGE, GAP)
    }
    if any("median" in measures[name] for name in aliases):
        raise ValueError("The median of an event column comes from window_medians.")
    partial_aggs = (
        _slot_summary(history, name, measures[name]).alias(alias)
        for name, alias in aliases.items()
    )
    needs_times = bool(measures.get(AGE) or measures.get(GAP)) or any(
        "latest" in stats for stats in measures.values()
    )
    pairs = history.cells(
        F.count("*").alias("_rows"), *partial_aggs, single_slots=needs_times
    )
    pairs = pairs.withColumn("_first", lit(True))
    point_window = Window.partitionBy(*history.point_columns)
    if measures.get(GAP):
        pairs = _split_after_first_event(pairs, point_window)

    slot_stats, window_stats, aggregates = {}, {}, []
    for lookback in history.lookbacks:
        is_counted = col("_first") & history.piece_of(lookback)
        aggregates.append(
            F.sum(when(is_counted, col("_rows")).otherwise(0)).alias(
                f"n_{lookback.label}"
            )
        )
        for measure in filter(measures.get, measures):
            slot_col = f"_slot_{len(slot_stats)}"
            window_col = f"_window_{len(slot_stats)}"
            if measure in aliases:
                slot_stats[slot_col] = when(is_counted, col(aliases[measure]))
            else:
                slot_stats[slot_col] = _timing_summary(
                    history, lookback, measure, measures[measure]
                )
            if "m2" in _get_required_aggregates(measures[measure]):
                window_stats[window_col] = _overall(col(slot_col), point_window)
            merger = _SlotSummaryMerger(col(slot_col), col(window_col))
            aggregates += [
                getattr(merger, name)().alias(f"{measure}_{name}_{lookback.label}")
                for name in measures[measure]
            ]
    return (
        pairs.withColumns(slot_stats)
        .withColumns(window_stats)
        .groupBy(*history.point_columns)
        .agg(*aggregates)
    )


def _get_required_aggregates(statistics: Sequence[str]) -> list[str]:
    return [
        agg
        for agg in SLOT_AGGREGATES
        if any(agg in STATISTICS[name] for name in statistics)
    ]


def _slot_summary(history: History, measure: str, statistics: Sequence[str]) -> Column:
    agg_fns = LIGHT_SLOT_AGGREGATES if history.tasks else SLOT_AGGREGATES
    return struct(
        *(
            agg_fns[agg](quoted(measure)).alias(agg)
            for agg in _get_required_aggregates(statistics)
        )
    )


def _overall(slot: Column, point_window: WindowSpec) -> Column:
    return struct(
        try_divide(
            F.sum(slot["total"]).over(point_window),
            F.sum(slot["count"]).over(point_window),
        ).alias("mean"),
        F.min(slot["lowest"]).over(point_window).alias("lowest"),
        F.max(slot["highest"]).over(point_window).alias("highest"),
    )


def _split_after_first_event(pairs: DataFrame, point_window: WindowSpec) -> DataFrame:
    """Split each slot into a row for its first event, whose gap is from the previous slot, and a row for any others."""
    is_first = explode(
        when(col("_rows") > 1, lit([True, False])).otherwise(lit([True]))
    )
    return pairs.withColumn(
        "_previous", lag("_slot").over(point_window.orderBy("_slot"))
    ).withColumn("_first", is_first)


def _timing_summary(
    history: History, lookback: Lookback, measure: str, statistics: Sequence[str]
) -> Column:
    """Build the ``AGE`` or ``GAP`` summary for a row whose events all share the same value."""
    if measure == AGE:
        is_valid = col("_first")
        elapsed_slots = expr("_cutoff - _slot")
        count = col("_rows")
    else:
        is_valid = ~col("_first") | history.inside(lookback, "_previous")
        elapsed_slots = expr("if(_first, _slot - _previous, 0)")
        count = expr("if(_first, 1, _rows - 1)")
    days = elapsed_slots * history.step.total_seconds() / DAY.total_seconds()
    partial_aggs = {
        "count": count,
        "total": count * days,
        "lowest": days,
        "highest": days,
        "kinds": lit(1),
    }
    summary = struct(
        *(
            partial_aggs.get(agg, lit(0.0)).alias(agg)
            for agg in _get_required_aggregates(statistics)
        )
    )
    return when(is_valid & history.inside(lookback), summary)
