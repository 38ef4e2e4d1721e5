"""Point-in-time joins between prediction points and the events in their lookback windows."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cached_property, reduce, wraps
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    pmod,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType

from foresift.functions import constant, quoted
from foresift.functions.dates import time_bucket
from foresift.functions.numeric import floor_div, null_to_zero
from foresift.operators.joins import join_all
from foresift.operators.reshape import melt
from foresift.operators.skew import HotKeys, find_hot_keys, min_hot_rows, salted_join
from foresift.sources.tables import MAX_SPREAD_PARTITIONS, spread
from foresift.sources.workspace import materialize, materialize_with_size_stats

DAY = timedelta(days=1)
UNITS = {
    "d": DAY,
    "h": timedelta(hours=1),
    "m": timedelta(minutes=1),
    "s": timedelta(seconds=1),
}
# A key's cutoffs are dense if more than this many fall in one time block (the length of the lookback range).
DENSE_THRESHOLD = 64
FAN_OUT = 16
# Limits for a light key, which is processed in a single task. The point limit is a row count. The limits on events and
# event-point pairs are multiples of the session's minimum row count for a hot key.
LIGHT_POINTS = 256
LIGHT_EVENTS = 5
LIGHT_PAIRS = 50
# Target number of light-key events and points per task. Windowing expands each into dozens of rows in task memory.
ROWS_PER_TASK = 50_000


def cell_start(slot: Column, width: Column | int) -> Column:
    """Round ``slot`` down to the start of its cell of ``width`` slots."""
    return slot - pmod(slot, lit(width))


@dataclass(frozen=True)
class Lookback:
    """A time window from ``start`` (inclusive) to ``end`` (exclusive), both measured back from a cutoff."""

    start: timedelta
    end: timedelta = timedelta(0)
    name: str | None = None

    def __post_init__(self) -> None:
        if not self.start > self.end >= timedelta(0):
            raise ValueError(
                f"A lookback needs start > end >= 0, got {self.start} and {self.end}."
            )

    @classmethod
    def days(cls, start: int, end: int = 0) -> "Lookback":
        """Create a lookback from offsets in whole days."""
        return cls(start * DAY, end * DAY)

    @property
    def label(self) -> str:
        """The feature column suffix: ``name`` if set, otherwise the start offset, such as ``30d``."""
        symbol = next(
            (symbol for symbol, unit in UNITS.items() if not self.start % unit), "s"
        )
        return self.name or f"{self.start // UNITS[symbol]}{symbol}"


@dataclass(frozen=True)
class History:
    """A point-in-time view of each key's ``events`` as of the ``cutoff`` of each row in ``points``.

    Cutoffs and event times are rounded down to ``step`` and indexed as ``_cutoff`` and ``_slot``. Null keys and null
    timestamps never match. Features have one row per key and cutoff, which :meth:`attach` joins back to the points.
    ``busy_blocks`` and ``crowded`` are computed lazily unless provided. If ``tasks`` is set, events and cutoffs are
    co-partitioned by key into that many partitions and are joined without another shuffle.
    """

    points: DataFrame
    events: DataFrame
    keys: Sequence[str]
    cutoff: str
    event_time: str
    lookbacks: Sequence[Lookback]
    step: timedelta = DAY
    busy_blocks: HotKeys | None = None
    crowded: bool | None = None
    stored_cutoffs: DataFrame | None = None
    tasks: int | None = None

    def __post_init__(self) -> None:
        if not self.lookbacks or len(
            {lookback.label for lookback in self.lookbacks}
        ) < len(self.lookbacks):
            raise ValueError(
                "A history needs at least one lookback, and lookbacks with the same start need names."
            )
        if any(
            lookback.start % self.step or lookback.end % self.step
            for lookback in self.lookbacks
        ):
            raise ValueError(
                f"Lookbacks must be whole multiples of the rounding step {self.step}."
            )

    @property
    def point_columns(self) -> list[str]:
        """The columns that uniquely identify a feature row."""
        return [*self.keys, "_cutoff"]

    @property
    def reach(self) -> range:
        """The lookback range: slot offsets before a cutoff that span all windows, including gaps between them."""
        min_offset = min(lookback.end for lookback in self.lookbacks) // self.step + 1
        return range(
            min_offset,
            max(lookback.start for lookback in self.lookbacks) // self.step + 1,
        )

    @cached_property
    def hot(self) -> HotKeys:
        """The (key, time block) combinations with skewed event counts."""
        return (
            self.busy_blocks
            or find_hot_keys(self._blocked(self.slotted()), [*self.keys, "_block"])[0]
        )

    def slotted_points(self) -> DataFrame:
        """Return all points with a ``_cutoff`` column added."""
        return self.points.withColumn(
            "_cutoff", self._slot_of(self.points, self.cutoff)
        )

    def cutoffs(self) -> DataFrame:
        """Return the key and ``_cutoff`` of each point, dropping rows where either is null."""
        return self.slotted_points().select(*self.point_columns).dropna()

    def distinct_cutoffs(self) -> DataFrame:
        """Return the deduplicated :meth:`cutoffs`."""
        return (
            self.cutoffs().distinct()
            if self.stored_cutoffs is None
            else self.stored_cutoffs
        )

    def narrowed(self) -> "History":
        """Return a copy with only the events in some cutoff's lookback range, materialized for reuse."""
        first_slot = col("_cutoff") - self.reach[-1]
        last_slot = col("_cutoff") - self.reach[0]
        starts_in_block = self._block(first_slot) == col("_block")
        # A block is as long as the lookback range, so the union of all ranges covers only a prefix and a suffix of it.
        head_end = F.max(when(~starts_in_block, last_slot))
        tail_start = F.min(when(starts_in_block, first_slot))
        cached = replace(
            self,
            stored_cutoffs=materialize_with_size_stats(self.distinct_cutoffs()),
            busy_blocks=self.hot,
        )
        blocks = self._with_blocks(cached.stored_cutoffs).groupBy(*self.keys, "_block")
        block_bounds = blocks.agg(head_end.alias("_head"), tail_start.alias("_tail"))
        candidates = salted_join(
            self._blocked(self.slotted()),
            block_bounds,
            [*self.keys, "_block"],
            hot=self.hot,
        )
        in_range = candidates.filter("_slot <= _head OR _slot >= _tail").select(
            *map(quoted, self.events.columns)
        )
        return replace(
            cached, events=spread(materialize(in_range)), crowded=cached._is_crowded
        )

    def slotted(self) -> DataFrame:
        """Return the events with a ``_slot`` column added, dropping rows with a null key or event time."""
        valid_events = self.events.dropna(subset=[*self.keys, self.event_time])
        return valid_events.withColumn(
            "_slot", self._slot_of(valid_events, self.event_time)
        )

    def values(
        self,
        attributes: Mapping[str, Column],
        extra_cols: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Unpivot and explode array-valued attributes to one row per event, ``attribute`` and non-null ``value``."""
        value_cols = {
            name: {"value": values, **(extra_cols or {})}
            for name, values in attributes.items()
        }
        melted = melt(self.slotted(), [*self.keys, "_slot"], "attribute", value_cols)
        return melted.withColumn("value", explode("value")).filter("value IS NOT NULL")

    def cell_widths(self, single_slots: bool = False) -> list[int]:
        """Return the widths, in slots, of the nested time cells, from one slot to wider than the lookback range.

        Normally there are only these two levels. If any key has dense cutoffs, as can happen with minute-level
        rounding, widths grow by a factor of ``FAN_OUT``, making the work per cutoff logarithmic in the window length.
        """
        target_width = len(self.reach) + 1
        if single_slots or not self._is_crowded:
            return [1, target_width]
        widths = [1]
        while widths[-1] < target_width:
            widths.append(widths[-1] * FAN_OUT)
        return widths

    def cells(self, *aggregates: Column, single_slots: bool = False) -> DataFrame:
        """Aggregate events per cell and join each cell to every ``_cutoff`` with a window it is a :meth:`piece_of`.

        A cell starts at ``_slot``. Each window decomposes into a few cells, whose parent cells all contain one of the
        window's two bounds.
        """
        widths = [
            {"_width": inner, "_outer_width": outer}
            for inner, outer in pairwise(self.cell_widths(single_slots))
        ]
        levels = inline(
            constant(widths, "array<struct<_width: long, _outer_width: long>>")
        )
        events = (
            self.slotted()
            .select("*", levels)
            .withColumn("_slot", cell_start(col("_slot"), col("_width")))
        )
        cells = events.groupBy(*self.keys, "_width", "_outer_width", "_slot").agg(
            *aggregates
        )
        cells = cells.withColumn(
            "_outer", cell_start(col("_slot"), col("_outer_width"))
        )
        parents = (
            cell_start(end, col("_outer_width"))
            for lookback in self.lookbacks
            for end in self._ends(lookback)
        )
        bounds = self.distinct_cutoffs().select("*", levels)
        bounds = bounds.withColumn("_outer", explode(array_distinct(array(*parents))))
        candidates = self.join_cells(
            cells, bounds, [*self.keys, "_width", "_outer_width", "_outer"]
        )
        return candidates.filter(
            reduce(operator.or_, map(self.piece_of, self.lookbacks))
        )

    def join_cells(
        self, cells: DataFrame, cutoffs: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Join event-derived rows to cutoff rows. The join can only be skewed if the events have hot keys."""
        if self.tasks:
            return self._join_in_place(cells, cutoffs, keys)
        return salted_join(
            cells, cutoffs, keys, hot=None if self.hot.parts else HotKeys.none()
        )

    def piece_of(self, lookback: Lookback) -> Column:
        """Return whether a row of :meth:`cells` is fully contained in the window while its parent cell is not."""
        first, last = self._ends(lookback)
        is_contained = col("_slot").between(first, last - col("_width") + 1)
        return is_contained & ~col("_outer").between(
            first, last - col("_outer_width") + 1
        )

    def pairs(self, slots: DataFrame, cutoffs: DataFrame | None = None) -> DataFrame:
        """Range join each row of ``slots`` to every ``_cutoff`` of the same key whose lookback range contains it.

        If given, ``cutoffs`` is used instead of the points, and any other columns common to both DataFrames become
        additional join keys.
        """
        cutoff_blocks = self._with_blocks(
            self.distinct_cutoffs() if cutoffs is None else cutoffs
        )
        slot_blocks = self._blocked(slots)
        join_keys = [
            name for name in cutoff_blocks.columns if name in slot_blocks.columns
        ]
        if self.tasks:
            candidates = self._join_in_place(slot_blocks, cutoff_blocks, join_keys)
        else:
            candidates = salted_join(
                slot_blocks, cutoff_blocks, join_keys, hot=self.hot
            )
        return candidates.filter(
            (col("_cutoff") - col("_slot")).between(self.reach[0], self.reach[-1])
        )

    def inside(self, lookback: Lookback, slot: str = "_slot") -> Column:
        """Return whether ``slot`` falls within the lookback window for the row's ``_cutoff``."""
        return col(slot).between(*self._ends(lookback))

    def window_labels(self) -> Column:
        """Return an array of the labels of the windows containing a row of :meth:`pairs`, with null for the others."""
        return array(
            *(
                when(self.inside(lookback), lookback.label)
                for lookback in self.lookbacks
            )
        )

    def by_window(self, slots: DataFrame) -> DataFrame:
        """Explode each row of ``slots`` into one row per cutoff and ``window`` that contains it."""
        return (
            self.pairs(slots)
            .withColumn("window", explode(self.window_labels()))
            .filter("window IS NOT NULL")
        )

    def widen(
        self, features: DataFrame, columns: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Pivot the given columns on ``window`` and ``attribute`` into ``<attribute>_<column>_<window>`` columns."""
        value_cols = dict.fromkeys(name for names in columns.values() for name in names)
        entry = struct(
            concat_ws("/", "window", "attribute"), struct(*map(quoted, value_cols))
        )
        grouped = features.groupBy(*self.point_columns).agg(
            map_from_entries(collect_list(entry)).alias("_all")
        )
        return grouped.select(
            *self.point_columns,
            *(
                col("_all")[f"{lookback.label}/{attribute}"][name].alias(
                    f"{attribute}_{name}_{lookback.label}"
                )
                for lookback in self.lookbacks
                for attribute, names in columns.items()
                for name in names
            ),
        )

    def attach(
        self,
        *features: DataFrame,
        to: DataFrame | None = None,
        zero: Iterable[str] = (),
    ) -> DataFrame:
        """Left join ``features`` to the points, filling nulls with 0 only in the count and ``zero`` columns.

        The first of ``features`` must contain every key and cutoff found in the others. If given, ``to`` is the join
        target: the same points with extra columns already added.
        """
        target = self.points if to is None else to
        slotted = target.withColumn("_cutoff", self._slot_of(target, self.cutoff))
        if num_tasks := self.split.feature_tasks:
            merged = reduce(
                lambda left, right: self._join_in_place(
                    left, right, self.point_columns, "left"
                ),
                features,
            )
            joined = self._join_in_place(
                slotted.repartition(num_tasks, *self.keys),
                merged,
                self.point_columns,
                "left",
            )
        else:
            merged = join_all(features, self.point_columns, "left")
            [hot_keys] = find_hot_keys(self.slotted_points(), self.point_columns)
            joined = salted_join(slotted, merged, self.point_columns, "left", hot_keys)
        zero_fill_cols = {
            *zero,
            *(f"n_{lookback.label}" for lookback in self.lookbacks),
        }.intersection(merged.columns)
        return joined.drop("_cutoff").withColumns(
            {name: null_to_zero(quoted(name)) for name in zero_fill_cols}
        )

    @cached_property
    def split(self) -> "KeySplit":
        """The history split into light and heavy keys. All keys count as heavy until it is :meth:`narrowed`."""
        if self.stored_cutoffs is None:
            return KeySplit(heavy=self)
        sizes = self._key_sizes()
        num_light_rows, has_heavy_keys, max_points = sizes.selectExpr(
            "sum(_events + _points) FILTER (WHERE NOT _heavy)",
            "bool_or(_heavy AND _events > 0)",
            "max(_points)",
        ).first()
        if not num_light_rows:
            return KeySplit(heavy=self)
        light, heavy = self, None
        if has_heavy_keys:
            heavy_keys = materialize_with_size_stats(
                sizes.filter("_heavy").select(*self.keys)
            )
            light, heavy = (
                self._for_keys(heavy_keys, how) for how in ("left_anti", "left_semi")
            )
        parallelism = min(
            sizes.sparkSession.sparkContext.defaultParallelism, MAX_SPREAD_PARTITIONS
        )
        num_tasks = max(parallelism, num_light_rows // ROWS_PER_TASK + 1)
        events, cutoffs = (
            df.repartition(num_tasks, *self.keys)
            for df in (light.events, light.stored_cutoffs)
        )
        light = replace(light, events=events, stored_cutoffs=cutoffs, tasks=num_tasks)
        return KeySplit(light, heavy, num_tasks if max_points <= LIGHT_POINTS else None)

    def _key_sizes(self) -> DataFrame:
        """Count ``_events`` and ``_points`` per key, and flag keys over the light-key limits as ``_heavy``."""
        events = self.events.select(*self.keys, lit(True).alias("_event"))
        by_key = events.union(self.points.select(*self.keys, lit(False))).groupBy(
            *self.keys
        )
        sizes = by_key.agg(
            expr("count_if(_event) AS _events"), expr("count_if(NOT _event) AS _points")
        )
        max_events, max_pairs = (
            factor * min_hot_rows(sizes) for factor in (LIGHT_EVENTS, LIGHT_PAIRS)
        )
        is_heavy = f"_points > {LIGHT_POINTS} OR _events > {max_events} OR double(_events) * _points > {max_pairs}"
        return materialize_with_size_stats(sizes.withColumn("_heavy", expr(is_heavy)))

    def _for_keys(self, keys_df: DataFrame, how: str) -> "History":
        events, cutoffs = (
            salted_join(df, keys_df, self.keys, how)
            for df in (self.events, self.stored_cutoffs)
        )
        return replace(self, events=events, stored_cutoffs=cutoffs)

    def _join_in_place(
        self, left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join DataFrames co-partitioned by key without a shuffle. ``right`` should have few rows per key.

        Spark would reshuffle both sides on all equi-join columns, so non-key columns are matched with range predicates.
        """
        right_aliases = {name: f"_other_{name}" for name in on}
        conditions = [
            (
                col(name) == col(alias)
                if name in self.keys
                else col(name).between(col(alias), col(alias))
            )
            for name, alias in right_aliases.items()
        ]
        joined = left.join(
            right.withColumnsRenamed(right_aliases).hint("merge"), conditions, how
        )
        return joined.selectExpr(
            *map(quoted, on),
            f"* EXCEPT ({', '.join(map(quoted, [*on, *right_aliases.values()]))})",
        )

    @cached_property
    def _is_crowded(self) -> bool:
        if self.crowded is not None or len(self.reach) <= DENSE_THRESHOLD:
            return bool(self.crowded)
        block_counts = (
            self.distinct_cutoffs()
            .groupBy(*self.keys, self._block(col("_cutoff")))
            .count()
        )
        return not block_counts.filter(col("count") > DENSE_THRESHOLD).isEmpty()

    def _ends(self, lookback: Lookback) -> tuple[Column, Column]:
        return col("_cutoff") - lookback.start // self.step, col("_cutoff") - (
            lookback.end // self.step + 1
        )

    def _slot_of(self, df: DataFrame, time_col: str) -> Column:
        is_daily = self.step == DAY and isinstance(
            df.schema[time_col].dataType, DateType
        )
        return (
            unix_date(time_col).cast("long")
            if is_daily
            else time_bucket(time_col, self.step)
        )

    def _block(self, slot: Column) -> Column:
        return floor_div(slot, len(self.reach))

    def _blocked(self, slots: DataFrame) -> DataFrame:
        return slots.withColumn("_block", self._block(col("_slot")))

    def _with_blocks(self, cutoffs: DataFrame) -> DataFrame:
        """Explode each cutoff into the two time blocks its range can overlap, making the range join an equi-join."""
        first_block = self._block(col("_cutoff") - self.reach[-1])
        return cutoffs.withColumn(
            "_block", explode(array(first_block, first_block + 1))
        )


@dataclass(frozen=True)
class KeySplit:
    """A history split into ``light`` keys, each processed in one task, and ``heavy`` keys, distributed across many.

    If no key exceeds ``LIGHT_POINTS``, features from both are partitioned by key into ``feature_tasks`` partitions.
    """

    light: History | None = None
    heavy: History | None = None
    feature_tasks: int | None = None


def split_by_weight(derive: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a feature function to run separately on a history's light and heavy keys and union the results.

    Windowing multiplies a key's rows many times before aggregation. For light keys, those rows are never shuffled.
    """

    @wraps(derive)
    def wrapper(history: History, *args, **kwargs) -> DataFrame:
        split = history.split
        light, heavy = (
            subset and derive(subset, *args, **kwargs)
            for subset in (split.light, split.heavy)
        )
        if light is None or heavy is None:
            return heavy if light is None else light
        num_tasks = split.feature_tasks
        return light.unionByName(
            heavy.repartition(num_tasks, *history.keys) if num_tasks else heavy
        )

    return wrapper
