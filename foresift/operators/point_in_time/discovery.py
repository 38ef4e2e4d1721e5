"""Automatic feature derivation from declared relationships between tables.

Columns are handled by type: numeric columns are aggregated, strings and booleans are counted as categories, and dates
and timestamps yield calendar parts and time differences.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from datetime import timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, dayofmonth, weekday
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from foresift.functions import quoted
from foresift.functions.dates import days_between, floor_timestamp
from foresift.functions.numeric import nan_to_null
from foresift.functions.text import category_label, tokens, word_count
from foresift.operators.point_in_time.categories import (
    window_value_counts,
    window_variety,
)
from foresift.operators.point_in_time.history import DAY, History, Lookback
from foresift.operators.point_in_time.medians import window_medians
from foresift.operators.point_in_time.moments import AGE, GAP, window_statistics
from foresift.operators.profiling import columns_of_type
from foresift.operators.ranking import deduplicate_by_key
from foresift.operators.skew import salted_join
from foresift.sources.tables import require_columns
from foresift.sources.workspace import materialize

TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class FeatureSwitches:
    """Flags for the feature types to derive. Those disabled by default require a shuffle of every distinct value."""

    record_count: bool = True
    missing_count: bool = True
    latest_value: bool = True
    numeric_sum: bool = True
    numeric_minimum: bool = True
    numeric_maximum: bool = True
    numeric_average: bool = True
    numeric_standard_deviation: bool = True
    numeric_median: bool = False
    numeric_skewness: bool = False
    numeric_kurtosis: bool = False
    categorical_num_unique: bool = False
    most_frequent: bool = False
    entropy: bool = False
    summarized_counts: bool = False
    categorical_statistics: bool = False
    token_counts: bool = False
    word_count: bool = True
    hour: bool = True
    day: bool = True
    day_of_week: bool = True
    days_from_prediction_point: bool = True
    days_since_previous_event: bool = True
    pairwise_time_difference: bool = True

    @classmethod
    def only(cls, *names: str) -> "FeatureSwitches":
        """Return an instance with only the named switches enabled."""
        return cls(
            **{
                **{switch.name: False for switch in fields(cls)},
                **dict.fromkeys(names, True),
            }
        )

    @classmethod
    def everything(cls) -> "FeatureSwitches":
        """Return an instance with all switches enabled."""
        return cls.only(*(switch.name for switch in fields(cls)))


@dataclass(frozen=True)
class Relationship:
    """A join from ``table`` to its ``parent``: an earlier relationship's table or, by default, the primary table.

    ``keys`` maps the parent's join keys to the table's. The derived features depend on the type of table:

    * With a ``time_column`` it is an event table, aggregated over each of ``lookbacks`` before the prediction point,
      which is rounded down to ``rounding``.
    * Without one, as the child of an event table, it is a detail table, such as order lines. Its rows inherit the
      timestamp and windows of their parent event, which ``keys`` must uniquely identify.
    * Otherwise it is a lookup table, which is deduplicated by key and joined.

    ``texts`` are string columns to treat as free text, ``ignored`` columns produce no features, and ``name`` replaces
    the table name as the feature prefix, so that the same table can be joined on different keys.
    """

    table: str
    keys: Mapping[str, str]
    parent: str | None = None
    time_column: str | None = None
    lookbacks: Sequence[Lookback] = ()
    rounding: timedelta = DAY
    texts: Sequence[str] = ()
    ignored: Sequence[str] = ()
    name: str | None = None

    @property
    def label(self) -> str:
        """The feature name prefix, which child relationships also use as their ``parent``."""
        return self.name or self.table


def discover_features(
    primary_df: DataFrame,
    prediction_point: str,
    tables: Mapping[str, DataFrame],
    relationships: Sequence[Relationship],
    switches: FeatureSwitches = FeatureSwitches(),
) -> DataFrame:
    """Add each relationship's features to ``primary_df``, using only events before each row's prediction point."""
    rels_by_label = _validate_relationships(tables, relationships)
    lookups = [
        rel
        for rel in relationships
        if not rel.time_column and not _get_event_parent(rel, rels_by_label)
    ]
    points = primary_df
    for rel in lookups:
        points = _attach_lookup(
            points, prediction_point, tables[rel.table], rel, switches
        )
    result = points = materialize(points) if lookups else points
    for rel in relationships:
        if rel not in lookups:
            result = _attach_history(
                result, points, prediction_point, tables, rel, rels_by_label, switches
            )
    return result.drop(
        *(
            f"{rel.label}_{name}"
            for rel in lookups
            for name in (*rel.keys.values(), *rel.ignored)
        )
    )


def _validate_relationships(
    tables: Mapping[str, DataFrame], relationships: Sequence[Relationship]
) -> dict[str, Relationship]:
    declared: dict[str, Relationship] = {}
    for rel in relationships:
        if rel.table not in tables:
            raise ValueError(
                f"No table {rel.table!r} was given; there are {sorted(tables)}."
            )
        if rel.label in declared:
            raise ValueError(
                f"Two relationships are called {rel.label!r}; give one of them a name."
            )
        if rel.parent is not None and (
            rel.parent not in declared or declared[rel.parent].parent is not None
        ):
            raise ValueError(
                f"The parent of {rel.label!r} must be declared before it and hang off the primary table."
            )
        if bool(rel.time_column) != bool(rel.lookbacks) or (
            rel.time_column and _get_event_parent(rel, declared)
        ):
            raise ValueError(
                f"{rel.label!r} needs a time column and lookbacks together, or neither under an event table."
            )
        required_cols = [
            *rel.keys.values(),
            *rel.texts,
            *rel.ignored,
            *filter(None, [rel.time_column]),
        ]
        require_columns(tables[rel.table], required_cols, f"The table {rel.table!r}")
        declared[rel.label] = rel
    return declared


def _get_event_parent(
    rel: Relationship, rels_by_label: Mapping[str, Relationship]
) -> Relationship | None:
    parent = rels_by_label.get(rel.parent)
    return parent if parent and parent.time_column else None


def _resolve_parent_keys(rel: Relationship) -> list[str]:
    """Return the parent's join keys as they are named after a parent lookup is joined to the primary table."""
    return [f"{rel.parent}_{key}" if rel.parent else key for key in rel.keys]


def _get_enabled_options(**options: bool) -> list[str]:
    return [name for name, enabled in options.items() if enabled]


def _calendar_parts(
    df: DataFrame, time_cols: Sequence[str], switches: FeatureSwitches
) -> dict[str, Column]:
    extractors = {"weekday": weekday, "monthday": dayofmonth, "hour": F.hour}
    parts = {}
    for name in time_cols:
        has_hour = not isinstance(df.schema[name].dataType, DateType)
        for part in _get_enabled_options(
            weekday=switches.day_of_week,
            monthday=switches.day,
            hour=switches.hour and has_hour,
        ):
            parts[f"{name}_{part}"] = extractors[part](quoted(name))
    return parts


def _derive_numeric_features(
    time_cols: Sequence[str], text_cols: Sequence[str], switches: FeatureSwitches
) -> dict[str, Column]:
    derived = {}
    if switches.word_count:
        derived |= {f"{name}_words": word_count(quoted(name)) for name in text_cols}
    if switches.pairwise_time_difference:
        derived |= {
            f"days_{a}_to_{b}": days_between(quoted(a), quoted(b))
            for a, b in combinations(time_cols, 2)
        }
    return derived


def _attach_lookup(
    points: DataFrame,
    prediction_point: str,
    lookup_df: DataFrame,
    rel: Relationship,
    switches: FeatureSwitches,
) -> DataFrame:
    time_cols = columns_of_type(lookup_df, TIME_TYPES, rel.ignored)
    deduped = deduplicate_by_key(lookup_df, list(rel.keys.values())).withColumns(
        _calendar_parts(lookup_df, time_cols, switches)
        | _derive_numeric_features(time_cols, rel.texts, switches)
    )
    join_keys = _resolve_parent_keys(rel)
    renamed = deduped.select(
        *(
            col(child_key).alias(parent_key)
            for parent_key, child_key in zip(join_keys, rel.keys.values())
        ),
        *(col(quoted(name)).alias(f"{rel.label}_{name}") for name in deduped.columns),
    )
    cutoff = floor_timestamp(prediction_point, rel.rounding)
    ages = {
        f"{rel.label}_{name}_{AGE}": days_between(quoted(f"{rel.label}_{name}"), cutoff)
        for name in time_cols
    }
    return salted_join(points, renamed, join_keys, "left").withColumns(
        ages if switches.days_from_prediction_point else {}
    )


def _select_events(
    tables: Mapping[str, DataFrame], rel: Relationship, event_rel: Relationship
) -> DataFrame:
    """Select the table's feature columns, plus the time column of ``event_rel`` and its join keys as ``_key_<n>``."""
    events = tables[event_rel.table].withColumns(
        {f"_key_{i}": col(key) for i, key in enumerate(event_rel.keys.values())}
    )
    if rel is not event_rel:
        parent_events = events.select(
            *(f"_key_{i}" for i in range(len(event_rel.keys))),
            event_rel.time_column,
            *(
                col(parent_key).alias(child_key)
                for parent_key, child_key in rel.keys.items()
            ),
        )
        events = salted_join(tables[rel.table], parent_events, list(rel.keys.values()))
    return events.drop(*rel.keys.values(), *rel.ignored)


def _attach_history(
    result: DataFrame,
    points: DataFrame,
    prediction_point: str,
    tables: Mapping[str, DataFrame],
    rel: Relationship,
    rels_by_label: Mapping[str, Relationship],
    switches: FeatureSwitches,
) -> DataFrame:
    event_rel = _get_event_parent(rel, rels_by_label) or rel
    keys = {
        f"_key_{i}": col(key) for i, key in enumerate(_resolve_parent_keys(event_rel))
    }
    events = _select_events(tables, rel, event_rel)
    time_cols = columns_of_type(
        events,
        TIME_TYPES,
        [*keys, *([] if rel is event_rel else [event_rel.time_column])],
    )
    all_time_cols = list(dict.fromkeys([event_rel.time_column, *time_cols]))
    events = events.withColumns(
        _derive_numeric_features(all_time_cols, rel.texts, switches)
    )
    numeric_cols = columns_of_type(events, NumericType, list(keys))
    if {AGE, GAP} & set(events.columns):
        raise ValueError(
            f"The names {AGE!r} and {GAP!r} are taken by timing features; rename them in {rel.table!r}."
        )
    events = events.withColumns(
        {name: nan_to_null(quoted(name)) for name in numeric_cols}
    )
    history = History(
        points.withColumns(keys),
        events,
        list(keys),
        prediction_point,
        event_rel.time_column,
        event_rel.lookbacks,
        event_rel.rounding,
    ).narrowed()

    category_cols = columns_of_type(
        events, (StringType, BooleanType), [*keys, *rel.texts]
    )
    features = [
        window_statistics(
            history,
            _select_measures(numeric_cols, category_cols, rel is event_rel, switches),
        )
    ]
    if switches.numeric_median and numeric_cols:
        features.append(window_medians(history, numeric_cols))
    categories = {name: col(quoted(name)) for name in category_cols} | _calendar_parts(
        events, time_cols, switches
    )
    features += _build_category_features(
        history, categories, rel.texts, numeric_cols, switches
    )

    count_cols = [f"n_{lookback.label}" for lookback in event_rel.lookbacks]
    if not switches.record_count:
        features[0] = features[0].drop(*count_cols)
    feature_cols = [
        name
        for df in features
        for name in df.columns
        if name not in history.point_columns
    ]
    renames = {name: f"{rel.label}_{name}" for name in feature_cols}
    zero_fill_cols = [
        renames[name]
        for name in feature_cols
        if name in count_cols or "_n_unique_" in name
    ]
    prefixed = (
        df.toDF(*(renames.get(name, name) for name in df.columns)) for df in features
    )
    return history.attach(
        *prefixed, to=result.withColumns(keys), zero=zero_fill_cols
    ).drop(*keys)


def _select_measures(
    numeric_cols: Sequence[str],
    category_cols: Sequence[str],
    include_timing: bool,
    switches: FeatureSwitches,
) -> dict[str, list[str]]:
    numeric_stats = _get_enabled_options(
        sum=switches.numeric_sum,
        min=switches.numeric_minimum,
        max=switches.numeric_maximum,
        avg=switches.numeric_average,
        std=switches.numeric_standard_deviation,
        skewness=switches.numeric_skewness,
        kurtosis=switches.numeric_kurtosis,
    )
    common_stats = _get_enabled_options(
        missing=switches.missing_count, latest=switches.latest_value
    )
    measures = dict.fromkeys(
        numeric_cols, numeric_stats + common_stats
    ) | dict.fromkeys(category_cols, common_stats)
    if include_timing:
        timing = _get_enabled_options(
            **{
                AGE: switches.days_from_prediction_point,
                GAP: switches.days_since_previous_event,
            }
        )
        measures |= dict.fromkeys(
            timing, numeric_stats + _get_enabled_options(median=switches.numeric_median)
        )
    return measures


def _build_category_features(
    history: History,
    categories: Mapping[str, Column],
    text_cols: Sequence[str],
    numeric_cols: Sequence[str],
    switches: FeatureSwitches,
) -> list[DataFrame]:
    sum_cols = numeric_cols if switches.categorical_statistics else ()
    enabled_stats = _get_enabled_options(
        n_unique=switches.categorical_num_unique,
        most_frequent=switches.most_frequent,
        entropy=switches.entropy,
        value_counts=switches.summarized_counts,
    ) + [f"{name}_totals" for name in sum_cols]
    attributes = {
        name: array(category_label(value))
        for name, value in categories.items()
        if enabled_stats
    }
    columns = dict.fromkeys(attributes, enabled_stats)
    if switches.token_counts:
        attributes |= {f"{name}_token": tokens(quoted(name)) for name in text_cols}
        columns |= {f"{name}_token": ["value_counts"] for name in text_cols}
    if not attributes:
        return []
    needs_counts = sum_cols or any(
        "value_counts" in names for names in columns.values()
    )
    return [
        history.widen(
            (
                window_value_counts(history, attributes, sum_cols)
                if needs_counts
                else window_variety(history, attributes)
            ),
            columns,
        )
    ]
