"""Table profiling: numeric statistics, correlations, duplicates, types, date formats and text patterns.

Each profile scans every row and processes all applicable columns in the same pass.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    get,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from foresift.functions import constant, quoted
from foresift.functions.dates import parse_date
from foresift.functions.numeric import sum_columns, finite_or_default
from foresift.functions.text import VALUE_PATTERNS, case_flags
from foresift.operators.batches import to_numbers
from foresift.operators.ordered import interpolated_quantile, value_distribution
from foresift.operators.reshape import melt
from foresift.sources.tables import create_local_dataframe
from foresift.sources.workspace import materialize_with_size_stats

FLOAT_TYPES = (DoubleType, FloatType)
# Approximate number of hashes per shard when counting a column set's distinct hashes.
SHARD_HASHES = 1 << 21

# Formats supported by date detection, in order of preference.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "dd-MM-yyyy",
    "MM-dd-yyyy",
    "yyyy/MM/dd",
    "dd/MM/yyyy",
    "MM/dd/yyyy",
    "dd.MM.yyyy",
    "yyyy-MM-dd HH:mm:ss",
    "dd/MM/yy",
)
DATE_PREFIX_PATTERN = r"\A[0-9]{2,4}[-/.][0-9]{2}[-/.][0-9]{2}"
# Strings recognized as booleans.
BOOLEAN_WORDS = ("yes", "y", "true", "1", "no", "n", "false", "0")

# SQL conditions that flag a numeric column's distribution for review.
DISTRIBUTION_ISSUES = {
    "skewed": "abs(skewness) > 1",
    "tails": "abs(kurtosis) > 2",
    "gap": "try_divide(abs(mean - median), std) > 0.5",
    "variance": "try_divide(std, mean) > 1",
}


def columns_of_type(
    frame: DataFrame, types: type | tuple[type, ...], skip: Sequence[str] = ()
) -> list[str]:
    """Return the names of columns with the given Spark types, excluding those in ``skip``."""
    return [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, types) and field.name not in skip
    ]


def nan_to_null_sql(frame: DataFrame, name: str) -> str:
    """Return a SQL expression for the column that replaces NaN with null."""
    return (
        f"nanvl({quoted(name)}, NULL)"
        if isinstance(frame.schema[name].dataType, FLOAT_TYPES)
        else quoted(name)
    )


def stack_columns(
    frame: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    """Unpivot ``columns`` into one (``column_name``, ``value``) row per cell."""
    cells = F.expr(
        f"CAST(array({', '.join(f'CAST({quoted(name)} AS {data_type})' for name in columns)}) AS ARRAY<{data_type}>)"
    )
    stacked = frame.select(posexplode(cells).alias("place", "value"))
    return stacked.select(
        constant(list(columns), "array<string>")[col("place")].alias("column_name"),
        "value",
    )


def _stack_as_strings(table: DataFrame) -> DataFrame:
    def to_string_sql(field: StructField) -> str:
        value = nan_to_null_sql(table, field.name)
        return (
            f"string(double({value}) + 0D)"
            if isinstance(field.dataType, FLOAT_TYPES)
            else f"string({value})"
        )

    strings_df = table.selectExpr(
        *(f"{to_string_sql(field)} AS {quoted(field.name)}" for field in table.schema)
    )
    return stack_columns(strings_df, table.columns, "string")


@dataclass(frozen=True)
class Cells:
    """A table in long format: ``column_name``, ``value`` and the number of cells ``n`` that each row represents."""

    table: DataFrame
    counts: DataFrame | None = None

    @classmethod
    def counted(cls, table: DataFrame) -> "Cells":
        """Materialize per-column value counts for reuse across profiles. Values become strings and NaN becomes null."""
        counts = (
            _stack_as_strings(table)
            .groupBy("column_name", "value")
            .agg(count("*").alias("n"))
        )
        return cls(table, materialize_with_size_stats(counts))

    @classmethod
    def condensed(
        cls,
        table: DataFrame,
        overview: DataFrame,
        id_cols: Sequence[str],
        patterns: Iterable[str],
    ) -> "Cells":
        """Build a compact version of :meth:`counted` for checks that do not need every distinct value.

        Only measures, dates and the frequent strings from :func:`column_overview` are counted by exact value. Other
        strings are grouped by letter case and by the built-in and supplied ``patterns`` they match, with one
        representative value per group. This avoids shuffling ``id_cols`` and free text.
        """
        measure_cols = columns_of_type(table, NumericType, id_cols)
        string_cols = columns_of_type(table, StringType)
        others = table.drop(*measure_cols, *string_cols).columns
        masked = table.withColumns(
            {
                name: F.expr(f"nvl2({nan_to_null_sql(table, name)}, 0, NULL)")
                for name in others
            }
        )
        frequent_sql = "".join(
            f", {hashed}L"
            for (hashed,) in overview.select(explode("frequent")).collect()
        )
        value = col("value")
        is_rare = col("column_name").isin(string_cols) & F.expr(
            f"xxhash64(value) NOT IN (0L{frequent_sql})"
        )
        should_group = is_rare & (trim(value) != "") & ~value.rlike(DATE_PREFIX_PATTERN)
        flags = [
            *case_flags(value).values(),
            *map(value.rlike, [*VALUE_PATTERNS.values(), *patterns]),
        ]
        bitmask = when(
            should_group,
            sum_columns(flag.cast("int") * 2**bit for bit, flag in enumerate(flags)),
        )
        stacked = _stack_as_strings(masked).withColumn("shape", bitmask)
        grouped = stacked.groupBy("column_name", "shape", when(isnull("shape"), value))
        counts = grouped.agg(F.min(value).alias("value"), count("*").alias("n"))
        return cls(
            table,
            materialize_with_size_stats(
                counts.selectExpr("column_name", "value", "n", "isnull(shape) AS exact")
            ),
        )

    def distinct_texts(self) -> DataFrame:
        """Return :meth:`texts` for condensed cells, replacing values that were grouped by pattern with null."""
        return self.texts().withColumn("value", when(col("exact"), col("value")))

    def of(self, columns: Sequence[str], data_type: str) -> DataFrame:
        """Return the cells of ``columns``, cast to ``data_type``."""
        if self.counts is None:
            return stack_columns(self.table, columns, data_type).withColumn("n", lit(1))
        selected = self.counts.filter(col("column_name").isin(list(columns)))
        return selected.withColumn("value", col("value").try_cast(data_type))

    def texts(self) -> DataFrame:
        """Return the cells of the string columns."""
        return self.of(columns_of_type(self.table, StringType), "string")

    def numbers(self, skip: Sequence[str] = ()) -> DataFrame:
        """Return the cells of the numeric columns as doubles, excluding columns in ``skip``."""
        return self.of(columns_of_type(self.table, NumericType, skip), "double")


def count_cells_where(condition: Column) -> Column:
    """Return an aggregate expression that counts the :class:`Cells` matching ``condition``."""
    return F.sum(when(condition, col("n")).otherwise(0))


def column_moments(numbers: DataFrame) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, skewness ``g1`` and excess kurtosis ``g2`` for each column.

    Expects non-null numeric cells. Values are centered on an initial estimate of each column's mean to avoid losing
    precision.
    """
    mean_estimate = F.expr(
        "least(greatest(sum(n * value) / sum(n), min(value)), max(value)) AS mean"
    )
    with_mean = numbers.join(
        broadcast(numbers.groupBy("column_name").agg(mean_estimate)), "column_name"
    )
    moments = (
        F.expr(f"sum(n * pow(value - mean, {k})) / sum(n) AS m{k}") for k in (2, 3, 4)
    )
    bounds = F.min("value").alias("min_value"), F.max("value").alias("max_value")
    return (
        with_mean.groupBy("column_name", "mean")
        .agg(F.sum("n").alias("n"), *moments, *bounds)
        .selectExpr(
            *("column_name", "n", "mean", "min_value", "max_value"),
            "sqrt(try_divide(m2 * n, n - 1)) AS std",
            "try_divide(m3, pow(m2, 1.5)) AS g1",
            "try_divide(m4, m2 * m2) - 3 AS g2",
        )
    )


def aggregate_columns(frame: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    """Evaluate each column's SQL select list in a single global aggregation, returning one row per ``column_name``."""
    aggregated = frame.selectExpr(
        f"array({', '.join(f'struct({sql})' for sql in aggregates.values())}) AS columns"
    )
    rows = aggregated.select(posexplode("columns").alias("place", "found"))
    return rows.select(
        constant(list(aggregates), "array<string>")[col("place")].alias("column_name"),
        "found.*",
    )


def count_missing_values(frame: DataFrame) -> DataFrame:
    """Return each column's null or NaN count (``n_missing``) and the total row count (``n_rows``)."""
    counts = {
        name: f"count_if({nan_to_null_sql(frame, name)} IS NULL) AS n_missing, count(*) AS n_rows"
        for name in frame.columns
    }
    return aggregate_columns(frame, counts)


def numeric_profile(cells: Cells, skip: Sequence[str] = ()) -> DataFrame:
    """Compute counts, moments, exact quartiles and distribution ``issues`` for each numeric column.

    Skewness and kurtosis use the sample formulas.
    """
    values = cells.numbers(skip).withColumn("value", finite_or_default("value"))
    missing = values.groupBy("column_name").agg(
        count_cells_where(col("value").isNull()).alias("n_missing")
    )
    distribution = value_distribution(values, ["column_name"], "value", "n")
    quartiles = (
        interpolated_quantile(level / 4).alias(name)
        for level, name in enumerate(("q1", "median", "q3"), 1)
    )
    quartile_stats = distribution.groupBy("column_name").agg(
        count("*").alias("kinds"), *quartiles
    )
    stats = quartile_stats.join(column_moments(values.dropna()), "column_name")
    profile = missing.join(stats, "column_name", "left").selectExpr(
        "column_name",
        "coalesce(n, 0) AS n",
        "n_missing",
        "coalesce(kinds, 0) AS n_distinct",
        *("mean", "std", "min_value", "q1", "median", "q3", "max_value"),
        "if(n > 3 AND kinds > 1, g1 * sqrt(n * (n - 1D)) / (n - 2), NULL) AS skewness",
        "if(n > 3 AND kinds > 1, ((n + 1) * g2 + 6) * (n - 1) / (n - 2) / (n - 3), NULL) AS kurtosis",
    )
    issues = (
        when(F.expr(condition), issue)
        for issue, condition in DISTRIBUTION_ISSUES.items()
    )
    return profile.withColumn("issues", concat_ws(",", *issues))


def approximate_profile(frame: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Count missing values per column, and estimate distinct counts and quantiles with fixed-size sketches.

    Quantiles are computed only for numeric columns that are not in ``id_cols``.
    """
    measure_cols = columns_of_type(frame, NumericType, id_cols)

    def build_sketch_sql(name: str) -> str:
        value = nan_to_null_sql(frame, name)
        quantiles = (
            f"percentile_approx(double({value}), array(0.25, 0.5, 0.75, 0.99), 2000)"
            if name in measure_cols
            else "NULL"
        )
        return f"""count(*) - count({value}) AS n_missing, count({value}) AS n_values,
            hll_sketch_estimate(hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), 14)) AS approx_distinct,
            CAST({quantiles} AS ARRAY<DOUBLE>) AS quantiles"""

    profile = aggregate_columns(
        frame, {name: build_sketch_sql(name) for name in frame.columns}
    )
    quantiles = {
        name: get("quantiles", i) for i, name in enumerate(("p25", "p50", "p75", "p99"))
    }
    return profile.withColumns(quantiles).drop("quantiles")


def column_correlations(frame: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
    """Compute the Pearson ``correlation`` of each pair of numeric columns over the ``n`` rows where both are finite."""
    columns = sorted(columns_of_type(frame, NumericType, skip))
    pairs = list(combinations(range(len(columns)), 2))
    pair_array = constant(
        [{"a": a, "b": b} for a, b in pairs], "array<struct<a: int, b: int>>"
    )
    row = array(
        *(finite_or_default(quoted(name)).cast("double") for name in columns)
    ).cast("array<double>")
    # Append a null row so that every pair appears in the result, even for an empty table.
    rows = frame.select(row.alias("row")).unionByName(
        frame.sparkSession.range(1, numPartitions=1).selectExpr("NULL AS row")
    )
    paired_values = rows.select("row", inline(pair_array)).selectExpr(
        "a",
        "b",
        "if(row[b] IS NULL, NULL, row[a]) AS x",
        "if(row[a] IS NULL, NULL, row[b]) AS y",
    )
    correlation = F.expr(
        "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS correlation"
    )
    abs_correlation = F.abs("correlation")
    labels = constant(columns, "array<string>")
    return (
        paired_values.groupBy("a", "b")
        .agg(count("x").alias("n"), correlation)
        .select(
            labels[col("a")].alias("column_1"),
            labels[col("b")].alias("column_2"),
            "n",
            "correlation",
            when(abs_correlation > 0.9, "Very Strong")
            .when(abs_correlation > 0.8, "Strong")
            .alias("strength"),
        )
    )


def _deduplicate_sorted_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _count_distinct_hashes(
    frame: DataFrame, subsets: Sequence[tuple[str, ...]], n_rows: int
) -> dict[tuple[str, ...], int]:
    """Count distinct hashes per column subset, giving a lower bound on its distinct value count.

    Hashes are shuffled as packed arrays, which is much cheaper than shuffling rows. Nested and collated columns are
    excluded because their equal values may hash differently.
    """
    n_shards = n_rows // SHARD_HASHES + 1
    boundaries = np.array(
        [(shard << 64) // n_shards - (1 << 63) for shard in range(1, n_shards)],
        np.int64,
    )

    def shard_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subset_ids, shards = np.divmod(np.arange(len(subsets) * n_shards), n_shards)
        for batch in batches:
            distinct = (
                _deduplicate_sorted_hashes(to_numbers(hashes))
                for hashes in batch.columns
            )
            packed = [
                part.tobytes()
                for arr in distinct
                for part in np.split(arr, arr.searchsorted(boundaries))
            ]
            yield pa.record_batch(
                {"place": subset_ids, "shard": shards, "hashes": packed}
            ).filter(list(map(bool, packed)))

    def count_shard_hashes(shard_table: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(to_numbers(shard_table["hashes"])), np.int64)
        return pa.table(
            {
                "place": shard_table["place"][:1],
                "n": [len(_deduplicate_sorted_hashes(hashes))],
            }
        )

    def is_hash_safe(name: str) -> bool:
        dtype = frame.schema[name].dataType
        return (
            dtype == StringType()
            if isinstance(dtype, StringType)
            else isinstance(dtype, AtomicType)
        )

    hash_exprs = (
        xxhash64(
            lit(0),
            *(
                F.expr(nan_to_null_sql(frame, name))
                for name in cols
                if is_hash_safe(name)
            ),
        )
        for cols in subsets
    )
    hashes = frame.select(*(expr.alias(f"h{i}") for i, expr in enumerate(hash_exprs)))
    shards = hashes.mapInArrow(
        shard_hashes, "place long, shard long, hashes binary"
    ).groupBy("place", "shard")
    totals = (
        shards.applyInArrow(count_shard_hashes, "place long, n long")
        .groupBy("place")
        .sum("n")
    )
    # Collects only one row per column subset.
    return {subsets[index]: n for index, n in totals.collect()}


def _count_distinct_values(
    frame: DataFrame, subsets: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], int]:
    """Return the exact distinct value count of each column subset."""

    def count_subset(index: int) -> DataFrame:
        values = frame.selectExpr(
            *(
                f"{nan_to_null_sql(frame, name)} AS c{i}"
                for i, name in enumerate(subsets[index])
            )
        )
        return values.groupBy(values.columns).count().agg(lit(index), count("*"))

    return {
        subsets[index]: n
        for index, n in reduce(
            DataFrame.union, map(count_subset, range(len(subsets)))
        ).collect()
    }


def duplicate_report(frame: DataFrame, top_k: int = 3, max_cols: int = 4) -> DataFrame:
    """Report full-row duplicates as ``subset_rank`` 0, then the ``top_k`` column subsets with even more duplicates.

    Counts exclude the first occurrence. The result is empty if there are no full-row duplicates. Dropping a column
    never lowers the duplicate count and ties favor fewer columns, so any candidate with at least ``top_k`` smaller
    subsets is pruned. Hashing gives an upper bound on duplicates for the rest, and exact counts are computed for every
    candidate whose bound puts it in the top ``top_k``.
    """
    all_cols = tuple(frame.columns)
    sizes = [
        size
        for size in range(2, max_cols + 1)
        if sum(math.comb(size, k) for k in range(2, size)) < top_k
    ]
    subsets = [
        subset
        for size in sizes
        for subset in combinations(all_cols, size)
        if subset != all_cols
    ]
    n_rows, ranked = frame.count(), []
    exact_counts = _count_distinct_values(frame, [all_cols])
    if exact_counts[all_cols] < n_rows:
        lower_bounds = _count_distinct_hashes(frame, subsets, n_rows) if subsets else {}
        while True:
            counts = lower_bounds | exact_counts
            ranked = [
                all_cols,
                *sorted(
                    (cols for cols in subsets if counts[cols] < exact_counts[all_cols]),
                    key=counts.get,
                )[:top_k],
            ]
            if not (
                unverified := [cols for cols in ranked if cols not in exact_counts]
            ):
                break
            exact_counts |= _count_distinct_values(frame, unverified)
    duplicate_counts = {cols: n_rows - exact_counts[cols] for cols in ranked}
    results = [
        (rank, ",".join(cols), n, 100 * n / n_rows)
        for rank, (cols, n) in enumerate(duplicate_counts.items())
    ]
    return create_local_dataframe(
        frame.sparkSession,
        results,
        "subset_rank int, column_set string, n_duplicates long, pct double",
    )


def _type_suggestion_sql(frame: DataFrame, name: str) -> str:
    value = nan_to_null_sql(frame, name)
    dtype = frame.schema[name].dataType
    rules = {}
    if isinstance(dtype, StringType):
        number = f"translate(trim({value}), ',$', '')"
        rules = {
            "boolean": f"lower(trim({value})) IN {BOOLEAN_WORDS}",
            "integer": rf"{number} RLIKE r'\A[+-]?[0-9]+\z'",
            "float": rf"{number} RLIKE r'\A[+-]?[0-9]+(\.[0-9]*)?\z'",
        }
    elif isinstance(dtype, FLOAT_TYPES):
        rules = {"integer": f"{value} = rint({value}) AND abs({value}) < double('inf')"}
    elif isinstance(dtype, IntegralType):
        rules = {"boolean": f"{value} IN (0, 1)"}
    checks_sql = "".join(
        f"if(bool_and({rule}), '{suggestion}', NULL), "
        for suggestion, rule in rules.items()
    )
    return f"count({value}) AS n_values, coalesce({checks_sql}string(NULL)) AS suggested_type"


def type_suggestions(frame: DataFrame) -> DataFrame:
    """Return each column's ``n_values`` and a narrower ``suggested_type`` that fits all its values, if one exists."""
    return aggregate_columns(
        frame, {name: _type_suggestion_sql(frame, name) for name in frame.columns}
    )


def column_overview(frame: DataFrame, min_fraction: float) -> DataFrame:
    """Materialize :func:`type_suggestions` along with the hashes of each string column's ``frequent`` values.

    The top-k sketch never undercounts, so it includes every value with a relative frequency of at least
    ``min_fraction``.
    """
    string_cols = columns_of_type(frame, StringType)
    sketch_size = math.ceil(4 / min_fraction)

    def build_overview_sql(name: str) -> str:
        sketch = f"approx_top_k(xxhash64({quoted(name) if name in string_cols else 0}), {sketch_size}, {sketch_size})"
        return f"{_type_suggestion_sql(frame, name)}, {sketch} AS sketch"

    overview = aggregate_columns(
        frame, {name: build_overview_sql(name) for name in frame.columns}
    )
    frequent = f"filter(sketch, one -> one.count >= greatest(floor({min_fraction}D * n_values), 2)).item AS frequent"
    return materialize_with_size_stats(
        overview.selectExpr("* EXCEPT (sketch)", frequent)
    )


def detect_date_formats(cells: Cells) -> DataFrame:
    """Find string columns where most values parse with one of ``DATE_FORMATS``, with success and failure counts."""
    values = cells.texts().filter("trim(value) <> ''")
    # Dates repeat, so parse each distinct candidate only once. All other strings are grouped under null.
    candidate = when(col("value").rlike(DATE_PREFIX_PATTERN), col("value"))
    counts = values.groupBy("column_name", candidate.alias("value")).agg(
        F.sum("n").alias("n")
    )
    format_scores = [
        struct(
            F.sum(
                when(parse_date("value", date_format).isNull(), col("n")).otherwise(0)
            ).alias("n_failing"),
            lit(priority).alias("place"),
            lit(date_format).alias("date_format"),
        )
        for priority, date_format in enumerate(DATE_FORMATS)
    ]
    best = counts.groupBy("column_name").agg(
        F.sum("n").alias("n_values"), least(*format_scores).alias("best")
    )
    return best.selectExpr(
        "column_name",
        "best.date_format",
        "n_values",
        "n_values - best.n_failing AS n_fitting",
        "best.n_failing",
    ).filter("n_fitting > n_failing")


def detect_text_patterns(cells: Cells) -> DataFrame:
    """Report mixed letter-case styles in each string column, and patterns that match only some of its values.

    ``digits`` is reported wherever it occurs.
    """
    values = cells.texts().dropna()
    cases = case_flags("value")
    flags = cases | {
        name: col("value").rlike(pattern) for name, pattern in VALUE_PATTERNS.items()
    }
    counts = values.groupBy("column_name").agg(
        F.sum("n").alias("n_values"),
        *(count_cells_where(matches).alias(name) for name, matches in flags.items()),
    )
    has_mixed_case = array_size(array_remove(array(*cases), 0)) > 1
    should_report = {
        name: has_mixed_case if name in cases else col(name) < col("n_values")
        for name in flags
    }
    rows = {
        name: {
            "n_matching": name,
            "notable": lit(True) if name == "digits" else should_report[name],
        }
        for name in flags
    }
    findings = melt(counts, ["column_name", "n_values"], "shape", rows).filter(
        "notable AND n_matching > 0"
    )
    return findings.select("column_name", "shape", "n_matching", "n_values")
