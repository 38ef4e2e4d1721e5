"""Multiplicative tariffs: a base rate times one relativity per factor, fitted by marginal totals (Bailey, 1963).

Each factor is rescaled in turn so that the total price of each level matches its observed loss, which converges to the
Poisson fit. Levels are stored in a DataFrame, so high-cardinality factors are supported.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    replace,
    trim,
    when,
)

from foresift.functions import constant, quoted
from foresift.functions.numeric import is_finite
from foresift.functions.text import category_label
from foresift.models import NotConverged
from foresift.operators.batches import to_numbers
from foresift.operators.ranking import first_per_group
from foresift.operators.skew import salted_join
from foresift.sources.files import read_csv
from foresift.sources.workspace import materialize_with_size_stats

LEVEL_KEYS = ["factor_name", "level_name"]
BASE_RATE = "base_rate"
# The fit has converged when abs(price - loss) <= RELATIVE_TOLERANCE * loss + ABSOLUTE_TOLERANCE for every level.
RELATIVE_TOLERANCE, ABSOLUTE_TOLERANCE = 5e-4, 0.5
MAX_PASSES = 100_000
# Up to this many rating cells (level combinations) are fitted in a single task, avoiding a Spark job per iteration.
CELLS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Tariff:
    """A ``base_rate`` per unit of exposure, and a table with the ``relativity`` of each level of the ``factors``."""

    base_rate: float
    factors: Sequence[str]
    relativities: DataFrame

    def priced(self, df: DataFrame) -> DataFrame:
        """Add a ``price`` column based on each row's ``exposure``. Unknown levels default to a relativity of 1."""
        df = df.withColumn("price", col("exposure") * self.base_rate)
        for factor in self.factors:
            factor_df = self.relativities.filter(col("factor_name") == factor)
            levels = factor_df.selectExpr(
                "level_name AS _level", "relativity AS _relativity"
            )
            df = salted_join(
                df.withColumn("_level", category_label(quoted(factor))),
                levels,
                ["_level"],
                "left",
            )
            df = df.withColumn("price", expr("price * coalesce(_relativity, 1D)")).drop(
                *levels.columns
            )
        return df

    def write(self, path: str) -> None:
        """Write a single human-editable CSV file: the base rate, a blank line, then the relativities."""
        header = [
            f"{BASE_RATE},{self.base_rate!r}",
            "",
            ",".join([*LEVEL_KEYS, "relativity"]),
        ]
        fields = (
            concat(lit('"'), replace(name, lit('"'), lit('""')), lit('"'))
            for name in LEVEL_KEYS
        )
        body_df = self.relativities.select(
            lit(len(header)), concat_ws(",", *fields, "relativity")
        )
        header_df = body_df.sparkSession.range(1).select(
            posexplode(lit(header)).alias("section", "line")
        )
        lines = (
            header_df.union(body_df)
            .repartition(1)
            .sortWithinPartitions("section", "line")
        )
        lines.select("line").write.mode("overwrite").text(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Tariff":
        """Read a tariff CSV, quoted or unquoted. Raise ``ValueError`` on duplicate or invalid entries."""
        df = read_csv(
            spark,
            path,
            "factor_name string, level_name string, relativity string",
            header=False,
        )
        is_base = (trim("factor_name") == BASE_RATE) & col("relativity").isNull()
        rates = [
            rate
            for rate, in df.filter(is_base)
            .select(col("level_name").try_cast("double"))
            .take(2)
        ]
        if len(rates) != 1 or rates[0] is None or not 0 <= rates[0] < np.inf:
            raise ValueError(
                f"The rating table {path} needs exactly one {BASE_RATE}, which is not negative."
            )
        entries = df.filter(
            ~is_base & ~trim("factor_name").isin("", LEVEL_KEYS[0])
        ).fillna("", "level_name")
        relativities = entries.withColumn(
            "relativity", col("relativity").try_cast("double")
        )
        n_valid = count_if(is_finite("relativity") & (col("relativity") >= 0))
        checks = relativities.groupBy(*LEVEL_KEYS).agg(
            ((n_valid == 1) & (count("*") == 1)).alias("is_sound")
        )
        if invalid := checks.filter("NOT is_sound").first():
            raise ValueError(
                f"In {path}, the level {invalid[:2]} needs exactly one relativity, which is not negative."
            )
        return cls(
            rates[0],
            sorted(relativities.agg(collect_set("factor_name")).first()[0]),
            relativities,
        )


def level_totals(
    df: DataFrame, factors: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` by ``factor_name`` and ``level_name``."""
    labelled = df.select(
        *measures, *(category_label(quoted(name)).alias(name) for name in factors)
    )
    unpivoted = labelled.unpivot(list(measures), None, *LEVEL_KEYS)
    return unpivoted.groupBy(*LEVEL_KEYS).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def _fit_relativities_locally(cells: pa.Table, factors: Sequence[str]) -> pa.Table:
    encoded = [cells[name].combine_chunks().dictionary_encode() for name in factors]
    codes = [to_numbers(levels.indices) for levels in encoded]
    losses = [np.bincount(idx, to_numbers(cells["loss"])) for idx in codes]
    relativities = [(loss > 0).astype(float) for loss in losses]
    prices = math.prod(
        (initial[idx] for initial, idx in zip(relativities, codes)),
        start=to_numbers(cells["exposure"]),
    )
    for _ in range(MAX_PASSES):
        converged = True
        for idx, loss, relativity in zip(codes, losses, relativities):
            predicted = np.bincount(idx, prices)
            if (
                abs(predicted - loss) > RELATIVE_TOLERANCE * loss + ABSOLUTE_TOLERANCE
            ).any():
                scale = np.divide(
                    loss, predicted, out=np.zeros(len(loss)), where=loss > 0
                )
                converged = False
                relativity *= scale
                prices *= scale[idx]
        if converged:
            names = np.repeat(factors, list(map(len, losses)))
            levels = pa.concat_arrays([levels.dictionary for levels in encoded])
            return pa.table(
                [names, levels, np.concatenate(relativities)],
                [*LEVEL_KEYS, "relativity"],
            )
    raise NotConverged(f"The tariff has not settled after {MAX_PASSES} passes.")


def _fit_relativities_distributed(
    cells: DataFrame, factors: Sequence[str]
) -> DataFrame:
    losses = materialize_with_size_stats(level_totals(cells, factors, ["loss"]))
    relativities = losses.selectExpr(*LEVEL_KEYS, "double(loss > 0) AS relativity")
    exceeds_tolerance = (
        f"abs(price - loss) > {RELATIVE_TOLERANCE} * loss + {ABSOLUTE_TOLERANCE}"
    )
    for step in range(MAX_PASSES):
        totals = level_totals(
            Tariff(1.0, factors, relativities).priced(cells), factors, ["loss", "price"]
        )
        levels = materialize_with_size_stats(totals.join(relativities, LEVEL_KEYS))
        if levels.filter(exceeds_tolerance).isEmpty():
            return relativities
        rescaled = expr("if(loss > 0, relativity * loss / price, 0D)")
        updated = when(
            col("factor_name") == factors[step % len(factors)], rescaled
        ).otherwise(col("relativity"))
        relativities = levels.select(*LEVEL_KEYS, updated.alias("relativity"))
    raise NotConverged(f"The tariff has not settled after {MAX_PASSES} steps.")


def fit_tariff(
    policies: DataFrame, factors: Sequence[str], cells_per_task: int = CELLS_PER_TASK
) -> Tariff:
    """Fit a tariff whose total price matches total ``loss`` for each level. Policies must have positive ``exposure``.

    Levels with no loss get relativity 0. Within each factor, the remaining level with the most policies is the base
    level and gets relativity 1.
    """
    grouped = policies.groupBy(
        *(category_label(quoted(name)).alias(name) for name in factors)
    )
    sums = (F.sum(name).cast("double").alias(name) for name in ("exposure", "loss"))
    cells = materialize_with_size_stats(
        grouped.agg(count("*").alias("policies"), *sums)
    )
    if cells.count() <= cells_per_task:
        schema = "factor_name string, level_name string, relativity double"
        raw = materialize_with_size_stats(
            cells.groupBy().applyInArrow(
                lambda table: _fit_relativities_locally(table, factors), schema
            )
        )
    else:
        raw = _fit_relativities_distributed(cells, factors)
    with_counts = raw.filter("relativity > 0").join(
        level_totals(cells, factors, ["policies"]), LEVEL_KEYS
    )
    base_levels = first_per_group(
        with_counts, ["factor_name"], [desc("policies"), "level_name"]
    )
    base_relativities = dict(base_levels.select("factor_name", "relativity").collect())
    base_relativity = coalesce(
        constant(base_relativities, "map<string,double>")[col("factor_name")], lit(1.0)
    )
    base_rate = math.prod(base_relativities.values()) if base_relativities else 0.0
    return Tariff(
        base_rate,
        factors,
        raw.withColumn("relativity", col("relativity") / base_relativity),
    )
