"""Row-wise model scoring, individual conditional expectation curves and permutation importance."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    get,
    lag,
    last,
    lit,
    pandas_udf,
    sequence,
    struct,
    when,
)

from foresift.functions import constant, quoted
from foresift.functions.draws import random_bits, uniform_below
from foresift.operators.skew import shuffle_partitions
from foresift.sources.tables import require_columns


class RowModel(Protocol):
    """Interface for models that score each row independently."""

    @property
    def inputs(self) -> Sequence[str]:
        """Names of the model's input columns."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the model's output columns to every row, replacing any that already exist."""


@dataclass(frozen=True)
class FormulaModel:
    """A model defined by column expressions, which Spark compiles into the scan."""

    inputs: Sequence[str]
    outputs: Callable[[], Mapping[str, Column]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the columns defined by ``outputs``."""
        return df.withColumns(dict(self.outputs()))


@dataclass(frozen=True)
class PandasModel:
    """A model whose ``predict`` takes a pandas DataFrame and returns one number per row. Runs on Arrow batches."""

    inputs: Sequence[str]
    predict: Callable[[pd.DataFrame], Sequence[float]]
    name: str = "score"

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the prediction as column ``name``."""
        predict = self.predict

        @pandas_udf("double")
        def predict_udf(batch: pd.DataFrame) -> pd.Series:
            return pd.Series(predict(batch), dtype="float64")

        return df.withColumn(self.name, predict_udf(struct(*map(quoted, self.inputs))))


def score_rows(df: DataFrame, model: RowModel) -> DataFrame:
    """Validate that ``df`` has the model's input columns, then add the model's outputs."""
    require_columns(df, model.inputs, "The table to score")
    return model.transform(df)


def conditional_curves(
    df: DataFrame, model: RowModel, output: str, feature: str, levels: Sequence
) -> DataFrame:
    """Compute individual conditional expectation (ICE) curves by scoring every row at each level of ``feature``.

    In the result, ``feature`` holds the level and ``centered`` is ``output`` minus the row's output at the lowest level.
    """
    typed_levels = lit(sorted(levels)).cast(
        f"array<{df.schema[feature].dataType.simpleString()}>"
    )
    baseline = score_rows(
        df.withColumn(feature, get(typed_levels, 0)), model
    ).withColumnRenamed(output, "_anchor")
    curves = score_rows(baseline.withColumn(feature, explode(typed_levels)), model)
    return curves.withColumn("centered", col(output) - col("_anchor")).drop("_anchor")


def permutation_impacts(
    df: DataFrame, id_cols: Sequence[str], model: RowModel, loss: Column, repeats: int
) -> DataFrame:
    """Compute permutation importance per ``repeat`` and ``feature``, with the increase in mean ``loss`` as ``impact``.

    ``loss`` is an expression over the columns of ``df`` and the model's outputs. Each repeat randomly partitions and
    orders the rows, and each row takes its permuted values from the previous row in its window, wrapping around. This
    lets a single shuffle serve all features.
    """
    inputs = struct(*map(quoted, model.inputs))
    repeated = df.withColumn("repeat", explode(sequence(lit(1), lit(repeats))))
    window = Window.partitionBy(
        "repeat", uniform_below(shuffle_partitions(df), 0, "chain", "repeat", *id_cols)
    )
    window = window.orderBy(random_bits(0, "place", "repeat", *id_cols))
    last_inputs = last(inputs).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    paired = repeated.withColumn(
        "_donor", coalesce(lag(inputs).over(window), last_inputs)
    )
    trials = score_rows(paired, model).select(
        *map(quoted, paired.columns), loss.alias("_loss")
    )
    trials = trials.withColumn(
        "_feature", explode(constant(list(model.inputs), "array<string>"))
    )
    permuted_inputs = {
        name: when(col("_feature") == name, col("_donor")[name]).otherwise(
            col(quoted(name))
        )
        for name in model.inputs
    }
    permuted_scores = score_rows(trials.withColumns(permuted_inputs), model)
    return permuted_scores.groupBy("repeat", col("_feature").alias("feature")).agg(
        avg(loss - col("_loss")).alias("impact")
    )
