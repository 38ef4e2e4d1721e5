"""Deterministic samples, folds and time-based backtests. Results are independent of input order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, lit, sequence, when

from foresift.functions import ColumnOrName
from foresift.functions.draws import random_bits, uniform, uniform_below
from foresift.operators.ordered import row_numbers

HOLDOUT = 0


def in_sample(id_cols: Sequence[ColumnOrName], fraction: float, seed: int) -> Column:
    """Return a predicate that selects a random ``fraction`` of rows."""
    return uniform(seed, "sample", *id_cols) < fraction


def sample_rows(df: DataFrame, id_cols: Sequence[str], n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` random rows, or return all rows if there are fewer."""
    shuffled = df.withColumn("_draw", random_bits(seed, "sample", *id_cols))
    return (
        row_numbers(shuffled, [], ["_draw", *id_cols], "_place")
        .filter(col("_place") <= n)
        .drop("_draw", "_place")
    )


def group_fold(
    group_cols: Sequence[ColumnOrName], folds: int, holdout: float, seed: int
) -> Column:
    """Assign a ``holdout`` fraction of groups to fold 0 and the rest to random folds numbered from 1.

    Pass a row ID in ``group_cols`` for ordinary random folds.
    """
    fold = uniform_below(folds, seed, "group fold", *group_cols) + 1
    return (
        when(uniform(seed, "group holdout", *group_cols) < holdout, HOLDOUT)
        .otherwise(fold)
        .cast("int")
    )


def with_stratified_fold(
    df: DataFrame,
    id_cols: Sequence[str],
    strata: Sequence[str],
    folds: int,
    holdout: float,
    seed: int,
    name: str,
) -> DataFrame:
    """Shuffle each stratum, assigning a ``holdout`` fraction to fold 0 and the rest round-robin to folds from 1."""
    shuffled = df.withColumn("_draw", random_bits(seed, "stratified fold", *id_cols))
    numbered = row_numbers(
        shuffled, strata, ["_draw", *id_cols], "_place", size="_rows"
    )
    is_holdout = col("_place") <= F.round(col("_rows") * holdout)
    fold = when(is_holdout, HOLDOUT).otherwise(col("_place") % folds + 1).cast("int")
    return numbered.select(*df.columns, fold.alias(name))


def backtest_sets(
    df: DataFrame,
    date_col: str,
    n_backtests: int,
    validation_days: int,
    gap_days: int = 0,
) -> DataFrame:
    """Replicate each row for every ``fold`` that uses it, with ``set_name`` set to 'train' or 'validation'.

    Fold 0, the holdout, validates on the table's last ``validation_days``, and each backtest moves that window back
    one period. Training ends ``gap_days`` before validation starts.
    """
    with_folds = df.withColumn("_last", df.agg(F.max(date_col)).scalar())
    with_folds = with_folds.withColumn(
        "fold", explode(sequence(lit(0), lit(n_backtests)))
    )
    days_before_end = datediff("_last", date_col) - col("fold") * validation_days
    set_name = when(days_before_end.between(0, validation_days - 1), "validation")
    set_name = set_name.when(days_before_end >= validation_days + gap_days, "train")
    return with_folds.select("fold", *df.columns, set_name.alias("set_name")).filter(
        "set_name IS NOT NULL"
    )
