"""Multi-objective optimisation of model inputs, run for any number of groups in parallel.

Models are treated as black boxes. Each generation of trials is one DataFrame, scored by every model. A new trial
samples its own objective weights, applies crossover to the two best previous trials in its group under those weights,
and mutates some inputs. Varying the weights spreads the trials along the Pareto front (Zhang and Li, 2007).
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    floor,
    least,
    lit,
    log,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from foresift.functions import quoted
from foresift.functions.arrays import dot
from foresift.functions.draws import standard_normal, uniform
from foresift.functions.numeric import INFINITY, clip, finite_or_default
from foresift.operators.scoring import RowModel, score_rows
from foresift.operators.skew import null_safe_join
from foresift.sources.tables import save_table
from foresift.sources.workspace import materialize_with_size_stats

GOALS = {"minimize": lambda score: score, "maximize": lambda score: -score}
GENERATIONS = 5
# Per-input mutation probability, and the mutation's standard deviation as a fraction of the input's range.
MUTATION_RATE, MUTATION_SIZE = 0.4, 0.35


@dataclass(frozen=True)
class Objective:
    """An optimisation objective: a model whose ``score`` is reported in the column ``name``.

    ``goal`` is a key of ``GOALS`` or a function mapping the score to a cost to minimise. A higher ``weight`` biases the
    search towards this objective but does not affect the Pareto dominance check.
    """

    name: str
    model: RowModel
    goal: str | Callable[[Column], Column] = "minimize"
    weight: float = 1.0

    def cost(self) -> Column:
        """Return the cost to minimise. Null and non-finite values become infinity, so they rank last."""
        goal = GOALS[self.goal] if isinstance(self.goal, str) else self.goal
        return finite_or_default(goal(col(quoted(self.name))).cast("double"), INFINITY)


@dataclass(frozen=True)
class Range:
    """Values from ``low`` to at most ``high`` in ``step`` increments. Bounds default to the group's min and max."""

    low: float | None = None
    high: float | None = None
    step: float = 0.01


def _build_search_spaces(
    df: DataFrame,
    keys: Sequence[str],
    fixed_inputs: Sequence[str],
    ranges: Mapping[str, Range],
) -> DataFrame:
    def resolve_bounds(side: str, agg_func: Callable[[Column], Column]) -> Column:
        bounds = (
            coalesce(
                lit(getattr(spec, side)), agg_func(finite_or_default(quoted(name)))
            )
            for name, spec in ranges.items()
        )
        return array(*bounds).cast("array<double>").alias(f"_{side}")

    means = (avg(finite_or_default(quoted(name))).alias(name) for name in fixed_inputs)
    return materialize_with_size_stats(
        df.groupBy(*keys).agg(
            resolve_bounds("low", F.min), resolve_bounds("high", F.max), *means
        )
    )


def _collect_parent_trials(
    trials: DataFrame, keys: Sequence[str], objectives: Sequence[Objective]
) -> DataFrame:
    """Collect each group's trials into ``_earlier``, with ``_scales`` that normalise each cost range to its weight."""
    costs = [finite_or_default(col("_costs")[i]) for i in range(len(objectives))]
    scales = (
        try_divide(lit(obj.weight), F.max(cost) - F.min(cost))
        for obj, cost in zip(objectives, costs)
    )
    return trials.groupBy(*keys).agg(
        collect_list(struct("_costs", "_shares")).alias("_earlier"),
        array(*(coalesce(scale, lit(1.0)) for scale in scales)).alias("_scales"),
    )


def _generate_offspring(
    new_trials: DataFrame, n_inputs: int, seed: int, id_cols: Sequence[str]
) -> DataFrame:
    def sample_weight(scale: Column, i: Column) -> Column:
        return -scale * log(1 - uniform(seed, "weighting", *id_cols, i))

    def crossover_and_mutate(i: int) -> Column:
        parent = col("_ranked")[
            (uniform(seed, f"parent {i}", *id_cols) * size("_ranked")).cast("int")
        ]
        should_mutate = uniform(seed, f"mutates {i}", *id_cols) < MUTATION_RATE
        shift = when(
            should_mutate, MUTATION_SIZE * standard_normal(seed, f"shift {i}", *id_cols)
        ).otherwise(0.0)
        return clip(parent["_shares"][i] + shift, 0.0, 1.0)

    scalarized = transform(
        "_earlier",
        lambda trial: trial.withField("_costs", dot(trial["_costs"], "_weighting")),
    )
    weighted = new_trials.withColumn(
        "_weighting", explode(array(transform("_scales", sample_weight)))
    )
    ranked = weighted.withColumn("_ranked", F.slice(sort_array(scalarized), 1, 2))
    return ranked.withColumn(
        "_shares", array(*map(crossover_and_mutate, range(n_inputs)))
    )


def search_trade_offs(
    df: DataFrame,
    objectives: Sequence[Objective],
    ranges: Mapping[str, Range],
    output_dir: str,
    trials: int = 100,
    keys: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Return one row per group and ``trial`` with the inputs in ``ranges``, the objective scores and ``is_pareto``.

    All other model inputs are fixed at the group mean. A trial is Pareto-optimal unless another trial in its group is
    at least as good on every objective and strictly better on one. Writes two tables to ``output_dir``: all trials and
    the Pareto-optimal subset.
    """
    if not (
        2 <= len(objectives) <= 30
        and ranges
        and trials > 0
        and all(obj.weight > 0 for obj in objectives)
    ):
        raise ValueError(
            "A search needs 2 to 30 objectives of positive weight, an input to search, and a trial."
        )
    fixed_inputs = sorted(
        {name for obj in objectives for name in obj.model.inputs} - {*ranges, *keys}
    )
    group_cols = ["_all", *keys]
    output_cols = [
        *keys,
        "trial",
        *map(quoted, [*ranges, *(obj.name for obj in objectives)]),
    ]
    search_spaces = _build_search_spaces(
        df.withColumn("_all", lit(0)), group_cols, fixed_inputs, ranges
    )
    id_cols = [*keys, "trial"]

    def decode_input(i: int, step: float) -> Column:
        low, high = col("_low")[i], col("_high")[i]
        return least(
            low + step * F.round(col("_shares")[i] * floor((high - low) / step + 1e-9)),
            high,
        )

    generations = []
    population_size = -(-trials // GENERATIONS)
    for start in range(1, trials + 1, population_size):
        trial_ids = explode(
            sequence(lit(start), lit(min(start + population_size - 1, trials)))
        )
        if generations:
            parents = _collect_parent_trials(
                reduce(DataFrame.union, generations), group_cols, objectives
            )
            new_trials = null_safe_join(search_spaces, parents, group_cols).withColumn(
                "trial", trial_ids
            )
            new_trials = _generate_offspring(new_trials, len(ranges), seed, id_cols)
        else:
            # Optima often lie on a range boundary, so a third of the initial samples are clipped to the bounds.
            samples = (
                clip(1.5 * uniform(seed, f"start {name}", *id_cols) - 0.25, 0.0, 1.0)
                for name in ranges
            )
            new_trials = search_spaces.withColumn("trial", trial_ids).withColumn(
                "_shares", array(*samples)
            )
        scored = new_trials.withColumns(
            {
                name: decode_input(i, spec.step)
                for i, (name, spec) in enumerate(ranges.items())
            }
        )
        for obj in objectives:
            scored = score_rows(scored, obj.model).withColumnRenamed("score", obj.name)
        costs = array(*(obj.cost() for obj in objectives)).alias("_costs")
        generations.append(
            materialize_with_size_stats(
                scored.select("_all", *output_cols, "_shares", costs)
            )
        )

    def is_dominated_by(other: Column) -> Column:
        return (other != col("_costs")) & ~array_contains(
            zip_with(other, "_costs", lambda a, b: a > b), True
        )

    group_costs = collect_list("_costs").over(Window.partitionBy(*group_cols))
    all_trials = reduce(DataFrame.union, generations).withColumn("_rivals", group_costs)
    result = save_table(
        all_trials.select(
            *output_cols, (~exists("_rivals", is_dominated_by)).alias("is_pareto")
        ),
        f"{output_dir}/trials",
    )
    save_table(result.filter("is_pareto"), f"{output_dir}/pareto_trials")
    return result
