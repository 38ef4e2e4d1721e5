"""Joint ridge regression on numeric and categorical features, by backfitting over per-level effect tables.

The result is equivalent to a fit on one-hot encoded levels, so each level's effect is adjusted for correlated inputs.
Categorical features join the numeric ones in a small dense system, in order of increasing cardinality, until its level
limit is reached. The remaining features may have any cardinality, and each stores its effects in a table.

Each step is one pass over the rows. It updates one table, treating the others as a fixed offset, with an exact Newton
step for its levels and the dense system jointly: each row has one level, so the levels can be eliminated independently
(a Schur complement) and recovered by back-substitution. With at most one table this is plain Newton's method. With
more, steps are over-relaxed (Young, 1954), which matters for nested categories, such as postcodes within towns.
"""

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from foresift.functions import constant
from foresift.functions.arrays import dot, vector_sum
from foresift.functions.numeric import sum_columns
from foresift.models import NotConverged
from foresift.models.grouped import cross_products
from foresift.operators.batches import from_matrix, to_matrix, to_numbers
from foresift.operators.skew import HotKeys, find_hot_keys, salted_join
from foresift.sources.tables import create_local_dataframe
from foresift.sources.workspace import materialize_with_size_stats

logger = logging.getLogger(__name__)

DENSE_LEVELS = 256
# Convergence threshold and per-step cap for the largest update to any effect, both on the link scale.
TOLERANCE, LONGEST_STEP = 1e-3, 3.0
MAX_SWEEPS = 100
_SUMS_SCHEMA = "slot int, level string, effect double, sums array<double>"

# Maps the labels and the linear predictor to each row's loss, negative gradient and second derivative.
Family = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _binomial(labels: np.ndarray, predictor: np.ndarray) -> tuple:
    log_normaliser = np.logaddexp(0, predictor)
    probs = np.exp(predictor - log_normaliser)
    return (
        log_normaliser - labels * predictor,
        labels - probs,
        probs * np.exp(-log_normaliser),
    )


def _poisson(labels: np.ndarray, predictor: np.ndarray) -> tuple:
    means = np.exp(predictor)
    return means - labels * predictor, labels - means, means


def _gamma(labels: np.ndarray, predictor: np.ndarray) -> tuple:
    ratios = labels * np.exp(-predictor)
    return ratios + predictor, ratios - 1, ratios


FAMILIES: dict[str, Family] = {
    "binomial": _binomial,
    "poisson": _poisson,
    "gamma": _gamma,
}


def _newton_sums(
    family: Family,
    weights: np.ndarray,
    listed: Mapping[str, list[str]],
    in_turn: str | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of the Hessian row and negative gradient per dense ``slot`` and per ``level`` of ``in_turn``.

    One extra slot holds the loss in the gradient position.
    """

    def build_batch(sums: np.ndarray, **columns) -> pa.RecordBatch:
        optional_types = {
            "slot": pa.int32(),
            "level": pa.string(),
            "effect": pa.float64(),
        }
        nulls = {
            name: pa.nulls(len(sums), dtype) for name, dtype in optional_types.items()
        }
        return pa.record_batch({**nulls, **columns, "sums": from_matrix(sums)})

    dense_sums = np.zeros((len(weights) + 1, len(weights) + 1))
    for batch in batches:
        codes = {
            name: to_numbers(pc.index_in(batch[name], pa.array(levels)))
            for name, levels in listed.items()
        }
        design = np.hstack(
            [
                to_matrix(batch["x"]),
                *(np.eye(len(listed[name]))[codes[name]] for name in listed),
            ]
        )
        predictor = design @ weights + to_numbers(batch["offset"])
        loss, neg_grad, hessian = to_numbers(batch["weight"]) * np.array(
            family(to_numbers(batch["label"]), predictor)
        )
        terms = np.column_stack([design * hessian[:, None], neg_grad])
        dense_sums[:-1] += design.T @ terms
        dense_sums[-1, -1] += loss.sum()
        if in_turn:
            levels = batch[in_turn].dictionary_encode()
            order = np.argsort(to_numbers(levels.indices))
            level_starts = np.searchsorted(
                to_numbers(levels.indices)[order], np.arange(len(levels.dictionary))
            )
            effects = batch["effect"].take(order[level_starts])
            yield build_batch(
                np.add.reduceat(terms[order], level_starts),
                level=levels.dictionary,
                effect=effects,
            )
    yield build_batch(dense_sums, slot=np.arange(len(dense_sums), dtype=np.int32))


@dataclass(frozen=True)
class _Estimate:
    """The current dense ``weights``, the ``tables`` of ``level`` and ``effect``, and their sums of ``squares``."""

    weights: np.ndarray
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    squares: Mapping[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class _Step:
    """A Newton step: its starting penalised ``loss`` and ``largest`` update. ``taken`` applies it at any step size."""

    loss: float
    largest: float
    taken: Callable[[float], _Estimate]


@dataclass(frozen=True)
class _Problem:
    rows: DataFrame
    family: Family
    penalty: float
    listed: Mapping[str, list[str]]
    tabled: Mapping[str, HotKeys]

    def solve(self, estimate: _Estimate) -> _Estimate:
        blocks = list(self.tabled) or [None]
        deltas = []
        last_step = None
        step_size = 1.0
        relaxation = 1.0
        for _ in range(MAX_SWEEPS * len(blocks)):
            step = self.step(estimate, blocks[len(deltas) % len(blocks)])
            if last_step and not step.loss <= last_step.loss + 1e-12 * abs(
                last_step.loss
            ):
                step_size /= 2
            else:
                deltas.append(step.largest)
                sweeps = [
                    max(deltas[i - len(blocks) : i])
                    for i in range(len(blocks), len(deltas) + 1, len(blocks))
                ]
                if sweeps and max(deltas[-len(blocks) :]) <= TOLERANCE:
                    logger.info(
                        "Fitted %d level tables in %d steps",
                        len(self.tabled),
                        len(deltas),
                    )
                    return step.taken(1.0)
                if len(blocks) > 1 and len(deltas) % (3 * len(blocks)) == 0:
                    relaxation = _tune_relaxation(relaxation, sweeps[-1] / sweeps[-2])
                last_step = step
                step_size = min(relaxation, LONGEST_STEP / max(step.largest, TOLERANCE))
            estimate = last_step.taken(step_size)
        raise NotConverged(f"The effects have not settled after {MAX_SWEEPS} sweeps.")

    def sums(self, estimate: _Estimate, in_turn: str | None) -> DataFrame:
        df = self.rows
        effects = {name: col(f"{name}_effect") for name in estimate.tables}
        for name, table in estimate.tables.items():
            df = salted_join(
                df, table.toDF(name, f"{name}_effect"), [name], hot=self.tabled[name]
            )
        active = (
            [in_turn, effects.get(in_turn, lit(0.0)).alias("effect")] if in_turn else []
        )
        input_df = df.select(
            "label",
            "weight",
            "x",
            *self.listed,
            sum_columns(effects.values()).alias("offset"),
            *active,
        )
        compute_partial_sums = partial(
            _newton_sums, self.family, estimate.weights, self.listed, in_turn
        )
        grouped = input_df.mapInArrow(compute_partial_sums, _SUMS_SCHEMA).groupBy(
            "slot", "level"
        )
        return grouped.agg(
            F.max("effect").alias("effect"), vector_sum("sums").alias("sums")
        )

    def step(self, estimate: _Estimate, in_turn: str | None) -> _Step:
        weights = estimate.weights
        n_weights = len(estimate.weights)
        sums_df = (
            materialize_with_size_stats(self.sums(estimate, in_turn))
            if in_turn
            else self.sums(estimate, None)
        )
        dense_sums = to_matrix(
            sums_df.filter("slot IS NOT NULL").toArrow().sort_by("slot")["sums"]
        )
        ridge = self.penalty * (np.arange(n_weights) > 0)
        loss = (
            dense_sums[-1, -1]
            + (ridge @ weights**2 + self.penalty * sum(estimate.squares.values())) / 2
        )
        system = dense_sums[:-1] + np.column_stack([np.diag(ridge), -ridge * weights])
        if not in_turn:
            update = np.linalg.solve(system[:, :-1], system[:, -1])
            return _Step(
                loss,
                np.abs(update).max(),
                lambda step_size: _Estimate(weights + step_size * update),
            )

        # The first entry of x is 1, so a level's first sum is its diagonal Hessian entry.
        levels_df = sums_df.filter("slot IS NULL").selectExpr(
            "level",
            "effect",
            f"array_append(slice(sums, 1, {n_weights}), sums[{n_weights}] - {self.penalty}D * effect) AS sums",
            f"sums[0] + {self.penalty}D AS curvature",
        )
        [products] = cross_products(levels_df, [], "sums", 1 / col("curvature")).first()
        system -= np.reshape(products, (n_weights + 2, -1))[1:-1, 1:]
        update = np.linalg.solve(system[:, :-1], system[:, -1])
        level_update = dot(
            "sums", constant([*(-update).tolist(), 1.0], "array<double>")
        ) / col("curvature")
        updates_df = materialize_with_size_stats(
            levels_df.select("level", "effect", level_update.alias("move"))
        )
        agg_exprs = (
            "max(abs(move))",
            "sum(move * move)",
            "2 * sum(move * effect)",
            "sum(effect * effect)",
        )
        max_level_update, *sum_squares_poly = updates_df.selectExpr(*agg_exprs).first()

        def apply_step(step_size: float) -> _Estimate:
            effects_df = updates_df.selectExpr(
                "level", f"effect + {step_size}D * move AS effect"
            )
            return _Estimate(
                weights + step_size * update,
                {**estimate.tables, in_turn: effects_df},
                {**estimate.squares, in_turn: np.polyval(sum_squares_poly, step_size)},
            )

        return _Step(loss, max(max_level_update, np.abs(update).max()), apply_step)


def _tune_relaxation(relaxation: float, rate: float) -> float:
    """Estimate the optimal over-relaxation factor from the per-sweep convergence ``rate`` under the current factor."""
    if not relaxation - 1 < rate < 1:
        return relaxation
    spectral_radius_sq = (rate + relaxation - 1) ** 2 / (rate * relaxation**2)
    return min(2 / (1 + math.sqrt(max(1 - spectral_radius_sq, 0))), 1.85)


def fit_effects(
    rows: DataFrame,
    categories: Sequence[str],
    family: str,
    penalty: float,
    start: Sequence[float],
    dense_levels: int = DENSE_LEVELS,
) -> tuple[np.ndarray, DataFrame | None]:
    """Return the fitted weights of ``x`` and a table of row ``share`` and ``effect`` per ``feature`` and ``level``.

    ``rows`` must be materialized and have a ``label``, a positive ``weight``, a numeric vector ``x`` whose first entry
    is 1, and the ``categories`` as non-null strings. The positive ``penalty`` applies to all but the intercept, and
    ``start`` holds the initial weights. Each category's effects are centred to mean 0 over the rows. At most
    ``dense_levels`` levels are collected to the driver; this limit affects only the number of passes.
    """
    if not categories:
        return (
            _Problem(rows, FAMILIES[family], penalty, {}, {})
            .solve(_Estimate(np.array(start)))
            .weights,
            None,
        )
    unpivoted_df = rows.unpivot([], list(categories), "feature", "level")
    counts_df = materialize_with_size_stats(
        unpivoted_df.groupBy("feature", "level").agg(count("*").alias("n"))
    )
    stats = sorted(
        counts_df.groupBy("feature").agg(count("*"), F.sum("n")).collect(),
        key=lambda r: (r[1], r[0]),
    )
    dense_cols = [
        name
        for (name, *_), total in zip(stats, accumulate(r[1] for r in stats))
        if total <= dense_levels
    ]
    slots = sorted(
        counts_df.filter(col("feature").isin(dense_cols))
        .select("feature", "level")
        .collect()
    )
    one_hot_levels = {
        name: [level for feature, level in slots if feature == name]
        for name in sorted(dense_cols)
    }
    sparse_cols = [name for name in categories if name not in one_hot_levels]
    hot_keys = (
        dict(zip(sparse_cols, find_hot_keys(rows, *([name] for name in sparse_cols))))
        if sparse_cols
        else {}
    )

    problem = _Problem(rows, FAMILIES[family], penalty, one_hot_levels, hot_keys)
    fitted = problem.solve(_Estimate(np.append(start, np.zeros(len(slots)))))
    weights, dense_effects = np.split(fitted.weights, [len(start)])
    dense_rows = [
        (*slot, effect) for slot, effect in zip(slots, dense_effects.tolist())
    ]
    effects_df = reduce(
        DataFrame.union,
        (
            table.select(lit(name), "level", "effect")
            for name, table in fitted.tables.items()
        ),
        create_local_dataframe(
            rows.sparkSession, dense_rows, "feature string, level string, effect double"
        ),
    )
    shares_df = counts_df.select(
        "feature", "level", (col("n") / stats[0][2]).alias("share")
    )
    levels_df = materialize_with_size_stats(
        shares_df.join(effects_df, ["feature", "level"])
    )
    mean_effects = dict(
        levels_df.groupBy("feature").agg(expr("sum(share * effect)")).collect()
    )
    weights[0] += sum(mean_effects.values())
    centred_effect = (
        col("effect") - constant(mean_effects, "map<string,double>")[col("feature")]
    )
    return weights, levels_df.withColumn("effect", centred_effect)
