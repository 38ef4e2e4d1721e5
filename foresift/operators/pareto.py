"""Pareto front (skyline) computation: find the non-dominated rows across multiple objectives."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull

from foresift.functions.numeric import all_finite
from foresift.operators.batches import from_matrix, to_matrix, to_numbers
from foresift.operators.neighbors import with_tile
from foresift.operators.skew import salted_join
from foresift.sources.tables import spread
from foresift.sources.workspace import materialize_with_size_stats

POINTS_PER_CELL = 50_000
MAX_DIRECT_COMPARISONS = 20_000


def _is_weakly_dominated(points: np.ndarray, rivals: np.ndarray) -> np.ndarray:
    """Return a mask of the points for which some point in ``rivals`` is less than or equal in every dimension.

    Splitting the points recursively lets each half skip the rivals that cannot dominate it.
    """
    rivals = rivals[(rivals <= points.max(axis=0, initial=-np.inf)).all(axis=1)]
    if len(points) == 1 or len(points) * len(rivals) <= MAX_DIRECT_COMPARISONS:
        return (rivals <= points[:, None]).all(axis=2).any(axis=1)
    exceeds_min = rivals > points.min(axis=0)
    if not exceeds_min.any(axis=1).all():
        return np.ones(len(points), dtype=bool)
    is_dominated = np.empty(len(points), dtype=bool)
    for indices in np.array_split(
        np.argsort(points[:, exceeds_min.sum(axis=0).argmax()]), 2
    ):
        is_dominated[indices] = _is_weakly_dominated(points[indices], rivals)
    return is_dominated


def _find_non_dominated(points: np.ndarray) -> np.ndarray:
    """Return the non-dominated points.

    The input must be distinct and lexicographically sorted, so that a point can only be dominated by an earlier one.
    """
    if len(points) ** 2 <= MAX_DIRECT_COMPARISONS:
        return points[(points <= points[:, None]).all(axis=2).sum(axis=1) == 1]
    left_front, right_front = map(_find_non_dominated, np.array_split(points, 2))
    return np.vstack(
        [left_front, right_front[~_is_weakly_dominated(right_front, left_front)]]
    )


def _prune_dominated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "point": from_matrix(
                    _find_non_dominated(np.unique(to_matrix(batch["point"]), axis=0))
                )
            }
        )


def _compute_cell_front(cell: pa.Table) -> pa.Table:
    front = _find_non_dominated(np.unique(to_matrix(cell["point"]), axis=0))
    return pa.table(
        {"cell": cell["cell"].slice(0, len(front)), "point": from_matrix(front)}
    )


def _find_dominated_points(points: pa.Table, rivals: pa.Table) -> pa.Table:
    if not (len(points) and len(rivals)):
        return pa.table({})
    return points.select(["point"]).filter(
        _is_weakly_dominated(to_matrix(points["point"]), to_matrix(rivals["point"]))
    )


def find_competing_cells(fronts: DataFrame, n_dimensions: int) -> DataFrame:
    """Pair each ``cell`` with every ``rival`` cell that may dominate its points, based on their bounding boxes.

    Each pair includes the cell's ``worst`` corner and the rival's ``best`` corner. A fully dominated cell is flagged as
    ``lost``, appears once with a null ``rival``, and is never listed as another cell's rival.
    """
    corners = (
        array(*(aggregate(col("point")[axis]) for axis in range(n_dimensions))).alias(
            name
        )
        for name, aggregate in (("best", F.min), ("worst", F.max))
    )
    bounds = materialize_with_size_stats(fronts.groupBy("cell").agg(*corners))
    # Safe to collect to the driver because the tiling limits the number of bounding boxes.
    bounds_table = bounds.toArrow()
    broadcast_bounds = fronts.sparkSession.sparkContext.broadcast(
        (to_numbers(bounds_table[0]), *map(to_matrix, bounds_table.columns[1:]))
    )

    def compare_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, min_corners, max_corners = broadcast_bounds.value
        for batch in batches:
            for cell, min_corner, max_corner in zip(
                to_numbers(batch[0]), *map(to_matrix, batch.columns[1:])
            ):
                is_dominated = (
                    (max_corners <= min_corner).all(axis=1) & (cells != cell)
                ).any()
                rivals = (
                    [None]
                    if is_dominated
                    else cells[
                        (min_corners <= max_corner).all(axis=1) & (cells != cell)
                    ]
                )
                yield pa.record_batch(
                    {
                        "cell": np.full(len(rivals), cell),
                        "rival": pa.array(rivals, pa.int64()),
                    }
                )

    pairs = materialize_with_size_stats(
        spread(bounds).mapInArrow(compare_bounds, "cell long, rival long")
    )
    pruned_pairs = pairs.join(
        pairs.filter("rival IS NULL").selectExpr("cell AS rival"), "rival", "left_anti"
    )
    pairs_with_bounds = pruned_pairs.join(
        bounds.selectExpr("cell AS rival", "best"), "rival", "left"
    )
    pairs_with_bounds = pairs_with_bounds.join(bounds.select("cell", "worst"), "cell")
    return materialize_with_size_stats(
        pairs_with_bounds.withColumn("lost", isnull("rival"))
    )


def _merge_cell_fronts(fronts: DataFrame, n_dimensions: int) -> DataFrame:
    """Merge per-cell fronts into the global front, filtering by bounding box to shuffle fewer points."""
    cell_pairs = find_competing_cells(fronts, n_dimensions)
    points = fronts.join(cell_pairs, "cell").filter(
        "forall(zip_with(best, point, (a, b) -> a <= b), holds -> holds)"
    )
    rivals = fronts.toDF("rival", "point").join(
        cell_pairs.toDF(*cell_pairs.columns), "rival"
    )
    rivals = rivals.filter(
        "forall(zip_with(point, worst, (a, b) -> a <= b), holds -> holds)"
    )
    grouped_sides = (
        df.select("cell", "rival", "point").groupBy("cell", "rival")
        for df in (points, rivals)
    )
    dominated = GroupedData.cogroup(*grouped_sides).applyInArrow(
        _find_dominated_points, "point array<double>"
    )
    return fronts.join(cell_pairs.filter("lost"), "cell", "left_anti").join(
        dominated, "point", "left_anti"
    )


def pareto_optimal(
    df: DataFrame,
    maximize: Sequence[str] = (),
    minimize: Sequence[str] = (),
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return the non-dominated rows among those with finite objectives.

    A row is dominated if another is at least as good in every objective and better in at least one.

    Each task first prunes locally dominated rows, which usually removes nearly all of them. The rest are partitioned
    into grid cells of about ``points_per_cell`` points, and each cell is reduced to its own front. The fronts' bounding
    boxes then determine which cells are fully dominated and which pairs of cells must be compared; on a large front,
    these are neighbouring cells.
    """
    costs = array(
        *(0.0 - col(name) for name in maximize), *(0.0 + col(name) for name in minimize)
    )
    finite_rows = df.filter(all_finite(*maximize, *minimize)).withColumn(
        "_costs", costs
    )
    pruned = finite_rows.select(col("_costs").alias("point")).mapInArrow(
        _prune_dominated, "point array<double>"
    )
    cells = with_tile(
        materialize_with_size_stats(pruned.distinct()), "cell", points_per_cell
    )
    front = materialize_with_size_stats(
        cells.groupBy("cell").applyInArrow(
            _compute_cell_front, "cell long, point array<double>"
        )
    )
    if not front.filter("cell > 0").isEmpty():
        front = materialize_with_size_stats(
            _merge_cell_fronts(front, len(maximize) + len(minimize))
        )
    return salted_join(
        finite_rows, front.selectExpr("point AS _costs"), ["_costs"], "left_semi"
    ).select(df.columns)
