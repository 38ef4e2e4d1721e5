"""Geospatial grids and distance joins."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
)

from foresift.functions.geometry import chord_length, to_cartesian
from foresift.functions.numeric import sum_columns, floor_div
from foresift.operators.neighbors import neighbor_counts
from foresift.operators.skew import find_hot_keys, salted_join

CELL_KEYS = ["cell_x", "cell_y"]
MAX_CLASSES = 100_000


def _with_centres(cells_df: DataFrame, cells_per_degree: int) -> DataFrame:
    centre_cols = [
        ((col(key) + 0.5) / cells_per_degree).alias(f"center_{axis}")
        for key, axis in zip(CELL_KEYS, ("lon", "lat"))
    ]
    return cells_df.select(
        *CELL_KEYS,
        *centre_cols,
        *(name for name in cells_df.columns if name not in CELL_KEYS),
    )


def occupied_cells(points_df: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return the grid cells that contain any point (``longitude``, ``latitude``), with their centres and ``count``."""
    cell_indices = (
        floor(col(axis) * cells_per_degree).cast("int")
        for axis in ("longitude", "latitude")
    )
    return _with_centres(
        points_df.groupBy(
            *(index.alias(name) for index, name in zip(cell_indices, CELL_KEYS))
        ).count(),
        cells_per_degree,
    )


def covering_cells(
    spark: SparkSession,
    west: float,
    south: float,
    east: float,
    north: float,
    cells_per_degree: int,
) -> DataFrame:
    """Return all grid cells that intersect a bounding box, with their centres."""
    min_x = math.floor(west * cells_per_degree)
    min_y = math.floor(south * cells_per_degree)
    n_cols = math.floor(east * cells_per_degree) - min_x + 1
    n_rows = math.floor(north * cells_per_degree) - min_y + 1
    if n_cols < 1 or n_rows < 1:
        raise ValueError(
            "A bounding box runs from west to east and from south to north."
        )
    cell_indices = col("id") % n_cols + min_x, floor_div("id", n_cols) + min_y
    cells_df = spark.range(n_cols * n_rows).select(
        *(index.cast("int").alias(name) for index, name in zip(cell_indices, CELL_KEYS))
    )
    return _with_centres(cells_df, cells_per_degree)


def exclude_cells_near_sites(
    cells_df: DataFrame, sites_df: DataFrame, radius_metres: float
) -> DataFrame:
    """Return the grid cells whose centre is more than ``radius_metres`` from every site (``longitude``, ``latitude``).

    Sites and centres are joined on 3D buckets: cubes with an edge of twice the radius. The grid spacing bounds the
    number of centres per cube, so each site is compared with only a few, regardless of site density.
    """
    chord_radius = chord_length(radius_metres)
    cube_size = 2 * chord_radius + 1
    cube_keys = [f"cube_{axis}" for axis in range(3)]
    points_df = sites_df.select(
        array(*to_cartesian("longitude", "latitude")).alias("site")
    )
    points_df = points_df.withColumns(
        {
            key: floor(col("site")[axis] / cube_size)
            for axis, key in enumerate(cube_keys)
        }
    )
    centres_df = cells_df.select(
        *CELL_KEYS, array(*to_cartesian("center_lon", "center_lat")).alias("centre")
    )
    for axis, key in enumerate(cube_keys):
        bounds = (
            floor((col("centre")[axis] + sign * chord_radius) / cube_size)
            for sign in (-1, 1)
        )
        centres_df = centres_df.withColumn(key, explode(sequence(*bounds)))
    distance = sqrt(
        sum_columns(
            F.pow(col("site")[axis] - col("centre")[axis], 2) for axis in range(3)
        )
    )
    nearby_df = salted_join(
        points_df.distinct(),
        centres_df,
        cube_keys,
        hot=find_hot_keys(points_df, cube_keys)[0],
    ).filter(distance <= chord_radius)
    return cells_df.join(
        nearby_df.select(*CELL_KEYS).distinct(), CELL_KEYS, "left_anti"
    )


def class_overlaps(
    sites_df: DataFrame, class_col: str, radius_metres: float
) -> DataFrame:
    """Return one row per site and class.

    ``n_overlaps`` counts the sites of that class within ``radius_metres``, including the site itself.
    """
    points_df = sites_df.withColumn(
        "point", array(*to_cartesian("longitude", "latitude"))
    )
    counts_df = neighbor_counts(
        points_df.select("point", col(class_col).alias("label")),
        chord_length(radius_metres),
    )
    class_counts_df = counts_df.groupBy("point").agg(
        map_from_entries(collect_list(struct("label", "n"))).alias("_counts")
    )
    classes_df = sites_df.select(class_col).dropna().distinct()
    if classes_df.count() > MAX_CLASSES:
        raise ValueError(
            f"Listing every site once for each of more than {MAX_CLASSES} classes is too much."
        )
    all_classes = classes_df.agg(collect_list(class_col)).scalar()
    site_classes_df = salted_join(points_df, class_counts_df, ["point"]).withColumn(
        "_classes", all_classes
    )
    site_classes_df = site_classes_df.withColumn(class_col, explode("_classes"))
    return site_classes_df.select(
        *sites_df.columns,
        coalesce(col("_counts")[col(class_col)], lit(0)).alias("n_overlaps"),
    )


def polygon_cells(
    regions_df: DataFrame, keys: Sequence[str], cell_size: float
) -> DataFrame:
    """Return the square cells that intersect each region's ``outline``, a possibly concave polygon of ``x``, ``y``.

    The grid starts at the lower left of the polygon's bounding box and includes only cells whose centre is strictly
    inside that box. Returns ``cell_x``, ``cell_y``, ``center_x``, ``center_y`` and ``is_inside`` (the cell is fully
    contained). Work is partitioned by grid row, and each row is tested only against the edges that overlap it. Results
    are exact for integer coordinates.
    """
    half_size = f"{cell_size / 2}D"
    edges_sql = """transform(outline, (corner, at) -> named_struct(
        'x0', corner.x - west, 'x1', outline[(at + 1) % size(outline)].x - west,
        'y0', corner.y - south, 'y1', outline[(at + 1) % size(outline)].y - south
    ))"""
    bounds_df = regions_df.selectExpr(
        *keys,
        "outline",
        "double(array_min(outline.x)) AS west",
        "double(array_min(outline.y)) AS south",
        f"int(ceil((array_max(outline.x) - west) / {cell_size} - 0.5)) AS n_columns",
        f"int(ceil((array_max(outline.y) - south) / {cell_size} - 0.5)) AS n_rows",
    ).filter("n_columns > 0 AND n_rows > 0")

    def build_overlap_sql(axis: str, op: str) -> str:
        endpoints = f"s.{axis}0, s.{axis}1"
        return f"least({endpoints}) {op} {axis} + {half_size} AND {axis} - {half_size} {op} greatest({endpoints})"

    def build_intersects_sql(op: str) -> str:
        """Build a separating axis test: ``<=`` matches edges that touch the cell, ``<`` only those that enter it."""
        cross_product_sql = "(s.x1 - s.x0) * (y - s.y0) - (s.y1 - s.y0) * (x - s.x0)"
        normal_overlap_sql = f"abs({cross_product_sql}) {op} (abs(s.x1 - s.x0) + abs(s.y1 - s.y0)) * {half_size}"
        return f"exists(sides, s -> {build_overlap_sql('x', op)} AND {build_overlap_sql('y', op)} AND {normal_overlap_sql})"

    grid_rows_df = (
        bounds_df.withColumn("sides", expr(edges_sql))
        .selectExpr("* EXCEPT (outline)", "explode(sequence(0, n_rows - 1)) AS cell_y")
        .withColumn("y", expr(f"(2 * cell_y + 1) * {half_size}"))
        .withColumn(
            "sides", expr(f"filter(sides, s -> {build_overlap_sql('y', '<=')})")
        )
        .repartition(*keys, "cell_y")
    )
    cells_df = grid_rows_df.selectExpr(
        "*", "explode(sequence(0, n_columns - 1)) AS cell_x"
    )
    ray_crossing_sql = "(s.y0 > y) <> (s.y1 > y) AND x < s.x0 + try_divide((y - s.y0) * (s.x1 - s.x0), s.y1 - s.y0)"
    contains_centre_sql = f"size(filter(sides, s -> {ray_crossing_sql})) % 2 = 1"
    return (
        cells_df.withColumn("x", expr(f"(2 * cell_x + 1) * {half_size}"))
        .filter(f"{contains_centre_sql} OR {build_intersects_sql('<=')}")
        .selectExpr(
            *(*keys, *CELL_KEYS, "west + x AS center_x", "south + y AS center_y"),
            f"{contains_centre_sql} AND NOT {build_intersects_sql('<')} AS is_inside",
        )
    )
