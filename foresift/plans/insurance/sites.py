"""Geospatial policy analysis: claim exclusion zones, sales channel overlap and scoring grids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foresift.catalog import job
from foresift.functions.geometry import is_valid_coordinate
from foresift.operators.spatial import (
    CELL_KEYS,
    exclude_cells_near_sites,
    class_overlaps,
    covering_cells,
    occupied_cells,
    polygon_cells,
)
from foresift.sources.tables import read_table, save_table
from foresift.sources.workspace import resolve_job_folder


def _read_geolocated_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "policies").filter(
        is_valid_coordinate("longitude", "latitude")
    )


@job
def site_exclusion_grid(
    spark: SparkSession,
    data_dir: str,
    metres: float = 500,
    cells_per_degree: int = 100,
    box: Sequence[float] | None = None,
) -> DataFrame:
    """Build a grid over the insured area and exclude cells within ``metres`` of any policy with a claim.

    If a bounding ``box`` (west, south, east, north) is given, the grid covers it instead, including empty cells.
    """
    policies = _read_geolocated_policies(spark, data_dir)
    cells = occupied_cells(policies, cells_per_degree).withColumnRenamed(
        "count", "n_policies"
    )
    if box:
        box_cells = covering_cells(spark, *box, cells_per_degree)
        cells = box_cells.join(
            cells.select(*CELL_KEYS, "n_policies"), CELL_KEYS, "left"
        ).fillna(0, "n_policies")
    return exclude_cells_near_sites(cells, policies.filter("claim_count > 0"), metres)


@job
def site_overlap_suitability(
    spark: SparkSession, data_dir: str, metres: float = 200
) -> DataFrame:
    """Count each policy's nearby policies by sales channel, and flag its site as suitable for the channels present."""
    sites = _read_geolocated_policies(spark, data_dir).selectExpr(
        "policy_id", "distribution_channel AS site_class", "longitude", "latitude"
    )
    overlaps = class_overlaps(sites.dropna(subset=["site_class"]), "site_class", metres)
    return overlaps.selectExpr(
        "policy_id", "site_class", "n_overlaps", "n_overlaps > 0 AS suitable"
    )


def build_scoring_grid(
    regions: DataFrame,
    keys: Sequence[str],
    cell_size: float,
    units_per_degree: float = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Build a grid over each region's ``outline``, including empty cells, and save fully contained cells for scoring."""
    folder = resolve_job_folder(regions.sparkSession, output_dir)
    center_exprs = (
        f"center_{axis} / {units_per_degree} AS center_{name}"
        for axis, name in (("x", "lon"), ("y", "lat"))
    )
    cells = polygon_cells(regions, keys, cell_size).selectExpr(
        *keys, *CELL_KEYS, *center_exprs, "is_inside"
    )
    grid = save_table(cells, f"{folder}/region_cells")
    save_table(grid.filter("is_inside").drop("is_inside"), f"{folder}/scoring_cells")
    return grid
