"""Upstream lineage of ML assets."""

from pyspark.sql import DataFrame, SparkSession

from foresift.catalog import job
from foresift.operators.graph import shortest_paths
from foresift.operators.skew import salted_join
from foresift.sources.tables import read_table, save_table
from foresift.sources.workspace import resolve_job_folder


@job
def asset_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find all ancestors of each asset, handling cycles and deleted assets, and write the node and edge tables."""
    folder = resolve_job_folder(spark, output_dir)
    assets = read_table(spark, data_dir, "ml_assets")
    has_parents = "exists(parents, parent -> parent IS NOT NULL) AS has_parents"
    nodes = save_table(
        assets.selectExpr("asset_id", "asset_type", "asset_name", has_parents),
        f"{folder}/nodes",
    )
    edges = save_table(
        assets.selectExpr(
            "asset_id AS src", "explode(array_distinct(array_compact(parents))) AS dst"
        ),
        f"{folder}/edges",
    )
    ancestors = salted_join(
        shortest_paths(edges),
        nodes.withColumnRenamed("asset_id", "dst"),
        ["dst"],
        "left",
    )
    return ancestors.selectExpr(
        "src AS asset_id",
        "dst AS ancestor_id",
        "distance",
        "asset_type AS ancestor_type",
        "has_parents IS NOT TRUE AS is_source",
    )
