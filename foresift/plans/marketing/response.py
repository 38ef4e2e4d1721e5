"""Hyperparameter tuning and feature selection for response models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from foresift.catalog import job
from foresift.models.linear import MAX_DEVIATIONS
from foresift.models.noise_screen import select_against_noise
from foresift.models.search import TreeSearch
from foresift.sources.tables import read_table
from foresift.sources.workspace import resolve_job_folder

INPUT_COLUMNS = (
    *(
        "customer_tenure",
        "treatment_ind",
        "distribution_channel",
        "gender",
        "vehicle_make",
    ),
    *("no_claim_bonus", "engine_capacity", "sum_insured"),
)
SEARCH_SPACE = {
    "row_share": {"min": 0.5, "max": 1.0},
    "column_share": {"min": 0.25, "max": 0.75},
    "max_depth": [3, 4],
}


@job
def hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "policies",
    identity: Sequence[str] = ("policy_id",),
    label: str = "binary_response",
    inputs: Sequence[str] = INPUT_COLUMNS,
    space: Mapping = SEARCH_SPACE,
    trials: int = 10,
) -> DataFrame:
    """Tune boosted trees over a search space by cross-validated log loss, and save the best model."""
    search = TreeSearch(identity, label, inputs)
    return search.run(
        read_table(spark, data_dir, table),
        space,
        trials,
        resolve_job_folder(spark, output_dir),
    )


@job
def robust_feature_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "policies",
    identity: Sequence[str] = ("policy_id",),
    label: str = "binary_response",
    inputs: Sequence[str] = INPUT_COLUMNS,
    max_deviations: float = MAX_DEVIATIONS,
) -> DataFrame:
    """Select features that outperform a noise baseline in repeated cross-validation, and write the reduced table."""
    df = read_table(spark, data_dir, table)
    folder = resolve_job_folder(spark, output_dir)
    return select_against_noise(
        df, identity, label, inputs, folder, max_deviations=max_deviations
    )
