"""Feature extraction from fixed-length sensor signals for tabular and image models."""

from pyspark.sql import DataFrame, SparkSession

from foresift.catalog import job
from foresift.operators.reshape import melt
from foresift.operators.signals import (
    FRAME_STATISTICS,
    SPECTRAL_MEASURES,
    describe_signals,
    gramian_fields,
    spectral_summaries,
)
from foresift.sources.files import read_matrix
from foresift.sources.tables import read_table, save_table, spread
from foresift.sources.workspace import resolve_job_folder


def _read_signals(
    spark: SparkSession, data_dir: str, matrix_files: str | None
) -> tuple[DataFrame, list[str], str]:
    if matrix_files:
        return (
            read_matrix(spark, f"{data_dir}/{matrix_files}"),
            ["file_name", "line_no"],
            "values",
        )
    return (
        spread(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")),
        ["vec_id"],
        "embedding",
    )


@job
def signal_statistics(
    spark: SparkSession, data_dir: str, matrix_files: str | None = None
) -> DataFrame:
    """Compute descriptive statistics for each signal.

    If ``matrix_files`` is set to a glob such as ``*.txt``, read one signal per line from matching files in ``data_dir``.
    """
    return describe_signals(*_read_signals(spark, data_dir, matrix_files))


@job
def gramian_angular_field(
    spark: SparkSession, data_dir: str, matrix_files: str | None = None
) -> DataFrame:
    """Encode each signal as a Gramian angular summation field and return the image rows."""
    return gramian_fields(*_read_signals(spark, data_dir, matrix_files))


@job
def spectral_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    matrix_files: str | None = None,
    frame_length: int = 16,
) -> DataFrame:
    """Save one row of spectrogram features per signal for classification, and return them unpivoted by measure."""
    signals_df, id_cols, signal_col = _read_signals(spark, data_dir, matrix_files)
    features_df = spectral_summaries(signals_df, id_cols, signal_col, frame_length)
    measure_cols = {
        measure: {
            "n_frames": "n_frames",
            **{statistic: f"{measure}_{statistic}" for statistic in FRAME_STATISTICS},
        }
        for measure in SPECTRAL_MEASURES
    }
    return melt(
        save_table(
            features_df, f"{resolve_job_folder(spark, output_dir)}/spectral_features"
        ),
        id_cols,
        "measure",
        measure_cols,
    )
