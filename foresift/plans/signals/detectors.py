"""Object detector evaluation against ground-truth bounding boxes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from foresift.operators.detection import average_precision_by_label, unpack_detections
from foresift.sources.tables import log_report, require_columns
from foresift.sources.workspace import materialize


def evaluate_detector(
    predictions: DataFrame,
    ground_truth: DataFrame,
    min_score: float = 0.5,
    min_iou: float = 0.5,
) -> DataFrame:
    """Return the average precision per label and log the mean average precision (mAP).

    ``predictions`` holds raw detector output as parallel arrays per image. An image may span multiple rows.
    """
    require_columns(
        predictions, ["image", "labels", "scores", "boxes"], "The detector's output"
    )
    require_columns(ground_truth, ["image", "label", "box"], "The table of true boxes")
    metrics = materialize(
        average_precision_by_label(
            unpack_detections(predictions, min_score), ground_truth, min_iou
        )
    )
    log_report(
        "Detector",
        metrics.agg(avg("average_precision").alias("mean_average_precision")),
    )
    return metrics
