"""Object detection metrics. Detections are matched to ground-truth boxes by intersection over union (IoU)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    sequence,
    struct,
)

from foresift.functions.geometry import intersection_over_union
from foresift.functions.numeric import is_finite
from foresift.operators.ordered import running_maxima, running_totals
from foresift.operators.skew import find_hot_keys, salted_join
from foresift.sources.workspace import materialize

IMAGE_LABEL_KEYS = ["image", "label"]


def unpack_detections(predictions: DataFrame, min_score: float) -> DataFrame:
    """Explode each ``image``'s ``labels``, ``scores`` and ``boxes`` into one row per detection above ``min_score``."""
    detections = predictions.selectExpr(
        "image", "inline(arrays_zip(labels, scores, boxes)) AS (label, score, box)"
    )
    return detections.filter(is_finite("score") & (col("score") > min_score))


def _match_ground_truth(
    detections: DataFrame, ground_truth: DataFrame, min_overlap: float, cell_size: float
) -> DataFrame:
    """Match each detection to its highest-IoU ground-truth box, and return each matched box's ``label`` and top ``score``.

    Sufficient IoU puts the ground-truth centre in or near the detected box, so the centre's grid cell is a join key.
    """
    detection_cells = detections
    truth_cells = ground_truth.withColumnRenamed("box", "truth")
    for axis in (0, 1):
        low = col("box")[axis]
        high = col("box")[axis + 2]
        padding = (high - low) * max(0.5 / min_overlap - 1, 0.0)
        cell_range = sequence(
            floor((low - padding) / cell_size), floor((high + padding) / cell_size)
        )
        centre = (col("truth")[axis] + col("truth")[axis + 2]) / 2
        detection_cells = detection_cells.withColumn(
            f"cell_{axis}", explode(cell_range)
        )
        truth_cells = truth_cells.withColumn(f"cell_{axis}", floor(centre / cell_size))
    iou = intersection_over_union("box", "truth")
    join_keys = [*IMAGE_LABEL_KEYS, "cell_0", "cell_1"]
    deduplicated = detection_cells.groupBy(*join_keys, "box").agg(
        F.max("score").alias("score")
    )
    best_matches = (
        salted_join(
            deduplicated,
            truth_cells,
            join_keys,
            hot=find_hot_keys(detection_cells, join_keys)[0],
        )
        .filter(iou >= min_overlap)
        .groupBy(*IMAGE_LABEL_KEYS, "box", "score")
        .agg(F.min(struct(-iou, "truth"))["truth"].alias("truth"))
    )
    return best_matches.groupBy(*IMAGE_LABEL_KEYS, "truth").agg(
        F.max("score").alias("score")
    )


def average_precision_by_label(
    detections: DataFrame,
    ground_truth: DataFrame,
    min_overlap: float = 0.5,
    cell_size: float = 256.0,
) -> DataFrame:
    """Compute ``n_true``, ``n_detections``, ``n_hits`` and interpolated ``average_precision`` per ground-truth ``label``.

    Both DataFrames have ``image``, ``label`` and ``box``; ``detections`` also has ``score``. A ground-truth box yields
    at most one true positive, even if it is duplicated or detected repeatedly. ``cell_size`` only affects performance,
    and should be a few times the typical box size.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError(
            f"The least overlap must be above 0 and at most 1, not {min_overlap}."
        )
    detections = materialize(detections)
    ground_truth = materialize(ground_truth.select(*IMAGE_LABEL_KEYS, "box").distinct())
    true_positives = _match_ground_truth(
        detections, ground_truth, min_overlap, cell_size
    ).selectExpr("label", "score", "0 AS tries", "1 AS hits")
    outcomes = detections.selectExpr(
        "label", "score", "1 AS tries", "0 AS hits"
    ).unionByName(true_positives)
    by_score = outcomes.groupBy("label", "score").agg(
        F.sum("tries").alias("tries"), F.sum("hits").alias("hits")
    )
    pr_curve = running_totals(by_score, ["label"], [desc("score")], ["tries", "hits"])
    pr_curve = pr_curve.select(
        *by_score.columns, expr("hits_running / tries_running AS precision")
    )
    areas = (
        running_maxima(pr_curve, ["label"], ["score"], ["precision"])
        .groupBy("label")
        .agg(
            F.sum("tries").alias("n_detections"),
            F.sum("hits").alias("n_hits"),
            expr("sum(hits * precision_running) AS area"),
        )
    )
    label_stats = (
        ground_truth.groupBy("label")
        .agg(count("*").alias("n_true"))
        .join(areas, "label", "left")
        .fillna(0, areas.columns[1:])
    )
    return label_stats.selectExpr(
        "label",
        "n_true",
        "n_detections",
        "n_hits",
        "area / n_true AS average_precision",
    )
