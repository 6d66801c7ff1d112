"""Object detection metrics using the PASCAL VOC matching rule (Everingham et al. 2010)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import all_of, alias_sql_exprs
from modelkeel.functions.matching import overlap_scores
from modelkeel.functions.numbers import is_finite
from modelkeel.operators.core.grid_search import ProximityMetric, find_nearest_points
from modelkeel.operators.core.ordering import running_maxima, running_sums
from modelkeel.workspace import pin

_CORNER_COLUMNS = ("top_x", "top_y", "bottom_x", "bottom_y")


def detection_scores(
    ground_truth: DataFrame, predictions: DataFrame, min_iou: float = 0.5
) -> DataFrame:
    """Compute counts, precision, recall and ``average_precision`` per label, plus the overall mAP.

    Boxes have ``box_id``, ``image_path``, ``label`` and four corner coordinates; predictions also
    have a ``score``. Each prediction is matched to the ground-truth box with the highest IoU. If
    several match the same box, only the highest-scoring one is a true positive.
    """
    ground_truth = _filter_valid_boxes(ground_truth)
    predictions = _filter_valid_boxes(predictions).filter(is_finite("score"))
    flagged_predictions = predictions.join(
        _find_true_positives(ground_truth, predictions, min_iou), "box_id", "left"
    ).selectExpr("label", "score", "box_id", "1 AS seen", "zeroifnull(won) AS won")
    pr_curve = (
        running_sums(
            flagged_predictions, ["label"], [F.desc("score"), "box_id"], ["seen", "won"]
        )
        .filter("won = 1")
        .selectExpr("label", "won_through", "won_through / seen_through AS best")
    )
    areas = (
        running_maxima(pr_curve, ["label"], [F.desc("won_through")], ["best"])
        .groupBy("label")
        .agg(*alias_sql_exprs(true_positives="count(*)", area="sum(best_through)"))
    )
    scores = pin(
        _count_by_label(ground_truth, "truth_boxes")
        .join(_count_by_label(predictions, "predicted_boxes"), "label", "full")
        .join(areas, "label", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (area)",
            "try_divide(true_positives, predicted_boxes) AS precision",
            "try_divide(true_positives, truth_boxes) AS recall",
            "try_divide(area, truth_boxes) AS average_precision",
        )
    )
    mean_ap = scores.agg(F.avg("average_precision")).first()[0]
    return scores.withColumn("mean_average_precision", F.lit(mean_ap).cast("double"))


def iou_metric(min_iou: float) -> ProximityMetric:
    """Build an intersection over union (IoU) metric for boxes given as four corner coordinates.

    The search is exact for an IoU of at least ``min_iou``. Boxes with IoU s overlap by at least s
    along each axis, so their corners are within 1 / s - 1 diagonals of each other. This bound
    avoids an all-pairs comparison in images with many boxes.
    """
    if not 0 < min_iou <= 1:
        raise InvalidInputError(
            f"The overlap that counts as a match cannot be {min_iou}."
        )
    diagonal = "hypot(vector[2] - vector[0], vector[3] - vector[1])"
    iou_lower_bound = f"greatest(bar, double({min_iou * 0.999}))"
    return ProximityMetric(overlap_scores, f"(1 / {iou_lower_bound} - 1) * {diagonal}")


def _filter_valid_boxes(boxes: DataFrame) -> DataFrame:
    has_label_and_area = F.expr(
        "label IS NOT NULL AND bottom_x > top_x AND bottom_y > top_y"
    )
    return boxes.filter(has_label_and_area & all_of(map(is_finite, _CORNER_COLUMNS)))


def _count_by_label(boxes: DataFrame, count_col: str) -> DataFrame:
    return boxes.groupBy("label").agg(F.count("*").alias(count_col))


def _find_true_positives(
    ground_truth: DataFrame, predictions: DataFrame, min_iou: float
) -> DataFrame:
    keys = ["image_path", "label"]
    vector = F.array(*_CORNER_COLUMNS).alias("vector")
    candidates = ground_truth.select(
        *keys, F.col("box_id").alias("candidate_id"), vector
    )
    probes = predictions.select(
        *keys, F.expr("struct(-score AS doubt, box_id) AS probe_id"), vector
    )
    best_matches = find_nearest_points(
        probes, candidates, keys, len(_CORNER_COLUMNS), 1, iou_metric(min_iou)
    )
    matches_by_candidate = best_matches.filter(F.col("score") >= min_iou).groupBy(
        "candidate_id"
    )
    return matches_by_candidate.agg(
        *alias_sql_exprs(box_id="min(probe_id).box_id", won="1")
    )
