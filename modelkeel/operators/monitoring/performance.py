"""Performance metrics for a deployed model, computed against ground truth labels."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import unpack_keys, pack_keys, lookup
from modelkeel.operators.core.frames import stack, union_all
from modelkeel.operators.core.guards import require_columns
from modelkeel.operators.evaluation.classification import (
    class_scores,
    confusion_counts,
    overall_scores,
)
from modelkeel.operators.evaluation.regression import (
    select_finite_pairs,
    regression_scores,
)
from modelkeel.operators.monitoring.thresholds import with_breaches

_CLASSIFICATION_METRICS = {
    "Accuracy": "accuracy",
    "Precision": "macro_precision",
    "Recall": "macro_recall",
}
_REGRESSION_METRICS = {"MeanAbsoluteError": "mae", "RootMeanSquaredError": "rmse"}


class OutcomeColumns(NamedTuple):
    """Names of the ground truth and prediction columns."""

    observed: str
    predicted: str


def performance_metrics(
    df: DataFrame,
    thresholds: Mapping[str, float],
    classes: OutcomeColumns | None = None,
    regression_cols: OutcomeColumns | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute classification metrics, regression metrics or both, one row per group and metric.

    Groups with no known outcomes are still included, with null metric values.
    """
    if not (classes or regression_cols):
        raise InvalidInputError("Name a class outcome, a numeric outcome or both.")
    require_columns(df, [*by, *(classes or ()), *(regression_cols or ())])
    keyed_df = df.withColumn("_scope", pack_keys(by))
    keys = ["_scope"]
    id_cols = ["_scope", "row_count"]
    metric_names = []
    metric_dfs = []
    if classes:
        scores_df = overall_scores(
            class_scores(confusion_counts(keyed_df, *classes, keys), keys), keys
        )
        metric_dfs.append(
            stack(
                scores_df,
                id_cols,
                _CLASSIFICATION_METRICS,
                "metric_name",
                "metric_value",
            )
        )
        metric_names += _CLASSIFICATION_METRICS
    if regression_cols:
        scores_df = regression_scores(
            select_finite_pairs(keyed_df, *regression_cols, keys), keys
        )
        metric_dfs.append(
            stack(
                scores_df, id_cols, _REGRESSION_METRICS, "metric_name", "metric_value"
            )
        )
        metric_names += _REGRESSION_METRICS
    if unknown_metrics := sorted(set(thresholds) - set(metric_names)):
        raise InvalidInputError(
            f"Thresholds for unmeasured metrics: {', '.join(unknown_metrics)}."
        )
    spine_df = (
        keyed_df.select("_scope")
        .distinct()
        .withColumn("metric_name", F.explode(F.lit(metric_names)))
    )
    result_df = spine_df.join(
        union_all(metric_dfs), ["_scope", "metric_name"], "left"
    ).select(
        *unpack_keys("_scope", by),
        "metric_name",
        "metric_value",
        F.zeroifnull("row_count").alias("row_count"),
        lookup("metric_name", thresholds).cast("double").alias("threshold_value"),
    )
    return with_breaches(result_df)
