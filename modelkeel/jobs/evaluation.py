"""Jobs that evaluate a model on a labelled table, running inference first if needed."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.operators.core.frames import run_concurrently
from modelkeel.operators.core.guards import require_columns, require_rows
from modelkeel.operators.datasets.records import drop_empty_rows
from modelkeel.operators.evaluation.classification import (
    classification_report,
    confusion_counts,
)
from modelkeel.operators.evaluation.evaluators import RowEvaluator, evaluate_groups
from modelkeel.operators.evaluation.regression import (
    Evaluator,
    select_finite_pairs,
    regression_scores,
)
from modelkeel.operators.evaluation.tasks import task_metrics
from modelkeel.operators.monitoring.features import Features, drop_incomplete_rows
from modelkeel.operators.scoring.endpoint import predict
from modelkeel.sources.tables import store, write_jsonl
from modelkeel.workspace import pin

Model = Callable[[pd.DataFrame], pd.DataFrame]
"""Maps a batch of features to a pandas DataFrame with one ``prediction`` per row."""


def evaluate_predictions(
    df: DataFrame,
    output: str,
    task: str,
    truth: str,
    prediction: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate existing predictions for a task in `tasks.TASKS` and write the ``metrics``."""
    metrics = pin(
        task_metrics(require_rows(df, "the predictions"), task, truth, prediction, by)
    )
    write_jsonl(metrics, f"{output}/metrics")
    return metrics


def run_evaluators(
    df: DataFrame,
    output: str,
    evaluators: Mapping[str, RowEvaluator],
    scopes: Mapping[str, Sequence[str]],
    prediction: str = "prediction",
    truth: str = "ground_truth",
) -> DataFrame:
    """Run custom evaluators for every scope and write their ``metrics`` by evaluator name."""
    metrics = pin(evaluate_groups(df, evaluators, scopes, prediction, truth))
    write_jsonl(metrics, f"{output}/metrics")
    return metrics


def evaluate_classifier(
    df: DataFrame, output: str, model: Model, features: Features, label: str, key: str
) -> DataFrame:
    """Write ``predictions`` with labels and timings, per-class ``metrics`` and ``confusion``."""
    predictions = _store_predictions(df, output, model, features, label, key, "string")
    confusion = pin(confusion_counts(predictions, "ground_truth", "prediction"))
    report = pin(classification_report(confusion))
    run_concurrently(
        df.sparkSession,
        partial(write_jsonl, report.drop("confusion"), f"{output}/metrics"),
        partial(write_jsonl, confusion, f"{output}/confusion"),
    )
    return report


def evaluate_regressor(
    df: DataFrame,
    output: str,
    model: Model,
    features: Features,
    label: str,
    key: str,
    custom_metrics: Mapping[str, Evaluator] | None = None,
) -> DataFrame:
    """Write ``predictions`` with labels and timings, plus standard and custom ``metrics``."""
    predictions = _store_predictions(df, output, model, features, label, key, "double")
    pairs = select_finite_pairs(predictions, "ground_truth", "prediction")
    scores = pin(regression_scores(pairs, custom=custom_metrics))
    write_jsonl(scores, f"{output}/metrics")
    return scores


def _store_predictions(
    df: DataFrame,
    output: str,
    model: Model,
    features: Features,
    label: str,
    key: str,
    label_type: str,
) -> DataFrame:
    require_columns(df, [key, *features.names, label], "the labelled table")
    ground_truth = F.col(label).try_cast(label_type).alias("ground_truth")
    labelled = drop_empty_rows(
        df.select(key, *features.names, ground_truth), ["ground_truth"]
    )
    valid_df = require_rows(
        drop_incomplete_rows(labelled, features), "the labelled table"
    )
    predictions = predict(valid_df, model, features.names, f"prediction {label_type}")
    return store(predictions.drop(*features.names), f"{output}/predictions")
