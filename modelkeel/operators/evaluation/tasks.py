"""Standard metrics for each task type, computed from existing model predictions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.operators.core.guards import require_columns, require_plain_names
from modelkeel.operators.evaluation import classification, regression, text
from modelkeel.workspace import pin


def task_metrics(
    df: DataFrame,
    task: str,
    ground_truth_col: str,
    prediction_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row of metrics per group for ``task``, which must be a key of `TASKS`.

    Rows with a null ground truth are excluded. Rows with a null class or numeric prediction are
    also excluded, whereas a null text prediction is scored as an empty string.
    """
    if task not in TASKS:
        raise InvalidInputError(f"The task must be one of {', '.join(TASKS)}.")
    require_columns(df, [*by, ground_truth_col, prediction_col], "the predictions")
    require_plain_names([*by, "answers", "prediction"])
    rows = df.select(
        *by,
        F.col(ground_truth_col).alias("answers"),
        F.col(prediction_col).alias("prediction"),
    )
    return TASKS[task](rows.filter("answers IS NOT NULL"), by)


def _evaluate_classification(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    label, prediction = (
        F.col(name).cast("string") for name in ("answers", "prediction")
    )
    confusion = classification.confusion_counts(rows, label, prediction, by)
    return classification.overall_scores(classification.class_scores(confusion, by), by)


def _evaluate_multilabel(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return classification.multilabel_scores(rows, "answers", "prediction", by)


def _evaluate_regression(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    actual, predicted = (
        F.col(name).try_cast("double") for name in ("answers", "prediction")
    )
    pairs = pin(regression.select_finite_pairs(rows, actual, predicted, by))
    return regression.regression_scores(pairs, by, regression.additional_metrics())


def _evaluate_question_answering(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return text.qa_scores(rows.fillna("", "prediction"), by)


def _evaluate_summarization(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    scores = text.rouge_scores(rows.fillna("", "prediction"), by)
    mean_exprs = {name: f"avg({name})" for name in scores.drop(*by).columns}
    return scores.groupBy(*by).agg(*alias_sql_exprs(results="count(*)", **mean_exprs))


def _evaluate_translation(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return text.bleu_scores(rows.fillna("", "prediction"), by)


def _evaluate_entity_tagging(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute entity-level metrics from tags given as an array or a space-separated string."""
    tags = rows.withColumns(
        {name: F.concat_ws(" ", name) for name in ("answers", "prediction")}
    )
    return text.entity_scores(tags, by, truth="answers")


TASKS: dict[str, Callable[[DataFrame, Sequence[str]], DataFrame]] = {
    "classification": _evaluate_classification,
    "multilabel": _evaluate_multilabel,
    "regression": _evaluate_regression,
    "question-answering": _evaluate_question_answering,
    "summarization": _evaluate_summarization,
    "translation": _evaluate_translation,
    "entity-tagging": _evaluate_entity_tagging,
}
