"""Ground truth joins for predictions that have no record id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import ColumnOrName
from modelkeel.operators.core.joins import join_per_key
from modelkeel.operators.core.ordering import with_position


def prompt_key(text: ColumnOrName) -> Column:
    """Hash a text's ASCII letters, digits and spaces into a join key unaffected by re-encoding."""
    return F.sha2(F.regexp_replace(text, "[^A-Za-z0-9 ]+", ""), 256)


def join_by_prompt(
    results: DataFrame,
    ground_truth: DataFrame,
    key_col: str,
    question_col: str,
    label_col: str,
) -> DataFrame:
    """Join results to the ground truth on the `prompt_key` of ``prompt`` and ``question_col``.

    Different questions can share a prompt key, so ``candidates`` counts the matches. The match with
    the highest ``key_col`` supplies the ``ground_truth`` column, which is empty for unmatched rows.
    """
    labels = (
        ground_truth.dropna(subset=question_col)
        .groupBy(prompt_key(question_col).alias("prompt_key"))
        .agg(
            F.count("*").alias("candidates"),
            F.max(key_col).alias(f"matched_{key_col}"),
            F.max_by(label_col, key_col).alias("ground_truth"),
        )
    )
    keyed_results = results.withColumn("prompt_key", prompt_key("prompt"))
    joined = join_per_key(keyed_results, labels, ["prompt_key"], "left")
    return joined.fillna({"candidates": 0, "ground_truth": ""})


def zip_by_position(
    predictions: DataFrame,
    ground_truth: DataFrame,
    run_keys: Sequence[str],
    file_keys: Sequence[str],
    prediction_order_col: str,
    truth_order_col: str,
) -> DataFrame:
    """Full outer join each run's predictions to its ground truth file on ``line_no``.

    ``file_keys`` are the columns that identify a ground truth file; ``run_keys`` must include them.
    """
    prediction_lines = with_position(
        predictions, run_keys, [prediction_order_col], "line_no"
    ).drop("group_size")
    truth_lines = with_position(
        ground_truth, file_keys, [truth_order_col], "line_no"
    ).drop("group_size")
    truth_per_run = truth_lines.join(
        predictions.select(*run_keys).distinct(), list(file_keys)
    )
    return prediction_lines.join(truth_per_run, [*run_keys, "line_no"], "full")
