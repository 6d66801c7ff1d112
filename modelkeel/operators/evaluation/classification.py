"""Metrics for multiclass, multilabel and probabilistic classification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.columns import ColumnOrName, as_column, alias_sql_exprs
from modelkeel.operators.core.ordering import running_sums, with_position

MIN_PROBABILITY = 1e-15
_METRIC_NAMES = ("precision", "recall", "f1")


def with_precision_recall(
    counts: DataFrame, actual_col: str, predicted_col: str
) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1``, defaulting to 0 where undefined.

    The metrics are computed from the ``correct`` column and the actual and predicted counts.
    """
    return counts.select(
        "*",
        *alias_sql_exprs(
            precision=f"zeroifnull(try_divide(correct, {predicted_col}))",
            recall=f"zeroifnull(try_divide(correct, {actual_col}))",
            f1=f"zeroifnull(try_divide(2 * correct, {actual_col} + {predicted_col}))",
        ),
    )


def confusion_counts(
    df: DataFrame, label: ColumnOrName, prediction: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-zero confusion matrix cells, ignoring rows with a null label or prediction."""
    pairs = df.select(
        *by, as_column(label).alias("label"), as_column(prediction).alias("prediction")
    )
    return pairs.dropna(subset=["label", "prediction"]).groupBy(pairs.columns).count()


def class_scores(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute one-vs-rest metrics for every class that occurs as a label or a prediction."""
    unpivot_sql = """stack(2, label, count, 0L, if(label = prediction, count, 0L),
        prediction, 0L, count, 0L) AS (class_name, support, predicted, correct)"""
    counts = (
        confusion.select(*by, F.expr(unpivot_sql))
        .groupBy(*by, "class_name")
        .agg(*(F.sum(name).alias(name) for name in ("support", "predicted", "correct")))
    )
    return with_precision_recall(counts, "support", "predicted")


def overall_scores(class_metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, ``accuracy``, and macro and support-weighted means of `class_scores`.

    Also returns two metrics that are robust to class imbalance: ``balanced_accuracy``, the mean
    recall of the true classes, and ``matthews_correlation``, which is 0 if the labels or the
    predictions contain only one class.
    """

    def scaled_covariance_sql(agreement_col: str, left: str, right: str) -> str:
        return f"(sum(double({agreement_col})) * sum(support) - sum(double({left}) * {right}))"

    variance_product = " * ".join(
        scaled_covariance_sql(column, column, column)
        for column in ("support", "predicted")
    )
    mcc_sql = f"try_divide({scaled_covariance_sql('correct', 'support', 'predicted')}, sqrt({variance_product}))"
    return class_metrics.groupBy(*by).agg(
        *alias_sql_exprs(
            row_count="sum(support)", accuracy="sum(correct) / sum(support)"
        ),
        *_macro_means(),
        *alias_sql_exprs(
            **{
                f"weighted_{name}": f"sum(support * {name}) / sum(support)"
                for name in _METRIC_NAMES
            },
            balanced_accuracy="avg(recall) FILTER (WHERE support > 0)",
            matthews_correlation=f"zeroifnull({mcc_sql})",
        ),
    )


def classification_report(confusion: DataFrame) -> DataFrame:
    """Return `class_scores` with each class's confusion matrix row, in ascending class order.

    ``accuracy`` and ``macro_f1`` are computed over all classes and repeated on every row.
    """
    class_metrics = with_position(
        class_scores(confusion), [], ["class_name"], size="classes"
    )
    overall = overall_scores(class_metrics).first()
    cells = (
        confusion.join(
            class_metrics.selectExpr("class_name AS prediction", "position"),
            "prediction",
        )
        .groupBy(F.col("label").alias("class_name"))
        .agg(F.expr("map_from_entries(collect_list(struct(position, count))) AS cells"))
    )
    return class_metrics.join(cells, "class_name", "left").select(
        "class_name",
        "support",
        "predicted",
        F.expr(
            "transform(sequence(0L, classes - 1), i -> coalesce(cells[i], 0L)) AS confusion"
        ),
        "precision",
        "recall",
        "f1",
        *(
            F.lit(overall[name]).cast("double").alias(name)
            for name in ("accuracy", "macro_f1")
        ),
    )


def multilabel_scores(
    df: DataFrame, labels_col: str, predictions_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute subset ``accuracy`` and macro averages, treating both array columns as label sets."""
    label_sets = df.dropna(subset=[labels_col, predictions_col]).select(
        *by,
        F.array_compact(labels_col).alias("truth"),
        F.array_compact(predictions_col).alias("guess"),
    )
    # Append a null sentinel tag to each row so that rows and tags are counted in a single pass.
    tags = label_sets.selectExpr(
        "*",
        "size(array_except(truth, guess)) + size(array_except(guess, truth)) = 0 AS agrees",
    ).withColumn(
        "tag", F.expr("explode(array_append(array_union(truth, guess), NULL))")
    )
    counts = tags.groupBy(*by, "tag").agg(
        *alias_sql_exprs(
            n="count_if(tag IS NULL)",
            agreeing="count_if(tag IS NULL AND agrees)",
            support="count_if(array_contains(truth, tag))",
            predicted="count_if(array_contains(guess, tag))",
            correct="count_if(array_contains(truth, tag) AND array_contains(guess, tag))",
        )
    )
    totals = alias_sql_exprs(
        row_count="sum(n)", labels="count(tag)", accuracy="sum(agreeing) / sum(n)"
    )
    scores = with_precision_recall(counts, "support", "predicted")
    return scores.groupBy(*by).agg(*totals, *_macro_means("tag IS NOT NULL"))


def score_counts(
    df: DataFrame, is_positive: Column, score: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Count positives ``p`` and negatives ``n`` per distinct ``score``, with running sums.

    ``p_through`` and ``n_through`` are the true and false positive counts when that score is used
    as the threshold.
    """
    counts = df.groupBy(*by, as_column(score).alias("score")).agg(
        F.count_if(is_positive).alias("p"), F.count_if(~is_positive).alias("n")
    )
    return running_sums(counts, by, [F.desc("score")], ["p", "n"])


def probability_curves(
    df: DataFrame, is_positive: Column, score_col: str, step: int = 5
) -> DataFrame:
    """Compute confusion counts at thresholds spaced ``step`` percent apart.

    Also returns the exact ROC AUC, average precision and log loss. Rows with a null class or a
    score outside ``[0, 1]`` are excluded.
    """
    valid_rows = df.filter(is_positive.isNotNull() & F.col(score_col).between(0, 1))
    # Round first, then step down if needed, so a score equal to a threshold stays in that bin.
    nearest_threshold = f"int(round(score * 100 / {step})) * {step}"
    bins = (
        score_counts(valid_rows, is_positive, score_col)
        .groupBy(
            F.expr(
                f"{nearest_threshold} - if(score < {nearest_threshold} / 100, {step}, 0) AS threshold_pct"
            )
        )
        .agg(
            *alias_sql_exprs(
                p="sum(p)",
                n="sum(n)",
                wins="sum(n * (p_through - p / 2))",
                precisions="sum(p * (p_through / (p_through + n_through)))",
                loss=f"""-sum(p * ln(greatest(score, {MIN_PROBABILITY}))
                    + n * ln(greatest(1 - score, {MIN_PROBABILITY})))""",
            )
        )
    )
    thresholds = df.sparkSession.range(0, 101, step, 1).selectExpr(
        "int(id) AS threshold_pct"
    )
    all_bins = thresholds.join(bins, "threshold_pct", "left").fillna(0, ["p", "n"])
    global_window = (
        Window.partitionBy()
    )  # Safe unpartitioned: one row per threshold, 101 at most.
    cumulative_window = global_window.orderBy(F.desc("threshold_pct"))
    totals = all_bins.select(
        "threshold_pct",
        F.sum("p").over(cumulative_window).alias("tp"),
        F.sum("n").over(cumulative_window).alias("fp"),
        *(F.sum(name).over(global_window).alias(name) for name in bins.columns[1:]),
    )
    return totals.selectExpr(
        "threshold_pct",
        "tp",
        "fp",
        "p - tp AS fn",
        "n - fp AS tn",
        "if(p > 0 AND n > 0, wins / p / n, NULL) AS roc_auc",
        "if(p > 0 AND n > 0, precisions / p, NULL) AS average_precision",
        "try_divide(loss, p + n) AS log_loss",
    )


def _macro_means(condition: str = "true") -> list[Column]:
    return alias_sql_exprs(
        **{
            f"macro_{name}": f"avg({name}) FILTER (WHERE {condition})"
            for name in _METRIC_NAMES
        }
    )
