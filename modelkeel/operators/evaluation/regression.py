"""Regression metrics and diagnostic tables.

Operators take ``(by..., actual, predicted)`` rows, as returned by `select_finite_pairs`.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import (
    ColumnOrName,
    unpack_keys,
    alias_sql_exprs,
    pack_keys,
)
from modelkeel.functions.numbers import bin_edge, correlation, equal_width_bin, finite
from modelkeel.operators.core.frames import stack
from modelkeel.operators.core.guards import require_plain_names
from modelkeel.operators.core.joins import join_per_key
from modelkeel.operators.core.quantiles import exact_quantiles, mid_ranks

Evaluator = Column | Callable[[DataFrame, Sequence[str]], DataFrame]
"""A custom metric: either an aggregate expression over ``actual`` and ``predicted`` or, for
multi-pass metrics, a function from the pairs and key columns to a ``(keys..., value)`` table."""

ERROR_METRICS = {
    "row_count": "count(*)",
    "mae": "avg(abs(predicted - actual))",
    "mse": "avg(pow(predicted - actual, 2))",
    "rmse": "sqrt(avg(pow(predicted - actual, 2)))",
    "r2": """if(min(actual) < max(actual),
        1 - try_divide(avg(pow(predicted - actual, 2)), var_pop(actual)), NULL)""",
}


def select_finite_pairs(
    df: DataFrame,
    actual: ColumnOrName,
    predicted: ColumnOrName,
    by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Select ``actual`` and ``predicted``, keeping only rows where both are finite."""
    pairs = df.select(
        *by, finite(actual).alias("actual"), finite(predicted).alias("predicted")
    )
    return pairs.filter("actual IS NOT NULL AND predicted IS NOT NULL")


def regression_scores(
    pairs: DataFrame,
    by: Sequence[str] = (),
    custom: Mapping[str, Evaluator] | None = None,
) -> DataFrame:
    """Compute ``row_count``, ``mae``, ``mse``, ``rmse``, ``r2`` and each ``custom`` metric."""
    custom = custom or {}
    metric_names = [*ERROR_METRICS, *custom]
    require_plain_names([*by, *metric_names])
    keyed_pairs = pairs.withColumn("cohort", pack_keys(by))
    aggregates = [
        metric.alias(name)
        for name, metric in custom.items()
        if isinstance(metric, Column)
    ]
    scores = keyed_pairs.groupBy("cohort").agg(
        *alias_sql_exprs(**ERROR_METRICS), *aggregates
    )
    for name, evaluator in custom.items():
        if not isinstance(evaluator, Column):
            values = evaluator(keyed_pairs, ["cohort"]).withColumnRenamed("value", name)
            scores = scores.join(values, "cohort", "left")
    return scores.select(*unpack_keys("cohort", by), *metric_names)


def additional_metrics() -> dict[str, Evaluator]:
    """Return evaluators for scale-independent and outlier-robust metrics.

    ``mape`` skips zero targets, and ``rmsle`` is null if any value is negative.
    """
    target_range = "max(actual) - min(actual)"
    aggregates = {
        "explained_variance": f"""if({target_range} > 0,
            1 - try_divide(var_pop(predicted - actual), var_pop(actual)), NULL)""",
        "mape": "100 * avg(abs(try_divide(predicted - actual, actual)))",
        "rmsle": """if(min(least(actual, predicted)) >= 0,
            sqrt(avg(pow(log1p(predicted) - log1p(actual), 2))), NULL)""",
        "normalized_mae": f"try_divide({ERROR_METRICS['mae']}, {target_range})",
        "normalized_rmse": f"try_divide({ERROR_METRICS['rmse']}, {target_range})",
    }
    rank_metrics = {
        "median_absolute_error": median_absolute_error,
        "spearman": rank_correlation,
    }
    return {name: F.expr(sql) for name, sql in aggregates.items()} | rank_metrics


def rank_correlation(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the Spearman correlation of predicted and actual values. Usable as an `Evaluator`."""
    ranked = pairs
    for column in ("actual", "predicted"):
        ranked = join_per_key(ranked, mid_ranks(pairs, keys, column), [*keys, column])
    return ranked.groupBy(*keys).agg(
        correlation("actual_rank", "predicted_rank").alias("value")
    )


def median_absolute_error(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact median absolute error. Usable as an `Evaluator`."""
    return exact_quantiles(
        pairs, keys, F.expr("abs(predicted - actual)"), {"value": 0.5}
    )


def residual_tables(pairs: DataFrame, num_bins: int = 10) -> DataFrame:
    """Summarize predictions in equal-width bins for two diagnostic charts.

    ``residuals`` is binned by prediction error and ``predicted_true`` by actual value.
    """
    chart_exprs = {
        "residuals": F.expr("predicted - actual"),
        "predicted_true": "actual",
    }
    values = stack(pairs, ["actual", "predicted"], chart_exprs, "chart")
    ranges = values.groupBy("chart").agg(
        *alias_sql_exprs(low="min(value)", high="max(value)")
    )
    low, high = F.col("low"), F.col("high")
    aggregates = alias_sql_exprs(
        row_count="count(*)",
        mean_actual="avg(actual)",
        mean_predicted="avg(predicted)",
        stddev_predicted="stddev_pop(predicted)",
    )
    bin_stats = (
        values.join(F.broadcast(ranges), "chart")
        .groupBy(
            "chart",
            equal_width_bin(F.col("value"), low, high, num_bins).alias("bin_no"),
        )
        .agg(*aggregates)
    )
    return (
        ranges.withColumn("bin_no", F.expr(f"explode(sequence(0, {num_bins - 1}))"))
        .join(bin_stats, ["chart", "bin_no"], "left")
        .select(
            "chart",
            "bin_no",
            bin_edge(F.col("bin_no"), low, high, num_bins).alias("lower_bound"),
            bin_edge(F.col("bin_no") + 1, low, high, num_bins).alias("upper_bound"),
            F.zeroifnull("row_count").alias("row_count"),
            "mean_actual",
            "mean_predicted",
            "stddev_predicted",
        )
    )
