"""Model metrics by cohort, sensitive group, feature slice and error matrix cell.

``metrics`` arguments map a name to an aggregate Column, so any metric can be broken down.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import (
    all_of,
    alias_sql_exprs,
    is_true,
    alias_columns,
    fill_null,
    quote_identifier,
)
from modelkeel.functions.numbers import equal_width_bin, finite
from modelkeel.operators.core.frames import create_literal_table, stack, union_all
from modelkeel.operators.core.ordering import top_per_group
from modelkeel.operators.core.quantiles import cut_points
from modelkeel.operators.monitoring.features import Features, drop_incomplete_rows

_TARGET_PATTERN = re.compile(r"\s*(<=|>=|<|>)\s*(-?\d*\.?\d+)\s*", re.ASCII)


def two_class_metrics(
    is_positive: Column, predicts_positive: Column
) -> dict[str, Column]:
    """Build aggregates for error counts, accuracy, precision and recall (null if undefined)."""
    true_positives = F.count_if(is_positive & predicts_positive)
    return {
        "false_positives": F.count_if(~is_positive & predicts_positive),
        "false_negatives": F.count_if(is_positive & ~predicts_positive),
        "accuracy": fraction_where(is_positive == predicts_positive),
        "precision": F.try_divide(true_positives, F.count_if(predicts_positive)),
        "recall": F.try_divide(true_positives, F.count_if(is_positive)),
    }


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows that meet a condition."""
    return F.count_if(condition) / F.count("*")


def scorecard(
    df: DataFrame,
    cohorts: Mapping[str, Column],
    metrics: Mapping[str, Column],
    targets: Mapping[str, str],
) -> DataFrame:
    """Compute metrics for each named cohort and check them against the targets.

    Cohorts may overlap or be empty. ``targets`` maps metric names to comparisons like ``">= 0.8"``.
    """
    meets_targets = all_of(
        [_target(name, comparison, metrics) for name, comparison in targets.items()]
    )
    memberships = F.array(
        *(F.when(condition, name) for name, condition in cohorts.items())
    )
    # Add every row to a null cohort to compute the denominator of the shares in the same pass.
    exploded_df = df.withColumn(
        "cohort", F.explode(F.array_union(memberships, F.array(F.lit(None))))
    )
    total_rows = F.max("row_count").over(Window.partitionBy())
    cohort_metrics = (
        exploded_df.groupBy("cohort")
        .agg(F.count("*").alias("row_count"), *alias_columns(metrics))
        .withColumn("share", F.col("row_count") / total_rows)
    )
    count_columns = [name for name, dtype in cohort_metrics.dtypes if dtype == "bigint"]
    return (
        create_literal_table(df.sparkSession, zip(cohorts), "cohort string")
        .join(cohort_metrics, "cohort", "left")
        .fillna(0, [*count_columns, "share"])
        .select(
            "cohort",
            "row_count",
            "share",
            *metrics,
            is_true(meets_targets).alias("meets_targets"),
        )
    )


def fairness(
    df: DataFrame,
    attributes: Sequence[str],
    is_selected: Column,
    is_error: Column,
    listed: int = 20,
) -> DataFrame:
    """Return selection and error rates for the ``listed`` largest groups of each attribute.

    Disparity metrics are computed across all of the attribute's groups.
    """
    values = {name: F.col(name).cast("string") for name in attributes}
    outcomes = [is_selected.alias("selected"), is_error.alias("error")]
    group_rates = (
        stack(df, outcomes, values, "attribute", "group_value")
        .filter("group_value IS NOT NULL")
        .groupBy("attribute", "group_value")
        .agg(
            F.count("*").alias("row_count"),
            fraction_where(F.col("selected")).alias("selection_rate"),
            fraction_where(F.col("error")).alias("error_rate"),
        )
    )
    disparities = group_rates.groupBy("attribute").agg(
        *alias_sql_exprs(
            selection_difference="max(selection_rate) - min(selection_rate)",
            selection_ratio="try_divide(min(selection_rate), max(selection_rate))",
            error_difference="max(error_rate) - min(error_rate)",
            lowest_group="min(struct(selection_rate, group_value)).group_value",
            highest_group="min(struct(-selection_rate, group_value)).group_value",
        )
    )
    largest_groups = top_per_group(
        group_rates, ["attribute"], [F.desc("row_count"), "group_value"], listed
    )
    return largest_groups.drop("place").join(F.broadcast(disparities), "attribute")


def feature_slices(
    df: DataFrame, features: Features, metrics: Mapping[str, Column], leading: int = 3
) -> DataFrame:
    """Compute metrics by quartile for numerical features and by top value for categorical ones.

    Slices are ``q1`` to ``q4``, ``=value`` for the ``leading`` most frequent values or ``other``
    for the rest, and ``missing``. Scans the input 4 times.
    """
    bucketed_dfs = []
    if features.numerical:
        bucketed_dfs.append(_bucket_by_quartile(df, features.numerical))
    if features.categorical:
        bucketed_dfs.append(_bucket_by_top_values(df, features.categorical, leading))
    slices = union_all(bucketed_dfs).groupBy("feature_name", "slice")
    share = F.col("row_count") / F.sum("row_count").over(
        Window.partitionBy("feature_name")
    )
    return slices.agg(F.count("*").alias("row_count"), *alias_columns(metrics)).select(
        "feature_name", "slice", "row_count", share.alias("share"), *metrics
    )


def error_matrix(
    df: DataFrame, axes: Features, is_error: Column, bins: int = 8
) -> DataFrame:
    """Compute the error rate by one or two features, with subtotals; numerical features are binned.

    ``scope`` is ``cell``, ``total`` or the name of the feature a subtotal is grouped by. Rolled-up
    features are set to -1 (numerical) or ``*`` (categorical).
    """
    if len(axes.names) not in (1, 2):
        raise InvalidInputError("An error matrix has one or two features.")
    valid_df = drop_incomplete_rows(df, axes).select(
        *axes.names, is_error.alias("_error")
    )
    for name in axes.numerical:
        value = F.col(name).cast("double")
        bounds = valid_df.agg(F.min(value), F.max(value)).first()
        low, high = (F.lit(bound).cast("double") for bound in bounds)
        valid_df = valid_df.withColumn(name, equal_width_bin(value, low, high, bins))
    grouped_features = F.array_compact(
        F.array(*(F.when(F.isnotnull(name), name) for name in axes.names))
    )
    scope = F.when(F.size(grouped_features) == len(axes.names), "cell").otherwise(
        F.get(grouped_features, 0)
    )
    cells = valid_df.cube(*axes.names).agg(
        *alias_sql_exprs(row_count="count(*)", errors="count_if(_error)")
    )
    return cells.select(
        fill_null(scope, "total").alias("scope"),
        *(fill_null(name, -1).alias(name) for name in axes.numerical),
        *(
            fill_null(F.col(name).cast("string"), "*").alias(name)
            for name in axes.categorical
        ),
        "row_count",
        "errors",
        F.expr("errors / row_count AS error_rate"),
    )


def _bucket_by_quartile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted_df = stack(
        df, ["*"], {name: finite(name) for name in columns}, value_column="_number"
    )
    quartiles = cut_points(
        unpivoted_df,
        ["feature_name"],
        "_number",
        {"_q1": 0.25, "_q2": 0.5, "_q3": 0.75},
    )
    slice_sql = """CASE WHEN _number IS NULL THEN 'missing' WHEN _number <= _q1 THEN 'q1'
        WHEN _number <= _q2 THEN 'q2' WHEN _number <= _q3 THEN 'q3' ELSE 'q4' END AS slice"""
    return unpivoted_df.join(F.broadcast(quartiles), "feature_name", "left").selectExpr(
        "*", slice_sql
    )


def _bucket_by_top_values(
    df: DataFrame, columns: Sequence[str], leading: int
) -> DataFrame:
    keys = ["feature_name", "_category"]
    unpivoted_df = stack(
        df, ["*"], {name: F.col(name).cast("string") for name in columns}, *keys
    )
    counts = (
        unpivoted_df.dropna(subset="_category")
        .groupBy(keys)
        .agg(F.count("*").alias("_uses"))
    )
    top_values = top_per_group(
        counts, ["feature_name"], [F.desc("_uses"), "_category"], leading, "_place"
    )
    slice_sql = """CASE WHEN _category IS NULL THEN 'missing' WHEN _place IS NULL THEN 'other'
        ELSE '=' || _category END AS slice"""
    return unpivoted_df.join(F.broadcast(top_values), keys, "left").selectExpr(
        "*", slice_sql
    )


def _target(metric: str, comparison: str, metrics: Mapping[str, Column]) -> Column:
    match = _TARGET_PATTERN.fullmatch(comparison)
    if metric not in metrics or not match:
        raise InvalidInputError(
            f"{metric} {comparison!r} is not a measured metric with a comparison."
        )
    return F.expr(f"{quote_identifier(metric)} {match[1]} double('{match[2]}')")
