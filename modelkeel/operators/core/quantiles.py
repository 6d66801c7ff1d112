"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import ColumnOrName, alias_sql_exprs, pack_keys
from modelkeel.functions.numbers import finite, quantile_of_sorted
from modelkeel.operators.core.ordering import (
    TASK_ROWS,
    running_sums,
    split_large_groups,
)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: ColumnOrName,
    levels: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
    max_task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Compute linearly interpolated quantiles of each group's finite values, plus ``extra_aggs``.

    ``levels`` maps each output column name to a probability from 0 to 1. Groups of up to
    ``max_task_rows`` rows are sorted in one task; larger ones are ranked across tasks. The input
    is scanned more than once.
    """
    return quantiles_from_split_groups(
        *split_large_groups(df, keys, max_task_rows),
        keys,
        value_col,
        levels,
        extra_aggs,
    )


def quantiles_from_split_groups(
    small_groups_df: DataFrame,
    large_groups_df: DataFrame | None,
    keys: Sequence[str],
    value_col: ColumnOrName,
    levels: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Like `exact_quantiles`, but for input already split into small and large groups."""
    sorted_values = F.sort_array(F.collect_list(finite(value_col))).alias("_sorted")
    quantile_exprs = {
        name: quantile_of_sorted("_sorted", level) for name, level in levels.items()
    }
    summary_df = (
        small_groups_df.groupBy(*keys)
        .agg(*extra_aggs, sorted_values)
        .withColumns(quantile_exprs)
        .drop("_sorted")
    )
    if large_groups_df is not None:
        large_groups_df = large_groups_df.withColumn("_whole", pack_keys(keys))
        quantiles_df = ranked_quantiles(large_groups_df, ["_whole"], value_col, levels)
        aggregates_df = large_groups_df.groupBy("_whole", *keys).agg(
            F.count("*"), *extra_aggs
        )
        large_summary_df = aggregates_df.join(quantiles_df, "_whole", "left").select(
            summary_df.columns
        )
        summary_df = (
            summary_df.unionByName(large_summary_df) if keys else large_summary_df
        )
    return summary_df


def ranked_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: ColumnOrName,
    levels: Mapping[str, float],
) -> DataFrame:
    """Like `exact_quantiles`, but scans the input once. Use when all groups are likely to be large.

    Groups with no finite values are omitted.
    """
    quantile_exprs = {
        name: _interpolated_quantile_sql(level) for name, level in levels.items()
    }
    return (
        _cumulative_value_counts(df, keys, value_col)
        .groupBy(*keys)
        .agg(*alias_sql_exprs(**quantile_exprs))
    )


def cut_points(
    df: DataFrame,
    keys: Sequence[str],
    value_col: ColumnOrName,
    levels: Mapping[str, float],
) -> DataFrame:
    """Return, per group, the smallest finite value whose empirical CDF reaches each level."""
    cut_point_exprs = {
        name: f"min(_value) FILTER (WHERE count_through >= {level} * count_total)"
        for name, level in levels.items()
    }
    return (
        _cumulative_value_counts(df, keys, value_col)
        .groupBy(*keys)
        .agg(*alias_sql_exprs(**cut_point_exprs))
    )


def mid_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``<value_col>_rank`` per group and distinct finite value, averaging tied ranks."""
    rank = F.expr("count_through - (count - 1) / 2").alias(f"{value_col}_rank")
    return _cumulative_value_counts(df, keys, value_col).select(
        *keys, F.col("_value").alias(value_col), rank
    )


def _cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], value_col: ColumnOrName
) -> DataFrame:
    values_df = df.select(*keys, finite(value_col).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    return running_sums(
        values_df.groupBy(*keys, "_value").count(), keys, ["_value"], ["count"]
    )


def _interpolated_quantile_sql(level: float) -> str:
    rank = f"double({level}) * (count_total - 1)"
    lower = f"min(_value) FILTER (WHERE count_through > floor({rank}))"
    upper = f"min(_value) FILTER (WHERE count_through > ceil({rank}))"
    return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"
