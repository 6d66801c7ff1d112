"""Find the best split for each tree node by exact search over all features and split points.

Rows are aggregated per node, feature and value. Numeric values are sorted by value and categories
by mean label (Breiman et al. 1984), then running sums score a candidate split after each value.
There is no binning or sampling, and high-cardinality features are distributed across the cluster.
"""

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs, lookup, alias_columns
from modelkeel.operators.core.frames import stack
from modelkeel.operators.core.ordering import running_sums
from modelkeel.workspace import pin

_SUM_COLUMNS = ("rows", "weight", "wanted")
_MIN_GAIN = 1e-12


class NumericSplit(NamedTuple):
    """A split sending values <= ``threshold`` left, plus null and NaN if ``takes_missing``."""

    column: str
    threshold: float
    takes_missing: bool


class CategoricalSplit(NamedTuple):
    """A split on category membership.

    ``listed`` holds each ``value`` on the side with fewer categories, and ``is_left`` indicates
    whether that side is the left child.
    """

    column: str
    listed: DataFrame
    is_left: bool


def find_best_splits(
    df: DataFrame, columns: Sequence[str], min_rows: int
) -> dict[int, NumericSplit | CategoricalSplit]:
    """Return the split that most reduces ``label`` variance for each splittable ``node_id``.

    ``weight`` must be positive, and ``columns`` must be doubles or strings. Each child gets at
    least ``min_rows`` rows. In string columns, null is treated as its own category.
    """
    order_by = ["rank", "text"]
    missing_stats = {
        f"missing_{name}": F.expr(f"if(isnan(rank), {name}, 0)")
        for name in _SUM_COLUMNS
    }
    value_stats = _cells(df, columns).withColumns({**missing_stats, "cells": F.lit(1)})
    value_stats = pin(
        running_sums(
            value_stats,
            ["node_id", "column"],
            order_by,
            [*_SUM_COLUMNS, *missing_stats, "cells"],
        )
    )
    split_fields = ["column", "cells_through", "cells_total", "rank", "takes_missing"]
    # Round the gain to float precision so that tie-breaking does not depend on summation order.
    sort_key = F.col("gain").cast("float"), -F.array_position(
        F.lit(list(columns)), F.col("column")
    )
    best_df = (
        _score_candidate_splits(value_stats, min_rows)
        .groupBy("node_id")
        .agg(F.max(F.struct(*sort_key, *split_fields)))
    )
    best_by_node = dict(best_df.collect())
    if not best_by_node:
        return {}

    def get_split_field(field: str) -> Column:
        return lookup(
            "node_id", {node: split[field] for node, split in best_by_node.items()}
        )

    selected_stats = value_stats.filter(F.col("column") == get_split_field("column"))
    next_values = selected_stats.filter(
        F.col("cells_through") == get_split_field("cells_through") + 1
    )
    next_ranks = dict(next_values.select("node_id", "rank").collect())
    splits = {}
    for node, split in best_by_node.items():
        if dict(df.dtypes)[split.column] == "string":
            is_left = 2 * split.cells_through <= split.cells_total
            is_smaller_side = (F.col("cells_through") <= split.cells_through) == is_left
            categories = selected_stats.filter(
                (F.col("node_id") == node) & is_smaller_side
            )
            splits[node] = CategoricalSplit(
                split.column, categories.selectExpr("text AS value"), is_left
            )
        else:
            threshold = _split_threshold(split.rank, next_ranks[node])
            splits[node] = NumericSplit(split.column, threshold, split.takes_missing)
    return splits


def _split_threshold(low: float, high: float) -> float:
    """Return a finite threshold separating two values, or infinity if ``high`` is NaN (missing)."""
    if math.isnan(high):
        return math.inf
    midpoint = low / 2 + high / 2
    return max(midpoint if midpoint < high else low, -sys.float_info.max)


def _cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate per node, column and value, with sort key ``rank`` (NaN for missing numbers)."""
    categorical_columns = [
        name for name in columns if dict(df.dtypes)[name] == "string"
    ]

    def to_value_struct(name: str) -> Column:
        column = F.col(name)
        null_fields = {
            "number": F.lit(None).cast("double"),
            "text": F.lit(None).cast("string"),
        }
        if name in categorical_columns:
            return F.struct(
                *alias_columns(
                    null_fields | {"text": F.when(column.isNotNull(), column)}
                )
            )
        return F.struct(
            *alias_columns(null_fields | {"number": F.when(~column.isNaN(), column)})
        )

    mean_label = F.when(
        F.col("column").isin(categorical_columns), F.expr("round(wanted / weight, 12)")
    )
    return (
        stack(
            df,
            ["node_id", "label", "weight"],
            {n: to_value_struct(n) for n in columns},
            "column",
        )
        .groupBy("node_id", "column", "value.number", "value.text")
        .agg(
            *alias_sql_exprs(
                rows="count(*)", wanted="sum(weight * label)", weight="sum(weight)"
            )
        )
        .withColumn("rank", F.coalesce("number", mean_label, F.lit(math.nan)))
    )


def _score_candidate_splits(value_stats: DataFrame, min_rows: int) -> DataFrame:
    """Score a split after each value, plus a variant that sends missing numeric values left."""
    missing_options = "if(missing_rows_total > missing_rows_through, array(false, true), array(false))"
    left_sums = {
        f"left_{name}": f"{name}_through + if(takes_missing, missing_{name}_total, 0)"
        for name in _SUM_COLUMNS
    }
    left_residual = "left_wanted - left_weight * wanted_total / weight_total"
    gain = f"try_divide(pow({left_residual}, 2), left_weight * (weight_total - left_weight))"
    return (
        value_stats.withColumn("takes_missing", F.explode(F.expr(missing_options)))
        .select("*", *alias_sql_exprs(**left_sums))
        .filter(f"least(left_rows, rows_total - left_rows) >= {max(min_rows, 1)}")
        .withColumn("gain", F.expr(gain))
        .filter(F.col("gain") * F.col("rows_total") > _MIN_GAIN)
    )
