"""Shallow decision trees expressed as readable rules, with one SQL condition per node.

Trees are grown level by level with `find_best_splits`, so they can isolate a segment of a few dozen
rows in a table of any size. Learners that only split at quantiles cannot.
"""

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from modelkeel.functions.columns import (
    collect_in_order,
    alias_columns,
    quote_identifier,
)
from modelkeel.operators.core.frames import create_literal_table, union_all
from modelkeel.operators.core.joins import broadcast_if_small, join_per_key
from modelkeel.operators.insights.best_splits import (
    CategoricalSplit,
    NumericSplit,
    find_best_splits,
)
from modelkeel.workspace import pin

_Splits = dict[int, NumericSplit | CategoricalSplit]


class RuleTree(NamedTuple):
    """A fitted tree, stored as two DataFrames to keep category values out of Python and query plans."""

    placed: DataFrame
    """The leaf ``node_id`` and the passthrough columns of each input row."""
    conditions: DataFrame
    """For each ``node_id``, the SQL ``condition`` that selects its rows."""


def fit_rule_tree(
    df: DataFrame,
    features: Sequence[str],
    is_positive: Column,
    max_depth: int,
    min_rows: int,
    weight: Column | None = None,
    **passthrough_cols: Column,
) -> RuleTree:
    """Fit a tree that separates positive rows from the rest using weighted Gini impurity.

    The root is node 1 and node n has children 2n and 2n + 1. ``df`` should be pinned. Non-numeric
    features are treated as categorical, and their conditions list the side with fewer categories.
    """
    feature_names = {f"x{index}": name for index, name in enumerate(features)}
    dtypes = {name: df.schema[name].dataType for name in features}
    feature_cols = {
        alias: F.col(name).cast(
            "double" if isinstance(dtypes[name], NumericType) else "string"
        )
        for alias, name in feature_names.items()
    }
    weight = F.lit(1.0) if weight is None else weight
    training_cols = {
        "node_id": F.lit(1),
        "label": is_positive.cast("double"),
        "weight": weight,
    }
    assigned_df = df.select(
        alias_columns(feature_cols | training_cols | passthrough_cols)
    )
    splits = {}
    for level in range(max_depth):
        new_splits = find_best_splits(
            assigned_df.filter(F.col("node_id") >= 2**level),
            list(feature_names),
            min_rows,
        )
        if not new_splits:
            break
        assigned_df = pin(_route_to_children(assigned_df, new_splits))
        splits = splits | new_splits
    return RuleTree(
        assigned_df.select("node_id", *passthrough_cols),
        _build_node_conditions(df.sparkSession, splits, feature_names),
    )


def path_to(node_id: int) -> list[int]:
    """Return the node IDs on the path from the root to the given node, inclusive."""
    return [node_id >> shift for shift in reversed(range(node_id.bit_length()))]


def _route_to_children(df: DataFrame, splits: _Splits) -> DataFrame:
    """Reassign the rows of each split node to its left or right child."""
    node_id, joined_df = F.col("node_id"), df
    if categorical_splits := {
        n: s for n, s in splits.items() if isinstance(s, CategoricalSplit)
    }:
        lookup_df = union_all(
            s.listed.withColumn("node_id", F.lit(n))
            for n, s in categorical_splits.items()
        )
        lookup_df = broadcast_if_small(lookup_df.withColumn("is_listed", F.lit(True)))
        value = F.coalesce(
            *(
                F.when(node_id == n, F.col(s.column))
                for n, s in categorical_splits.items()
            )
        )
        joined_df = join_per_key(
            df.withColumn("value", value), lookup_df, ["node_id", "value"], "left"
        )

    def goes_right(split: NumericSplit | CategoricalSplit) -> Column:
        if isinstance(split, CategoricalSplit):
            return F.isnull("is_listed") == split.is_left
        return ~F.expr(_numeric_predicate(split.column, split))

    child_ids = (
        F.when(node_id == n, 2 * n + goes_right(s).cast("int"))
        for n, s in splits.items()
    )
    return joined_df.withColumn("node_id", F.coalesce(*child_ids, node_id)).select(
        df.columns
    )


def _build_node_conditions(
    spark: SparkSession, splits: _Splits, feature_names: dict[str, str]
) -> DataFrame:
    root_df = create_literal_table(
        spark, [(1, "true")], "node_id int, condition string"
    )
    if not splits:
        return root_df

    def build_left_predicate(split: NumericSplit | CategoricalSplit) -> DataFrame:
        identifier = _sql_identifier(feature_names[split.column])
        if isinstance(split, CategoricalSplit):
            return _categorical_predicate(identifier, split)
        return create_literal_table(
            spark, [(_numeric_predicate(identifier, split),)], "test string"
        )

    predicates_df = union_all(
        build_left_predicate(s).withColumn("parent", F.lit(n))
        for n, s in splits.items()
    )
    path_edges = [
        (node_id, path_node // 2, "NOT " if path_node % 2 else "")
        for parent in splits
        for node_id in (2 * parent, 2 * parent + 1)
        for path_node in path_to(node_id)[1:]
    ]
    paths_df = create_literal_table(
        spark, path_edges, "node_id int, parent int, negation string"
    )
    condition = F.array_join(
        collect_in_order(F.concat("negation", "test"), "parent"), " AND "
    )
    # Materialize first; otherwise the constant join key of a single split causes a nested-loop join.
    by_node = (
        pin(predicates_df).join(F.broadcast(paths_df), "parent").groupBy("node_id")
    )
    return root_df.unionByName(by_node.agg(condition.alias("condition")))


def _numeric_predicate(identifier: str, split: NumericSplit) -> str:
    """Return the SQL predicate that routes a row to the left child."""
    value = f"CAST({identifier} AS DOUBLE)"
    if split.threshold == math.inf:
        return f"coalesce(NOT isnan({value}), false)"
    if split.takes_missing:
        return f"coalesce({value} <= {_sql_double_literal(split.threshold)} OR isnan({value}), true)"
    return f"coalesce({value} <= {_sql_double_literal(split.threshold)}, false)"


def _categorical_predicate(identifier: str, split: CategoricalSplit) -> DataFrame:
    """Return a single row whose ``test`` column is the SQL predicate for the left child."""
    categories_df = split.listed.agg(
        F.sort_array(F.collect_list("value")).alias("listed"),
        ((F.count_if(F.isnull("value")) > 0) == split.is_left).alias("takes_null"),
    )
    membership_check = F.concat(
        F.lit(
            f"coalesce(CAST({identifier} AS STRING) {'IN' if split.is_left else 'NOT IN'} ("
        ),
        F.array_join(F.transform("listed", _sql_string_literal), ", "),
        F.when(F.col("takes_null"), "), true)").otherwise("), false)"),
    )
    null_check = F.when(F.col("takes_null"), f"({identifier} IS NULL)").otherwise(
        f"({identifier} IS NOT NULL)"
    )
    return categories_df.select(
        F.when(F.size("listed") > 0, membership_check)
        .otherwise(null_check)
        .alias("test")
    )


def _sql_identifier(column: str) -> str:
    return (
        column if re.fullmatch(r"\w+", column, re.ASCII) else quote_identifier(column)
    )


def _sql_double_literal(value: float) -> str:
    literal = repr(value).upper()
    return literal if "E" in literal else f"{literal}E0"


def _sql_string_literal(value: Column) -> Column:
    """Build a string literal without quote or backslash escapes, which vary across SQL dialects."""
    for character in "'\\":
        value = F.replace(
            value, F.lit(character), F.lit(f"' || chr({ord(character)}) || '")
        )
    return F.concat(F.lit("'"), value, F.lit("'"))
