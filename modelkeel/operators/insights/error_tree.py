"""A shallow decision tree that finds the regions with a model's highest and lowest error rates."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.operators.core.frames import create_literal_table
from modelkeel.operators.core.guards import require_rows
from modelkeel.operators.insights.rule_trees import fit_rule_tree, path_to
from modelkeel.workspace import pin

_NUM_HIGHLIGHTED = 3
_SCHEMA = """node_id int, is_leaf boolean, row_count bigint, errors bigint,
    error_rate double, is_worst boolean, is_best boolean"""


def error_tree(
    df: DataFrame,
    features: Sequence[str],
    is_error: Column,
    depth: int = 3,
    min_rows: int = 20,
) -> DataFrame:
    """Return one row per tree node, with the SQL ``condition`` that selects its input rows.

    The root is node 1 and node n has children 2n and 2n + 1. The three leaves with the highest
    error rate are flagged ``is_worst``, and the three with the lowest ``is_best``.
    """
    valid_df = require_rows(
        pin(df.select(*features, is_error.alias("_error")).dropna(subset="_error"))
    )
    tree = fit_rule_tree(
        valid_df, features, F.col("_error"), depth, min_rows, is_error=F.col("_error")
    )
    leaf_counts = (
        tree.placed.groupBy("node_id")
        .agg(F.count("*"), F.count_if("is_error"))
        .collect()
    )
    sizes, errors = Counter(), Counter()
    for leaf, leaf_size, leaf_errors in leaf_counts:
        for node in path_to(leaf):
            sizes[node] += leaf_size
            errors[node] += leaf_errors
    error_rates = {node: errors[node] / size for node, size in sizes.items()}
    leaves = sorted(row.node_id for row in leaf_counts)
    worst = sorted(leaves, key=error_rates.get, reverse=True)[:_NUM_HIGHLIGHTED]
    best = sorted(leaves, key=error_rates.get)[:_NUM_HIGHLIGHTED]
    nodes = [
        (
            node,
            node in leaves,
            size,
            errors[node],
            error_rates[node],
            node in worst,
            node in best,
        )
        for node, size in sizes.items()
    ]
    node_metrics = F.broadcast(create_literal_table(df.sparkSession, nodes, _SCHEMA))
    return (
        tree.conditions.join(node_metrics, "node_id")
        .coalesce(1)
        .sortWithinPartitions("node_id")
    )
