"""Compute the depth-first order of spans in very large trees using joins instead of a traversal.

A span is entered after its ancestors, and after the subtrees of its and their earlier siblings.
Its position is therefore a path sum of subtree sizes. Subtree sizes and path sums each take
log2(depth) joins over *jump tables*, which pair each span with its ancestor 1, 2, 4... levels up.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import collect_in_order, alias_sql_exprs
from modelkeel.operators.core.ordering import running_sums
from modelkeel.workspace import materialize_as_parquet


def shapes_by_joins(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``span_count``, ``depth``, ``span_order`` and ``root_span`` per root ``span_id``.

    ``spans`` must contain the key columns, ``span_id``, ``parent_id``, ``root_id``, ``end_time``,
    and ``node``, the span serialized as a JSON object.
    """
    span_keys = [*keys, "span_id"]
    children = spans.filter("span_id != root_id").select(
        *span_keys, "parent_id", "end_time"
    )
    jump_tables = _build_ancestor_jump_tables(
        children.select(*span_keys, F.col("parent_id").alias("ancestor")), keys
    )
    sizes = _subtree_sizes(spans.select(*span_keys), jump_tables, keys)
    siblings = running_sums(
        children.join(sizes, span_keys),
        [*keys, "parent_id"],
        ["end_time", "span_id"],
        ["size"],
    )
    offsets = materialize_as_parquet(
        siblings.selectExpr(*span_keys, "size_through - size AS passed", "1 AS depth")
    )
    positioned_spans = (
        spans.join(sizes, span_keys)
        .join(
            offsets.selectExpr(*span_keys, "if(passed > 0, ',', '') AS comma"),
            span_keys,
            "left",
        )
        .join(_path_sums(offsets, jump_tables, keys), span_keys, "left")
        .fillna({"comma": "", "passed": 0, "depth": 0})
    )
    # Each finished span accounts for two earlier events (enter and exit), each ancestor for one.
    events_sql = """stack(2,
        2 * passed + depth, comma || left(node, length(node) - 1) || ',"children":[', string(NULL),
        2 * (passed + size) + depth - 1, ']}', span_id) AS (turn, text, finished)"""
    traversal = collect_in_order(F.struct("text", "finished"), "turn").alias("walk")
    return (
        positioned_spans.selectExpr(*keys, "root_id", "depth", "size", events_sql)
        .groupBy(*keys, F.col("root_id").alias("span_id"))
        .agg(*alias_sql_exprs(span_count="max(size)", depth="max(depth)"), traversal)
        .selectExpr(
            "* EXCEPT (walk)",
            "array_compact(walk.finished) AS span_order",
            "array_join(walk.text, '') AS root_span",
        )
    )


def _build_ancestor_jump_tables(
    parents: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    jump_tables = []
    jump_table = materialize_as_parquet(parents)
    while not jump_table.isEmpty():
        jump_tables.append(jump_table)
        next_jump = jump_table.selectExpr(
            *keys, "span_id AS ancestor", "ancestor AS further"
        )
        doubled = jump_table.join(next_jump, [*keys, "ancestor"])
        jump_table = materialize_as_parquet(
            doubled.selectExpr(*keys, "span_id", "further AS ancestor")
        )
    return jump_tables


def _subtree_sizes(
    spans: DataFrame, jump_tables: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Compute each span's subtree ``size``, doubling the levels covered with each jump table."""
    span_keys = [*keys, "span_id"]
    sizes = spans.withColumn("size", F.lit(1).cast("long"))
    for jump_table in jump_tables:
        descendant_sizes = sizes.join(jump_table, span_keys).selectExpr(
            *keys, "ancestor AS span_id", "size"
        )
        summed = (
            sizes.unionByName(descendant_sizes)
            .groupBy(*span_keys)
            .agg(F.sum("size").alias("size"))
        )
        sizes = materialize_as_parquet(summed)
    return sizes


def _path_sums(
    offsets: DataFrame, jump_tables: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Sum ``passed`` and ``depth`` up to the root, doubling the levels covered per jump table."""
    span_keys, sums = [*keys, "span_id"], offsets
    for jump_table in jump_tables:
        ancestor_sums = sums.selectExpr(
            *keys, "span_id AS ancestor", "struct(passed, depth) AS above"
        )
        inherited_sums = jump_table.join(ancestor_sums, [*keys, "ancestor"])
        sum_exprs = {
            name: f"{name} + zeroifnull(above.{name})" for name in ("passed", "depth")
        }
        sums = materialize_as_parquet(
            sums.join(inherited_sums, span_keys, "left").select(
                *span_keys, *alias_sql_exprs(**sum_exprs)
            )
        )
    return sums
