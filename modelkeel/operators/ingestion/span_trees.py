"""Build span trees of arbitrary depth and width.

A *root* is a span whose parent is not among the spans with the same keys. Spans whose parent chain
leads into a cycle have no root and are dropped. Inputs have one row per span, with the keys,
``span_id``, ``parent_id``, ``start_time`` and ``end_time``. They should be pinned because they are
read repeatedly.

Nearly all traces are small, and are linked in batches within a task after a single shuffle. Traces
with more than ``task_spans`` spans are processed with distributed joins, and are only collected
into a single row for the final result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.operators.core.ordering import split_large_groups, with_position
from modelkeel.operators.ingestion.trace_batches import (
    LINKS_SCHEMA,
    SHAPES_SCHEMA,
    link_batch,
    shape_batch,
)
from modelkeel.operators.ingestion.tree_order import shapes_by_joins
from modelkeel.workspace import pin, materialize_as_parquet

MAX_SPANS_PER_TASK = 10_000
SHAPE_COLUMNS = ("depth", "span_order", "root_span")


def build_trees(
    spans: DataFrame,
    keys: Sequence[str],
    node_fields: Sequence[str],
    task_spans: int = MAX_SPANS_PER_TASK,
) -> DataFrame:
    """Return each root span with the `measure_trees` columns and the structure of its tree.

    ``depth`` is the length of the longest root-to-leaf path. ``span_order`` lists the spans in
    post-order, with siblings sorted by end time. ``root_span`` is the tree as JSON: each node has
    the span's ID, its ``node_fields`` and its ``children``.
    """
    node = F.to_json(F.struct("span_id", *node_fields))
    small_traces, large_traces = split_large_groups(spans, keys, task_spans)
    trees = _link_in_task(small_traces, keys, node)
    if large_traces is None:
        return trees
    span_keys = [*keys, "span_id"]
    nodes = large_traces.select(*span_keys, "parent_id", "end_time", node.alias("node"))
    shapes = shapes_by_joins(
        pin(nodes.join(find_roots(large_traces, keys), span_keys)), keys
    )
    roots = pin(large_traces.join(shapes, span_keys))
    return trees.unionByName(_rank_roots(roots, keys))


def measure_trees(
    spans: DataFrame, keys: Sequence[str], task_spans: int = MAX_SPANS_PER_TASK
) -> DataFrame:
    """Return each root span with its tree's ``span_count``, without collecting large trees.

    ``roots`` counts the roots with the same keys, and ``root_rank`` is the root's 0-based rank
    among them by start time.
    """
    return select_roots(link_spans(spans, keys, task_spans))


def link_spans(
    spans: DataFrame, keys: Sequence[str], task_spans: int = MAX_SPANS_PER_TASK
) -> DataFrame:
    """Add each span's ``root_id``, which is null if its parent chain leads into a cycle.

    Root spans also get the columns described in `measure_trees`.
    """
    small_traces, large_traces = split_large_groups(spans, keys, task_spans)
    linked_small = _find_roots_in_task(small_traces, keys)
    if large_traces is None:
        return linked_small
    span_keys = [*keys, "span_id"]
    members = find_roots(large_traces, keys)
    tree_sizes = members.groupBy(*keys, F.col("root_id").alias("span_id")).agg(
        *alias_sql_exprs(span_count="count(*)")
    )
    ranked = _rank_roots(
        large_traces.select(*span_keys, "start_time").join(tree_sizes, span_keys), keys
    )
    linked_large = large_traces.join(members, span_keys, "left").join(
        ranked.drop("start_time"), span_keys, "left"
    )
    return linked_small.unionByName(linked_large)


def select_roots(linked_spans: DataFrame) -> DataFrame:
    """Filter the output of `link_spans` to root spans, giving the result of `measure_trees`."""
    return linked_spans.filter("root_id = span_id").drop("root_id")


def find_tree_members(
    spans: DataFrame, keys: Sequence[str], task_spans: int = MAX_SPANS_PER_TASK
) -> DataFrame:
    """Return ``(keys..., span_id, root_id)`` for every span that has a root."""
    linked_spans = link_spans(spans, keys, task_spans).filter("root_id IS NOT NULL")
    return linked_spans.select(*keys, "span_id", "root_id")


def find_roots(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the same result as `find_tree_members` using only joins.

    Uses pointer jumping: each iteration replaces a span's ancestor with that ancestor's ancestor,
    so depth d takes log2(d) joins. Only unresolved spans are rewritten. If an iteration resolves
    none, all remaining spans lead into cycles.
    """
    join_keys = [*keys, "ancestor"]
    existing_ids = spans.selectExpr(*keys, "span_id AS ancestor", "true AS is_present")
    links = materialize_as_parquet(
        spans.selectExpr(*keys, "span_id", "parent_id AS ancestor")
        .join(existing_ids, join_keys, "left")
        .selectExpr(
            *keys,
            "span_id",
            "if(is_present, ancestor, span_id) AS ancestor",
            "is_present IS NULL AS at_root",
        )
    )
    resolved = links.filter("at_root")
    unresolved = links.filter("NOT at_root")
    while links.select("at_root").distinct().count() == 2:
        ancestor_links = resolved.unionByName(unresolved).selectExpr(
            *keys, "span_id AS ancestor", "ancestor AS further", "at_root"
        )
        links = materialize_as_parquet(
            unresolved.drop("at_root")
            .join(ancestor_links, join_keys)
            .selectExpr(*keys, "span_id", "further AS ancestor", "at_root")
        )
        resolved = resolved.unionByName(links.filter("at_root"))
        unresolved = links.filter("NOT at_root")
    return resolved.selectExpr(*keys, "span_id", "ancestor AS root_id")


def _rank_roots(roots: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_position(roots, keys, ["start_time", "span_id"], "root_rank", "roots")


def _find_roots_in_task(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each group in start time order and find its roots. Only IDs are sent to Python."""
    span_struct = F.struct(
        "start_time", "span_id", *spans.drop(*keys, "start_time", "span_id").columns
    )
    return (
        spans.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(span_struct)).alias("spans"))
        .withColumn(
            "links",
            F.arrow_udf(link_batch, LINKS_SCHEMA)("spans.span_id", "spans.parent_id"),
        )
        .select(*keys, F.inline(F.arrays_zip("spans", "links")))
        .select(*keys, "spans.*", "links.*")
    )


def _link_in_task(spans: DataFrame, keys: Sequence[str], node: Column) -> DataFrame:
    """Collect each group and build its trees. Python receives only IDs and nodes, not payloads."""
    other_cols = spans.drop(*keys, "end_time", "span_id").columns
    span_struct = F.struct("end_time", "span_id", *other_cols, node.alias("_node"))
    shape_udf = F.arrow_udf(shape_batch, SHAPES_SCHEMA)
    sorted_roots = """sort_array(transform(trees, tree ->
        struct(spans[tree.at].start_time, spans[tree.at].span_id, spans[tree.at] AS root, tree)))"""
    return (
        spans.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(span_struct)).alias("spans"))
        .withColumn(
            "trees", shape_udf("spans.span_id", "spans.parent_id", "spans._node")
        )
        .selectExpr(
            *keys,
            "bigint(size(trees)) AS roots",
            f"posexplode({sorted_roots}) AS (root_rank, ranked)",
        )
        .selectExpr(
            *keys,
            "ranked.root.*",
            "bigint(root_rank) AS root_rank",
            "roots",
            "bigint(size(ranked.tree.span_order)) AS span_count",
            *(f"ranked.tree.{name}" for name in SHAPE_COLUMNS),
        )
        .drop("_node")
    )
