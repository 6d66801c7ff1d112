"""Point-in-time reconstruction of each span tree as of its root's write time.

The spans written by then may contain a gap that ends the root's session, even if late-arriving
spans fill it afterwards. For each time slot its tree covers, a root therefore does an as-of lookup
of its trace's earliest and latest end time in that slot. The lookup is a running maximum in arrival
order, which avoids joining every root to every span of the trace.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.functions.times import to_instant
from modelkeel.operators.core.frames import union_all
from modelkeel.operators.core.ordering import running_maxima
from modelkeel.operators.ingestion.span_trees import link_spans, measure_trees
from modelkeel.workspace import pin


def count_spans_on_arrival(
    spans: DataFrame, roots: DataFrame, keys: Sequence[str], session_gap: timedelta
) -> DataFrame:
    """Return ``(keys..., span_id, span_count)`` for each of ``roots`` as of its write time.

    ``spans`` must be pinned and deduplicated, have a ``written_at`` column and include ``roots``.
    Consecutive end times more than ``session_gap`` apart start a new session, and spans cannot be
    linked across sessions.
    """
    tree_keys = [*keys, "tree"]
    gap_micros = session_gap // timedelta(microseconds=1)
    end_micros = F.unix_micros(to_instant("end_time")).alias("ended")
    spans = spans.select(
        *keys, "span_id", "parent_id", "start_time", "written_at", end_micros
    )
    arrived_spans = pin(
        link_spans(spans, keys)
        .selectExpr(*spans.columns, "root_id AS tree")
        .join(
            roots.selectExpr(*keys, "span_id AS tree", "written_at AS asked_at"),
            tree_keys,
        )
        .filter("written_at < asked_at OR span_id = tree")
    )
    bounds = _find_session_bounds(spans, arrived_spans, keys, gap_micros)
    session_spans = arrived_spans.join(bounds, tree_keys).filter(
        "(ended > below AND ended < above) IS NOT FALSE"
    )
    session_spans = pin(
        session_spans.select(*tree_keys, "span_id", "parent_id", "start_time")
    )
    tree_stats = measure_trees(session_spans, tree_keys).filter("span_id = tree")
    return tree_stats.select(*keys, "span_id", "span_count")


def _find_session_bounds(
    spans: DataFrame, arrived_spans: DataFrame, keys: Sequence[str], gap_micros: int
) -> DataFrame:
    """Find the exclusive bounds of each root's session as of the root's write time.

    ``below`` and ``above`` are the nearest earlier and later end times across a session gap.
    """
    tree_keys = [*keys, "tree"]
    slot_expr = f"(ended - pmod(ended, {gap_micros})) DIV {gap_micros}"
    tree_slots = arrived_spans.groupBy(
        *tree_keys, F.col("asked_at").alias("written_at")
    ).agg(
        F.expr("max(if(span_id = tree, ended, NULL)) AS own"),
        F.expr(f"sequence(min({slot_expr}), max({slot_expr})) AS slots"),
    )
    lookups = tree_slots.withColumn("slot", F.explode("slots")).drop("slots")
    span_ends = spans.select(
        *keys,
        "written_at",
        *alias_sql_exprs(slot=slot_expr, high="ended", low="-ended"),
    )
    # On equal write times, lookup rows sort before span rows, whose tree is null.
    order_by = ["written_at", F.asc_nulls_last("tree"), "high"]
    maxima = running_maxima(
        union_all([lookups, span_ends]), [*keys, "slot"], order_by, ["high", "low"]
    )
    root_end = f"if(own - pmod(own, {gap_micros}) = slot * {gap_micros}, own, NULL)"
    slot_bounds = alias_sql_exprs(
        first=f"least(-low_through, {root_end})",
        last=f"greatest(high_through, {root_end})",
    )
    nonempty_slots = (
        maxima.filter("tree IS NOT NULL")
        .select(*tree_keys, "own", *slot_bounds)
        .dropna(subset="first")
    )
    previous_end = F.lag("last").over(Window.partitionBy(*tree_keys).orderBy("first"))
    is_gap = f"first - before > {gap_micros}"
    session_bounds = alias_sql_exprs(
        below=f"max(if({is_gap} AND first <= own, before, NULL))",
        above=f"min(if({is_gap} AND first > own, first, NULL))",
    )
    return (
        nonempty_slots.withColumn("before", previous_end)
        .groupBy(*tree_keys)
        .agg(*session_bounds)
    )
