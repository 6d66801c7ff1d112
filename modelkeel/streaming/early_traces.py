"""Publish traces as soon as their root span arrives, and finalize them when their session closes.

As in `traces`, spans are persisted to a table and the streaming state holds only session bounds.
Each micro-batch adds its rows to the ``early`` and ``final`` tables. In `read_live_traces`, a
root's final row supersedes its early row.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelkeel.operators.core.frames import union_all
from modelkeel.operators.ingestion.arrivals import count_spans_on_arrival
from modelkeel.operators.ingestion.span_trees import measure_trees
from modelkeel.operators.ingestion.spans import SPAN_KEY
from modelkeel.sources.tables import read_table, overwrite_partitions
from modelkeel.streaming.connectors import StreamOutput
from modelkeel.streaming.lateness import LatenessPolicy
from modelkeel.streaming.sessions import session_events
from modelkeel.streaming.traces import (
    DETAIL_COLUMNS,
    SESSION_KEY,
    SpanStore,
    ended_since,
)
from modelkeel.workspace import pin

_ROOT_SCHEMA = """trace_id string, span_id string, start_time timestamp_ntz, end_time timestamp_ntz,
    input string, output string, early_at timestamp_ntz, early_spans bigint"""
_SCHEMAS = {
    "early": _ROOT_SCHEMA,
    "final": f"{_ROOT_SCHEMA}, final_spans bigint, status string",
}
_STATUS_SQL = """CASE WHEN parent_id IS NOT NULL THEN 'orphan'
    WHEN early_spans = span_count THEN 'confirmed' ELSE 'corrected' END AS status"""


def start_early_traces(
    raw_spans: DataFrame,
    output: StreamOutput,
    gap: timedelta = timedelta(minutes=5),
    lateness: LatenessPolicy = LatenessPolicy(timedelta(minutes=2)),
) -> tuple[StreamingQuery, StreamingQuery]:
    """Publish parentless roots on arrival, and every root when its session closes.

    ``early_spans`` is the tree size based on spans written strictly before the root, so it does not
    depend on micro-batch boundaries. Redelivered roots are not published again.
    """
    span_store = SpanStore(raw_spans, output, gap, lateness)

    def read_early_roots(spans_df: DataFrame) -> DataFrame:
        min_end_time = spans_df.agg(F.min("end_time")).first()[0]
        return _read_output_table(spans_df.sparkSession, output, "early").filter(
            ended_since(min_end_time)
        )

    def write_roots(
        roots_df: DataFrame, table_name: str, batch_id: int, *extra_exprs: str
    ) -> None:
        output_df = roots_df.selectExpr(
            *SPAN_KEY, *DETAIL_COLUMNS, *extra_exprs, "date(end_time) AS day"
        )
        batch_df = output_df.withColumn("batch", F.lit(batch_id))
        overwrite_partitions(batch_df, output.path(table_name), ["day", "batch"])

    def publish_early(
        root_events_df: DataFrame, spans_df: DataFrame, batch_id: int
    ) -> None:
        root_keys_df = root_events_df.selectExpr("trace_id", "root_id AS span_id")
        published_df = read_early_roots(spans_df).filter(F.col("batch") < batch_id)
        roots_df = spans_df.join(root_keys_df, SPAN_KEY, "left_semi").join(
            published_df, SPAN_KEY, "left_anti"
        )
        roots_df = pin(roots_df)
        counts_df = count_spans_on_arrival(spans_df, roots_df, SESSION_KEY, gap).drop(
            "session"
        )
        extra_exprs = "written_at AS early_at", "span_count AS early_spans"
        write_roots(roots_df.join(counts_df, SPAN_KEY), "early", batch_id, *extra_exprs)

    def publish_final(spans_df: DataFrame, batch_id: int) -> None:
        early_df = read_early_roots(spans_df).select(
            *SPAN_KEY, "early_at", "early_spans"
        )
        roots_df = measure_trees(spans_df, SESSION_KEY).join(early_df, SPAN_KEY, "left")
        extra_exprs = (
            "early_at",
            "early_spans",
            "span_count AS final_spans",
            _STATUS_SQL,
        )
        write_roots(roots_df, "final", batch_id, *extra_exprs)

    def process_batch(events_df: DataFrame, batch_id: int) -> None:
        events_df = pin(events_df)
        root_events_df = events_df.filter("root_id IS NOT NULL")
        if (
            spans_df := span_store.members_of(
                span_store.sessions_around(root_events_df)
            )
        ) is not None:
            publish_early(root_events_df, spans_df, batch_id)
        if (
            spans_df := span_store.members_of(events_df.filter("root_id IS NULL"))
        ) is not None:
            publish_final(spans_df, batch_id)

    events_df = session_events(span_store.arrivals(), gap, lateness)
    return span_store.query, output.for_each_batch(
        events_df, "early_traces", process_batch
    )


def read_live_traces(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return the latest row for each root, with ``early_spans``, ``final_spans`` and ``status``.

    A trace is ``open`` until it is ``confirmed`` or ``corrected``. An ``orphan`` references a
    parent that never arrived, so it has no early row.
    """
    early_df, final_df = (
        _read_output_table(spark, output, name).drop("day", "batch")
        for name in _SCHEMAS
    )
    open_df = early_df.join(final_df, SPAN_KEY, "left_anti").withColumn(
        "status", F.lit("open")
    )
    return union_all([final_df, open_df]).withColumnRenamed("span_id", "root_span_id")


def _read_output_table(
    spark: SparkSession, output: StreamOutput, name: str
) -> DataFrame:
    schema = f"{_SCHEMAS[name]}, day date, batch bigint"
    return read_table(spark, output.path(name), "parquet", schema, "ignore")
