"""Assemble traces from a stream of spans, closing each session after an inactivity gap.

Holding spans in streaming state would put an arbitrarily large trace into one state row. Instead,
one query writes the spans to a table, and a second tracks only the bounds of each session. When a
session closes, its spans are read from that table and linked by the batch operator.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelkeel.functions.times import (
    format_duration,
    time_bucket,
    to_instant,
    to_utc,
    utc_literal,
)
from modelkeel.operators.ingestion.span_trees import measure_trees
from modelkeel.operators.ingestion.spans import SPAN_KEY, valid_spans, with_span_fields
from modelkeel.sources.tables import overwrite_partitions
from modelkeel.streaming.connectors import StreamOutput
from modelkeel.streaming.lateness import LatenessPolicy
from modelkeel.workspace import pin

TRACE_SCHEMA = """trace_id string, root_span_id string, start_time timestamp_ntz,
    end_time timestamp_ntz, input string, output string, span_count bigint, session_roots bigint"""

SESSION_KEY = ["trace_id", "session"]
DETAIL_COLUMNS = ("start_time", "end_time", "input", "output")

_WIDENING_FACTOR = 4


def start_trace_assembly(
    raw_spans: DataFrame,
    output: StreamOutput,
    gap: timedelta = timedelta(minutes=5),
    lateness: LatenessPolicy = LatenessPolicy(timedelta(minutes=2)),
) -> tuple[StreamingQuery, StreamingQuery]:
    """Sessionize each trace's spans by ``gap`` and write one row per root span to ``traces``."""
    span_store = SpanStore(raw_spans, output, gap, lateness)

    def write_traces(sessions: DataFrame, batch_id: int) -> None:
        if (session_spans := span_store.members_of(pin(sessions))) is None:
            return
        traces = measure_trees(session_spans, SESSION_KEY).selectExpr(
            "trace_id",
            "span_id AS root_span_id",
            *DETAIL_COLUMNS,
            "span_count",
            "roots AS session_roots",
        )
        traces = traces.withColumn("batch", F.lit(batch_id))
        overwrite_partitions(traces, output.path("traces"), ["batch"])

    window = F.session_window("event_instant", format_duration(gap)).alias("session")
    sessions = (
        lateness.on_time(span_store.arrivals(), "end_time")
        .groupBy("trace_id", window)
        .count()
    )
    return span_store.query, output.for_each_batch(sessions, "traces", write_traces)


class SpanStore:
    """A table of valid spans, readable by session. Starts the ``query`` that populates it."""

    def __init__(
        self,
        raw_spans: DataFrame,
        output: StreamOutput,
        gap: timedelta,
        lateness: LatenessPolicy,
    ) -> None:
        spans = with_span_fields(valid_spans(raw_spans), "input", "output").selectExpr(
            *SPAN_KEY,
            "parent_id",
            *DETAIL_COLUMNS,
            "written_at",
            "date(end_time) AS day",
        )
        self._spark = raw_spans.sparkSession
        self._schema = spans.schema
        self._path = output.path("spans")
        self._gap = gap
        self._lateness = lateness
        self.query = output.append(spans, "spans", ["day"])
        if output.interval is None:
            self.query.awaitTermination()

    def arrivals(self) -> DataFrame:
        """Read the stored spans as a stream."""
        return self._spark.readStream.schema(self._schema).parquet(self._path)

    def sessions_around(self, partial_sessions: DataFrame) -> DataFrame:
        """Return the sessions, as stored so far, in which checkpointed ``partial_sessions`` start.

        Recent spans are read first; the lookback grows only while a session may extend beyond it.
        """
        min_start = partial_sessions.agg(F.min(to_utc("session.start"))).first()[0]
        if min_start is None:
            return partial_sessions.select(SESSION_KEY)
        requested_starts = partial_sessions.selectExpr(
            "trace_id", "session.start AS ended", "true AS is_asked"
        )
        window = F.session_window("ended", format_duration(self._gap)).alias("session")
        lookback = self._gap
        while True:
            lookback *= _WIDENING_FACTOR
            cutoff = min_start - min(lookback, min_start - datetime.min)
            span_ends = self._since(cutoff).select(
                "trace_id", to_instant("end_time"), F.lit(False)
            )
            candidates = requested_starts.union(span_ends).groupBy("trace_id", window)
            candidates = candidates.agg(F.max("is_asked").alias("is_asked")).filter(
                "is_asked"
            )
            sessions = pin(candidates.select(SESSION_KEY))
            expanded_start = sessions.agg(F.min(to_utc("session.start"))).first()[0]
            if expanded_start - cutoff >= self._gap or cutoff == datetime.min:
                return sessions

    def members_of(self, sessions: DataFrame) -> DataFrame | None:
        """Return the deduplicated on-time spans of checkpointed ``sessions``.

        The result is checkpointed, or None if there are no sessions. A ``session`` runs from its
        first span's end time to one gap after its last span's end time.
        """
        min_start = sessions.agg(F.min(to_utc("session.start"))).first()[0]
        if min_start is None:
            return None
        recent_spans = self._since(min_start)
        # A trace's spans in the same gap-sized time bucket share a session, which allows an
        # equi-join on the bucket. A range join would compare a span with all sessions of its trace.
        start, end = (
            time_bucket(f"session.{bound}", self._gap) for bound in ("start", "end")
        )
        session_buckets = sessions.select(
            *SESSION_KEY, F.explode(F.sequence(start, end - 1)).alias("slot")
        )
        bucketed_spans = recent_spans.withColumn(
            "slot", time_bucket(to_instant("end_time"), self._gap)
        )
        session_spans = bucketed_spans.join(session_buckets, ["trace_id", "slot"])
        grouped_spans = session_spans.groupBy(
            *SPAN_KEY, "session", "parent_id", *DETAIL_COLUMNS
        )
        return pin(grouped_spans.agg(F.min("written_at").alias("written_at")))

    def _since(self, cutoff: datetime) -> DataFrame:
        stored_spans = self._spark.read.schema(self._schema).parquet(self._path)
        return stored_spans.filter(
            ended_since(cutoff) & self._lateness.is_on_time("end_time")
        )


def ended_since(cutoff: datetime) -> Column:
    """Build a predicate for spans that ended at or after ``cutoff``.

    The ``day`` filter prunes partitions, and the ``end_time`` filter skips that day's earlier files
    using their statistics.
    """
    return (F.col("day") >= cutoff.date()) & (F.col("end_time") >= utc_literal(cutoff))
