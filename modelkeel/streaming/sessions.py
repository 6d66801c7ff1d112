"""Track each trace's open sessions in keyed state and emit root-arrival and session-close events.

A session window emits only after it closes, so root spans (those without a parent) are also emitted
on arrival. The state holds the bounds of each open session, regardless of its span count, and the
ids of recent roots; the watermark evicts both. There are no per-trace Python calls.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.times import format_duration
from modelkeel.streaming.lateness import LatenessPolicy


def session_events(
    spans: DataFrame, gap: timedelta, lateness: LatenessPolicy
) -> DataFrame:
    """Return a stream of ``trace_id``, ``session`` and ``root_id`` (null for a close event).

    A root-arrival event carries the session window of the root span alone, which
    `SpanStore.sessions_around` expands to cover all of the session's spans received so far.
    """
    on_time_spans = lateness.on_time(spans, "end_time")
    window = F.session_window("event_instant", format_duration(gap)).alias("session")
    closed_sessions = (
        on_time_spans.groupBy("trace_id", window)
        .count()
        .select("trace_id", "session.*")
    )
    # Deduplication also drops roots behind the watermark, whose sessions might never be emitted.
    root_arrivals = (
        on_time_spans.filter("parent_id IS NULL")
        .selectExpr("trace_id", "span_id AS root_id", "event_instant")
        .dropDuplicates()
        .withColumn("end", F.col("event_instant") + F.lit(gap))
        .withColumnRenamed("event_instant", "start")
    )
    events = closed_sessions.unionByName(root_arrivals, allowMissingColumns=True)
    return events.select(
        "trace_id", F.struct("start", "end").alias("session"), "root_id"
    )
