"""Tests for streaming queries restarted between input batches. All log records are synthetic."""

import json
import random
import re
from datetime import date, datetime, timedelta

import pytest

from modelkeel.operators.ingestion.arrivals import count_spans_on_arrival
from modelkeel.operators.ingestion.envelopes import ENVELOPE_SCHEMA
from modelkeel.operators.ingestion.spans import RAW_SPAN_SCHEMA
from modelkeel.operators.monitoring.features import Features
from modelkeel.streaming import early_traces, logs, monitors, traces
from modelkeel.streaming.connectors import (
    StreamOutput,
    read_json_stream,
    create_streaming_session,
)
from modelkeel.streaming.lateness import LatenessPolicy
from modelkeel.streaming.sessions import session_events
from tests.support import assert_rows, read_json_lines

TIMESTAMP_SCHEMA = "event_time timestamp_ntz, written_at timestamp_ntz"


def at(minutes):
    return datetime(2025, 3, 1) + timedelta(minutes=minutes)


def make_event(minute, delay=0, **fields):
    return {"event_time": at(minute), "written_at": at(minute + delay), **fields}


def span(span_id, parent_id, minute, delay=0, trace_id="t"):
    timestamps = {
        "start_time": at(0),
        "end_time": at(minute),
        "written_at": at(minute + delay),
    }
    return {
        "trace_id": trace_id,
        "span_id": span_id,
        "parent_id": parent_id,
        **timestamps,
    }


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a generator function that writes each batch as a JSONL file and yields the stream.

    After the last batch, it deletes the latest commit from each checkpoint and yields the stream
    again. This simulates a crash between writing and committing a micro-batch, forcing the query
    to replay it.
    """

    def stream_batches(schema, *batches):
        session = create_streaming_session(spark, state_partitions=2)
        input_dir = tmp_path / "arrivals"
        input_dir.mkdir()
        for batch_index, batch in enumerate(batches):
            lines = (json.dumps(record, default=str) for record in batch)
            (input_dir / f"{batch_index}.jsonl").write_text("\n".join(lines))
            yield read_json_stream(session, str(input_dir), schema)
        for commits_dir in tmp_path.rglob("commits"):
            last_batch_id = max(
                int(commit.name) for commit in commits_dir.glob("[0-9]*")
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        yield read_json_stream(session, str(input_dir), schema)

    return stream_batches


@pytest.fixture
def store(tmp_path):
    (tmp_path / "stored").write_text('[{"x": 3}]')
    return str(tmp_path)


def test_flattening_is_exactly_once_across_restarts(spark, deliver, store, output):
    first_batch = [make_event(0, id="a", data='[{"x": 1}, {"x": 2}]')]
    for stream in deliver(
        ENVELOPE_SCHEMA,
        first_batch,
        [make_event(-999, 999, id="b", dataref="stored")],
        [],
    ):
        logs.start_flattening(
            stream, StreamOutput(output), "x int", store
        ).awaitTermination()
    assert_rows(
        spark.read.parquet(f"{output}/elements").select("x"), [(1,), (2,), (3,)]
    )


def test_join_matches_outputs_within_time_bound_after_restart(
    spark, deliver, store, output
):
    def make_envelope(envelope_id, minute, delay=0):
        return make_event(
            minute,
            delay,
            id=envelope_id,
            log_type=envelope_id[0],
            correlationid="c",
            dataref="stored",
        )

    responses = [
        make_envelope("o-edge", 10, 10),
        make_envelope("o-slow", 10.01),
        make_envelope("o-late", 5, 11),
    ]
    first_batch = [make_envelope("o-early", -1), make_envelope("i", 0)]
    for stream in deliver(
        ENVELOPE_SCHEMA, first_batch, [make_envelope("i", 0), *responses]
    ):
        join_sides = stream.where("log_type = 'i'"), stream.where("log_type = 'o'")
        logs.start_joining(
            *join_sides, StreamOutput(output), "x int", "y int", store
        ).awaitTermination()
    assert_rows(
        spark.read.parquet(f"{output}/joined"),
        [("i", "o-edge", "c_0", 600_000, 3, None)],
    )


def test_usage_windows_deduplicate_calls_and_respect_allowed_lateness(
    spark, deliver, output
):
    def make_call(call_id, minute, delay=0):
        return make_event(
            minute, delay, call_id=call_id, model="m", status_code=200, prompt_tokens=5
        )

    schema = f"""{TIMESTAMP_SCHEMA}, call_id int, model string, status_code int, prompt_tokens int,
        completion_tokens int"""
    batches = [make_call(1, 29, 10), make_call(2, 39)], [
        make_call(1, 29, 10),
        make_call(3, 29, 10),
        make_call(4, 29, 11),
    ]
    for stream in deliver(schema, *batches, [make_call(5, 999)]):
        monitors.start_token_usage(stream, StreamOutput(output)).awaitTermination()
    usage_df = spark.read.parquet(f"{output}/usage").select(
        "window_start", "calls", "prompt_tokens"
    )
    assert_rows(usage_df, [(at(-30), 2, 10), (at(0), 3, 15), (at(30), 1, 5)])


def get_state_row_counts(query):
    return [operator.numRowsTotal for operator in query.lastProgress.stateOperators]


def test_usage_reads_each_record_once_and_evicts_closed_windows(deliver, output):
    calls = [
        make_event(n, call_id=n, model="m", status_code=200) for n in (0, 1, 2, 999)
    ]
    stream = next(deliver(monitors.CALL_SCHEMA, calls))
    query = monitors.start_token_usage(stream, StreamOutput(output))
    query.awaitTermination()
    assert sum(get_state_row_counts(query)) == 1
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(calls)


def test_usage_skips_incomplete_and_duplicate_calls(spark, deliver, output):
    call = make_event(1, call_id=1, model="m", status_code=200, prompt_tokens=5)
    null_fields = ["model", "status_code", "event_time", "written_at", "prompt_tokens"]
    calls = [
        call | {"call_id": n, field: None} for n, field in enumerate(null_fields, 2)
    ]
    calls += [call, call | {"call_id": None}]
    for stream in deliver(
        monitors.CALL_SCHEMA, calls, [], [*calls, call | make_event(999, call_id=9)]
    ):
        monitors.start_token_usage(stream, StreamOutput(output)).awaitTermination()
    expected = [(at(start), "m", 3, 3, 0, 10, 0) for start in (-30, 0)]
    assert_rows(spark.read.parquet(f"{output}/usage"), expected)


def test_join_evicts_envelopes_older_than_watermark(deliver, output):
    envelopes = [
        make_event(n, id=str(n), correlationid=str(n), data="[{}]")
        for n in (0, 1, 2, 999)
    ]
    stream = next(deliver(ENVELOPE_SCHEMA, envelopes))
    query = logs.start_joining(
        stream, stream, StreamOutput(output), "x int", "y int", lanes=1
    )
    query.awaitTermination()
    assert sorted(get_state_row_counts(query)) == [1, 1, 2]


def test_drift_is_evaluated_after_daily_window_closes(spark, frame, deliver, output):
    baseline_df = frame("x double", [0.0, 10.0])
    sink = StreamOutput(output)
    batches = [make_event(0, x=0.5)], [
        make_event(1439, x=10),
        make_event(1440, x=11),
        make_event(1441),
        make_event(9999, x=0),
    ]
    for stream in deliver(f"{TIMESTAMP_SCHEMA}, x double", *batches):
        monitors.start_drift_monitor(
            stream, baseline_df, sink, Features(["x"])
        ).awaitTermination()
    expected = [
        ("x", 2, 0, 0, False, date(2025, 3, 1)),
        ("x", 2, 0.5, 1, True, date(2025, 3, 2)),
    ]
    assert_rows(spark.read.parquet(f"{output}/history"), expected)
    assert [alert["js_distance"] for alert in read_json_lines(f"{output}/alerts")] == [
        1
    ]


@pytest.mark.parametrize("interval", [None, timedelta(milliseconds=100)])
def test_five_minute_session_gap_is_inclusive(spark, deliver, output, interval):
    first_batch = [span("leaf", "root", 4), span("late", "root", 4, 3)]
    second_batch = [
        *[span("root", None, 9, 2)] * 2,
        span("stray", "root", 14.01),
        span("open", None, 99),
    ]
    for stream in deliver(RAW_SPAN_SCHEMA, first_batch, second_batch):
        for query in traces.start_trace_assembly(
            stream, StreamOutput(output, interval)
        ):
            query.processAllAvailable()
            query.stop()
    roots_df = spark.read.parquet(f"{output}/traces")
    expected = [("root", 2, 1), ("stray", 1, 1)]
    assert_rows(
        roots_df.select("root_span_id", "span_count", "session_roots"), expected
    )


def make_batches_with_future_event(fields):
    """Return a batch with one event dated three days ahead, then two batches of on-time events.

    The last batch ends with an event that advances the watermark past all earlier windows.
    """
    on_time_events = [make_event(n / 10, **fields(n)) for n in range(1, 21)]
    watermark_event = make_event(9999, **fields(99))
    return (
        [make_event(4320, -4320, **fields(0))],
        on_time_events[:9],
        [*on_time_events[9:], watermark_event],
    )


def test_future_dated_call_does_not_close_usage_windows(spark, deliver, output):
    batches = make_batches_with_future_event(
        lambda n: {"call_id": n, "model": f"m{n % 3}", "status_code": 200}
    )
    for stream in deliver(monitors.CALL_SCHEMA, *batches):
        monitors.start_token_usage(stream, StreamOutput(output)).awaitTermination()
    call_counts_df = (
        spark.read.parquet(f"{output}/usage").groupBy("window_start").sum("calls")
    )
    assert_rows(
        call_counts_df, [(at(-30), 20), (at(0), 20), (at(4290), 1), (at(4320), 1)]
    )


def test_future_dated_row_does_not_close_daily_windows(spark, frame, deliver, output):
    baseline_df = frame("x double", [0.0, 10.0])
    sink = StreamOutput(output)
    for stream in deliver(
        f"{TIMESTAMP_SCHEMA}, x double",
        *make_batches_with_future_event(lambda n: {"x": n}),
    ):
        monitors.start_drift_monitor(
            stream, baseline_df, sink, Features(["x"])
        ).awaitTermination()
    daily_counts_df = spark.read.parquet(f"{output}/history").select("day", "row_count")
    assert_rows(daily_counts_df, [(date(2025, 3, 1), 20), (date(2025, 3, 4), 1)])


def test_future_dated_span_does_not_close_sessions(spark, deliver, output):
    batches = make_batches_with_future_event(
        lambda n: {"trace_id": f"t{n % 2}", "span_id": str(n)}
    )
    span_batches = (
        [s | {"start_time": at(0), "end_time": s["event_time"]} for s in batch]
        for batch in batches
    )
    for stream in deliver(RAW_SPAN_SCHEMA, *span_batches):
        for query in traces.start_trace_assembly(stream, StreamOutput(output)):
            query.awaitTermination()
    root_counts_df = (
        spark.read.parquet(f"{output}/traces").groupBy("session_roots").count()
    )
    assert_rows(root_counts_df, [(10, 20), (1, 1)])


def test_future_dated_envelopes_do_not_evict_join_state(spark, deliver, output):
    batches = make_batches_with_future_event(
        lambda n: {"id": str(n), "correlationid": str(n), "data": "[{}]"}
    )
    for stream in deliver(ENVELOPE_SCHEMA, *batches):
        query = logs.start_joining(
            stream, stream, StreamOutput(output), "x int", "y int"
        )
        query.awaitTermination()
    assert spark.read.parquet(f"{output}/joined").count() == 22


def test_skewed_join_key_is_spread_across_state_partitions_without_changing_results(
    spark, deliver, output
):
    envelopes = [
        make_event(0, id=str(n), correlationid="c", data="[{}]") for n in range(40)
    ]
    for stream in deliver(ENVELOPE_SCHEMA, envelopes):
        sink = StreamOutput(output)
        logs.start_joining(
            stream, stream, sink, "x int", "y int", lanes=3
        ).awaitTermination()
    pairs_df = spark.read.parquet(f"{output}/joined").select("input_id", "output_id")
    assert_rows(
        pairs_df,
        [
            (request["id"], response["id"])
            for request in envelopes
            for response in envelopes
        ],
    )
    state_df = spark.read.load(
        f"{output}/checkpoints/joined", "statestore", joinSide="left"
    )
    assert state_df.select("partition_id").distinct().count() == 2


def test_trace_is_published_early_and_finalized_after_restarts(spark, deliver, output):
    root = span("root", None, 2)
    childless_root = span("root", None, 1, trace_id="calm")
    batches = [
        [span("leaf", "root", 1), childless_root, span("tied", "root", 1, 1), root],
        [root, span("after", "root", 6), span("lost", "nobody", 7)],
        [span("next", None, 99)],
    ]
    early_rows = [("t", "root", 2, None, "open"), ("calm", "root", 1, None, "open")]
    final_rows = [("t", "root", 2, 4, "corrected"), ("calm", "root", 1, 1, "confirmed")]
    final_rows += [("t", "lost", None, 1, "orphan"), ("t", "next", 1, None, "open")]
    sink = StreamOutput(output)
    columns = ["root_span_id", "early_spans", "final_spans", "status"]
    runs = zip(
        deliver(RAW_SPAN_SCHEMA, *batches),
        [early_rows, early_rows, final_rows, final_rows],
        strict=True,
    )
    for stream, expected in runs:
        for query in early_traces.start_early_traces(stream, sink):
            query.awaitTermination()
        live_traces_df = early_traces.read_live_traces(spark, sink)
        assert_rows(live_traces_df.select("trace_id", *columns), expected)
    assert spark.read.parquet(sink.path("early")).count() == 3
    state_df = spark.read.load(sink.path("checkpoints/early_traces"), "statestore")
    assert_rows(state_df.select("key.trace_id"), [("t",)])


def test_session_events_plan_has_no_python_udfs(spark, tmp_path, capsys):
    schema = f"trace_id string, span_id string, parent_id string, end_time timestamp_ntz, {TIMESTAMP_SCHEMA}"
    spans_df = read_json_stream(spark, str(tmp_path), schema)
    session_events(spans_df, timedelta(minutes=5), LatenessPolicy()).explain()
    assert not re.search("Pandas|Arrow|Python", capsys.readouterr().out)


def test_root_includes_all_spans_of_long_session_and_no_trace_stays_open(
    spark, deliver, output
):
    child_spans = [span(str(minute), "root", minute) for minute in range(10, 210, 5)]
    root_behind_watermark = span("root", None, 1, trace_id="overdue")
    batches = [
        [span("apart", "root", 4.99), *child_spans],
        [
            span("root", None, 210),
            span("after", "root", 215),
            span("loop", "loop", 999),
        ],
    ]
    batches[1].append(root_behind_watermark)
    sink = StreamOutput(output)
    columns = ["root_span_id", "early_spans", "final_spans", "status"]
    for stream in deliver(RAW_SPAN_SCHEMA, *batches):
        for query in early_traces.start_early_traces(stream, sink):
            query.awaitTermination()
    live_traces_df = early_traces.read_live_traces(spark, sink).select(columns)
    assert_rows(
        live_traces_df, [("root", 41, 42, "corrected"), ("apart", None, 1, "orphan")]
    )


def test_span_count_on_arrival_includes_only_spans_already_in_session(frame):
    rng = random.Random(0)
    spans = []
    session_gap = timedelta(minutes=5)
    for i in range(1500):
        parent_id = rng.choice([None, *map(str, range(max(i % 15 - 4, 0), i % 15))])
        minute_and_delay = rng.randrange(-20, 25), rng.choice([-30, -30, -9, 0, 1, 2])
        spans.append(
            span(str(i % 15), parent_id, *minute_and_delay, trace_id=str(i // 15))
        )

    def count_expected_spans(root):
        trace_spans = [s for s in spans if s["trace_id"] == root["trace_id"]]
        earlier_spans = [s for s in trace_spans if s["written_at"] < root["written_at"]]
        session_spans, tree_spans = [root], [root]
        for current in session_spans:
            within_gap = (
                s
                for s in earlier_spans
                if abs(s["end_time"] - current["end_time"]) <= session_gap
            )
            session_spans += [s for s in within_gap if s not in session_spans]
        for current in tree_spans:
            tree_spans += [
                s for s in session_spans if s["parent_id"] == current["span_id"]
            ]
        return len(tree_spans)

    timestamp_ddl = ", ".join(
        f"{name} timestamp_ntz" for name in ("start_time", "end_time", "written_at")
    )
    schema = f"trace_id string, span_id string, parent_id string, {timestamp_ddl}"
    spans_df = frame(schema, [tuple(s.values()) for s in spans])
    span_counts_df = count_spans_on_arrival(
        spans_df, spans_df.where("parent_id IS NULL"), ["trace_id"], session_gap
    )
    roots = (s for s in spans if s["parent_id"] is None)
    assert_rows(
        span_counts_df,
        [
            (root["trace_id"], root["span_id"], count_expected_spans(root))
            for root in roots
        ],
    )
