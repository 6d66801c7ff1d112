"""Tests for summaries of scored mini-batches. All calls are synthetic."""

import re
from datetime import datetime, timedelta

import pytest

from modelkeel.operators.usage import calls
from tests.support import assert_rows

SCHEMA = """minibatch_id bigint, input_row_id bigint, event_time timestamp_ntz, status_code int,
    duration_ms double, prompt_tokens int, completion_tokens int"""


def call(batch_id, row_id, offset_s, status_code=200, duration_ms=None):
    event_time = (
        None if offset_s is None else datetime(2025, 3, 1) + timedelta(seconds=offset_s)
    )
    return batch_id, row_id, event_time, status_code, duration_ms, 5, None


def between(low, high):
    return [low + (high - low) * p / 100 for p in calls.SUMMARY_PERCENTILES]


def test_summary_sorts_once_and_avoids_shuffle_by_input_row(frame):
    log_df = frame(SCHEMA, [call(n % 5, n % 20, n) for n in range(60)]).repartition(4)
    plan = (
        calls.minibatch_summary(log_df)._jdf.queryExecution().executedPlan().toString()
    )
    assert not re.search(r"Exchange .*input_row_id", plan)
    assert len(re.findall(r"Sort \[.*input_row_id", plan)) == 1
    assert plan.count("Join ") == 1


@pytest.mark.parametrize("task_rows", [0, 3, calls.TASK_ROWS])
def test_small_and_large_minibatches_handle_edge_cases_identically(
    frame, monkeypatch, task_rows
):
    monkeypatch.setattr(calls, "TASK_ROWS", task_rows)
    retried = [
        call(1, 1, 0, 200, 10.0),
        call(1, 1, 1, -408, 30.0),
        *[call(1, 2, 3, 503)] * 2,
    ]
    missing_row_id = [
        call(2, None, 5, None),
        call(2, None, 7),
        call(2, 1, None, None, float("nan")),
    ]
    missing_time = [call(3, 1, None), call(4, 1, None), call(4, 1, 9, 429)]
    log_df = frame(SCHEMA, [*retried, *missing_row_id, *missing_time, call(None, 1, 0)])
    expected = [
        (1, 4, 1, 1, 2, 2, 1, 2, 5, 0, *between(10, 30), *between(1000, 3000)),
        (2, 3, 1, 0, 0, 2, 1, 1, 5, 0, *between(0, 0), *between(2000, 2000)),
        (3, 1, 1, 0, 0, 1, 1, 0, 5, 0, *between(0, 0), *[None] * 6),
        (4, 2, 1, 1, 0, 1, 1, 1, 5, 0, *between(0, 0), *between(0, 0)),
    ]
    assert_rows(calls.minibatch_summary(log_df.repartition(4)), expected)


def test_empty_log_returns_empty_summary(frame):
    assert_rows(calls.minibatch_summary(frame(SCHEMA, [])), [])
