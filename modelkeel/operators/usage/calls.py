"""Summaries of a batch-scoring call log, which has one row per HTTP attempt."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.functions.numbers import finite, is_finite
from modelkeel.functions.times import format_duration, milliseconds_between
from modelkeel.operators.core.joins import join_per_key
from modelkeel.operators.core.ordering import (
    TASK_ROWS,
    find_large_groups,
    split_by_groups,
)
from modelkeel.operators.core.quantiles import (
    exact_quantiles,
    quantiles_from_split_groups,
)
from modelkeel.operators.scoring.retries import CALL_CLASSES, classify_call
from modelkeel.operators.usage.tokens import AGGREGATE
from modelkeel.workspace import pin

SUMMARY_PERCENTILES = (0, 50, 90, 95, 99, 100)

# Minimum p90 wait time, in seconds, at which endpoints are considered saturated or congested.
SATURATED_WAIT = 5
CONGESTED_WAIT = 10


def minibatch_summary(calls: DataFrame) -> DataFrame:
    """Summarize outcomes, retries, tokens, durations and progress per mini-batch.

    Expects deduplicated calls. Progress is the elapsed time from the mini-batch's first call to an
    input row's last call.
    """
    batch_keys = ["minibatch_id"]
    calls = pin(
        calls.selectExpr(
            *batch_keys,
            "input_row_id",
            "event_time",
            "duration_ms",
            "abs(status_code DIV 100) AS hundreds",
            "prompt_tokens",
            "completion_tokens",
        ).dropna(subset=batch_keys)
    )
    small_batches_df, large_batches_df = split_by_groups(
        calls, batch_keys, find_large_groups(calls, batch_keys, TASK_ROWS)
    )
    request_aggs = {f"requests_{n}xx": f"count_if(hundreds = {n})" for n in (2, 4, 5)}
    token_aggs = {
        name: f"zeroifnull(sum(if(hundreds = 2, {name}, 0)))"
        for name in ("prompt_tokens", "completion_tokens")
    }
    duration_quantiles, progress_quantiles = (
        {f"{metric}_p{p}_ms": p / 100 for p in SUMMARY_PERCENTILES}
        for metric in ("duration", "progress")
    )
    call_stats_df = quantiles_from_split_groups(
        small_batches_df,
        large_batches_df,
        batch_keys,
        "duration_ms",
        duration_quantiles,
        alias_sql_exprs(requests="count(*)", **request_aggs, **token_aggs),
    )
    row_stats_df = quantiles_from_split_groups(
        _row_progress_small_batches(small_batches_df),
        (
            None
            if large_batches_df is None
            else _row_progress_large_batches(large_batches_df)
        ),
        batch_keys,
        milliseconds_between("started_at", "finished_at"),
        progress_quantiles,
        alias_sql_exprs(
            input_rows="count(*)", succeeded_rows="count_if(has_succeeded)"
        ),
    )
    # Unlike a plain join, this runs each aggregation in separate tasks, reducing memory per task.
    summary_df = join_per_key(
        call_stats_df.fillna(0.0, list(duration_quantiles)), row_stats_df, batch_keys
    )
    outcome_exprs = ["input_rows", "succeeded_rows", "requests - input_rows AS retries"]
    return summary_df.selectExpr(
        *batch_keys,
        "requests",
        *request_aggs,
        *outcome_exprs,
        *token_aggs,
        *duration_quantiles,
        *progress_quantiles,
    )


def _row_progress_small_batches(calls: DataFrame) -> DataFrame:
    """Return each input row's mini-batch ``started_at``, ``finished_at`` and ``has_succeeded``.

    Both windows and the downstream aggregation reuse a single shuffle by mini-batch. The windows
    require the same ordering, so they also share a single sort.
    """
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    latest_first = F.desc("event_time")
    batch_window = Window.partitionBy("minibatch_id").orderBy(
        "input_row_id", latest_first
    )
    row_window = Window.partitionBy("minibatch_id", "input_row_id").orderBy(
        latest_first
    )
    with_start_df = calls.withColumn(
        "started_at",
        F.min("event_time").over(batch_window.rowsBetween(*unbounded_frame)),
    )
    return with_start_df.select(
        "minibatch_id",
        "started_at",
        F.col("event_time").alias("finished_at"),
        F.expr("any(hundreds = 2)")
        .over(row_window.rowsBetween(*unbounded_frame))
        .alias("has_succeeded"),
        F.row_number().over(row_window).alias("recency"),
    ).filter("recency = 1")


def _row_progress_large_batches(calls: DataFrame) -> DataFrame:
    """Like `_row_progress_small_batches`, but avoid loading a whole mini-batch into one task."""
    batch_starts_df = calls.groupBy("minibatch_id").agg(
        F.min("event_time").alias("started_at")
    )
    row_outcomes_df = calls.groupBy("minibatch_id", "input_row_id").agg(
        *alias_sql_exprs(
            finished_at="max(event_time)", has_succeeded="any(hundreds = 2)"
        )
    )
    return join_per_key(row_outcomes_df, batch_starts_df, ["minibatch_id"])


def endpoint_health(calls: DataFrame) -> DataFrame:
    """Compute retry class counts and latency of deduplicated calls per mini-batch and endpoint."""
    group_keys = ["minibatch_id", "scoring_url"]
    responses_df = calls.dropna(subset=["scoring_url", "status_code"])
    classified_df = pin(
        responses_df.select(
            *group_keys, "duration_ms", classify_call().alias("call_class")
        )
    )
    count_aggs = {name: f"count_if(call_class = '{name}')" for name in CALL_CLASSES}
    quantiles = {"p50_ms": 0.5, "p99_ms": 0.99, "max_ms": 1.0}
    health_df = exact_quantiles(
        classified_df,
        group_keys,
        "duration_ms",
        quantiles,
        alias_sql_exprs(requests="count(*)", **count_aggs),
    )
    return health_df.fillna(0.0, list(quantiles))


def congestion_report(
    calls: DataFrame, interval: timedelta = timedelta(seconds=180)
) -> DataFrame:
    """Report the p90 wait time of successful requests and the congestion state per time window."""
    window_start = F.window("event_time", format_duration(interval))["start"].alias(
        "window_start"
    )
    wait_times_df = (
        calls.filter((F.col("status_code") == 200) & is_finite("wait_s"))
        .select(window_start, "input_row_id", "wait_s")
        .groupBy("window_start", "input_row_id")
        .agg(F.max("wait_s").alias("wait_s"))
    )
    window_stats_df = exact_quantiles(
        pin(wait_times_df),
        ["window_start"],
        "wait_s",
        {"p90": 0.9},
        alias_sql_exprs(requests="count(*)"),
    )
    state_expr = f"""CASE WHEN round(p90, 6) >= {CONGESTED_WAIT} THEN 'congested'
        WHEN round(p90, 6) >= {SATURATED_WAIT} THEN 'saturated' ELSE 'free' END AS state"""
    return window_stats_df.selectExpr(
        "window_start", "requests", "round(p90, 6) AS p90_wait_s", state_expr
    )


def approx_latency_summary(
    calls: DataFrame,
    by: str,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate latency percentiles and distinct input row counts, per group and overall.

    Uses mergeable sketches. The relative error is about ``1 / accuracy`` for percentile ranks and
    about 1% for the distinct count.
    """
    durations_df = calls.select(
        by, "input_row_id", finite("duration_ms").alias("ms")
    ).dropna()
    quantiles = [p / 100 for p in percentiles]
    rollup_df = durations_df.rollup(by).agg(
        F.percentile_approx("ms", quantiles, accuracy).alias("levels"),
        *alias_sql_exprs(
            calls="count(*)",
            avg_ms="avg(ms)",
            input_rows="hll_sketch_estimate(hll_sketch_agg(input_row_id, 14))",
        ),
    )
    return rollup_df.select(
        F.coalesce(F.col(by).cast("string"), F.lit(AGGREGATE)).alias(by),
        "calls",
        "avg_ms",
        *alias_sql_exprs(
            **{f"p{p}_ms": f"levels[{index}]" for index, p in enumerate(percentiles)}
        ),
        "input_rows",
    )
