"""Jobs that report model token usage and latency."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.operators.core.frames import run_concurrently, stack
from modelkeel.operators.core.guards import require_columns
from modelkeel.operators.ingestion import spans
from modelkeel.operators.scoring.requests import with_prompt
from modelkeel.operators.scoring.results import is_successful, with_outcome
from modelkeel.operators.usage import tokens
from modelkeel.operators.usage.calls import (
    congestion_report,
    endpoint_health,
    minibatch_summary,
)
from modelkeel.operators.usage.latency import latency_per_unit
from modelkeel.operators.usage.token_estimator import estimated_tokens, fit_byte_weights
from modelkeel.sources.filesystem import Folder
from modelkeel.sources.reports import write_signal_report
from modelkeel.sources.tables import store, write_jsonl, write_table
from modelkeel.workspace import pin

logger = logging.getLogger(__name__)


def report_token_statistics(calls: DataFrame, output_dir: str, pivot: str) -> DataFrame:
    """Write per-node token statistics to ``metrics``, and what was dropped to ``cleaning.json``."""
    require_columns(calls, [*tokens.CALL_COLUMNS, pivot], "the call log")
    totals = pin(tokens.node_totals(calls, pivot))
    count_exprs = alias_sql_exprs(
        calls="sum(calls)", dropped="sum(if(node_id IS NULL, calls, 0))"
    )
    cleaning_stats = totals.agg(*count_exprs).fillna(0).first().asDict()
    logger.info("Cleaning dropped %(dropped)d of %(calls)d calls.", cleaning_stats)
    Folder(calls.sparkSession, output_dir).write_json("cleaning.json", cleaning_stats)
    return store(tokens.token_statistics(totals), f"{output_dir}/metrics")


def report_scoring_run(calls: DataFrame, output_dir: str, pivot: str) -> None:
    """Write ``tokens``, ``minibatches``, ``endpoints`` and ``congestion`` from one call log."""
    require_columns(calls, ["call_id"], "the call log")
    distinct_calls = calls.dropDuplicates(["call_id"])
    run_concurrently(
        calls.sparkSession,
        lambda: report_token_statistics(calls, f"{output_dir}/tokens", pivot),
        lambda: write_table(
            minibatch_summary(distinct_calls), f"{output_dir}/minibatches"
        ),
        lambda: write_table(endpoint_health(distinct_calls), f"{output_dir}/endpoints"),
        lambda: write_table(congestion_report(calls), f"{output_dir}/congestion"),
    )


def publish_call_counts(
    calls: DataFrame, output_dir: str, signal: str, group: str, dimension: str
) -> None:
    """Publish a signal of total and throttled call counts by (group, dimension) and by group."""
    counts = (
        calls.dropna(subset=[group, dimension, "status_code"])
        .groupingSets([[group, dimension], [group]], group, dimension)
        .agg(
            F.count("*").alias("calls"),
            F.expr("count_if(status_code = 429) AS throttled"),
        )
    )
    measures = {"num_calls": "calls", "num_calls_with_status_code_429": "throttled"}
    metrics = stack(counts, [group, dimension], measures, "metric_name", "metric_value")
    write_signal_report(metrics, output_dir, signal, group, dimension)


def monitor_span_tokens(raw_spans: DataFrame, output_dir: str) -> DataFrame:
    """Publish token usage per model.

    Also writes each call, joined to its parent span's input and output, to ``samples``.
    """
    valid_spans = spans.valid_spans(raw_spans)
    calls = pin(tokens.model_calls(valid_spans))
    spans_with_io = spans.with_span_fields(valid_spans, "input", "output")
    parent_spans = spans.distinct_spans(spans_with_io, "input", "output").dropna()

    def publish_metrics() -> DataFrame:
        statistics = store(
            tokens.model_call_statistics(calls), f"{output_dir}/metrics/span_tokens"
        )
        measures = {name: F.col(name).cast("double") for name in statistics.columns[2:]}
        metrics = stack(
            statistics, ["scope", "model"], measures, "metric_name", "metric_value"
        )
        model_metrics = metrics.withColumns(
            {
                "model": F.expr("if(scope = 'model', model, NULL)"),
                "details": F.lit("samples"),
            }
        )
        write_signal_report(model_metrics, output_dir, "span_tokens", dimension="model")
        return statistics

    statistics, _ = run_concurrently(
        raw_spans.sparkSession,
        publish_metrics,
        lambda: write_jsonl(
            spans.join_parent(calls, parent_spans), f"{output_dir}/samples"
        ),
    )
    return statistics


def report_inference_performance(
    results: DataFrame, output_dir: str, by: Sequence[str]
) -> DataFrame:
    """Write latency and throughput of successful results, per request, token and character."""
    successful = with_outcome(results, "prompt_tokens", "completion_tokens").filter(
        is_successful()
    )
    units = {
        "request": F.lit(1),
        "input_token": "prompt_tokens",
        "output_token": "completion_tokens",
        "total_token": F.expr("prompt_tokens + completion_tokens"),
        "input_char": F.length("prompt"),
        "output_char": F.length("prediction"),
        "total_char": F.expr("length(prompt) + length(prediction)"),
    }
    metrics = pin(latency_per_unit(with_prompt(successful), units, by))
    write_jsonl(metrics, output_dir)
    return metrics


def fit_token_estimator(
    df: DataFrame, output_dir: str, text: str, known_tokens: str
) -> DataFrame:
    """Fit byte weights, write them to ``weights.json``, and add an ``estimated_tokens`` column."""
    df = pin(df)
    weights = fit_byte_weights(df, text, known_tokens)
    Folder(df.sparkSession, output_dir).write_json("weights.json", weights.tolist())
    return df.withColumn("estimated_tokens", estimated_tokens(text, weights))
