"""Token usage, latency and retry queries on ``call_log``, ``span_logs`` and ``scoring_results``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.jobs import usage
from modelkeel.operators.scoring import requests
from modelkeel.operators.scoring.results import with_outcome
from modelkeel.operators.usage import calls
from modelkeel.plans.tables import load, load_distinct, load_results
from modelkeel.sources.reports import read_signal_report
from modelkeel.workspace import make_scratch_path


def span_token_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a generative application's token usage, per model and in total."""
    raw_spans = load(spark, data_dir, "span_logs")
    return usage.monitor_span_tokens(raw_spans, make_scratch_path(spark, "span-tokens"))


def token_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call counts, throttling, token usage and truncation waste per node and model."""
    output_path = make_scratch_path(spark, "token-statistics")
    return usage.report_token_statistics(
        load(spark, data_dir, "call_log"), output_path, "model"
    )


def publish_signal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish call counts per node and model as a nested report, then flatten it for dashboards."""
    output_path = make_scratch_path(spark, "signal-report")
    signal = "token_usage"
    usage.publish_call_counts(
        load(spark, data_dir, "call_log"), output_path, signal, "node_id", "model"
    )
    return read_signal_report(spark, output_path, signal).selectExpr(
        "signal",
        "metric.name AS metric_name",
        "metric.group.name AS group_name",
        "metric.group.value AS metric_value",
        "metric.group.dimensions.name AS dimensions",
        "metric.group.dimensions.value AS dimension_values",
    )


def minibatch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each scored mini-batch: outcomes, retries, tokens, durations and progress."""
    return calls.minibatch_summary(load_distinct(spark, data_dir, "call_log"))


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successes, retries by type and latency per endpoint and mini-batch."""
    has_response = "scoring_url IS NOT NULL AND status_code IS NOT NULL"
    return calls.endpoint_health(
        load_distinct(spark, data_dir, "call_log", has_response)
    )


def congestion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify endpoint load as free, saturated or congested for each three-minute window."""
    return calls.congestion_report(load(spark, data_dir, "call_log"))


def approximate_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles and distinct scored row counts per node in a single pass."""
    return calls.approx_latency_summary(load(spark, data_dir, "call_log"), "node_id")


def inference_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's latency and throughput per request, token and character."""
    results = load_results(spark, data_dir, "text")
    return usage.report_inference_performance(
        results, make_scratch_path(spark, "latency"), ["model"]
    )


def token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the token quota reserved by each run's requests, counting words as tokens."""
    results = load_results(spark, data_dir, "text", "segment", "embedding")
    return requests.estimate_token_budget(
        results, ["model", "dataset"], F.col("kind") == "embedding"
    )


def fit_token_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a token count estimator on prompts with logged counts and apply it to all prompts."""
    results = with_outcome(load_results(spark, data_dir, "text"), "prompt_tokens")
    prompts = requests.with_prompt(results).selectExpr(
        "result_id",
        "prompt",
        "bigint(octet_length(prompt)) AS byte_length",
        "prompt_tokens AS actual_tokens",
    )
    output_path = make_scratch_path(spark, "token-estimator")
    return usage.fit_token_estimator(
        prompts, output_path, "prompt", "actual_tokens"
    ).drop("prompt")
