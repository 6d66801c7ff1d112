"""Ingest ``inference_logs``, ``span_logs`` and ``events`` into flat, typed tables."""

from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.functions.times import TimeWindow
from modelkeel.jobs import ingestion, monitors
from modelkeel.operators.core.frames import run_concurrently, union_all
from modelkeel.operators.core.point_in_time import FeatureSet
from modelkeel.operators.ingestion import spans
from modelkeel.operators.ingestion.envelopes import (
    MODEL_INPUTS,
    MODEL_OUTPUTS,
    flatten_payloads,
    join_payloads,
)
from modelkeel.operators.monitoring.features import Features
from modelkeel.operators.monitoring.histograms import COUNT_COLUMNS
from modelkeel.plans.tables import load
from modelkeel.sources.files import write_files
from modelkeel.sources.logs import write_hourly_partitions
from modelkeel.sources.tables import write_jsonl
from modelkeel.workspace import make_scratch_path

_LOG_WINDOW = TimeWindow(datetime(2025, 2, 27, 6, 30), datetime(2025, 3, 2, 18))
_SPAN_WINDOW = TimeWindow(datetime(2025, 2, 28), datetime(2025, 3, 2))
_INPUT_FIELDS = "amount double, channel string"


def ingest_inference_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the input envelopes to hourly partitions, then flatten a time window into a table."""
    scratch_dir = make_scratch_path(spark, "inference-logs")
    envelopes = _filter_by_log_type(
        load(spark, data_dir, "inference_logs"), MODEL_INPUTS
    )
    referenced_paths = envelopes.select(F.col("dataref").alias("path")).distinct()
    payloads = load(spark, data_dir, "stored_files").join(
        referenced_paths, "path", "left_semi"
    )
    run_concurrently(
        spark,
        lambda: write_hourly_partitions(envelopes, f"{scratch_dir}/logs", "written_at"),
        lambda: write_files(payloads, f"{scratch_dir}/store"),
    )
    schema = f"{_INPUT_FIELDS}, device struct<os: string, version: bigint>"
    return ingestion.ingest_inference_logs(
        spark,
        f"{scratch_dir}/logs",
        f"{scratch_dir}/inputs",
        _LOG_WINDOW,
        schema,
        f"{scratch_dir}/store",
    )


def join_inputs_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged model inputs and outputs on correlation ID."""
    envelopes = _load_envelopes(spark, data_dir).filter("correlationid IS NOT NULL")
    inputs = flatten_payloads(
        _filter_by_log_type(envelopes, MODEL_INPUTS), _INPUT_FIELDS
    )
    outputs = flatten_payloads(
        _filter_by_log_type(envelopes, MODEL_OUTPUTS), "prediction string, score double"
    )
    joined = ingestion.join_tables(
        inputs.withColumnRenamed("envelope_id", "input_id"),
        outputs.withColumnRenamed("envelope_id", "output_id"),
        make_scratch_path(spark, "joined-logs"),
        "correlationid",
    )
    return joined.select(
        "correlationid",
        "input_id",
        "output_id",
        "amount",
        "channel",
        "prediction",
        "score",
    )


def logs_to_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when day-over-day drift in a deployment's logged inputs exceeds 0.1."""
    envelopes = _filter_by_log_type(
        _load_envelopes(spark, data_dir), MODEL_INPUTS
    ).filter("source IS NOT NULL")
    metrics = monitors.monitor_daily_drift(
        flatten_payloads(envelopes, _INPUT_FIELDS, keep=["source", "event_time"]),
        make_scratch_path(spark, "daily-drift"),
        Features(numerical=["amount"], categorical=["channel"]),
        time="event_time",
        by=["source"],
        threshold=0.1,
    )
    return metrics.select(
        "source", "day", "feature_name", *COUNT_COLUMNS, "metric_value", "breached"
    )


def ingest_span_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw spans as JSON Lines, then parse those that end within a two-day window."""
    scratch_dir = make_scratch_path(spark, "span-logs")
    write_jsonl(load(spark, data_dir, "span_logs"), f"{scratch_dir}/logs")
    parsed_spans = ingestion.ingest_spans(
        spark, f"{scratch_dir}/logs", f"{scratch_dir}/spans", _SPAN_WINDOW
    )
    return parsed_spans.drop("attributes", "events")


def assemble_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble two days of spans into one row per tree, handling orphans, duplicates and cycles."""
    raw_spans = load(spark, data_dir, "span_logs")
    return ingestion.assemble_traces(
        raw_spans, make_scratch_path(spark, "traces"), _SPAN_WINDOW
    )


def scheduled_trace_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the spans by hour, then ingest four days, each reading only its own partitions."""
    scratch_dir = make_scratch_path(spark, "scheduled-traces")
    write_hourly_partitions(
        load(spark, data_dir, "span_logs"), f"{scratch_dir}/logs", "written_at"
    )
    day_boundaries = [datetime(2025, 2, 27) + timedelta(days=n) for n in range(5)]
    ingest = partial(
        ingestion.ingest_trace_window,
        spark,
        f"{scratch_dir}/logs",
        scratch_dir,
        with_trees=False,
    )
    daily_dfs = run_concurrently(
        spark, *(partial(ingest, TimeWindow(*day)) for day in pairwise(day_boundaries))
    )
    return union_all(daily_dfs).select(
        *spans.SPAN_KEY, "day", "root_span_id", "is_trace"
    )


def expand_trace_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the judge inputs (question, answer and context) from each trace's root span."""
    root_spans = spans.valid_spans(
        load(spark, data_dir, "span_logs").filter("parent_id IS NULL")
    )
    spans_with_io = spans.with_span_fields(root_spans, "input", "output")
    traces = spans.distinct_spans(spans_with_io, "end_time", "input", "output").dropna()
    return spans.expand_io(traces, "question string", "answer string, context string")


def retrieval_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every index lookup from the traces with its query, documents and top score."""
    return spans.extract_retrieval_lookups(
        spans.valid_spans(load(spark, data_dir, "span_logs"))
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time join each purchase to its user's latest view and click in the prior 7 days."""
    events = ingestion.read_observations(spark, f"{data_dir}/events.parquet", "parquet")

    def build_feature_set(event_type: str) -> FeatureSet:
        df = events.filter(F.col("event_type") == event_type)
        return FeatureSet(df, ["ts", "value"], ["event_id"], max_age=timedelta(days=7))

    return ingestion.build_training_table(
        events.filter("event_type = 'purchase'").select("event_id", "user_id", "ts"),
        {"view": build_feature_set("view"), "click": build_feature_set("click")},
        make_scratch_path(spark, "training-table"),
        keys=["user_id"],
        time="ts",
    )


def _load_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    envelopes = load(spark, data_dir, "inference_logs")
    files = load(spark, data_dir, "stored_files")
    return join_payloads(envelopes, files)


def _filter_by_log_type(envelopes: DataFrame, log_type: str) -> DataFrame:
    return envelopes.filter(F.col("log_type") == log_type)
