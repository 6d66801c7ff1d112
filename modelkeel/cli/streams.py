"""CLI commands for streaming jobs that read JSON Lines files from a directory."""

from argparse import ArgumentParser, Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from modelkeel.cli import options
from modelkeel.cli.options import CommandHandler
from modelkeel.operators.ingestion.envelopes import ENVELOPE_SCHEMA
from modelkeel.operators.ingestion.spans import RAW_SPAN_SCHEMA
from modelkeel.sources.tables import Schema, read_table
from modelkeel.streaming import connectors, early_traces, logs, monitors, traces


def stream_logs(parser: ArgumentParser) -> CommandHandler:
    """Flatten a stream of collector logs."""
    _add_stream_args(parser, "folder of collector logs")
    parser.add_argument("--fields", required=True, help="DDL of a payload element")
    parser.add_argument("--payload-root", help="folder that datarefs are relative to")

    def run(spark: SparkSession, args: Namespace) -> None:
        envelopes_df = _read_input_stream(spark, args, ENVELOPE_SCHEMA)
        query = logs.start_flattening(
            envelopes_df, _build_stream_output(args), args.fields, args.payload_root
        )
        connectors.await_all(query)

    return run


def stream_traces(parser: ArgumentParser) -> CommandHandler:
    """Assemble traces from a span stream, finalizing each after five minutes of inactivity."""
    _add_stream_args(parser, "folder of raw spans")
    parser.add_argument(
        "--early", action="store_true", help="also publish when a root arrives"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        start_queries = (
            early_traces.start_early_traces
            if args.early
            else traces.start_trace_assembly
        )
        connectors.await_all(
            *start_queries(
                _read_input_stream(spark, args, RAW_SPAN_SCHEMA),
                _build_stream_output(args),
            )
        )

    return run


def stream_usage(parser: ArgumentParser) -> CommandHandler:
    """Count calls and tokens per model over one-hour sliding windows of a call log stream."""
    _add_stream_args(parser, "folder of logged calls")
    return lambda spark, args: connectors.await_all(
        monitors.start_token_usage(
            _read_input_stream(spark, args, monitors.CALL_SCHEMA),
            _build_stream_output(args),
        )
    )


def stream_drift(parser: ArgumentParser) -> CommandHandler:
    """Compute daily null rates and drift against a baseline for a stream of production data."""
    _add_stream_args(
        parser, "folder of rows with the features, event_time and written_at"
    )
    options.add_feature_args(parser, "features to compare")
    parser.add_argument(
        "--baseline", required=True, help="Parquet table the model was trained on"
    )
    parser.add_argument(
        "--threshold", type=float, default=0.2, help="largest allowed distance"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        baseline_df = read_table(spark, args.baseline)
        features = options.get_features(args)
        timestamp_exprs = (
            f"CAST(NULL AS timestamp_ntz) AS {name}"
            for name in ("event_time", "written_at")
        )
        schema = (
            baseline_df.select(features.names).selectExpr("*", *timestamp_exprs).schema
        )
        production_df = _read_input_stream(spark, args, schema)
        query = monitors.start_drift_monitor(
            production_df,
            baseline_df,
            _build_stream_output(args),
            features,
            threshold=args.threshold,
        )
        connectors.await_all(query)

    return run


def _add_stream_args(parser: ArgumentParser, input_help: str) -> None:
    parser.add_argument("--input", required=True, help=input_help)
    parser.add_argument(
        "--every", type=float, help="seconds between batches; else run just once"
    )
    parser.add_argument(
        "--batch-bytes", type=int, help="most input to take into one batch"
    )
    parser.add_argument("--state-partitions", type=int, help="fixed by the first run")


def _read_input_stream(
    spark: SparkSession, args: Namespace, schema: Schema
) -> DataFrame:
    session = connectors.create_streaming_session(spark, args.state_partitions)
    return connectors.read_json_stream(session, args.input, schema, args.batch_bytes)


def _build_stream_output(args: Namespace) -> connectors.StreamOutput:
    trigger_interval = None if args.every is None else timedelta(seconds=args.every)
    return connectors.StreamOutput(args.output, trigger_interval)


COMMANDS = (stream_logs, stream_traces, stream_usage, stream_drift)
