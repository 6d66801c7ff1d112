"""Commands for ingesting raw logs and joining tables."""

from argparse import ArgumentParser, Namespace
from datetime import timedelta

from pyspark.sql import SparkSession

from modelkeel.cli import options
from modelkeel.cli.options import CommandHandler
from modelkeel.jobs import ingestion
from modelkeel.operators.core.point_in_time import FeatureSet
from modelkeel.operators.ingestion.envelopes import MODEL_INPUTS
from modelkeel.sources.tables import read_table


def ingest_logs(parser: ArgumentParser) -> CommandHandler:
    """Flatten a time window of collector logs into a table."""
    options.add_window_args(parser, "root of the yyyy/MM/dd/HH folders")
    parser.add_argument("--fields", required=True, help="DDL of a payload element")
    parser.add_argument("--payload-root", help="folder that datarefs are relative to")
    parser.add_argument("--log-type", default=MODEL_INPUTS, help="envelopes to keep")

    def run(spark: SparkSession, args: Namespace) -> None:
        window = options.window(args)
        ingestion.ingest_inference_logs(
            spark,
            args.input,
            args.output,
            window,
            args.fields,
            args.payload_root,
            args.log_type,
        )

    return run


def ingest_spans(parser: ArgumentParser) -> CommandHandler:
    """Parse raw spans that end within a time window into a typed table."""
    options.add_window_args(parser, "folder of raw spans as JSON lines")
    parser.add_argument(
        "--max-delay-hours", type=float, help="read only hour folders this near"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        max_delay = (
            None
            if args.max_delay_hours is None
            else timedelta(hours=args.max_delay_hours)
        )
        ingestion.ingest_spans(
            spark, args.input, args.output, options.window(args), max_delay
        )

    return run


def ingest_trace_window(parser: ArgumentParser) -> CommandHandler:
    """Load one time window into the span and trace tables, reading only its hourly partitions."""
    options.add_window_args(parser, "root of the yyyy/MM/dd/HH folders")
    parser.add_argument(
        "--without-trees", action="store_true", help="only count a trace's spans"
    )
    return lambda spark, args: ingestion.ingest_trace_window(
        spark, args.input, args.output, options.window(args), not args.without_trees
    )


def assemble_traces(parser: ArgumentParser) -> CommandHandler:
    """Rebuild the span trees whose root spans end within a time window."""
    options.add_window_args(parser, "folder of raw spans as JSON lines")
    parser.add_argument(
        "--without-trees", action="store_true", help="only count a trace's spans"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        raw_df = ingestion.read_raw_spans(spark, args.input)
        window = options.window(args)
        ingestion.assemble_traces(
            raw_df, args.output, window, with_trees=not args.without_trees
        )

    return run


def join_tables(parser: ArgumentParser) -> CommandHandler:
    """Join a Parquet table of model inputs to a table of outputs or labels."""
    parser.add_argument("--left", required=True, help="first table")
    parser.add_argument("--right", required=True, help="second table")
    parser.add_argument("--key", default="correlationid", help="column to join on")
    parser.add_argument(
        "--right-key", help="its name in the second table, if that differs"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        input_dfs = (read_table(spark, path) for path in (args.left, args.right))
        ingestion.join_tables(*input_dfs, args.output, args.key, args.right_key)

    return run


def training_table(parser: ArgumentParser) -> CommandHandler:
    """Add feature values to observations with a point-in-time join."""
    options.add_table_args(parser, "observations")
    parser.add_argument(
        "--keys", nargs="+", required=True, help="entity columns of all tables"
    )
    parser.add_argument("--time", required=True, help="time column of all tables")
    parser.add_argument(
        "--feature-set",
        nargs=2,
        action="append",
        required=True,
        metavar=("NAME", "PATH"),
        help="a Parquet history whose other columns are features; may be repeated",
    )
    parser.add_argument(
        "--max-age-hours", type=float, help="after which a value has expired"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        max_age = (
            None if args.max_age_hours is None else timedelta(hours=args.max_age_hours)
        )
        history_dfs = {name: read_table(spark, path) for name, path in args.feature_set}
        feature_sets = {
            name: FeatureSet(df, df.drop(*args.keys).columns, max_age=max_age)
            for name, df in history_dfs.items()
        }
        observations_df = ingestion.read_observations(
            spark, args.input, args.format, args.schema
        )
        ingestion.build_training_table(
            observations_df, feature_sets, args.output, args.keys, args.time
        )

    return run


COMMANDS = (
    ingest_logs,
    ingest_spans,
    ingest_trace_window,
    assemble_traces,
    join_tables,
    training_table,
)
