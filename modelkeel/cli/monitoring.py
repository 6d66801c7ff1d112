"""Commands that monitor a tabular model."""

import json
from argparse import ArgumentParser, Namespace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.cli import options
from modelkeel.cli.options import CommandHandler
from modelkeel.jobs import history, monitors, signals
from modelkeel.operators.learning.learners import BoostedTrees
from modelkeel.operators.monitoring.drift import METRIC_COLUMNS, DriftSettings
from modelkeel.operators.monitoring.forest import ForestSettings
from modelkeel.operators.monitoring.performance import OutcomeColumns
from modelkeel.sources.tables import FORMATS, read_table


def data_drift(parser: ArgumentParser) -> CommandHandler:
    """Measure feature drift between a baseline table and a target table."""
    _add_baseline_target_args(parser)
    _add_history_args(parser)
    parser.add_argument(
        "--features", nargs="+", help="columns to use instead of all shared ones"
    )
    parser.add_argument(
        "--important-to", help="baseline column; watch only what drives it most"
    )
    parser.add_argument("--top", type=int, default=10, help="how many such features")
    options.add_feature_args(parser, "features to treat")
    defaults = DriftSettings()
    for feature_type, metrics in METRIC_COLUMNS.items():
        prefix = f"--{feature_type.lower()}"
        parser.add_argument(
            f"{prefix}-metric", choices=metrics, default=defaults.metric(feature_type)
        )
        parser.add_argument(
            f"{prefix}-threshold", type=float, default=defaults.threshold(feature_type)
        )

    def run(spark: SparkSession, args: Namespace) -> None:
        settings = DriftSettings(
            args.features,
            options.get_features(args),
            args.numerical_metric,
            args.categorical_metric,
            args.numerical_threshold,
            args.categorical_threshold,
        )
        if args.important_to:
            metrics = monitors.monitor_top_features(
                *_read_baseline_and_target(spark, args),
                args.output,
                args.important_to,
                args.top,
                settings,
            )
        else:
            metrics = monitors.monitor_data_drift(
                *_read_baseline_and_target(spark, args), args.output, settings
            )
        _record_history(metrics, "data_drift", args)

    return run


def prediction_drift(parser: ArgumentParser) -> CommandHandler:
    """Measure prediction drift against a baseline for each deployment."""
    _add_baseline_target_args(parser)
    _add_history_args(parser)
    options.add_feature_args(parser, "outputs to compare")
    parser.add_argument(
        "--deployment", default="deployment", help="target column to report by"
    )
    parser.add_argument(
        "--threshold", type=float, default=0.5, help="largest allowed distance"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        metrics = monitors.monitor_prediction_drift(
            *_read_baseline_and_target(spark, args),
            args.output,
            options.get_features(args),
            args.deployment,
            args.threshold,
        )
        _record_history(metrics, "prediction_drift", args)

    return run


def data_quality(parser: ArgumentParser) -> CommandHandler:
    """Measure a target table's null, type-error and out-of-bounds rates against a baseline."""
    _add_baseline_target_args(parser)
    _add_history_args(parser)
    parser.add_argument(
        "--features", nargs="+", help="columns to use instead of all shared ones"
    )
    parser.add_argument(
        "--tolerance", type=float, default=0.5, help="allowed rise of a rate"
    )
    parser.add_argument(
        "--period", help="target column whose values are judged one by one"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        settings = monitors.QualitySettings(
            args.features,
            numerical_tolerance=args.tolerance,
            categorical_tolerance=args.tolerance,
        )
        input_dfs = _read_baseline_and_target(spark, args)
        metrics = monitors.monitor_data_quality(
            *input_dfs, args.output, settings, args.period
        )
        _record_history(metrics, "data_quality", args)

    return run


def attribution_drift(parser: ArgumentParser) -> CommandHandler:
    """Measure feature attribution drift between a baseline table and a target table."""
    _add_baseline_target_args(parser)
    _add_history_args(parser)
    parser.add_argument("--features", nargs="+", required=True, help="columns to rank")
    parser.add_argument(
        "--outcomes",
        nargs=2,
        required=True,
        metavar=("BASELINE", "TARGET"),
        help="what to explain on each side, as a column or an SQL expression",
    )
    parser.add_argument(
        "--threshold", type=float, default=0.9, help="lowest allowed agreement"
    )
    parser.add_argument(
        "--held-out", action="store_true", help="rank as explain-features does"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        input_dfs = _read_baseline_and_target(spark, args)
        outcomes = map(F.expr, args.outcomes)
        explainer = BoostedTrees() if args.held_out else ForestSettings()
        metrics = monitors.monitor_attribution_drift(
            *input_dfs, args.output, args.features, *outcomes, args.threshold, explainer
        )
        _record_history(metrics, "attribution_drift", args)

    return run


def model_performance(parser: ArgumentParser) -> CommandHandler:
    """Score a model's predictions against observed outcomes."""
    options.add_table_args(parser, "table with outcomes and predictions")
    _add_history_args(parser)
    parser.add_argument(
        "--classes", nargs=2, help="columns of the observed and predicted class"
    )
    parser.add_argument(
        "--numbers", nargs=2, help="columns of the observed and predicted number"
    )
    parser.add_argument("--deployment", help="column to report by")
    parser.add_argument(
        "--thresholds", type=json.loads, default={}, help="JSON object, by metric"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        outcomes = (
            OutcomeColumns(*pair) if pair else None
            for pair in (args.classes, args.numbers)
        )
        metrics = monitors.monitor_performance(
            options.table(spark, args),
            args.output,
            args.thresholds,
            *outcomes,
            args.deployment,
        )
        _record_history(metrics, "model_performance", args)

    return run


def monitor(parser: ArgumentParser) -> CommandHandler:
    """Run multiple monitors and publish their results under a single manifest."""
    _add_baseline_target_args(parser)
    parser.add_argument(
        "--signals", type=json.loads, required=True, help="JSON settings by name"
    )
    return lambda spark, args: signals.run_monitor(
        *_read_baseline_and_target(spark, args), args.output, args.signals
    )


def _add_baseline_target_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--baseline", required=True, help="table the model was trained on"
    )
    parser.add_argument("--target", required=True, help="table to check")
    parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of both tables"
    )


def _read_baseline_and_target(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    return [
        read_table(spark, path, args.format) for path in (args.baseline, args.target)
    ]


def _add_history_args(parser: ArgumentParser) -> None:
    today = datetime.now(UTC).date()
    parser.add_argument(
        "--history", help="folder in which to keep each run's metrics as well"
    )
    parser.add_argument(
        "--run-day", type=date.fromisoformat, default=today, help="to file under"
    )


def _record_history(metrics: DataFrame, signal: str, args: Namespace) -> None:
    if args.history:
        history.record_metrics(metrics, args.history, signal, args.run_day)


COMMANDS = (
    data_drift,
    prediction_drift,
    data_quality,
    attribution_drift,
    model_performance,
    monitor,
)
