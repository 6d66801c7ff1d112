"""Commands for forecasting multiple time series."""

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from modelkeel.cli import options
from modelkeel.cli.options import CommandHandler
from modelkeel.jobs import forecasting
from modelkeel.operators.forecasting import series
from modelkeel.operators.forecasting.stored_models import SeriesColumns


def partition_series(parser: ArgumentParser) -> CommandHandler:
    """Write time series to Parquet, partitioned by key."""
    options.add_table_args(parser, "table of series")
    parser.add_argument(
        "--keys", nargs="+", required=True, help="columns to partition by"
    )
    return lambda spark, args: forecasting.partition_series(
        spark, args.input, args.output, args.keys, args.format, args.schema
    )


def forecast(parser: ArgumentParser) -> CommandHandler:
    """Fit models per series or at an aggregate level, and forecast from the cutoff date."""
    _add_series_args(parser)
    method_group = parser.add_mutually_exclusive_group()
    method_group.add_argument(
        "--percentiles", nargs="+", type=int, default=[10, 50, 90], help="to add"
    )
    method_group.add_argument(
        "--level", help="key to forecast at and allocate down from"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        demand_df = _load_demand(spark, args)
        setup = _build_forecast_setup(args)
        if args.level:
            forecasting.forecast_hierarchy(demand_df, args.output, setup, args.level)
        else:
            quantiles = {
                f"q{percentile}": percentile / 100 for percentile in args.percentiles
            }
            forecasting.train_models(demand_df, args.output, setup)
            forecasting.forecast_models(spark, args.output, setup, quantiles)

    return run


def backtest(parser: ArgumentParser) -> CommandHandler:
    """Run a rolling-origin backtest on each series and compute forecast errors."""
    _add_series_args(parser)
    parser.add_argument("--origins", type=int, default=4, help="forecasts per series")
    parser.add_argument("--step", type=int, default=1, help="periods between origins")
    return lambda spark, args: forecasting.backtest_models(
        _load_demand(spark, args),
        args.output,
        _build_forecast_setup(args),
        args.origins,
        args.step,
    )


def train_series(parser: ArgumentParser) -> CommandHandler:
    """Fit a custom model to each series and its covariates, and save the models."""
    _add_covariate_args(parser, "history, with one row per series and period")
    return lambda spark, args: forecasting.train_covariate_models(
        options.table(spark, args), args.output, _build_series_columns(args), args.model
    )


def forecast_rows(parser: ArgumentParser) -> CommandHandler:
    """Apply the models saved by train-series to a table of future rows."""
    _add_covariate_args(parser, "future rows with their covariates")
    parser.add_argument("--stored", required=True, help="the output of train-series")
    return lambda spark, args: forecasting.forecast_future_rows(
        options.table(spark, args),
        args.stored,
        args.output,
        _build_series_columns(args),
        args.model,
    )


def _add_covariate_args(parser: ArgumentParser, help_text: str) -> None:
    options.add_table_args(parser, help_text)
    options.add_model_args(parser, "model")
    parser.add_argument(
        "--keys", nargs="+", required=True, help="columns that name a series"
    )
    parser.add_argument("--period", required=True, help="column that orders a series")
    parser.add_argument("--quantity", required=True, help="column to forecast")
    parser.add_argument(
        "--covariates", nargs="+", default=[], help="columns known in advance"
    )


def _build_series_columns(args: Namespace) -> SeriesColumns:
    return SeriesColumns(args.keys, args.period, args.quantity, args.covariates)


def _add_series_args(parser: ArgumentParser) -> None:
    options.add_table_args(parser, "table of bookings")
    options.add_model_args(parser, "model", required=False)
    parser.add_argument(
        "--keys", nargs="+", required=True, help="of a series, from the top down"
    )
    parser.add_argument(
        "--period", required=True, help="date column of a period's first day"
    )
    parser.add_argument("--period-days", type=int, default=7, help="length of a period")
    parser.add_argument("--quantity", required=True, help="column to forecast")
    parser.add_argument(
        "--cutoff", required=True, type=date.fromisoformat, help="first to predict"
    )
    parser.add_argument("--horizon", type=int, default=8, help="periods to predict")


def _load_demand(spark: SparkSession, args: Namespace) -> DataFrame:
    return series.sum_demand(
        options.table(spark, args), args.keys, args.period, args.quantity
    )


def _build_forecast_setup(args: Namespace) -> forecasting.ForecastSetup:
    calendar = series.Calendar(args.cutoff, args.period_days)
    return forecasting.ForecastSetup(
        args.keys, calendar, args.cutoff, args.horizon, args.model
    )


COMMANDS = (partition_series, forecast, backtest, train_series, forecast_rows)
