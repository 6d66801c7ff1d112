"""Jobs that partition time series, train a model on each and forecast from the stored models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from modelkeel.errors import InvalidInputError
from modelkeel.operators.core.frames import run_concurrently
from modelkeel.operators.core.guards import require_columns
from modelkeel.operators.evaluation.regression import select_finite_pairs
from modelkeel.operators.forecasting import hierarchy, series, stored_models
from modelkeel.operators.forecasting.series import Calendar, SeriesModel
from modelkeel.operators.forecasting.stored_models import FrameModel, SeriesColumns
from modelkeel.sources.filesystem import Folder
from modelkeel.sources.tables import Schema, read_table, store, write_partitioned
from modelkeel.workspace import pin


@dataclass(frozen=True)
class ForecastSetup:
    """Settings to train each series on data before ``cutoff`` and forecast ``horizon`` periods."""

    keys: Sequence[str]
    calendar: Calendar
    cutoff: date
    horizon: int
    model: SeriesModel | None = None


def partition_series(
    spark: SparkSession,
    source: str,
    output: str,
    keys: Sequence[str],
    file_format: str = "parquet",
    schema: Schema | None = None,
) -> DataFrame:
    """Write time series as Parquet partitioned by ``keys``, and read the data files back."""
    df = read_table(spark, source, file_format, schema)
    require_columns(df, keys, source)
    write_partitioned(df, output, keys)
    return spark.read.schema(df.schema).parquet(output, recursiveFileLookup=True)


def train_models(demand: DataFrame, output: str, setup: ForecastSetup) -> DataFrame:
    """Fit one model per series and write the ``models`` table."""
    models = series.fit_models(
        demand, setup.keys, setup.calendar, setup.cutoff, setup.model
    )
    return store(models, f"{output}/models")


def forecast_models(
    spark: SparkSession,
    output: str,
    setup: ForecastSetup,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Write ``forecasts`` from the models that `train_models` stored under ``output``."""
    models = read_table(spark, f"{output}/models")
    return store(_forecast(models, setup, quantiles), f"{output}/forecasts")


def train_covariate_models(
    history: DataFrame, path: str, columns: SeriesColumns, model: FrameModel
) -> DataFrame:
    """Fit a custom model to each series and its covariates, and write the models table."""
    return store(stored_models.fit_per_series(history, columns, model), path)


def forecast_future_rows(
    future_df: DataFrame,
    models_path: str,
    output: str,
    columns: SeriesColumns,
    model: FrameModel,
) -> DataFrame:
    """Write ``forecasts`` for the future rows from the models stored at ``models_path``.

    ``evaluation.json`` lists the columns to use for evaluation, including the ground truth column
    if ``future_df`` contains it.
    """
    models = read_table(future_df.sparkSession, models_path, on_empty="warn")
    require_columns(
        models, [*columns.keys, "model", "error"], f"the models at {models_path}"
    )
    forecasts = stored_models.forecast_rows(models, future_df, columns, model)
    forecasts = store(forecasts, f"{output}/forecasts")
    evaluation_columns = {
        "series": list(columns.keys),
        "time": columns.period,
        "prediction": model.outputs[0],
        "ground_truth": columns.target if columns.target in future_df.columns else None,
    }
    Folder(future_df.sparkSession, output).write_json(
        "evaluation.json", evaluation_columns
    )
    return forecasts


def backtest_models(
    demand: DataFrame, output: str, setup: ForecastSetup, origins: int, step: int = 1
) -> DataFrame:
    """Write the ``backtest`` and return its ``errors``, overall, per series and per horizon.

    The first forecast origin is the last period before the cutoff.
    """
    first_origin = setup.cutoff - timedelta(days=setup.calendar.days)
    results = series.backtest(
        demand,
        setup.keys,
        setup.calendar,
        first_origin,
        origins,
        setup.horizon,
        step,
        setup.model,
    )
    results = store(results, f"{output}/backtest")
    pairs = select_finite_pairs(
        results, "actual", "prediction", [*setup.keys, "horizon"]
    )
    return store(series.forecast_errors(pairs, setup.keys), f"{output}/errors")


def forecast_hierarchy(
    demand: DataFrame, output: str, setup: ForecastSetup, level: str
) -> DataFrame:
    """Forecast at ``level`` and disaggregate top-down using historical proportions.

    ``level`` must be one of ``setup.keys``, which are ordered from the top of the hierarchy down.
    Writes the aggregated ``history``, ``models``, ``proportions`` and ``forecasts``.
    """
    levels = list(setup.keys)
    if level not in levels:
        raise InvalidInputError(
            f"The training level must be one of {', '.join(levels)}."
        )
    parent_setup = replace(setup, keys=levels[: levels.index(level) + 1])
    history = pin(
        demand.filter(demand["period"] < setup.cutoff).dropna(subset="demand")
    )
    totals = store(
        hierarchy.aggregate_parent_demand(history, parent_setup.keys),
        f"{output}/history",
    )
    proportions = hierarchy.compute_historical_proportions(
        history, totals, levels, parent_setup.keys
    )
    models, proportions = run_concurrently(
        demand.sparkSession,
        partial(train_models, totals, output, parent_setup),
        partial(store, proportions, f"{output}/proportions"),
    )
    forecasts = hierarchy.allocate_top_down(
        _forecast(models, parent_setup), proportions, levels, parent_setup.keys
    )
    return store(forecasts, f"{output}/forecasts")


def _forecast(
    models: DataFrame,
    setup: ForecastSetup,
    quantiles: Mapping[str, float] | None = None,
) -> DataFrame:
    return series.forecast(
        models,
        setup.keys,
        setup.calendar,
        setup.cutoff,
        setup.horizon,
        quantiles,
        setup.model,
    )
