"""Fit, apply and backtest one model per series.

Bookings are first aggregated into *demand*: ``(keys..., period, demand)``. A series then has one
row per calendar period regardless of booking volume, so it is safe to collect into a single row.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import (
    ColumnOrName,
    alias_sql_exprs,
    alias_columns,
    quote_identifier,
    make_row_udf,
)
from modelkeel.functions.numbers import finite, quantile_of_sorted

TOO_SHORT = "too few periods"


@dataclass(frozen=True)
class Calendar:
    """Fixed-length periods of ``days`` days, where period 0 starts on ``epoch``."""

    epoch: date
    days: int = 7

    def number(self, period: ColumnOrName) -> Column:
        """Convert a period's date to the numeric time index used by models."""
        return F.datediff(period, F.lit(self.epoch)) / self.days

    def periods(self, start_date: date, count: int) -> Column:
        """Return an array of the start dates of ``count`` consecutive periods."""
        if count < 1:
            raise InvalidInputError("At least one period is needed.")
        last_date = start_date + timedelta(days=self.days * (count - 1))
        return F.expr(
            f"sequence(DATE '{start_date}', DATE '{last_date}', INTERVAL {self.days} DAYS)"
        )


@dataclass(frozen=True)
class SeriesModel:
    """A user-defined model that replaces the default least-squares linear trend.

    ``fit`` maps ascending period numbers and their demand to parameters, and may raise.
    ``predict`` maps those parameters and period numbers to forecasts.
    """

    fit: Callable[[np.ndarray, np.ndarray], Sequence[float]]
    predict: Callable[[Sequence[float], np.ndarray], np.ndarray]


def sum_demand(
    bookings: DataFrame, keys: Sequence[str], period_col: str, quantity_col: str
) -> DataFrame:
    """Sum finite quantities by series and period. Demand is null (missing) if there are none."""
    grouped = bookings.groupBy(*keys, F.col(period_col).alias("period"))
    return grouped.agg(F.sum(finite(quantity_col)).alias("demand"))


def fit_models(
    demand: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    cutoff: date,
    model: SeriesModel | None = None,
) -> DataFrame:
    """Fit one model per series on the periods before ``cutoff``.

    Returns one row per series with the number of ``periods``, ``status``, ``parameters`` (intercept
    and slope by default), the sorted ``residuals`` and their ``rmse``. If a series is too short or
    its model raises, ``error`` is set instead of the fit results.
    """
    fitted = _with_fit(
        _collect_histories(demand, keys, calendar, F.col("period") < cutoff), model
    )
    return fitted.selectExpr(
        *keys,
        "size(points) AS periods",
        "if(error IS NULL, 'trained', 'failed') AS status",
        "parameters",
        "residuals",
        "sqrt(try_divide(aggregate(residuals, 0D, (s, r) -> s + r * r), size(points))) AS rmse",
        "error",
    )


def forecast(
    models: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    start_date: date,
    horizon: int,
    quantiles: Mapping[str, float] | None = None,
    model: SeriesModel | None = None,
) -> DataFrame:
    """Return a ``forecast`` per ``period`` for each trained series.

    Each quantile forecast is the point forecast plus that quantile of the series' residuals.
    """
    quantiles = quantiles or {}
    offsets = {
        name: quantile_of_sorted("residuals", level)
        for name, level in quantiles.items()
    }
    future = (
        models.filter("status = 'trained'")
        .select(*keys, "parameters", *alias_columns(offsets))
        .withColumn("period", calendar.periods(start_date, horizon))
        .withColumn("x", F.transform("period", lambda period: calendar.number(period)))
    )
    future = future.withColumn("forecast", _predictions("x", model))
    forecasts = future.select(
        *keys, F.inline(F.arrays_zip("period", "forecast")), *quantiles
    )
    return forecasts.withColumns(
        {name: F.col("forecast") + F.col(name) for name in quantiles}
    )


def backtest(
    demand: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    first_origin: date,
    origins: int,
    horizon: int,
    step: int = 1,
    model: SeriesModel | None = None,
) -> DataFrame:
    """Run a rolling-origin backtest and return predictions alongside actuals.

    Models are fitted on data up to and including each ``origin``. Origins are ``step`` periods
    apart. The result has one row per series, origin and ``horizon`` with observed demand.
    """
    origin_calendar = Calendar(calendar.epoch, calendar.days * step)
    lead_days = "datediff(p.period, origin)"
    in_horizon = f"{lead_days} BETWEEN 1 AND {horizon * calendar.days} AND {lead_days} % {calendar.days} = 0"
    folds = (
        _collect_histories(demand, keys, calendar, F.lit(True))
        .withColumn("origin", F.explode(origin_calendar.periods(first_origin, origins)))
        .withColumn("ahead", F.expr(f"filter(points, p -> {in_horizon})"))
        .withColumn("points", F.expr("filter(points, p -> p.period <= origin)"))
    )
    return (
        _with_fit(folds, model)
        .withColumn("prediction", _predictions("ahead.x", model))
        .select(*keys, "origin", F.inline(F.arrays_zip("ahead", "prediction")))
        .selectExpr(
            *keys,
            "origin",
            f"int(datediff(ahead.period, origin) DIV {calendar.days}) AS horizon",
            "ahead.period",
            "prediction",
            "ahead.y AS actual",
        )
    )


def forecast_errors(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute forecast error metrics overall, per series and per horizon.

    Expects the columns ``(keys..., horizon, actual, predicted)``.
    """
    rmse = "sqrt(avg(pow(predicted - actual, 2)))"
    metrics = {
        "points": "count(*)",
        "mae": "avg(abs(predicted - actual))",
        "rmse": rmse,
        "mape": "100 * avg(abs(try_divide(predicted - actual, actual)))",
        "normalized_rmse": f"try_divide({rmse}, max(actual) - min(actual))",
    }
    level = f"""CASE WHEN grouping(horizon) = 0 THEN 'horizon'
        WHEN grouping({quote_identifier(keys[0])}) = 0 THEN 'series' ELSE 'overall' END"""
    grouped = predictions.groupingSets([[], list(keys), ["horizon"]], *keys, "horizon")
    return grouped.agg(*alias_sql_exprs(level=level, **metrics)).select(
        "level", *keys, "horizon", *metrics
    )


def _collect_histories(
    demand: DataFrame, keys: Sequence[str], calendar: Calendar, condition: Column
) -> DataFrame:
    point = F.struct(
        "period", calendar.number("period").alias("x"), F.col("demand").alias("y")
    )
    points = F.collect_list(F.when(condition & F.isnotnull("demand"), point))
    return demand.groupBy(*keys).agg(F.sort_array(points).alias("points"))


def _with_fit(df: DataFrame, model: SeriesModel | None) -> DataFrame:
    """Fit each row's ``points`` and add ``parameters``, sorted ``residuals`` and ``error``."""
    if model:
        schema = "parameters array<double>, residuals array<double>, error string"
        fit_udf = make_row_udf(partial(_fit_series, model), schema)
        return df.withColumn("fit", fit_udf("points.x", "points.y")).select(
            *df.columns, "fit.*"
        )

    def sum_expr(term: str) -> str:
        return f"aggregate(points, 0D, (s, p) -> s + {term})"

    means = {
        f"mean_{v}": f"try_divide({sum_expr(f'p.{v}')}, size(points))" for v in "xy"
    }
    ss_xy = sum_expr("(p.x - mean_x) * (p.y - mean_y)")
    ss_xx = sum_expr("pow(p.x - mean_x, 2)")
    residuals = (
        "sort_array(transform(points, p -> p.y - mean_y - slope * (p.x - mean_x)))"
    )
    fit_cols = alias_sql_exprs(
        parameters="if(slope IS NULL, NULL, array(mean_y - slope * mean_x, slope))",
        residuals=f"if(slope IS NULL, NULL, {residuals})",
        error=f"if(slope IS NULL, '{TOO_SHORT}', NULL)",
    )
    return (
        df.select("*", *alias_sql_exprs(**means))
        .withColumn("slope", F.expr(f"try_divide({ss_xy}, {ss_xx})"))
        .select(*df.columns, *fit_cols)
    )


def _predictions(x_col: str, model: SeriesModel | None) -> Column:
    """Return forecasts for an array column of period numbers, or null if ``parameters`` is null."""
    if not model:
        trend_expr = f"transform({x_col}, at -> parameters[0] + parameters[1] * at)"
        return F.expr(f"if(parameters IS NULL, NULL, {trend_expr})")

    def predict(parameters: list[float] | None, x: list[float]) -> np.ndarray | None:
        return (
            None
            if parameters is None
            else np.asarray(model.predict(parameters, np.array(x)))
        )

    return make_row_udf(predict, "array<double>")("parameters", x_col)


def _fit_series(model: SeriesModel, x: list[float], y: list[float]) -> tuple:
    if len(x) < 2:
        return None, None, TOO_SHORT
    try:
        parameters = [float(value) for value in model.fit(np.array(x), np.array(y))]
        return (
            parameters,
            np.sort(np.array(y) - model.predict(parameters, np.array(x))),
            None,
        )
    except Exception as error:
        # Catch any exception from user code so that one failing series does not fail the others.
        return None, None, repr(error)
