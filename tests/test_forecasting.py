"""Tests for per-series forecasting models, using series with known linear trends."""

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest

from modelkeel.jobs import forecasting
from modelkeel.operators.forecasting import series
from tests.support import assert_rows

DAYS = [date(2024, 1, 1) + timedelta(days=n) for n in range(6)]
SETUP = forecasting.ForecastSetup(
    ["region", "shop"], series.Calendar(DAYS[0], 1), DAYS[4], 1
)


@pytest.fixture
def demand(frame):
    quantities = {"rising": [1, 3, None, 7, 100], "falling": [3, 1, 0, -3], "new": [0]}
    rows = [
        ("r", shop, *pair)
        for shop, values in quantities.items()
        for pair in zip(DAYS, values)
    ]
    df = frame("region string, shop string, day date, quantity double", rows)
    return series.sum_demand(df, SETUP.keys, "day", "quantity")


@pytest.fixture
def last_value():
    def fit(days, values):
        if values.min() < 0:
            raise ValueError("negative")
        return [values[-1]]

    return series.SeriesModel(
        fit, lambda parameters, days: np.full(len(days), parameters[0])
    )


def test_training_ignores_missing_values_and_future_demand(spark, demand, output):
    forecasting.train_models(demand.filter("shop != 'falling'"), output, SETUP)
    forecasts_df = forecasting.forecast_models(spark, output, SETUP, {"high": 0.9})
    assert_rows(forecasts_df, [("r", "rising", DAYS[4], 9.0, 9.0)])


def test_model_failures_are_isolated_per_series(spark, demand, last_value, output):
    setup = replace(SETUP, model=last_value)
    models_df = forecasting.train_models(demand, output, setup)
    errors = [
        ("rising", None),
        ("falling", "ValueError('negative')"),
        ("new", series.TOO_SHORT),
    ]
    assert_rows(models_df.select("shop", "error"), errors)
    forecasts_df = forecasting.forecast_models(spark, output, setup, {"middle": 0.5})
    assert_rows(forecasts_df, [("r", "rising", DAYS[4], 7.0, 3.0)])


def test_backtest_advances_forecast_origin_by_step(demand, last_value):
    rising_df = demand.filter("shop = 'rising'")
    result_df = series.backtest(
        rising_df, ["shop"], SETUP.calendar, DAYS[1], 3, 2, 2, last_value
    )
    expected = [(DAYS[1], 2, DAYS[3], 3.0, 7.0), (DAYS[3], 1, DAYS[4], 7.0, 100.0)]
    assert_rows(result_df.drop("shop"), expected)


def test_forecasts_sum_to_same_total_at_every_hierarchy_level(demand, output):
    forecasts_df = forecasting.forecast_hierarchy(demand, output, SETUP, "region")
    totals_df = forecasts_df.groupBy("level").sum("forecast", "forecast_by_totals")
    assert_rows(totals_df, [(level, 2.0, 2.0) for level in ("total", "region", "shop")])
