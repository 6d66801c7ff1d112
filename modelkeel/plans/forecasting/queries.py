"""Weekly forecasts of the bookings in ``demand_series``, per state, store and product."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.functions.numbers import finite
from modelkeel.jobs import forecasting
from modelkeel.operators.evaluation.regression import select_finite_pairs
from modelkeel.operators.forecasting import series
from modelkeel.plans.tables import load
from modelkeel.workspace import make_scratch_path

_SERIES_KEYS = ("state", "store_id", "sku")
_WEEKLY_CALENDAR = series.Calendar(epoch=date(2024, 1, 8))
_SETUP = forecasting.ForecastSetup(
    _SERIES_KEYS, _WEEKLY_CALENDAR, cutoff=date(2025, 1, 6), horizon=8
)


def partition_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the series partitioned by state and SKU, and return statistics for each partition."""
    partition_cols = ["state", "sku"]
    source_path = f"{data_dir}/demand_series.parquet"
    df = forecasting.partition_series(
        spark, source_path, make_scratch_path(spark, "series"), partition_cols
    )
    partition_dir = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias(
        "folder"
    )
    agg_exprs = alias_sql_exprs(
        row_count="count(*)",
        stores="count(DISTINCT store_id)",
        first_week="min(week_start)",
        last_week="max(week_start)",
    )
    total = F.zeroifnull(F.sum(finite("quantity"))).alias("total_quantity")
    return (
        df.select("*", partition_dir)
        .groupBy("folder", *partition_cols)
        .agg(*agg_exprs, total)
        .drop("folder")
    )


def train_many_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series' 2024 demand and return one row per model."""
    models = forecasting.train_models(
        _load_demand(spark, data_dir), make_scratch_path(spark, "models"), _SETUP
    )
    return models.selectExpr(
        *_SERIES_KEYS,
        "periods AS weeks",
        "status",
        "parameters[0] AS intercept",
        "parameters[1] AS slope",
        "rmse",
    )


def forecast_many_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series eight weeks ahead with quantiles and join the actual demand."""
    demand = _load_demand(spark, data_dir)
    output_dir = make_scratch_path(spark, "forecasts")
    forecasting.train_models(demand, output_dir, _SETUP)
    quantiles = {"q10": 0.1, "q50": 0.5, "q90": 0.9}
    forecasts = forecasting.forecast_models(spark, output_dir, _SETUP, quantiles)
    actuals = demand.filter(F.col("period") >= _SETUP.cutoff)
    joined = forecasts.join(actuals, [*_SERIES_KEYS, "period"], "left")
    return joined.withColumnsRenamed({"period": "week_start", "demand": "actual"})


def hierarchical_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state and disaggregate to stores and products by historical proportions."""
    output_dir = make_scratch_path(spark, "hierarchy")
    forecasts = forecasting.forecast_hierarchy(
        _load_demand(spark, data_dir), output_dir, _SETUP, level="state"
    )
    return forecasts.replace("store_id", "store", "level").withColumnRenamed(
        "period", "week_start"
    )


def rolling_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each series' linear trend from eight weekly origins with a four-week horizon."""
    demand = _load_demand(spark, data_dir)
    forecasts = series.backtest(
        demand, _SERIES_KEYS, _WEEKLY_CALENDAR, date(2024, 12, 30), origins=8, horizon=4
    )
    return forecasts.withColumnRenamed("period", "week_start")


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend models' backtest errors by horizon, from four origins two weeks apart."""
    demand = _load_demand(spark, data_dir)
    output_dir = make_scratch_path(spark, "backtest")
    return forecasting.backtest_models(demand, output_dir, _SETUP, origins=4, step=2)


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the external planner's forecast errors overall, per series and per horizon week."""
    forecasts = load(spark, data_dir, "demand_series").filter("planned_on IS NOT NULL")
    horizon = F.expr("int(floor(datediff(week_start, planned_on) / 7)) AS horizon")
    pairs = select_finite_pairs(
        forecasts, "quantity", "planned", [*_SERIES_KEYS, horizon]
    )
    return series.forecast_errors(pairs, _SERIES_KEYS)


def _load_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    bookings = load(spark, data_dir, "demand_series")
    return series.sum_demand(bookings, _SERIES_KEYS, "week_start", "quantity")
