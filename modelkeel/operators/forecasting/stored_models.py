"""Fit and serialize an arbitrary model per series, then apply it to future rows with covariates.

The history and future tables have one row per series and period, so each series fits in a single
task regardless of table size. Models are pickled, and unpickling can execute arbitrary code: only
apply models from a trusted table.
"""

import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from modelkeel.functions.numbers import is_finite
from modelkeel.operators.core.frames import task_count
from modelkeel.operators.core.guards import require_columns, require_plain_names

FORECAST = "forecast"
FAILED = "failed"
NO_MODEL = "no_model"


@dataclass(frozen=True)
class SeriesColumns:
    """Column names for the series keys, period, forecast target and covariates known in advance."""

    keys: Sequence[str]
    period: str
    target: str
    covariates: Sequence[str] = ()


@dataclass(frozen=True)
class FrameModel:
    """A user-defined model for a single series. Both functions receive rows sorted by period.

    ``fit`` receives the period, covariate and target columns, and returns any picklable object.
    ``predict`` receives that object and the future periods with their covariates. It returns one
    value per row, or one column per entry in ``outputs`` (e.g. quantiles). Either may raise.
    """

    fit: Callable[[pd.DataFrame], Any]
    predict: Callable[[Any, pd.DataFrame], ArrayLike]
    outputs: Sequence[str] = ("forecast",)


def fit_per_series(
    history: DataFrame, columns: SeriesColumns, model: FrameModel
) -> DataFrame:
    """Fit each series and return its number of ``periods`` and its pickled ``model`` or ``error``.

    Rows without a finite target are treated as missing. Series with no valid rows are omitted.
    """
    keys = list(columns.keys)
    input_cols = [columns.period, *columns.covariates, columns.target]
    require_columns(history, [*keys, *input_cols], "the history")
    train_df = history.where(is_finite(columns.target)).select(*keys, *input_cols)
    result_schema = StructType.fromDDL("periods bigint, model binary, error string")
    arrow_schema = to_arrow_schema(result_schema)

    def fit(series: pa.Table) -> pa.Table:
        pdf = series.sort_by(columns.period).select(input_cols).to_pandas()
        model_bytes, error = _run_capturing_error(
            lambda: cloudpickle.dumps(model.fit(pdf))
        )
        result = pa.table([[len(series)], [model_bytes], [error]], arrow_schema)
        return _concat_columns(series.select(keys).slice(0, 1), result)

    schema = StructType([*train_df.select(keys).schema, *result_schema])
    return _group_by_series(train_df, keys, task_count(train_df)).applyInArrow(
        fit, schema
    )


def forecast_rows(
    models: DataFrame, future: DataFrame, columns: SeriesColumns, model: FrameModel
) -> DataFrame:
    """Add ``status``, the model's output columns and ``error`` to every future row.

    The status is `NO_MODEL` for a series without history, and `FAILED` if fitting or predicting
    raised; other series are not affected. The model only receives the period and covariate columns,
    which prevents target leakage when ``future`` already contains the target.
    """
    keys = list(columns.keys)
    input_cols = [columns.period, *columns.covariates]
    require_columns(future, [*keys, *input_cols], "the future rows")
    output_fields = [StructField(name, DoubleType()) for name in model.outputs]
    status_fields = [StructField(name, StringType()) for name in ("status", "error")]
    result_schema = StructType([status_fields[0], *output_fields, status_fields[1]])
    require_plain_names([*future.columns, *result_schema.names])
    arrow_schema = to_arrow_schema(result_schema)

    def predict(model_bytes: bytes, rows: pa.Table) -> np.ndarray:
        values = model.predict(
            pickle.loads(model_bytes), rows.select(input_cols).to_pandas()
        )
        return np.asarray(values, float).reshape(len(rows), len(output_fields)).T

    def forecast(fitted: pa.Table, rows: pa.Table) -> pa.Table:
        rows, status, values, error = rows.sort_by(columns.period), NO_MODEL, None, None
        if len(fitted) and len(rows):
            model_bytes, error = (
                fitted[name][0].as_py() for name in ("model", "error")
            )
            if model_bytes:
                values, error = _run_capturing_error(lambda: predict(model_bytes, rows))
            status = FAILED if error else FORECAST
        values = [[None] * len(rows)] * len(output_fields) if values is None else values
        result = pa.table(
            [[status] * len(rows), *values, [error] * len(rows)], arrow_schema
        )
        return _concat_columns(rows, result)

    # Cast the keys so both sides hash identically, even if one was read from text with wider types.
    cast_keys = [models[key].cast(future.schema[key].dataType) for key in keys]
    num_partitions = max(task_count(models), task_count(future))
    cogrouped = _group_by_series(
        models.select(*cast_keys, "model", "error"), keys, num_partitions
    ).cogroup(_group_by_series(future, keys, num_partitions))
    return cogrouped.applyInArrow(
        forecast, StructType([*future.schema, *result_schema])
    )


def _group_by_series(
    df: DataFrame, keys: list[str], num_partitions: int
) -> GroupedData:
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def _run_capturing_error(func: Callable[[], Any]) -> tuple[Any, str | None]:
    """Run user code and return ``(result, error)`` so one failing series cannot fail the others."""
    try:
        return func(), None
    except Exception as error:
        return None, repr(error)


def _concat_columns(left: pa.Table, right: pa.Table) -> pa.Table:
    return pa.table(
        left.columns + right.columns, left.column_names + right.column_names
    )
