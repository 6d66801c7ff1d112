"""Run a model's monitoring signals concurrently and publish them under one manifest."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import fill_null
from modelkeel.jobs import monitors
from modelkeel.operators.core.frames import run_concurrently, union_all
from modelkeel.operators.monitoring.drift import DriftSettings
from modelkeel.operators.monitoring.features import Features
from modelkeel.operators.monitoring.performance import OutcomeColumns
from modelkeel.operators.monitoring.thresholds import with_breaches
from modelkeel.sources.reports import read_signal_report

_LEVELS = ("deployment", "feature_name")


class _SignalArgs(NamedTuple):
    baseline: DataFrame
    target: DataFrame
    output: str


def _run_data_drift(
    tables: _SignalArgs, numerical=(), categorical=(), **settings: Any
) -> None:
    overrides = Features(numerical, categorical)
    monitors.monitor_data_drift(*tables, DriftSettings(overrides=overrides, **settings))


def _run_prediction_drift(
    tables: _SignalArgs, numerical=(), categorical=(), **settings: Any
) -> None:
    monitors.monitor_prediction_drift(
        *tables, Features(numerical, categorical), **settings
    )


def _run_data_quality(tables: _SignalArgs, **settings: Any) -> None:
    monitors.monitor_data_quality(*tables, monitors.QualitySettings(**settings))


def _run_attribution_drift(
    tables: _SignalArgs, features: list, outcomes: list, **settings: Any
) -> None:
    monitors.monitor_attribution_drift(
        *tables, features, *map(F.expr, outcomes), **settings
    )


def _run_model_performance(
    tables: _SignalArgs, classes=None, numbers=None, **settings: Any
) -> None:
    classes, numbers = (
        OutcomeColumns(*pair) if pair else None for pair in (classes, numbers)
    )
    monitors.monitor_performance(
        *tables[1:], classes=classes, numbers=numbers, **settings
    )


# Maps each signal to its runner and the output columns for its report's group and dimension names.
_SIGNALS: dict[str, tuple[Callable[..., None], tuple[str, ...]]] = {
    "data_drift": (_run_data_drift, ("feature_name",)),
    "prediction_drift": (_run_prediction_drift, _LEVELS),
    "data_quality": (_run_data_quality, ("feature_name",)),
    "attribution_drift": (_run_attribution_drift, ()),
    "model_performance": (_run_model_performance, ("deployment",)),
}


def run_monitor(
    baseline: DataFrame,
    target: DataFrame,
    output: str,
    signals: Mapping[str, Mapping[str, Any]],
) -> DataFrame:
    """Run each configured signal and return all metrics from the published reports.

    Settings are plain values, so a monitor configuration can be stored as JSON:

    - ``data_drift``: `DriftSettings` fields, with overrides as ``numerical`` and ``categorical``.
    - ``prediction_drift``: ``numerical``, ``categorical``, ``deployment`` and ``threshold``.
    - ``data_quality``: `monitors.QualitySettings` fields.
    - ``attribution_drift``: ``features``, ``outcomes`` (baseline and target SQL expressions),
      and ``threshold``.
    - ``model_performance``: ``classes`` and ``numbers``, each an (observed, predicted) column pair,
      per-metric ``thresholds``, and ``deployment``.

    Each signal receives the full baseline and target tables, so signals are independent.
    """
    if not signals or not set(signals) <= set(_SIGNALS):
        raise InvalidInputError(
            f"Name one or more of the signals {', '.join(_SIGNALS)}."
        )
    spark = target.sparkSession
    signal_args = _SignalArgs(baseline, target, output)
    run_concurrently(
        spark,
        *(partial(_SIGNALS[name][0], signal_args, **signals[name]) for name in signals),
    )
    read_report = partial(read_signal_report, spark, output)
    return with_breaches(
        union_all(
            _flatten_report(read_report(name), _SIGNALS[name][1]) for name in signals
        )
    )


def _flatten_report(report: DataFrame, levels: tuple[str, ...]) -> DataFrame:
    """Flatten a report to one row per metric value, using empty strings for missing grouping levels."""
    group = F.col("metric.group")
    entries = report.withColumn(
        "entry", F.explode(group["dimensions"]) if levels[1:] else group
    )
    level_columns = dict(
        zip(levels, (group["name"], F.col("entry.name")), strict=False)
    )
    return entries.select(
        "signal",
        *(
            fill_null(level_columns.get(level, F.lit("")), "").alias(level)
            for level in _LEVELS
        ),
        F.col("metric.name").alias("metric_name"),
        F.col("entry.value").alias("metric_value"),
        F.col("entry.threshold").alias("threshold_value"),
    )
