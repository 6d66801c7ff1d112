"""Signal reports for dashboards and alerts for on-call engineers.

A *signal* is the set of metrics produced by one monitor. Signals can share an output folder::

    manifest.json         maps each signal to its report path
    signals/<signal>/     JSON Lines, nested by metric, group and dimension
    alerts/<signal>/      JSON Lines, one record per breached metric
"""

import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.operators.core.frames import run_concurrently
from modelkeel.operators.core.guards import require_columns
from modelkeel.sources.filesystem import Folder
from modelkeel.sources.tables import write_jsonl

REPORT_SCHEMA = """
    signal string,
    metric struct<
        name: string,
        group: struct<
            name: string, value: double, threshold: double, details: string,
            dimensions: array<struct<name: string, value: double, threshold: double>>>>
"""

_MANIFEST = "manifest.json"
_MANIFEST_LOCK = threading.Lock()


def write_signal_report(
    metrics: DataFrame,
    output: str,
    signal: str,
    group: str | None = None,
    dimension: str | None = None,
) -> None:
    """Overwrite a signal's report and register it in the manifest.

    ``metrics`` requires ``metric_name`` and ``metric_value``. It may also have ``threshold_value``
    and ``details``, the folder under ``output`` with a value's supporting rows or charts. ``group``
    and ``dimension`` name additional columns. A row with a null dimension holds the group-level
    value. One record is written per metric and group, so record size does not grow with the number
    of groups.
    """
    require_columns(
        metrics, filter(None, ["metric_name", "metric_value", group, dimension])
    )

    def col_or_null(name: str | None, data_type: str) -> Column:
        return (F.col(name) if name in metrics.columns else F.lit(None)).cast(data_type)

    flat_df = metrics.select(
        "metric_name",
        col_or_null(group, "string").alias("group_name"),
        col_or_null(dimension, "string").alias("name"),
        col_or_null("metric_value", "double").alias("value"),
        col_or_null("threshold_value", "double").alias("threshold"),
        col_or_null("details", "string").alias("details"),
    )
    metric_sql = """
        struct(metric_name AS name, struct(
            group_name AS name,
            max(value) FILTER (WHERE name IS NULL) AS value,
            max(threshold) FILTER (WHERE name IS NULL) AS threshold,
            max(details) AS details,
            sort_array(
                collect_list(struct(name, value, threshold)) FILTER (WHERE name IS NOT NULL)
            ) AS dimensions
        ) AS group) AS metric
    """
    report_df = flat_df.groupBy("metric_name", "group_name").agg(F.expr(metric_sql))
    output_df = report_df.select(F.lit(signal).alias("signal"), "metric")
    write_jsonl(output_df, f"{output}/signals/{signal}")
    _write_manifest(metrics.sparkSession, output)


def read_signal_report(spark: SparkSession, output: str, signal: str) -> DataFrame:
    """Look up a signal's report in the manifest and read it with `REPORT_SCHEMA`."""
    with _MANIFEST_LOCK:
        report_path = Folder(spark, output).read_json(_MANIFEST)["signals"][signal]
    return spark.read.json(
        f"{output}/{report_path}", schema=REPORT_SCHEMA, mode="FAILFAST"
    )


def write_alerts(metrics: DataFrame, output: str, signal: str) -> None:
    """Overwrite a signal's alerts with the rows where ``breached`` is true."""
    alerts_df = metrics.filter("breached").withColumn("signal", F.lit(signal))
    write_jsonl(alerts_df, f"{output}/alerts/{signal}")


def publish_signal(
    metrics: DataFrame,
    output: str,
    signal: str,
    group: str | None = None,
    dimension: str | None = None,
) -> None:
    """Write a signal's report and alerts concurrently from already materialized metrics."""
    run_concurrently(
        metrics.sparkSession,
        lambda: write_signal_report(metrics, output, signal, group, dimension),
        lambda: write_alerts(metrics, output, signal),
    )


def _write_manifest(spark: SparkSession, output: str) -> None:
    folder = Folder(spark, output)
    with _MANIFEST_LOCK:
        signals = {
            path.removeprefix("signals/"): path
            for path in folder.completed("signals/*")
        }
        folder.write_json(_MANIFEST, {"signals": signals})
