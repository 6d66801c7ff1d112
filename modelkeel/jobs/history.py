"""Scheduled jobs that maintain metric history tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.functions.times import utc_literal
from modelkeel.operators.core.guards import require_columns
from modelkeel.operators.core.joins import join_per_key
from modelkeel.sources.tables import overwrite_partitions
from modelkeel.sources.upserts import UpsertTable
from modelkeel.workspace import pin

HISTORY_KEYS = ("deployment", "day", "metric_name")
_COLUMNS = (
    "inference_id",
    "deployment",
    "event_time",
    "written_at",
    "label",
    "prediction",
)


def record_metrics(metrics: DataFrame, path: str, signal: str, day: date) -> None:
    """Write a monitor's metrics to ``<signal>/day=...``, overwriting only that day's partition.

    If ``metrics`` already has a ``day`` column, as in a backfill, the partitions for those days
    are overwritten instead.
    """
    daily_metrics = (
        metrics if "day" in metrics.columns else metrics.withColumn("day", F.lit(day))
    )
    overwrite_partitions(daily_metrics, f"{path}/{signal}", ["day"])


def update_accuracy_history(
    df: DataFrame,
    path: str,
    run_id: int,
    written_before: datetime | None = None,
    threshold: float = 0.7,
) -> DataFrame:
    """Recompute accuracy for days with new rows since the last run, and return the history.

    Only rows that arrived before ``written_before`` are processed. Each history row stores its
    latest arrival time, and the maximum is the next run's high watermark, so reruns are idempotent
    and interrupted runs can be restarted. Days without new rows are neither aggregated nor written.
    """
    require_columns(df, _COLUMNS)
    history = UpsertTable(df.sparkSession, path, HISTORY_KEYS)
    labelled = df.dropna(subset=["label", "prediction"]).withColumn(
        "day", F.expr("date(event_time)")
    )
    if written_before:
        labelled = labelled.filter(F.col("written_at") < utc_literal(written_before))
    existing = history.read()
    watermark = (
        None if existing is None else existing.agg(F.max("latest_arrival")).first()[0]
    )
    if watermark:
        new_rows = labelled.filter(F.col("written_at") > utc_literal(watermark))
        affected_days = new_rows.select("deployment", "day").distinct()
        labelled = join_per_key(
            labelled, affected_days, ["deployment", "day"], "left_semi"
        )
    changes = pin(
        labelled.withColumn("ok", F.expr("label = prediction"))
        .select("inference_id", "deployment", "day", "written_at", "ok")
        .distinct()
        .groupBy("deployment", "day")
        .agg(
            *alias_sql_exprs(
                metric_name="'Accuracy'",
                metric_value="count_if(ok) / count(*)",
                row_count="count(*)",
                latest_arrival="max(written_at)",
            )
        )
        .withColumns({"threshold_value": F.lit(threshold), "last_run": F.lit(run_id)})
    )
    if existing is None or not changes.isEmpty():
        history.upsert(changes)
    return history.read()
