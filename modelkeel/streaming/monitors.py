"""Usage and drift metrics per event-time window, written once the watermark passes the window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelkeel.functions.columns import alias_sql_exprs, is_true
from modelkeel.functions.numbers import equal_width_bin, finite
from modelkeel.functions.times import format_duration, to_utc
from modelkeel.operators.core.frames import stack
from modelkeel.operators.monitoring.features import Features
from modelkeel.operators.monitoring.quality import profile
from modelkeel.operators.monitoring.shared_baseline import js_by_group
from modelkeel.operators.usage.tokens import call_totals
from modelkeel.sources.tables import overwrite_partitions
from modelkeel.streaming.connectors import StreamOutput
from modelkeel.streaming.lateness import LatenessPolicy
from modelkeel.workspace import pin

CALL_SCHEMA = """call_id bigint, event_time timestamp_ntz, written_at timestamp_ntz, model string,
    status_code int, prompt_tokens int, completion_tokens int"""
HISTORY_SCHEMA = """feature_name string, row_count bigint, null_rate double, js_distance double,
    breached boolean, day date"""


def start_token_usage(
    calls: DataFrame,
    output: StreamOutput,
    window_duration: timedelta = timedelta(minutes=60),
    slide_duration: timedelta = timedelta(minutes=30),
    lateness: LatenessPolicy = LatenessPolicy(),
) -> StreamingQuery:
    """Append call, throttling and token totals per model and sliding window to ``usage``."""
    completed_calls = lateness.on_time(
        calls.dropna(subset=["model", "status_code"]), "event_time"
    )
    metric_columns = ["status_code", "prompt_tokens", "completion_tokens"]
    # Unlike dropDuplicates, an aggregation deduplicates calls map-side, before the shuffle.
    totals = (
        completed_calls.groupBy("event_instant", "call_id", "model", *metric_columns)
        .count()
        .groupBy(
            F.window(
                "event_instant",
                format_duration(window_duration),
                format_duration(slide_duration),
            ),
            "model",
        )
        .agg(*call_totals())
    )
    usage = totals.select(
        to_utc("window.start").alias("window_start"), *totals.columns[1:]
    )
    return output.append(usage, "usage")


def start_drift_monitor(
    stream_df: DataFrame,
    baseline: DataFrame,
    output: StreamOutput,
    features: Features,
    num_bins: int = 10,
    threshold: float = 0.2,
    lateness: LatenessPolicy = LatenessPolicy(),
) -> StreamingQuery:
    """Write each closed UTC day's null rates and drift to ``history``, and breaches to ``alerts``.

    Bin edges cannot depend on future data, so they are fixed from the baseline's range, plus an
    underflow and an overflow bin. The streaming state then holds only a count per day and bin.
    """
    bin_exprs = _cells(baseline, features, num_bins)

    def bin_features(df: DataFrame, *id_columns: str) -> DataFrame:
        return stack(df, id_columns, bin_exprs, value_column="cell").select(
            *id_columns, "feature_name", "cell.*"
        )

    baseline_counts = pin(
        bin_features(baseline).dropna().groupBy("feature_name", "value").count()
    )

    def write_daily_metrics(counts: DataFrame, _batch_id: int) -> None:
        counts = pin(counts.withColumn("day", to_utc("window.start").cast("date")))
        if counts.isEmpty():
            return
        null_rates = counts.groupBy("day", "feature_name").agg(
            *alias_sql_exprs(
                row_count="sum(count)",
                null_rate="sum(if(is_null, count, 0)) / sum(count)",
            )
        )
        distances = js_by_group(baseline_counts, counts.dropna(subset="value"), ["day"])
        metrics = pin(
            null_rates.join(distances, ["day", "feature_name"], "left")
            .select(*null_rates.columns, "js_distance")
            .withColumn("breached", is_true(F.col("js_distance") > threshold))
        )
        overwrite_partitions(metrics, output.path("history"), ["day"])
        overwrite_partitions(
            metrics.filter("breached"), output.path("alerts"), ["day"], "jsonl"
        )

    daily_bins = bin_features(
        lateness.on_time(stream_df, "event_time"), "event_instant"
    ).groupBy(F.window("event_instant", "1 day"), "feature_name", "value", "is_null")
    return output.for_each_batch(daily_bins.count(), "history", write_daily_metrics)


def _cells(baseline: DataFrame, features: Features, num_bins: int) -> dict[str, Column]:
    """Map each feature to a struct of its string bin label (null if unbinned) and a null flag."""
    labels = {name: F.col(name) for name in features.categorical}
    ranges = (
        profile(baseline, features.numerical).ranges.collect()
        if features.numerical
        else []
    )
    for feature_range in ranges:
        value = finite(feature_range.feature_name)
        low = F.lit(feature_range.min_value or 0.0)
        high = F.lit(feature_range.max_value or 0.0)
        labels[feature_range.feature_name] = (
            F.when(value < low, -1)
            .when(value <= high, equal_width_bin(value, low, high, num_bins))
            .when(value > high, num_bins)
        )
    return {
        name: F.struct(
            label.cast("string").alias("value"), F.isnull(name).alias("is_null")
        )
        for name, label in labels.items()
    }
