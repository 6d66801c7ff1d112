"""Monitoring jobs for tabular models: drift, data quality, feature attribution and performance.

Each job writes ``metrics/<signal>`` as Parquet, plus a report and alerts (see `sources.reports`),
so all monitors for a model can share an output folder.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.operators.core.frames import run_concurrently, stack, union_all
from modelkeel.operators.core.guards import (
    require_columns,
    require_plain_names,
    require_rows,
)
from modelkeel.operators.core.ordering import pinned_blocks
from modelkeel.operators.monitoring import drift, histograms, importance, quality
from modelkeel.operators.monitoring.drift import DriftSettings
from modelkeel.operators.monitoring.features import (
    NUMERICAL,
    Features,
    comparable_features,
)
from modelkeel.operators.monitoring.forest import ForestSettings
from modelkeel.operators.monitoring.performance import (
    OutcomeColumns,
    performance_metrics,
)
from modelkeel.operators.monitoring.thresholds import RANKING_AGREEMENT, with_breaches
from modelkeel.sources.reports import publish_signal, write_alerts
from modelkeel.sources.tables import store, write_jsonl, write_table
from modelkeel.workspace import pin

ROW_COUNT = "RowCount"


@dataclass(frozen=True)
class QualitySettings:
    """Data quality metrics to report and their tolerance above the baseline, per feature type."""

    features: Sequence[str] | None = None
    numerical_metrics: Sequence[str] = quality.QUALITY_METRICS
    categorical_metrics: Sequence[str] = quality.QUALITY_METRICS
    numerical_tolerance: float = 0.5
    categorical_tolerance: float = 0.5


def monitor_data_drift(
    baseline: DataFrame,
    target: DataFrame,
    output: str,
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Compute per-feature drift over complete rows and write baseline and target histograms.

    Two extra metric rows report the number of rows compared. Fails if either dataset has none.
    """
    spark = baseline.sparkSession
    features = comparable_features(
        baseline, target, settings.features, settings.overrides
    )
    if not features.names:
        raise InvalidInputError("The baseline and the target share no feature.")
    lazy_counts = drift.counts_by_kind(baseline, target, features)

    def compute_drift(feature_type: str) -> list[DataFrame]:
        pin_sorted = partial(pinned_blocks, keys=["feature_name"], order=["value"])
        counts = (pin_sorted if feature_type == NUMERICAL else pin)(
            lazy_counts[feature_type]
        )
        return run_concurrently(
            spark,
            lambda: pin(drift.drift_metrics(counts, feature_type, settings)),
            lambda: _build_histograms(counts, feature_type),
        )

    results = run_concurrently(
        spark, *(partial(compute_drift, feature_type) for feature_type in lazy_counts)
    )
    metric_dfs, histogram_dfs = zip(*results, strict=True)
    distances = require_rows(union_all(metric_dfs), "the baseline or in the target")
    row_counts = stack(
        distances.agg(
            *(
                F.max(name).cast("double").alias(name)
                for name in histograms.COUNT_COLUMNS
            )
        ),
        alias_sql_exprs(feature_name="''", data_type="''"),
        {"BaselineRowCount": "baseline_count", "TargetRowCount": "target_count"},
        "metric_name",
        "metric_value",
    )
    columns = [
        "feature_name",
        "metric_name",
        "data_type",
        "metric_value",
        "threshold_value",
    ]
    metrics = with_breaches(union_all([distances, row_counts]).select(columns))
    return _publish_drift(
        metrics, histogram_dfs, output, "data_drift", ["feature_name"]
    )


def monitor_prediction_drift(
    baseline: DataFrame,
    target: DataFrame,
    output: str,
    predictions: Features,
    deployment: str,
    threshold: float = 0.5,
) -> DataFrame:
    """Compute the drift of each deployment's model outputs relative to the baseline."""
    if not predictions.names:
        raise InvalidInputError("Name at least one model output to compare.")
    require_columns(baseline, predictions.names, "the baseline")
    require_columns(target, [deployment, *predictions.names], "the target")
    counts = drift.counts_by_group(baseline, target, [deployment], predictions)

    def compute_drift() -> DataFrame:
        distances = drift.group_metrics(counts, [deployment])
        return require_rows(
            pin(distances.dropna(subset="metric_value")), "one of the two sides"
        )

    def compute_histograms(feature_type: str) -> DataFrame:
        # Binning already sums across deployments; categories need their totals to be ranked.
        totals = (
            counts[feature_type]
            if feature_type == NUMERICAL
            else histograms.sum_counts(counts[feature_type])
        )
        return _build_histograms(totals, feature_type)

    distances, *histogram_dfs = run_concurrently(
        baseline.sparkSession,
        compute_drift,
        *(partial(compute_histograms, feature_type) for feature_type in counts),
    )
    metrics = with_breaches(distances.withColumn("threshold_value", F.lit(threshold)))
    return _publish_drift(
        metrics, histogram_dfs, output, "prediction_drift", [deployment, "feature_name"]
    )


def monitor_daily_drift(
    rows: DataFrame,
    output: str,
    features: Features,
    time: str,
    by: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Compute day-over-day drift, for models with no training baseline available."""
    require_columns(rows, [*by, time, *features.names])
    daily_df = pin(
        rows.select(*by, *features.names, F.col(time).cast("date").alias("day"))
    )
    distances = drift.drift_from_previous_day(daily_df, by, "day", features)
    metrics = with_breaches(distances.withColumn("threshold_value", F.lit(threshold)))
    metrics = store(metrics, f"{output}/metrics/daily_drift")
    write_alerts(metrics, output, "daily_drift")
    return metrics


def profile_baseline(
    baseline: DataFrame, output: str, features: Sequence[str]
) -> quality.BaselineProfile:
    """Write baseline types and ranges to ``profile/ranges`` and allowed strings to ``profile/allowed``."""
    require_columns(baseline, features, "the baseline")
    profile = quality.profile(baseline, features)
    ranges, allowed_values = run_concurrently(
        baseline.sparkSession,
        partial(store, profile.ranges, f"{output}/profile/ranges"),
        partial(store, profile.allowed, f"{output}/profile/allowed"),
    )
    return quality.BaselineProfile(profile.types, ranges, allowed_values)


def monitor_data_quality(
    baseline: DataFrame,
    target: DataFrame,
    output: str,
    settings: QualitySettings = QualitySettings(),
    period: str | None = None,
) -> DataFrame:
    """Check null, type-error and out-of-bounds rates against the baseline rates plus a tolerance.

    If ``period`` names a target column, each of its values is evaluated as if in a separate run.
    The stored table and the report also include the number of rows evaluated, as `ROW_COUNT`.
    """
    group_cols = [period] if period else []
    require_columns(target, group_cols, "the target")
    requested_features = (
        baseline.columns if settings.features is None else settings.features
    )
    features = [name for name in requested_features if name in target.columns]
    if not features:
        raise InvalidInputError("The baseline and the target share no feature.")
    require_plain_names(features)
    profile = profile_baseline(require_rows(baseline, "the baseline"), output, features)
    rates = require_rows(
        pin(quality.quality_rates(target, profile, group_cols)), "the target"
    )
    is_numerical = F.col("kind") == NUMERICAL
    metric_name = F.col("metric_name")
    is_requested = F.when(
        is_numerical, metric_name.isin(*settings.numerical_metrics)
    ).otherwise(metric_name.isin(*settings.categorical_metrics))
    # Use decimals so that rounding error cannot flag a rate equal to its threshold as a breach.
    tolerance = F.when(
        is_numerical, F.lit(Decimal(str(settings.numerical_tolerance)))
    ).otherwise(F.lit(Decimal(str(settings.categorical_tolerance))))
    metrics = rates.filter(is_requested).select(
        *group_cols,
        "feature_name",
        "metric_name",
        F.col("rate").cast("double").alias("metric_value"),
        F.col("baseline_rate").cast("double").alias("baseline_value"),
        (F.col("baseline_rate") + tolerance).cast("double").alias("threshold_value"),
    )
    one_row_per_period = (F.col("feature_name") == features[0]) & (
        metric_name == quality.NULL_RATE
    )
    row_counts = rates.filter(one_row_per_period).select(
        *group_cols,
        *alias_sql_exprs(
            feature_name="''", metric_name=f"'{ROW_COUNT}'", metric_value="double(n)"
        ),
    )
    all_metrics = with_breaches(union_all([metrics, row_counts]))
    published_df = _publish(
        all_metrics, output, "data_quality", ["feature_name", *group_cols], "profile"
    )
    return published_df.filter(metric_name != ROW_COUNT)


def select_features(
    baseline: DataFrame,
    production: DataFrame,
    output: str,
    features: Sequence[str],
    target: Column,
    n: int,
    explainer: importance.Explainer = ForestSettings(),
) -> DataFrame:
    """Select the features in the top ``n`` by importance that exist in production with the same type."""
    common_cols = [name for name, _ in set(baseline.dtypes) & set(production.dtypes)]
    importance_df = importance.feature_importance(baseline, features, target, explainer)
    ranked_df = store(
        importance.top_features(importance_df, n, common_cols),
        f"{output}/importance/ranking",
    )
    write_jsonl(
        ranked_df.filter("selected").select("feature_name"),
        f"{output}/importance/selected",
    )
    return ranked_df


def monitor_top_features(
    baseline: DataFrame,
    production: DataFrame,
    output: str,
    target: str,
    n: int,
    settings: DriftSettings = DriftSettings(),
    explainer: importance.Explainer = ForestSettings(),
) -> DataFrame:
    """Run `monitor_data_drift` on features selected from the ``n`` most important for ``target``.

    On a wide table this prevents alerts for features that the model ignores. Returns each
    monitored feature's rank (``place``) and ``importance`` with its drift metrics.
    """
    require_columns(baseline, [target], "the baseline")
    candidates = [
        name for name in settings.features or baseline.columns if name != target
    ]
    ranked_df = select_features(
        baseline, production, output, candidates, F.col(target), n, explainer
    )
    selected_df = ranked_df.filter("selected").select(
        "feature_name", "place", "importance"
    )
    drift_settings = replace(
        settings, features=[row.feature_name for row in selected_df.collect()]
    )
    return selected_df.join(
        monitor_data_drift(baseline, production, output, drift_settings), "feature_name"
    )


def monitor_attribution_drift(
    baseline: DataFrame,
    production: DataFrame,
    output: str,
    features: Sequence[str],
    baseline_target: Column,
    production_target: Column,
    threshold: float = 0.9,
    explainer: importance.Explainer = ForestSettings(),
) -> DataFrame:
    """Compute baseline and production feature importance, and alert if the rankings diverge."""

    def compute_importance(
        dataset_name: str, rows: DataFrame, target: Column
    ) -> DataFrame:
        importance_df = importance.feature_importance(rows, features, target, explainer)
        return store(importance_df, f"{output}/importance/{dataset_name}")

    importance_dfs = run_concurrently(
        baseline.sparkSession,
        partial(compute_importance, "baseline", baseline, baseline_target),
        partial(compute_importance, "production", production, production_target),
    )
    agreement_df = pin(importance.ranking_agreement(*importance_dfs))
    metric_df = agreement_df.agg(F.max("ndcg").alias("metric_value")).withColumns(
        {"metric_name": F.lit(RANKING_AGREEMENT), "threshold_value": F.lit(threshold)}
    )
    _publish(
        with_breaches(metric_df), output, "attribution_drift", details="importance"
    )
    return agreement_df.withColumn("breached", F.col("ndcg") < threshold)


def monitor_performance(
    rows: DataFrame,
    output: str,
    thresholds: Mapping[str, float],
    classes: OutcomeColumns | None = None,
    numbers: OutcomeColumns | None = None,
    deployment: str | None = None,
) -> DataFrame:
    """Evaluate predictions against ground truth, grouped by the ``deployment`` column if given."""
    group_cols = [deployment] if deployment else []
    metrics = performance_metrics(rows, thresholds, classes, numbers, group_cols)
    return _publish(metrics, output, "model_performance", group_cols)


def _publish(
    metrics: DataFrame,
    output: str,
    signal: str,
    nesting: Sequence[str] = (),
    details: str | None = None,
) -> DataFrame:
    stored_df = store(metrics, f"{output}/metrics/{signal}")
    publish_signal(
        stored_df.withColumn("details", F.lit(details)), output, signal, *nesting
    )
    return stored_df


def _publish_drift(
    metrics: DataFrame,
    histogram_dfs: Sequence[DataFrame],
    output: str,
    signal: str,
    nesting: list[str],
) -> DataFrame:
    details = f"histograms/{signal}"
    published_df, _ = run_concurrently(
        metrics.sparkSession,
        partial(_publish, metrics, output, signal, nesting, details),
        partial(write_table, union_all(histogram_dfs), f"{output}/{details}"),
    )
    return published_df


def _build_histograms(counts: DataFrame, feature_type: str) -> DataFrame:
    histogram_fn = (
        histograms.numeric_histograms
        if feature_type == NUMERICAL
        else histograms.category_histograms
    )
    return pin(histogram_fn(counts))
