"""Drift, data quality and performance queries on ``production_rows`` and ``baseline_rows``."""

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelkeel.jobs import history, monitors, signals
from modelkeel.operators.monitoring import distances, drift, histograms, quality
from modelkeel.operators.monitoring.drift import DriftSettings
from modelkeel.operators.monitoring.features import (
    Features,
    classify_columns,
    drop_incomplete_rows,
)
from modelkeel.operators.monitoring.histograms import COUNT_COLUMNS
from modelkeel.operators.monitoring.performance import OutcomeColumns
from modelkeel.plans.tables import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    load,
    load_baseline_and_production,
)
from modelkeel.workspace import make_scratch_path, pin

_QUALITY_SETTINGS = monitors.QualitySettings(
    features=[*NUMERIC_FEATURES, "tenure", "channel", "merchant", "segment"],
    numerical_tolerance=0.02,
    categorical_tolerance=0.02,
)
_OUTPUT_FEATURES = Features(
    numerical=["score", "predicted_spend"], categorical=["prediction"]
)
_PERFORMANCE_THRESHOLDS = {
    "Accuracy": 0.7,
    "Precision": 0.7,
    "Recall": 0.7,
    "MeanAbsoluteError": 9.0,
    "RootMeanSquaredError": 15.0,
}


def data_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each production feature's drift from the baseline, alerting above 0.5."""
    baseline, production = load_baseline_and_production(spark, data_dir)
    output_path = make_scratch_path(spark, "data-drift")
    return monitors.monitor_data_drift(
        baseline, production, output_path, DriftSettings(FEATURES)
    )


def shipment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in line items shipped on or after 1998-06-01, relative to earlier ones."""
    line_items = load(spark, data_dir, "lineitem")
    is_baseline = F.expr("l_shipdate < DATE '1998-06-01'")
    numeric_columns = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    settings = DriftSettings([*numeric_columns, "l_returnflag", "l_linestatus"])
    baseline = line_items.filter(is_baseline)
    target = line_items.filter(~is_baseline)
    return monitors.monitor_data_drift(
        baseline, target, make_scratch_path(spark, "shipment-drift"), settings
    )


def prediction_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each deployment's prediction drift from the baseline, alerting above 0.25."""
    baseline, production = load_baseline_and_production(spark, data_dir)
    metrics = monitors.monitor_prediction_drift(
        baseline,
        production,
        make_scratch_path(spark, "prediction-drift"),
        _OUTPUT_FEATURES,
        "deployment",
        0.25,
    )
    return metrics.drop("threshold_value")


def data_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on null, type error or out-of-bounds rates 2 percentage points above the baseline."""
    baseline, production = load_baseline_and_production(spark, data_dir)
    output_path = make_scratch_path(spark, "data-quality")
    return monitors.monitor_data_quality(
        baseline, production, output_path, _QUALITY_SETTINGS
    )


def data_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily data quality metrics to show when a feed started to degrade."""
    baseline, production = load_baseline_and_production(spark, data_dir)
    daily = production.withColumn("day", F.col("event_time").cast("date"))
    output_path = make_scratch_path(spark, "daily-quality")
    return monitors.monitor_data_quality(
        baseline, daily, output_path, _QUALITY_SETTINGS, period="day"
    )


def top_feature_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor drift in the four most important features for predicting the label."""
    baseline, production = load_baseline_and_production(spark, data_dir)
    output_path = make_scratch_path(spark, "top-feature-drift")
    settings = DriftSettings(FEATURES)
    return monitors.monitor_top_features(
        baseline, production, output_path, "label", 4, settings
    )


def attribution_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on feature attribution drift between baseline approvals and predicted approvals."""
    baseline, production = load_baseline_and_production(spark, data_dir)
    return monitors.monitor_attribution_drift(
        baseline,
        production,
        make_scratch_path(spark, "attribution-drift"),
        FEATURES,
        baseline_target=F.col("label") == "approve",
        production_target=F.col("prediction") == "approve",
    )


def top_features_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance for predicting spend and select up to three to monitor."""
    baseline, production = load_baseline_and_production(spark, data_dir)
    output_path = make_scratch_path(spark, "feature-selection")
    features = [*FEATURES, "tenure"]
    return monitors.select_features(
        baseline, production, output_path, features, F.col("spend"), n=3
    )


def model_performance_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each deployment's class and spend predictions against ground truth."""
    return monitors.monitor_performance(
        load(spark, data_dir, "production_rows"),
        make_scratch_path(spark, "model-performance"),
        _PERFORMANCE_THRESHOLDS,
        classes=OutcomeColumns("label", "prediction"),
        numbers=OutcomeColumns("spend", "predicted_spend"),
        deployment="deployment",
    )


def multi_signal_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data drift, prediction drift, quality and performance monitors with one manifest."""
    settings = {
        "data_drift": {"features": FEATURES},
        "prediction_drift": {
            **asdict(_OUTPUT_FEATURES),
            "deployment": "deployment",
            "threshold": 0.25,
        },
        "data_quality": asdict(_QUALITY_SETTINGS),
        "model_performance": {
            "classes": ["label", "prediction"],
            "numbers": ["spend", "predicted_spend"],
            "thresholds": _PERFORMANCE_THRESHOLDS,
            "deployment": "deployment",
        },
    }
    output_path = make_scratch_path(spark, "monitor")
    return signals.run_monitor(
        *load_baseline_and_production(spark, data_dir), output_path, settings
    )


def upsert_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily accuracy history in three runs, upserting days with late-arriving rows."""
    production = load(spark, data_dir, "production_rows")
    history_path = make_scratch_path(spark, "metric-history")
    for run_number, cutoff in enumerate(
        [datetime(2025, 2, 22), datetime(2025, 2, 27), None], start=1
    ):
        accuracy_history = history.update_accuracy_history(
            production, history_path, run_number, written_before=cutoff
        )
    return accuracy_history.drop("latest_arrival")


def classify_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the shared columns as numerical, categorical or not comparable."""
    overrides = Features(numerical=["age"], categorical=["fee"])
    return classify_columns(*load_baseline_and_production(spark, data_dir), overrides)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline and production histograms with shared bins for each numeric feature."""
    values = histograms.numeric_values(
        *load_baseline_and_production(spark, data_dir), NUMERIC_FEATURES
    )
    return histograms.numeric_histograms(values)


def category_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's top 100 categories, flagging those new or missing in production."""
    values = histograms.category_values(
        *load_baseline_and_production(spark, data_dir), CATEGORICAL_FEATURES
    )
    return histograms.category_histograms(histograms.sum_counts(values))


def category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all categories that are new or missing in production, regardless of frequency."""
    values = histograms.category_values(
        *load_baseline_and_production(spark, data_dir), CATEGORICAL_FEATURES
    )
    return histograms.category_status(histograms.sum_counts(values)).filter(
        "status != 'shared'"
    )


def binned_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jensen-Shannon distance and population stability index from numeric histograms."""
    features = Features(numerical=NUMERIC_FEATURES)
    datasets = (
        drop_incomplete_rows(df, features)
        for df in load_baseline_and_production(spark, data_dir)
    )
    bins = histograms.numeric_histograms(
        histograms.numeric_values(*datasets, NUMERIC_FEATURES)
    )
    metrics = distances.categorical_distances(pin(bins))
    return metrics.selectExpr(
        "feature_name", "int(buckets) AS bins", "js_distance", "psi"
    )


def ks_drift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each numeric feature for drift with the exact Kolmogorov-Smirnov statistic."""
    features = Features(numerical=NUMERIC_FEATURES)
    (counts,) = drift.counts_by_kind(
        *load_baseline_and_production(spark, data_dir), features
    ).values()
    return distances.ecdf_distances(counts).selectExpr(
        "feature_name",
        *COUNT_COLUMNS,
        "ks_statistic AS statistic",
        "ks_p_value AS p_value",
        "ks_p_value < 0.05 AS breached",
    )


def categorical_drift_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure categorical drift with PSI and a chi-squared goodness-of-fit test."""
    features = Features(categorical=CATEGORICAL_FEATURES)
    (counts,) = drift.counts_by_kind(
        *load_baseline_and_production(spark, data_dir), features
    ).values()
    return distances.categorical_distances(counts).selectExpr(
        "feature_name",
        "buckets AS categories",
        "psi",
        "chi_squared",
        "chi_squared_p_value AS p_value",
    )


def approximate_drift_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag numeric features for an exact drift test, in one pass that shuffles only sketches."""
    values = histograms.numeric_values(
        *load_baseline_and_production(spark, data_dir), NUMERIC_FEATURES
    )
    return distances.approx_distances(values).withColumn(
        "suspect", F.col("ks_statistic") > 0.1
    )


def drift_by_deployment_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill drift per deployment and day, with the date each feature first exceeded 0.5."""
    baseline, production = load_baseline_and_production(spark, data_dir)
    daily = production.withColumn("day", F.col("event_time").cast("date"))
    features = Features(
        numerical=["income", "amount", "debt_ratio"], categorical=["channel"]
    )
    is_breached = F.col("metric_value") > 0.5
    feature_window = Window.partitionBy("deployment", "feature_name")
    return drift.drift_by_group(
        baseline, daily, ["deployment", "day"], features
    ).select(
        "deployment",
        "day",
        "feature_name",
        "metric_value",
        "target_count",
        is_breached.alias("breached"),
        F.min(F.when(is_breached, F.col("day")))
        .over(feature_window)
        .alias("first_breach"),
    )


def baseline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each baseline feature's range or allowed values for validating later data."""
    baseline = load(spark, data_dir, "baseline_rows")
    profile = monitors.profile_baseline(
        baseline, make_scratch_path(spark, "profile"), FEATURES
    )
    return profile.with_value_lists().select(
        "feature_name", "kind", "min_value", "max_value", "allowed_values", "null_count"
    )


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing production feature values with the column's median or mode."""
    features = Features(["age", "income", "debt_ratio"], ["channel", "merchant"])
    production = load(spark, data_dir, "production_rows")
    return quality.impute(production.select("inference_id", *features.names), features)
