"""Tests for drift, data quality, feature importance and history on small, known datasets."""

import math
import random
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError, NoDataError
from modelkeel.jobs import history, monitors
from modelkeel.operators.monitoring import (
    drift,
    histograms,
    importance,
    quality,
    thresholds,
)
from modelkeel.operators.monitoring.drift import DriftSettings
from modelkeel.operators.monitoring.features import Features, comparable_features
from modelkeel.operators.monitoring.forest import ForestSettings
from modelkeel.operators.monitoring.performance import (
    OutcomeColumns,
    performance_metrics,
)
from modelkeel.sources.upserts import UpsertTable
from tests.support import assert_rows, read_json_lines, recorded_plans


def make_credit_rows(count, seed):
    """Yield applicants whose approval and spend depend on income, with some missing values."""
    rng = random.Random(seed)
    for row_id in range(count):
        income = rng.uniform(10_000, 90_000)
        decision = "approve" if income > 45_000 else "decline"
        yield {
            "row_id": row_id,
            "age": rng.choice([None, 20, 40, 60]),
            "income": rng.choice([income] * 20 + [None, math.nan, math.inf]),
            "amount": Decimal(rng.randint(1, 500) + 200 * seed),
            "fee": 2.5,
            "channel": rng.choice(["web", "Web", "", None]),
            "label": rng.choice([decision] * 9 + [None]),
            "prediction": decision,
            "spend": income / 400 + rng.gauss(0, 5),
        }


@pytest.mark.parametrize(
    "name",
    [
        "attribution_drift_monitor",
        "top_features_by_importance",
        "approximate_drift_screen",
    ],
)
def test_model_based_and_approximate_queries_recover_ground_truth(checked_query, name):
    tables = {
        "baseline_rows": [*make_credit_rows(600, 0)],
        "production_rows": [*make_credit_rows(700, 1)],
    }
    assert checked_query(name, **tables)


def test_measures_drift_of_top_features(checked_query):
    def make_applicants(count, seed):
        rng = random.Random(seed + 2)
        for row in make_credit_rows(count, seed):
            debt_ratio = rng.random() + seed
            constants = {
                "balance": 1,
                "merchant": "m",
                "segment": "s",
                "is_member": True,
            }
            label_override = {"label": "decline"} if debt_ratio > 0.7 else {}
            yield row | constants | {"debt_ratio": debt_ratio} | label_override

    tables = {
        "baseline_rows": [*make_applicants(600, 0)],
        "production_rows": [*make_applicants(300, 1)],
    }
    rows = checked_query("top_feature_drift_monitor", **tables)
    breached = {row["feature_name"]: row["breached"] for row in rows}
    assert breached["debt_ratio"] and not breached["income"]


def test_drift_monitor_produces_metrics_alerts_and_histograms(spark, frame, output):
    schema = "x double, c string"
    baseline = frame(schema, [(0.0, "a"), (1.0, "a"), (2.0, "a"), (math.nan, "z")])
    target = frame(schema, [(3.0, "a"), (4.0, "a"), (5.0, "a"), (9.0, None)])
    metrics = monitors.monitor_data_drift(baseline, target, output)
    expected = [("x", 3.0, True), ("c", 0.0, False), ("", 3.0, False), ("", 3.0, False)]
    assert_rows(metrics.select("feature_name", "metric_value", "breached"), expected)
    assert [alert["feature_name"] for alert in read_json_lines(f"{output}/alerts")] == [
        "x"
    ]
    bins = spark.read.parquet(f"{output}/histograms/data_drift")
    assert_rows(
        histograms.sum_counts(bins, ["feature_name"]), [("x", 3, 3), ("c", 3, 3)]
    )


@pytest.mark.parametrize(
    "kind, metric",
    [(kind, name) for kind, names in drift.METRIC_COLUMNS.items() for name in names],
)
def test_identical_tables_have_no_drift(frame, kind, metric):
    df = frame("x double, c string", [(n / 7, "abc"[n % 3]) for n in range(20)])
    counts = drift.counts_by_kind(df, df, Features(["x"], ["c"]))[kind]
    settings = DriftSettings(**{f"{kind.lower()}_metric": metric})
    expected = 1.0 if metric in thresholds.HIGHER_IS_BETTER else 0.0
    assert drift.drift_metrics(counts, kind, settings).first().metric_value == expected


@pytest.mark.parametrize(
    "monitor", [monitors.monitor_data_drift, monitors.monitor_data_quality]
)
def test_monitors_reject_empty_input_and_disjoint_schemas(frame, output, monitor):
    df = frame("x double", [1.0])
    with pytest.raises(NoDataError):
        monitor(df, df.limit(0), output)
    with pytest.raises(InvalidInputError, match="share no"):
        monitor(df, df.toDF("y"), output)


def test_rejects_numeric_metric_for_categorical_features():
    with pytest.raises(InvalidInputError):
        DriftSettings(categorical_metric=thresholds.WASSERSTEIN)


def test_low_cardinality_integers_are_categorical_unless_overridden(spark):
    baseline = spark.range(100).selectExpr(
        "id % 4 AS few", "id % 5 AS many", "id % 2 AS forced", "id"
    )
    target = baseline.withColumn("id", F.col("id").cast("double"))
    features = comparable_features(
        baseline, target, overrides=Features(["forced"], ["forced"])
    )
    assert features == Features(["forced", "many"], ["few"])


def test_grouped_drift_equals_normalized_area_between_empirical_cdfs(frame):
    rng = np.random.default_rng(0)
    baseline = np.concatenate([rng.normal(0, 1, 300).round(1), np.full(300, 0.5)])
    groups = {
        "same": baseline,
        "crossing": rng.normal(0.2, 1, 77),
        "single": np.array([0.5]),
        "above": rng.uniform(9, 10, 5),
        None: rng.integers(-9, 1, 40).astype(float),
    }
    target = frame(
        "g string, x double", [(g, x) for g, values in groups.items() for x in values]
    )
    result = drift.drift_by_group(
        frame("x double", baseline), target, ["g"], Features(["x"])
    )

    def compute_wasserstein(values):
        points = np.sort(np.concatenate([baseline, values]))
        baseline_cdf, target_cdf = (
            (sample[:, None] <= points[:-1]).mean(axis=0)
            for sample in (baseline, values)
        )
        return float(
            np.abs(baseline_cdf - target_cdf) @ np.diff(points) / baseline.std(ddof=1)
        )

    assert_rows(
        result.select("g", "metric_value"),
        [(g, compute_wasserstein(v)) for g, v in groups.items()],
    )


def test_constant_column_gets_one_narrow_bin(frame):
    df = frame("zero double, below double", [(0.0, -200.0)] * 9)
    bins = histograms.numeric_histograms(histograms.numeric_values(df, df, df.columns))
    assert_rows(
        bins, [("zero", 0, -0.005, 0.005, 9, 9), ("below", 0, -201.0, -199.0, 9, 9)]
    )


@pytest.mark.parametrize(
    "kind, values, rates",
    [
        ("double", [None, 1.0, 9.0, 20.0], [0.25, 0, 0.25]),
        ("double", [None, None, 9.0, 20.0], [0.5, 0, 0.75]),
        ("double", [None, 2.5, -1.0, 9.0], [0.25, 0.25, 0.25]),
        (
            "string",
            [None, "99", "99", " 5", "+5", "3000000000"],
            [0.16667, 0.33333, 0.5],
        ),
    ],
)
def test_out_of_bounds_rate_uses_imputed_values_for_nulls(frame, kind, values, rates):
    baseline_profile = quality.profile(frame("x int", [0, 10]), ["x"])
    rates_df = quality.quality_rates(frame(f"x {kind}", values), baseline_profile)
    expected = list(zip(quality.QUALITY_METRICS, rates, strict=True))
    assert_rows(rates_df.selectExpr("metric_name", "double(rate)"), expected)


def test_imputation_skips_nan_and_all_null_columns(frame):
    rows = [
        (1.0, "b", None),
        (4.0, "a", None),
        (math.nan, None, None),
        (None, None, None),
    ]
    imputed_df = quality.impute(
        frame("x double, c string, y int", rows), Features(["x", "y"], ["c"])
    )
    assert_rows(
        imputed_df.filter("imputed > 0"),
        [(math.nan, "a", None, 1), (2.5, "a", None, 2)],
    )


def test_threshold_direction_depends_on_metric(frame):
    cases = [
        ("Accuracy", "0.6", 0.7, True),
        ("Accuracy", "0.8", 0.7, False),
        ("NullValueRate", "0.8", 0.7, True),
        ("NullValueRate", "0.7", 0.7, False),
        ("NullValueRate", "NaN", 0.7, False),
        ("NullValueRate", "", 0.7, False),
        ("Accuracy", "0.1", math.nan, False),
    ]
    schema = "metric_name string, metric_value string, threshold_value double"
    assert_rows(
        thresholds.with_breaches(frame(schema, [case[:3] for case in cases])), cases
    )


def test_deployment_without_labels_is_reported_but_not_breached(frame):
    df = frame(
        "d string, y double, p double", [("known", 1.0, 4.0), ("new", None, 2.0)]
    )
    metrics = performance_metrics(
        df, {"MeanAbsoluteError": 2}, None, OutcomeColumns("y", "p"), ["d"]
    )
    expected = [("known", 3.0, 1, 2.0, True), ("new", None, 0, 2.0, False)]
    assert_rows(
        metrics.filter("metric_name = 'MeanAbsoluteError'").drop("metric_name"),
        expected,
    )
    with pytest.raises(InvalidInputError, match="missing"):
        performance_metrics(df, {}, classes=OutcomeColumns("label", "p"))


def test_ranking_agreement_averages_tied_gains_and_requires_matching_features(frame):
    baseline = frame("feature_name string, importance double", [("a", 1.0), ("b", 0.0)])
    tied_df = baseline.withColumn("importance", F.lit(0.5))
    ndcg = importance.ranking_agreement(baseline, tied_df).first().ndcg
    assert ndcg == pytest.approx(0.5 + 0.5 / math.log2(3))
    with pytest.raises(InvalidInputError, match="one side only: b"):
        importance.ranking_agreement(baseline, tied_df.filter("feature_name = 'a'"))


def test_constant_target_splits_importance_evenly_among_non_constant_features(spark):
    df = spark.range(30).selectExpr("id", "id % 2 = 0 AS even", "1 AS fixed")
    settings = importance.ForestSettings(trees=3)
    importances = importance.feature_importance(df, df.columns, F.lit(1), settings)
    assert_rows(importances, [("id", 0.5), ("even", 0.5), ("fixed", 0.0)])


@pytest.mark.parametrize("count", [1, 24])
def test_classifier_fits_with_fewer_rows_than_bins(spark, count):
    df = spark.range(count).selectExpr(
        "id DIV 8 AS tier", "string(id) AS name", "1 AS fixed"
    )
    target = F.expr("concat('class ', tier)")
    settings = importance.ForestSettings(trees=10)
    scores = dict(
        importance.feature_importance(df, df.columns, target, settings).collect()
    )
    assert (
        sum(scores.values()) == pytest.approx(1) and scores["tier"] >= scores["fixed"]
    )


def test_history_rewrites_only_days_with_new_rows(spark, frame, output):
    day1 = datetime(2025, 1, 1)
    day2 = datetime(2025, 1, 2)
    inferences = frame(
        """inference_id string, deployment string, event_time timestamp_ntz,
        written_at timestamp_ntz, label string, prediction string""",
        [
            *[("a", "d", day1, day1, "x", "x")] * 2,
            ("b", "d", day2, day2, "x", "x"),
            ("late", "d", day1, datetime(2025, 1, 9), "x", "y"),
        ],
    )
    for run, cutoff in enumerate([day1, datetime(2025, 1, 5), None, None]):
        history_df = history.update_accuracy_history(inferences, output, run, cutoff)
    expected = [(day1.date(), 0.5, 2), (day2.date(), 1.0, 1)]
    assert_rows(history_df.select("day", "metric_value", "last_run"), expected)
    assert UpsertTable(spark, output, history.HISTORY_KEYS).changes() == [1, 2, 3]


def test_record_metrics_overwrites_only_the_given_day(spark, frame, output):
    for day, value in [(1, 0.1), (2, 0.2), (1, 0.3)]:
        history.record_metrics(
            frame("value double", [value]), output, "drift", date(2025, 1, day)
        )
    expected = [(0.3, date(2025, 1, 1)), (0.2, date(2025, 1, 2))]
    assert_rows(spark.read.parquet(f"{output}/drift"), expected)


def test_forest_detects_feature_interaction_and_ignores_high_cardinality_noise(spark):
    df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 0, id) AS n",
        "pmod(xxhash64(n, 1), 100) AS x",
        "pmod(xxhash64(n, 2), 2) = 0 AS flag",
        "string(pmod(xxhash64(n, 3), 30)) AS decoy",
        "if(n % 7 = 1, NULL, 1.5) AS constant",
    )
    features = ["x", "flag", "decoy", "constant"]
    target = F.expr("x > 40 AND flag OR n % 5 = 1")
    importances = importance.feature_importance(df, features, target, ForestSettings())
    scores = dict(importances.collect())
    assert min(scores["x"], scores["flag"]) > 0.25 and scores["constant"] == 0
    assert scores["decoy"] < 0.1


@pytest.mark.parametrize("merchants", [100, 1000])
def test_feature_with_predictive_rare_categories_ranks_first(spark, merchants):
    df = spark.range(19_300).selectExpr(
        f"if(id < 12400, id % 31, 31 + id % {merchants - 31}) AS number",
        "string(number) AS merchant",
        *(f"pmod(xxhash64(id, {n}), 1000) AS noise_{n}" for n in range(3)),
        "if(number < 31, 0, number % 2 * 200 - 100) + pmod(xxhash64(id, 9), 30) AS spend",
    )
    importances = importance.feature_importance(df, df.columns[1:-1], F.col("spend"))
    assert dict(importances.collect())["merchant"] > 0.9


@pytest.mark.parametrize("shift", [1.7e12, 1e15])
def test_wasserstein_distance_is_invariant_to_large_offsets(spark, shift):
    def compute_distances(offset):
        baseline, target = (
            spark.range(n).selectExpr(
                f"id * 7 % 1009 + {mean_shift + offset}D AS x", "1 AS g"
            )
            for n, mean_shift in ((3000, 0), (1700, 150))
        )
        (kind, counts), *_ = drift.counts_by_kind(
            baseline, target, Features(["x"])
        ).items()
        ungrouped_df = drift.drift_metrics(counts, kind, DriftSettings())
        grouped_df = drift.drift_by_group(baseline, target, ["g"], Features(["x"]))
        return ungrouped_df.first().metric_value, grouped_df.first().metric_value

    assert compute_distances(shift) == pytest.approx(compute_distances(0), abs=1e-9)


def test_prediction_drift_scans_inputs_once_and_builds_histograms_across_deployments(
    spark, frame, output
):
    schema = "deployment string, score double, verdict string"
    tables = {
        "baseline": frame(schema, [(None, 0.0, "no"), (None, 1.0, "yes")]).drop(
            "deployment"
        ),
        "target": frame(
            schema, [("a", 1.0, "yes"), (None, 1.0, "yes"), ("a", None, "new")]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output}-{name}")
    input_dfs = [spark.read.parquet(f"{output}-{name}") for name in tables]
    features = Features(["score"], ["verdict"])
    with recorded_plans() as plans:
        metrics = monitors.monitor_prediction_drift(
            *input_dfs, output, features, "deployment"
        )
    plan_lines = "".join(sum(plans.values(), [])).splitlines()
    assert (
        len([line for line in plan_lines if "FileScan" in line and "verdict#" in line])
        == 2
    )
    counts = metrics.select("deployment", "baseline_count", "target_count")
    assert_rows(counts, [("a", 2, 1), (None, 2, 1)] * 2)
    bins = spark.read.parquet(f"{output}/histograms/prediction_drift")
    assert_rows(
        bins.select("bin_no", "category", "baseline_count", "target_count"),
        [(0, None, 1, 0), (1, None, 1, 2), (None, "no", 1, 0), (None, "yes", 1, 2)],
    )
