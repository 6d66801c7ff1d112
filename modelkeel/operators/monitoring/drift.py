"""Data drift between a baseline and a target dataset, overall or per group."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.operators.core.frames import stack, union_all
from modelkeel.operators.monitoring import thresholds
from modelkeel.operators.monitoring.distances import (
    ecdf_distances,
    categorical_distances,
)
from modelkeel.operators.monitoring.features import (
    CATEGORICAL,
    NUMERICAL,
    Features,
    drop_incomplete_rows,
)
from modelkeel.operators.monitoring.histograms import (
    COUNT_COLUMNS,
    category_values,
    numeric_histograms,
    numeric_values,
    sum_counts,
)
from modelkeel.operators.monitoring.shared_baseline import (
    js_by_group,
    wasserstein_by_group,
)
from modelkeel.workspace import pin

# Supported metrics for each feature kind, mapped to their output columns in `distances`.
METRIC_COLUMNS = {
    NUMERICAL: {
        thresholds.WASSERSTEIN: "wasserstein",
        thresholds.KOLMOGOROV_SMIRNOV: "ks_p_value",
        thresholds.JENSEN_SHANNON: "js_distance",
        thresholds.POPULATION_STABILITY: "psi",
    },
    CATEGORICAL: {
        thresholds.JENSEN_SHANNON: "js_distance",
        thresholds.POPULATION_STABILITY: "psi",
        thresholds.CHI_SQUARED: "chi_squared_p_value",
    },
}

_VALUE_TYPES = {NUMERICAL: "double", CATEGORICAL: "string"}
_GROUP_MEASURES = {
    NUMERICAL: (thresholds.WASSERSTEIN, wasserstein_by_group),
    CATEGORICAL: (thresholds.JENSEN_SHANNON, js_by_group),
}


@dataclass(frozen=True)
class DriftSettings:
    """Drift detection settings. If ``features`` is not set, all comparable columns are used."""

    features: Sequence[str] | None = None
    overrides: Features = Features()
    numerical_metric: str = thresholds.WASSERSTEIN
    categorical_metric: str = thresholds.JENSEN_SHANNON
    numerical_threshold: float = 0.5
    categorical_threshold: float = 0.5

    def __post_init__(self) -> None:
        for kind, supported in METRIC_COLUMNS.items():
            if self.metric(kind) not in supported:
                raise InvalidInputError(
                    f"The {kind} metric must be one of {', '.join(supported)}."
                )

    def metric(self, kind: str) -> str:
        """Return the metric for the given feature kind."""
        return self.numerical_metric if kind == NUMERICAL else self.categorical_metric

    def threshold(self, kind: str) -> float:
        """Return the threshold for the given feature kind."""
        return (
            self.numerical_threshold
            if kind == NUMERICAL
            else self.categorical_threshold
        )


def counts_by_kind(
    baseline: DataFrame, target: DataFrame, features: Features
) -> dict[str, DataFrame]:
    """Return value counts for each kind that has features, excluding incomplete rows."""
    baseline = drop_incomplete_rows(baseline, features)
    target = drop_incomplete_rows(target, features)
    counts = {}
    if features.numerical:
        counts[NUMERICAL] = sum_counts(
            numeric_values(baseline, target, features.numerical)
        )
    if features.categorical:
        counts[CATEGORICAL] = sum_counts(
            category_values(baseline, target, features.categorical)
        )
    return counts


def drift_metrics(counts: DataFrame, kind: str, settings: DriftSettings) -> DataFrame:
    """Return one metric row per feature of the given kind, with its threshold and row counts."""
    metric = settings.metric(kind)
    if metric in (thresholds.WASSERSTEIN, thresholds.KOLMOGOROV_SMIRNOV):
        distances = ecdf_distances(counts)
    else:
        distances = categorical_distances(
            numeric_histograms(counts) if kind == NUMERICAL else counts
        )
    return _metric_rows(
        distances, [], metric, METRIC_COLUMNS[kind][metric]
    ).withColumns(
        {
            "data_type": F.lit(kind),
            "threshold_value": F.lit(float(settings.threshold(kind))),
        }
    )


def drift_by_group(
    baseline: DataFrame, target: DataFrame, by: Sequence[str], features: Features
) -> DataFrame:
    """Compare each target group with the entire baseline, excluding incomplete rows from both.

    Uses the normalized Wasserstein distance for numerical features and the Jensen-Shannon
    distance for categorical features.
    """
    return group_metrics(counts_by_group(baseline, target, by, features), by)


def counts_by_group(
    baseline: DataFrame, target: DataFrame, by: Sequence[str], features: Features
) -> dict[str, DataFrame]:
    """Like `counts_by_kind`, but per target group. Scans each input once and pins the result."""
    cols_by_kind = {NUMERICAL: features.numerical, CATEGORICAL: features.categorical}
    unpivot_expr = F.inline(
        F.array(
            *(_cell(name, kind) for kind in cols_by_kind for name in cols_by_kind[kind])
        )
    )
    baseline_long = drop_incomplete_rows(baseline, features).select(
        unpivot_expr, F.lit(1).alias("baseline_count")
    )
    target_long = drop_incomplete_rows(target, features).select(
        *by, unpivot_expr, F.lit(1).alias("target_count")
    )
    keys = [*by, "feature_name"]
    combined_df = union_all([baseline_long, target_long]).fillna(0, list(COUNT_COLUMNS))
    counts = pin(
        sum_counts(combined_df, [*keys, *(f"_{kind}" for kind in cols_by_kind)])
    )
    return {
        kind: counts.select(
            *keys, F.col(f"_{kind}").alias("value"), *COUNT_COLUMNS
        ).dropna(subset="value")
        for kind, names in cols_by_kind.items()
        if names
    }


def group_metrics(counts: dict[str, DataFrame], by: Sequence[str]) -> DataFrame:
    """Compute the `drift_by_group` metrics from the output of `counts_by_group`."""

    def compute_metrics(kind: str) -> DataFrame:
        baseline, target = (
            counts[kind].select(
                *keys, "feature_name", "value", F.col(count_col).alias("count")
            )
            for keys, count_col in zip(([], by), COUNT_COLUMNS, strict=True)
        )
        metric, distance_fn = _GROUP_MEASURES[kind]
        distances = distance_fn(
            baseline.filter("count > 0"), target.filter("count > 0"), by
        )
        return _metric_rows(distances, by, metric, METRIC_COLUMNS[kind][metric])

    return union_all(map(compute_metrics, counts))


def drift_from_previous_day(
    df: DataFrame, by: Sequence[str], date_col: str, features: Features
) -> DataFrame:
    """Like `drift_by_group`, but use each group's previous calendar day as its baseline."""
    complete_df = drop_incomplete_rows(df, features)
    keys = [*by, date_col]
    stack_expr = f"stack(2, {date_col}, 0L, count, date_add({date_col}, 1), count, 0L) AS ({date_col}, b, t)"

    def pair_daily_counts(feature_cols: Sequence[str], dtype: str) -> DataFrame:
        stacked_df = _value_counts(complete_df, keys, feature_cols, dtype).selectExpr(
            *by, "feature_name", "value", stack_expr
        )
        stacked_df = stacked_df.withColumnsRenamed(
            {"b": "baseline_count", "t": "target_count"}
        )
        return sum_counts(stacked_df, [*keys, "feature_name", "value"])

    metric_dfs = []
    if features.numerical:
        distances = ecdf_distances(
            pair_daily_counts(features.numerical, "double"), [*keys, "feature_name"]
        )
        metric_dfs.append(
            _metric_rows(distances, keys, thresholds.WASSERSTEIN, "wasserstein")
        )
    if features.categorical:
        distances = categorical_distances(
            pair_daily_counts(features.categorical, "string"), [*keys, "feature_name"]
        )
        metric_dfs.append(
            _metric_rows(distances, keys, thresholds.JENSEN_SHANNON, "js_distance")
        )
    return union_all(metric_dfs)


def _cell(name: str, kind: str) -> Column:
    """Build a struct of the feature name and one value field per kind, null except for ``kind``."""
    fields = (
        (F.col(name) if field_kind == kind else F.lit(None))
        .cast(dtype)
        .alias(f"_{field_kind}")
        for field_kind, dtype in _VALUE_TYPES.items()
    )
    return F.struct(F.lit(name).alias("feature_name"), *fields)


def _value_counts(
    df: DataFrame, by: Sequence[str], feature_cols: Sequence[str], dtype: str
) -> DataFrame:
    values = stack(df, by, {name: F.col(name).cast(dtype) for name in feature_cols})
    return values.groupBy(*by, "feature_name", "value").count()


def _metric_rows(
    distances: DataFrame, by: Sequence[str], metric: str, value_col: str
) -> DataFrame:
    return distances.select(
        *by,
        "feature_name",
        F.lit(metric).alias("metric_name"),
        F.col(value_col).alias("metric_value"),
        *COUNT_COLUMNS,
    )
