"""Estimate per-row treatment effects with double machine learning.

Cross-fitted models, trained on the *other* folds, predict each row's propensity score and outcome.
Their residuals are free of confounding, and the effect is the slope of the outcome residual on the
treatment residual (Chernozhukov et al. 2018; Nie and Wager 2021). The effect has an intercept per
segment and is linear in the features. Centring features within each segment decouples the two:
intercepts stay in a DataFrame regardless of the number of segments, and only a feature-by-feature
matrix is collected. Confidence intervals use the sandwich estimator, so they are robust to
heteroskedasticity. For non-linear effects, `effect_forest` replaces this final stage.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import (
    all_of,
    pack_keys,
    is_true,
    alias_columns,
    fill_null,
)
from modelkeel.functions.numbers import finite, is_finite
from modelkeel.functions.vectors import dot
from modelkeel.operators.core.frames import (
    run_concurrently,
    union_all,
    with_columns_evaluated_once,
    with_random_key,
)
from modelkeel.operators.core.guards import require_columns
from modelkeel.operators.insights.causes import MIN_ARM_ROWS
from modelkeel.operators.insights.effect_forest import (
    CausalForestSettings,
    estimate_forest_effects,
)
from modelkeel.operators.learning.learners import Learner, linear_model
from modelkeel.workspace import pin, materialize_as_parquet

_MIN_PROPENSITY = 0.01
_MIN_UNEXPLAINED_VARIANCE = 1e-6


@dataclass(frozen=True)
class CausalStudy:
    """Settings for estimating the effect of a binary ``treatment`` on a numeric ``outcome``.

    The effect is adjusted for, and varies with, the numeric or binary ``features`` and the
    categorical columns in ``segments``. Additional ``confounders`` are only adjusted for; they may
    be of any type and have missing values. Use `BoostedTrees` as the ``learner`` if confounding is
    non-linear, and set ``forest`` if the effect itself is non-linear in the features.

    Set ``is_dose`` for a continuous treatment. Effect and cost are then per additional unit.
    """

    treatment: str
    outcome: str
    features: Sequence[str] = ()
    segments: Sequence[str] = ()
    confounders: Sequence[str] = ()
    cost: float = 0.0
    level: float = 0.95
    learner: Learner = linear_model
    folds: int = 2
    seed: int = 0
    is_dose: bool = False
    forest: CausalForestSettings | None = None

    def __post_init__(self) -> None:
        if not self.adjusted_for:
            raise InvalidInputError("Name at least one feature, segment or confounder.")
        if self.folds < 2 or not 0 < self.level < 1:
            raise InvalidInputError(
                "Two or more folds and a level between 0 and 1 are needed."
            )

    @property
    def adjusted_for(self) -> list[str]:
        """All covariate columns used to predict the treatment and the outcome."""
        return [*self.segments, *self.features, *self.confounders]


class TreatmentEffects(NamedTuple):
    """Per-row and mean results with ``effect``, ``ci_lower``, ``ci_upper`` and ``recommend``."""

    per_row: DataFrame
    mean: DataFrame
    """A single row averaging the ``row_count`` rows that have an effect estimate."""


def estimate_individual_effects(
    df: DataFrame, study: CausalStudy, key: str | None = None
) -> TreatmentEffects:
    """Estimate each row's effect, and recommend the treatment where the effect exceeds its cost.

    The output retains ``key`` and the covariates. Rows with a null segment, or without a finite
    treatment, outcome or feature value, are dropped. Effects are null in segments with fewer than
    `MIN_ARM_ROWS` treated or untreated rows. For a continuous treatment, they are null in segments
    with fewer than twice that many rows, or where the treatment is constant or determined by the
    covariates. With a unique key, results are independent of row order.
    """
    passthrough_columns = list(dict.fromkeys(filter(None, [key, *study.adjusted_for])))
    numeric_columns = [study.treatment, study.outcome, *study.features]
    require_columns(df, [*passthrough_columns, *numeric_columns])
    valid_df = df.filter(
        all_of([*map(is_finite, numeric_columns), *map(F.isnotnull, study.segments)])
    )
    dose = finite(study.treatment)
    treatment = dose if study.is_dose else (dose != 0).cast("double")
    observed = {"_t": treatment, "_y": finite(study.outcome)}
    prepared_df = pin(
        with_random_key(
            valid_df.select(*passthrough_columns, *alias_columns(observed)),
            key,
            study.seed,
        )
    )
    prepared_df = _centre_by_segment(
        _with_cross_fitted_residuals(prepared_df, study), study
    )
    if study.forest:
        per_row, mean = estimate_forest_effects(prepared_df, study.forest, study.seed)
    else:
        per_row, mean = _estimate_linear_effects(prepared_df, len(study.features))
    return TreatmentEffects(
        _with_confidence_interval(per_row, passthrough_columns, study),
        _with_confidence_interval(mean, ["row_count"], study),
    )


def _estimate_linear_effects(df: DataFrame, num_features: int) -> tuple[DataFrame, ...]:
    """Return per-row ``_effect`` and ``_variance``, and a single-row DataFrame for the mean."""
    inverse_scatter, slopes = _fit_slopes(df, num_features)
    df = with_columns_evaluated_once(
        df,
        _effect=F.col("_level") + dot("_offset", _array_literal(slopes)),
        _lever=F.transform(
            _array_literal(inverse_scatter), lambda row: dot(row, "_offset")
        ),
    )
    segment_stats = materialize_as_parquet(_segment_covariance_terms(df, num_features))
    (flat_covariance,) = segment_stats.agg(
        _array_sum("_slope_noise", num_features * num_features)
    ).first()
    slope_covariance = np.nan_to_num(np.array(flat_covariance, float)).reshape(
        num_features, num_features
    )
    slope_variance = dot(
        _outer_product("_lever"), _array_literal(slope_covariance.ravel())
    )
    variance = (
        F.col("_level_noise") + 2 * dot("_lever", "_shared_noise") + slope_variance
    )
    per_row = df.join(
        segment_stats.select("_segment", "_level_noise", "_shared_noise"), "_segment"
    )
    tables = per_row, _mean_row(segment_stats, num_features)
    return tuple(table.withColumn("_variance", variance) for table in tables)


def _with_cross_fitted_residuals(df: DataFrame, study: CausalStudy) -> DataFrame:
    """Add the treatment residual ``_dt`` and the outcome residual ``_dy``.

    An outcome model is fitted per arm and their predictions are weighted by the propensity score.
    This is doubly robust: either the propensity model or both outcome models must be accurate. A
    continuous treatment has no arms, so its treatment and outcome models use all training rows.

    Predictions are clipped to the observed range, extended by its width on each side. Otherwise,
    extrapolating to a single outlier could produce a residual that dominates all the others.
    """
    fold = F.pmod("_lot", F.lit(study.folds))
    model_specs = {
        "_chance": ("true", "_t"),
        "_without": ("_t = 0", "_y"),
        "_with": ("_t = 1", "_y"),
    }
    expected_treatment = F.least(
        F.greatest("_chance", F.lit(_MIN_PROPENSITY)), F.lit(1 - _MIN_PROPENSITY)
    )
    expected_outcome = expected_treatment * F.col("_with") + (
        1 - expected_treatment
    ) * F.col("_without")
    if study.is_dose:
        model_specs = {"_usual": ("true", "_t"), "_expected": ("true", "_y")}
        expected_treatment, expected_outcome = map(F.col, model_specs)
    bounds_template = "array(2 * min({0}) - max({0}), 2 * max({0}) - min({0})) AS {0}"
    clip_bounds = df.selectExpr(*map(bounds_template.format, ("_t", "_y"))).first()

    def predict_fold(fold_index: int) -> DataFrame:
        holdout_df = df.filter(fold == fold_index)
        train_df = df.filter(fold != fold_index)
        fit_tasks = (
            partial(
                study.learner, train_df.filter(arm_filter), study.adjusted_for, target
            )
            for arm_filter, target in model_specs.values()
        )
        for name, predictor in zip(
            model_specs, run_concurrently(df.sparkSession, *fit_tasks), strict=True
        ):
            low, high = map(F.lit, clip_bounds[model_specs[name][1]])
            clipped = F.when(F.isnotnull(name), F.least(F.greatest(name, low), high))
            holdout_df = predictor(holdout_df, name).withColumn(name, clipped)
        return holdout_df

    fold_predictions = run_concurrently(
        df.sparkSession, *(partial(predict_fold, i) for i in range(study.folds))
    )
    residuals = {
        "_dt": F.col("_t") - expected_treatment,
        "_dy": F.col("_y") - fill_null(expected_outcome, 0.0),
    }
    return union_all(fold_predictions).select(*df.columns, *alias_columns(residuals))


def _centre_by_segment(df: DataFrame, study: CausalStudy) -> DataFrame:
    """Add the segment's effect intercept, ``_level``, and the centred features, ``_offset``."""
    feature_values = F.array(*map(finite, study.features)).cast("array<double>")
    df = pin(
        df.withColumns(
            {"_segment": pack_keys(study.segments), "_values": feature_values}
        )
    )
    weight = F.col("_dt") ** 2
    min_arm_size = F.least(F.count_if(F.col("_t") == 0), F.count_if(F.col("_t") == 1))
    is_estimable = min_arm_size >= MIN_ARM_ROWS
    total_weight = F.nullifzero(F.sum(weight))
    if study.is_dose:
        has_residual_variance = F.avg(weight) > _MIN_UNEXPLAINED_VARIANCE * F.var_pop(
            "_t"
        )
        is_estimable = (
            has_residual_variance
            & (F.min("_t") < F.max("_t"))
            & (F.count("*") >= 2 * MIN_ARM_ROWS)
        )
    segment_stats = df.groupBy("_segment").agg(
        total_weight.alias("_weight"),
        (F.sum(F.col("_dt") * F.col("_dy")) / total_weight).alias("_level"),
        _array_sum("_values", len(study.features), weight).alias("_sums"),
        is_estimable.alias("_is_known"),
    )
    offset = F.zip_with(
        "_values", "_sums", lambda value, total: value - total / F.col("_weight")
    )
    return df.join(materialize_as_parquet(segment_stats), "_segment").withColumn(
        "_offset", offset
    )


def _fit_slopes(df: DataFrame, num_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the pseudoinverse of the weighted scatter matrix and the effect slope per feature."""
    weight = F.col("_dt") ** 2
    df = with_columns_evaluated_once(
        df, _products=_outer_product("_offset"), _squares=_outer_product("_values")
    )
    sums = df.agg(
        _array_sum("_products", num_features * num_features, weight),
        _array_sum("_squares", num_features * num_features, weight),
        _array_sum("_offset", num_features, F.col("_dt") * F.col("_dy")),
    ).first()
    scatter, gram, moments = (np.nan_to_num(np.array(values, float)) for values in sums)
    scatter = scatter.reshape(num_features, num_features)
    gram = gram.reshape(num_features, num_features)
    # Ignore features that are constant within every segment: their offsets are only rounding error.
    has_variance = scatter.diagonal() > 1e-20 * gram.diagonal()
    scale = np.divide(
        1, np.sqrt(scatter.diagonal()), out=np.zeros(num_features), where=has_variance
    )
    scale_matrix = np.outer(scale, scale)
    inverse_scatter = (
        np.linalg.pinv(scatter * scale_matrix, 1e-10, hermitian=True) * scale_matrix
    )
    return inverse_scatter, inverse_scatter @ moments


def _segment_covariance_terms(df: DataFrame, num_features: int) -> DataFrame:
    """Aggregate each segment's intercept and slope covariance terms, and sums for the mean."""
    squared_score = F.expr("pow(_dt * (_dy - _dt * _effect), 2)")
    df = with_columns_evaluated_once(df, _products=_outer_product("_lever"))
    return df.groupBy("_segment", "_is_known").agg(
        F.sum(squared_score / F.col("_weight") ** 2).alias("_level_noise"),
        _array_sum("_lever", num_features, squared_score / F.col("_weight")).alias(
            "_shared_noise"
        ),
        _array_sum("_products", num_features * num_features, squared_score).alias(
            "_slope_noise"
        ),
        F.count("*").alias("_rows"),
        F.sum("_effect").alias("_effect"),
        _array_sum("_lever", num_features).alias("_lever"),
    )


def _mean_row(segment_stats: DataFrame, num_features: int) -> DataFrame:
    """Combine the estimable segments into one row with the mean effect and its variance terms."""
    row_count = F.col("_rows").cast("double")
    total_rows = F.sum(row_count)
    means = {
        "row_count": fill_null(F.sum("_rows"), 0),
        "_is_known": total_rows > 0,
        "_effect": F.sum("_effect") / total_rows,
        "_lever": F.transform(
            _array_sum("_lever", num_features), lambda value: value / total_rows
        ),
        "_level_noise": F.sum(row_count**2 * F.col("_level_noise")) / total_rows**2,
        "_shared_noise": F.transform(
            _array_sum("_shared_noise", num_features, row_count),
            lambda v: v / total_rows,
        ),
    }
    return segment_stats.filter("_is_known").agg(*alias_columns(means))


def _with_confidence_interval(
    df: DataFrame, passthrough_columns: Sequence[str], study: CausalStudy
) -> DataFrame:
    std_error = F.sqrt(F.greatest("_variance", F.lit(0.0)))
    margin = std_error * NormalDist().inv_cdf(0.5 + study.level / 2)
    effect = F.when(F.col("_is_known"), F.col("_effect"))
    result_columns = {
        "effect": effect,
        "ci_lower": effect - margin,
        "ci_upper": effect + margin,
        "recommend": is_true(effect > study.cost),
    }
    return df.select(*passthrough_columns, *alias_columns(result_columns))


def _array_sum(array: str, size: int, weight: Column | float = 1.0) -> Column:
    sums = (F.sum(F.col(array)[index] * weight) for index in range(size))
    return F.array(*sums).cast("array<double>")


def _outer_product(vector: str) -> Column:
    return F.flatten(
        F.transform(vector, lambda a: F.transform(vector, lambda b: a * b))
    )


def _array_literal(values: np.ndarray) -> Column:
    return F.lit(values.tolist()).cast(
        "array<" * values.ndim + "double" + ">" * values.ndim
    )
