"""Estimate non-linear treatment effects with an honest causal forest (Athey et al. 2019).

Trees are trained on one half of the data to separate rows with different residual slopes. Leaf
slopes are then estimated on the held-out half, which did not influence the splits, so a split that
only fits noise shows no difference. The halves then swap roles. Only a few aggregates per leaf are
collected to the driver, and looking up each row's leaves requires no shuffle.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.functions.vectors import to_matrix
from modelkeel.operators.core.frames import run_concurrently
from modelkeel.workspace import pin, materialize_as_parquet

MAX_LEAVES = 1 << 20
"""Maximum leaves in each half's forest, since its leaf statistics are sent to every executor."""

_FOLDS = (0, 1)
_ROWS_PER_TASK = 1 << 18


@dataclass(frozen=True)
class CausalForestSettings:
    """Hyperparameters of the forest trained on each half of the data."""

    trees: int = 20
    depth: int = 5
    min_rows: int = 50
    bins: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.trees * 2**self.depth <= MAX_LEAVES:
            raise InvalidInputError(f"A forest has between 1 and {MAX_LEAVES} leaves.")


def estimate_forest_effects(
    rows: DataFrame, forest: CausalForestSettings, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row ``_effect`` and ``_variance``, and a single-row DataFrame for the mean.

    ``rows`` must contain the random key ``_lot``, the residuals ``_dt`` and ``_dy``, the numeric
    features ``_values``, ``_segment``, and ``_is_known`` (whether the segment's effect is
    estimable). Per-row variance assumes perfectly correlated errors across the trees of each half,
    so it is conservative; it does not account for bias from leaves that are too coarse.
    """
    rows = _with_segment_slopes(
        rows.withColumn("_half", F.pmod(F.xxhash64("_lot"), F.lit(len(_FOLDS))))
    )
    fit_tasks = (
        partial(_fit_honest_forest, rows.filter("_is_known"), half, forest, seed)
        for half in _FOLDS
    )
    for half, fit_result in zip(
        _FOLDS, run_concurrently(rows.sparkSession, *fit_tasks), strict=True
    ):
        leaves_df = (
            _with_leaf_indices(rows, half, fit_result[0]) if fit_result else rows
        )
        sums = _sum_leaf_values(fit_result[1]) if fit_result else F.lit([0.0] * 3)
        rows = leaves_df.select(*rows.columns, sums.alias(f"_sums_{half}"))
    weight = "nullif(_sums_0[0] + _sums_1[0], 0)"
    result_columns = alias_sql_exprs(
        _effect=f"(_sums_0[1] + _sums_1[1]) / {weight}",
        _variance=f"pow(hypot(_sums_0[2], _sums_1[2]) / {weight}, 2)",
    )
    rows = pin(rows.select("*", *result_columns))
    # Debias the mean by adding the residual slope that the forest did not capture.
    score = "_dt * (_dy - _dt * _effect)"
    means = alias_sql_exprs(
        row_count="count(*)",
        _is_known="count(*) > 0",
        _effect=f"avg(_effect) + sum({score}) / sum(_dt * _dt)",
        _variance=f"sum(pow({score}, 2)) / pow(sum(_dt * _dt), 2)",
    )
    return rows, rows.filter("_is_known AND _effect IS NOT NULL").agg(*means)


def _with_segment_slopes(rows: DataFrame) -> DataFrame:
    """Target-encode each segment as its residual slope, computed separately for each half."""
    slope_template = "try_divide(sum(_dt * _dy * int(_half = {0})), sum(_dt * _dt * int(_half = {0})))"
    slopes = F.array(
        *(F.zeroifnull(F.expr(slope_template.format(half))) for half in _FOLDS)
    )
    segment_slopes = materialize_as_parquet(
        rows.groupBy("_segment").agg(slopes.alias("_levels"))
    )
    return pin(rows.join(segment_slopes, "_segment"))


def _fit_honest_forest(
    rows: DataFrame, half: int, forest: CausalForestSettings, seed: int
) -> tuple[RandomForestRegressionModel, np.ndarray] | None:
    """Fit a forest on one half and compute its leaf statistics on the other.

    Returns None if there are no training rows.
    """
    train_df = rows.filter((F.col("_half") == half) & (F.col("_dt") != 0))
    if not (row_count := train_df.count()):
        return None
    # With these weights, a leaf's squared error equals that of regressing _dy on _dt within it.
    examples = train_df.select(
        "_lot",
        _feature_vector(half),
        *alias_sql_exprs(label="_dy / _dt", w="_dt * _dt"),
    )
    repartitioned_df = examples.repartition(
        math.ceil(row_count / _ROWS_PER_TASK), "_lot"
    )
    model = RandomForestRegressor(
        numTrees=forest.trees,
        maxDepth=forest.depth,
        minInstancesPerNode=forest.min_rows,
        maxBins=forest.bins,
        featureSubsetStrategy="all",
        subsamplingRate=0.5,
        weightCol="w",
        seed=seed + half,
    ).fit(pin(repartitioned_df.sortWithinPartitions("_lot")))
    holdout_df = _with_leaf_indices(rows.filter(F.col("_half") != half), half, model)
    return model, _leaf_means(holdout_df, forest)


def _feature_vector(half: int) -> Column:
    return array_to_vector(F.array_append("_values", F.col("_levels")[half])).alias(
        "features"
    )


def _with_leaf_indices(
    rows: DataFrame, half: int, model: RandomForestRegressionModel
) -> DataFrame:
    features_df = rows.select(F.struct("*").alias("row"), _feature_vector(half))
    leaves_df = model.transform(features_df, {model.leafCol: "leaves"})
    return leaves_df.select("row.*", vector_to_array(F.col("leaves")).alias("_leaves"))


def _leaf_means(rows: DataFrame, forest: CausalForestSettings) -> np.ndarray:
    """Return, per tree and leaf, the mean weight and the slope and standard error scaled by it."""
    slope = "zeroifnull(try_divide(sum(_dt * _dy), sum(_dt * _dt)))"
    squared_score_sum = f"""sum(pow(_dt * _dy, 2)) - 2 * {slope} * sum(pow(_dt, 3) * _dy)
        + pow({slope}, 2) * sum(pow(_dt, 4))"""
    means = F.expr(
        f"array(avg(_dt * _dt), avg(_dt * _dy), sqrt(abs({squared_score_sum})) / count(*))"
    )
    exploded_df = rows.select(
        "_dt", "_dy", F.posexplode("_leaves").alias("tree", "leaf")
    )
    leaf_stats = np.zeros((forest.trees, 2**forest.depth, 3))
    for tree, leaf, stats in exploded_df.groupBy("tree", "leaf").agg(means).collect():
        leaf_stats[tree, int(leaf)] = stats
    return leaf_stats


def _sum_leaf_values(leaf_stats: np.ndarray) -> Column:
    def sum_over_trees(leaf_indices: pa.Array) -> pa.Array:
        sums = leaf_stats[
            np.arange(len(leaf_stats)), to_matrix(leaf_indices).astype(int)
        ].sum(axis=1)
        return pa.FixedSizeListArray.from_arrays(sums.ravel(), 3).cast(
            pa.list_(pa.float64())
        )

    return F.arrow_udf(sum_over_trees, "array<double>")("_leaves")
