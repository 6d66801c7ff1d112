"""Treatment effect estimation, policy trees and nearest-neighbour counterfactuals."""

from collections.abc import Mapping, Sequence
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import (
    all_of,
    alias_sql_exprs,
    is_true,
    alias_columns,
    fill_null,
    make_row_udf,
)
from modelkeel.functions.numbers import finite, is_finite
from modelkeel.operators.core.grid_search import find_nearest_points
from modelkeel.operators.core.guards import require_rows
from modelkeel.operators.core.joins import join_per_key
from modelkeel.operators.insights.rule_trees import fit_rule_tree
from modelkeel.workspace import pin

MIN_ARM_ROWS = 10
NO_TREATMENT = "none"


def treatment_effects(
    df: DataFrame,
    treatment: str,
    outcome: str,
    confounders: Sequence[str],
    by: Sequence[str] = (),
    cost: float = 0.0,
    alpha: float = 0.05,
) -> DataFrame:
    """Estimate the average ``effect`` of a binary treatment per segment.

    Also returns the confidence interval and a ``recommend`` flag. The outcome is regressed on the
    treatment after linearly partialling the confounders out of both. This needs only their
    covariances, which are computed in a single aggregation.
    """
    fit = F.col("fits")[0]
    effect = fit["effect"]
    margin = fit["error"] * NormalDist().inv_cdf(1 - alpha / 2)
    return _fit_effects(df, [treatment], outcome, confounders, by).select(
        *by,
        "row_count",
        F.col("treated")[0].alias("treated"),
        effect.alias("effect"),
        (effect - margin).alias("ci_lower"),
        (effect + margin).alias("ci_upper"),
        is_true(effect > cost).alias("recommend"),
    )


def best_treatments(
    df: DataFrame,
    costs: Mapping[str, float],
    outcome: str,
    confounders: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Return each ``<treatment>_effect``, the ``best_treatment`` and its ``net_gain`` per segment.

    ``costs`` maps binary treatments to their costs; each effect is also adjusted for the other
    treatments. The best treatment has the highest effect minus cost, with ties going to the first
    listed. If no net gain is positive, it is `NO_TREATMENT`.
    """
    effects = {name: F.col("fits")[index]["effect"] for index, name in enumerate(costs)}
    gains = {NO_TREATMENT: F.lit(0.0)} | {
        name: effects[name] - costs[name] for name in costs
    }
    candidates = (
        F.struct(
            *alias_columns(
                {"gain": gain, "precedence": F.lit(-index), "name": F.lit(name)}
            )
        )
        for index, (name, gain) in enumerate(gains.items())
    )
    best = F.array_max(F.array(*candidates))
    return _fit_effects(df, list(costs), outcome, confounders, by).select(
        *by,
        "row_count",
        *(effect.alias(f"{name}_effect") for name, effect in effects.items()),
        best["name"].alias("best_treatment"),
        best["gain"].alias("net_gain"),
    )


def policy_tree(
    df: DataFrame,
    treatment: str,
    outcome: str,
    confounders: Sequence[str],
    by: Sequence[str],
    cost: float = 0.0,
    depth: int = 2,
    min_rows: int = 2,
) -> DataFrame:
    """Fit a policy tree and return each leaf's ``condition``, mean ``effect`` and ``treat`` flag.

    Each row uses its segment's effect, falling back to the overall effect if the segment is too
    small to estimate one.
    """
    numeric_columns = [treatment, outcome, *confounders]
    valid_df = pin(
        df.select(*by, *numeric_columns).filter(all_of(map(is_finite, numeric_columns)))
    )
    overall_effect = (
        treatment_effects(require_rows(valid_df), treatment, outcome, confounders)
        .first()
        .effect
    )
    segment_effects = treatment_effects(valid_df, treatment, outcome, confounders, by)
    effect = F.coalesce("effect", F.lit(overall_effect)).alias("_effect")
    valid_df = pin(join_per_key(valid_df, segment_effects.select(*by, effect), by))
    return fit_treatment_rules(
        valid_df, [*by, *confounders], F.col("_effect"), cost, depth, min_rows
    )


def fit_treatment_rules(
    df: DataFrame,
    features: Sequence[str],
    effect: Column,
    cost: float,
    depth: int,
    min_rows: int,
) -> DataFrame:
    """Return the `policy_tree` leaves for a materialized DataFrame with a per-row ``effect``.

    The tree classifies rows by the sign of their net gain, weighted by its magnitude.
    """
    gain = fill_null(effect - cost, -1.0)
    # Add an epsilon so that the learner still counts rows with zero net gain.
    weight = F.abs(gain) + 1e-9
    tree = fit_rule_tree(df, features, gain > 0, depth, min_rows, weight, effect=effect)
    leaves = (
        tree.placed.groupBy("node_id")
        .agg(*alias_sql_exprs(row_count="count(*)", effect="avg(effect)"))
        .withColumn("treat", is_true(F.col("effect") > cost))
    )
    return tree.conditions.join(F.broadcast(leaves), "node_id")


def nearest_counterfactuals(
    cases: DataFrame,
    candidates: DataFrame,
    case_id: str,
    candidate_id: str,
    fixed: Sequence[str],
    scales: Mapping[str, float],
    k: int = 10,
) -> DataFrame:
    """Find each case's ``k`` nearest candidates that match it exactly on the ``fixed`` features.

    ``scales`` maps each mutable feature to the change that counts as a distance of 1. Returns the
    rank (``place``), ``distance`` and each ``<feature>_change`` from case to candidate.
    """

    def to_points(df: DataFrame, key: str, id_alias: str) -> DataFrame:
        valid_df = df.select(
            key, *fixed, *(finite(name).alias(name) for name in scales)
        ).dropna()
        # Pack the unscaled values into the struct after the id to avoid joining them back later.
        id_struct = F.struct(key, *scales).alias(id_alias)
        vector = F.array(*(F.col(name) / scale for name, scale in scales.items()))
        return valid_df.select(*fixed, id_struct, vector.alias("vector"))

    query_points = to_points(cases, case_id, "probe_id").distinct()
    candidate_points = to_points(candidates, candidate_id, "candidate_id")
    case = F.col("probe_id")
    candidate = F.col("candidate_id")
    return find_nearest_points(
        query_points, candidate_points, fixed, len(scales), k
    ).select(
        case[case_id].alias(case_id),
        "place",
        candidate[candidate_id].alias(candidate_id),
        F.abs("score").alias("distance"),
        *((candidate[name] - case[name]).alias(f"{name}_change") for name in scales),
    )


def _fit_effects(
    df: DataFrame,
    treatments: Sequence[str],
    outcome: str,
    confounders: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Return each segment's ``row_count``, with ``treated`` counts and ``fits`` per treatment."""
    columns = [*treatments, outcome, *confounders]
    valid_df = df.select(
        *by, *(finite(name).alias(f"x{i}") for i, name in enumerate(columns))
    ).dropna()
    pairs = zip(*np.triu_indices(len(columns)), strict=True)
    segment_stats = valid_df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.array(
            *(F.expr(f"count_if(x{i} != 0)") for i in range(len(treatments)))
        ).alias("treated"),
        F.expr(
            f"array({', '.join(f'covar_pop(x{i}, x{j})' for i, j in pairs)}) AS covariances"
        ),
    )

    def estimate_effects(
        row_count: int, treated_counts: list[int], upper_triangle: list[float]
    ) -> list[tuple | None]:
        covariance = np.zeros((len(columns), len(columns)))
        covariance[np.triu_indices(len(columns))] = upper_triangle
        covariance += np.triu(covariance, 1).T

        def fit_slope(index: int) -> tuple[float, float] | None:
            order = list(
                dict.fromkeys([index, len(treated_counts), *range(len(columns))])
            )
            return _partial_slope(covariance[np.ix_(order, order)], row_count)

        min_arm_sizes = (min(size, row_count - size) for size in treated_counts)
        return [
            fit_slope(i) if arm_size >= MIN_ARM_ROWS else None
            for i, arm_size in enumerate(min_arm_sizes)
        ]

    fit_udf = make_row_udf(
        estimate_effects, "array<struct<effect: double, error: double>>"
    )
    return segment_stats.withColumn(
        "fits", fit_udf("row_count", "treated", "covariances")
    )


def _partial_slope(
    covariance: np.ndarray, row_count: int
) -> tuple[float, float] | None:
    """Return the partial regression slope of variable 1 on variable 0, and its standard error."""
    stddev = np.sqrt(covariance.diagonal())
    scale = np.where(stddev > 0, stddev, 1.0)
    correlation = covariance / np.outer(scale, scale)
    control_corr = correlation[2:, 2:]
    cross_corr = correlation[2:, :2]
    coefficients, _, rank, _ = np.linalg.lstsq(control_corr, cross_corr, rcond=1e-10)
    (treatment_var, partial_cov), (_, outcome_var) = (
        correlation[:2, :2] - cross_corr.T @ coefficients
    )
    dof = row_count - rank - 2
    if treatment_var < 1e-10 or dof < 1:
        return None
    slope = partial_cov / treatment_var
    std_error = np.sqrt(
        max(outcome_var - slope * partial_cov, 0.0) / (dof * treatment_var)
    )
    return slope * scale[1] / scale[0], std_error * scale[1] / scale[0]
