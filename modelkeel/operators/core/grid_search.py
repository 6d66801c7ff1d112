"""Exact k-nearest-neighbor search for low-dimensional vectors using a spatial grid index."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.functions.matching import SCORE_DECIMALS, Scorer, closeness_scores
from modelkeel.operators.core.frames import union_all
from modelkeel.operators.core.neighbors import (
    find_top_k_matches,
    drop_excess_duplicates,
)
from modelkeel.workspace import pin, materialize_as_parquet

POINTS_PER_CELL = 512
GRID_SEARCH_THRESHOLD = 32_768
"""Candidates needed in at least one group before a grid's savings outweigh its extra passes."""

_ROUNDING_TOLERANCE = 10.0**-SCORE_DECIMALS
_GROWTH_FACTOR = 5


class ProximityMetric(NamedTuple):
    """A scoring function with a distance bound used to prune the search.

    ``reach`` is a SQL expression for the maximum Euclidean distance from a probe's ``vector`` at
    which a candidate can score at least ``bar``. The score threshold ``bar`` is null until the
    probe has enough matches. A null ``reach`` means unbounded.
    """

    scorer: Scorer
    reach: str


EUCLIDEAN = ProximityMetric(closeness_scores, "-bar")


def find_nearest_points(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    dimensions: int,
    k: int,
    nearness: ProximityMetric = EUCLIDEAN,
    cell_points: int = POINTS_PER_CELL,
    grid_from: int = GRID_SEARCH_THRESHOLD,
) -> DataFrame:
    """Compute `neighbors.find_top_k_matches` without scoring all pairs in large groups.

    Each group's candidates are bucketed into grid cells of about ``cell_points`` points, and each
    probe searches the cells within a radius. A probe is resolved once no candidate outside that
    radius could outscore its worst match; otherwise it is retried with a larger radius.
    """
    candidates = drop_excess_duplicates(candidates, keys, k)
    if candidates.groupBy(*keys).count().filter(F.col("count") >= grid_from).isEmpty():
        return find_top_k_matches(probes, candidates, keys, nearness.scorer, k)
    grids = _build_grids(candidates, keys, dimensions, cell_points)
    cell_columns = [f"cell_{axis}" for axis in range(dimensions)]
    indexed_df = candidates.join(grids, list(keys)).withColumns(
        {
            name: F.expr(_cell(_clamp_to_grid(axis), axis))
            for axis, name in enumerate(cell_columns)
        }
    )
    pending_df = pin(
        probes.join(grids, list(keys)).withColumn(
            "radius", F.col("width") / _GROWTH_FACTOR
        )
    )
    score_threshold = f"if(array_size(found) = least({k}, points), array_min(found.score) - {_ROUNDING_TOLERANCE}, NULL)"
    is_resolved = "(side = 1 OR needed <= radius) IS TRUE"
    resolved_dfs = []
    while True:
        probe_cells = _find_cells_within_radius(pending_df, dimensions)
        matches = (
            find_top_k_matches(
                probe_cells, indexed_df, [*keys, *cell_columns], nearness.scorer, k
            )
            .groupBy("probe_id")
            .agg(
                *alias_sql_exprs(
                    found="collect_list(struct(candidate_id, score, place))"
                )
            )
        )
        results_df = pin(
            pending_df.join(matches, "probe_id", "left")
            .withColumn("bar", F.expr(score_threshold))
            .withColumn("needed", F.expr(nearness.reach))
        )
        resolved_dfs.append(
            results_df.filter(is_resolved).select("probe_id", F.inline("found"))
        )
        pending_df = (
            results_df.filter(f"NOT ({is_resolved})")
            .withColumn(
                "radius", F.expr(f"if(bar IS NULL, radius * {_GROWTH_FACTOR}, needed)")
            )
            .drop("found", "bar", "needed")
        )
        if pending_df.isEmpty():
            return union_all(resolved_dfs)


def _build_grids(
    candidates: DataFrame, keys: Sequence[str], dimensions: int, cell_points: int
) -> DataFrame:
    """Build a grid over each group's inliers: up to ``side`` square cells of ``width`` per axis."""
    axes = [f"vector[{axis}]" for axis in range(dimensions)]
    lower_bounds = ", ".join(
        f"greatest(min({x}), avg({x}) - 3 * stddev_pop({x}))" for x in axes
    )
    upper_bounds = ", ".join(
        f"least(max({x}), avg({x}) + 3 * stddev_pop({x}))" for x in axes
    )
    extent = "array_max(zip_with(high, low, (h, l) -> h - l))"
    cells_per_axis = (
        f"greatest(1, floor(pow(points / {cell_points}, 1 / {dimensions})))"
    )
    # Materialize because floating-point sums, and hence the cell boundaries, are nondeterministic.
    return materialize_as_parquet(
        candidates.groupBy(*keys)
        .agg(
            *alias_sql_exprs(
                points="count(*)",
                low=f"array({lower_bounds})",
                high=f"array({upper_bounds})",
            )
        )
        .withColumn(
            "side",
            F.expr(f"if({extent} BETWEEN 1e-100 AND 1e100, {cells_per_axis}, 1)"),
        )
        .withColumn("width", F.expr(f"if(side = 1, 1, {extent} / side)"))
    )


def _clamp_to_grid(axis: int) -> str:
    """Return SQL that clamps a coordinate to the grid, which never increases pairwise distances."""
    return f"least(greatest(vector[{axis}], low[{axis}]), high[{axis}])"


def _cell(coordinate: str, axis: int) -> str:
    return f"floor(least(greatest(({coordinate} - low[{axis}]) / width, 0), side - 1))"


def _find_cells_within_radius(probes: DataFrame, dimensions: int) -> DataFrame:
    squared_distances = []
    for axis in range(dimensions):
        x = _clamp_to_grid(axis)
        first = _cell(f"{x} - radius", axis)
        last = _cell(f"{x} + radius", axis)
        probes = probes.withColumn(
            f"cell_{axis}", F.expr(f"explode(sequence({first}, {last}))")
        )
        centre = f"(low[{axis}] + (cell_{axis} + 0.5D) * width)"
        squared_distances.append(
            f"pow(greatest(abs({x} - {centre}) - width / 2, 0), 2)"
        )
    return probes.filter(f"side = 1 OR sqrt({' + '.join(squared_distances)}) <= radius")
