"""Batch passage retrieval by cosine similarity.

Queries and passages must have an ``id`` and a valid ``vector``. Searches return ``(query_id, place,
passage_id, cosine)``, with the cosine rounded to 9 decimal places and ties going to the smaller id.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import collect_in_order, alias_sql_exprs, pack_keys
from modelkeel.functions.matching import cosine_scores
from modelkeel.functions.numbers import is_finite, random_fraction
from modelkeel.operators.core.frames import create_literal_table
from modelkeel.operators.core.kmeans import centres_by_angle
from modelkeel.operators.core.neighbors import (
    find_top_k_matches,
    drop_excess_duplicates,
)
from modelkeel.operators.core.ordering import top_per_group
from modelkeel.operators.retrieval.cells import CellIndex, assign_cell, fit_centroids
from modelkeel.workspace import pin

CALIBRATION_QUERIES = 256
"""Base number of queries searched exactly to calibrate recall; sqrt(query count) more are added."""


def exact_search(
    queries: DataFrame, passages: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each query's exact ``k`` nearest passages among those with the same ``by`` values."""
    scope = pack_keys(by).alias("scope")
    candidates = passages.select(scope, F.col("id").alias("candidate_id"), "vector")
    probes = queries.select(scope, F.col("id").alias("probe_id"), "vector")
    return _top_k_hits(probes, drop_excess_duplicates(candidates, ["scope"], k), k)


def approximate_search(
    queries: DataFrame, passages: DataFrame, k: int, recall: float = 0.95, seed: int = 0
) -> DataFrame:
    """Return up to ``k`` passages per query, probing only its nearest k-means cells.

    See `assign_search_cells` for how the cells are selected.
    """
    return _top_k_hits(*assign_search_cells(queries, passages, k, recall, seed), k)


def search_cells(
    queries: DataFrame, index: CellIndex, k: int, recall: float = 0.95, seed: int = 0
) -> DataFrame:
    """Run `approximate_search` on a prebuilt index, reusing its centroids and cell assignments."""
    entries = index.entries.selectExpr(
        "0L AS scope", "id AS candidate_id", "vector", "cell"
    )
    candidates = drop_excess_duplicates(entries, [], k)
    return _top_k_hits(
        *_select_probe_cells(queries, candidates, index.centres, k, recall, seed), k
    )


def assign_search_cells(
    queries: DataFrame, passages: DataFrame, k: int, recall: float = 0.95, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Assign queries and passages to k-means cells, identified by ``scope``.

    Returns two DataFrames: one row per query and cell to probe, and one row per passage.

    The cell count is the square root of the passage count. A query probes every cell whose
    centroid is at most a margin farther away than its nearest: one cell if it is near a centroid,
    many if it is near cell boundaries (Chen et al. 2021). The margin depends on the data, and is
    calibrated to reach ``recall`` on a sample of the queries (see `CALIBRATION_QUERIES`).
    """
    candidates = passages.selectExpr("0L AS scope", "id AS candidate_id", "vector")
    candidates = drop_excess_duplicates(candidates, [], k)
    centroids = fit_centroids(candidates, seed)
    assigned = pin(candidates.select("*", assign_cell("vector", centroids)))
    return _select_probe_cells(queries, assigned, centroids, k, recall, seed)


def rerank(hits: DataFrame, passages: DataFrame, k: int) -> DataFrame:
    """Merge ``(query_id, passage_id, score)`` hits from several indexes into a top ``k`` per query.

    Duplicate hits keep their highest score; hits with no matching passage are dropped.
    """
    merged = (
        hits.filter(is_finite("score"))
        .groupBy("query_id", "passage_id")
        .agg(F.max("score").alias("score"))
        .join(passages, "passage_id")
    )
    return top_per_group(merged, ["query_id"], [F.desc("score"), "passage_id"], k)


def build_context(
    queries: DataFrame, ranked_hits: DataFrame, source: str = "passage_id"
) -> DataFrame:
    """Add each query's ranked ``passage_ids`` and ``scores``, and their content as ``context``."""
    block = F.expr(
        rf"concat('Content: ', coalesce(content, ''), '\nSource: ', {source}) AS block"
    )
    ordered_hits = collect_in_order(
        F.struct("passage_id", "score", block), "place"
    ).alias("kept")
    context_cols = alias_sql_exprs(
        passage_ids="coalesce(kept.passage_id, array())",
        scores="coalesce(kept.score, array())",
        context=r"concat_ws('\n\n', kept.block)",
    )
    joined = queries.join(
        ranked_hits.groupBy("query_id").agg(ordered_hits), "query_id", "left"
    )
    return joined.select(*queries.columns, *context_cols)


def _top_k_hits(probes: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    return find_top_k_matches(
        probes, candidates, ["scope"], cosine_scores, k
    ).selectExpr(
        "probe_id AS query_id", "place", "candidate_id AS passage_id", "score AS cosine"
    )


def _select_probe_cells(
    queries: DataFrame,
    candidates: DataFrame,
    centroids: np.ndarray,
    k: int,
    recall: float,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    probes = queries.selectExpr("0L AS scope", "id AS probe_id", "vector")
    # Skip empty cells so that every query gets at least one passage.
    nonempty_cells = sorted(
        cell for (cell,) in candidates.select("cell").distinct().collect()
    )
    if not nonempty_cells:
        return probes, candidates
    cell_lookup = create_literal_table(
        queries.sparkSession, enumerate(nonempty_cells), "home long, cell long"
    )
    candidates = candidates.join(F.broadcast(cell_lookup), "cell")
    num_queries = max(probes.count(), 1)
    is_sampled = (
        random_fraction(seed, "probe_id")
        < (CALIBRATION_QUERIES + math.isqrt(num_queries)) / num_queries
    )
    margin = _calibrate_margin(
        pin(probes.filter(is_sampled)), candidates, centroids[nonempty_cells], k, recall
    )
    nearest_cells = centres_by_angle(probes, centroids[nonempty_cells], margin)
    cell_probes = nearest_cells.withColumn("scope", F.explode("near.cell")).drop("near")
    return cell_probes, candidates.withColumn("scope", F.col("home"))


def _calibrate_margin(
    sample_probes: DataFrame,
    candidates: DataFrame,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> float:
    neighbor_cells = (
        _top_k_hits(sample_probes, candidates, k)
        .join(candidates.selectExpr("candidate_id AS passage_id", "home"), "passage_id")
        .groupBy(F.col("query_id").alias("probe_id"))
        .agg(F.collect_list("home").alias("cells"))
    )
    centroid_gaps = centres_by_angle(
        sample_probes.join(neighbor_cells, "probe_id"), centroids, math.inf
    )
    gaps = centroid_gaps.selectExpr(
        "explode(transform(cells, cell -> near[cell].gap)) AS gap"
    )
    return (gaps.agg(F.percentile("gap", recall)).first()[0] or 0.0) + 1e-9
