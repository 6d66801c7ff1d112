"""An inverted file (IVF) index that assigns each passage to one k-means cell by cosine similarity.

The number of cells is the square root of the number of distinct vectors. Cells are clustered into
*regions*, and a passage is compared only with the cells in its nearest few regions, so indexing
``n`` passages takes about ``n ** 1.25`` comparisons. A passage not assigned to its true nearest
cell is still retrievable, because search calibrates its probe depth on the actual assignments.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import ColumnOrName
from modelkeel.functions.numbers import random_fraction
from modelkeel.functions.vectors import to_matrix, normalize_rows, unit_vector
from modelkeel.operators.core.kmeans import fit_cells, split_into_chunks
from modelkeel.operators.core.neighbors import drop_excess_duplicates

TRAINING_ROWS_PER_CELL = 64
"""Passages sampled per cell to fit the centroids. All passages are then indexed."""

NUM_PROBED_REGIONS = 8

_REGION_ITERATIONS = 8


class CellIndex(NamedTuple):
    """An IVF index that can be persisted and reused across searches."""

    entries: DataFrame
    """``id``, ``vector`` and ``cell`` of every passage."""
    centres: np.ndarray
    """Centroid matrix with one row per cell; empty if there are no passages."""


class Regions:
    """A coarse clustering of cell centroids into regions, each with its own centroid."""

    def __init__(self, centroids: np.ndarray) -> None:
        self._cells = normalize_rows(centroids)
        num_regions = min(
            math.isqrt(NUM_PROBED_REGIONS * len(centroids)), len(centroids)
        )
        self._middles = self._cells[
            np.linspace(0, len(centroids) - 1, num_regions).astype(int)
        ]
        for _ in range(_REGION_ITERATIONS):
            _, region_ids = np.unique(
                self._nearest(self._cells, 1).ravel(), return_inverse=True
            )
            self._members = _group_indices_by_value(region_ids, 0)
            self._middles = normalize_rows(
                np.array([self._cells[cell_ids].sum(0) for cell_ids in self._members])
            )

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's nearest cell by cosine similarity, probing only its nearest regions."""
        nearest_regions = self._nearest(vectors, NUM_PROBED_REGIONS)
        best_scores = np.full(len(vectors), -np.inf)
        best_cells = np.zeros(len(vectors), np.int64)
        probes_by_region = _group_indices_by_value(
            nearest_regions.ravel(), len(self._members)
        )
        for cell_ids, probe_indices in zip(
            self._members, probes_by_region, strict=True
        ):
            for row_indices in split_into_chunks(
                probe_indices // nearest_regions.shape[1], len(cell_ids)
            ):
                scores = vectors[row_indices] @ self._cells[cell_ids].T
                is_nearer = scores.max(axis=1) > best_scores[row_indices]
                row_indices = row_indices[is_nearer]
                scores = scores[is_nearer]
                best_scores[row_indices], best_cells[row_indices] = (
                    scores.max(axis=1),
                    cell_ids[scores.argmax(axis=1)],
                )
        return best_cells

    def _nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        count = min(count, len(self._middles))
        score_batches = (
            batch @ self._middles.T
            for batch in split_into_chunks(vectors, len(self._middles))
        )
        return np.concatenate(
            [
                np.argpartition(scores, -count)[:, -count:].copy()
                for scores in score_batches
            ]
        )


def build_cell_index(passages_df: DataFrame, seed: int = 0) -> CellIndex:
    """Build an index from passages with a unique ``id`` and finite vectors of the same dimension.

    All passages are indexed, but vectors are deduplicated before fitting the centroids.
    """
    distinct_df = drop_excess_duplicates(
        passages_df.selectExpr("id AS candidate_id", "vector"), [], 1
    )
    centroids = fit_centroids(distinct_df, seed)
    return CellIndex(
        passages_df.select("id", "vector", assign_cell("vector", centroids)), centroids
    )


def fit_centroids(candidates: DataFrame, seed: int) -> np.ndarray:
    """Fit cell centroids on a pinned DataFrame of ``candidate_id`` and ``vector``."""
    if not (num_candidates := candidates.count()):
        return np.empty((0, 0))
    num_cells = max(math.isqrt(num_candidates), 2)
    is_sampled = (
        random_fraction(seed, "candidate_id")
        < TRAINING_ROWS_PER_CELL * num_cells / num_candidates
    )
    sample_df = candidates.filter(is_sampled).select(
        "candidate_id", unit_vector("vector")
    )
    return np.array(
        fit_cells(sample_df.toDF("id", "vector"), num_cells, seed).clusterCenters()
    )


def assign_cell(vector: ColumnOrName, centroids: np.ndarray) -> Column:
    """Return the ``cell`` assigned to each vector, or null if there are no centroids."""
    if not len(centroids):
        return F.lit(None).cast("long").alias("cell")
    regions = Regions(centroids)

    def find_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(regions.cells_of(to_matrix(vectors)))

    return F.arrow_udf(find_cells, "bigint")(vector).alias("cell")


def _group_indices_by_value(values: np.ndarray, min_groups: int) -> list[np.ndarray]:
    end_offsets = np.cumsum(np.bincount(values, minlength=min_groups))
    return np.split(np.argsort(values, kind="stable"), end_offsets[:-1])
