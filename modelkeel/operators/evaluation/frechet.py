"""Frechet distance between sets of feature vectors (Heusel et al. 2017)."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import collect_in_order, make_row_udf
from modelkeel.workspace import pin


def frechet_distances(
    vectors: DataFrame, group_col: str, reference_group: str
) -> DataFrame:
    """Compute each group's squared distance from ``reference_group``, with both vector counts.

    The distance is null if either group has fewer than two vectors. Only second-moment matrices
    are shuffled, not the vectors themselves.
    """
    partial_moments = vectors.select(
        F.col(group_col).alias("name"), "vector"
    ).mapInPandas(_compute_moments, "name string, moments array<double>")
    group_moments = pin(
        partial_moments.select("name", F.posexplode("moments").alias("cell", "value"))
        .groupBy("name", "cell")
        .agg(F.sum("value").alias("value"))
        .groupBy("name")
        .agg(collect_in_order("value", "cell").alias("moments"))
    )
    reference_row = group_moments.where(F.col("name") == reference_group).first()
    reference_moments = reference_row.moments if reference_row else [0.0]
    distance_udf = make_row_udf(
        lambda moments: _squared_frechet_distance(reference_moments, moments), "double"
    )
    return group_moments.where(F.col("name") != reference_group).select(
        F.col("name").alias(group_col),
        F.lit(reference_moments[0]).cast("bigint").alias("real_count"),
        F.expr("bigint(moments[0]) AS generated_count"),
        distance_udf("moments").alias("distance"),
    )


def _compute_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the flattened Gram matrix of ``(1, vector)`` for each batch and group.

    The matrix holds the count, sums and cross products.
    """
    for batch in batches:
        rows = []
        for name, vectors in batch.groupby("name")["vector"]:
            augmented = np.column_stack(
                [np.ones(len(vectors)), np.stack(vectors.to_numpy())]
            )
            rows.append((name, (augmented.T @ augmented).ravel()))
        yield pd.DataFrame(rows, columns=["name", "moments"])


def _squared_frechet_distance(
    moments_a: list[float], moments_b: list[float]
) -> float | None:
    if min(moments_a[0], moments_b[0]) < 2:
        return None
    (mean_a, factor_a), (mean_b, factor_b) = _mean_and_covariance_factor(
        moments_a
    ), _mean_and_covariance_factor(moments_b)
    # These singular values are the square roots of the eigenvalues of the covariances' product.
    trace_sqrt_product = np.linalg.norm(factor_a.T @ factor_b, "nuc")
    sum_of_squares = (
        ((mean_a - mean_b) ** 2).sum() + (factor_a**2).sum() + (factor_b**2).sum()
    )
    return max(float(sum_of_squares - 2 * trace_sqrt_product), 0.0)


def _mean_and_covariance_factor(moments: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and a matrix R such that ``R @ R.T`` is the sample covariance."""
    gram = np.reshape(moments, (math.isqrt(len(moments)), -1))
    count, mean = gram[0, 0], gram[0, 1:] / gram[0, 0]
    eigenvalues, eigenvectors = np.linalg.eigh(
        (gram[1:, 1:] - count * np.outer(mean, mean)) / (count - 1)
    )
    return mean, eigenvectors * np.sqrt(np.maximum(eigenvalues, 0))
