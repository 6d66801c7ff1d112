"""Spark ML k-means over ``(id, vector)`` rows, with results independent of row order.

Spark ML initializes k-means by sampling partitions. Search indexes and benchmarks must be
reproducible, so rows are first hash-partitioned by id, with a partition count based on data size.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import ColumnOrName
from modelkeel.functions.vectors import to_matrix, normalize_rows
from modelkeel.operators.core.frames import run_concurrently
from modelkeel.workspace import pin

MAX_CENTRE_VALUES = 1 << 28
"""Limit on the total centroid values sent to each executor. Exceeding it fails, never truncates."""

_TASK_VALUES = 1 << 21
_CHUNK_CELLS = 1 << 18
_FINE_CENTRES = 8
_RESTARTS = 4
_TOLERANCE = 0.1
# The block solver fails if initialization finds fewer than ``k`` distinct points.
_KMeans = partial(KMeans, solver="row")


def fit_cells(vectors: DataFrame, k: int, seed: int = 0) -> KMeansModel:
    """Fit k-means with at most ``k`` centroids. Requires ``k >= 2`` and at least one row.

    Training converges when no centroid moves more than 0.1 times the root of the total variance.
    """
    points = vectors.select("id", array_to_vector(F.col("vector")).alias("features"))
    summary = Summarizer.metrics("count", "variance").summary(F.col("features"))
    count, variances = points.select(summary).first()[0]
    if min(k, count) * len(variances) > MAX_CENTRE_VALUES:
        raise InvalidInputError(
            f"{k} centres of {len(variances)} values do not fit an executor."
        )
    num_partitions = math.ceil(count * len(variances) / _TASK_VALUES)
    partitioned_df = pin(
        points.repartition(num_partitions, "id").sortWithinPartitions("id")
    )
    tolerance = _TOLERANCE * math.sqrt(variances.toArray().sum())
    return _KMeans(k=k, seed=seed, tol=tolerance, maxIter=2**31 - 1).fit(partitioned_df)


def fit_centres(vectors: DataFrame, k: int, seed: int = 0) -> np.ndarray:
    """Fit centroids like `fit_cells`, but aim for exactly one centroid per true cluster.

    Initializing with ``k`` centroids often puts two in one cluster and none in another. To avoid
    this, over-cluster the data, then run several inexpensive restarts on the cluster means.
    """
    clusters = fit_cells(vectors, k * _FINE_CENTRES, seed).summary.predictions.groupBy(
        "prediction"
    )
    means = clusters.agg(
        Summarizer.mean(F.col("features")).alias("features"), F.count("*").alias("n")
    )
    means = pin(
        means.repartition(1).sortWithinPartitions("prediction").drop("prediction")
    )
    estimators = (
        _KMeans(k=k, seed=seed + i, weightCol="n", initSteps=4)
        for i in range(_RESTARTS)
    )
    models = run_concurrently(
        vectors.sparkSession,
        *(partial(estimator.fit, means) for estimator in estimators),
    )
    return np.array(
        min(models, key=lambda model: model.summary.trainingCost).clusterCenters()
    )


def nearest_centre(vector: ColumnOrName, centroids: np.ndarray) -> Column:
    """Return the index of the nearest centroid by Euclidean distance."""
    half_sq_norms = (centroids**2).sum(axis=1) / 2

    def find(vectors: pa.Array) -> pa.Array:
        chunks = split_into_chunks(to_matrix(vectors), len(centroids))
        return pa.array(
            np.concatenate(
                [
                    (chunk @ centroids.T - half_sq_norms).argmax(axis=1)
                    for chunk in chunks
                ]
            )
        )

    return F.arrow_udf(find, "bigint")(vector).cast("int")


def centres_by_angle(
    vectors: DataFrame, centroids: np.ndarray, margin: float
) -> DataFrame:
    """Add ``near``: ``(cell, gap)`` per centroid within ``margin`` of the top cosine similarity.

    Every centroid may qualify, so results are yielded in chunks rather than as whole batches.
    """
    unit_centroids = normalize_rows(centroids).T

    def find_nearby_centroids(chunk: np.ndarray) -> pa.Array:
        similarities = chunk @ unit_centroids
        gaps = similarities.max(axis=1, keepdims=True) - similarities
        rows, cells = np.nonzero(gaps <= margin)
        matches = pa.StructArray.from_arrays(
            [cells, gaps[rows, cells]], ["cell", "gap"]
        )
        offsets = np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, matches)

    def add_nearby_centroids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices in split_into_chunks(np.arange(len(batch)), len(centroids)):
                rows = batch.slice(indices[0], len(indices))
                yield rows.append_column(
                    "near",
                    find_nearby_centroids(normalize_rows(to_matrix(rows["vector"]))),
                )

    near_schema = StructType.fromDDL("near array<struct<cell: bigint, gap: double>>")
    return vectors.mapInArrow(
        add_nearby_centroids, StructType([*vectors.schema, *near_schema])
    )


def split_into_chunks(points: np.ndarray, num_centroids: int) -> list[np.ndarray]:
    """Split points into chunks to limit memory usage when comparing them with many centroids."""
    chunk_size = max(_CHUNK_CELLS // num_centroids, 1)
    return np.split(points, range(chunk_size, len(points), chunk_size))
