"""Sum fixed-size matrices over a DataFrame, as the distributed step of model fitting."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_matrices(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``summarize`` to each record batch and return the sum of the resulting matrices.

    Each partition computes a partial sum and a shuffle combines them element-wise, so only one
    matrix of ``shape`` is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (summarize(batch) for batch in batches), np.zeros(shape)
        ).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sum[nonzero_indices]}
        )

    sums = (
        df.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    matrix = np.zeros(shape)
    matrix.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return matrix
