"""Embedding vectors, as array columns and as matrices inside a task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from modelkeel.functions.columns import ColumnOrName, let


def is_valid_vector(vector: ColumnOrName, dimensions: int) -> Column:
    """Whether a vector has ``dimensions`` finite values that are not all zero."""
    magnitude = F.greatest(F.array_max(vector), -F.array_min(vector))
    # Searching an array gives null, not false, if an element is null; so this rules those out too.
    has_only_numbers = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    is_measurable = (magnitude > 0) & (magnitude < math.inf)
    return (F.size(vector) == dimensions) & has_only_numbers & is_measurable


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """The dot product, in doubles."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def cosine(left: ColumnOrName, right: ColumnOrName) -> Column:
    """The cosine of the angle between two vectors; null if one is zero."""
    return F.try_divide(
        dot(left, right), F.sqrt(dot(left, left)) * F.sqrt(dot(right, right))
    )


def unit_vector(vector: ColumnOrName) -> Column:
    """The vector scaled to length 1, in doubles; a zero vector stays zero."""
    length = F.greatest(F.sqrt(dot(vector, vector)), F.lit(math.ulp(0)))
    return let(length, lambda bound: F.transform(vector, lambda value: value / bound))


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """A non-empty batch of equally long vectors as the rows of a matrix of doubles."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """The matrix with each row scaled to length 1; a zero row stays zero."""
    lengths = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(lengths > 0, lengths, 1.0)
