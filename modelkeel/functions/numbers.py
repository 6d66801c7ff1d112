"""Numeric expressions that safely handle nulls, NaN, infinities and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import ColumnOrName, as_column, fill_null


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Cast a value to double, replacing NaN and infinities with null."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) < math.inf, number)


def correlation(x: str, y: str) -> Column:
    """Compute Pearson correlation; null for constant input, where ``corr`` fails in ANSI mode."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def equal_width_bin(
    value: Column, low: Column, high: Column, bins: Column | int
) -> Column:
    """Return the 0-based bin of a value in ``[low, high]``. The last bin includes ``high``."""
    bin_index = fill_null(F.floor(F.try_divide((value - low) * bins, high - low)), 0)
    return F.least(bin_index, F.lit(bins) - 1).cast("int")


def bin_edge(
    edge_index: Column, low: Column, high: Column, bins: Column | int
) -> Column:
    """Return the lower bound of bin ``edge_index``, which is the previous bin's upper bound."""
    return F.when(edge_index == bins, high).otherwise(
        low + (high - low) * edge_index / bins
    )


def quantile_of_sorted(sorted_col: str, quantile: float) -> Column:
    """Return the linearly interpolated quantile of an ascending array, or null if it is empty."""
    if not 0 <= quantile <= 1:
        raise InvalidInputError(
            f"A quantile lies between 0 and 1; {quantile} does not."
        )
    rank = f"double({quantile}) * (array_size({sorted_col}) - 1)"
    lower, upper = (
        f"get({sorted_col}, int({round_fn}({rank})))" for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))")


def random_key(seed: int, *key_cols: ColumnOrName) -> Column:
    """Hash the seed and key columns into a deterministic pseudorandom 64-bit integer.

    Unlike ``rand``, the result is unaffected by row order, partitioning and task retries.
    """
    return F.xxhash64(F.xxhash64(F.lit(seed), *key_cols))


def random_fraction(seed: int, *key_cols: ColumnOrName) -> Column:
    """Map `random_key` to a uniformly distributed value in ``[0, 1)``."""
    return F.shiftrightunsigned(random_key(seed, *key_cols), 11) / float(1 << 53)
