"""Tail probabilities of test statistics, computed on aggregated data with one row per test."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelkeel.functions.columns import ColumnOrName, make_row_udf

MIN_P_VALUE = 1e-12
"""P-values below this threshold are reported as 0."""


def kolmogorov_tail(x: Column) -> Column:
    """Compute the two-sided asymptotic p-value of a scaled Kolmogorov-Smirnov statistic."""
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(100)),
        F.lit(0.0),
        lambda acc, j: acc + F.pow(-1.0, j - 1) * F.exp(-2.0 * F.pow(j * x, 2)),
    )
    # The series converges slowly near zero, where the p-value is 1 to within rounding error.
    return _clamp_p_value(F.when(x < 0.15, 1.0).otherwise(2 * series))


def chi_squared_tail(statistic: ColumnOrName, freedom: ColumnOrName) -> Column:
    """Compute the chi-squared upper-tail probability for integer degrees of freedom."""
    return _clamp_p_value(make_row_udf(_chi_squared_tail, "double")(statistic, freedom))


def normal_two_sided_tail(z: ColumnOrName) -> Column:
    """Compute the two-sided p-value of ``z`` under the standard normal distribution."""
    return _clamp_p_value(make_row_udf(_normal_two_sided_tail, "double")(z))


def fisher_exact_p(
    a: ColumnOrName, b: ColumnOrName, c: ColumnOrName, d: ColumnOrName
) -> Column:
    """Compute the two-sided p-value of Fisher's exact test on the table ``[[a, b], [c, d]]``."""
    return _clamp_p_value(make_row_udf(_fisher_exact_p, "double")(a, b, c, d))


def _clamp_p_value(p: Column) -> Column:
    return F.when(p < MIN_P_VALUE, 0.0).when(p > 1, 1.0).otherwise(p)


def _normal_two_sided_tail(z: float | None) -> float | None:
    return None if z is None else math.erfc(abs(z) / math.sqrt(2))


def _range_around_mode(mode: float, lower: int, upper: int) -> range:
    """Return the range of counts around the mode outside which probabilities are negligible."""
    radius = 40 + 10 * math.sqrt(max(mode, 0))
    return range(max(lower, int(mode - radius)), min(upper, int(mode + radius)) + 1)


def _chi_squared_tail(statistic: float | None, freedom: int | None) -> float | None:
    """Compute the upper tail as a finite Poisson-like series, valid for integer degrees of freedom."""
    if statistic is None or not freedom:
        return None
    if statistic <= 0:
        return 1.0
    x, (num_terms, is_odd) = statistic / 2, divmod(freedom, 2)
    powers = (
        j + is_odd / 2 for j in _range_around_mode(min(x, num_terms), 0, num_terms - 1)
    )
    series = sum(
        math.exp(power * math.log(x) - x - math.lgamma(power + 1)) for power in powers
    )
    return series + (math.erfc(math.sqrt(x)) if is_odd else 0.0)


def _fisher_exact_p(a: int, b: int, c: int, d: int) -> float:
    """Sum the probabilities of tables with the same margins that are no more likely than observed."""

    def log_weight(top_left: int) -> float:
        shift = top_left - a
        return -sum(
            math.lgamma(cell + 1)
            for cell in (top_left, b - shift, c - shift, d + shift)
        )

    expected = (a + b) * (a + c) / max(a + b + c + d, 1)
    log_weights = [
        log_weight(top_left)
        for top_left in _range_around_mode(expected, max(0, a - d), a + min(b, c))
    ]
    max_log_weight = max(log_weights)
    threshold = log_weight(a) + 1e-7
    tail_weight = sum(
        math.exp(log_w - max_log_weight) for log_w in log_weights if log_w <= threshold
    )
    return tail_weight / sum(math.exp(log_w - max_log_weight) for log_w in log_weights)
