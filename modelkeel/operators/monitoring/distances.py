"""Distances and statistical tests between two distributions, computed from value counts.

Inputs use the `histograms` schema, with one row per group and value. Related metrics are returned
together; Spark prunes the columns that the caller does not use.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.functions.distributions import chi_squared_tail, kolmogorov_tail
from modelkeel.operators.core.joins import join_per_key
from modelkeel.operators.core.ordering import running_sums
from modelkeel.operators.monitoring.histograms import COUNT_COLUMNS

MIN_STDDEV = 0.001
"""Lower bound on the baseline standard deviation used to normalize the Wasserstein distance."""

JENSEN_SHANNON_TERM = """(if(p > 0, p * log2(2 * p / (p + q)), 0)
    + if(q > 0, q * log2(2 * q / (p + q)), 0)) / 2"""
"""SQL for one bucket's contribution to the base-2 divergence, given proportions ``p`` and ``q``."""


def ecdf_distances(
    counts: DataFrame, keys: Sequence[str] = ("feature_name",)
) -> DataFrame:
    """Compute exact distances between the baseline and target empirical CDFs of numeric values.

    Returns one row per group present in both datasets, with both counts, ``wasserstein``
    (normalized by the baseline's sample standard deviation), ``ks_statistic`` and its asymptotic
    ``ks_p_value``.
    """
    weighted_df = counts.selectExpr(
        "*",
        "baseline_count AS b",
        "target_count AS t",
        "baseline_count * value AS mass",
    )
    cumulative_df = running_sums(weighted_df, keys, ["value"], ["b", "t", "mass"])
    cdf_diff = "abs(b_through / b_total - t_through / t_total)"
    prev_cdf_diff = "abs((b_through - b) / b_total - (t_through - t) / t_total)"
    stats_df = (
        cumulative_df.filter("b_total > 0 AND t_total > 0")
        # Center to avoid catastrophic cancellation when summing large values such as epoch times.
        .withColumn("centred", F.expr("value - mass_total / b_total"))
        .groupBy(*keys)
        .agg(
            *alias_sql_exprs(
                b="sum(b)",
                t="sum(t)",
                # Summation by parts of cdf_diff * (next value - value) avoids a lead() window.
                area=f"greatest(sum(centred * ({prev_cdf_diff} - {cdf_diff})), 0)",
                squares="abs(sum(b * centred * centred) - pow(sum(b * centred), 2) / sum(b))",
                ks_statistic=f"max({cdf_diff})",
            )
        )
    )
    stddev = f"greatest(sqrt(try_divide(squares, b - 1)), {MIN_STDDEV})"
    return stats_df.select(
        *keys,
        *alias_sql_exprs(
            baseline_count="b", target_count="t", wasserstein=f"area / {stddev}"
        ),
        "ks_statistic",
        kolmogorov_tail(F.expr("ks_statistic * sqrt(b / (b + t) * t)")).alias(
            "ks_p_value"
        ),
    )


def categorical_distances(
    counts: DataFrame, keys: Sequence[str] = ("feature_name",)
) -> DataFrame:
    """Compute distances between the baseline and target proportions of categories or bins.

    Returns one row per group present in both datasets, with both counts, ``buckets``, the
    Jensen-Shannon ``js_distance``, the population stability index ``psi`` (add-one smoothed), and
    ``chi_squared`` with ``chi_squared_p_value`` for the target's goodness of fit to the baseline.
    If a bucket is missing from the baseline, ``chi_squared`` is null and its p-value is 0.
    """
    totals_df = counts.groupBy(*keys).agg(
        *alias_sql_exprs(
            b="sum(baseline_count)", t="sum(target_count)", buckets="count(*)"
        )
    )
    totals_df = totals_df.filter("b > 0 AND t > 0")
    if list(keys) == ["feature_name"]:
        totals_df = F.broadcast(totals_df)
    proportions_df = join_per_key(counts, totals_df, keys).select(
        "*",
        *alias_sql_exprs(
            p="baseline_count / b",
            q="target_count / t",
            smooth_p="(baseline_count + 1) / (b + buckets)",
            smooth_q="(target_count + 1) / (t + buckets)",
        ),
    )
    stats_df = proportions_df.groupBy(*keys).agg(
        *alias_sql_exprs(
            baseline_count="max(b)",
            target_count="max(t)",
            buckets="count(*)",
            js_distance=f"sqrt(greatest(sum({JENSEN_SHANNON_TERM}), 0))",
            psi="sum((smooth_q - smooth_p) * ln(smooth_q / smooth_p))",
            chi_squared="""CASE WHEN min(p) > 0 AND count(*) > 1
                THEN sum(try_divide(t * pow(q - p, 2), p)) END""",
        )
    )
    p_value = chi_squared_tail("chi_squared", F.col("buckets") - 1)
    return stats_df.withColumn(
        "chi_squared_p_value", F.when(F.col("buckets") > 1, F.zeroifnull(p_value))
    )


def approx_distances(values: DataFrame, num_quantiles: int = 250) -> DataFrame:
    """Estimate ``ks_statistic`` and both medians in one pass, using mergeable quantile sketches.

    ``values`` must be unaggregated, as returned by `histograms.numeric_values`; only the sketches
    are shuffled. The error is at most ``1.4 / num_quantiles`` for the statistic and
    ``0.2 / num_quantiles`` for the rank of each median.
    """
    probabilities = ", ".join(
        f"{(i + 0.5) / num_quantiles}D" for i in range(num_quantiles)
    )
    quantiles = (
        f"percentile_approx(value, array(0.5D, {probabilities}), {num_quantiles * 40})"
    )
    sketches_df = values.groupBy("feature_name", *COUNT_COLUMNS).agg(
        *alias_sql_exprs(n="count(*)", cuts=quantiles)
    )
    pivoted_df = sketches_df.groupBy("feature_name").agg(
        *alias_sql_exprs(
            baseline_count="sum(n * baseline_count)",
            target_count="sum(n * target_count)",
            ours="max(if(baseline_count = 1, cuts, NULL))",
            theirs="max(if(target_count = 1, cuts, NULL))",
        )
    )
    baseline_quantiles, target_quantiles = (
        f"slice({name}, 2, {num_quantiles})" for name in ("ours", "theirs")
    )
    rank_diff = f"abs(size(filter({baseline_quantiles}, v -> v <= cut)) - size(filter({target_quantiles}, v -> v <= cut)))"
    return pivoted_df.filter("baseline_count > 0 AND target_count > 0").selectExpr(
        "feature_name",
        *COUNT_COLUMNS,
        f"array_max(transform(array_union(ours, theirs), cut -> {rank_diff})) / {num_quantiles} AS ks_statistic",
        "ours[0] AS baseline_median",
        "theirs[0] AS target_median",
    )
