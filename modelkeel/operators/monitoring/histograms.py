"""Baseline and target counts per value, bin or category.

The operators share a long-format schema, ``(feature_name, value, baseline_count, target_count)``,
so the number of scans and shuffles does not grow with the number of features.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.functions.numbers import bin_edge, equal_width_bin, is_finite
from modelkeel.operators.core.frames import stack
from modelkeel.operators.core.ordering import top_per_group
from modelkeel.workspace import pin

COUNT_COLUMNS = ("baseline_count", "target_count")
NUM_TOP_CATEGORIES = 100


def numeric_values(
    baseline: DataFrame, target: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Unpivot finite values, each with a count of 1 for its source dataset and 0 for the other."""
    numeric_cols = {name: F.col(name).try_cast("double") for name in features}
    return _union_baseline_and_target(baseline, target, numeric_cols).filter(
        is_finite("value")
    )


def category_values(
    baseline: DataFrame, target: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Unpivot non-null values as strings, counting 1 for the source dataset and 0 for the other."""
    string_cols = {name: F.col(name).cast("string") for name in features}
    return _union_baseline_and_target(baseline, target, string_cols).filter(
        "value IS NOT NULL"
    )


def sum_counts(
    values: DataFrame, keys: Sequence[str] = ("feature_name", "value")
) -> DataFrame:
    """Sum the baseline and target counts by ``keys``, which default to feature and value."""
    return values.groupBy(*keys).agg(*_summed_counts())


def numeric_histograms(values: DataFrame) -> DataFrame:
    """Count values in equal-width bins spanning both datasets, including empty bins.

    The number of bins follows Sturges' rule on the smaller sample. A constant feature gets one
    bin padded by 0.5% on each side. Features with no values in one of the datasets are omitted.
    """
    min_count = "least(sum(baseline_count), sum(target_count))"
    # The bit length of n - 1 is ceil(log2(n)) without the rounding error of a logarithm.
    sturges_bins = f"if({min_count} = 1 OR min(value) = max(value), 1, length(bin({min_count} - 1)) + 1)"
    ranges_df = pin(
        values.groupBy("feature_name")
        .agg(
            *alias_sql_exprs(
                low="min(value)",
                high="max(value)",
                bins=sturges_bins,
                smaller=min_count,
            )
        )
        .filter("smaller > 0")
    )
    low = F.col("low")
    high = F.col("high")
    num_bins = F.col("bins")
    binned_df = values.join(F.broadcast(ranges_df), "feature_name").withColumn(
        "bin_no", equal_width_bin(F.col("value"), low, high, num_bins)
    )
    margin = F.expr(
        "CASE WHEN low < high THEN 0 WHEN low = 0 THEN 0.005 ELSE 0.005 * abs(low) END"
    )
    return (
        ranges_df.withColumn("bin_no", F.expr("explode(sequence(0, bins - 1))"))
        .join(
            sum_counts(binned_df, ["feature_name", "bin_no"]),
            ["feature_name", "bin_no"],
            "left",
        )
        .select(
            "feature_name",
            "bin_no",
            (bin_edge(F.col("bin_no"), low, high, num_bins) - margin).alias(
                "lower_bound"
            ),
            (bin_edge(F.col("bin_no") + 1, low, high, num_bins) + margin).alias(
                "upper_bound"
            ),
            *(F.zeroifnull(count_col).alias(count_col) for count_col in COUNT_COLUMNS),
        )
    )


def category_status(counts: DataFrame) -> DataFrame:
    """Label each category as ``shared``, ``new`` (target only) or ``vanished`` (baseline only)."""
    return counts.selectExpr(
        "feature_name",
        "value AS category",
        """CASE WHEN baseline_count = 0 THEN 'new' WHEN target_count = 0 THEN 'vanished'
                ELSE 'shared' END AS status""",
        *COUNT_COLUMNS,
    )


def category_histograms(
    counts: DataFrame, leading: int = NUM_TOP_CATEGORIES
) -> DataFrame:
    """Return each feature's most frequent categories, grouping the rest into an ``Other`` row."""
    order_by = [F.expr("baseline_count + target_count").desc(), "value"]
    top_df = category_status(top_per_group(counts, ["feature_name"], order_by, leading))
    top_agg_df = top_df.groupBy("feature_name").agg(
        F.collect_list(F.struct("category", "status", *COUNT_COLUMNS)).alias("listed"),
        *alias_sql_exprs(
            listed_baseline="sum(baseline_count)", listed_target="sum(target_count)"
        ),
    )
    other_bucket = """named_struct('category', 'Other', 'status', 'other',
        'baseline_count', baseline_count - listed_baseline,
        'target_count', target_count - listed_target)"""
    return (
        top_agg_df.join(sum_counts(counts, ["feature_name"]), "feature_name")
        .selectExpr("feature_name", f"inline(array_append(listed, {other_bucket}))")
        .filter("baseline_count + target_count > 0")
    )


def _summed_counts() -> list[Column]:
    return [F.sum(count_col).alias(count_col) for count_col in COUNT_COLUMNS]


def _union_baseline_and_target(
    baseline: DataFrame, target: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    baseline_long = stack(
        baseline, alias_sql_exprs(baseline_count="1L", target_count="0L"), values
    )
    target_long = stack(
        target, alias_sql_exprs(baseline_count="0L", target_count="1L"), values
    )
    return baseline_long.unionByName(target_long)
