"""Distances from one baseline to many target groups, without replicating the baseline per group.

Cost is linear in the combined baseline and target size, regardless of the number of groups. Inputs
are value counts, ``(feature_name, value, count)``, plus the ``by`` columns for the target. Results
have one row per group and feature, including the row count on each side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.operators.core.frames import union_all
from modelkeel.operators.core.joins import join_per_key
from modelkeel.operators.core.ordering import running_sums
from modelkeel.operators.monitoring.distances import JENSEN_SHANNON_TERM, MIN_STDDEV
from modelkeel.workspace import pin


def js_by_group(baseline: DataFrame, target: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the Jensen-Shannon ``js_distance``; null for a feature with no baseline values."""
    target = target.select(
        F.struct(*by).alias("cohort"), "feature_name", "value", "count"
    )
    target_counts_df = target.groupBy("cohort", "feature_name").agg(
        F.sum("count").alias("target_count")
    )
    baseline_counts_df = baseline.groupBy("feature_name").agg(
        F.sum("count").alias("baseline_count")
    )
    probabilities_df = (
        join_per_key(target, target_counts_df, ["cohort", "feature_name"])
        .join(
            baseline.withColumnRenamed("count", "b"), ["feature_name", "value"], "left"
        )
        .join(F.broadcast(baseline_counts_df), "feature_name", "left")
        .select(
            "*",
            *alias_sql_exprs(
                p="zeroifnull(b) / baseline_count", q="count / target_count"
            ),
        )
    )
    # Each category missing from a group adds half its baseline probability, so one term covers all.
    missing_term_sql = "(1 - sum(zeroifnull(b)) / baseline_count) / 2"
    distance_sql = (
        f"sqrt(abs(sum({JENSEN_SHANNON_TERM}) + {missing_term_sql})) AS js_distance"
    )
    keys = ["feature_name", "baseline_count", "target_count"]
    distances_df = probabilities_df.groupBy("cohort", *keys).agg(F.expr(distance_sql))
    return distances_df.select("cohort.*", *keys, "js_distance")


def wasserstein_by_group(
    baseline: DataFrame, target: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the exact ``wasserstein`` distance, in baseline sample standard deviations.

    The distance is the cost of transporting each target value to the baseline values at the same
    quantiles. Let M(r) be the sum of the r smallest baseline values. The cost then requires M only
    at the value itself and at the ranks where the two CDFs cross.
    """
    baseline, target = _shift_by_baseline_min(baseline, target)
    combined_df = union_all(
        [
            baseline.selectExpr(
                "feature_name", "value", "count AS b", "count * value AS mass"
            ),
            target.select(
                "feature_name",
                "value",
                F.struct(*by).alias("cohort"),
                *alias_sql_exprs(t="count", b="0L", mass="0D"),
            ),
        ]
    )
    cumulative_df = pin(
        running_sums(combined_df, ["feature_name"], ["value", "cohort"], ["b", "mass"])
    )
    baseline_cumulative_df = cumulative_df.filter("b > 0")
    costs_df = pin(_transport_costs(cumulative_df.filter("t > 0 AND b_total > 0")))
    crossing_costs_df = _mass_at_ranks(
        baseline_cumulative_df, costs_df.filter("weight != 0")
    )
    total_costs_df = (
        union_all([costs_df, crossing_costs_df])
        .groupBy("feature_name", "cohort")
        .agg(*alias_sql_exprs(cost="greatest(sum(cost), 0)", target_count="sum(t)"))
    )
    baseline_stats_df = baseline_cumulative_df.groupBy("feature_name").agg(
        *alias_sql_exprs(
            baseline_count="sum(b)",
            variance="try_divide(sum(b * pow(value - mass_total / b_total, 2)), sum(b) - 1)",
        )
    )
    return total_costs_df.join(
        F.broadcast(baseline_stats_df), "feature_name"
    ).selectExpr(
        "cohort.*",
        "feature_name",
        "baseline_count",
        "target_count",
        f"cost / baseline_count / greatest(sqrt(variance), {MIN_STDDEV}) AS wasserstein",
    )


def _shift_by_baseline_min(baseline: DataFrame, target: DataFrame) -> list[DataFrame]:
    """Subtract the baseline minimum from both sides to avoid catastrophic cancellation in sums."""
    minimums_df = F.broadcast(
        baseline.groupBy("feature_name").agg(F.min("value").alias("origin"))
    )
    return [
        df.join(minimums_df, "feature_name").withColumn(
            "value", F.expr("value - origin")
        )
        for df in (baseline, target)
    ]


def _transport_costs(values_df: DataFrame) -> DataFrame:
    """Decompose each group's transport cost into a known ``cost`` plus ``weight * M(rank)`` terms.

    Each target value is matched to the baseline ranks from ``first`` to ``last``, whose values are
    all larger, all smaller, or mixed. The M terms cancel between adjacent values transported in the
    same direction, leaving terms only where the CDFs cross.
    """
    projected_df = values_df.select(
        "feature_name", "cohort", "value", "t", "b_through", "b_total", "mass_through"
    )
    ranked_df = running_sums(
        projected_df, ["feature_name", "cohort"], ["value"], ["t"]
    ).select(
        "*",
        F.expr("(t_through - t) / t_total * b_total AS first"),
        F.expr("t_through / t_total * b_total AS last"),
    )
    known_cost_sql = """CASE WHEN b_through <= first THEN value * (first - last)
        WHEN b_through >= last THEN value * (last - first)
        ELSE value * (2 * b_through - first - last) - 2 * mass_through END"""
    terms_sql = f"""stack(3,
        double(NULL), 0, {known_cost_sql}, t,
        first, if(b_through <= first, -1, 1), 0D, 0L,
        last, if(b_through >= last, -1, 1), 0D, 0L) AS (rank, weight, cost, t)"""
    return (
        ranked_df.selectExpr("feature_name", "cohort", "b_total", terms_sql)
        .groupBy("feature_name", "cohort", "b_total", "rank")
        .agg(*alias_sql_exprs(weight="sum(weight)", cost="sum(cost)", t="sum(t)"))
        .filter("weight != 0 OR rank IS NULL")
    )


def _mass_at_ranks(baseline_cumulative_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Evaluate ``weight * M(rank)`` using the baseline value whose rank range contains the rank.

    The range join is implemented as an equi-join. Each range is assigned to the one or two buckets
    it overlaps, using the smallest power of 16 above its length as the bucket width. Each rank then
    probes its bucket at every width.
    """
    ranges_df = baseline_cumulative_df.selectExpr(
        "feature_name",
        "value",
        "b_through - b AS start",
        "b_through AS stop",
        "mass_through - mass AS mass_before",
        "4 * length(hex(b)) AS bits",
    ).withColumn(
        "bucket", F.expr("explode(sequence(start >> bits, (stop - 1) >> bits))")
    )
    probes_df = terms_df.selectExpr(
        "* EXCEPT (cost, t)",
        "least(floor(rank), b_total - 1) AS at",
        "explode(sequence(4, 4 * length(hex(b_total)), 4)) AS bits",
    ).withColumn("bucket", F.expr("at >> bits"))
    cost_sql = "weight * (mass_before + (rank - start) * value) AS cost"
    matched_df = probes_df.join(ranges_df, ["feature_name", "bits", "bucket"])
    return matched_df.filter("at >= start AND at < stop").selectExpr(
        "feature_name", "cohort", cost_sql
    )
