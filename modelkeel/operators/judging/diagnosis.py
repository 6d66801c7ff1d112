"""Diagnose whether poor retrieval from a search index explains low answer ratings.

Operators take *scored* ratings: ``trace_id``, ``index_id``, ``question``, ``retrieval_score``,
``metric`` and ``rating``, one row per answer and metric. An *action* is a recommendation to fix an
index.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs, fill_null
from modelkeel.functions.distributions import fisher_exact_p, normal_two_sided_tail
from modelkeel.functions.numbers import random_key
from modelkeel.operators.core.ordering import with_position
from modelkeel.operators.judging.ratings import (
    ANSWER_METRICS,
    BEST_RATING,
    RatingTargets,
    parse_retrieval_score,
    explode_ratings,
)

IS_BAD = f"rating < {RatingTargets.passing}"
IS_GOOD = f"rating = {BEST_RATING}"
IS_LOW_RETRIEVAL = f"{IS_BAD} AND retrieval_score < {RatingTargets.passing}"
IS_EXEMPLARY = f"{IS_GOOD} AND retrieval_score = {BEST_RATING}"

LOW_RETRIEVAL_CONFIDENCE = 0.9
SIGNIFICANCE = 0.05
POOR_MEAN_RETRIEVAL = 3


def scored_ratings(
    answers_df: DataFrame,
    metrics: Sequence[str] = ANSWER_METRICS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert deduplicated judged answers to scored ratings, dropping null ratings."""
    scored_df = answers_df.withColumn(
        "retrieval_score", parse_retrieval_score("replies.retrieval")
    )
    columns = ["trace_id", "index_id", "question", "retrieval_score", *keep]
    return explode_ratings(scored_df, columns, metrics).filter("rating IS NOT NULL")


def problem_cohorts(ratings_df: DataFrame, seed: int = 0) -> DataFrame:
    """Return all ``bad`` answers and a random sample of ``good`` ones, labelled in ``cohort``.

    For each metric, good answers are downsampled to at most the number of bad answers.
    """
    bad_df = ratings_df.filter(IS_BAD)
    sample_sizes_df = bad_df.groupBy("metric").agg(F.count("*").alias("wanted"))
    candidates_df = ratings_df.filter(IS_GOOD).withColumn(
        "lot", random_key(seed, "metric", "trace_id")
    )
    good_df = (
        with_position(candidates_df, ["metric"], ["lot", "trace_id"])
        .join(F.broadcast(sample_sizes_df), "metric")
        .filter("position < wanted")
        .select(*ratings_df.columns, F.lit("good").alias("cohort"))
    )
    return bad_df.withColumn("cohort", F.lit("bad")).unionByName(good_df)


def retrieval_score_counts(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``good`` and ``bad`` answers by group and retrieval ``score`` (up to five rows a group)."""
    return (
        scored_df.filter("retrieval_score IS NOT NULL")
        .groupBy(*keys, F.col("retrieval_score").alias("score"))
        .agg(*alias_sql_exprs(good=f"count_if({IS_GOOD})", bad=f"count_if({IS_BAD})"))
    )


def compare_cohorts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare the retrieval scores of good and bad answers in each group that has both.

    ``p_value`` comes from the Mann-Whitney ``u_statistic``, using the tie-corrected normal
    approximation, and is used to determine ``is_action``. ``student_t``, ``welch_t`` and
    ``fisher_p_value`` (scores below 3 versus the rest) are informational only.
    """
    group_window = Window.partitionBy(*keys)
    windowed_df = counts_df.withColumns(
        {
            "bad_through": F.sum("bad").over(group_window.orderBy("score")),
            **{
                f"{cohort}_mean": F.try_divide(
                    F.sum(F.col(cohort) * F.col("score")).over(group_window),
                    F.sum(cohort).over(group_window),
                )
                for cohort in ("good", "bad")
            },
        }
    )
    stats_df = windowed_df.groupBy(*keys, "good_mean", "bad_mean").agg(
        *alias_sql_exprs(
            g="double(sum(good))",
            b="double(sum(bad))",
            good_squares="sum(good * pow(score - good_mean, 2))",
            bad_squares="sum(bad * pow(score - bad_mean, 2))",
            good_poor=f"sum(if(score < {POOR_MEAN_RETRIEVAL}, good, 0))",
            bad_poor=f"sum(if(score < {POOR_MEAN_RETRIEVAL}, bad, 0))",
            u_statistic="sum(good * (bad_through - bad / 2))",
            ties="sum(pow(good + bad, 3))",
        )
    )
    pooled_variance = (
        "try_divide(good_squares + bad_squares, g + b - 2) * (1 / g + 1 / b)"
    )
    unpooled_variance = (
        "try_divide(good_squares, g * (g - 1)) + try_divide(bad_squares, b * (b - 1))"
    )
    u_variance = (
        "g * b * greatest(pow(g + b, 3) - ties, 0) / (12 * (g + b) * (g + b - 1))"
    )
    z_score = F.expr(f"try_divide(u_statistic - g * b / 2, sqrt({u_variance}))")
    contingency_table = (
        "good_poor",
        "bigint(g) - good_poor",
        "bad_poor",
        "bigint(b) - bad_poor",
    )
    results_df = stats_df.filter("g > 0 AND b > 0").select(
        *keys,
        *alias_sql_exprs(good_count="bigint(g)", bad_count="bigint(b)"),
        "good_mean",
        "bad_mean",
        *alias_sql_exprs(
            student_t=f"try_divide(good_mean - bad_mean, sqrt({pooled_variance}))",
            welch_t=f"try_divide(good_mean - bad_mean, sqrt({unpooled_variance}))",
        ),
        fisher_exact_p(*map(F.expr, contingency_table)).alias("fisher_p_value"),
        "u_statistic",
        fill_null(normal_two_sided_tail(z_score), 1.0).alias("p_value"),
    )
    is_action = f"""p_value < {SIGNIFICANCE} AND bad_mean < {POOR_MEAN_RETRIEVAL}
        AND u_statistic > double(good_count) * bad_count / 2"""
    return results_df.withColumn("is_action", F.expr(is_action))


def low_retrieval_actions(scored_df: DataFrame) -> DataFrame:
    """Return an action per index and metric where at least half the bad answers had poor retrieval.

    Each index's actions are deduplicated in metric order. ``kept`` is false if an action's
    low-retrieval questions have a Jaccard similarity above 0.5 with those of an earlier kept action.
    """
    valid_df = scored_df.dropna(subset=["index_id", "question", "retrieval_score"])
    action = F.struct("metric", "bad_rows", "low_rows", "good_rows")
    actions_df = (
        valid_df.groupBy("index_id", "metric")
        .agg(
            *alias_sql_exprs(
                bad_rows=f"count_if({IS_BAD})",
                low_rows=f"count_if({IS_LOW_RETRIEVAL})",
                good_rows=f"count_if({IS_EXEMPLARY})",
            )
        )
        .filter("low_rows > 0 AND 2 * low_rows >= bad_rows")
        .groupBy("index_id")
        .agg(F.sort_array(F.collect_list(action)).alias("actions"))
    )
    return (
        actions_df.join(
            _overlap_patterns(valid_df.filter(IS_LOW_RETRIEVAL)), "index_id"
        )
        .withColumn("kept_metrics", _deduplicate_metrics())
        .select("index_id", F.inline("actions"), "kept_metrics")
        .withColumn("confidence", F.lit(LOW_RETRIEVAL_CONFIDENCE))
        .withColumn("kept", F.expr("array_contains(kept_metrics, metric)"))
        .drop("kept_metrics")
    )


def topic_findings(bad_df: DataFrame, good_df: DataFrame) -> DataFrame:
    """Compare bad and good answers of the same index and metric, and return significant results.

    Bad answers are tested both per ``topic`` and overall. The overall result has a null topic.
    """
    keys = ["index_id", "metric"]
    exploded_df = bad_df.withColumn(
        "topic", F.expr("explode(array_distinct(array(topic, NULL)))")
    )
    bad_counts_df = retrieval_score_counts(exploded_df, [*keys, "topic"])
    good_counts_df = retrieval_score_counts(good_df, keys).join(
        bad_counts_df.select(*keys, "topic").distinct(), keys
    )
    counts_df = (
        bad_counts_df.unionByName(good_counts_df)
        .groupBy(*keys, "topic", "score")
        .agg(*alias_sql_exprs(good="sum(good)", bad="sum(bad)"))
    )
    significant_df = compare_cohorts(counts_df, [*keys, "topic"]).filter("is_action")
    return significant_df.selectExpr(*keys, "topic", "1 - p_value AS confidence")


def merge_findings(findings_df: DataFrame) -> DataFrame:
    """Merge findings into one action per index, ranking named topics first and then by confidence.

    A group of bad answers is named ``<metric>`` or ``<metric>/<topic>``. ``leading_groups`` lists
    the groups tied for the top rank, ``bad_groups`` all groups with a finding, and ``good_groups``
    the metrics whose good answers served as the baseline.
    """
    priority_expr = "struct(topic IS NOT NULL AS is_named, confidence) AS merit"
    finding_expr = (
        f"struct({priority_expr}, metric, topic, concat_ws('/', metric, topic) AS name)"
    )
    ranked_findings = F.sort_array(
        F.collect_list(F.expr(finding_expr)), asc=False
    ).alias("ranked")
    output_cols = alias_sql_exprs(
        metric="ranked[0].metric",
        topic="ranked[0].topic",
        confidence="ranked[0].merit.confidence",
        violated_metrics="sort_array(array_distinct(ranked.metric))",
        findings="bigint(size(ranked))",
        leading_groups="sort_array(filter(ranked, one -> one.merit = ranked[0].merit).name)",
        bad_groups="sort_array(ranked.name)",
        good_groups="sort_array(array_distinct(ranked.metric))",
    )
    return (
        findings_df.groupBy("index_id")
        .agg(ranked_findings)
        .select("index_id", *output_cols)
    )


def _overlap_patterns(low_retrieval_df: DataFrame) -> DataFrame:
    """Count each index's low-retrieval questions by their set of failed metrics, as ``patterns``.

    Five metrics give at most 31 such sets, which determine the overlap between any two actions.
    """
    return (
        low_retrieval_df.groupBy("index_id", "question")
        .agg(F.sort_array(F.collect_set("metric")).alias("metrics"))
        .groupBy("index_id", "metrics")
        .count()
        .groupBy("index_id")
        .agg(F.collect_list(F.struct("metrics", "count")).alias("patterns"))
    )


def _deduplicate_metrics() -> Column:
    """Return the metrics of ``actions`` in order, skipping near-duplicates of those already kept."""

    def build_question_count_sql(logical_op: str) -> str:
        predicate = f"array_contains(p.metrics, earlier) {logical_op} array_contains(p.metrics, next)"
        return f"aggregate(patterns, 0L, (n, p) -> n + if({predicate}, p.count, 0))"

    is_duplicate = f"exists(kept, earlier -> 2 * {build_question_count_sql('AND')} > {build_question_count_sql('OR')})"
    return F.expr(f"""aggregate(actions.metric, CAST(array() AS array<string>),
            (kept, next) -> if({is_duplicate}, kept, array_append(kept, next)))""")
