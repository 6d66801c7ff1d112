"""Request, parse and aggregate 1-to-5 ratings from a judge model.

Ratings are in long format: an answer's columns, ``metric`` and ``rating`` (null if unrated).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import (
    ColumnOrName,
    all_of,
    alias_sql_exprs,
    make_model_udf,
)
from modelkeel.operators.core.frames import stack
from modelkeel.operators.core.guards import require_columns

# The input columns the judge needs for each metric.
JUDGE_INPUTS = {
    "groundedness": ("answer", "context"),
    "relevance": ("question", "answer", "context"),
    "fluency": ("question", "answer"),
    "coherence": ("question", "answer"),
    "similarity": ("question", "answer", "ground_truth"),
    "retrieval": ("question", "context"),
}
ANSWER_METRICS = tuple(metric for metric in JUDGE_INPUTS if metric != "retrieval")
BEST_RATING = 5

# Content-safety scores range from 0 to 7, with two scores per band.
SEVERITY_BANDS = ("very_low", "low", "medium", "high")

Judge = Callable[[str, dict], str | None]
"""Given a metric and a row's `JUDGE_INPUTS` by name, returns the judge model's raw reply."""


@dataclass(frozen=True)
class RatingTargets:
    """The minimum passing rating, and the minimum acceptable pass rate and mean rating."""

    passing: int = 4
    pass_rate: float = 0.7
    average: float = 4.0


def parse_rating(reply: ColumnOrName) -> Column:
    """Parse the first run of digits in a judge's reply, returning null unless it is 1 to 5."""
    return F.regexp_extract(reply, "^[^0-9]*+0*+([1-5])(?![0-9])", 1).try_cast("int")


def parse_retrieval_score(reply: ColumnOrName) -> Column:
    """Parse the rating after the last ``# Result`` heading; earlier reasoning may contain numbers."""
    return parse_rating(F.substring_index(reply, "# Result", -1))


def require_judge_inputs(answers: DataFrame, metrics: Sequence[str]) -> list[str]:
    """Return the columns the metrics require, raising on an unknown metric or a missing column."""
    if unknown_metrics := [metric for metric in metrics if metric not in JUDGE_INPUTS]:
        raise InvalidInputError(f"Unknown metrics: {', '.join(unknown_metrics)}.")
    required_cols = sorted(
        {column for metric in metrics for column in JUDGE_INPUTS[metric]}
    )
    require_columns(answers, required_cols, "the answers to judge")
    return required_cols


def ask_judge(
    answers: DataFrame, judge: Judge, metrics: Sequence[str], threads: int = 1
) -> DataFrame:
    """Add ``replies``, a struct of the judge's raw reply for each metric."""

    def get_replies(row: dict) -> tuple[str | None, ...]:
        return tuple(
            judge(m, {name: row[name] for name in JUDGE_INPUTS[m]}) for m in metrics
        )

    inputs = F.struct(*require_judge_inputs(answers, metrics))
    judge_udf = make_model_udf(
        get_replies, ", ".join(f"{metric} string" for metric in metrics), threads
    )
    return answers.withColumn("replies", judge_udf(inputs))


def has_missing_reply(metrics: Sequence[str]) -> Column:
    """Return whether the judge's reply is null for any metric, for example due to an outage."""
    return ~all_of(F.isnotnull(f"replies.{metric}") for metric in metrics)


def explode_ratings(
    answers: DataFrame,
    passthrough_cols: Sequence[ColumnOrName],
    metrics: Sequence[str] = ANSWER_METRICS,
) -> DataFrame:
    """Parse the raw ``replies`` struct and unpivot it to one row per answer and metric."""
    require_columns(answers, ["replies"], "the judged answers")
    require_columns(answers.select("replies.*"), metrics, "the judge's replies")
    rating_cols = {metric: parse_rating(f"replies.{metric}") for metric in metrics}
    return stack(answers, passthrough_cols, rating_cols, "metric", "rating")


def rating_summary(
    ratings_df: DataFrame,
    group_cols: Sequence[str] = ("metric",),
    targets: RatingTargets = RatingTargets(),
) -> DataFrame:
    """Compute each group's rating histogram, pass rate, mean and violations of the targets."""
    histogram = ", ".join(f"count_if(rating = {n})" for n in range(1, BEST_RATING + 1))
    summary_df = ratings_df.groupBy(*group_cols).agg(
        *alias_sql_exprs(
            answers="count(*)",
            rated="count(rating)",
            rating_counts=f"array({histogram})",
            pass_rate=f"try_divide(count_if(rating >= {targets.passing}), count(rating))",
            average_score="avg(rating)",
            violations=f"count_if(rating < {targets.passing})",
        )
    )
    return summary_df.withColumn(
        "breached", F.expr(f"(pass_rate < {targets.pass_rate}) IS TRUE")
    )


def breached_metrics(
    ratings_df: DataFrame, targets: RatingTargets = RatingTargets()
) -> list[str]:
    """Return the metrics whose pass rate is below the target."""
    breached_df = (
        rating_summary(ratings_df, targets=targets).filter("breached").select("metric")
    )
    return sorted(row.metric for row in breached_df.collect())


def severity_summary(
    scored_df: DataFrame, harm_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the answers in each severity band, per group and field of the ``harm_col`` struct."""
    harm_fields = {
        name: f"{harm_col}.{name}" for name in scored_df.schema[harm_col].dataType.names
    }
    band_counts = {
        band: f"count_if(severity DIV 2 = {i})" for i, band in enumerate(SEVERITY_BANDS)
    }
    counts_df = (
        stack(scored_df, group_cols, harm_fields, "harm_type", "severity")
        .filter("severity BETWEEN 0 AND 7")
        .groupBy(*group_cols, "harm_type")
        .agg(*alias_sql_exprs(scores="count(*)", **band_counts))
    )
    band_cols = {band: band for band in SEVERITY_BANDS}
    unpivoted_df = stack(
        counts_df, [*group_cols, "harm_type", "scores"], band_cols, "band", "answers"
    )
    return unpivoted_df.withColumn("share", F.expr("answers / scores")).drop("scores")
