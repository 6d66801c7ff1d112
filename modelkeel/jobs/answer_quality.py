"""Jobs that monitor generated answer quality and attribute failures to search indexes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs, lookup, fill_null
from modelkeel.functions.text import has_text
from modelkeel.jobs.indexing import EMBEDDING_BATCH
from modelkeel.operators.core.frames import run_concurrently, stack, union_all
from modelkeel.operators.core.joins import join_per_key
from modelkeel.operators.core.ordering import top_per_group
from modelkeel.operators.ingestion import spans
from modelkeel.operators.ingestion.span_trees import find_tree_members
from modelkeel.operators.judging import diagnosis, ratings
from modelkeel.operators.judging.meanings import NO_TOPIC_NO, with_semantic_topics
from modelkeel.operators.judging.ratings import ANSWER_METRICS, Judge, RatingTargets
from modelkeel.operators.judging.topics import NO_TOPIC, with_topics
from modelkeel.operators.monitoring.thresholds import (
    AVERAGE_SCORE,
    PASS_RATE,
    with_breaches,
)
from modelkeel.operators.retrieval.chunks import Embedder, embedding_of
from modelkeel.sources.journal import run_with_journal
from modelkeel.sources.records import write_records
from modelkeel.sources.reports import publish_signal
from modelkeel.sources.tables import store, write_jsonl, write_table
from modelkeel.workspace import pin

GOOD_EXAMPLES = 20
UNRATED = -1
VIOLATION_COUNT_METRIC = "ViolationCount"


def judge_answers(
    answers: DataFrame,
    output: str,
    judge: Judge,
    metrics: Sequence[str],
    threads: int = 1,
) -> DataFrame:
    """Add the judge's ``replies``, journaled in ``judged`` so reruns request only missing ones."""
    run_judge = partial(
        ratings.ask_judge, judge=judge, metrics=metrics, threads=threads
    )
    return run_with_journal(
        answers, run_judge, f"{output}/judged", redo=ratings.has_missing_reply(metrics)
    )


def judge_traces(
    raw_spans: DataFrame,
    output: str,
    judge: Judge,
    metrics: Sequence[str],
    threads: int = 1,
) -> DataFrame:
    """Judge traced answers and their retrievals, producing the input for the index action jobs.

    Returns one row per answer and index searched by a descendant span. The retrieval reply comes
    from the highest-scoring retrieval, so an index is flagged only if all of them scored poorly.
    """
    valid_spans = spans.valid_spans(raw_spans)
    run_judge = partial(judge_answers, judge=judge, threads=threads)
    parent_links = spans.distinct_spans(
        valid_spans, "parent_id", "start_time", "end_time"
    )
    tree_members, answers, retrievals = run_concurrently(
        raw_spans.sparkSession,
        lambda: find_tree_members(pin(parent_links), ["trace_id"]),
        partial(
            run_judge,
            spans.extract_answer_judge_inputs(valid_spans),
            f"{output}/answers",
            metrics=metrics,
        ),
        partial(
            run_judge,
            spans.extract_retrieval_judge_inputs(valid_spans),
            f"{output}/lookups",
            metrics=["retrieval"],
        ),
    )
    best_reply = F.max_by(
        "replies.retrieval", ratings.parse_retrieval_score("replies.retrieval")
    )
    best_retrievals = (
        retrievals.join(tree_members, spans.SPAN_KEY)
        .groupBy("trace_id", F.col("root_id").alias("span_id"), "index_id")
        .agg(best_reply.alias("retrieval"))
    )
    replies = F.col("replies").withField("retrieval", F.col("retrieval"))
    return (
        answers.join(best_retrievals, spans.SPAN_KEY)
        .withColumn("replies", replies)
        .drop("retrieval")
    )


def monitor_answer_quality(
    judged_answers: DataFrame,
    output: str,
    metrics: Sequence[str] = ANSWER_METRICS,
    targets: RatingTargets = RatingTargets(),
    period: str | None = None,
) -> DataFrame:
    """Summarize distinct judged answers by metric and, optionally, by the ``period`` column.

    Writes per-answer ``ratings``, per-metric ``violations``, a report and alerts. A metric with no
    ratings gets an average of 0, so a broken judge also triggers an alert.
    """
    group_cols = [period] if period else []
    output_cols = [
        "trace_id",
        *group_cols,
        *ratings.require_judge_inputs(judged_answers, metrics),
    ]
    rated_answers = ratings.explode_ratings(judged_answers, output_cols, metrics)

    def publish_summary() -> DataFrame:
        summary = ratings.rating_summary(
            rated_answers, ["metric", *group_cols], targets
        )
        summary = store(summary, f"{output}/metrics/answer_quality")
        signal = _to_metric_rows(summary, group_cols, targets)
        publish_signal(signal, output, "answer_quality", "metric", period)
        return summary

    all_ratings = rated_answers.select(
        "trace_id", "metric", fill_null("rating", UNRATED).alias("rating")
    )
    violations = rated_answers.filter(F.col("rating") < targets.passing)
    summary, *_ = run_concurrently(
        judged_answers.sparkSession,
        publish_summary,
        partial(write_table, all_ratings, f"{output}/ratings"),
        partial(write_jsonl, violations, f"{output}/violations", ["metric"]),
    )
    return summary


def detect_index_actions(
    judged_answers: DataFrame, output: str, metrics: Sequence[str] = ANSWER_METRICS
) -> DataFrame:
    """Attribute metric breaches to indexes with a heuristic and write the actions marked ``kept``.

    ``summary`` has one line per action, and ``actions`` has a folder of its supporting answers.
    """
    breached_ratings = _breached_ratings(judged_answers, metrics).dropna(
        subset="question"
    )
    actions = pin(diagnosis.low_retrieval_actions(breached_ratings))
    selected_actions = actions.filter("kept").drop("kept")
    keys = ["index_id", "metric"]
    good_examples = top_per_group(
        breached_ratings.filter(diagnosis.IS_EXEMPLARY),
        keys,
        ["trace_id"],
        GOOD_EXAMPLES,
    )
    evidence = pin(
        selected_actions.join(
            _union_labelled_evidence(
                breached_ratings.filter(diagnosis.IS_LOW_RETRIEVAL),
                good_examples.drop("place"),
            ),
            keys,
        )
    )
    run_concurrently(
        judged_answers.sparkSession,
        partial(write_jsonl, selected_actions, f"{output}/summary"),
        partial(write_records, evidence, f"{output}/actions", ["trace_id"], keys),
    )
    return actions


def analyze_index_actions(
    judged_answers: DataFrame,
    output: str,
    metrics: Sequence[str] = ANSWER_METRICS,
    seed: int = 0,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Attribute metric breaches to indexes using per-topic statistical tests.

    Returns one merged action per index and writes it to ``summary``. ``evidence`` contains every
    bad answer in a significant finding, plus the good answers with the highest retrieval scores.
    Questions are clustered lexically, or semantically if an ``embedder`` is provided.
    """
    cohorts = diagnosis.problem_cohorts(
        _breached_ratings(judged_answers, metrics), seed
    )
    cohorts = cohorts.dropna(subset=["index_id", "retrieval_score"]).filter(
        has_text("question")
    )
    keys = ["index_id", "metric"]
    good_cohort = cohorts.filter("cohort = 'good'")
    bad_cohort = pin(
        _with_topic_names(cohorts.filter("cohort = 'bad'"), keys, embedder)
    )
    findings = pin(diagnosis.topic_findings(bad_cohort, good_cohort))

    evidence_cols = ["index_id", "trace_id", "question", "answer", "retrieval_score"]
    scopes = findings.groupBy(*keys).agg(
        *alias_sql_exprs(topics="collect_set(topic)", covers_all="any(topic IS NULL)")
    )
    bad_examples = join_per_key(bad_cohort, scopes, keys).filter(
        "covers_all OR array_contains(topics, topic)"
    )
    good_examples = top_per_group(
        join_per_key(good_cohort, scopes, keys).select(evidence_cols).distinct(),
        ["index_id"],
        [F.desc("retrieval_score"), "trace_id"],
        GOOD_EXAMPLES,
    )
    evidence = _union_labelled_evidence(
        bad_examples.select(evidence_cols).distinct(),
        good_examples.select(evidence_cols),
    )
    sample_counts = (
        store(evidence, f"{output}/evidence")
        .groupBy("index_id")
        .agg(
            *alias_sql_exprs(
                **{
                    f"{label}_samples": f"count_if(evidence = '{label}')"
                    for label in ("bad", "good")
                }
            )
        )
    )
    actions = pin(diagnosis.merge_findings(findings).join(sample_counts, "index_id"))
    write_jsonl(actions, f"{output}/summary")
    return actions


def _with_topic_names(
    df: DataFrame, group_cols: Sequence[str], embedder: Embedder | None
) -> DataFrame:
    """Add a ``topic`` column, which is null for questions with no assigned topic."""
    if embedder is None:
        return with_topics(df, group_cols).withColumn(
            "topic", F.nullif("topic", F.lit(NO_TOPIC))
        )
    vector = embedding_of("question", embedder, EMBEDDING_BATCH)
    vectors = df.select("question").distinct().withColumn("vector", vector)
    embedded_df = join_per_key(df, vectors, ["question"])
    topic_name = F.concat_ws(" ", F.format_string("%d:", "topic_no"), "keywords")
    topic = F.when(F.col("topic_no") != NO_TOPIC_NO, topic_name).alias("topic")
    return with_semantic_topics(embedded_df, group_cols, "vector", "question").select(
        *df.columns, topic
    )


def _to_metric_rows(
    summary: DataFrame, group_cols: Sequence[str], targets: RatingTargets
) -> DataFrame:
    """Unpivot the summary into metric rows. Rows with a null ``metric`` hold total violations."""
    violations = {VIOLATION_COUNT_METRIC: F.col("violations").cast("double")}
    values = {
        PASS_RATE: "pass_rate",
        AVERAGE_SCORE: fill_null("average_score", 0.0),
        **violations,
    }
    totals = summary.groupBy(*group_cols).agg(F.sum("violations").alias("violations"))
    metric_rows = union_all(
        [
            stack(
                summary, ["metric", *group_cols], values, "metric_name", "metric_value"
            ),
            stack(totals, group_cols, violations, "metric_name", "metric_value"),
        ]
    )
    thresholds = {PASS_RATE: targets.pass_rate, AVERAGE_SCORE: targets.average}
    details = F.concat_ws("/metric=", F.lit("violations"), "metric")
    return with_breaches(
        metric_rows.withColumns(
            {"threshold_value": lookup("metric_name", thresholds), "details": details}
        )
    )


def _breached_ratings(judged_answers: DataFrame, metrics: Sequence[str]) -> DataFrame:
    scored_ratings = pin(
        diagnosis.scored_ratings(judged_answers, metrics, keep=["answer"])
    )
    return scored_ratings.filter(
        F.col("metric").isin(ratings.breached_metrics(scored_ratings))
    )


def _union_labelled_evidence(
    bad_examples: DataFrame, good_examples: DataFrame
) -> DataFrame:
    return bad_examples.withColumn("evidence", F.lit("bad")).unionByName(
        good_examples.withColumn("evidence", F.lit("good"))
    )
