"""Answer quality metrics and root cause analysis from ``judged_answers`` and ``span_logs``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelkeel import stand_ins
from modelkeel.functions.columns import is_true
from modelkeel.functions.text import has_text
from modelkeel.jobs import answer_quality, cited_answers
from modelkeel.operators.core.ordering import with_position
from modelkeel.operators.datasets.sampling import sample_fraction
from modelkeel.operators.ingestion import spans
from modelkeel.operators.judging import diagnosis, ratings
from modelkeel.operators.judging.meanings import with_semantic_topics
from modelkeel.operators.judging.topics import with_topics
from modelkeel.plans.tables import load, load_distinct, load_vectors
from modelkeel.workspace import make_scratch_path, pin


def generation_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate judge ratings into a histogram, pass rate and mean per metric, with alerts."""
    judged = pin(_load_judged_answers(spark, data_dir))
    summary = answer_quality.monitor_answer_quality(
        judged, make_scratch_path(spark, "answer-quality")
    )
    return summary.selectExpr(
        "metric",
        "rating_counts",
        "answers - rated AS unrated",
        "pass_rate",
        "zeroifnull(average_score) AS average_score",
        "violations",
        "breached AS pass_rate_breached",
        f"zeroifnull(average_score) < {ratings.RatingTargets.average} AS average_breached",
    )


def trace_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the answers in raw spans for groundedness and alert on days with a low pass rate."""
    answers = spans.extract_answer_judge_inputs(
        spans.valid_spans(load(spark, data_dir, "span_logs"))
    )
    output_dir = make_scratch_path(spark, "trace-quality")
    metrics = ["groundedness"]
    judged = answer_quality.judge_answers(
        answers, output_dir, stand_ins.overlap_judge, metrics
    )
    daily_summary = answer_quality.monitor_answer_quality(
        judged, output_dir, metrics, period="day"
    )
    return daily_summary.select(
        "day", "answers", "rated", "pass_rate", "average_score", "breached"
    )


def judge_retrieval_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the documents retrieved by each traced lookup and aggregate the ratings per index."""
    judge_inputs = spans.extract_retrieval_judge_inputs(
        spans.valid_spans(load(spark, data_dir, "span_logs"))
    )
    output_dir = make_scratch_path(spark, "retrieval-quality")
    judged = answer_quality.judge_answers(
        judge_inputs, output_dir, stand_ins.overlap_judge, ["retrieval"]
    )
    ratings_df = judged.withColumn(
        "rating", ratings.parse_retrieval_score("replies.retrieval")
    )
    summary = ratings.rating_summary(ratings_df, ["index_id"]).drop(
        "rating_counts", "violations"
    )
    return summary.withColumnsRenamed({"index_id": "index_hash", "answers": "lookups"})


def trace_index_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge answers and lookups in raw spans and flag indexes linked to ungrounded answers."""
    raw_spans = load(spark, data_dir, "span_logs")
    output_dir = make_scratch_path(spark, "trace-actions")
    judged = answer_quality.judge_traces(
        raw_spans, output_dir, stand_ins.overlap_judge, ["groundedness"]
    )
    return answer_quality.detect_index_actions(judged, output_dir, ["groundedness"])


def sample_for_judging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 10% of the answers (at least one) to limit judging cost."""
    answers = load(spark, data_dir, "judged_answers").select(
        "trace_id", "index_id", "question"
    )
    return sample_fraction(answers.distinct(), ["trace_id"], 0.1)


def problem_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build size-matched cohorts of low-rated and high-rated answers for each breached metric."""
    ratings_df = pin(
        ratings.explode_ratings(_load_judged_answers(spark, data_dir), ["trace_id"])
    )
    breached_df = ratings_df.filter(
        F.col("metric").isin(ratings.breached_metrics(ratings_df))
    )
    cohorts = with_position(
        diagnosis.problem_cohorts(breached_df), ["metric", "cohort"], ["trace_id"]
    )
    return cohorts.selectExpr(
        "metric", "cohort", "position + 1 AS position", "trace_id", "rating"
    )


def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group questions with poorly grounded answers into named topics for each index."""
    columns = ["trace_id", "index_id", "question"]
    answers = load(spark, data_dir, "judged_answers").filter(has_text("question"))
    ratings_df = ratings.explode_ratings(
        answers.filter("index_id IS NOT NULL"), columns, ["groundedness"]
    )
    return with_topics(
        ratings_df.filter(diagnosis.IS_BAD).select(columns).distinct(), ["index_id"]
    )


def topics_by_meaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each corpus's questions by embedding and label each topic with its keywords."""
    questions = load_vectors(spark, data_dir, "query").select(
        "id", "corpus", "content", "vector"
    )
    clustered = with_semantic_topics(questions, ["corpus"], "vector", "content")
    return clustered.selectExpr("id AS text_id", "corpus", "topic_no", "keywords")


def retrieval_score_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test per index and metric whether bad answers have lower retrieval scores than good ones."""
    group_cols = ["index_id", "metric"]
    scored = diagnosis.scored_ratings(_load_judged_answers(spark, data_dir)).filter(
        "index_id IS NOT NULL"
    )
    test_results = diagnosis.compare_cohorts(
        diagnosis.retrieval_score_counts(scored, group_cols), group_cols
    )
    action_p_value = F.when(F.col("is_action"), F.col("p_value"))
    is_most_significant = is_true(
        action_p_value == F.min(action_p_value).over(Window.partitionBy("index_id"))
    )
    return test_results.withColumn("most_significant", is_most_significant).drop(
        "student_t", "fisher_p_value"
    )


def index_action_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify indexes where most bad answers had poor retrieval, flagging duplicate actions."""
    output_dir = make_scratch_path(spark, "index-actions")
    return answer_quality.detect_index_actions(
        _load_judged_answers(spark, data_dir), output_dir
    )


def index_action_analyzer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cohorts, extract topics, test retrieval scores and merge the results per index."""
    output_dir = make_scratch_path(spark, "index-analysis")
    return answer_quality.analyze_index_actions(
        _load_judged_answers(spark, data_dir), output_dir
    )


def harm_severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answers by day, harm category and severity level."""
    answers = _load_judged_answers(spark, data_dir).withColumn(
        "day", F.col("answered_at").cast("date")
    )
    return ratings.severity_summary(answers, "harm", ["day"])


def rag_chat_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each answer against its cited context and the ground truth."""
    answers = _load_judged_answers(spark, data_dir)
    output_dir = make_scratch_path(spark, "cited-answers")
    judge = stand_ins.cited_overlap_judge
    return cited_answers.evaluate_cited_answers(
        answers, output_dir, judge, ["trace_id"]
    )


def _load_judged_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_distinct(spark, data_dir, "judged_answers")
