"""Commands that monitor a generative AI application using its raw spans."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from modelkeel.cli import options
from modelkeel.cli.options import CommandHandler
from modelkeel.jobs import answer_quality, usage
from modelkeel.jobs.ingestion import read_raw_spans
from modelkeel.operators.ingestion import spans
from modelkeel.operators.judging.ratings import RatingTargets

# The similarity metric is excluded because spans have no ground truth.
_METRICS = ("groundedness", "relevance", "fluency", "coherence")


def span_tokens(parser: ArgumentParser) -> CommandHandler:
    """Report token usage per model from an application's spans."""
    _add_span_args(parser)
    return lambda spark, args: usage.monitor_span_tokens(
        read_raw_spans(spark, args.input), args.output
    )


def judge_answers(parser: ArgumentParser) -> CommandHandler:
    """Rate answers in spans with a judge model and report daily pass rates; rerun to resume."""
    _add_judge_args(parser)
    parser.add_argument(
        "--passing", type=int, default=RatingTargets.passing, help="lowest rating"
    )
    parser.add_argument(
        "--pass-rate", type=float, default=RatingTargets.pass_rate, help="target"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        answers_df = spans.extract_answer_judge_inputs(
            spans.valid_spans(read_raw_spans(spark, args.input))
        )
        ratings_df = answer_quality.judge_answers(
            answers_df, args.output, args.judge, args.metrics, args.threads
        )
        targets = RatingTargets(args.passing, args.pass_rate)
        answer_quality.monitor_answer_quality(
            ratings_df, args.output, args.metrics, targets, "day"
        )

    return run


def diagnose_indexes(parser: ArgumentParser) -> CommandHandler:
    """Rate answers and retrievals in spans, and identify search indexes linked to poor answers."""
    _add_judge_args(parser)
    parser.add_argument(
        "--method", choices=["rule", "tests"], default="rule", help="to find them"
    )
    options.add_model_args(parser, "embedder", required=False)

    def run(spark: SparkSession, args: Namespace) -> None:
        ratings_df = answer_quality.judge_traces(
            read_raw_spans(spark, args.input),
            args.output,
            args.judge,
            args.metrics,
            args.threads,
        )
        job_args = ratings_df, args.output, args.metrics
        if args.method == "rule":
            answer_quality.detect_index_actions(*job_args)
        else:
            answer_quality.analyze_index_actions(*job_args, embedder=args.embedder)

    return run


def _add_span_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="folder of raw spans as JSON lines"
    )


def _add_judge_args(parser: ArgumentParser) -> None:
    _add_span_args(parser)
    options.add_model_args(parser, "judge")
    options.add_threads_arg(parser)
    parser.add_argument(
        "--metrics", nargs="+", choices=_METRICS, default=_METRICS, help="to rate"
    )


COMMANDS = (span_tokens, judge_answers, diagnose_indexes)
