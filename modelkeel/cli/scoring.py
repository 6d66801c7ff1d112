"""CLI commands for batch scoring against model endpoints and reporting on scoring runs."""

import json
from argparse import ArgumentParser, Namespace
from dataclasses import replace

from pyspark.sql import SparkSession

from modelkeel.cli import options
from modelkeel.cli.options import CommandHandler
from modelkeel.clients import HttpClient
from modelkeel.functions.answers import Cleaning
from modelkeel.jobs import benchmarks, scoring, usage
from modelkeel.operators.scoring.endpoint import Endpoint
from modelkeel.operators.scoring.retries import SignalHeaders


def batch_score(parser: ArgumentParser) -> CommandHandler:
    """Score every row of a table against a model endpoint (resumable)."""
    options.add_table_args(
        parser, "table with custom_id and the request fields", "jsonl"
    )
    _add_endpoint_args(parser)
    parser.add_argument(
        "--keyed", action="store_true", help="write only ids, responses, errors"
    )
    parser.add_argument(
        "--one-output", action="store_true", help="keep errors with the results"
    )
    parser.add_argument(
        "--metadata", nargs="+", default=[], help="columns to copy, not to send"
    )
    parser.add_argument(
        "--retry-failed", action="store_true", help="also send earlier failures"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        layout = scoring.ResultLayout(args.keyed, not args.one_output, args.metadata)
        scoring.batch_score(
            options.table(spark, args),
            args.output,
            _build_endpoint(args),
            args.extra_fields,
            layout,
            args.retry_failed,
        )

    return run


def benchmark(parser: ArgumentParser) -> CommandHandler:
    """Score benchmark cases and write predictions, ground truth and timings (resumable)."""
    options.add_table_args(
        parser, "cases, such as the prompts of craft-prompts", "jsonl"
    )
    _add_endpoint_args(parser)
    parser.add_argument("--key", default="record_id", help="unique column of the cases")
    parser.add_argument(
        "--truth", default="completion", help="column of the right answer"
    )
    parser.add_argument(
        "--shape", choices=["chat", "completion"], default="chat", help="to send"
    )
    parser.add_argument(
        "--fallback", default="", help="prediction of a blocked or failed case"
    )
    parser.add_argument(
        "--drop-failed", action="store_true", help="leave those cases out instead"
    )
    parser.add_argument(
        "--min-success", type=float, default=0.0, help="share of the requests"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        cases_df = options.table(spark, args).withColumnRenamed(
            args.truth, "ground_truth"
        )
        policy = scoring.FailurePolicy(
            args.fallback, args.drop_failed, args.min_success
        )
        scoring.run_benchmark(
            cases_df,
            args.output,
            _build_endpoint(args),
            args.key,
            args.shape,
            args.extra_fields,
            policy,
        )

    return run


def benchmark_questions(parser: ArgumentParser) -> CommandHandler:
    """Run a QA benchmark with fixed few-shot examples and evaluate cleaned responses (resumable)."""
    options.add_table_args(parser, "cases with a text and a list of answers", "jsonl")
    _add_endpoint_args(parser)
    parser.add_argument(
        "--pool", required=True, help="solved examples with the same columns"
    )
    parser.add_argument(
        "--key", default="record_id", help="unique column; orders the examples"
    )
    parser.add_argument("--by", nargs="+", default=[], help="columns of a dataset")
    parser.add_argument(
        "--shots", type=int, default=5, help="examples before each question"
    )
    parser.add_argument(
        "--prefixes", nargs="+", default=[], help="to remove from a reply"
    )
    parser.add_argument(
        "--separator", default="\n\n", help="text from which on a reply is cut"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        input_dfs = options.table(spark, args), options.table(spark, args, args.pool)
        setup = benchmarks.FewShotSetup(
            args.shots, Cleaning(args.prefixes, args.separator)
        )
        endpoint = _build_endpoint(args)
        benchmarks.benchmark_few_shot(
            *input_dfs, args.output, endpoint, setup, args.key, args.by
        )

    return run


def clean_predictions(parser: ArgumentParser) -> CommandHandler:
    """Extract answers from free-text predictions, applying the cleaning steps in the order listed."""
    options.add_table_args(parser, "table with a prediction column", "jsonl")
    parser.add_argument("--prompt", help="column whose echo is removed")
    parser.add_argument(
        "--prefixes", nargs="+", default=[], help="to remove, each once"
    )
    parser.add_argument("--separator", help="text from which on a reply is cut")
    parser.add_argument(
        "--candidates", nargs="+", default=[], help="keep the earliest of these"
    )
    parser.add_argument("--number", choices=["first", "last"], help="keep this number")
    parser.add_argument(
        "--pattern", help="keep group 1 of this Java regular expression"
    )
    parser.add_argument("--strip", help="characters to remove from both ends")
    parser.add_argument(
        "--labels", type=json.loads, help="JSON object from answer to label"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        steps = Cleaning(
            args.prefixes,
            args.separator,
            args.candidates,
            args.number,
            args.pattern,
            args.strip,
        )
        predictions_df = options.table(spark, args)
        scoring.clean_predictions(
            predictions_df, args.output, steps, args.prompt, args.labels
        )

    return run


def call_report(parser: ArgumentParser) -> CommandHandler:
    """Report token usage, mini-batches, endpoint health and congestion from a scoring call log."""
    options.add_table_args(parser, "one row per HTTP attempt")
    parser.add_argument(
        "--pivot", default="model", help="column to break token use down by"
    )
    return lambda spark, args: usage.report_scoring_run(
        options.table(spark, args), args.output, args.pivot
    )


def _add_endpoint_args(parser: ArgumentParser) -> None:
    options.add_model_args(parser, "client")
    options.add_threads_arg(parser)
    parser.add_argument("--tasks", type=int, help="tasks that send at the same time")
    parser.add_argument(
        "--give-up-after", type=float, help="seconds of retrying one request"
    )
    parser.add_argument(
        "--extra-fields", type=json.loads, help="JSON object added to each request"
    )
    parser.add_argument(
        "--model-status-header", help="reply header with the model's own status"
    )
    parser.add_argument(
        "--reason-header", help="reply header with the reason of a model's failure"
    )
    parser.add_argument(
        "--pause-header", default="Retry-After", help="one that asks for a pause"
    )


def _build_endpoint(args: Namespace) -> Endpoint:
    client = args.client
    if isinstance(client, HttpClient) and client.signals == SignalHeaders():
        signals = SignalHeaders(
            args.model_status_header, args.reason_header, args.pause_header
        )
        client = replace(client, signals=signals)
    return Endpoint(client, args.tasks, args.threads, give_up_after=args.give_up_after)


COMMANDS = (batch_score, benchmark, benchmark_questions, clean_predictions, call_report)
