"""Commands for batch inference and model evaluation."""

import json
from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from modelkeel.cli import options
from modelkeel.cli.options import CommandHandler
from modelkeel.jobs import stored_models
from modelkeel.jobs.evaluation import evaluate_predictions, run_evaluators
from modelkeel.jobs.insights import AssessmentConfig, assess_classifier
from modelkeel.operators.evaluation.tasks import TASKS
from modelkeel.operators.ingestion.envelopes import join_on_key
from modelkeel.sources.tables import read_table


def predict(parser: ArgumentParser) -> CommandHandler:
    """Apply a saved classifier to a table of vectors."""
    options.add_table_args(parser, "table of vectors")
    options.add_model_args(parser, "loader", required=False)
    parser.add_argument(
        "--model", required=True, help="folder of the model, with its model.json"
    )
    parser.add_argument("--key", required=True, help="unique column of the rows")
    parser.add_argument(
        "--vector", default="embedding", help="column of the flattened inputs"
    )
    parser.add_argument("--truth", help="column of the right class")
    parser.add_argument(
        "--batch-size", type=int, default=256, help="inputs per call of the model"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        df = options.table(spark, args)
        columns = (args.key, args.vector, args.truth)
        inference_args = args.loader or stored_models.load_pickled, args.batch_size
        stored_models.predict_table(
            df, args.model, args.output, *columns, *inference_args
        )

    return run


def evaluate(parser: ArgumentParser) -> CommandHandler:
    """Compute the standard evaluation metrics for a task."""
    _add_prediction_args(parser)
    parser.add_argument(
        "--task", required=True, choices=TASKS, help="what the model does"
    )
    parser.add_argument("--by", nargs="+", default=[], help="columns to report by")
    parser.add_argument("--truth-table", help="where the truth is, if not in the input")
    parser.add_argument(
        "--key", default="record_id", help="column to join that table on"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        df = options.table(spark, args)
        if args.truth_table:
            ground_truth_df = read_table(spark, args.truth_table, args.format)
            df = join_on_key(df, ground_truth_df, args.key, args.key)
        evaluate_predictions(
            df, args.output, args.task, args.truth, args.prediction, args.by
        )

    return run


def run_evaluator(parser: ArgumentParser) -> CommandHandler:
    """Compute metrics with a custom evaluator, for groups of any size."""
    _add_prediction_args(parser)
    options.add_model_args(parser, "evaluator")
    parser.add_argument("--name", default="metrics", help="to report its metrics under")
    parser.add_argument(
        "--scopes", type=json.loads, default={"all": []}, help="columns by scope"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        df = options.table(spark, args)
        evaluators = {args.name: args.evaluator}
        run_evaluators(
            df, args.output, evaluators, args.scopes, args.prediction, args.truth
        )

    return run


def assess(parser: ArgumentParser) -> CommandHandler:
    """Write a classifier's scorecard, fairness report, feature slices and error tree."""
    _add_prediction_args(parser)
    options.add_feature_args(parser, "features to slice")
    parser.add_argument(
        "--positive", required=True, help="the class that counts as selected"
    )
    parser.add_argument(
        "--sensitive", nargs="+", default=[], help="columns to check fairness by"
    )
    parser.add_argument(
        "--cohorts", type=json.loads, default={}, help="JSON object of conditions"
    )
    parser.add_argument(
        "--targets", type=json.loads, default={}, help='like {"recall": ">= 0.8"}'
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        config = AssessmentConfig(
            args.truth,
            args.prediction,
            args.positive,
            options.get_features(args),
            args.sensitive,
            {name: F.expr(condition) for name, condition in args.cohorts.items()},
            args.targets,
        )
        assess_classifier(options.table(spark, args), args.output, config)

    return run


def _add_prediction_args(parser: ArgumentParser) -> None:
    options.add_table_args(parser, "table of predictions")
    parser.add_argument(
        "--truth", default="ground_truth", help="column of the right answer"
    )
    parser.add_argument(
        "--prediction", default="prediction", help="column of the model's answer"
    )


COMMANDS = (predict, evaluate, run_evaluator, assess)
