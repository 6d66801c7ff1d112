"""Commands for model explainability, treatment effect estimation and topic discovery."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from modelkeel.cli import options
from modelkeel.cli.options import CommandHandler
from modelkeel.functions.vectors import is_valid_vector
from modelkeel.jobs import insights
from modelkeel.operators.insights.double_learning import CausalStudy
from modelkeel.operators.insights.effect_forest import CausalForestSettings
from modelkeel.operators.judging.meanings import (
    ClusteringSettings,
    with_semantic_topics,
)
from modelkeel.operators.learning.learners import (
    BoostedTrees,
    pretrained_learner,
    linear_model,
)
from modelkeel.operators.monitoring.permutation import HoldoutSettings
from modelkeel.sources.tables import read_table, write_table

_LEARNERS = {"linear": linear_model, "boosted": BoostedTrees()}


def explain_features(parser: ArgumentParser) -> CommandHandler:
    """Compute permutation feature importance on held-out data."""
    _add_learner_args(parser, "boosted")
    options.add_model_args(parser, "model", required=False)
    parser.add_argument(
        "--features", nargs="+", required=True, help="columns the model sees"
    )
    parser.add_argument(
        "--target", required=True, help="column or SQL; text is read as classes"
    )
    parser.add_argument(
        "--repeats", type=int, default=1, help="shuffles of each feature"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        learner = (
            pretrained_learner(args.model) if args.model else _LEARNERS[args.learner]
        )
        holdout = HoldoutSettings(
            share=1.0 if args.model else 0.5, repeats=args.repeats
        )
        job_args = args.features, F.expr(args.target), learner, args.key, holdout
        insights.explain_features(options.table(spark, args), args.output, *job_args)

    return run


def explain_predictions(parser: ArgumentParser) -> CommandHandler:
    """Compute feature attributions for each row's prediction."""
    options.add_table_args(parser, "rows to explain")
    options.add_model_args(parser, "model", required=False)
    parser.add_argument("--training", help="table to learn from, if it is another one")
    parser.add_argument("--key", required=True, help="unique column of the rows")
    parser.add_argument(
        "--learner", choices=_LEARNERS, default="boosted", help="kind of model"
    )
    parser.add_argument(
        "--features", nargs="+", required=True, help="columns the model sees"
    )
    parser.add_argument(
        "--target", required=True, help="column or SQL; text is read as classes"
    )
    parser.add_argument(
        "--walks", type=int, default=4, help="other rows each is compared with"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        learner = (
            pretrained_learner(args.model) if args.model else _LEARNERS[args.learner]
        )
        df = options.table(spark, args)
        train_df = (
            read_table(spark, args.training, args.format) if args.training else df
        )
        job_args = args.features, F.expr(args.target), args.key, learner, args.walks
        insights.explain_predictions(df, train_df, args.output, *job_args)

    return run


def treatment_effects(parser: ArgumentParser) -> CommandHandler:
    """Estimate per-row treatment effects and recommend treatment where benefit exceeds cost."""
    _add_learner_args(parser, "linear")
    parser.add_argument("--treatment", required=True, help="yes/no column")
    parser.add_argument(
        "--dose", action="store_true", help="the treatment is an amount instead"
    )
    parser.add_argument(
        "--forest", action="store_true", help="let the effect bend and jump"
    )
    parser.add_argument("--outcome", required=True, help="numeric column")
    parser.add_argument(
        "--features", nargs="+", default=[], help="numbers the effect varies with"
    )
    parser.add_argument(
        "--segments", nargs="+", default=[], help="categories it varies with"
    )
    parser.add_argument(
        "--confounders", nargs="+", default=[], help="columns only to adjust for"
    )
    parser.add_argument("--cost", type=float, default=0.0, help="of treating one row")
    parser.add_argument("--level", type=float, default=0.95, help="of the intervals")
    parser.add_argument(
        "--rule-depth", type=int, default=2, help="of the policy; 0 for none"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        columns = (
            args.treatment,
            args.outcome,
            args.features,
            args.segments,
            args.confounders,
        )
        study_kwargs = {
            "is_dose": args.dose,
            "forest": CausalForestSettings() if args.forest else None,
        }
        study = CausalStudy(
            *columns, args.cost, args.level, _LEARNERS[args.learner], **study_kwargs
        )
        df = options.table(spark, args)
        insights.estimate_effects(df, args.output, study, args.key, args.rule_depth)

    return run


def find_topics(parser: ArgumentParser) -> CommandHandler:
    """Cluster text embeddings into topics and label each topic with its distinctive terms."""
    options.add_table_args(parser, "table of texts with their vectors")
    parser.add_argument("--text", default="question", help="column of the texts")
    parser.add_argument("--vector", default="embedding", help="column of their vectors")
    parser.add_argument(
        "--dimensions", type=int, required=True, help="values in a usable vector"
    )
    parser.add_argument(
        "--by", nargs="+", default=[], help="columns of groups to treat apart"
    )
    parser.add_argument(
        "--min-percent", type=int, default=15, help="of a group, in each topic"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        valid_df = options.table(spark, args).filter(
            is_valid_vector(args.vector, args.dimensions)
        )
        topic_args = (
            args.by,
            args.vector,
            args.text,
            ClusteringSettings(args.min_percent),
        )
        write_table(with_semantic_topics(valid_df, *topic_args), args.output)

    return run


def _add_learner_args(parser: ArgumentParser, learner: str) -> None:
    options.add_table_args(parser, "table to learn from")
    parser.add_argument(
        "--key", help="unique column; makes results independent of row order"
    )
    parser.add_argument(
        "--learner", choices=_LEARNERS, default=learner, help="kind of model"
    )


COMMANDS = (explain_features, explain_predictions, treatment_effects, find_topics)
