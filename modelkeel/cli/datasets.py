"""Commands that prepare benchmark and fine-tuning data."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from modelkeel.cli import options
from modelkeel.cli.options import CommandHandler
from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.functions.text import words
from modelkeel.jobs import datasets, finetuning, multimodal
from modelkeel.operators.datasets import conversations
from modelkeel.operators.datasets.sampling import SAMPLING_STYLES, SamplingConfig

_REASONING_PROMPTS = {
    "steps": conversations.CHAIN_OF_THOUGHT_PROMPT,
    "drafts": conversations.CHAIN_OF_DENSITY_PROMPT,
}


def sample(parser: ArgumentParser) -> CommandHandler:
    """Downsample or upsample each split of each dataset."""
    _add_record_args(parser, "records with dataset and split columns")
    parser.add_argument(
        "--style", choices=SAMPLING_STYLES, default="head", help="which records to take"
    )
    parser.add_argument("--count", type=int, help="records per split")
    parser.add_argument(
        "--ratio", type=float, help="share of each split, in place of a count"
    )
    parser.add_argument("--seed", type=int, default=0, help="of the random style")

    def run(spark: SparkSession, args: Namespace) -> None:
        config = SamplingConfig(args.style, args.count, args.ratio, args.seed)
        datasets.sample_datasets(
            options.table(spark, args), args.output, args.key, config
        )

    return run


def expand_records(parser: ArgumentParser) -> CommandHandler:
    """Map each record to zero or more rows with a custom processor."""
    options.add_table_args(parser, "records", "jsonl")
    options.add_model_args(parser, "processor")
    return lambda spark, args: datasets.expand_records(
        options.table(spark, args), args.output, args.processor
    )


def craft_prompts(parser: ArgumentParser) -> CommandHandler:
    """Render records as few-shot prompts in completion and chat formats."""
    _add_record_args(parser, "records to ask about")
    parser.add_argument(
        "--pool", required=True, help="solved records, laid out like the input"
    )
    parser.add_argument(
        "--text", required=True, help="SQL expression for a record's question"
    )
    parser.add_argument(
        "--completion", required=True, help="SQL expression for its answer"
    )
    parser.add_argument("--shots", type=int, default=3, help="examples per prompt")
    parser.add_argument(
        "--by", nargs="+", default=[], help="columns that examples must share"
    )
    parser.add_argument("--system", help="system message of the chat form")
    parser.add_argument("--seed", type=int, default=0, help="of the draw")

    def run(spark: SparkSession, args: Namespace) -> None:
        def load_examples(path: str) -> DataFrame:
            text_cols = alias_sql_exprs(
                text=f"string({args.text})", completion=f"string({args.completion})"
            )
            return options.table(spark, args, path).select(
                args.key, *args.by, *text_cols
            )

        input_df = load_examples(args.input).dropna(subset="text")
        pool_df = load_examples(args.pool).dropna()
        datasets.craft_prompts(
            input_df,
            pool_df,
            args.output,
            args.key,
            args.by,
            args.shots,
            args.system,
            seed=args.seed,
        )

    return run


def finetune_data(parser: ArgumentParser) -> CommandHandler:
    """Convert text-target pairs into fixed-length training, validation and test examples."""
    _add_record_args(parser, "training records")
    for split in finetuning.HOLDOUT_SPLITS:
        parser.add_argument(
            f"--{split}", help="records; by default cut from the training ones"
        )
    parser.add_argument("--text", required=True, help="column of the text")
    parser.add_argument(
        "--target", required=True, help="column of what should follow it"
    )
    parser.add_argument("--length", type=int, default=512, help="tokens per example")
    options.add_model_args(parser, "tokenizer", required=False)

    def run(spark: SparkSession, args: Namespace) -> None:
        paths = {
            split: path
            for split in finetuning.HOLDOUT_SPLITS
            if (path := vars(args)[split])
        }
        finetuning.prepare_finetune_data(
            options.table(spark, args),
            args.output,
            args.text,
            args.target,
            args.key,
            args.length,
            supplied={
                split: options.table(spark, args, path) for split, path in paths.items()
            },
            tokenize=args.tokenizer or words,
        )

    return run


def distill(parser: ArgumentParser) -> CommandHandler:
    """Generate assistant turns with a teacher model; rerun to resume an interrupted job."""
    _add_record_args(parser, "chats with split and messages columns")
    options.add_model_args(parser, "teacher")
    options.add_threads_arg(parser)
    parser.add_argument(
        "--open-questions", action="store_true", help="chats end on one question"
    )
    parser.add_argument(
        "--deliberate", choices=_REASONING_PROMPTS, help="how the teacher should work"
    )
    parser.add_argument(
        "--min-success", type=float, default=0.7, help="share of the valid chats"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        teacher = args.teacher
        if args.deliberate:
            teacher = conversations.make_reasoning_teacher(
                teacher, _REASONING_PROMPTS[args.deliberate]
            )
        chats_df = options.table(spark, args)
        multi_turn = not args.open_questions
        finetuning.distill_conversations(
            chats_df,
            args.output,
            teacher,
            args.key,
            multi_turn,
            args.min_success,
            args.threads,
        )

    return run


def _add_record_args(parser: ArgumentParser, help_text: str) -> None:
    options.add_table_args(parser, help_text, "jsonl")
    parser.add_argument(
        "--key", default="record_id", help="unique column that orders the records"
    )


def multimodal_data(parser: ArgumentParser) -> CommandHandler:
    """Build training and validation examples from labelled images, text and tabular features."""
    options.add_table_args(parser, "table with a label, an image path and features")
    parser.add_argument("--label", default="label", help="column of the class")
    parser.add_argument(
        "--image", default="image_path", help="column of the image's path"
    )
    parser.add_argument(
        "--keep", nargs="+", default=[], help="columns to copy as they are"
    )
    parser.add_argument("--drop", nargs="+", default=[], help="columns to leave out")
    parser.add_argument("--text", nargs="+", default=[], help="columns to tokenize")
    options.add_feature_args(parser, "columns to treat")

    def run(spark: SparkSession, args: Namespace) -> None:
        feature_cols = args.numerical, args.categorical, args.text
        modalities = multimodal.Modalities(
            args.label, args.image, args.keep, args.drop, *feature_cols
        )
        multimodal.prepare_multimodal_examples(
            options.table(spark, args), args.output, modalities
        )

    return run


def export_images(parser: ArgumentParser) -> CommandHandler:
    """Export images as numbered files, with a manifest of their class names."""
    options.add_table_args(parser, "table of path, content and class_id")
    parser.add_argument(
        "--classes", nargs="+", required=True, help="class names, from id 0 on"
    )
    return lambda spark, args: datasets.export_labelled_images(
        options.table(spark, args), args.output, args.classes
    )


COMMANDS = (
    sample,
    expand_records,
    craft_prompts,
    finetune_data,
    distill,
    multimodal_data,
    export_images,
)
