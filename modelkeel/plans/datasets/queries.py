"""Queries that import, sample and preprocess ``bench_records`` and other datasets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel import stand_ins
from modelkeel.functions.columns import lookup
from modelkeel.functions.latex import extract_last_boxed, normalize_solution
from modelkeel.functions.numbers import finite
from modelkeel.functions.text import words
from modelkeel.jobs import datasets, finetuning, multimodal
from modelkeel.jobs.datasets import FILE_KEYS
from modelkeel.operators.core.frames import run_concurrently, union_all
from modelkeel.operators.datasets import examples, tasks
from modelkeel.operators.datasets.records import (
    drop_empty_rows,
    compute_file_fingerprints,
)
from modelkeel.operators.datasets.sampling import SamplingConfig
from modelkeel.operators.scoring.results import is_successful, with_outcome
from modelkeel.plans.tables import CHOICE_LABELS, load, load_records, load_results
from modelkeel.sources.database import (
    get_configured_database,
    infer_varchar_column_types,
)
from modelkeel.sources.tables import read_table, store, write_table
from modelkeel.workspace import make_scratch_path


def import_dataset_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each dataset split as JSON Lines and read it back with line numbers."""
    content_cols = ["task", "question", "choices", "answers"]
    records_df = load_records(spark, data_dir).select(
        "record_id", *FILE_KEYS, *content_cols
    )
    imported_df = datasets.import_splits(
        records_df, make_scratch_path(spark, "datasets"), "record_id"
    )
    return imported_df.select("record_id", *FILE_KEYS, "line_no", *content_cols)


def convert_table_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the records through Parquet, CSV, TSV and JSON Lines."""
    records_df = load_records(spark, data_dir).select(
        "record_id", "dataset", "question", "context"
    )
    output_dir = make_scratch_path(spark, "formats")

    def round_trip(file_format: str) -> DataFrame:
        write_table(records_df, f"{output_dir}/{file_format}", file_format)
        reloaded_df = read_table(
            spark, f"{output_dir}/{file_format}", file_format, records_df.schema, "warn"
        )
        return reloaded_df.select(F.lit(file_format).alias("format"), "*")

    round_trips = [
        partial(round_trip, name) for name in ("parquet", "csv", "tsv", "jsonl")
    ]
    return union_all(run_concurrently(spark, *round_trips)).fillna("")


def database_export_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bookings to the configured database and import those from July 2024 onwards."""
    output_dir = make_scratch_path(spark, "database")
    database = get_configured_database(spark, f"{output_dir}/embedded")
    bookings_df = load(spark, data_dir, "demand_series").select(
        "store_id", "state", "sku", "week_start", finite("quantity").alias("quantity")
    )
    database.write(bookings_df, "bookings", infer_varchar_column_types(bookings_df))
    import_sql = """SELECT * FROM bookings WHERE "week_start" >= '2024-07-01'"""
    return store(
        database.read(spark, import_sql, split_by='"week_start"'),
        f"{output_dir}/imported",
    )


def sample_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each file three ways: the first 25%, the last 25%, and 2.5x oversampling."""
    samples_df = datasets.sample_datasets(
        _load_questions(spark, data_dir),
        make_scratch_path(spark, "samples"),
        "record_id",
        SamplingConfig("head", ratio=0.25),
        SamplingConfig("tail", ratio=0.25),
        SamplingConfig("duplicate", ratio=2.5),
    )
    return samples_df.select("style", *FILE_KEYS, "line_no", "record_id", "question")


def sample_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a reproducible random sample of exactly 25% of each file, preserving row order."""
    output_dir = make_scratch_path(spark, "samples")
    config = SamplingConfig("random", ratio=0.25)
    sample_df = datasets.sample_datasets(
        _load_questions(spark, data_dir), output_dir, "record_id", config
    )
    return sample_df.select(*FILE_KEYS, "line_no", "file_rows", "record_id", "question")


def reshape_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten multiple-choice records into one column per option and a numeric label."""
    option_cols = {
        f"option_{name.lower()}": F.get("choices", i)
        for name, i in CHOICE_LABELS.items()
    }
    label_col = lookup("answer", CHOICE_LABELS)
    return datasets.reshape_records(
        load_records(spark, data_dir, "choice"),
        make_scratch_path(spark, "reshaped"),
        required=["question", "choices"],
        fields={
            "record_id": "record_id",
            "question": "question",
            **option_cols,
            "label": label_col,
        },
    )


def expand_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each record into prompt-completion pairs using a custom processor."""
    records_df = load(spark, data_dir, "bench_records")
    output_dir = make_scratch_path(spark, "pairs")
    return datasets.expand_records(records_df, output_dir, stand_ins.PromptPairs())


def few_shot_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a three-shot prompt for each test question, in both completion and chat formats."""
    labeled_df = drop_empty_rows(
        load_records(spark, data_dir, "choice"), ["question", "answer"]
    )
    formatted_df = labeled_df.selectExpr(
        "record_id",
        *FILE_KEYS,
        r"concat(question, '\nAnswer: ') AS text",
        "answer AS completion",
    )
    prompts_df = datasets.craft_prompts(
        formatted_df.filter("split = 'test'"),
        formatted_df.filter("split = 'train'"),
        make_scratch_path(spark, "prompts"),
        key="record_id",
        by=["dataset"],
        shots=3,
        system="Answer with one letter.",
    )
    return prompts_df.select(
        "record_id",
        "dataset",
        "shot_ids",
        "prompt",
        "messages",
        "prompt_length",
        "completion",
    )


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-sensitive checksum per file to verify that two runs used the same data."""
    records_df = load(spark, data_dir, "bench_records")
    return compute_file_fingerprints(
        records_df,
        FILE_KEYS,
        "record_id",
        records_df.drop("record_id", *FILE_KEYS).columns,
    )


def prepare_multiple_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean multiple-choice records and shuffle their options while tracking the correct answer."""
    return tasks.prepare_multiple_choice(
        load_records(spark, data_dir, "choice"), "record_id"
    )


def prepare_dialog_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading comprehension dialog to a question with history and accepted answers."""
    return tasks.prepare_dialog_qa(load_records(spark, data_dir, "dialog"), "record_id")


def prepare_math_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize worked solutions and extract the last boxed expression as the label."""
    solutions_df = load_records(spark, data_dir, "math").select(
        "record_id", normalize_solution("answer").alias("solution")
    )
    return solutions_df.withColumn("answer", extract_last_boxed("solution"))


def prepare_code_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble code predictions into complete programs with tests for an external runner."""
    successful_df = with_outcome(load_results(spark, data_dir)).filter(is_successful())
    return tasks.prepare_code_predictions(
        successful_df.select("result_id", "record_id", "prediction"),
        load_records(spark, data_dir, "code"),
        "record_id",
    ).drop("prediction")


def prepare_finetune_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert summaries and translations to 64-token examples, split 80/10/10 in file order."""
    return finetuning.prepare_finetune_data(
        load_records(spark, data_dir, "summary", "translation").filter(
            "split = 'train'"
        ),
        make_scratch_path(spark, "finetune"),
        text="question",
        target="answer",
        order="record_id",
        length=64,
        by=["dataset"],
    )


def prepare_classification_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert labeled passages to padded 32-word windows with numeric topic labels."""
    passages_df = load(spark, data_dir, "eval_vectors").filter("kind = 'passage'")
    input_df = passages_df.select("text_id", "split", "label", "content")
    output_dir = make_scratch_path(spark, "classification-examples")
    return finetuning.prepare_classification_data(
        input_df, output_dir, "content", "label", length=32
    )


def prepare_tagging_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align words with entity tags in padded 16-word windows, flagging invalid records."""
    ner_df = load_records(spark, data_dir, "ner").select(
        "record_id", "split", "question", "answer"
    )
    return examples.build_tagging_examples(ner_df, "question", "answer", length=16)


def qa_context_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split QA contexts into overlapping windows annotated with the answer span."""
    records_df = load_records(spark, data_dir, "qa").select(
        "record_id", "context", "answer"
    )
    return examples.build_answer_windows(records_df, "context", "answer")


def validate_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate chat records before training and report why each invalid record failed."""
    chats_df = load_records(spark, data_dir, "chat").select(
        "record_id", "split", "messages"
    )
    return finetuning.check_conversations(
        chats_df, make_scratch_path(spark, "chat-check")
    ).drop("messages")


def distill_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerate the assistant turns of valid chats with a teacher model for fine-tuning."""
    chats_df = load_records(spark, data_dir, "chat")
    output_dir = make_scratch_path(spark, "distilled")
    return finetuning.distill_conversations(
        chats_df, output_dir, stand_ins.hashing_teacher, "record_id"
    )


def distill_reasoned_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate math solutions with a teacher model, keeping only the final answers for training."""
    questions_df = load_records(spark, data_dir, "number", "math")
    output_dir = make_scratch_path(spark, "reasoned")
    teacher = stand_ins.counting_teacher
    return finetuning.distill_answers(
        questions_df, output_dir, teacher, "record_id", "Solve this."
    )


def image_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stored image with its license, captions and ground-truth bounding boxes."""
    return datasets.write_image_manifest(
        load(spark, data_dir, "stored_files").filter(
            F.col("path").startswith("images/")
        ),
        load(spark, data_dir, "image_boxes").filter("source = 'truth'"),
        make_scratch_path(spark, "image-manifest"),
    )


def prepare_multimodal_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one example per ground-truth box with its image, captions, license and coordinates."""
    boxes_df = load(spark, data_dir, "image_boxes").filter("source = 'truth'")
    files_df = load(spark, data_dir, "stored_files")
    return multimodal.prepare_multimodal_examples(
        boxes_df.join(
            files_df.selectExpr("path AS image_path", "license", "captions"),
            "image_path",
        ),
        make_scratch_path(spark, "multimodal"),
        multimodal.Modalities(
            "label",
            "image_path",
            keep=["box_id"],
            drop=["source", "score"],
            text=["captions"],
        ),
        tokenize=lambda captions: words(F.replace(captions, F.lit("||"), F.lit(" "))),
    )


def _load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_records(spark, data_dir).select(*FILE_KEYS, "record_id", "question")
