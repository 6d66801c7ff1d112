"""Queries that batch score ``bench_records`` and post-process raw ``scoring_results``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel import stand_ins
from modelkeel.functions.answers import Cleaning, clean_reply, extract_number
from modelkeel.functions.columns import lookup, fill_null
from modelkeel.functions.text import has_text
from modelkeel.jobs import benchmarks, scoring
from modelkeel.operators.datasets.prompts import multiple_choice_prompt, message
from modelkeel.operators.scoring import ground_truth, requests, results
from modelkeel.operators.scoring.endpoint import Endpoint
from modelkeel.operators.scoring.requests import with_prompt
from modelkeel.operators.scoring.results import with_outcome
from modelkeel.plans.tables import CHOICE_LABELS, load, load_records, load_results
from modelkeel.workspace import make_scratch_path


def batch_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each record's question to an endpoint with retries, keeping failures as rows."""
    prompts = load_records(spark, data_dir).selectExpr(
        "record_id AS custom_id", "question AS prompt"
    )
    endpoint = Endpoint(stand_ins.hashing_endpoint, first_pause=0)
    scored = scoring.batch_score(
        prompts, make_scratch_path(spark, "scores"), endpoint, {"max_tokens": 16}
    )
    completion = F.get_json_object("response", "$.completion").alias("completion")
    return scored.select("custom_id", "status", "status_code", "attempts", completion)


def benchmark_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each multiple-choice test question to a chat endpoint, retaining its ground truth."""
    questions = load_records(spark, data_dir, "choice").filter(
        "split = 'test' AND question != '' AND size(choices) BETWEEN 1 AND 26"
    )
    examples = questions.select(
        "record_id",
        "dataset",
        multiple_choice_prompt("question", "choices").alias("prompt"),
        fill_null("answer", "").alias("ground_truth"),
    ).withColumn("messages", F.array(message("user", F.col("prompt"))))
    endpoint = Endpoint(stand_ins.quiz_endpoint, first_pause=0)
    scored = scoring.run_benchmark(
        examples, make_scratch_path(spark, "benchmark"), endpoint, "record_id"
    )
    return scored.select(
        "record_id", "dataset", "prompt", "outcome", "prediction", "ground_truth"
    )


def few_shot_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a QA benchmark with two fixed few-shot examples, then clean and evaluate responses."""
    has_required_fields = (
        has_text("question") & has_text("answer") & F.col("context").rlike(r"\S")
    )
    prompt = F.concat_ws("\n", "context", "question", F.lit("Answer: "))
    records = (
        load_records(spark, data_dir, "qa")
        .filter(has_required_fields)
        .withColumn("text", prompt)
    )
    graded = benchmarks.benchmark_few_shot(
        records.filter("split = 'test'"),
        records.filter("split = 'train'"),
        make_scratch_path(spark, "few-shot"),
        Endpoint(stand_ins.quoting_endpoint, first_pause=0),
        benchmarks.FewShotSetup(
            2, Cleaning(["Answer: "], separator="\n\n"), sent=["context"]
        ),
        key="record_id",
        by=["dataset"],
    )
    dataset_metrics = (
        f"quality.{name} AS dataset_{name}" for name in ("exact_match", "f1")
    )
    return graded.selectExpr(
        "record_id", "dataset", "prediction", "exact_match", "f1", *dataset_metrics
    )


def format_scoring_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw results with different response schemas into outcomes, predictions and timings."""
    passthrough_columns = ["result_id", "model", "record_id"]
    raw_results = load_results(spark, data_dir, "text")
    return scoring.format_outputs(
        raw_results, make_scratch_path(spark, "formatted"), passthrough_columns
    ).select(
        *passthrough_columns,
        "outcome",
        "prediction",
        "input_tokens",
        "output_tokens",
        "time_taken_ms",
    )


def benchmark_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade raw multiple-choice results and rank the models on each dataset."""
    labels = (
        load_records(spark, data_dir, "choice").select("record_id", "answer").dropna()
    )
    responses = with_outcome(
        load_results(spark, data_dir, "text").join(labels, "record_id")
    )
    cleaning = Cleaning(prefixes=["Answer:"], candidates=list(CHOICE_LABELS))
    is_correct = clean_reply("prediction", cleaning, "prompt") == F.col("answer")
    return scoring.write_leaderboard(
        with_prompt(responses).withColumn(
            "is_correct", is_correct & has_text("answer")
        ),
        make_scratch_path(spark, "leaderboard"),
        {
            "cleaning.prefixes": cleaning.prefixes,
            "cleaning.candidates": cleaning.candidates,
        },
    )


def clean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the choice letter from each free-text quiz response and map it to a label."""
    is_quiz = F.col("dataset").isin("quiz_general", "quiz_howto")
    quiz_results = load_results(spark, data_dir, "text").filter(is_quiz)
    cleaning = Cleaning(
        prefixes=["Answer:", "it is"],
        separator="\n\n",
        pattern=r"\((.*?)\)",
        characters=" .\n",
    )
    cleaned = with_prompt(with_outcome(quiz_results)).select(
        "result_id", clean_reply("prediction", cleaning, "prompt").alias("cleaned")
    )
    return cleaned.withColumn("label", lookup("cleaned", CHOICE_LABELS))


def extract_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first and last number from each response to a math word problem."""
    math_results = load_results(spark, data_dir, "text").filter("dataset = 'word_sums'")
    return with_outcome(math_results).select(
        "result_id",
        extract_number("prediction", "first").alias("first_number"),
        extract_number("prediction", "last").alias("last_number"),
    )


def attach_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join results to test records using only the prompt, flagging ambiguous matches."""
    prompts = with_prompt(load_results(spark, data_dir, "text")).select(
        "result_id", "prompt"
    )
    test_records = load_records(spark, data_dir).filter("split = 'test'")
    matched = ground_truth.join_by_prompt(
        prompts, test_records, "record_id", "question", "answer"
    )
    return matched.drop("prompt")


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join predictions to ground truth by row position, flagging misaligned rows."""
    run_keys = ["model", "dataset"]
    predictions = with_outcome(load_results(spark, data_dir, "text")).selectExpr(
        *run_keys, "result_id", "prediction", "record_id AS scored_id"
    )
    test_records = load_records(spark, data_dir).filter("split = 'test'")
    test_records = test_records.selectExpr(
        "dataset", "record_id", "answer AS ground_truth"
    )
    joined = ground_truth.zip_by_position(
        predictions, test_records, run_keys, ["dataset"], "result_id", "record_id"
    )
    return joined.withColumn("aligned", F.expr("(scored_id = record_id) IS TRUE")).drop(
        "scored_id"
    )


def batch_embedding_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch passages into embedding requests of up to 16 texts, preserving order."""
    passages = load(spark, data_dir, "eval_vectors").filter(
        "kind = 'passage' AND content != ''"
    )
    output_path = make_scratch_path(spark, "embedding-requests")
    batches = scoring.write_embedding_requests(
        passages, output_path, "text_id", "content", 16
    )
    return batches.withColumnRenamed("ids", "text_ids")


def unbatch_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode batched embedding responses into one row per input text."""
    raw_results = load_results(spark, data_dir, "embedding")
    embeddings = scoring.write_unbatched_embeddings(
        raw_results, make_scratch_path(spark, "embeddings")
    )
    return embeddings.select(
        "result_id", "position", "custom_id", "input_text", "outcome", "embedding"
    )


def stitch_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the segments of long completions into one result per request."""
    return results.merge_segments(load_results(spark, data_dir, "segment"))


def redact_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact user content from logged requests so the logs can be shared."""
    return requests.redact(load_results(spark, data_dir).select("result_id", "request"))


def inline_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inline the image files referenced by vision requests and add a log-safe version of each."""
    return scoring.inline_images(
        load_results(spark, data_dir, "image").select(
            "result_id", "custom_id", "request"
        ),
        load(spark, data_dir, "stored_files"),
        make_scratch_path(spark, "vision-requests"),
        "result_id",
    )
