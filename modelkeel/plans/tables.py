"""Loaders for the standard tables: ``<name>.parquet`` files or directories under one root.

===================  ==========================================================================
``inference_logs``   Collector envelopes of a tabular model's inputs and outputs
``stored_files``     Raw files: payloads, images, and two versions of a document export
``baseline_rows``    A credit model's training rows, with ground truth and predictions
``production_rows``  The same model's live traffic, per deployment, in arrival order
``span_logs``        Raw spans of a question-answering application
``judged_answers``   Generated answers with the raw responses of judge models
``call_log``         One row per HTTP attempt during batch scoring
``bench_records``    Benchmark and fine-tuning records for multiple tasks
``scoring_results``  Raw requests and responses from scoring those records
``eval_vectors``     Embeddings of passages, queries, sentences and images
``demand_series``    Weekly bookings per state, store and product
``image_boxes``      Ground truth and predicted bounding boxes
===================  ==========================================================================

A few queries also read ``events``, ``conversations`` and a TPC-H-like warehouse. Timestamps are
``timestamp_ntz`` in UTC. Apart from IDs and arrival times, any column may be null or malformed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.functions.vectors import is_valid_vector

NUMERIC_FEATURES = ("age", "balance", "income", "amount", "debt_ratio", "fee")
CATEGORICAL_FEATURES = ("channel", "merchant", "segment", "is_member")
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
DIMENSIONS = 32
CHOICE_LABELS = {"A": 0, "B": 1, "C": 2, "D": 3, "E": 4}

# Logs have at-least-once delivery. Rows with the same values for these keys are duplicates.
_DEDUP_KEYS = {
    "production_rows": ["inference_id"],
    "judged_answers": ["trace_id"],
    "call_log": ["call_id"],
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a Parquet table without filtering or deduplication."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_distinct(
    spark: SparkSession, data_dir: str, name: str, predicate: str = "true"
) -> DataFrame:
    """Load a log table, filter it by ``predicate`` and deduplicate the rows.

    A filter applied to the result cannot be pushed down through the deduplication to the scan.
    """
    return (
        load(spark, data_dir, name).filter(predicate).dropDuplicates(_DEDUP_KEYS[name])
    )


def load_baseline_and_production(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the credit model's baseline (training) and production tables."""
    return load(spark, data_dir, "baseline_rows"), load(
        spark, data_dir, "production_rows"
    )


def load_results(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Load raw scoring results, optionally filtered by kind."""
    return _only(load(spark, data_dir, "scoring_results"), "kind", kinds)


def load_records(spark: SparkSession, data_dir: str, *tasks: str) -> DataFrame:
    """Load benchmark records, optionally filtered by task, with the first answer as ``answer``."""
    records = _only(load(spark, data_dir, "bench_records"), "task", tasks)
    return records.withColumn("answer", F.get("answers", 0))


def load_labeled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated production rows that have both a label and a prediction."""
    has_label_and_prediction = "label IS NOT NULL AND prediction IS NOT NULL"
    return load_distinct(spark, data_dir, "production_rows", has_label_and_prediction)


def load_vectors(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Load valid embeddings with ``id`` and ``vector`` columns, optionally filtered by kind."""
    embeddings = _only(load(spark, data_dir, "eval_vectors"), "kind", kinds)
    valid_embeddings = embeddings.filter(is_valid_vector("embedding", DIMENSIONS))
    return valid_embeddings.withColumnsRenamed({"text_id": "id", "embedding": "vector"})


def _only(df: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    return df.filter(F.col(column).isin(*values)) if values else df
