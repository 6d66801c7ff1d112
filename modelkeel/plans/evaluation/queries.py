"""Quality metrics for tabular, text, image and embedding models."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel import stand_ins
from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.functions.numbers import is_finite
from modelkeel.functions.vectors import cosine
from modelkeel.jobs import evaluation, stored_models
from modelkeel.operators.evaluation import classification, embeddings, regression, text
from modelkeel.operators.evaluation.detection import detection_scores
from modelkeel.operators.evaluation.frechet import frechet_distances
from modelkeel.operators.evaluation.word_errors import WordErrorRate
from modelkeel.operators.learning.category_means import class_names
from modelkeel.operators.monitoring.features import Features
from modelkeel.operators.retrieval.search import exact_search
from modelkeel.operators.scoring.results import is_successful, with_outcome
from modelkeel.plans.tables import (
    DIMENSIONS,
    load,
    load_distinct,
    load_records,
    load_results,
    load_vectors,
)
from modelkeel.workspace import make_scratch_path, pin

_HAS_SPEND = "spend IS NOT NULL AND predicted_spend IS NOT NULL"
_MAX_STORED_CLASSES = 100_000


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a credit classifier on the labelled training rows and compute per-class metrics."""
    return evaluation.evaluate_classifier(
        load(spark, data_dir, "baseline_rows"),
        make_scratch_path(spark, "classifier"),
        stand_ins.credit_rules,
        Features(numerical=["income", "debt_ratio"]),
        label="label",
        key="row_id",
    )


def evaluate_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a spend regressor on the training rows and compute its error metrics."""
    return evaluation.evaluate_regressor(
        load(spark, data_dir, "baseline_rows"),
        make_scratch_path(spark, "regressor"),
        stand_ins.spend_rule,
        Features(numerical=["income"]),
        label="spend",
        key="row_id",
    )


def predict_from_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a topic classifier and run batch inference on all passages and queries."""
    scratch_dir = make_scratch_path(spark, "stored-model")
    _store_class_means(_load_labelled_passages(spark, data_dir), f"{scratch_dir}/model")
    predictions = stored_models.predict_table(
        load(spark, data_dir, "eval_vectors").filter("kind IN ('passage', 'query')"),
        f"{scratch_dir}/model",
        f"{scratch_dir}/output",
        key="text_id",
        vector="embedding",
        label="label",
        loader=stand_ins.load_nearest_mean,
    )
    return predictions.select("text_id", "prediction", "probabilities", "ground_truth")


def classification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics per deployment, including ones robust to class imbalance."""
    df = load_distinct(spark, data_dir, "production_rows")
    output_dir = make_scratch_path(spark, "classes")
    return evaluation.evaluate_predictions(
        df, output_dir, "classification", "label", "prediction", by=["deployment"]
    )


def regression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute absolute, relative and rank-based metrics for predicted spend per deployment."""
    df = load_distinct(spark, data_dir, "production_rows")
    output_dir = make_scratch_path(spark, "errors")
    return evaluation.evaluate_predictions(
        df, output_dir, "regression", "spend", "predicted_spend", by=["deployment"]
    )


def score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate predicted approval probabilities: counts per threshold, ROC AUC and log loss."""
    df = load_distinct(
        spark, data_dir, "production_rows", "label IS NOT NULL AND score >= 0"
    )
    return classification.probability_curves(df, F.col("label") == "approve", "score")


def multilabel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute multilabel metrics for predicted versus actual tags per deployment."""
    has_tags = "tags IS NOT NULL AND predicted_tags IS NOT NULL"
    df = load_distinct(spark, data_dir, "production_rows", has_tags)
    return classification.multilabel_scores(
        df, "tags", "predicted_tags", ["deployment"]
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate predicted spend per segment, with median absolute error as a custom metric."""
    is_valid = f"{_HAS_SPEND} AND segment IS NOT NULL"
    df = load_distinct(spark, data_dir, "production_rows", is_valid)
    pairs = pin(
        regression.select_finite_pairs(df, "spend", "predicted_spend", ["segment"])
    )
    custom_metrics = {"custom_metric": regression.median_absolute_error}
    return regression.regression_scores(pairs, ["segment"], custom_metrics)


def residual_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the residual and predicted-versus-actual tables for spend."""
    df = load_distinct(spark, data_dir, "production_rows", _HAS_SPEND)
    chart_data = regression.residual_tables(
        regression.select_finite_pairs(df, "spend", "predicted_spend")
    )
    return chart_data.withColumnRenamed("mean_actual", "mean_spend")


def qa_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute question-answering exact match and token-level F1 for each run."""
    return text.qa_scores(_predictions(spark, data_dir, "qa"), ["model", "dataset"])


def rouge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROUGE-1, ROUGE-2 and ROUGE-L for each generated summary."""
    return text.rouge_scores(
        _predictions(spark, data_dir, "summary"), ["result_id", "model"]
    )


def bleu_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus-level BLEU-1 to BLEU-4 for each model's translations."""
    return text.bleu_scores(_predictions(spark, data_dir, "translation"), ["model"])


def custom_evaluator_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score summaries and translations per run and per model with a custom Python evaluator."""
    predictions = _predictions(spark, data_dir, "summary", "translation")
    scores = evaluation.run_evaluators(
        predictions.filter("kind = 'text' AND answer IS NOT NULL"),
        make_scratch_path(spark, "word-errors"),
        evaluators={"word_errors": WordErrorRate()},
        scopes={"run": ["model", "dataset"], "model": ["model"]},
        truth="answer",
    )
    return scores.select("scope", "model", "dataset", "word_errors.*").fillna(
        {"dataset": ""}
    )


def ner_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entity-level NER metrics for each model, per entity type and micro-averaged."""
    predictions = _predictions(spark, data_dir, "ner").filter("answer IS NOT NULL")
    return text.entity_scores(predictions, ["model"], truth="answer")


def perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's perplexity from the logged token log-probabilities."""
    responses = with_outcome(load_results(spark, data_dir), "token_logprobs").filter(
        is_successful()
    )
    return text.perplexity(responses, ["model", "dataset"], "token_logprobs")


def pass_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pass@1, pass@3 and pass@5 from each model's code samples."""
    samples = load_results(spark, data_dir)
    return text.pass_at_k(samples, ["model"], "record_id", "tests_passed", ks=[1, 3, 5])


def chat_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a chat model on each conversation's held-out final assistant turn."""
    return text.chat_scores(
        load(spark, data_dir, "conversations"), stand_ins.echoing_chat_model
    )


def retrieval_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate top-10 vector search results per corpus against human relevance judgments."""
    queries = load_vectors(spark, data_dir, "query")
    hits = exact_search(
        queries, load_vectors(spark, data_dir, "passage"), 10, ["corpus"]
    )
    judgments = queries.select(
        "corpus",
        F.col("id").alias("query_id"),
        F.inline("judgments").alias("passage_id", "grade"),
    )
    return embeddings.ranking_scores(hits, judgments, ["corpus"], 10)


def sentence_pair_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the cosine similarity of sentence pairs against human similarity scores."""
    left_sentences = load_vectors(spark, data_dir, "sentence").filter(
        is_finite("pair_score")
    )
    right_sentences = load_vectors(spark, data_dir).selectExpr(
        "id AS pair_id", "vector AS partner"
    )
    pairs = left_sentences.join(right_sentences, "pair_id").select(
        "corpus",
        F.round(cosine("vector", "partner"), 9).alias("similarity"),
        F.col("pair_score").alias("gold"),
    )
    return embeddings.pair_scores(pairs, ["corpus"], positive_from=3)


def bitext_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a sentence's nearest target-language neighbour is its translation."""
    sources = load_vectors(spark, data_dir, "source").filter("pair_id IS NOT NULL")
    top_hits = exact_search(
        sources, load_vectors(spark, data_dir, "target"), 1, ["corpus"]
    )
    match_count = "count_if(passage_id = pair_id)"
    return (
        sources.join(top_hits.withColumnRenamed("query_id", "id"), "id", "left")
        .groupBy("corpus")
        .agg(
            *alias_sql_exprs(
                sources="count(*)",
                matched=match_count,
                match_rate=f"{match_count} / count(*)",
            )
        )
    )


def clustering_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster passage embeddings and evaluate the clusters against the topic labels."""
    clustered = embeddings.cluster_and_score(_load_labelled_passages(spark, data_dir))
    return clustered.withColumnRenamed("id", "text_id")


def embedding_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear probe on embeddings and predict topics for the held-out passages."""
    passages = _load_labelled_passages(spark, data_dir)
    train_df = passages.filter("split = 'train'")
    test_df = passages.filter("split = 'test'")
    return embeddings.linear_probe(train_df, test_df).withColumnRenamed("id", "text_id")


def frechet_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Frechet distance between generated and real image features for each model."""
    return frechet_distances(load_vectors(spark, data_dir, "image"), "corpus", "real")


def detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match predicted to ground-truth boxes and compute precision, recall and AP per label."""
    boxes = load(spark, data_dir, "image_boxes")
    return detection_scores(
        boxes.filter("source = 'truth'"), boxes.filter("source = 'predicted'")
    )


def _store_class_means(passages: DataFrame, path: str) -> None:
    train_df = passages.filter("split = 'train'")
    classes = class_names(train_df, "label", _MAX_STORED_CLASSES)
    mean_vector = F.array(*(F.avg(F.col("vector")[dim]) for dim in range(DIMENSIONS)))
    means_json = json.dumps(
        dict(sorted(train_df.groupBy("label").agg(mean_vector).collect()))
    )
    files = {"means.json": means_json.encode()}
    stored_models.save_model(passages.sparkSession, path, files, classes, [DIMENSIONS])


def _predictions(spark: SparkSession, data_dir: str, *tasks: str) -> DataFrame:
    ground_truth = load_records(spark, data_dir, *tasks).select(
        "record_id", "answers", "answer"
    )
    return with_outcome(load_results(spark, data_dir).join(ground_truth, "record_id"))


def _load_labelled_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_vectors(spark, data_dir, "passage").filter("label IS NOT NULL")
