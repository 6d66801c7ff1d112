"""Document quality classification with boosted trees, using only full-text statistics as features.

Spark extracts features from a bounded sample of labelled documents, and the trees are fitted to
that small matrix on the driver. The model is sent to tasks as three flat arrays, so scoring takes
a single scan with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.llm.batches import to_list_array
from modelkeel.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from modelkeel.llm.rows import pack_row, sanitize_text, unpack_row
from modelkeel.llm.text_statistics import text_statistics
from modelkeel.operators.core.joins import BROADCAST_ROWS


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_training_rows: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> BoostedTrees:
    """Fit a classifier on at most ``max_training_rows`` labelled documents, sampled by id hash.

    Labels are ignored if they are not 0 or 1, have a null id, or match no document. Conflicting
    labels for an id resolve to the minimum, and duplicate document ids resolve to the text that
    sorts last. With no training examples, the model predicts 0.5 for every text.
    """
    if not 0 < max_training_rows <= BROADCAST_ROWS:
        raise InvalidInputError(
            f"max_training_rows must be between 1 and {BROADCAST_ROWS}."
        )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample_df = (
        labels.select(
            F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("y")
        )
        .filter("y IN (0, 1)")
        .groupBy("id")
        .agg(F.min("y").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_training_rows)
    )
    features_udf = F.arrow_udf(_compute_feature_lists, "array<double>")
    training_table = (
        texts.join(F.broadcast(sample_df), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .select("id", "label", features_udf(sanitize_text("text")).alias("statistics"))
        .toArrow()
        .sort_by("id")
    )
    features = np.array(training_table["statistics"].to_numpy().tolist())
    return fit_trees(features, training_table["label"].to_numpy(), boosting)


def with_quality_score(
    docs: DataFrame,
    model: BoostedTrees,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, 1 if ``score >= threshold``.

    ``predicted`` is 0 otherwise. Null and empty texts are scored with all-zero features. Duplicate
    rows get the same score, and empty input gives empty output. Existing ``score`` and
    ``predicted`` columns are replaced; all other columns are preserved.
    """

    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_statistics(texts)))

    # Mark the UDF nondeterministic so a downstream filter on the score does not evaluate it twice.
    score_udf = F.arrow_udf(predict_proba, "double").asNondeterministic()
    scored_df = pack_row(docs, score=score_udf(sanitize_text(text_column)))
    return unpack_row(
        scored_df, score="score", predicted=(F.col("score") >= threshold).cast("int")
    )


def _compute_feature_lists(texts: pa.Array) -> pa.Array:
    features = text_statistics(texts)
    return to_list_array(features.ravel(), np.full(*features.shape))
