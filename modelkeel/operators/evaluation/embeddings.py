"""Embedding model benchmarks. Vector DataFrames must have an ``id`` and a valid ``vector``."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.functions.numbers import correlation
from modelkeel.operators.core.guards import require_rows
from modelkeel.operators.core.kmeans import fit_centres, nearest_centre
from modelkeel.operators.core.ordering import top_per_group
from modelkeel.operators.evaluation.classification import score_counts
from modelkeel.workspace import pin


def ranking_scores(
    hits: DataFrame, judgments: DataFrame, by: Sequence[str], k: int
) -> DataFrame:
    """Compute mean nDCG, MAP, MRR and recall at ``k`` for each group of queries.

    ``hits`` has ``(query_id, passage_id, place)`` and ``judgments`` has ``(by..., query_id,
    passage_id, grade)``. Only queries with at least one positive grade are included.
    """
    query_keys = [*by, "query_id"]
    relevant = (
        judgments.filter("passage_id IS NOT NULL AND grade > 0")
        .groupBy(*query_keys, "passage_id")
        .agg(F.max("grade").alias("grade"))
    )
    ideal_dcg = (
        top_per_group(relevant, ["query_id"], [F.desc("grade")], k)
        .groupBy("query_id")
        .agg(F.expr("sum(grade / log2(place + 1)) AS ideal"))
    )
    hit_stats = (
        hits.filter(F.col("place") <= k)
        .join(relevant, ["query_id", "passage_id"])
        .withColumn(
            "so_far",
            F.row_number().over(Window.partitionBy("query_id").orderBy("place")),
        )
        .groupBy("query_id")
        .agg(
            *alias_sql_exprs(
                gain="sum(grade / log2(place + 1))",
                precisions="sum(so_far / place)",
                reciprocal="1 / min(place)",
                found="count(*)",
            )
        )
    )
    per_query = relevant.groupBy(*query_keys).count().join(ideal_dcg, "query_id")
    metric_exprs = {
        "ndcg": "gain / ideal",
        "map": "precisions / count",
        "mrr": "reciprocal",
        "recall": "found / count",
    }
    mean_exprs = {
        f"{name}_at_{k}": f"avg(zeroifnull({sql}))"
        for name, sql in metric_exprs.items()
    }
    joined = per_query.join(hit_stats, "query_id", "left")
    return joined.groupBy(*by).agg(*alias_sql_exprs(queries="count(*)", **mean_exprs))


def pair_scores(pairs: DataFrame, by: Sequence[str], positive_from: float) -> DataFrame:
    """Measure the agreement between ``similarity`` and the human ``gold`` score per group.

    Returns the Pearson and Spearman correlations, which are null if either column is constant, and
    the accuracy at the best similarity threshold. Pairs with a gold score of at least
    ``positive_from`` are treated as positive.
    """
    pairs = pin(pairs.select(*by, "similarity", "gold"))
    mid_rank = "p_through + n_through - (p + n - 1) / 2"
    accuracy = "(n_total + greatest(p_through - n_through, 0)) / (p_total + n_total)"

    def compute_ranks(score_col: str) -> DataFrame:
        counts = score_counts(pairs, F.col("gold") >= positive_from, score_col, by)
        exprs = {
            score_col: "score",
            f"{score_col}_rank": mid_rank,
            f"{score_col}_accuracy": accuracy,
        }
        return counts.select(*by, *alias_sql_exprs(**exprs))

    ranked = pairs.join(compute_ranks("similarity"), [*by, "similarity"]).join(
        compute_ranks("gold"), [*by, "gold"]
    )
    return ranked.groupBy(*by).agg(
        F.count("*").alias("pairs"),
        correlation("similarity", "gold").alias("pearson"),
        correlation("similarity_rank", "gold_rank").alias("spearman"),
        F.max("similarity_accuracy").alias("best_accuracy"),
    )


def cluster_and_score(vectors: DataFrame, seed: int = 0) -> DataFrame:
    """Run k-means with k set to the number of distinct labels, without training on the labels.

    Returns each row's ``label`` and ``cluster``, and the overall ``v_measure``.
    """
    vectors = pin(vectors.select("id", "label", "vector"))
    num_labels = vectors.select("label").distinct().count()
    if num_labels < 2:
        return vectors.selectExpr("id", "label", "0 AS cluster", "1D AS v_measure")
    centroids = fit_centres(vectors, num_labels, seed)
    cluster = nearest_centre("vector", centroids).alias("cluster")
    clustered = pin(vectors.select("id", "label", cluster))
    return clustered.withColumn(
        "v_measure", F.lit(v_measure(clustered, "label", "cluster"))
    )


def v_measure(df: DataFrame, label_col: str, cluster_col: str) -> float:
    """Compute the V-measure: twice the mutual information divided by the sum of the entropies."""
    entropies = (
        df.cube(label_col, cluster_col)
        .agg(*alias_sql_exprs(margin="grouping_id()", n="count(*)"))
        .groupBy("margin")
        .agg(F.expr("ln(sum(n)) - sum(n * ln(n)) / sum(n)"))
    )
    joint_entropy, label_entropy, cluster_entropy, _ = (
        entropy for _, entropy in sorted(entropies.collect())
    )
    entropy_sum = label_entropy + cluster_entropy
    return (
        1.0
        if math.isclose(entropy_sum, 0, abs_tol=1e-12)
        else 2 * max(entropy_sum - joint_entropy, 0.0) / entropy_sum
    )


def linear_probe(train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit a logistic regression on ``train`` and return ``test`` predictions and ``accuracy``."""
    features = array_to_vector(F.col("vector")).alias("features")
    examples = require_rows(
        pin(train.select("label", features)), "the training vectors"
    )
    label_indexer = StringIndexer(inputCol="label", outputCol="class").fit(examples)
    classifier = LogisticRegression(
        labelCol="class", regParam=0.01, maxIter=30, tol=1e-4
    )
    predictions = classifier.fit(label_indexer.transform(examples)).transform(
        test.select("*", features)
    )
    predicted_label = F.lit(label_indexer.labels)[
        F.col("prediction").cast("int")
    ].alias("predicted_label")
    labelled = pin(predictions.select("id", "label", predicted_label))
    accuracy = labelled.agg(F.expr("avg(int(label = predicted_label))")).first()[0]
    return labelled.withColumn("accuracy", F.lit(accuracy).cast("double"))
