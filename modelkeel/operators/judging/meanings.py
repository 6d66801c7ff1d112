"""Cluster each group's texts into topics by the cosine similarity of their embeddings.

Every row in a group is assigned to the nearest of a few dozen k-means *cells*, and each cell is
aggregated to a row count and a sum of unit vectors. These give the exact mean cosine similarity
between any two cells, so cells are merged into topics without rescanning the rows. Any number of
groups, of any size, can therefore be clustered in the same few steps.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.columns import collect_in_order, pack_keys, fill_null
from modelkeel.functions.matching import cosine_scores
from modelkeel.functions.numbers import random_fraction
from modelkeel.functions.text import normalize_text, words
from modelkeel.functions.vectors import to_matrix, normalize_rows, unit_vector
from modelkeel.operators.core.joins import join_per_key
from modelkeel.operators.core.neighbors import find_top_k_matches
from modelkeel.operators.core.ordering import top_per_group
from modelkeel.operators.judging.topics import MIN_GROUP_ROWS, MIN_TOPIC_PERCENT
from modelkeel.workspace import pin, materialize_as_parquet

NO_TOPIC_NO = -1

_POINT_KEYS = ["_group", "_digest"]
_TOPIC_KEYS = ["_group", "topic_no"]
# With fewer rows, some clustering looks significant by chance even if all texts mean the same.
_MIN_SIGNIFICANT_ROWS = 40


@dataclass(frozen=True)
class ClusteringSettings:
    """Settings for topic clustering and keyword extraction.

    A topic contains at least ``min_percent`` of its group, rounded down. Topics are separated only
    if that raises the mean within-topic cosine similarity by ``contrast``. A group's ``cells`` are
    fitted by k-means on a sample of ``placing_rows`` distinct vectors; all rows are then assigned
    to a cell and counted.
    """

    min_percent: int = MIN_TOPIC_PERCENT
    min_group_rows: int = MIN_GROUP_ROWS
    contrast: float = 0.04
    keywords: int = 5
    cells: int = 32
    placing_rows: int = 1000
    seed: int = 0


def with_semantic_topics(
    df: DataFrame,
    group_cols: Sequence[str],
    vector_col: str,
    text_col: str,
    settings: ClusteringSettings = ClusteringSettings(),
) -> DataFrame:
    """Add ``topic_no``, starting at 0 for a group's largest topic, and the topic's ``keywords``.

    Vectors must be finite, non-zero and of equal dimension. Identical vectors get the same topic.
    Rows that match no topic, and all rows of a small group, get `NO_TOPIC_NO` and no keywords.
    """
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), vector_col).alias(f"half_{salt}") for salt in (0, 1))
    )
    keyed_df = pin(df.withColumns({"_group": pack_keys(group_cols), "_digest": digest}))
    distinct_df = keyed_df.groupBy(*_POINT_KEYS).agg(
        F.count("*").alias("rows"), F.first(vector_col).alias("raw")
    )
    points_df = pin(
        distinct_df.select(*_POINT_KEYS, "rows", unit_vector("raw").alias("vector"))
    )
    assigned_df = pin(points_df.join(_nearest_cells(points_df, settings), _POINT_KEYS))
    vector_sum = Summarizer.sum(
        array_to_vector(F.col("vector")), F.col("rows").cast("double")
    )
    cells_df = assigned_df.groupBy("_group", "cell").agg(
        F.sum("rows").alias("rows"), vector_to_array(vector_sum).alias("vector")
    )
    schema = assigned_df.select(
        "_group", "cell", F.lit(None).cast("int").alias("topic_no")
    ).schema
    topics_df = cells_df.groupBy("_group").applyInArrow(
        lambda cells: _merge_cells(cells, settings), schema
    )
    point_topics_df = assigned_df.select(*_POINT_KEYS, "cell").join(
        materialize_as_parquet(topics_df), ["_group", "cell"]
    )
    labelled_df = pin(keyed_df.join(point_topics_df.drop("cell"), _POINT_KEYS))
    result_df = join_per_key(
        labelled_df,
        _extract_keywords(labelled_df, text_col, settings.keywords),
        _TOPIC_KEYS,
        "left",
    )
    return result_df.select(
        *df.columns, "topic_no", fill_null("keywords", []).alias("keywords")
    )


def _extract_keywords(
    labelled_df: DataFrame, text_col: str, num_keywords: int
) -> DataFrame:
    """Return each topic's top words, ranked by frequency in the topic times rarity in the group.

    This is class-based TF-IDF, which treats each topic as one document (Grootendorst 2022).
    """
    terms_df = labelled_df.select(
        *_TOPIC_KEYS, F.explode(words(normalize_text(text_col))).alias("word")
    )
    terms_df = pin(terms_df.groupBy(*_TOPIC_KEYS, "word").count())
    totals_df = terms_df.groupBy("_group").agg(F.sum("count").alias("all_words"))
    group_frequency = F.sum("count").over(Window.partitionBy("_group", "word"))
    frequencies_df = join_per_key(
        terms_df.withColumn("in_group", group_frequency), totals_df, ["_group"]
    )
    tf_idf = F.expr("round(count * ln(1 + all_words / in_group), 9)")
    topic_terms_df = frequencies_df.filter(F.col("topic_no") != NO_TOPIC_NO)
    top_terms_df = top_per_group(
        topic_terms_df, _TOPIC_KEYS, [tf_idf.desc(), "word"], num_keywords
    )
    return top_terms_df.groupBy(*_TOPIC_KEYS).agg(
        collect_in_order("word", "place").alias("keywords")
    )


def _nearest_cells(points_df: DataFrame, settings: ClusteringSettings) -> DataFrame:
    # Sample vectors without replacement, weighted by row count (Efraimidis and Spirakis 2006).
    sample_key = -F.log1p(-random_fraction(settings.seed, "_digest")) / F.col("rows")
    sample_df = top_per_group(
        points_df, ["_group"], [sample_key, "_digest"], settings.placing_rows
    )
    schema = points_df.selectExpr("_group", "rows AS candidate_id", "vector").schema
    centroids_df = sample_df.groupBy("_group").applyInArrow(
        lambda sample: _fit_centroids(sample, settings), schema
    )
    probes_df = points_df.select(
        "_group", F.struct(*_POINT_KEYS).alias("probe_id"), "vector"
    )
    nearest_df = find_top_k_matches(
        probes_df, pin(centroids_df), ["_group"], cosine_scores, 1
    )
    return nearest_df.selectExpr("probe_id.*", "candidate_id AS cell")


def _fit_centroids(sample: pa.Table, settings: ClusteringSettings) -> pa.Table:
    """Fit spherical k-means, using the first sampled vectors as the initial centroids."""
    points = to_matrix(sample.sort_by("place")["vector"].combine_chunks())
    centroids = points[: settings.cells]
    objective = -np.inf
    while (similarities := points @ centroids.T).max(axis=1).sum() > objective + 1e-9:
        objective = similarities.max(axis=1).sum()
        labels = similarities.argmax(axis=1)
        centroids = normalize_rows((np.unique(labels)[:, None] == labels) @ points)
    group_keys = sample["_group"].take([0] * len(centroids))
    cell_ids = np.arange(len(centroids))
    vectors = pa.array(list(centroids), sample["vector"].type)
    return pa.table({"_group": group_keys, "candidate_id": cell_ids, "vector": vectors})


def _merge_cells(cells: pa.Table, settings: ClusteringSettings) -> pa.Table:
    """Cluster cells agglomeratively with Ward linkage and keep the best-scoring level as topics."""
    cells = cells.sort_by("cell")
    sizes = cells["rows"].to_numpy()
    sums = to_matrix(cells["vector"].combine_chunks())
    min_topic_rows = max(sizes.sum() * settings.min_percent // 100, 1)
    clusters, candidates = np.eye(len(cells)), []
    while True:
        candidates.append(clusters[clusters @ sizes >= min_topic_rows])
        if len(clusters) == 1:
            break
        clusters = _merge_closest(clusters, sizes, sums)
    topics = max(
        candidates, key=partial(_score_clustering, sizes, sums, settings.contrast)
    )
    labels = np.full(len(cells), NO_TOPIC_NO, np.int32)
    if sizes.sum() >= settings.min_group_rows:
        for topic_no, membership in enumerate(
            topics[np.argsort(-topics @ sizes, kind="stable")]
        ):
            labels[membership > 0] = topic_no
    return cells.select(["_group", "cell"]).append_column("topic_no", pa.array(labels))


def _merge_closest(
    clusters: np.ndarray, sizes: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    counts = clusters @ sizes
    means = clusters @ sums / counts[:, None]
    first, second = np.triu_indices(len(clusters), 1)
    distances = ((means[first] - means[second]) ** 2).sum(axis=1).round(9)
    closest = (distances / (1 / counts[first] + 1 / counts[second])).argmin()
    pair = [first[closest], second[closest]]
    return np.vstack((np.delete(clusters, pair, axis=0), clusters[pair].sum(axis=0)))


def _score_clustering(
    sizes: np.ndarray, sums: np.ndarray, contrast: float, topics: np.ndarray
) -> tuple[bool, bool, float]:
    """Return a ranking key: (covers half the rows, is significant, weighted similarity gain)."""

    def compute_pair_totals(membership: np.ndarray) -> tuple[float, float]:
        counts = membership @ sizes
        return (
            max((counts * (counts - 1)).sum(), 1),
            ((membership @ sums) ** 2).sum() - counts.sum(),
        )

    total_pairs, total_similarity = compute_pair_totals(np.ones((1, len(sizes))))
    within_pairs, within_similarity = compute_pair_totals(topics)
    gain = within_similarity / within_pairs - total_similarity / total_pairs
    covers_half = 2 * (topics @ sizes).sum() >= sizes.sum()
    is_significant = gain >= contrast and sizes.sum() >= _MIN_SIGNIFICANT_ROWS
    # When no clustering is significant, the margin favours fewer, larger topics.
    margin = 0 if is_significant else contrast
    return (
        covers_half,
        is_significant,
        round((gain + margin) * within_pairs / total_pairs, 9),
    )
