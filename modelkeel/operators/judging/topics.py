"""Cluster each group's questions into topics by word co-occurrence.

A fixed number of *seed* words is sampled per group, with every question weighted equally. Each
remaining word joins the *cluster* of the seed it co-occurs with most, so the full vocabulary is
used and stays in a DataFrame. Words not connected to any seed through shared questions form
additional clusters. Each group's fixed-size cluster co-occurrence matrix is then partitioned into
*themes*, and every question is assigned a theme by a weighted vote of its words.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import (
    alias_sql_exprs,
    pack_keys,
    fill_null,
    make_row_udf,
)
from modelkeel.functions.numbers import random_fraction
from modelkeel.functions.text import normalize_text, words
from modelkeel.operators.core.joins import join_per_key
from modelkeel.operators.core.ordering import top_per_group
from modelkeel.workspace import pin

NO_TOPIC = "disparate"
MIN_GROUP_ROWS = 10
MIN_TOPIC_PERCENT = 15
_NUM_SEEDS = 128
_MAX_NAME_WORDS = 3
_QUESTION_KEYS = ("_group", "_question")
_WORD_KEYS = ("_group", "word")


def with_topics(
    df: DataFrame, group_cols: Sequence[str], question_col: str = "question"
) -> DataFrame:
    """Add a ``topic`` column, naming each topic after up to three of its words.

    Every topic contains at least 15% of its group. The remaining questions, and all questions in
    groups with fewer than 10 rows, get `NO_TOPIC`.
    """
    keyed_df = pin(
        df.withColumns(
            {"_group": pack_keys(group_cols), "_question": F.xxhash64(question_col)}
        )
    )
    distinct_df = keyed_df.groupBy(*_QUESTION_KEYS, question_col).agg(
        F.count("*").alias("copies")
    )
    unique_words = F.array_distinct(words(normalize_text(question_col)))
    questions_df = pin(
        distinct_df.select(*_QUESTION_KEYS, "copies", unique_words.alias("words"))
    )
    token_cols = alias_sql_exprs(size="size(words)", word="explode(words)")
    tokens_df = questions_df.select(*_QUESTION_KEYS, "copies", *token_cols)
    tokens_df = _expand_word_clusters(tokens_df, _sample_seed_words(tokens_df))
    token_themes_df = pin(
        join_per_key(tokens_df, _assign_themes(tokens_df), ["_group", "seed"])
    )
    # Words vote for their theme, weighted by `loyalty`. A question with no words gets no theme.
    question_themes_df = pin(
        token_themes_df.groupBy(*_QUESTION_KEYS, "_theme")
        .agg(F.round(F.sum("loyalty"), 9).alias("votes"))
        .groupBy(*_QUESTION_KEYS)
        .agg(F.expr("max(struct(votes, _theme))._theme AS _theme"))
    )
    topics_df = join_per_key(
        question_themes_df,
        _topic_names(questions_df, token_themes_df, question_themes_df),
        ["_group", "_theme"],
    )
    labelled_df = join_per_key(keyed_df, topics_df, _QUESTION_KEYS, "left")
    return labelled_df.select(*df.columns, fill_null("topic", NO_TOPIC).alias("topic"))


def _sample_seed_words(tokens_df: DataFrame) -> DataFrame:
    """Select seed words by weighted sampling without replacement (Efraimidis and Spirakis 2006).

    A question's weight is split evenly among its words, so a theme gets a proportional share of
    the seeds regardless of its vocabulary size.
    """
    weights_df = tokens_df.groupBy(*_WORD_KEYS).agg(
        F.expr("round(sum(copies / size), 9) AS weight")
    )
    sample_key = -F.log1p(-random_fraction(0, "word")) / F.col("weight")
    sample_df = top_per_group(weights_df, ["_group"], [sample_key, "word"], _NUM_SEEDS)
    return sample_df.selectExpr(*_WORD_KEYS, "word AS joins")


def _expand_word_clusters(tokens_df: DataFrame, frontier_df: DataFrame) -> DataFrame:
    """Expand clusters from the seed words, labelling every token with its cluster's ``seed``."""
    tokens_df = tokens_df.withColumn("seed", F.lit(None).cast("string"))
    previous_count = 0
    while True:
        joined_df = join_per_key(tokens_df, frontier_df, _WORD_KEYS, "left")
        tokens_df = pin(
            joined_df.withColumn("seed", F.coalesce("seed", "joins")).drop("joins")
        )
        assigned_count, total_count = tokens_df.agg(
            F.count("seed"), F.count("*")
        ).first()
        assigned_df = tokens_df.filter("seed IS NOT NULL")
        if assigned_count == total_count:
            return assigned_df
        if assigned_count == previous_count:
            return assigned_df.unionByName(
                _cluster_remaining_words(tokens_df.filter("seed IS NULL"))
            )
        question_seeds_df = assigned_df.select(*_QUESTION_KEYS, "seed").distinct()
        doc_freq_df = question_seeds_df.groupBy("_group", "seed").agg(
            F.count("*").alias("reach")
        )
        candidates_df = (
            tokens_df.filter("seed IS NULL")
            .drop("seed")
            .join(question_seeds_df, list(_QUESTION_KEYS))
        )
        # Normalize by each cluster's document frequency so stop words don't absorb every word.
        best_seed = "max(struct(count / reach * count, seed)).seed AS joins"
        counts_df = join_per_key(
            candidates_df.groupBy(*_WORD_KEYS, "seed").count(),
            doc_freq_df,
            ["_group", "seed"],
        )
        frontier_df = counts_df.groupBy(*_WORD_KEYS).agg(F.expr(best_seed))
        previous_count = assigned_count


def _cluster_remaining_words(tokens_df: DataFrame) -> DataFrame:
    """Find the connected components of unassigned words by propagating the minimum label.

    The components are then hashed into at most `_NUM_SEEDS` additional clusters.
    """
    tokens_df = tokens_df.withColumns({"seed": F.col("word"), "has_moved": F.lit(True)})
    while not tokens_df.filter("has_moved").isEmpty():
        question_labels_df = tokens_df.groupBy(*_QUESTION_KEYS).agg(
            F.min("seed").alias("nearby")
        )
        propagated_df = join_per_key(tokens_df, question_labels_df, _QUESTION_KEYS)
        word_labels_df = propagated_df.groupBy(*_WORD_KEYS).agg(
            F.min("nearby").alias("nearby")
        )
        updates = {
            "seed": F.col("nearby"),
            "has_moved": F.col("nearby") != F.col("seed"),
        }
        tokens_df = pin(
            join_per_key(tokens_df, word_labels_df, _WORD_KEYS)
            .withColumns(updates)
            .drop("nearby")
        )
    # Words never contain spaces, so these IDs cannot collide with a seed word.
    cluster_id = F.concat(
        F.lit("outer "), F.pmod(F.xxhash64("seed"), F.lit(_NUM_SEEDS))
    )
    return tokens_df.withColumn("seed", cluster_id).drop("has_moved")


def _assign_themes(tokens_df: DataFrame) -> DataFrame:
    """Return each word cluster's ``_theme`` and its affinity to that theme, as ``loyalty``."""
    schema = "array<struct<seed: string, _theme: int, loyalty: double>>"
    merge_udf = make_row_udf(_merge_clusters_into_themes, schema)
    return (
        tokens_df.groupBy(*_QUESTION_KEYS, "copies")
        .agg(F.collect_set("seed").alias("circles"))
        .withColumn("a", F.explode("circles"))
        .withColumn("b", F.explode("circles"))
        .filter("a <= b")
        .groupBy("_group", "a", "b")
        .agg(F.sum("copies").alias("count"))
        .groupBy("_group")
        .agg(F.collect_list(F.struct("a", "b", "count")).alias("links"))
        .select("_group", F.inline(merge_udf("links")))
    )


def _topic_names(
    questions_df: DataFrame, token_themes_df: DataFrame, question_themes_df: DataFrame
) -> DataFrame:
    """Return ``(_group, _theme, topic)`` for each theme that belongs to a topic."""
    theme_keys = ["_group", "_theme"]
    count_aggs = alias_sql_exprs(count="sum(copies)")
    assigned_df = questions_df.join(
        question_themes_df, list(_QUESTION_KEYS), "left"
    ).fillna(-1, "_theme")
    word_counts_df = (
        token_themes_df.join(question_themes_df, [*_QUESTION_KEYS, "_theme"])
        .groupBy(*theme_keys, "word")
        .agg(*count_aggs)
    )
    top_words_df = top_per_group(
        word_counts_df, theme_keys, [F.desc("count"), "word"], _MAX_NAME_WORDS
    )
    name_udf = make_row_udf(_name_topics, "array<struct<_theme: int, topic: string>>")
    # An entry with a null word holds the row count of its theme.
    return (
        top_words_df.unionByName(
            assigned_df.groupBy(*theme_keys).agg(*count_aggs), allowMissingColumns=True
        )
        .groupBy("_group")
        .agg(F.collect_list(F.struct("_theme", "word", "count")).alias("usage"))
        .select("_group", F.inline(name_udf("usage")))
    )


def _merge_clusters_into_themes(links: list[dict]) -> list[tuple[str, int, float]]:
    """Merge word clusters into themes by greedy modularity maximization.

    Merging stops when no two themes co-occur more often than expected by chance.
    """
    seeds = sorted({link["a"] for link in links})
    seed_index = {seed: index for index, seed in enumerate(seeds)}
    cooccurrence = np.zeros((len(seeds), len(seeds)))
    for link in links:
        cooccurrence[seed_index[link["a"]], seed_index[link["b"]]] = link["count"]
    np.fill_diagonal(cooccurrence, 0)
    cooccurrence += cooccurrence.T
    degrees = cooccurrence.sum(axis=1)
    modularity_matrix = cooccurrence - np.outer(degrees, degrees) / max(
        degrees.sum(), 1
    )
    themes = np.eye(len(seeds))
    while (gains := np.triu(themes @ modularity_matrix @ themes.T, 1)).max() > 1e-9:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        themes[target] += themes[source]
        themes = np.delete(themes, source, axis=0)
    # Smoothed share of a cluster's co-occurrences within its theme, squared to downweight stop words.
    affinity = ((themes @ cooccurrence + 1) / (degrees + 2)) ** 2
    return [
        (seeds[cluster], theme, affinity[theme, cluster])
        for theme, cluster in np.argwhere(themes)
    ]


def _name_topics(usage: list[dict]) -> list[tuple[int, str]]:
    """Name a topic for each large theme, merging small themes while there are fewer than two topics."""
    usage = sorted(
        usage, key=lambda entry: (-entry["count"], entry["_theme"], entry["word"] or "")
    )
    sizes = {
        entry["_theme"]: entry["count"] for entry in usage if entry["word"] is None
    }
    total_rows = sum(sizes.values())
    if total_rows < MIN_GROUP_ROWS:
        return []
    min_topic_rows = total_rows * MIN_TOPIC_PERCENT // 100
    topics, pending_themes = [], []
    for theme, size in sizes.items():
        if theme >= 0 and (size >= min_topic_rows or len(topics) < 2):
            pending_themes.append(theme)
            if sum(sizes[member] for member in pending_themes) >= min_topic_rows:
                topics.append(pending_themes)
                pending_themes = []
    topic_names = []
    for themes in topics:
        top_words = [
            entry["word"]
            for entry in usage
            if entry["word"] and entry["_theme"] in themes
        ]
        topic_names += [
            (theme, " ".join(top_words[:_MAX_NAME_WORDS])) for theme in themes
        ]
    return topic_names
