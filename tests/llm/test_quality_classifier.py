"""Tests for the quality classifier, its text statistics and its gradient-boosted trees."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.llm import queries
from modelkeel.llm.boosting import BoostingConfig, fit_trees
from modelkeel.llm.quality_classifier import fit_quality_classifier, with_quality_score
from modelkeel.llm.text_statistics import compute_named_statistics, text_statistics
from modelkeel.plans.tables import load
from tests.llm.support import generate_prose
from tests.support import data_folder, records


def test_statistics_match_hand_computed_values():
    stats = compute_named_statistics(
        pa.array(["Go go go go.\nGo go go go.\n\nEND #1", ""])
    )
    expected = {
        "words": 10,
        "words_per_line": 10 / 3,
        "repeated_lines": 1 / 3,
        "repeated_1_grams": 5 / 10,
        "repeated_2_grams": 3 / 9,
        "repeated_5_grams": 0,
        "commonest_word": 4 / 10,
        "shouted_words": 1 / 10,
        "sentence_ends": 2 / 10,
        "symbols": 1 / 33,
    }
    assert {name: stats[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in stats.values())


def test_statistics_are_independent_of_batching():
    texts = [
        "a b a b a",
        "",
        "b a b",
        generate_prose(1, 500_000),
        "a",
        generate_prose(2, 50, 7) * 2,
    ]
    unbatched = np.vstack([text_statistics(pa.array([text])) for text in texts])
    assert text_statistics(pa.array(texts)) == pytest.approx(unbatched)


def test_trees_learn_interaction_and_vectorized_scores_match_traversal():
    rows = np.random.default_rng(0).random((4000, 3))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)
    model = fit_trees(rows[:3000], labels[:3000], BoostingConfig())
    scores = model.probabilities(rows[3000:])
    assert ((scores > 0.5) == labels[3000:]).mean() > 0.97

    def traverse_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    for row, score in zip(rows[3000:3020], scores, strict=False):
        margin = model.bias + sum(
            traverse_tree(row, *tree) for tree in zip(*model[1:], strict=True)
        )
        assert score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_held_out_recall_meets_thresholds(spark):
    tables = data_folder("sf0.1")
    labels = load(spark, tables, "labels")
    rows = records(queries.quality_scores(spark, tables).join(labels, "doc_id"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    held_out = [row for row in rows if row["held_out"]]
    recall = {
        label: np.mean(
            [row["predicted"] == label for row in held_out if row["quality"] == label]
        )
        for label in (0, 1)
    }
    # Label noise limits the recall any classifier can reach on the minority class.
    assert recall[1] > 0.98 and recall[0] > 0.7


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark):
    docs, labels = (
        load(spark, data_folder("sf0.01"), name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "quality", F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    )
    baseline_scores, perturbed_scores = (
        sorted(queries.score_quality(*tables).select("doc_id", "score").collect())
        for tables in ((docs, labels), (docs.repartition(5), flipped_labels))
    )
    assert baseline_scores == perturbed_scores


def test_detects_trailing_junk_in_long_text(corpus, frame):
    junk = " ### $$$" * 4000
    docs = corpus([generate_prose(n, 3000) + junk * (n % 2) for n in range(60)])
    labels = frame("doc_id long, quality int", [(n, 1 - n % 2) for n in range(58)])
    model = fit_quality_classifier(docs, labels, max_training_rows=50)
    scored = with_quality_score(docs.filter("doc_id >= 58"), model).orderBy("doc_id")
    assert [row.predicted for row in scored.collect()] == [1, 0]


def test_scores_all_edge_case_rows(odd_corpus, frame):
    label_rows = [(1, 0), (4, 1), (6, 1), (6, 0), (None, 1), (5, None), (2, 7), (99, 1)]
    model = fit_quality_classifier(
        odd_corpus, frame("doc_id long, quality int", label_rows)
    )
    assert model.bias == pytest.approx(math.log(1.25 / 2.25))
    scores = [
        row.score
        for row in with_quality_score(odd_corpus, model).select("score").collect()
    ]
    assert len(scores) == 10 and all(0 < score < 1 for score in scores)


def test_score_defaults_to_one_half_without_labels(odd_corpus, frame):
    labels = frame("doc_id long, quality int", [])
    scored = with_quality_score(odd_corpus, fit_quality_classifier(odd_corpus, labels))
    assert scored.select("score", "predicted").distinct().collect() == [(0.5, 1)]
    with pytest.raises(InvalidInputError):
        fit_quality_classifier(odd_corpus, labels, max_training_rows=10**9)


def test_histogram_splits_match_exhaustive_search():
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 12, (600, 4)).astype(float)
    labels = (
        rng.random(600) < (rows[:, 0] * rows[:, 1] + 9 * rows[:, 2]) / 150
    ).astype(float)
    config = BoostingConfig(trees=5, depth=2)
    model = fit_trees(rows, labels, config)
    margins = np.full(len(rows), model.bias)

    def grow_tree(node_mask, probs, depth):
        def compute_leaf_weight(mask):
            hessian = (probs * (1 - probs))[mask].sum() + config.shrinkage
            return (labels - probs)[mask].sum() / hessian

        def score_leaf(mask):
            return compute_leaf_weight(mask) * (labels - probs)[mask].sum()

        splits = (
            node_mask & (column <= value)
            for column in rows.T
            for value in np.unique(column)
        )
        left = max(
            splits, key=lambda split: score_leaf(split) + score_leaf(node_mask & ~split)
        )
        if (
            depth
            and score_leaf(left) + score_leaf(node_mask & ~left) - score_leaf(node_mask)
            >= config.min_gain
        ):
            return grow_tree(left, probs, depth - 1) + grow_tree(
                node_mask & ~left, probs, depth - 1
            )
        return node_mask * compute_leaf_weight(node_mask)

    for _ in range(config.trees):
        root_mask, probs = np.ones(len(rows), bool), 1 / (1 + np.exp(-margins))
        margins += config.learning_rate * grow_tree(root_mask, probs, config.depth)
    assert model.probabilities(rows) == pytest.approx(1 / (1 + np.exp(-margins)))
