"""Tests for embedding-based topic clustering. Questions and vectors are synthetic."""

import numpy as np

from modelkeel.operators.judging.meanings import (
    ClusteringSettings,
    with_semantic_topics,
)
from tests.support import assert_rows, assert_same, records

SCHEMA = "desk string, theme int, question string, vector array<float>"
PARAPHRASES = [
    ("reset password", "forgot login"),
    ("refund order", "money back"),
    ("ship", "send"),
]


def questions(desk, themes):
    noise = np.random.default_rng(len(themes)).normal(0, 0.08, (len(themes), 16))
    vectors = (np.eye(16)[themes] + noise) * np.arange(1, len(themes) + 1)[:, None]
    texts = (
        f"Please, {PARAPHRASES[theme % 3][n % 2]}!" for n, theme in enumerate(themes)
    )
    return [(desk, *row) for row in zip(themes, texts, vectors.tolist(), strict=True)]


def test_paraphrases_without_word_overlap_share_a_topic_across_group_sizes(frame):
    rows = questions("large", [0] * 2500 + [1] * 1500 + [2] * 900 + [3] * 100)
    rows += questions(None, [1] * 20) + questions("small", [0] * 5 + [1] * 4)
    topics = with_semantic_topics(frame(SCHEMA, rows), ["desk"], "vector", "question")
    expected = [
        ("large", 0, 0, ["please", "forgot", "login", "password", "reset"]),
        ("large", 1, 1, ["back", "money", "order", "refund", "please"]),
        ("large", 2, 2, ["send", "ship", "please"]),
        (None, 1, 0, ["please", "back", "money", "order", "refund"]),
        *(
            (desk, theme, -1, [])
            for desk, theme in (("large", 3), ("small", 0), ("small", 1))
        ),
    ]
    assert_rows(
        topics.select("desk", "theme", "topic_no", "keywords").distinct(), expected
    )


def test_merges_small_clusters_and_groups_duplicates_regardless_of_row_order(frame):
    rows = questions("a", list(range(10)) * 12)
    rows += [(*rows[0][:2], None, rows[0][3])] * 30
    input_dfs = frame(SCHEMA, rows), frame(SCHEMA, rows[::-1]).repartition(5)
    args = [], "vector", "question", ClusteringSettings(keywords=1)
    first, second = (records(with_semantic_topics(df, *args)) for df in input_dfs)
    assert_same(first, second)
    labels = np.array([row["topic_no"] for row in first])
    assert (
        len({(row["theme"], row["topic_no"]) for row in first}) == 10
        and labels.max() >= 1
    )
    assert (labels >= 0).mean() >= 0.5 and np.bincount(labels[labels >= 0]).min() >= 22
