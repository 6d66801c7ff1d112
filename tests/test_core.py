"""Tests for the core operators, using groups that span multiple partitions."""

import math
import random
from datetime import datetime, timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError, TooManyFailuresError
from modelkeel.functions.matching import closeness_scores, cosine_scores
from modelkeel.operators.core import guards, joins, ordering
from modelkeel.operators.core.frames import (
    stringify_nested,
    with_columns_evaluated_once,
)
from modelkeel.operators.core.grid_search import find_nearest_points
from modelkeel.operators.core.joins import join_per_key
from modelkeel.operators.core.kmeans import centres_by_angle, fit_centres
from modelkeel.operators.core.neighbors import find_top_k_matches, matches_per_tile
from modelkeel.operators.core.point_in_time import FeatureSet, point_in_time_join
from modelkeel.operators.core.quantiles import cut_points, exact_quantiles
from modelkeel.operators.evaluation.detection import iou_metric
from tests.support import assert_rows

KEYS = ["hot"] * 70 + [None] * 20 + ["a", "b", "b", "z"]


@pytest.fixture
def skewed():
    rng = random.Random(1)
    rows = [(key, order, rng.randint(-9, 9)) for order, key in enumerate(KEYS)]
    rng.shuffle(rows)
    return rows


def group_by_key(rows):
    return [
        sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        for key in set(KEYS)
    ]


def test_positions_continue_across_partitions(frame, skewed):
    numbered_df = ordering.with_position(
        frame("k string, o int, v int", skewed), ["k"], ["o"]
    )
    expected = [
        (*row, i, len(group))
        for group in group_by_key(skewed)
        for i, row in enumerate(group)
    ]
    assert_rows(numbered_df, expected)


def test_running_sums_and_maxima_continue_across_partitions(frame, skewed):
    df = frame("k string, o int, v int", skewed)
    sums, maxima = [], []
    for group in group_by_key(skewed):
        values = [value for *_, value in group]
        sums += [
            (*row, cumsum, sum(values))
            for row, cumsum in zip(group, accumulate(values))
        ]
        maxima += [
            (*row, cummax)
            for row, cummax in zip(group[::-1], accumulate(values[::-1], max))
        ]
    assert_rows(ordering.running_sums(df, ["k"], ["o"], ["v"]), sums)
    assert_rows(ordering.running_maxima(df, ["k"], [F.desc("o")], ["v"]), maxima)


def test_running_sums_split_single_group_across_partitions(spark):
    df = spark.range(3000).withColumn("k", F.lit("only"))
    sums_df = ordering.running_sums(df, ["k"], ["id"], ["id"])
    assert max(sums_df.rdd.glom().map(len).collect()) < 1500


def test_ordering_handles_empty_dataframe(frame):
    empty_df = frame("k string, v int", [])
    assert ordering.with_position(empty_df, ["k"], ["v"]).count() == 0
    assert ordering.running_sums(empty_df, [], ["v"], ["v"]).count() == 0


def test_top_per_group_applies_limit_before_shuffle(frame, skewed, capsys):
    ordering.top_per_group(
        frame("k string, o int, v int", skewed), ["k"], ["o"], 2
    ).explain()
    assert "Partial" in capsys.readouterr().out


@pytest.mark.parametrize("task_values", [2, 1000])
@pytest.mark.parametrize("keys", [["k"], []])
def test_quantiles_match_numpy_for_split_and_unsplit_groups(
    frame, skewed, keys, task_values
):
    invalid_rows = [
        ("hot", 0, math.nan),
        ("hot", 0, None),
        *[("void", 0, math.inf)] * 3,
    ]
    levels = {"low": 0, "third": 1 / 3, "p99": 0.99, "high": 1}
    df = frame("k string, o int, v double", skewed + invalid_rows)
    result_df = exact_quantiles(
        df, keys, "v", levels, [F.max("o").alias("last")], task_values
    )

    def summarize(rows):
        quantiles = np.quantile([value for *_, value in rows], list(levels.values()))
        return max(order for _, order, _ in rows), *quantiles.tolist()

    per_key = [(group[0][0], *summarize(group)) for group in group_by_key(skewed)]
    assert_rows(
        result_df, [*per_key, ("void", 0, *[None] * 4)] if keys else [summarize(skewed)]
    )


def test_cut_points_are_observed_values(frame):
    df = frame("v double", [4.0, 1.0, 2.0, 2.0, math.nan])
    assert_rows(
        cut_points(df, [], "v", {"a": 0.25, "b": 0.5, "c": 0.76}), [(1.0, 2.0, 4.0)]
    )


def points(rng, count, stddev):
    """Generate points on a coarse grid to force duplicates and ties, plus a few isolated points."""
    rows = [
        (rng.choice("aab"), i, [round(rng.gauss(0, stddev), 1) or 0.1 for _ in "xy"])
        for i in range(count)
    ]
    return [*rows, ("a", -1, [500.0, -500.0]), (f"alone-{count}", -2, [1.0, 1.0])]


def brute_force_knn(probes, candidates, distance_fn, k):
    for key, probe_id, vector in probes:
        ranked = sorted(
            (round(distance_fn(vector, v), 9), c) for g, c, v in candidates if g == key
        )
        yield from (
            (probe_id, c, distance, i + 1) for i, (distance, c) in enumerate(ranked[:k])
        )


def test_tiled_top_k_matches_brute_force(frame):
    rng = random.Random(2)
    probes = points(rng, 40, 0.3)
    candidates = points(rng, 150, 0.3)
    matches_df = find_top_k_matches(
        frame("g string, probe_id int, vector array<double>", probes),
        frame("g string, candidate_id int, vector array<double>", candidates),
        ["g"],
        cosine_scores,
        k=3,
        tile_rows=32,
    )

    def negated_cosine(a, b):
        return -float(np.dot(a, b)) / math.hypot(*a) / math.hypot(*b)

    expected = brute_force_knn(probes, candidates, negated_cosine, 3)
    assert_rows(matches_df.withColumn("score", -F.col("score")), list(expected))


@pytest.mark.parametrize("count", [400, 1600])
def test_partition_size_stays_bounded_as_vector_count_grows(spark, count):
    df = spark.range(count).selectExpr("id DIV 4 AS g", "id", "array(1D, id) AS vector")
    sides = (
        df.withColumnRenamed("id", f"{side}_id") for side in ("probe", "candidate")
    )
    matches_df = matches_per_tile(*sides, ["g"], closeness_scores, k=1, tile_rows=16)
    matches_pdf = matches_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(matches_pdf["probe_id"]) == list(range(count))
    assert matches_pdf["probe_id"].equals(matches_pdf["candidate_id"])
    assert matches_pdf["task"].value_counts().max() < 256


def test_nearby_centroids_are_found_for_every_row_across_chunks(frame):
    angles = np.linspace(0, 2 * math.pi, 5000, endpoint=False)
    centroids = np.column_stack([np.cos(angles), np.sin(angles)])
    vectors_df = frame(
        "id long, vector array<double>", enumerate((3 * centroids[:900]).tolist())
    )
    assigned_df = centres_by_angle(
        vectors_df, centroids, margin=1 - math.cos(1.5 * angles[1])
    )
    expected = [(n, sorted([(n - 1) % 5000, n, n + 1])) for n in range(900)]
    assert_rows(assigned_df.select("id", "near.cell"), expected)


@pytest.mark.parametrize("k", [1, 7, 300])
def test_wide_tile_with_tied_scores_matches_brute_force(frame, k):
    rng = random.Random(6)
    probes = points(rng, 8, 1)
    candidates = points(rng, 1100, 1)
    matches_df = find_top_k_matches(
        frame("g string, probe_id int, vector array<double>", probes),
        frame("g string, candidate_id int, vector array<double>", candidates),
        ["g"],
        closeness_scores,
        k,
    )
    distances_df = matches_df.withColumn("score", -F.col("score"))
    assert_rows(distances_df, list(brute_force_knn(probes, candidates, math.dist, k)))


def test_grid_search_matches_brute_force(frame):
    rng = random.Random(3)
    probes = points(rng, 60, 4)
    candidates = points(rng, 400, 1) + [("a", 1000 + i, [0.5, 0.5]) for i in range(200)]
    nearest_df = find_nearest_points(
        frame("g string, probe_id int, vector array<double>", probes),
        frame("g string, candidate_id int, vector array<double>", candidates),
        ["g"],
        dimensions=2,
        k=5,
        cell_points=4,
        grid_from=1,
    )
    distances_df = nearest_df.withColumn("score", -F.col("score"))
    assert_rows(distances_df, list(brute_force_knn(probes, candidates, math.dist, 5)))


def test_grid_search_finds_highest_iou_among_dense_boxes(frame):
    rng = random.Random(5)

    def make_boxes(count):
        for box_id in range(count):
            x, y = (rng.randrange(20) / 20 for _ in "xy")
            width, height = (rng.choice([0.05, 0.2, 0.25, 0.3, 0.9]) for _ in "xy")
            yield "image", box_id, [x, y, x + width, y + height]

    def negated_iou(a, b):
        intersection = math.prod(
            max(min(a[i + 2], b[i + 2]) - max(a[i], b[i]), 0) for i in (0, 1)
        )
        return -intersection / (
            sum((c[2] - c[0]) * (c[3] - c[1]) for c in (a, b)) - intersection
        )

    probes = [*make_boxes(150), ("image", -1, [7.0, 7.0, 8.0, 8.0])]
    candidates = list(make_boxes(900))
    matches_df = find_nearest_points(
        frame("g string, probe_id int, vector array<double>", probes),
        frame("g string, candidate_id int, vector array<double>", candidates),
        ["g"],
        dimensions=4,
        k=1,
        nearness=iou_metric(0.5),
        cell_points=2,
        grid_from=1,
    )
    best = brute_force_knn(probes, candidates, negated_iou, 1)
    expected = [
        (probe, box, -neg_iou, rank)
        for probe, box, neg_iou, rank in best
        if neg_iou <= -0.5
    ]
    assert 50 < len(expected) < len(probes)
    assert_rows(matches_df.where("score >= 0.5"), expected)


def test_joining_hot_key_to_its_aggregate_uses_skew_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(5000).selectExpr("id", "if(id < 50, id, NULL) AS k")
    joined_df = join_per_key(df, df.groupBy("k").count(), ["k"])
    means_df = joined_df.groupBy("k").agg(F.expr("sum(id / count)"))
    assert_rows(means_df, [(None, 2524.5), *((k, float(k)) for k in range(50))])
    means_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_kmeans_recovers_imbalanced_clusters_regardless_of_row_order(frame):
    rng = np.random.default_rng(4)
    means = np.repeat([[0, 0], [10, 0], [0, 10]], [300, 40, 40], axis=0)
    rows = list(enumerate((means + rng.normal(0, 0.5, means.shape)).tolist()))
    centroids = [
        fit_centres(frame("id int, vector array<double>", r), 3)
        for r in (rows, rows[::-1])
    ]
    assert np.allclose(*centroids)
    assert sorted(np.round(centroids[0]).tolist()) == [[0, 0], [0, 10], [10, 0]]


@pytest.mark.parametrize("task_rows", [1, 5, 100])
def test_point_in_time_join_excludes_future_and_stale_features(frame, task_rows):
    days = [datetime(2024, 1, 1) + timedelta(days=n) for n in range(9)]
    prices_df = frame(
        "k string, t timestamp_ntz, seq int, price int",
        [
            ("a", days[1], 1, 9),
            ("a", days[1], 2, 3),
            ("a", days[6], 3, None),
            (None, days[0], 4, 1),
        ],
    )
    rows = [("a", days[n]) for n in (0, 1, 1, 3, 4, 6)] + [(None, days[1]), ("a", None)]
    features = {
        "shop": FeatureSet(prices_df, ["price"], ["seq"], max_age=timedelta(days=2))
    }
    observations_df = frame("k string, t timestamp_ntz", rows)
    joined_df = point_in_time_join(observations_df, features, ["k"], "t", task_rows)
    expected = [None, 3, 3, 3, None, None, None, None]
    assert_rows(
        joined_df, [(*row, price) for row, price in zip(rows, expected, strict=True)]
    )


def test_row_loss_warns_above_a_tenth_and_fails_above_a_third(spark, caplog):
    df = spark.range(100)
    assert guards.guard_row_loss(df, F.col("id") >= 10, "are bad").count() == 90
    assert "WARNING" not in caplog.text
    guards.guard_row_loss(df, F.col("id") >= 33, "are bad")
    assert "WARNING" in caplog.text and "33 of 100 rows" in caplog.text
    with pytest.raises(TooManyFailuresError):
        guards.guard_row_loss(df, F.col("id") >= 34, "are bad")


@pytest.mark.parametrize("names", [["a.b"], ["Name", "name"]])
def test_ambiguous_column_names_are_rejected(names):
    with pytest.raises(InvalidInputError):
        guards.require_plain_names(names)


def test_column_evaluated_once_is_not_inlined_into_filters(spark, capsys):
    hashed_df = with_columns_evaluated_once(
        spark.range(5), digest=F.md5(F.col("id").cast("string"))
    )
    hashed_df.where("digest > 'a' AND digest < 'f'").explain()
    assert capsys.readouterr().out.count("md5(") == 1


def test_nested_columns_are_serialized_to_json(frame):
    df = frame(
        "n int, s struct<a: int>, l array<int>",
        [(1, {"a": 2}, [3]), (None, None, None)],
    )
    assert_rows(stringify_nested(df), [(1, '{"a":2}', "[3]"), (None, None, None)])


def test_broadcast_hint_is_skipped_when_few_rows_exceed_byte_limit(frame, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    for length, expect_hint in ((10, True), (1000, False)):
        df = joins.broadcast_if_small(frame("name string", ["x" * length]))
        assert (
            "broadcast" in df._jdf.queryExecution().analyzed().toString()
        ) == expect_hint
