"""Tests for permutation importance on holdout data and its underlying learners."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.operators.core.frames import with_random_key
from modelkeel.operators.learning import learners
from modelkeel.operators.learning.learners import (
    BoostedTrees,
    pretrained_learner,
    linear_model,
)
from modelkeel.operators.monitoring.importance import feature_importance
from modelkeel.operators.monitoring.permutation import (
    HoldoutSettings,
    permutation_importance,
    explode_permutations,
)
from tests.support import assert_rows, records

QUICK_TREES = BoostedTrees(trees=6, depth=3, rate=0.3, bins=32)


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"id": range(3000), "x": np.sort(rng.normal(size=3000)), "fee": 1.0}
    )
    pdf["noise"], pdf["shop"] = rng.normal(size=3000), rng.choice(["a", "b", "c"], 3000)
    pdf["ticket"] = rng.permutation(3000).astype(str)
    return pdf.assign(y=3 * pdf["x"] + 2 * (pdf["shop"] == "a") + rng.normal(size=3000))


def collect_importances(importance_df):
    return {row.feature_name: row.importance for row in importance_df.collect()}


def test_permutes_single_column_across_partitions(spark, table):
    df = with_random_key(
        spark.createDataFrame(table).repartitionByRange(4, "x"), "id", 0
    )
    exploded = explode_permutations(df, ["x", "shop"]).toPandas().sort_values("id")
    permuted = exploded[exploded["_shuffled"] == "x"].reset_index(drop=True)
    assert (
        sorted(permuted["x"]) == list(table["x"])
        and abs(permuted["x"].corr(table["x"])) < 0.06
    )
    assert permuted["shop"].equals(table["shop"])


def test_pretrained_model_losses_match_numpy(spark, table):
    def predict(batch):
        return pd.DataFrame({"prediction": 3 * batch["x"] + 2 * (batch["shop"] == "a")})

    def mse(batch):
        return ((predict(batch)["prediction"] - batch["y"]) ** 2).mean()

    df = spark.createDataFrame(table)
    features = ["x", "shop", "noise"]
    ordered = with_random_key(df, "id", 5).toPandas().sort_values("_lot")
    permuted_losses = {
        name: np.mean(
            [mse(ordered.assign(**{name: np.roll(ordered[name], -n)})) for n in (1, 2)]
        )
        for name in features
    }
    holdout = HoldoutSettings(share=1, repeats=2, seed=5)
    actual = permutation_importance(
        df, features, F.col("y"), pretrained_learner(predict), "id", holdout
    )
    base_loss = float(mse(table))
    assert_rows(
        actual,
        [
            (name, float(loss) - base_loss, base_loss)
            for name, loss in permuted_losses.items()
        ],
    )


def test_boosted_trees_assign_negligible_importance_to_ids_and_constants(spark, table):
    df = spark.createDataFrame(table).withColumn(
        "noise", F.expr("if(id % 7 = 0, NULL, noise)")
    )
    features = ["x", "shop", "noise", "fee", "ticket"]
    actual = collect_importances(
        permutation_importance(df, features, F.col("y"), QUICK_TREES)
    )
    assert (
        actual["x"] == pytest.approx(18, rel=0.2)
        and actual["shop"] > 1
        and actual["fee"] == 0
    )
    assert abs(actual["ticket"]) < 0.05 and abs(actual["noise"]) < 0.05


@pytest.mark.parametrize(
    "target", ["x > 0", "CASE WHEN x > 1 THEN 'high' ELSE string(x < 0) END"]
)
def test_classification_uses_log_loss(spark, table, target):
    df = spark.createDataFrame(table)
    trees = BoostedTrees(trees=2, depth=2, bins=32)
    actual = records(permutation_importance(df, ["x", "noise"], F.expr(target), trees))
    assert actual[0]["base_loss"] < math.log(2) / 2 < actual[0]["importance"]
    assert abs(actual[1]["importance"]) < 0.02


def test_importance_is_independent_of_row_order_with_duplicate_values(
    spark, table, monkeypatch
):
    monkeypatch.setattr(learners, "_TASK_VALUES", 1000)
    rounded_df = spark.createDataFrame(table).withColumns(
        {"x": F.round("x"), "y": F.round("y", -1)}
    )
    dfs = rounded_df, rounded_df.orderBy(F.desc("id")).repartition(5)
    actual = [
        permutation_importance(df, ["x", "shop"], F.col("y"), linear_model, "id")
        for df in dfs
    ]
    assert collect_importances(actual[0]) == pytest.approx(
        collect_importances(actual[1]), rel=1e-9
    )


def test_feature_importance_supports_permutation_ranking(spark, table):
    df = spark.createDataFrame(table)
    actual = collect_importances(
        feature_importance(df, ["x", "shop", "fee"], F.col("y"), linear_model)
    )
    assert actual == pytest.approx({"x": 0.91, "shop": 0.09, "fee": 0}, abs=0.02)


def test_rejects_id_target_and_returns_null_or_zero_for_tiny_inputs(spark, table):
    df = spark.createDataFrame(table)
    with pytest.raises(InvalidInputError, match="is it an id"):
        permutation_importance(df, ["x"], F.col("ticket"))
    assert_rows(
        permutation_importance(df.limit(1), ["x"], F.col("y")), [("x", None, None)]
    )
    assert collect_importances(
        permutation_importance(df.limit(6), ["x"], F.col("y"), key="id")
    ) == {"x": 0}
