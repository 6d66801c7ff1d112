"""Tests comparing per-prediction feature attributions to exact Shapley values on synthetic data."""

from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelkeel.operators.core.frames import with_random_key
from modelkeel.operators.monitoring.shapley import (
    attribute_predictions,
    mean_contributions,
)
from tests.support import assert_rows

FEATURES = ["a", "b", "c", "unused"]


def make_sql_model(sql):
    return lambda df, output_col: df.withColumn(output_col, F.expr(sql))


def exact_shapley_values(model, inputs, baselines):
    """Return each feature's marginal contribution, averaged over all feature permutations."""
    orderings = list(permutations(FEATURES))
    values = pd.DataFrame(0.0, inputs.index, FEATURES)
    for ordering in orderings:
        current = baselines.set_axis(inputs.index)
        for name in ordering:
            prev_prediction = current.eval(model)
            current = current.assign(**{name: inputs[name]})
            values[name] += (current.eval(model) - prev_prediction) / len(orderings)
    return values


@pytest.mark.parametrize(
    ("model", "walks", "is_exact"),
    [("2 * a + b * c - a * b", 3, True), ("a * b * c", 29, False)],
)
def test_contributions_match_shapley_values_over_baseline_rows(
    spark, model, walks, is_exact
):
    pdf = pd.DataFrame(np.random.default_rng(0).normal(size=(30, 4)), columns=FEATURES)
    df = spark.createDataFrame(pdf.assign(id=pdf.index))
    ordered = (
        with_random_key(df, "id", 0)
        .toPandas()
        .sort_values("_lot")
        .set_index("id")[FEATURES]
    )
    baselines = pd.concat(
        ordered.iloc[np.roll(range(30), -shift)] for shift in range(1, walks + 1)
    )
    inputs = pd.concat([ordered] * walks)
    expected = (
        exact_shapley_values(model, inputs.reset_index(drop=True), baselines)
        .groupby(inputs.index)
        .mean()
    )

    attributions = attribute_predictions(
        df.repartition(5), FEATURES, make_sql_model(model), "id", walks
    )
    actual = attributions.toPandas().pivot(index="id", columns="feature_name")
    tolerance = 1e-9 if is_exact else np.linalg.norm(actual["error"])
    assert np.linalg.norm(actual["contribution"] - expected) < tolerance
    assert not actual["contribution"]["unused"].any()
    totals = actual["contribution"].sum(axis=1) + actual["base_value"]["a"]
    assert np.allclose(totals, pdf.eval(model)) and np.allclose(
        totals, actual["prediction"]["a"]
    )


@pytest.mark.parametrize(
    ("model", "expected"),
    [
        ("if(shop IS NULL, 'no', 'yes')", [(1, "no", 1.0), (2, "yes", 1.0)]),
        (
            "if(shop IS NULL, map('no', 1D), map('no', 0.25D, 'yes', 0.75D))",
            [(1, "no", 0.75), (2, "no", -0.75), (2, "yes", 0.75)],
        ),
    ],
)
def test_explains_classes_and_probabilities_and_passes_nulls_to_model(
    frame, model, expected
):
    df = frame("id int, shop string", [(1, None), (2, "a")])
    attributions = attribute_predictions(
        df, ["shop", "id"], make_sql_model(model), "id", walks=1
    )
    actual = attributions.where("contribution != 0 OR error IS NOT NULL")
    assert_rows(actual.select("id", "class_name", "contribution"), expected)
    importances = mean_contributions(attributions).where("importance > 0")
    assert_rows(
        importances.select("class_name", "feature_name"),
        [("no", "shop"), ("yes", "shop")],
    )


def test_handles_single_row_null_prediction_and_empty_input(frame):
    def explain_rows(*rows):
        return attribute_predictions(
            frame("id int, v double", rows), ["v"], make_sql_model("v"), "id"
        )

    assert_rows(explain_rows((1, 2.0)), [(1, None, "v", 0.0, 0.0, 2.0, 2.0)])
    assert_rows(explain_rows((1, None)), [(1, None, "v", None, None, None, None)])
    assert explain_rows().isEmpty()


def test_large_input_uses_bounded_partitions_without_object_or_sort_aggregates(
    spark, capsys
):
    partition_sizes = []

    def counting_model(steps_df, output_col):
        partition_sizes.extend(
            n for _, n in steps_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return make_sql_model("a + b")(steps_df, output_col)

    df = spark.range(100_000).selectExpr(
        "id", *(f"double(id) AS {name}" for name in FEATURES)
    )
    attribute_predictions(df, FEATURES, counting_model, "id", walks=4).explain()
    assert (
        sum(partition_sizes) == 100_000 * 4 * 2 * len(FEATURES)
        and max(partition_sizes) < 600_000
    )
    plan = capsys.readouterr().out
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan
