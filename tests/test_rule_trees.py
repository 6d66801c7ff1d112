"""Tests that decision trees find the optimal split, even when it isolates very few rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelkeel.operators.insights.error_tree import error_tree


@pytest.mark.parametrize("size", [50_000, 500_000])
def test_separates_upper_tail_errors_from_missing_values(spark, size):
    amount_sql = "CASE WHEN id % 100 = 0 THEN NULL WHEN id = 1 THEN double('NaN') ELSE id / 8 END"
    df = spark.range(size).selectExpr("id", f"{amount_sql} AS amount")
    nodes = error_tree(df, ["amount"], F.col("id") >= size - 25, depth=1)
    worst_node = nodes.orderBy(F.desc("error_rate")).first()
    assert (
        worst_node.row_count
        == worst_node.errors
        == df.where(worst_node.condition).count()
        == 25
    )


def test_split_impurity_matches_exhaustive_search(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"x": rng.normal(size=900), "y": rng.integers(0, 9, 900)})
    pdf["wrong"] = rng.random(900) < 0.3 + 0.2 * np.sin(3 * pdf["x"]) + pdf["y"] / 30
    pdf.loc[::11, "x"] = np.nan
    df = spark.createDataFrame(pdf)
    nodes = {
        row.node_id: row
        for row in error_tree(df, ["x", "y"], F.col("wrong"), 2).collect()
    }

    def impurity(errors):
        return errors.sum() * (1 - errors.mean())

    for node_id in (1, 2, 3):
        subset = df.where(nodes[node_id].condition).toPandas()
        splits = [
            subset[name] <= value for name in "xy" for value in subset[name].unique()
        ]
        splits += [
            (subset["x"] <= value) | subset["x"].isna()
            for value in subset["x"].unique()
        ]
        valid_splits = (s for s in splits if 20 <= s.sum() <= len(subset) - 20)
        min_impurity = min(
            impurity(subset["wrong"][s]) + impurity(subset["wrong"][~s])
            for s in valid_splits
        )
        children = nodes[2 * node_id], nodes[2 * node_id + 1]
        assert sum(c.errors * (1 - c.error_rate) for c in children) == pytest.approx(
            min_impurity
        )
