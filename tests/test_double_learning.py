"""Tests for individual treatment effects, using synthetic customers with known true effects."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from modelkeel.jobs.insights import estimate_effects
from modelkeel.operators.insights.double_learning import (
    CausalStudy,
    estimate_individual_effects,
)
from modelkeel.operators.insights.effect_forest import CausalForestSettings
from modelkeel.operators.learning.learners import BoostedTrees
from tests.support import assert_rows


def make_customers(count, bend):
    """Generate customers whose treatment effect increases with income.

    ``bend`` sets the strength of nonlinear confounding: it raises both treatment propensity and
    spend for the youngest and oldest customers.
    """
    rng = np.random.default_rng(0)
    income, age = rng.uniform(-1, 1, (2, count))
    is_extreme_age = np.abs(age) > 0.5
    treated = rng.random(count) < 0.5 + 0.15 * income + bend * (
        0.5 * is_extreme_age - 0.25
    )
    true_effect = 2 + 4 * income
    spend = (
        3 * income
        + age
        + 12 * bend * is_extreme_age
        + treated * true_effect
        + rng.normal(size=count)
    )
    columns = {
        "income": income,
        "age": age,
        "offer": treated,
        "spend": spend,
        "truth": true_effect,
    }
    return pd.DataFrame({"id": range(count), **columns})


def test_boosted_trees_outperform_linear_model_under_nonlinear_confounding(spark):
    pdf = make_customers(6000, bend=1)
    study = CausalStudy("offer", "spend", ["income"], confounders=["age"])

    def compute_mae(study):
        effects_df = estimate_individual_effects(
            spark.createDataFrame(pdf), study, "id"
        ).per_row
        return np.abs(
            effects_df.orderBy("id").toPandas()["effect"] - pdf["truth"]
        ).mean()

    trees = BoostedTrees(trees=3, depth=4, rate=0.4, bins=64, stops_early=False)
    assert compute_mae(replace(study, learner=trees)) < 0.4 and compute_mae(study) > 4


def test_confidence_intervals_and_policy_match_true_effects_across_segments(
    spark, output
):
    pdf = make_customers(30_000, bend=0)
    pdf["shop"], pdf["fee"] = (pdf["id"] % 100).astype(str), 0.1
    study = CausalStudy(
        "offer", "spend", ["income", "age", "fee"], ["shop"], cost=4, level=0.8
    )
    estimates = estimate_effects(
        spark.createDataFrame(pdf), output, study, "id", rule_depth=1
    )
    estimates = estimates.orderBy("id").toPandas()
    assert (
        0.7
        < pdf["truth"].between(estimates["ci_lower"], estimates["ci_upper"]).mean()
        < 0.9
    )
    assert (estimates["recommend"] == (pdf["income"] > 0.5)).mean() > 0.97
    ate = json.loads(Path(output, "mean_effect.json").read_text())
    assert (
        ate["effect"]
        == pytest.approx(estimates["effect"].mean())
        == pytest.approx(2, abs=0.06)
    )
    expected_ci_width = 2 * 1.2816 * 2 / np.sqrt(len(pdf))
    assert ate["ci_upper"] - ate["ci_lower"] == pytest.approx(
        expected_ci_width, rel=0.15
    )
    (rule,) = spark.read.parquet(f"{output}/policy").where("treat").collect()
    assert "income" in rule.condition and rule.row_count == pytest.approx(
        7500, rel=0.05
    )


def test_causal_forest_outperforms_linear_fit_on_step_effect_in_one_segment(spark):
    pdf = make_customers(20_000, bend=0)
    pdf["shop"] = np.array(["a", "b", "c"])[pdf["id"] % 3]
    true_effect = 1 + 6 * ((pdf["age"].abs() < 0.5) & (pdf["shop"] == "b"))
    pdf["spend"] += pdf["offer"] * (true_effect - pdf["truth"])
    study = CausalStudy(
        "offer",
        "spend",
        ["income", "age"],
        ["shop"],
        cost=4,
        forest=CausalForestSettings(),
    )
    effects = estimate_individual_effects(spark.createDataFrame(pdf), study, "id")
    estimates = effects.per_row.orderBy("id").toPandas()
    ate = effects.mean.first()
    best_linear_fit = true_effect.groupby(pdf["shop"]).transform("mean")
    assert (estimates["effect"] - true_effect).abs().mean() < 0.3 * (
        best_linear_fit - true_effect
    ).abs().mean()
    assert (estimates["recommend"] == (true_effect > 4)).mean() > 0.98
    assert (
        true_effect.between(estimates["ci_lower"], estimates["ci_upper"]).mean() > 0.9
    )
    assert (estimates["ci_upper"] - estimates["ci_lower"]).median() < 1
    assert ate.effect == pytest.approx(
        true_effect.mean(), abs=0.08
    ) and ate.row_count == len(pdf)


def test_continuous_treatment_effect_is_per_unit_and_adjusted_for_confounding(spark):
    pdf = make_customers(8000, bend=0)
    rng = np.random.default_rng(1)
    pdf["discount"] = 10 + 2 * pdf["age"] + rng.normal(size=len(pdf))
    pdf["spend"] = 30 * pdf["age"] + pdf["discount"] * pdf["truth"]
    pdf["spend"] += rng.normal(size=len(pdf))
    assert np.polyfit(pdf["discount"], pdf["spend"], 1)[0] > 8
    study = CausalStudy(
        "discount", "spend", ["income"], confounders=["age"], is_dose=True
    )
    estimates = estimate_individual_effects(
        spark.createDataFrame(pdf), study, "id"
    ).per_row
    estimates = estimates.orderBy("id").toPandas()
    assert (estimates["effect"] - pdf["truth"]).abs().max() < 0.25
    assert (estimates["recommend"] == (pdf["truth"] > 0)).mean() > 0.98


@pytest.mark.parametrize(
    ("dose", "forest"), [("3D", None), ("2 * id", CausalForestSettings())]
)
def test_effect_is_null_when_dose_is_constant_or_collinear_with_feature(
    spark, dose, forest
):
    df = spark.range(60).selectExpr("id", f"{dose} AS dose", "sin(id) AS spend")
    study = CausalStudy("dose", "spend", ["id"], is_dose=True, forest=forest)
    effects = estimate_individual_effects(df, study, "id")
    assert_rows(effects.per_row, [(n, None, None, None, False) for n in range(60)])
    assert_rows(effects.mean, [(0, None, None, None, False)])


def test_average_effect_is_robust_to_confounder_outlier(spark):
    pdf = make_customers(4000, bend=0)
    pdf.loc[0, "age"] = 2**31 - 1
    study = CausalStudy("offer", "spend", ["income"], confounders=["age"])
    ate = estimate_individual_effects(
        spark.createDataFrame(pdf), study, "id"
    ).mean.first()
    assert ate.effect == pytest.approx(pdf["truth"].mean(), abs=0.15)


def test_incomplete_rows_are_dropped_and_segment_with_small_arm_has_null_effect(frame):
    rows = [(n, "a", n < 9, float(n)) for n in range(30)]
    rows += [(30, None, True, 1.0), (31, "a", None, 1.0), (32, "a", True, float("nan"))]
    df = frame("id int, shop string, offer boolean, spend double", rows)
    effects = estimate_individual_effects(
        df, CausalStudy("offer", "spend", segments=["shop"]), "id"
    )
    assert_rows(effects.per_row, [(n, "a", None, None, None, False) for n in range(30)])
    assert_rows(effects.mean, [(0, None, None, None, False)])
    empty_effects = estimate_individual_effects(
        df.where("id > 30"), CausalStudy("offer", "spend", ["id"])
    )
    assert empty_effects.per_row.isEmpty()
