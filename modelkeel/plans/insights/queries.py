"""Fairness, error analysis, explainability and causal inference for the credit model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.jobs import insights
from modelkeel.operators.evaluation.regression import ERROR_METRICS, select_finite_pairs
from modelkeel.operators.insights import causes, cohorts
from modelkeel.operators.insights.double_learning import CausalStudy
from modelkeel.operators.insights.effect_forest import CausalForestSettings
from modelkeel.operators.insights.error_tree import error_tree as fit_error_tree
from modelkeel.operators.monitoring.features import Features
from modelkeel.plans.tables import (
    FEATURES,
    load,
    load_baseline_and_production,
    load_labeled_predictions,
    load_distinct,
)
from modelkeel.workspace import make_scratch_path, pin

_IS_ERROR = "label != prediction"
_IS_APPROVED = "prediction = 'approve'"
_CONFOUNDERS = ("age", "income", "debt_ratio")
_COHORTS = {
    "all": "true",
    "young": "age < 30",
    "low_income": "income < 35000",
    "partner": "channel = 'partner'",
    "members": "is_member",
}


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the model's approvals against accuracy and recall targets, overall and by cohort."""
    return cohorts.scorecard(
        load_labeled_predictions(spark, data_dir),
        _as_columns(_COHORTS),
        cohorts.two_class_metrics(F.expr("label = 'approve'"), F.expr(_IS_APPROVED)),
        targets={"accuracy": ">= 0.8", "recall": ">= 0.8"},
    )


def spend_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check predicted spend against error targets, overall and by cohort."""
    df = load_distinct(spark, data_dir, "production_rows")
    return cohorts.scorecard(
        select_finite_pairs(df, "spend", "predicted_spend", FEATURES),
        _as_columns(_COHORTS),
        _as_columns({name: ERROR_METRICS[name] for name in ("mae", "rmse", "r2")}),
        targets={"mae": "<= 9", "r2": ">= 0.8"},
    )


def fairness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approval and error rates by gender, segment and age."""
    predictions = load_labeled_predictions(spark, data_dir)
    sensitive_cols = ["gender", "segment", "age"]
    return cohorts.fairness(
        predictions, sensitive_cols, F.expr(_IS_APPROVED), F.expr(_IS_ERROR)
    )


def feature_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy by quartile for numeric features and by top value for categorical ones."""
    features = Features(
        ["age", "income", "debt_ratio"], ["channel", "merchant", "segment"]
    )
    df = pin(
        load_labeled_predictions(spark, data_dir).selectExpr(
            *features.names, f"{_IS_ERROR} AS error"
        )
    )
    return cohorts.feature_slices(
        df, features, {"accuracy": cohorts.fraction_where(~F.col("error"))}
    )


def error_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-level decision tree to find feature regions with high and low error rates."""
    return fit_error_tree(
        load_labeled_predictions(spark, data_dir), FEATURES, F.expr(_IS_ERROR)
    )


def error_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the error rate by debt ratio (eight bins) and channel, with marginals."""
    df = load_labeled_predictions(spark, data_dir).selectExpr(
        "debt_ratio AS debt_bin", "channel", f"{_IS_ERROR} AS error"
    )
    return cohorts.error_matrix(
        pin(df), Features(["debt_bin"], ["channel"]), F.col("error")
    )


def held_out_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on half the rows and compute feature importance from held-out error."""
    baseline = load(spark, data_dir, "baseline_rows")
    output_dir = make_scratch_path(spark, "importance")
    features = [*FEATURES, "offer", "row_id"]
    return insights.explain_features(
        baseline, output_dir, features, F.col("spend"), key="row_id"
    )


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on baseline spend and return feature contributions per production row."""
    baseline = load(spark, data_dir, "baseline_rows")
    output_dir = make_scratch_path(spark, "contributions")
    production = load_distinct(spark, data_dir, "production_rows")
    column_args = FEATURES, F.col("spend"), "inference_id"
    return insights.explain_predictions(
        production, baseline, output_dir, *column_args
    ).drop("class_name")


def treatment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an offer's effect on spend per segment, and whether it covers its cost of 5."""
    baseline = load(spark, data_dir, "baseline_rows")
    confounders = [*_CONFOUNDERS, "is_member"]
    return causes.treatment_effects(
        baseline, "offer", "spend", confounders, ["segment"], cost=5
    )


def forest_treatment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of an offer (cost 5) on each customer's spend with a causal forest."""
    features = [*_CONFOUNDERS, "is_member"]
    study = CausalStudy(
        "offer", "spend", features, ["segment"], cost=5, forest=CausalForestSettings()
    )
    return _estimate_row_effects(spark, data_dir, study)


def dose_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal effect of credit (cost 0.01 per unit) on each customer's spend."""
    covariate_groups = _CONFOUNDERS, ["segment"], ["offer", "is_member"]
    study = CausalStudy("amount", "spend", *covariate_groups, cost=0.01, is_dose=True)
    return _estimate_row_effects(spark, data_dir, study)


def best_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best treatment per segment: an offer (cost 5), a membership (cost 8) or none."""
    baseline = load(spark, data_dir, "baseline_rows")
    costs = {"offer": 5, "is_member": 8}
    policy = causes.best_treatments(baseline, costs, "spend", _CONFOUNDERS, ["segment"])
    return policy.withColumnRenamed("is_member_effect", "member_effect")


def treatment_policy_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a policy tree with up to four leaves to select customers for an offer (cost 5)."""
    baseline = load(spark, data_dir, "baseline_rows")
    confounders = [*_CONFOUNDERS, "is_member"]
    return causes.policy_tree(
        baseline, "offer", "spend", confounders, ["segment"], cost=5
    )


def nearest_counterfactuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest approved cases for each declined case, by income and debt ratio."""
    baseline, production = load_baseline_and_production(spark, data_dir)
    return causes.nearest_counterfactuals(
        production.filter("prediction = 'decline'"),
        baseline.filter(f"{_IS_APPROVED} AND income <= 90000"),
        case_id="inference_id",
        candidate_id="row_id",
        fixed=["age", "gender", "segment"],
        scales={"income": 10_000.0, "debt_ratio": 0.1},
    )


def _estimate_row_effects(
    spark: SparkSession, data_dir: str, study: CausalStudy
) -> DataFrame:
    baseline = load(spark, data_dir, "baseline_rows")
    output_dir = make_scratch_path(spark, "effects")
    return insights.estimate_effects(baseline, output_dir, study, "row_id").drop(
        *study.adjusted_for
    )


def _as_columns(expressions: dict[str, str]) -> dict[str, Column]:
    return {name: F.expr(sql) for name, sql in expressions.items()}
