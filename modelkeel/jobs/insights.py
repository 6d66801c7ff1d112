"""Jobs for cohort and fairness analysis, model explainability and treatment effect estimation."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.operators.core.frames import run_concurrently
from modelkeel.operators.core.guards import require_columns, require_rows
from modelkeel.operators.insights import cohorts
from modelkeel.operators.insights.causes import fit_treatment_rules
from modelkeel.operators.insights.double_learning import (
    CausalStudy,
    estimate_individual_effects,
)
from modelkeel.operators.insights.error_tree import error_tree
from modelkeel.operators.learning.learners import BoostedTrees, Learner
from modelkeel.operators.monitoring.features import Features
from modelkeel.operators.monitoring.permutation import (
    HoldoutSettings,
    permutation_importance,
    with_target,
)
from modelkeel.operators.monitoring.shapley import (
    attribute_predictions,
    mean_contributions,
)
from modelkeel.sources.filesystem import Folder
from modelkeel.sources.tables import store

MIN_RULE_ROWS = 20


@dataclass(frozen=True)
class AssessmentConfig:
    """Settings for a classifier assessment.

    ``positive`` is the class that counts as selected, such as an approval. ``targets`` maps
    metric names from `cohorts.two_class_metrics` to conditions such as ``">= 0.8"``, which are
    checked on the full dataset and on each of the named ``cohorts``.
    """

    label: str
    prediction: str
    positive: str
    features: Features = Features()
    sensitive: Sequence[str] = ()
    cohorts: Mapping[str, Column] = field(default_factory=dict)
    targets: Mapping[str, str] = field(default_factory=dict)


def assess_classifier(
    df: DataFrame, output: str, config: AssessmentConfig
) -> dict[str, DataFrame]:
    """Write and return Parquet assessment tables for rows with both a label and a prediction.

    ``scorecard`` is always written. Sensitive attributes add ``fairness``, and features add
    ``slices`` and ``error_tree``.
    """
    outcome_columns = [config.label, config.prediction]
    require_columns(df, [*outcome_columns, *config.features.names, *config.sensitive])
    labelled = require_rows(
        df.dropna(subset=outcome_columns), "the labelled predictions"
    )
    label, prediction = (F.col(name).cast("string") for name in outcome_columns)
    is_selected = prediction == config.positive
    is_error = label != prediction
    metrics = cohorts.two_class_metrics(label == config.positive, is_selected)
    scorecard = cohorts.scorecard(
        labelled, {"all": F.lit(True), **config.cohorts}, metrics, config.targets
    )
    builders: dict[str, Callable[[], DataFrame]] = {"scorecard": lambda: scorecard}
    if config.sensitive:
        builders["fairness"] = partial(
            cohorts.fairness, labelled, config.sensitive, is_selected, is_error
        )
    if config.features.names:
        builders["slices"] = partial(
            cohorts.feature_slices, labelled, config.features, metrics
        )
        builders["error_tree"] = partial(
            error_tree, labelled, config.features.names, is_error
        )

    def write_table(name: str) -> tuple[str, DataFrame]:
        return name, store(builders[name](), f"{output}/{name}")

    return dict(
        run_concurrently(
            df.sparkSession, *(partial(write_table, name) for name in builders)
        )
    )


def explain_features(
    df: DataFrame,
    output: str,
    features: Sequence[str],
    target: Column,
    learner: Learner = BoostedTrees(),
    key: str | None = None,
    holdout: HoldoutSettings = HoldoutSettings(),
) -> DataFrame:
    """Write each feature's ``importance``, as computed by `permutation_importance`."""
    importance = permutation_importance(df, features, target, learner, key, holdout)
    return store(importance.coalesce(1), f"{output}/importance")


def explain_predictions(
    df: DataFrame,
    train_df: DataFrame,
    output: str,
    features: Sequence[str],
    target: Column,
    key: str,
    learner: Learner = BoostedTrees(),
    num_permutations: int = 4,
) -> DataFrame:
    """Fit a model on ``train_df`` and write Shapley feature contributions for each row of ``df``.

    Only the training data needs the target. Returns ``contributions`` and also writes a
    per-feature summary to ``mean_contributions``.
    """
    require_columns(df, [key, *features], "the rows to explain")
    examples = require_rows(
        with_target(train_df, features, target), "the table to learn from"
    )
    predictor = learner(examples, features, "_target")
    attributions = attribute_predictions(df, features, predictor, key, num_permutations)
    contributions = store(attributions, f"{output}/contributions")
    store(mean_contributions(contributions), f"{output}/mean_contributions")
    return contributions


def estimate_effects(
    df: DataFrame,
    output: str,
    study: CausalStudy,
    key: str | None = None,
    rule_depth: int = 0,
) -> DataFrame:
    """Write every row's ``effects`` with its recommendation, and their ``mean_effect.json``.

    With a ``rule_depth``, ``policy`` sums the recommendations up as the leaves of such a tree.
    """
    effects = estimate_individual_effects(df, study, key)
    row_effects, mean_effect = run_concurrently(
        df.sparkSession,
        partial(store, effects.per_row, f"{output}/effects"),
        effects.mean.first,
    )
    metadata = {
        name: getattr(study, name) for name in ("treatment", "outcome", "cost", "level")
    }
    Folder(df.sparkSession, output).write_json(
        "mean_effect.json", metadata | mean_effect.asDict()
    )
    if rule_depth:
        valid_df = row_effects.dropna(subset="effect")
        features = [*study.segments, *study.features]
        tree_limits = rule_depth, MIN_RULE_ROWS
        rules = fit_treatment_rules(
            valid_df, features, F.col("effect"), study.cost, *tree_limits
        )
        store(rules, f"{output}/policy")
    return row_effects
