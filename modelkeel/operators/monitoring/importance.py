"""Feature importance, and drift in the feature ranking between baseline and production."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.operators.core.frames import create_literal_table
from modelkeel.operators.core.guards import require_columns
from modelkeel.operators.learning.learners import Learner, cast_to_double_or_string
from modelkeel.operators.monitoring.forest import ForestSettings, split_gains
from modelkeel.operators.monitoring.permutation import permutation_importance

Explainer = ForestSettings | Learner
"""A random forest (impurity importance) or any learner (permutation importance on holdout rows)."""


def feature_importance(
    df: DataFrame,
    features: Sequence[str],
    target: Column,
    explainer: Explainer = ForestSettings(),
) -> DataFrame:
    """Compute each feature's ``importance``, normalized to sum to 1.

    ``target`` may be numeric, boolean or a class label. Rows with a missing target are dropped;
    rows with missing features are kept. If no feature has positive importance, the non-constant
    features are weighted equally.
    """
    require_columns(df, features)
    if isinstance(explainer, ForestSettings):
        input_df = df.select(*features, target.alias("_target"))
        train_df = input_df.withColumns(
            {field.name: cast_to_double_or_string(field) for field in input_df.schema}
        )
        scores = split_gains(train_df.dropna(subset="_target"), "_target", explainer)
    else:
        importance_rows = permutation_importance(
            df, features, target, explainer
        ).collect()
        scores = {
            row.feature_name: max(row.importance or 0.0, 0.0) for row in importance_rows
        }
    weights = scores if any(scores.values()) else dict.fromkeys(scores or features, 1.0)
    normalized = [
        (name, weights.get(name, 0.0) / sum(weights.values())) for name in features
    ]
    return create_literal_table(
        df.sparkSession, normalized, "feature_name string, importance double"
    )


def top_features(
    importance_df: DataFrame, n: int, shared_cols: Sequence[str]
) -> DataFrame:
    """Rank features, flagging those in both the top ``n`` and ``shared_cols`` as ``selected``."""
    rank = F.row_number().over(
        _global_window().orderBy(F.desc("importance"), "feature_name")
    )
    return importance_df.withColumns(
        {"place": rank, "shared": F.col("feature_name").isin(*shared_cols)}
    ).withColumn("selected", F.col("shared") & (F.col("place") <= n))


def ranking_agreement(baseline: DataFrame, production: DataFrame) -> DataFrame:
    """Join the baseline and production importances and add the production ranking's ``ndcg``.

    Baseline importance is used as the gain, averaged across features tied in production. Raises
    `InvalidInputError` if the inputs list different features.
    """
    joined_df = baseline.withColumnRenamed("importance", "baseline_importance").join(
        production.withColumnRenamed("importance", "production_importance"),
        "feature_name",
        "full",
    )
    unmatched_df = joined_df.filter(
        "baseline_importance IS NULL OR production_importance IS NULL"
    )
    unmatched_names = sorted(row.feature_name for row in unmatched_df.collect())
    if unmatched_names:
        raise InvalidInputError(
            f"Features ranked on one side only: {', '.join(unmatched_names)}."
        )

    def compute_discount(importance_col: str) -> Column:
        return F.log2(
            F.row_number().over(_global_window().orderBy(F.desc(importance_col))) + 1
        )

    gain = F.avg("baseline_importance").over(
        Window.partitionBy("production_importance")
    )
    gains_df = joined_df.withColumns(
        {
            "achieved": gain / compute_discount("production_importance"),
            "ideal": F.col("baseline_importance")
            / compute_discount("baseline_importance"),
        }
    )
    dcg, ideal_dcg = (
        F.sum(name).over(_global_window()) for name in ("achieved", "ideal")
    )
    return gains_df.select(
        *joined_df.columns, F.try_divide(dcg, ideal_dcg).alias("ndcg")
    )


def _global_window() -> WindowSpec:
    """Return an unpartitioned window, which is safe as there is only one row per feature."""
    return Window.partitionBy()
