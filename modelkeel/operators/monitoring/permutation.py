"""Permutation feature importance: the increase in holdout loss after a shuffle (Breiman 2001).

Unlike split-gain importance, this gives no credit to a feature the model has only overfitted.
Holdout rows are sorted randomly, and feature values are permuted by a circular shift. This permutes
values globally rather than within partitions, and needs only one sort for all features.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import alias_columns, fill_null
from modelkeel.operators.core.frames import create_literal_table, with_random_key
from modelkeel.operators.core.guards import require_columns, require_rows
from modelkeel.operators.core.ordering import with_position
from modelkeel.operators.learning.learners import (
    BoostedTrees,
    Learner,
    Predictor,
    cast_to_double_or_string,
)
from modelkeel.workspace import pin

IMPORTANCE_SCHEMA = "feature_name string, importance double, base_loss double"

_MIN_PROBABILITY = 1e-15
_ROUNDING_ERROR = 1e-10


@dataclass(frozen=True)
class HoldoutSettings:
    """The holdout fraction (``share``) and the number of permutations per feature (``repeats``)."""

    share: float = 0.5
    repeats: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.share <= 1 or self.repeats < 1:
            raise InvalidInputError(
                "Some rows must be held out, and shuffled at least once."
            )


def permutation_importance(
    df: DataFrame,
    features: Sequence[str],
    target: Column,
    learner: Learner = BoostedTrees(),
    key: str | None = None,
    holdout: HoldoutSettings = HoldoutSettings(),
) -> DataFrame:
    """Fit a model on a training split and compute each feature's ``importance`` on the holdout.

    ``base_loss`` is the mean squared error for a numeric target. Otherwise it is the log loss, or
    the error rate if the model returns no probabilities. ``importance`` is the increase in loss
    after permuting the feature: 0 for a constant feature, and possibly negative. Both are null if
    either split is empty.

    Rows with a missing target are dropped; rows with missing features are kept. With a unique
    ``key``, the result is independent of row order.
    """
    labeled_df = with_target(
        df, list(dict.fromkeys(filter(None, [*features, key]))), target
    )
    labeled_df = require_rows(
        pin(with_random_key(labeled_df, key, holdout.seed)), "the table to learn from"
    )
    is_holdout = F.pmod("_lot", F.lit(1 << 32)) < holdout.share * (1 << 32)
    predictor = learner(labeled_df.filter(~is_holdout), features, "_target")
    losses = _permutation_losses(
        labeled_df.filter(is_holdout), features, predictor, holdout.repeats
    )
    base_loss = losses.get(None)

    def compute_importance(name: str) -> float | None:
        if base_loss is None or losses[name] is None:
            return None
        return (
            0.0
            if abs(losses[name] - base_loss) <= _ROUNDING_ERROR * base_loss
            else losses[name] - base_loss
        )

    importances = [(name, compute_importance(name), base_loss) for name in features]
    return create_literal_table(df.sparkSession, importances, IMPORTANCE_SCHEMA)


def with_target(df: DataFrame, columns: Sequence[str], target: Column) -> DataFrame:
    """Select ``columns`` and ``_target``, cast for a `Learner`, and drop rows without a target."""
    require_columns(df, columns)
    selected_df = df.select(*columns, target.alias("_target"))
    is_boolean = dict(selected_df.dtypes)["_target"] == "boolean"
    cast_target = (
        F.col("_target").cast("string")
        if is_boolean
        else cast_to_double_or_string(selected_df.schema["_target"])
    )
    return selected_df.withColumn("_target", cast_target).dropna(subset="_target")


def with_donor_features(
    df: DataFrame,
    features: Sequence[str],
    repeats: int,
    rows_per_partition: float | None = None,
) -> DataFrame:
    """Repeat each row for ``_step`` 1 to ``repeats``, adding a donor row's features as ``_lent``.

    ``_position`` orders rows by the random key ``_lot``. The donor is the row ``_step`` positions
    ahead, wrapping around. If set, ``rows_per_partition`` is the approximate output partition size.
    """
    indexed_df = with_position(df, [], ["_lot"], "_position", "_size")
    repeated_df = indexed_df.withColumn(
        "_step", F.explode(F.sequence(F.lit(1), F.lit(repeats)))
    )
    recipient_position = F.expr("pmod(_position - _step, _size) AS _position")
    donors_df = repeated_df.select(
        recipient_position, "_step", F.struct(*features).alias("_lent")
    )
    if rows_per_partition:
        num_partitions = max(
            math.ceil(indexed_df.count() * repeats / rows_per_partition), 1
        )
        indexed_df, donors_df = (
            side.repartition(num_partitions, "_position")
            for side in (indexed_df, donors_df)
        )
    return indexed_df.join(donors_df, "_position")


def explode_permutations(
    df: DataFrame, features: Sequence[str], repeats: int = 1
) -> DataFrame:
    """For each repeat, emit every row once unchanged and once per permuted feature (``_shuffled``)."""
    permuted_feature = F.explode(
        F.array(F.lit(None).cast("string"), *map(F.lit, features))
    )
    feature_exprs = {
        name: F.when(F.col("_shuffled") == name, F.col("_lent")[name]).otherwise(
            F.col(name)
        )
        for name in features
    }
    exploded_df = with_donor_features(df, features, repeats).withColumn(
        "_shuffled", permuted_feature
    )
    return exploded_df.select(
        "_shuffled", *alias_columns({name: name for name in df.columns} | feature_exprs)
    )


def _permutation_losses(
    df: DataFrame, features: Sequence[str], predictor: Predictor, repeats: int
) -> dict[str | None, float | None]:
    predictions_df = predictor(
        explode_permutations(df, features, repeats), "_prediction"
    )
    prediction = F.col("_prediction")
    target = F.col("_target")
    prediction_type = predictions_df.schema["_prediction"].dataType
    if isinstance(prediction_type, MapType):
        probability = fill_null(F.try_element_at(prediction, target), 0.0)
        loss = -F.log(F.greatest(probability, F.lit(_MIN_PROBABILITY)))
    elif isinstance(prediction_type, StringType):
        loss = (prediction != target).cast("double")
    else:
        loss = (prediction - target) ** 2
    return dict(predictions_df.groupBy("_shuffled").agg(F.avg(loss)).collect())
