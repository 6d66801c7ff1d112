"""Model-agnostic feature attributions for individual predictions, using sampled Shapley values.

A *walk* is an antithetic permutation sample. It starts from a background row and substitutes the
explained row's values one feature at a time in random order, then reverts them in the same order.
A feature's attribution is the mean of its two marginal contributions (Strumbelj and Kononenko 2014;
Mitchell et al. 2022). If feature interactions are at most pairwise, the order introduces no error.

Background rows come from a circular shift of a random ordering, so sampling them from the whole
table takes one sort and one join. Coalitions are expanded only after that join, just before
scoring, and are immediately aggregated back into one row of predictions per walk.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import alias_sql_exprs, let, alias_columns
from modelkeel.operators.core.frames import with_columns_evaluated_once, with_random_key
from modelkeel.operators.core.guards import require_columns, require_plain_names
from modelkeel.operators.learning.learners import Predictor
from modelkeel.operators.monitoring.permutation import with_donor_features

PREDICTIONS_PER_TASK = 1 << 19
"""Approximate number of predictions per task, small enough to buffer until aggregation."""

_PERMUTATION_KEYS = ("_position", "_id", "_lot", "_step")


def attribute_predictions(
    df: DataFrame,
    features: Sequence[str],
    predictor: Predictor,
    key: str,
    walks: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Estimate the ``contribution`` for each unique ``key``, ``class_name`` and ``feature_name``.

    A row's contributions sum to its ``prediction`` minus its ``base_value``, the mean prediction
    for its background rows. A feature the model ignores gets exactly 0. ``error`` is the standard
    error across walks, or null for a single walk. Each walk costs two predictions per feature.

    The class is null for numeric predictions. Probabilities are explained per class, and class
    labels through an indicator for the predicted class. Missing values are passed to the model
    unchanged, and marginal contributions involving a null prediction are skipped. The result is
    independent of row order.
    """
    if not features or walks < 1:
        raise InvalidInputError("At least one feature and one walk are needed.")
    require_columns(df, [key, *features])
    require_plain_names(features)
    keyed_df = with_random_key(
        df.select(F.col(key).alias("_id"), *features), "_id", seed
    )
    walks_df = with_donor_features(
        keyed_df, features, walks, PREDICTIONS_PER_TASK / (2 * len(features))
    )
    marginals_df = _marginal_contributions(
        predictor(_expand_coalitions(walks_df, features), "_prediction"), features
    )
    contribution_structs = []
    for index, name in enumerate(features):
        marginal_column = f"_change_{index}"
        std_error_sql = f"stddev({marginal_column}) / sqrt(count({marginal_column}))"
        agg_exprs = alias_sql_exprs(
            contribution=f"avg({marginal_column})", error=std_error_sql
        )
        contribution_structs.append(
            F.struct(F.lit(name).alias("feature_name"), *agg_exprs)
        )
    prediction_aggs = {"base_value": "avg(_start)", "prediction": "max(_own)"}
    return (
        # Aggregate each row's walks in a fixed order so floating-point rounding is deterministic.
        marginals_df.sortWithinPartitions("_position", "_step")
        .groupBy("_position", "_id", "class_name")
        .agg(
            F.array(*contribution_structs).alias("_shares"),
            *alias_sql_exprs(**prediction_aggs),
        )
        .select(
            F.col("_id").alias(key), "class_name", F.inline("_shares"), *prediction_aggs
        )
    )


def mean_contributions(contributions_df: DataFrame) -> DataFrame:
    """Compute ``importance`` as the mean absolute contribution per class and feature.

    Using few walks biases it upward: by about 10% with four walks for a roughly normal feature.
    """
    agg_exprs = alias_sql_exprs(
        importance="avg(abs(contribution))", row_count="count(contribution)"
    )
    return contributions_df.groupBy("class_name", "feature_name").agg(*agg_exprs)


def _with_permutation_order(walks_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``_places``, the 1-based position of each feature in the walk's permutation."""
    name_literals = map(F.lit, features)
    sort_keys = (
        F.struct(F.xxhash64("_lot", "_step", name), name.alias("name"))
        for name in name_literals
    )
    positions = let(
        F.sort_array(F.array(*sort_keys))["name"],
        lambda order: F.array(*(F.array_position(order, name) for name in features)),
    )
    return with_columns_evaluated_once(walks_df, _places=positions)


def _expand_coalitions(walks_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode each walk into one row of feature values per coalition, indexed by ``_turn``."""
    coalition_index = F.explode(F.sequence(F.lit(0), F.lit(2 * len(features) - 1)))
    coalitions_df = _with_permutation_order(walks_df, features).withColumn(
        "_turn", coalition_index
    )
    feature_exprs = {}
    for index, name in enumerate(features):
        in_coalition = (F.col("_turn") - F.col("_places")[index]).between(
            0, len(features) - 1
        )
        feature_exprs[name] = F.when(in_coalition, F.col(name)).otherwise(
            F.col("_lent")[name]
        )
    return coalitions_df.select(
        *_PERMUTATION_KEYS, "_turn", *alias_columns(feature_exprs)
    )


def _marginal_contributions(
    predictions_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's marginal contribution per walk and class.

    Also returns the predictions for the background row (``_start``) and explained row (``_own``).
    """
    num_features = len(features)
    prediction_type = predictions_df.schema["_prediction"].dataType
    # One aggregate per coalition updates in place. Collecting a list would sort and spill all rows.
    agg_func = (
        partial(F.first, ignorenulls=True)
        if isinstance(prediction_type, MapType)
        else F.max
    )
    coalition_predictions = [
        agg_func(F.when(F.col("_turn") == i, F.col("_prediction")))
        for i in range(2 * num_features)
    ]
    paths_df = predictions_df.groupBy(*_PERMUTATION_KEYS).agg(
        F.array(*coalition_predictions, coalition_predictions[0]).alias("_path")
    )
    output_exprs = {"_start": "v[0]", "_own": f"v[{num_features}]"}
    for index in range(num_features):
        position = f"_places[{index}]"
        addition_delta = f"v[{position}] - v[{position} - 1]"
        removal_delta = (
            f"v[{position} + {num_features - 1}] - v[{position} + {num_features}]"
        )
        output_exprs[f"_change_{index}"] = (
            f"(({addition_delta}) + ({removal_delta})) / 2"
        )
    by_class_df = _with_permutation_order(paths_df, features).select(
        "*", F.inline(_predictions_by_class(prediction_type, num_features))
    )
    return by_class_df.select(
        *_PERMUTATION_KEYS, "class_name", *alias_sql_exprs(**output_exprs)
    )


def _predictions_by_class(
    prediction_type: DataType, full_coalition_index: int
) -> Column:
    """Convert the predictions in ``_path`` to a numeric array ``v`` for each ``class_name``."""
    prediction_sql = f"_path[{full_coalition_index}]"
    if isinstance(prediction_type, MapType):
        classes_sql = f"map_keys({prediction_sql})"
        score_sql = "zeroifnull(try_element_at(step, class_name))"
    elif isinstance(prediction_type, StringType):
        classes_sql = f"array({prediction_sql})"
        score_sql = "step = class_name"
    else:
        classes_sql = "array(string(NULL))"
        score_sql = "step"
    path_scores_sql = f"transform(_path, step -> double({score_sql}))"
    return F.expr(
        f"transform({classes_sql}, class_name -> struct(class_name, {path_scores_sql} AS v))"
    )
