"""Target encoding: represent each category by the mean target of its rows (Micci-Barreca 2001).

This supports features of any cardinality without bucketing rare categories with unrelated ones.
Training rows get out-of-fold means that exclude their own ``_fold``, which prevents target leakage
from making high-cardinality features look predictive.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import alias_columns
from modelkeel.operators.core import joins
from modelkeel.operators.core.frames import stack
from modelkeel.workspace import materialize_as_parquet

FOLDS = 5
"""The number of folds. Training rows have ``_fold < FOLDS``; all others have ``_fold == FOLDS``."""

MAX_CLASSES = 100


class TargetEncoder(NamedTuple):
    """Per-feature lookup tables of each category's ``width`` means, centred on the global means."""

    tables: dict[str, DataFrame]
    width: int

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each category with its array of centred means, or zeros if it is unseen."""
        default_means = F.lit([0.0] * self.width)
        for name, lookup_df in self.tables.items():
            join_key = F.struct(*alias_columns({"value": name, "fold": "_fold"}))
            joined_df = df.withColumn("_cell", join_key).join(
                lookup_df, "_cell", "left"
            )
            df = joined_df.withColumn(name, F.coalesce("_means", default_means)).drop(
                "_cell", "_means"
            )
        return df


def fit_target_encoder(
    df: DataFrame, categorical_cols: Sequence[str], responses: Sequence[Column]
) -> TargetEncoder:
    """Fit an encoder by averaging ``responses`` over the categories of each string column.

    Only small lookup tables are broadcast.
    """
    if not categorical_cols:
        return TargetEncoder({}, len(responses))
    global_means = df.agg(*map(F.avg, responses)).first()
    residuals = {
        f"excess_{i}": response - global_means[i]
        for i, response in enumerate(responses)
    }
    folds = F.explode(F.lit(list(range(FOLDS + 1)))).alias("fold")
    is_out_of_fold = F.col("_fold") != F.col("fold")
    # A pseudocount of one shrinks the means of rare categories towards the global mean.
    smoothed_count = F.sum(F.when(is_out_of_fold, F.col("count")).otherwise(0)) + 1
    means = [
        F.sum(F.when(is_out_of_fold, F.col(name)).otherwise(0)) / smoothed_count
        for name in residuals
    ]
    encodings_df = materialize_as_parquet(
        stack(
            df,
            ["_fold", *alias_columns(residuals)],
            {name: name for name in categorical_cols},
        )
        .groupBy("feature_name", "value", "_fold")
        .agg(
            F.count("*").alias("count"),
            *(F.sum(name).alias(name) for name in residuals),
        )
        .select("*", folds)
        .groupBy("feature_name", F.struct("value", "fold").alias("_cell"))
        .agg(F.array(*means).alias("_means"))
    )
    tables = {}
    for name, row_count in sorted(
        encodings_df.groupBy("feature_name").count().collect()
    ):
        lookup_df = encodings_df.filter(F.col("feature_name") == name).drop(
            "feature_name"
        )
        tables[name] = (
            F.broadcast(lookup_df)
            if row_count * len(responses) <= joins.BROADCAST_ROWS
            else lookup_df
        )
    return TargetEncoder(tables, len(responses))


def class_names(
    df: DataFrame, target_col: str, max_classes: int = MAX_CLASSES
) -> list[str]:
    """Return the sorted target classes, raising if over ``max_classes`` (likely an ID column)."""
    class_rows = df.select(target_col).distinct().limit(max_classes + 1).collect()
    if len(class_rows) > max_classes:
        raise InvalidInputError(
            f"The target has over {max_classes} classes; is it an id?"
        )
    return sorted(name for (name,) in class_rows)
