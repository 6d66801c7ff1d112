"""Impurity-based feature importance from a Spark ML random forest trained on the full dataset.

Categorical features are target-encoded (see `category_means`).
"""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import NoDataError
from modelkeel.functions.columns import alias_columns, fill_null
from modelkeel.functions.numbers import random_key
from modelkeel.operators.core.frames import with_tie_breaker
from modelkeel.operators.learning.category_means import (
    FOLDS,
    class_names,
    fit_target_encoder,
)
from modelkeel.operators.learning.learners import MISSING
from modelkeel.workspace import pin

_ROWS_PER_TASK = 4096


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``trees`` and ``depth`` do not scale with dataset size."""

    trees: int = 40
    depth: int = 5
    seed: int = 0


def split_gains(
    df: DataFrame, target: str, settings: ForestSettings
) -> dict[str, float]:
    """Return the impurity-based importance of each non-constant column other than ``target``.

    Columns must be finite doubles or strings. A string target is treated as a class label.
    """
    dtypes = dict(df.dtypes)
    fold = F.pmod(random_key(settings.seed, "_tie"), F.lit(FOLDS)).cast("int")
    train_df = pin(with_tie_breaker(df).withColumn("_fold", fold))
    row_count, *ranges = train_df.agg(
        F.count("*"), *(F.array(F.min(c), F.max(c)) for c in dtypes)
    ).first()
    if not row_count:
        raise NoDataError("There are no usable rows in the table to learn from.")
    nonconstant_ranges = {
        name: bounds
        for name, bounds in zip(dtypes, ranges, strict=True)
        if bounds[0] != bounds[1]
    }
    gains = {name: 0.0 for name in nonconstant_ranges if name != target}
    if target not in nonconstant_ranges or not gains:
        return gains

    if dtypes[target] == "string":
        estimator_cls, (label, responses) = RandomForestClassifier, _encode_classes(
            train_df, target
        )
    else:
        half_min, half_max = (bound / 2 for bound in nonconstant_ranges[target])
        label = ((F.col(target) / 2 - half_min) / (half_max - half_min)).alias("label")
        estimator_cls, responses = RandomForestRegressor, [label]
    categorical_cols = [name for name in gains if dtypes[name] == "string"]
    inputs = [
        (name, fill_null(name, MISSING))
        for name in gains
        if name not in categorical_cols
    ]
    inputs += [
        (name, F.col(name)[i])
        for name in categorical_cols
        for i in range(len(responses))
    ]
    columns = {f"x{i}": column for i, (_, column) in enumerate(inputs)}
    encoded_df = fit_target_encoder(train_df, categorical_cols, responses).encode(
        _repartition_for_training(train_df, row_count)
    )
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features")
    model = estimator_cls(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        featureSubsetStrategy="0.5",
        seed=settings.seed,
    ).fit(
        pin(
            assembler.transform(encoded_df.select(label, *alias_columns(columns))).drop(
                *columns
            )
        )
    )
    for (name, _), gain in zip(
        inputs, model.featureImportances.toArray().tolist(), strict=True
    ):
        gains[name] += gain
    return gains


def _encode_classes(df: DataFrame, target: str) -> tuple[Column, list[Column]]:
    """Return the label index column and a one-hot indicator column for each class."""
    classes = class_names(df, target)
    label_index = (F.array_position(F.lit(classes), F.col(target)) - 1).cast("double")
    metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    indicators = [(F.col(target) == name).cast("double") for name in classes]
    return label_index.alias("label", metadata=metadata), indicators


def _repartition_for_training(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition to use idle cores, since training costs far more than the data size suggests."""
    num_partitions = min(
        row_count // _ROWS_PER_TASK, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions, "_tie")
        if num_partitions > df.rdd.getNumPartitions()
        else df
    )
