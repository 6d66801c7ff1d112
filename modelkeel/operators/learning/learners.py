"""Learners that accept raw numeric, boolean and categorical columns, including missing values.

The target column must contain finite doubles (regression) or string labels (classification).
"""

import math
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructField

from modelkeel.functions.columns import alias_columns, fill_null
from modelkeel.functions.numbers import finite, random_key
from modelkeel.operators.core.frames import run_concurrently
from modelkeel.operators.learning.category_means import (
    FOLDS,
    TargetEncoder,
    class_names,
    fit_target_encoder,
)
from modelkeel.workspace import pin

Predictor = Callable[[DataFrame, str], DataFrame]
"""Adds a prediction column with the given name to a DataFrame of features.

A prediction is a number, a class label, or a map from class labels to probabilities.
"""

Learner = Callable[[DataFrame, Sequence[str], str], Predictor]
"""Fits a model to a DataFrame, given the feature and target column names."""

MISSING = sys.float_info.max / 2
"""Sentinel that replaces missing numeric values in tree models."""

_TASK_VALUES = 1 << 21


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees (Friedman 2001), using one-vs-rest for multiclass targets.

    With ``stops_early``, 20% of the rows are held out for validation, and training stops once the
    validation error no longer improves.
    """

    trees: int = 200
    depth: int = 5
    rate: float = 0.1
    min_rows: int = 10
    bins: int = 256
    stops_early: bool = True
    seed: int = 0

    def __call__(
        self, rows: DataFrame, features: Sequence[str], target: str
    ) -> Predictor:
        params = {
            "maxIter": self.trees,
            "maxDepth": self.depth,
            "stepSize": self.rate,
            "minInstancesPerNode": self.min_rows,
            "maxBins": self.bins,
            "seed": self.seed,
        }
        if self.stops_early:
            params |= {"validationIndicatorCol": "is_set_aside", "validationTol": 0.0}
        estimators = GBTRegressor(**params), GBTClassifier(**params)
        return SparkLearner(*estimators, gap=MISSING, seed=self.seed)(
            rows, features, target
        )


@dataclass(frozen=True)
class SparkLearner:
    """A `Learner` that wraps Spark ML estimators reading ``features`` and ``label`` columns.

    Categorical features are target-encoded (see `category_means`). Missing numeric values are
    imputed with ``gap`` and flagged with an indicator. Multiclass targets use one-vs-rest. Rows
    are first partitioned and sorted by a hash of their values, so the model does not depend on
    input order. Predicts a constant if the target is constant or there are fewer rows than folds.
    """

    regressor: Estimator
    classifier: Estimator
    gap: float = 0.0
    seed: int = 0

    def __call__(
        self, rows: DataFrame, features: Sequence[str], target: str
    ) -> Predictor:
        inputs = {
            f"_x{i}": cast_to_double_or_string(rows.schema[name])
            for i, name in enumerate(features)
        }
        train_df = rows.select(*alias_columns(inputs), F.col(target).alias("_y"))
        row_count, min_target, max_target = train_df.agg(
            F.count("*"), F.min("_y"), F.max("_y")
        ).first()
        if min_target == max_target or row_count < FOLDS:
            constant = F.lit(min_target).cast(rows.schema[target].dataType)
            return lambda df, output_col: df.withColumn(output_col, constant)

        num_partitions = math.ceil(row_count * len(train_df.columns) / _TASK_VALUES)
        train_df = self._in_folds(train_df, num_partitions)
        classes = class_names(train_df, "_y") if isinstance(min_target, str) else []
        positive_classes = classes[1:] if len(classes) == 2 else classes
        responses = [
            (F.col("_y") == name).cast("double") for name in positive_classes
        ] or [F.col("_y")]
        categorical_cols = [
            name
            for name, dtype in train_df.dtypes
            if name in inputs and dtype == "string"
        ]
        encoder = fit_target_encoder(train_df, categorical_cols, responses)
        encoded_df = self._with_vector(train_df, list(inputs), encoder).drop(*inputs)
        # Boosting zips rows with their residuals by position, so a retried join must not reorder them.
        encoded_df = pin(
            encoded_df.repartition(num_partitions, "_place").sortWithinPartitions(
                "_place"
            )
        )
        estimator = self.classifier if classes else self.regressor
        columns = {"features": "_vector", "is_set_aside": F.col("_fold") == FOLDS - 1}
        labeled_dfs = (
            encoded_df.select(*alias_columns(columns), label.alias("label"))
            for label in responses
        )
        models = run_concurrently(
            rows.sparkSession, *(partial(estimator.fit, df) for df in labeled_dfs)
        )

        def predict(df: DataFrame, output_col: str) -> DataFrame:
            input_df = df.select(F.struct("*").alias("_row"), *alias_columns(inputs))
            input_df = self._with_vector(
                input_df.withColumn("_fold", F.lit(FOLDS)), list(inputs), encoder
            )
            scored_df = _with_scores(
                input_df.selectExpr("_row", "_vector AS features"), models, classes
            )
            return scored_df.select(
                "_row.*", _prediction(F.col("_scores"), classes).alias(output_col)
            )

        return predict

    def _in_folds(self, df: DataFrame, tasks: int) -> DataFrame:
        """Add a ``_place`` row ID, in a pseudorandom order based only on values, and a ``_fold``."""
        shuffle_key = random_key(self.seed, *df.columns)
        # Count duplicate rows and re-expand them after a salted repartition to avoid skew.
        counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
        shuffled_df = (
            counts_df.withColumn(
                "_share", F.expr(f"explode(sequence(1, least(_copies, {tasks})))")
            )
            .repartition(tasks, shuffle_key, "_share")
            .withColumn("_copy", F.expr(f"explode(sequence(_share, _copies, {tasks}))"))
            .sortWithinPartitions(F.xxhash64(shuffle_key, "_copy"))
            .withColumn("_place", F.monotonically_increasing_id())
        )
        indexed_df = pin(shuffled_df.select(*df.columns, "_place"))
        return indexed_df.withColumn("_fold", (F.col("_place") % FOLDS).cast("int"))

    def _with_vector(
        self, rows: DataFrame, inputs: list[str], encoder: TargetEncoder
    ) -> DataFrame:
        def to_feature_array(name: str) -> Column:
            imputed_with_flag = F.array(
                fill_null(name, self.gap), F.isnull(name).cast("double")
            )
            return F.col(name) if name in encoder.tables else imputed_with_flag

        values = F.concat(*map(to_feature_array, inputs))
        return encoder.encode(rows).withColumn("_vector", array_to_vector(values))


def linear_model(rows: DataFrame, features: Sequence[str], target: str) -> Predictor:
    """A `Learner` that fits linear regression, or logistic regression for class labels."""
    # Light regularization stabilizes the fit when features are constant or collinear.
    estimators = LinearRegression(regParam=1e-8, solver="normal"), LogisticRegression(
        regParam=1e-6
    )
    return SparkLearner(*estimators)(rows, features, target)


def pretrained_learner(model: Callable[[pd.DataFrame], pd.DataFrame]) -> Learner:
    """Wrap a model that returns a ``prediction`` column as a `Learner` that skips training."""

    def fit(rows: DataFrame, features: Sequence[str], target: str) -> Predictor:
        def predict_batch(batch: pd.DataFrame) -> pd.Series:
            return model(batch)["prediction"]

        prediction = F.pandas_udf(predict_batch, rows.schema[target].dataType)(
            F.struct(*features)
        )
        return lambda df, output_col: df.withColumn(output_col, prediction)

    return fit


def cast_to_double_or_string(field: StructField) -> Column:
    """Cast a numeric or boolean column to double (null if not finite), and any other to string."""
    is_numeric = isinstance(field.dataType, NumericType | BooleanType)
    return finite(field.name) if is_numeric else F.col(field.name).cast("string")


def _with_scores(
    rows: DataFrame, models: list[Transformer], classes: list[str]
) -> DataFrame:
    rows = rows.withColumn("_scores", F.array().cast("array<double>"))
    score = vector_to_array(F.col("probability"))[1] if classes else F.col("prediction")
    for model in models:
        scores = F.array_append("_scores", score).alias("_scores")
        rows = model.transform(rows).select("_row", "features", scores)
    return rows


def _prediction(scores: Column, classes: list[str]) -> Column:
    if not classes:
        return scores[0]
    if len(classes) == 2:
        return F.map_from_arrays(F.lit(classes), F.array(1 - scores[0], scores[0]))
    total = F.aggregate(
        scores, F.lit(sys.float_info.min), lambda acc, score: acc + score
    )
    return F.map_from_arrays(
        F.lit(classes), F.transform(scores, lambda score: score / total)
    )
