"""Find the comparable columns of two DataFrames and classify them as numerical or categorical."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import quote_identifier
from modelkeel.operators.core.frames import create_literal_table, stack
from modelkeel.operators.core.guards import require_columns, require_plain_names

NUMERICAL = "Numerical"
CATEGORICAL = "Categorical"
UNSUPPORTED = "Unsupported"

CATEGORICAL_DISTINCT_RATIO = 0.05
"""An integer column is categorical if its ratio of distinct values to rows is below this."""

_FLOAT_TYPES = (FloatType, DoubleType)
_CATEGORICAL_TYPES = (
    StringType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
    BinaryType,
)


@dataclass(frozen=True)
class Features:
    """Feature column names, grouped by kind."""

    numerical: Sequence[str] = ()
    categorical: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        """All feature names, numerical first."""
        return [*self.numerical, *self.categorical]


def compatible_columns(baseline: DataFrame, target: DataFrame) -> list[str]:
    """Return the common columns whose types are equal, both integral or both floating-point."""
    target_types = {field.name: field.dataType for field in target.schema}
    return [
        field.name
        for field in baseline.schema
        if field.name in target_types
        and _type_family(field.dataType) == _type_family(target_types[field.name])
    ]


def classify_columns(
    baseline: DataFrame, target: DataFrame, overrides: Features = Features()
) -> DataFrame:
    """Return ``compatible``, ``kind`` and, for integers, ``distinct_values`` per common column.

    The kind is inferred from the baseline unless overridden. A column overridden as both kinds is
    treated as numerical.
    """
    for df in (baseline, target):
        require_plain_names(df.columns)
    compatible = compatible_columns(baseline, target)
    if not compatible:
        raise InvalidInputError(
            "The baseline and the target share no column of compatible type."
        )
    kind_overrides = dict.fromkeys(overrides.categorical, CATEGORICAL)
    kind_overrides |= dict.fromkeys(overrides.numerical, NUMERICAL)
    column_types = {
        f.name: f.dataType for f in baseline.schema if f.name in target.columns
    }
    columns_df = create_literal_table(
        baseline.sparkSession,
        [
            (name, name in compatible, kind_overrides.get(name, _infer_feature_kind(t)))
            for name, t in column_types.items()
        ],
        "column_name string, compatible boolean, kind string",
    )
    integer_cols = [
        name for name, t in column_types.items() if isinstance(t, IntegralType)
    ]
    if not integer_cols:
        return columns_df.withColumn("distinct_values", F.lit(None).cast("bigint"))
    cardinality_df = (
        stack(
            baseline,
            [],
            {name: F.col(name).cast("bigint") for name in integer_cols},
            "column_name",
        )
        .groupBy("column_name")
        .agg(
            F.count_distinct(F.struct("value")).alias("distinct_values"),
            F.count("*").alias("n"),
        )
    )
    kind_expr = f"if(distinct_values < {CATEGORICAL_DISTINCT_RATIO} * n, '{CATEGORICAL}', '{NUMERICAL}')"
    return columns_df.join(cardinality_df, "column_name", "left").select(
        "column_name",
        "compatible",
        F.coalesce("kind", F.expr(kind_expr)).alias("kind"),
        F.when(
            F.col("column_name").isin(integer_cols), F.zeroifnull("distinct_values")
        ).alias("distinct_values"),
    )


def comparable_features(
    baseline: DataFrame,
    target: DataFrame,
    subset: Sequence[str] | None = None,
    overrides: Features = Features(),
) -> Features:
    """Return the compatible columns of a supported kind, restricted to ``subset`` if given."""
    if subset is not None:
        require_columns(baseline, subset, "the baseline")
        baseline = baseline.select(*subset)
    columns = (
        classify_columns(baseline, target, overrides).filter("compatible").collect()
    )
    return Features(
        numerical=sorted(row.column_name for row in columns if row.kind == NUMERICAL),
        categorical=sorted(
            row.column_name for row in columns if row.kind == CATEGORICAL
        ),
    )


def drop_incomplete_rows(df: DataFrame, features: Features) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any feature."""
    float_cols = {
        field.name for field in df.schema if isinstance(field.dataType, _FLOAT_TYPES)
    }
    conditions = [
        (
            f"abs(try_cast({quote_identifier(name)} AS double)) < double('inf')"
            if name in features.numerical or name in float_cols
            else f"{quote_identifier(name)} IS NOT NULL"
        )
        for name in features.names
    ]
    return df.filter(" AND ".join(conditions) or "true")


def _type_family(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "integer"
    return (
        "floating" if isinstance(data_type, _FLOAT_TYPES) else data_type.simpleString()
    )


def _infer_feature_kind(data_type: DataType) -> str | None:
    """Return the feature kind for a type, or None for integers, where it depends on cardinality."""
    if isinstance(data_type, IntegralType):
        return None
    if isinstance(data_type, NumericType):
        return NUMERICAL
    return CATEGORICAL if isinstance(data_type, _CATEGORICAL_TYPES) else UNSUPPORTED
