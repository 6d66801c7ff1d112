"""Baseline profiling, null imputation, and data quality violation rates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from modelkeel.functions.columns import (
    unpack_keys,
    alias_sql_exprs,
    pack_keys,
    quote_identifier,
)
from modelkeel.functions.numbers import finite
from modelkeel.operators.core.frames import stack, union_all
from modelkeel.operators.core.ordering import top_per_group
from modelkeel.operators.core.quantiles import ranked_quantiles
from modelkeel.operators.monitoring.features import CATEGORICAL, NUMERICAL, Features

NULL_RATE = "NullValueRate"
TYPE_ERROR_RATE = "DataTypeErrorRate"
OUT_OF_BOUNDS_RATE = "OutOfBoundsRate"
QUALITY_METRICS = (NULL_RATE, TYPE_ERROR_RATE, OUT_OF_BOUNDS_RATE)


@dataclass(frozen=True)
class BaselineProfile:
    """Data quality constraints derived from a baseline.

    ``ranges`` has one row per feature. ``allowed`` has one row per string feature and value, since
    the values of a high-cardinality feature may not fit in a single row.
    """

    types: Mapping[str, DataType]
    ranges: DataFrame
    allowed: DataFrame

    def with_value_lists(self) -> DataFrame:
        """Return ``ranges`` with a sorted ``allowed_values`` array for each string feature."""
        value_lists_df = self.allowed.groupBy("feature_name").agg(
            F.collect_list("value").alias("seen")
        )
        allowed_values_sql = (
            "if(data_type = 'string', sort_array(coalesce(seen, array())), NULL)"
        )
        joined_df = self.ranges.join(
            value_lists_df.hint("merge"), "feature_name", "left"
        )
        return joined_df.withColumn("allowed_values", F.expr(allowed_values_sql)).drop(
            "seen"
        )


def profile(baseline: DataFrame, features: Sequence[str]) -> BaselineProfile:
    """Profile each feature's type, null count, and finite range or distinct string values."""
    types = {name: baseline.schema[name].dataType for name in features}
    summary_df = baseline.agg(
        *alias_sql_exprs(
            **{name: _column_summary_sql(name, types[name]) for name in features}
        )
    )
    ranges_df = stack(summary_df, [], {name: name for name in features}).select(
        "feature_name", "value.*"
    )
    null_string = F.lit(None).cast("string")
    string_exprs = {
        name: name if _is_string_column(baseline, name) else null_string
        for name in features
    }
    return BaselineProfile(
        types, ranges_df, stack(baseline, [], string_exprs).dropna().distinct()
    )


def impute(df: DataFrame, features: Features) -> DataFrame:
    """Impute nulls and record the number of imputed values per row in ``imputed``.

    Numerical features are cast to double and filled with their exact median. Categorical features
    are filled with their mode, with ties going to the smallest string. NaN is left unchanged.
    """
    fill_values = {}
    if features.numerical:
        df = df.withColumns(
            {name: F.col(name).cast("double") for name in features.numerical}
        )
        numerical_df = stack(df, [], {name: name for name in features.numerical})
        medians_df = ranked_quantiles(
            numerical_df, ["feature_name"], "value", {"median": 0.5}
        )
        fill_values.update(medians_df.collect())
    if features.categorical:
        categorical_df = stack(
            df, [], {name: F.col(name).cast("string") for name in features.categorical}
        )
        counts_df = categorical_df.dropna().groupBy("feature_name", "value").count()
        modes_df = top_per_group(
            counts_df, ["feature_name"], [F.desc("count"), "value"], 1
        )
        fill_values.update(modes_df.select("feature_name", "value").collect())
    imputed_columns = {
        name: F.coalesce(name, F.lit(value).cast(df.schema[name].dataType))
        for name, value in fill_values.items()
    }
    imputed_count = sum((F.isnull(name).cast("int") for name in fill_values), F.lit(0))
    return df.withColumns({**imputed_columns, "imputed": imputed_count})


def quality_rates(
    df: DataFrame, baseline_profile: BaselineProfile, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``rate`` and ``baseline_rate`` per group, feature (with ``kind``) and metric.

    ``n`` is the row count. Rates are fractions of violating rows, rounded to 5 decimal places. A
    null is out of bounds if the value `impute` would assign within its group is; NaN and type
    mismatches are not. A baseline's only violations of its own profile are nulls and infinities,
    so it is not rescanned.
    """
    string_columns = [
        name for name in baseline_profile.types if _is_string_column(df, name)
    ]
    non_string_columns = [
        name for name in baseline_profile.types if name not in string_columns
    ]

    def unpivot_features(names: Sequence[str]) -> DataFrame:
        value_exprs = {
            name: _cell(df, name, baseline_profile.types[name]) for name in names
        }
        stacked_df = stack(df, [pack_keys(by).alias("cohort")], value_exprs)
        return stacked_df.select("cohort", "feature_name", "value.*")

    ranges_df = F.broadcast(baseline_profile.ranges)
    violation_dfs = []
    if non_string_columns:
        violation_dfs.append(
            _count_numeric_violations(unpivot_features(non_string_columns), ranges_df)
        )
    if string_columns:
        violation_dfs.append(
            _count_string_violations(
                unpivot_features(string_columns), ranges_df, baseline_profile.allowed
            )
        )
    count_columns = {
        NULL_RATE: "nulls",
        TYPE_ERROR_RATE: "mistyped",
        OUT_OF_BOUNDS_RATE: "outside",
    }
    baseline_violations_sql = f"""CASE metric_name WHEN '{NULL_RATE}' THEN null_count
        WHEN '{OUT_OF_BOUNDS_RATE}' THEN infinite_count ELSE 0 END"""
    rate_exprs = alias_sql_exprs(
        rate=_rate_sql("faulty", "n"),
        baseline_rate=_rate_sql(baseline_violations_sql, "row_count"),
    )
    return (
        stack(
            union_all(violation_dfs),
            ["cohort", "feature_name", "n"],
            count_columns,
            "metric_name",
            "faulty",
        )
        .join(ranges_df, "feature_name")
        .select(
            *unpack_keys("cohort", by),
            "feature_name",
            "kind",
            "metric_name",
            "n",
            *rate_exprs,
        )
    )


def _rate_sql(count_sql: str, total_sql: str) -> str:
    return f"CAST(round(try_divide(CAST({count_sql} AS decimal(19, 0)), {total_sql}), 5) AS decimal(6, 5))"


def _is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def _column_summary_sql(name: str, data_type: DataType) -> str:
    is_numeric = isinstance(data_type, NumericType)
    numeric_sql = f"double({quote_identifier(name) if is_numeric else 'NULL'})"
    finite_sql = f"if(abs({numeric_sql}) < double('inf'), {numeric_sql}, NULL)"
    return f"""struct(
        '{data_type.simpleString()}' AS data_type,
        '{NUMERICAL if is_numeric else CATEGORICAL}' AS kind,
        min({finite_sql}) AS min_value,
        max({finite_sql}) AS max_value,
        count_if({quote_identifier(name)} IS NULL) AS null_count,
        count_if(abs({numeric_sql}) = double('inf')) AS infinite_count,
        count(*) AS row_count)"""


def _cell(df: DataFrame, name: str, expected_type: DataType) -> Column:
    """Build the struct used to validate a value after casting it to the baseline type."""
    raw_sql = cast_sql = quote_identifier(name)
    if df.schema[name].dataType != expected_type:
        cast_sql = f"try_cast({raw_sql} AS {expected_type.simpleString()})"
        if isinstance(expected_type, IntegralType):
            # The cast alone would trim whitespace and truncate fractional values.
            integer_check = (
                r"RLIKE r'^[+-]?[0-9]+\z'"
                if _is_string_column(df, name)
                else "::double % 1 = 0"
            )
            cast_sql = f"if({raw_sql} {integer_check}, {cast_sql}, NULL)"
    fields = [
        f"{raw_sql} IS NULL AS is_null",
        f"{raw_sql} IS NOT NULL AND {cast_sql} IS NULL AS is_mistyped",
        f"double({cast_sql if isinstance(expected_type, NumericType) else 'NULL'}) AS number",
        *([f"{raw_sql} AS value"] if _is_string_column(df, name) else []),
    ]
    return F.expr(f"struct({', '.join(fields)})")


def _count_numeric_violations(values_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Count violations for median-imputed columns in a single pass, without sorting.

    The median lies beyond a bound if more than half of the values do. If exactly half do, it is
    the mean of the nearest values on either side of that bound.
    """
    stats_df = (
        values_df.join(ranges_df, "feature_name")
        .withColumn("x", finite("number"))
        .groupBy("cohort", "feature_name", "min_value", "max_value")
        .agg(
            *alias_sql_exprs(
                n="count(*)",
                nulls="count_if(is_null)",
                mistyped="count_if(is_mistyped)",
                outside="count_if(number < min_value OR number > max_value AND NOT isnan(number))",
                excess_below="2 * count_if(x < min_value) - count(x)",
                excess_above="2 * count_if(x > max_value) - count(x)",
                at_min="(max(if(x < min_value, x, NULL)) + min(if(x >= min_value, x, NULL))) / 2",
                at_max="(max(if(x <= max_value, x, NULL)) + min(if(x > max_value, x, NULL))) / 2",
            )
        )
    )
    median_out_of_bounds_sql = """excess_below > 0 OR excess_below = 0 AND at_min < min_value
        OR excess_above > 0 OR excess_above = 0 AND at_max > max_value"""
    return stats_df.withColumn(
        "outside", F.expr(f"outside + if({median_out_of_bounds_sql}, nulls, 0)")
    )


def _count_string_violations(
    values_df: DataFrame, ranges_df: DataFrame, allowed_df: DataFrame
) -> DataFrame:
    """Count violations for string columns, which are imputed with their mode."""
    out_of_bounds_sql = """if(data_type = 'string', NOT is_null AND is_allowed IS NULL,
        number < min_value OR number > max_value AND NOT isnan(number))"""
    mode_out_of_bounds_sql = (
        "min_by(is_outside, struct(-count, value)) FILTER (WHERE NOT is_null)"
    )
    null_count_sql = "sum(if(is_null, count, 0))"
    return (
        values_df.groupBy(*values_df.columns)
        .count()
        .join(
            allowed_df.withColumn("is_allowed", F.lit(True)),
            ["feature_name", "value"],
            "left",
        )
        .join(ranges_df, "feature_name")
        .withColumn("is_outside", F.expr(out_of_bounds_sql))
        .groupBy("cohort", "feature_name")
        .agg(
            *alias_sql_exprs(
                n="sum(count)",
                nulls=null_count_sql,
                mistyped="sum(if(is_mistyped, count, 0))",
                outside=f"sum(if(is_outside, count, 0)) + if({mode_out_of_bounds_sql}, {null_count_sql}, 0)",
            )
        )
    )
