"""Utilities for reshaping and combining DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType
from pyspark.sql.pandas.types import to_arrow_schema

from modelkeel.functions.columns import ColumnOrName, as_column, alias_columns
from modelkeel.functions.numbers import random_key


def stack(
    df: DataFrame,
    id_columns: Sequence[ColumnOrName],
    values: Mapping[str, ColumnOrName],
    name_column: str = "feature_name",
    value_column: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and named value, so one scan covers all the columns.

    The values must have the same type.
    """
    stack_args = [
        arg for name, value in values.items() for arg in (F.lit(name), as_column(value))
    ]
    return df.select(
        *id_columns,
        F.stack(F.lit(len(values)), *stack_args).alias(name_column, value_column)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, evaluating each only once per row.

    Predicate pushdown through a plain projection inlines the expression at every reference.
    Producing the columns from a single-row generator blocks that pushdown.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(
        *other_columns, F.inline(F.array(F.struct(*alias_columns(columns))))
    )


def with_tie_breaker(df: DataFrame) -> DataFrame:
    """Add a unique ``_tie`` column so that range partitioning can split exact duplicates.

    Rows are sorted within each partition first, so the ids are stable across task retries.
    """
    hash_columns = [
        F.to_json(name) if "map<" in dtype or "variant" in dtype else name
        for name, dtype in df.dtypes
    ]
    sorted_df = df.sortWithinPartitions(F.xxhash64(*hash_columns))
    return sorted_df.withColumn("_tie", F.monotonically_increasing_id())


def with_random_key(df: DataFrame, key: str | None, seed: int) -> DataFrame:
    """Add ``_lot``, a random 64-bit value per row that is stable across task retries.

    With a unique ``key``, it is also independent of row order and partitioning.
    """
    if key:
        return df.withColumn("_lot", random_key(seed, key))
    return (
        with_tie_breaker(df).withColumn("_lot", random_key(seed, "_tie")).drop("_tie")
    )


def task_count(df: DataFrame) -> int:
    """Return a task count for compute-heavy work: one per input split and at least one per core.

    Without an explicit count, adaptive query execution would coalesce a small table to one task.
    """
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def cluster_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition evenly by ``keys``, colocating each key's rows where their size allows."""
    return (
        with_tie_breaker(df)
        .repartitionByRange(task_count(df), *keys, "_tie")
        .drop("_tie")
    )


def stringify_nested(df: DataFrame) -> DataFrame:
    """Serialize struct, array, map and variant columns to JSON strings."""
    nested_types = (StructType, ArrayType, MapType, VariantType)
    nested_columns = [
        field.name for field in df.schema if isinstance(field.dataType, nested_types)
    ]
    return df.withColumns({name: F.to_json(name) for name in nested_columns})


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as one row per feature, embedded in the query plan."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
