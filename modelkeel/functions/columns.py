"""Helpers for building Column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column in a mapping with its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def quote_identifier(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def alias_sql_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased with its keyword argument name."""
    return [
        F.expr(f"{sql} AS {quote_identifier(name)}")
        for name, sql in expressions.items()
    ]


def pack_keys(keys: Sequence[str]) -> Column:
    """Pack zero or more key columns into a struct for use as a null-safe join key."""
    return F.struct(*keys or [F.lit(0).alias("_all")])


def unpack_keys(struct_col: str, keys: Sequence[str]) -> list[Column]:
    """Unpack a struct built by `pack_keys` into one column per key."""
    return [F.col(struct_col)[key].alias(key) for key in keys]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def fill_null(value: ColumnOrName, default: Any) -> Column:
    """Replace nulls with a literal default."""
    return F.coalesce(value, F.lit(default))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def lookup(key: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Look up a key in a small literal map, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    map_col = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    return F.try_element_at(map_col, as_column(key))


def collect_in_order(value: ColumnOrName, *order: ColumnOrName) -> Column:
    """Aggregate values into a list sorted by ``order``. Use only for groups of bounded size."""
    entries = F.collect_list(F.struct(*order, as_column(value).alias("_entry")))
    return F.sort_array(entries)["_entry"]


def make_row_udf(
    func: Callable[..., Any], return_type: str, threads: int = 1
) -> Callable[..., Column]:
    """Wrap a row-wise Python function as a UDF that transfers data in Arrow batches.

    Structs are passed as dicts and may be returned as dicts or tuples. Multiple threads only
    help I/O-bound functions, such as calls to a model endpoint.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_per_row(*columns: pa.Array) -> pa.Array:
        arguments = [column.to_pylist() for column in columns]
        if threads == 1:
            return pa.array(list(map(func, *arguments)), arrow_type)
        with ThreadPoolExecutor(threads) as pool:
            return pa.array(list(pool.map(func, *arguments)), arrow_type)

    return F.arrow_udf(apply_per_row, spark_type)


def make_model_udf(
    model: Callable[..., Any], return_type: str, threads: int = 1
) -> Callable[..., Column]:
    """Wrap an expensive model call with `make_row_udf`.

    The UDF is marked nondeterministic so that the optimizer does not duplicate or reorder it.
    """
    return make_row_udf(model, return_type, threads).asNondeterministic()
