"""Helpers for building test inputs and comparing Spark results with expected rows or DuckDB."""

import json
import math
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from modelkeel.session import build_session


def local_session() -> SparkSession:
    """Return the local SparkSession shared by all tests."""
    spark_conf = {
        "spark.driver.memory": "4g",
        # On tables this small, the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages -XX:+UseParallelGC"
            " -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
        ),
        # Keep even tiny tables in several partitions so that groups span multiple tasks.
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Catch code that assumes the session time zone is UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_folder(scale: str) -> str:
    """Return the directory of the standard tables for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_standard_table(directory: Path, name: str, rows: list[dict]) -> None:
    """Write rows using a standard table's schema, filling missing columns with nulls."""
    schema = pq.read_schema(f"{data_folder('sf0.001')}/{name}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet")


def make_topic_vectors(kind: str, count: int, num_topics: int) -> list[dict]:
    """Build ``count`` ``eval_vectors`` rows clustered on one axis per topic, plus invalid rows."""
    noise = np.random.default_rng(count).normal(0, 0.1, (count, 32))
    embeddings = (np.eye(32)[np.arange(count) % num_topics] + noise).tolist()
    embeddings += [None, [0.0] * 32, [1.0] * 31, [math.nan] * 32]
    return [
        {
            "text_id": f"{kind}-{n}",
            "kind": kind,
            "corpus": f"c{n % 2}",
            "embedding": embedding,
        }
        | {
            "label": f"topic-{n % num_topics}",
            "split": "test" if n % 4 == 0 else "train",
        }
        for n, embedding in enumerate(embeddings)
    ]


def read_json_lines(directory: str | Path) -> list[dict]:
    """Read the records from Spark's JSON part files under a directory, in path order."""
    files = sorted(Path(directory).rglob("part-*.json"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


@contextmanager
def recorded_plans() -> Iterator[dict[str | None, list[str]]]:
    """Capture the physical plan of each action in the block, keyed by job description.

    The plan of a written or checkpointed result shows only a scan, so it is of little use alone.
    """
    plans = defaultdict(list)

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(
            self: DataFrame | DataFrameWriter, *args: Any, **kwargs: Any
        ) -> Any:
            df = self if isinstance(self, DataFrame) else self._df
            description = df.sparkSession.sparkContext.getLocalProperty(
                "spark.job.description"
            )
            plans[description].append(df._jdf.queryExecution().sparkPlan().toString())
            return action(self, *args, **kwargs)

        return wrapper

    actions = {
        ClassicDataFrame: ("checkpoint", "collect", "count", "toArrow"),
        DataFrameWriter: ("parquet", "save"),
    }
    with pytest.MonkeyPatch.context() as monkeypatch:
        for cls, method_names in actions.items():
            for name in method_names:
                monkeypatch.setattr(cls, name, with_plan_capture(getattr(cls, name)))
        yield plans


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as plain dicts, converting nested rows recursively."""
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    assert_same([tuple(row.values()) for row in records(df)], expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert not expected or df.columns == list(expected[0])
    assert_same(records(df), expected)


def assert_same(actual: list, expected: list) -> None:
    """Assert that two lists contain the same rows in any order, within floating-point tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from the expected {expected_row}"


def _leaves(value: Any) -> list:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return ["[", *(leaf for item in value for leaf in _leaves(item)), "]"]
    return [value]


def _is_number(value: Any) -> bool:
    return isinstance(value, int | float) and not isinstance(value, bool)


def _row_sort_key(row: Any) -> list[str]:
    """Sort by non-numeric values first so that rounding error does not reorder rows."""
    leaves = _leaves(row)
    non_numeric = [repr(leaf) for leaf in leaves if not _is_number(leaf)]
    return non_numeric + [
        f"{round(leaf, 5) + 0.0:.5f}" for leaf in leaves if _is_number(leaf)
    ]


def _is_close(actual: Any, expected: Any) -> bool:
    def values_match(a: Any, b: Any) -> bool:
        if not (_is_number(a) and _is_number(b)):
            return type(a) is type(b) and a == b
        if isinstance(a, int) and isinstance(b, int):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(a) and math.isnan(b)
        )

    actual = _leaves(actual)
    expected = _leaves(expected)
    return len(actual) == len(expected) and all(map(values_match, actual, expected))
