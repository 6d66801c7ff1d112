"""User-defined Python metrics that scale to groups of any size.

An evaluator does not receive a whole group at once. It aggregates each batch of rows into a partial
*state* and defines how to merge two states. States are merged within each task, then across tasks
by tree aggregation. Only states are shuffled, so skewed groups do not become a bottleneck.
"""

import pickle
from collections.abc import Iterator, Mapping, Sequence
from copy import deepcopy
from functools import reduce
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from modelkeel.functions.columns import collect_in_order, make_row_udf
from modelkeel.operators.core.guards import require_columns
from modelkeel.workspace import pin

FAN_IN = 64
"""Maximum number of tasks whose states are combined in a single merge."""

_OPEN_GROUPS = 10_000


class RowEvaluator(Protocol):
    """Interface for custom metrics. Results must not depend on partitioning or row order."""

    metrics: str
    """DDL schema of the metrics returned by `finish`."""

    def summarize(self, predictions: list, references: list) -> Any:
        """Aggregate rows into a partial state, which must be picklable and much smaller."""

    def merge(self, state: Any, other: Any) -> Any:
        """Merge two partial states. May mutate and return ``state``."""

    def finish(self, state: Any) -> Mapping[str, Any]:
        """Compute a group's final metrics from its merged state."""


def evaluate_groups(
    rows: DataFrame,
    evaluators: Mapping[str, RowEvaluator],
    scopes: Mapping[str, Sequence[str]],
    prediction: str = "prediction",
    reference: str = "ground_truth",
) -> DataFrame:
    """Return one row per ``scope`` and group, with a metrics struct named after each evaluator.

    ``scopes`` maps each scope name to its grouping columns; other key columns are null in that
    scope. Each row is summarized once, regardless of the number of scopes. Nulls are passed to
    evaluators as ``None``, null keys form their own group, and empty input produces empty output.
    """
    keys = list(dict.fromkeys(key for columns in scopes.values() for key in columns))
    require_columns(rows, [*keys, prediction, reference], "the predictions")
    pairs = rows.select(
        *keys, F.col(prediction).alias("_ours"), F.col(reference).alias("_theirs")
    )
    schema = rows.select(
        F.lit("").alias("scope"), *keys, F.lit(b"").alias("_state")
    ).schema
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    composite = _CompositeEvaluator(dict(evaluators))

    def flush_states(states: dict) -> pa.RecordBatch:
        records = [
            (*group_key, cloudpickle.dumps(states.pop(group_key)))
            for group_key in list(states)
        ]
        return pa.record_batch(
            [list(column) for column in zip(*records, strict=True)], arrow_schema
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        states = {}
        for batch in batches:
            for key_values, group_rows in _iter_groups(batch, keys):
                state = composite.summarize(
                    group_rows["_ours"].to_pylist(), group_rows["_theirs"].to_pylist()
                )
                for scope, columns in scopes.items():
                    group_key = scope, *(
                        key_values[key] if key in columns else None for key in keys
                    )
                    existing = [states[group_key]] if group_key in states else []
                    states[group_key] = reduce(
                        composite.merge, [*existing, deepcopy(state)]
                    )
            if len(states) >= _OPEN_GROUPS:
                yield flush_states(states)
        if states:
            yield flush_states(states)

    states = pin(
        pairs.mapInArrow(summarize_partition, schema).withColumn(
            "_task", F.spark_partition_id()
        )
    )
    merged = _tree_merge_states(states, ["scope", *keys], composite)
    metrics_schema = ", ".join(
        f"`{name}` struct<{evaluator.metrics}>"
        for name, evaluator in evaluators.items()
    )
    finish_udf = make_row_udf(
        lambda state: composite.finish(pickle.loads(state)), metrics_schema
    )
    return merged.withColumn("_metrics", finish_udf("_state")).select(
        "scope", *keys, "_metrics.*"
    )


class _CompositeEvaluator:
    """Wraps multiple evaluators, keying their states and metrics by evaluator name."""

    def __init__(self, members: dict[str, RowEvaluator]) -> None:
        self._members = members

    def summarize(self, predictions: list, references: list) -> dict:
        return {
            name: evaluator.summarize(predictions, references)
            for name, evaluator in self._members.items()
        }

    def merge(self, state: dict, other: dict) -> dict:
        return {
            name: evaluator.merge(state[name], other[name])
            for name, evaluator in self._members.items()
        }

    def finish(self, state: dict) -> dict:
        return {
            name: dict(evaluator.finish(state[name]))
            for name, evaluator in self._members.items()
        }


def _iter_groups(
    batch: pa.RecordBatch, keys: list[str]
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    if not keys:
        yield {}, batch
        return
    indexed = pa.table(batch.select(keys)).append_column(
        "_row", pa.array(np.arange(len(batch)))
    )
    groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
    for group in groups.to_pylist():
        yield group, batch.take(group["_row_list"])


def _tree_merge_states(
    states: DataFrame, group: list[str], composite: _CompositeEvaluator
) -> DataFrame:
    def merge_serialized(partial_states: list[bytes]) -> bytes:
        return cloudpickle.dumps(
            reduce(composite.merge, map(pickle.loads, partial_states))
        )

    num_tasks = states.rdd.getNumPartitions()
    while True:
        merge_bucket = F.expr(f"_task DIV {FAN_IN}").alias("_meeting")
        partial_states = collect_in_order("_state", "_task").alias("_parts")
        states = (
            states.groupBy(*group, merge_bucket)
            .agg(partial_states)
            .withColumnRenamed("_meeting", "_task")
        )
        states = states.withColumn(
            "_state", make_row_udf(merge_serialized, "binary")("_parts")
        )
        if (num_tasks := -(-num_tasks // FAN_IN)) <= 1:
            return states
