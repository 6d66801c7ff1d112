"""Journal model call results so that restarts and plan retries do not repeat completed calls."""

import time
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import is_true
from modelkeel.functions.numbers import random_fraction
from modelkeel.operators.core.ordering import top_per_group
from modelkeel.sources.filesystem import Folder
from modelkeel.workspace import pin, materialize_as_parquet

TARGET_BATCH_SECONDS = 120.0
"""Target duration of a batch, and so roughly the most work an interruption can lose."""

_INITIAL_CALLS_PER_TASK = 16
_MAX_GROWTH_FACTOR = 4


def run_with_journal(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    redo: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return ``transform(df)``, reusing results already stored in the journal at ``path``.

    ``transform`` must add columns and preserve its input columns. Rows are identified by a hash of
    all their values, so each needs an id. A row is reprocessed if its content has changed or all
    its stored results match ``redo``. Rows are repartitioned across ``tasks`` tasks (default: one
    per core) regardless of data size. Results are committed in batches, so an interruption loses
    only the batch in progress.
    """
    spark = df.sparkSession
    df = df.withColumn("_digest", F.sha2(F.to_json(F.struct("*")), 256))
    batch_paths = [f"{path}/{name}" for name in Folder(spark, path).completed()]
    sequence, pending_df = len(batch_paths), df
    if sequence:
        stored_df = spark.read.parquet(*batch_paths)
        completed_df = stored_df if redo is None else stored_df.filter(~is_true(redo))
        pending_df = df.join(completed_df, "_digest", "left_anti")
    for batch_df in _iter_adaptive_batches(
        pending_df, tasks or spark.sparkContext.defaultParallelism
    ):
        results_df = transform(batch_df).withColumn("_sequence", F.lit(sequence))
        # Use one folder per batch so partial output from a killed job is never read or committed.
        batch_paths.append(f"{path}/{uuid.uuid4().hex}")
        results_df.write.parquet(batch_paths[-1])
    journal_df = spark.read.schema(results_df.schema).parquet(*batch_paths)
    if sequence:
        matched_df = journal_df.join(df, "_digest", "left_semi")
        journal_df = pin(
            top_per_group(matched_df, ["_digest"], [F.desc("_sequence")], 1, "_recency")
        )
    return journal_df.drop("_digest", "_sequence", "_recency")


def _iter_adaptive_batches(pending_df: DataFrame, tasks: int) -> Iterator[DataFrame]:
    """Yield random batches, starting small and adapting their size to `TARGET_BATCH_SECONDS`.

    Throughput is measured by how long the caller takes to request the next batch. Rows are stored
    sorted by their sampling key, so reading one batch skips the Parquet pages of the others.
    """
    keyed_df = pending_df.withColumn("_lot", random_fraction(0, "_digest"))
    keyed_df = materialize_as_parquet(keyed_df.sortWithinPartitions("_lot"))
    lower = 0.0
    fraction = tasks * _INITIAL_CALLS_PER_TASK / max(keyed_df.count(), 1)
    min_fraction = fraction
    while lower < 1:
        started_at = time.monotonic()
        upper = lower + fraction
        batch_df = keyed_df.filter((F.col("_lot") >= lower) & (F.col("_lot") < upper))
        yield batch_df.drop("_lot").repartition(tasks, "_digest")
        growth = TARGET_BATCH_SECONDS / max(time.monotonic() - started_at, 1e-3)
        lower = upper
        fraction = max(fraction * min(growth, _MAX_GROWTH_FACTOR), min_fraction)
