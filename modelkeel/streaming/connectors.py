"""Streaming sources, sinks and query helpers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from modelkeel.functions.json_values import allow_duplicate_keys
from modelkeel.functions.times import format_duration
from modelkeel.sources.tables import Schema


def create_streaming_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Create a session for stateful streaming without changing the configuration of ``spark``.

    The number of state partitions is fixed by a query's first run and defaults to one per core.
    """
    session = spark.newSession()
    num_partitions = state_partitions or spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    session.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "min")
    allow_duplicate_keys(session)
    # Merge sessions before the shuffle, as all spans of a large trace go to one state partition.
    session.conf.set(
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", True
    )
    return session


def read_json_stream(
    spark: SparkSession, path: str, schema: Schema, batch_bytes: int | None = None
) -> DataFrame:
    """Stream records from JSON Lines files as they arrive under ``path``, including subfolders.

    If ``batch_bytes`` is set, a backlog is processed in batches of that size, oldest files first.
    """
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.options(**options).json(
        path, schema=schema, recursiveFileLookup=True
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class StreamOutput:
    """A folder on shared storage for a stream's tables and checkpoints, and its trigger interval.

    Without an ``interval``, a query processes the available data and stops, for scheduled jobs.
    """

    folder: str
    interval: timedelta | None = None

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}"

    def append(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append a stream to a Parquet table with exactly-once semantics."""
        writer = self._writer(df, name).format("parquet")
        return writer.start(self.path(name), partitionBy=list(partition_by))

    def for_each_batch(
        self, df: DataFrame, name: str, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch and its batch id to ``handler``, which must be idempotent."""
        return self._writer(df, name).foreachBatch(handler).start()

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        writer = df.writeStream.option(
            "checkpointLocation", self.path(f"checkpoints/{name}")
        )
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=format_duration(self.interval))
