"""Shared storage for intermediate results that must survive executor loss."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from modelkeel.errors import InvalidInputError

logger = logging.getLogger(__name__)

CHECKPOINT_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_CONFIG_KEY, None) or checkpoint_dir
    if not folder:
        if not context.master.startswith("local"):
            raise InvalidInputError(
                f"Set {CHECKPOINT_CONFIG_KEY} to a folder that executors share."
            )
        folder = tempfile.mkdtemp(prefix="modelkeel-")
    if not checkpoint_dir:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    path = f"{get_shared_folder(spark)}/modelkeel/{prefix}-{uuid.uuid4().hex}"
    logger.info("Using the new folder %s.", path)
    return path


def pin(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    checkpointed = df.checkpoint()
    # Checkpointing loses the planner's SinglePartition property, e.g. on a small metrics table.
    # coalesce(1) restores it without moving any rows, which avoids downstream shuffles.
    return (
        checkpointed.coalesce(1)
        if checkpointed.rdd.getNumPartitions() == 1
        else checkpointed
    )


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame like `pin`, but as Parquet, so join planning has size statistics.

    A small table of per-key totals is then broadcast, which avoids shuffling the other side of the
    join; a large one falls back to a shuffle join.
    """
    path = make_scratch_path(df.sparkSession, "pinned")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
