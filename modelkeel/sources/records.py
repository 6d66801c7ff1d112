"""Read and write JSON Lines datasets whose records are identified by line position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.operators.core.ordering import with_position_from_blocks
from modelkeel.sources.tables import Schema, build_partition_columns, write_jsonl

# Opening many partition folders is slow even when each receives only a few rows.
_MIN_WRITE_TASKS = 8


def write_records(
    df: DataFrame, path: str, order: Sequence[str], folders: Sequence[str] = ()
) -> None:
    """Write JSON Lines so that each folder's files, read in path order, are sorted by ``order``.

    The output is partitioned by the ``folders`` columns, which are also kept in the records.
    ``df`` is evaluated more than once, so it should be materialized first.
    """
    partition_cols = build_partition_columns(folders)
    sorted_df = (
        df.withColumns(partition_cols)
        .repartitionByRange(
            max(df.rdd.getNumPartitions(), _MIN_WRITE_TASKS), *partition_cols, *order
        )
        .sortWithinPartitions(*partition_cols, *order)
    )
    write_jsonl(sorted_df, path, list(partition_cols))


def read_records(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read JSON Lines files recursively, failing on a malformed line.

    Adds ``folder``, ``line_no`` (0-based across the folder's files in path order) and
    ``folder_rows``. Lines are numbered within their input splits, without a sort.
    """
    records_df = spark.read.json(
        path, schema=schema, mode="FAILFAST", recursiveFileLookup=True
    )
    with_metadata_df = records_df.select(
        "*",
        F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder"),
        F.struct("_metadata.file_name", "_metadata.file_block_start").alias("_split"),
    )
    numbered_df = with_position_from_blocks(
        with_metadata_df, ["folder"], F.col("_split"), "line_no", "folder_rows"
    )
    return numbered_df.drop("_split")
