"""Join utilities for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import pack_keys
from modelkeel.workspace import materialize_as_parquet

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 << 20
"""Broadcast limits: maximum row count, and maximum size in bytes with rows cast to strings."""


def join_per_key(
    rows: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on ``keys``, allowing skewed keys to be split across tasks.

    Adaptive skew join optimization applies only if both sides come directly from a shuffle and no
    downstream step relies on the join's partitioning. An aggregate is already partitioned by its
    keys, which prevents it; joining on a struct of the keys avoids this. The join is null-safe.
    """
    join_key = pack_keys(keys).alias("_key")
    right_df = aggregate_df.select(join_key, *aggregate_df.drop(*keys).columns)
    return rows.select("*", join_key).join(right_df, "_key", how).drop("_key")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is within the size limits.

    A larger one is read back from storage for a regular join, where skewed keys can be split.
    """
    materialized_df = materialize_as_parquet(df)
    row_bytes = F.octet_length(F.struct("*").cast("string"))
    row_count, total_bytes = materialized_df.agg(
        F.count("*"), F.zeroifnull(F.sum(row_bytes))
    ).first()
    return (
        F.broadcast(materialized_df)
        if row_count <= BROADCAST_ROWS and total_bytes <= BROADCAST_BYTES
        else materialized_df
    )
