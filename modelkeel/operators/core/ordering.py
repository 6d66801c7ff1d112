"""Row numbering, running aggregates and top-k for groups too large for one task.

A window partitioned by key sends each group to a single task. Here the rows are first
range-partitioned into *blocks*: contiguous, roughly equal ranges of the sort order that ignore
group boundaries. Each block is processed separately, then combined with the aggregate of the
group's preceding blocks. Blocks are pinned to shared storage, so losing an executor cannot change
their boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from modelkeel.functions.columns import ColumnOrName, pack_keys, fill_null
from modelkeel.workspace import pin, materialize_as_parquet

TASK_ROWS = 20_000
"""Maximum number of rows in a group that is processed in one task rather than in blocks."""

_MAX_BROADCAST_GROUPS = 10_000


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the limit
    before the shuffle as well, so a hot key shuffles at most ``k`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    position: str = "position",
    size: str = "group_size",
) -> DataFrame:
    """Add each row's 0-based position in its group and the number of rows in that group."""
    sorted_df = _range_partition(df, keys, order).sortWithinPartitions(*keys, *order)
    return with_position_from_blocks(sorted_df, keys, F.col("_block"), position, size)


def with_position_from_blocks(
    df: DataFrame, keys: Sequence[str], block_id: Column, position: str, size: str
) -> DataFrame:
    """Like `with_position`, but for presorted rows, such as the lines of file splits.

    ``block_id`` must order a group's blocks, and a group's rows must be contiguous in each block.
    """
    helper_cols = {
        "_block": block_id,
        "_group": pack_keys(keys),
        "_row": F.monotonically_increasing_id(),
    }
    pinned_df = pin(df.withColumns(helper_cols))
    block_stats_df = pinned_df.groupBy("_group", "_block").agg(
        F.min("_row").alias("_first"), F.count("*").alias("_rows")
    )
    preceding_window, group_window = _block_window_specs()
    offsets_df = block_stats_df.select(
        "_group",
        "_block",
        (fill_null(F.sum("_rows").over(preceding_window), 0) - F.col("_first")).alias(
            "_shift"
        ),
        F.sum("_rows").over(group_window).alias(size),
    )
    if pinned_df.rdd.getNumPartitions() > 1:
        offsets_df = materialize_as_parquet(offsets_df)
    return pinned_df.join(offsets_df, ["_group", "_block"]).select(
        *df.drop("_block").columns, F.expr("_row + _shift").alias(position), size
    )


def pinned_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition the rows into blocks and `pin` them for reuse by running aggregates."""
    return pin(_range_partition(df, keys, order))


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Add the running sum ``c_through`` and group total ``c_total`` of each non-null column ``c``.

    The running sum includes the current row. Input from `pinned_blocks` with the same keys and
    order is not pinned again.
    """
    return _with_running_aggregate(
        df, keys, order, columns, F.sum, lambda a, b: F.col(a) + fill_null(b, 0)
    )


def running_maxima(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Add the running maximum ``c_through`` of each column ``c``, ignoring nulls."""
    running_df = _with_running_aggregate(df, keys, order, columns, F.max, F.greatest)
    return running_df.drop(*(f"{name}_total" for name in columns))


def split_large_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split the rows into groups of at most ``max_rows`` rows and larger groups (None if absent).

    This lets an operator process each small group in one task and handle skewed keys separately.
    """
    return split_by_groups(df, keys, find_large_groups(df, keys, max_rows))


def find_large_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys of groups over ``max_rows`` rows for `split_by_groups`, or None if absent."""
    group_sizes_df = df.groupBy(pack_keys(keys).alias("_group")).count()
    large_keys_df = group_sizes_df.filter(F.col("count") > max_rows).select("_group")
    collected_keys = large_keys_df.limit(_MAX_BROADCAST_GROUPS + 1).toArrow()
    if not collected_keys.num_rows:
        return None
    if collected_keys.num_rows <= _MAX_BROADCAST_GROUPS:
        return F.broadcast(
            df.sparkSession.createDataFrame(collected_keys, large_keys_df.schema)
        )
    return materialize_as_parquet(large_keys_df)


def split_by_groups(
    df: DataFrame, keys: Sequence[str], large_keys_df: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Like `split_large_groups`, but with precomputed group keys that several tables can share."""
    if large_keys_df is None:
        return df, None
    keyed_df = df.withColumn("_group", pack_keys(keys))
    small_groups_df, large_groups_df = (
        keyed_df.join(large_keys_df, "_group", how).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    return small_groups_df, large_groups_df


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    return df.repartitionByRange(*keys, *order).withColumn(
        "_block", F.spark_partition_id()
    )


def _block_window_specs() -> tuple[WindowSpec, WindowSpec]:
    """Return windows over a group's preceding blocks and all its blocks, given a row per block."""
    window = Window.partitionBy("_group").orderBy("_block")
    return (
        window.rowsBetween(Window.unboundedPreceding, -1),
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[str, str], Column],
) -> DataFrame:
    pinned_df = df if "_block" in df.columns else pinned_blocks(df, keys, order)
    block_window = Window.partitionBy("_block", *keys).orderBy(*order)
    frames = {
        "through": block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
        "total": block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    block_aggs = {
        f"{c}_{suffix}": agg_fn(c).over(frame)
        for c in columns
        for suffix, frame in frames.items()
    }
    num_blocks = pinned_df.rdd.getNumPartitions()
    if num_blocks <= 1:
        return pinned_df.withColumns(block_aggs).drop("_block")

    preceding_window, group_window = _block_window_specs()
    # Only a block's first and last groups can span blocks, so at most two rows per block are broadcast.
    cross_block_df = (
        pinned_df.groupBy(pack_keys(keys).alias("_group"), "_block")
        .agg(*(agg_fn(c).alias(c) for c in columns))
        .select(
            "_group",
            "_block",
            F.struct(
                *(agg_fn(c).over(preceding_window).alias(c) for c in columns)
            ).alias("_before"),
            F.struct(*(agg_fn(c).over(group_window).alias(c) for c in columns)).alias(
                "_overall"
            ),
            F.count("*").over(group_window).alias("_blocks"),
        )
        .filter("_blocks > 1")
    )
    return (
        pinned_df.repartitionById(num_blocks, "_block")
        .withColumns({**block_aggs, "_group": pack_keys(keys)})
        .join(F.broadcast(cross_block_df), ["_group", "_block"], "left")
        .withColumns(
            {
                f"{c}_through": combine_fn(f"{c}_through", f"_before.{c}")
                for c in columns
            }
        )
        .withColumns(
            {f"{c}_total": F.coalesce(f"_overall.{c}", f"{c}_total") for c in columns}
        )
        .drop(*cross_block_df.columns)
    )
