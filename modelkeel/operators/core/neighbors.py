"""Exact top-k search between two tables of vectors, without materializing a row per pair.

The inputs are *probes* ``(keys..., probe_id, vector)`` and *candidates*
``(keys..., candidate_id, vector)``. A probe is compared only with candidates that share its keys.
Scores are rounded to 9 decimal places, and ties are broken by the smaller candidate id.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from modelkeel.functions.matching import Scorer, match_tiles, split_tile_batches
from modelkeel.operators.core.ordering import top_per_group
from modelkeel.workspace import pin, materialize_as_parquet

TILE_ROWS = 4096

TILES_PER_TASK = 16
"""Approximate input size of a scoring task, measured in full tiles of vectors."""


def drop_excess_duplicates(
    candidates: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Keep at most ``k`` candidates per distinct vector in each group, and pin the result.

    Identical vectors get the same score, so only the ``k`` with the smallest ids can appear in a
    probe's top ``k``. A heavily duplicated vector therefore costs no more than ``k`` rows.
    """
    # Use a 128-bit hash as the key, since sorting and partitioning by the vector itself is slow.
    hashes = {f"_hash_{seed}": F.xxhash64(F.lit(seed), "vector") for seed in (0, 1)}
    pruned_df = top_per_group(
        candidates.withColumns(hashes), [*hashes, *keys], ["candidate_id"], k
    )
    return pin(pruned_df.select(candidates.columns))


def find_top_k_matches(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    scorer: Scorer,
    k: int,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each probe's top ``k`` candidates as ``(probe_id, candidate_id, score, place)``.

    If a probe appears under several keys, its matches are ranked across all of those groups.
    """
    matches_df = matches_per_tile(probes, candidates, keys, scorer, k, tile_rows)
    return top_per_group(matches_df, ["probe_id"], [F.desc("score"), "candidate_id"], k)


def matches_per_tile(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    scorer: Scorer,
    k: int,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``(probe_id, candidate_id, score)`` for each probe's top ``k`` per candidate tile.

    Each side of a group is hash-bucketed into tiles of about ``tile_rows`` rows. Each tile pair is
    scored as matrices and emits at most ``k`` rows per probe, so a large group is distributed over
    the cluster. Larger inputs increase the task count rather than the task size, regardless of the
    number of shuffle partitions.
    """
    tagged_keys_df = probes.select(*keys, F.lit(True).alias("is_probe")).unionByName(
        candidates.select(*keys, F.lit(False).alias("is_probe"))
    )
    tile_counts_df = materialize_as_parquet(
        tagged_keys_df.groupBy(*keys)
        .agg(F.expr("count_if(is_probe) AS _m"), F.expr("count_if(NOT is_probe) AS _n"))
        .filter("_m > 0 AND _n > 0")
        .withColumn("probe_tiles", F.expr(f"ceil(_m / {tile_rows})"))
        .withColumn("candidate_tiles", F.expr(f"ceil(_n / {tile_rows})"))
    )
    num_shuffled_vectors = (
        tile_counts_df.selectExpr(
            "sum(_m * candidate_tiles + _n * probe_tiles)"
        ).first()[0]
        or 0
    )
    num_tasks = math.ceil(num_shuffled_vectors / (TILES_PER_TASK * tile_rows))
    join_keys = [*keys, "probe_tile", "candidate_tile"]
    probe_tiles = _pack_and_replicate_tiles(
        probes, tile_counts_df, keys, "probe", "candidate"
    )
    candidate_tiles = _pack_and_replicate_tiles(
        candidates, tile_counts_df, keys, "candidate", "probe"
    )
    if num_tasks > probes.sparkSession.sparkContext.defaultParallelism:
        probe_tiles = probe_tiles.repartition(num_tasks, *join_keys)
        candidate_tiles = candidate_tiles.repartition(num_tasks, *join_keys)
    tile_pairs_df = probe_tiles.join(candidate_tiles.hint("merge"), join_keys)
    schema = StructType(
        [
            StructField("probe_id", probes.schema["probe_id"].dataType),
            StructField("candidate_id", candidates.schema["candidate_id"].dataType),
            StructField("score", DoubleType()),
        ]
    )
    return tile_pairs_df.select("probes", "candidates").mapInArrow(
        lambda batches: (
            match_tiles(pairs, scorer, k) for pairs in split_tile_batches(batches, k)
        ),
        schema,
    )


def _pack_and_replicate_tiles(
    df: DataFrame,
    tile_counts_df: DataFrame,
    keys: Sequence[str],
    side: str,
    other_side: str,
) -> DataFrame:
    """Pack one side into tiles sorted by id, and replicate each per tile of the other side."""
    tile_id = F.expr(f"pmod(xxhash64({side}_id), {side}_tiles) AS {side}_tile")
    return (
        df.join(tile_counts_df, list(keys))
        .groupBy(*keys, tile_id, f"{other_side}_tiles")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({side}_id AS id, vector))) AS {side}s"
            )
        )
        .withColumn(
            f"{other_side}_tile",
            F.expr(f"explode(sequence(0, {other_side}_tiles - 1))"),
        )
    )
