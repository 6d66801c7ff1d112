"""Exact Jaccard similarity clustering within candidate groups (``family``) of any size.

Each group is partitioned into *tiles* of bounded size. A task compares the sets of one or two tiles
by matrix multiplication and returns only a spanning forest of the similarity edges, so the full
list of pairs is never materialized as rows.

1. Most groups fit in one tile and finish in a single pass. In larger groups, every tile is also
   compared with a few sampled *anchors*, which merge many near-duplicates into one component.
2. Only sets outside a group's largest component, its *outliers*, can still have an edge that
   changes the result, so only their tiles are compared with all the others.
3. A group with many outliers, such as pages that share a long template, is first split by prefix
   filtering (Chaudhuri, Ganti and Kaushik 2006), which never separates two similar sets. Its
   shingle counts also identify the most typical sets, which become anchors for a second pass.

Every step preserves connectivity, so the components match those of an all-pairs comparison.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.columns import fill_null
from modelkeel.llm.components import connected_components, compute_component_labels
from modelkeel.operators.core.frames import union_all
from modelkeel.operators.core.joins import broadcast_if_small, join_per_key
from modelkeel.operators.core.ordering import top_per_group
from modelkeel.workspace import materialize_as_parquet

_MAX_MATRIX_CELLS = 4_000_000


class TilingConfig(NamedTuple):
    """Per-task work limits. These affect performance but never the result."""

    shingles: int = 400_000
    sets: int = 200
    """Tile size is approximately bounded by both ``shingles`` and ``sets``."""
    anchors: int = 16
    stray_tiles: int = 8
    """Groups with more outlier tiles than this are split before the outliers are compared."""


def find_candidate_groups(memberships: DataFrame) -> DataFrame:
    """Assign each ``node`` that shares a ``bucket`` to its connected component, ``family``.

    Each bucket becomes a star graph around its minimum node, so the edge count is linear in the
    bucket size.
    """
    centers = (
        memberships.groupBy("bucket")
        .agg(F.min("node").alias("left"), F.max("node").alias("highest"))
        .filter("`left` < highest")
        .drop("highest")
    )
    star_edges = memberships.join(broadcast_if_small(centers), "bucket")
    groups = connected_components(
        star_edges.select("left", F.col("node").alias("right"))
    )
    return groups.withColumnRenamed("component", "family")


def find_similarity_components(
    members: DataFrame, threshold: Fraction, tiling: TilingConfig
) -> DataFrame:
    """Return the ``component`` of each ``digest`` that is similar to another set in its group.

    ``members`` must be materialized, with one row per set and the columns ``family``, ``digest``,
    ``size`` and ``shingles``.
    """
    members = members.withColumn("is_typical", F.lit(False))
    return _compute_components(members, threshold, tiling, may_split=True).toDF(
        "digest", "component"
    )


def find_similar_pairs(
    sets: pa.ListArray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of sets in a tile with Jaccard similarity at least ``threshold``."""
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    _, elements, counts = np.unique(
        sets.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[elements]
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[elements[is_shared]]
    width = np.count_nonzero(counts > 1)
    chunk_size = _MAX_MATRIX_CELLS // len(sets)
    intersection = np.zeros((len(sets), len(sets)), np.int64)
    for offset in range(0, width, chunk_size):
        in_chunk = (columns >= offset) & (columns < offset + chunk_size)
        incidence = np.zeros((len(sets), min(chunk_size, width - offset)), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - offset] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    return np.nonzero(
        np.triu(intersection * threshold.denominator >= union * threshold.numerator, 1)
    )


def _compute_components(
    members: DataFrame, threshold: Fraction, tiling: TilingConfig, may_split: bool
) -> DataFrame:
    large_groups = broadcast_if_small(
        members.groupBy("family")
        .agg(
            F.count("*").alias("sets"), _tile_count(F.lit(True), tiling).alias("tiles")
        )
        .filter("tiles > 1")
        .drop("tiles")
    )
    is_sampled = F.pmod(F.xxhash64("digest", "family"), "sets") < tiling.anchors
    is_anchor = fill_null(is_sampled, True) | F.col("is_typical")
    with_anchors = members.join(large_groups, "family", "left").withColumn(
        "probe", is_anchor
    )
    labels = connected_components(
        _find_similarity_edges(with_anchors, threshold, tiling)
    )
    if large_groups.isEmpty():
        return labels

    large_group_members = members.join(large_groups, "family", "left_semi")
    outliers = broadcast_if_small(
        _exclude_largest_component(large_group_members, labels)
    )
    needs_split = (_tile_count(F.lit(True), tiling) > tiling.stray_tiles) & F.lit(
        may_split
    )
    unresolved_groups = broadcast_if_small(
        outliers.groupBy("family").agg(needs_split.alias("wide"))
    )
    split_flags = {
        row.wide for row in unresolved_groups.select("wide").distinct().collect()
    }
    remaining = large_group_members.join(unresolved_groups, "family")
    edge_dfs = [labels]
    if False in split_flags:
        probes = outliers.select("digest", F.lit(True).alias("probe"))
        with_probes = (
            remaining.filter("NOT wide")
            .join(probes, "digest", "left")
            .fillna(False, "probe")
        )
        edge_dfs.append(_find_similarity_edges(with_probes, threshold, tiling))
    if True in split_flags:
        subgroups = materialize_as_parquet(
            _split_by_rare_shingles(remaining.filter("wide"), threshold, tiling)
        )
        edge_dfs.append(
            _compute_components(subgroups, threshold, tiling, may_split=False)
        )
    if not split_flags:
        return labels
    return connected_components(union_all(df.toDF("left", "right") for df in edge_dfs))


def _tile_count(condition: Column, tiling: TilingConfig) -> Column:
    """Return an aggregate for the number of tiles needed by the sets matching ``condition``."""
    weight = F.greatest("size", F.lit(max(tiling.shingles // tiling.sets, 1)))
    return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / tiling.shingles)


def _find_similarity_edges(
    members: DataFrame, threshold: Fraction, tiling: TilingConfig
) -> DataFrame:
    """Return edges that, at a minimum, connect each ``probe`` to all similar sets in its group."""
    probe = F.col("probe")
    tile = F.col("tile")
    partner = F.col("partner")
    probe_tiles = F.col("probe_tiles")
    other_tiles = F.col("other_tiles")
    tile_counts = members.groupBy("family").agg(
        _tile_count(probe, tiling).alias("probe_tiles"),
        _tile_count(~probe, tiling).alias("other_tiles"),
    )
    total_tiles = probe_tiles + other_tiles
    digest_hash = F.xxhash64("digest")
    assigned_tile = F.when(probe, F.pmod(digest_hash, probe_tiles)).otherwise(
        probe_tiles + F.pmod(digest_hash, other_tiles)
    )
    last_partner = (
        F.when(probe, total_tiles).otherwise(F.greatest(probe_tiles, F.lit(1))) - 1
    )

    def build_spanning_forest(tile_pair: pa.Table) -> pa.Table:
        pairs = find_similar_pairs(tile_pair["shingles"].combine_chunks(), threshold)
        roots = compute_component_labels(len(tile_pair), *pairs)
        non_roots = np.flatnonzero(roots != np.arange(len(tile_pair)))
        digests = tile_pair["digest"]
        return pa.table(
            {"left": digests.take(non_roots), "right": digests.take(roots[non_roots])}
        )

    return (
        members.join(
            broadcast_if_small(tile_counts.filter(total_tiles > 1)), "family", "left"
        )
        .fillna({"probe_tiles": 1, "other_tiles": 0})
        .withColumn("tile", assigned_tile)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), last_partner)))
        # All sets in a tile pair are compared, so only single-tile groups need a self-pair.
        .filter((tile != partner) | (total_tiles == 1))
        .select(
            "family",
            F.least(tile, partner).alias("low"),
            F.greatest(tile, partner).alias("high"),
            "digest",
            "shingles",
        )
        .groupBy("family", "low", "high")
        .applyInArrow(build_spanning_forest, "left binary, right binary")
    )


def _exclude_largest_component(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the sets outside the largest component of their group."""
    labelled = (
        members.select("family", "digest", "size")
        .join(labels.withColumnRenamed("node", "digest"), "digest", "left")
        .withColumn("component", F.coalesce("component", "digest"))
    )
    largest_components = (
        labelled.groupBy("family", "component")
        .count()
        .groupBy("family")
        .agg(F.max(F.struct("count", "component"))["component"].alias("component"))
    )
    return labelled.join(
        broadcast_if_small(largest_components), ["family", "component"], "left_anti"
    )


def _split_by_rare_shingles(
    members: DataFrame, threshold: Fraction, tiling: TilingConfig
) -> DataFrame:
    """Split groups by prefix filtering, dropping sets that cannot be similar to any other.

    A set's prefix is its rarest shingles, covering more than ``1 - threshold`` of the set. A set
    that contains none of another's prefix cannot be similar to it, and the prefixes of two similar
    sets always overlap.
    """
    nodes = members.withColumn("node", F.xxhash64("digest"))
    shingles = nodes.select(
        "family", "digest", "size", F.explode("shingles").alias("shingle")
    )
    counts = shingles.groupBy("family", "shingle").count()
    min_overlap = F.expr(
        f"(size * {threshold.numerator} - 1) DIV {threshold.denominator} + 1"
    )
    rank = F.row_number().over(Window.partitionBy("digest").orderBy("count", "shingle"))
    prefixes = materialize_as_parquet(
        join_per_key(shingles, counts, ["family", "shingle"])
        .withColumn("rank", rank)
        .filter(
            (F.col("rank") <= F.col("size") - min_overlap + 1) & (F.col("count") > 1)
        )
        .selectExpr(
            "xxhash64(family, shingle) AS bucket",
            "xxhash64(digest) AS node",
            "(rank - 1 + 1 / count) / size AS oddness",
        )
    )
    subgroups = find_candidate_groups(prefixes)
    rarity_scores = (
        prefixes.groupBy("node")
        .agg(F.min("oddness").alias("oddness"))
        .join(subgroups, "node")
    )
    anchors = top_per_group(
        rarity_scores, ["family"], ["oddness", "node"], tiling.anchors
    )
    return (
        nodes.drop("family")
        .join(subgroups, "node")
        .join(anchors.select("node", "place"), "node", "left")
        .selectExpr(
            "family", "digest", "size", "shingles", "place IS NOT NULL AS is_typical"
        )
    )
