"""Approximate nearest neighbor search per scope, for inputs too large to cross join.

Passages are indexed in several locality-sensitive hash (LSH) tables built with `hyperplanes`, and
joined to queries on scope, table and bucket. Nothing is trained or collected, so there may be any
number of scopes, of any size. A scope with only a few buckets is searched exhaustively.

A search has two rounds. The first probes a few of the buckets that a query hashes to. The ``k``-th
best cosine found there is a lower bound for its true neighbors, and the second round probes enough
buckets to find a vector at that bound. The recall target therefore holds per query, regardless of
the vector distribution, and the fraction of pairs scored decreases as a scope grows.

Hyperplanes through the origin cannot separate a cluster of near-duplicates. An oversized bucket (a
"crowd") is therefore searched as a nested scope, hashed by its *mean-centered* vectors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import alias_sql_exprs, pack_keys
from modelkeel.functions.hyperplanes import (
    SIGNATURE_BITS,
    ALL_BUCKETS,
    LshConfig,
    project_onto_hyperplanes,
    plan_probes,
    signatures,
)
from modelkeel.functions.matching import cosine_scores
from modelkeel.functions.vectors import dot, to_matrix, unit_vector
from modelkeel.operators.core.joins import broadcast_if_small
from modelkeel.operators.core.neighbors import matches_per_tile, drop_excess_duplicates
from modelkeel.operators.core.ordering import top_per_group
from modelkeel.workspace import pin, materialize_as_parquet

BUCKET_KEYS = ["scope", "table", "bucket"]

CROWDED_BUCKETS = 64
"""A bucket is oversized once it reaches this multiple of the target bucket size."""

_FIRST_ROUND_TABLES = 4
_BLOCK_ROWS = 2048


class LshIndex(NamedTuple):
    """An LSH index, held as two DataFrames that can be persisted and reused across searches."""

    entries: DataFrame
    """``scope``, ``id``, ``vector``, and its ``signatures`` in the hash tables."""
    scopes: DataFrame
    """Each ``scope`` with its ``size`` and the number of signature ``bits`` in a bucket id."""
    hashing: LshConfig


def build_index(
    passages: DataFrame, by: Sequence[str] = (), hashing: LshConfig = LshConfig()
) -> LshIndex:
    """Build an LSH index of the passages, scoped by the ``by`` columns.

    Each ``id`` must be unique, and vectors must be finite and have the same dimension.
    """
    entries = passages.select(pack_keys(by).alias("scope"), "id", "vector")
    return _hash_entries(entries, "vector", hashing)


def search_index(
    queries: DataFrame,
    index: LshIndex,
    k: int,
    by: Sequence[str] = (),
    recall: float = 0.95,
) -> DataFrame:
    """Find the approximate ``k`` nearest passages for each query within its scope.

    Returns ``(query_id, place, passage_id, cosine)``. Each true neighbor is found with probability
    at least ``recall``; in oversized buckets this bound is approximate. A query gets ``k`` hits if
    its scope has enough passages. Cosines are exact to 9 decimal places, and ties go to the smaller
    id.
    """
    if not 0 < recall < 1:
        raise InvalidInputError(f"A recall lies between 0 and 1; {recall} does not.")
    probes = queries.select(
        pack_keys(by).alias("scope"), F.col("id").alias("probe_id"), "vector"
    )
    entries = index.entries.withColumnRenamed("id", "candidate_id")
    hits = _LshSearch(index.hashing, k, recall).hits(
        probes.withColumn("direction", unit_vector("vector")),
        drop_excess_duplicates(entries, ["scope"], k),
        index.scopes.withColumn("radius", F.lit(1.0)),
    )
    return hits.selectExpr(
        "probe_id AS query_id", "place", "candidate_id AS passage_id", "score AS cosine"
    )


def link_neighbors(index: LshIndex, k: int, recall: float = 0.9) -> DataFrame:
    """Find the approximate ``k`` nearest neighbors of each passage within its scope.

    Returns ``(passage_id, place, neighbor_id, cosine)``. Self-matches are excluded, but other
    passages with an identical vector count as neighbors.
    """
    passages = index.entries.select("scope.*", "id", "vector")
    hits = search_index(passages, index, k + 1, passages.columns[:-2], recall)
    neighbors = hits.filter("query_id != passage_id").selectExpr(
        "query_id AS passage_id", "place", "passage_id AS neighbor_id", "cosine"
    )
    return top_per_group(neighbors, ["passage_id"], ["place"], k)


@dataclass(frozen=True)
class _LshSearch:
    hashing: LshConfig
    k: int
    recall: float
    largest_crowd: float = 1.0
    """Maximum bucket size for a nested search, as a fraction of its scope. Bounds the recursion."""

    def hits(
        self, queries: DataFrame, entries: DataFrame, scopes: DataFrame
    ) -> DataFrame:
        """Run both search rounds and return ``(probe_id, candidate_id, score, place)``."""
        scopes = materialize_as_parquet(scopes)
        queries = queries.join(scopes, "scope")
        candidates = _explode_buckets(entries.join(scopes, "scope"))
        if scopes.filter("bits > 0").isEmpty():
            full_scan_probes = queries.select(
                "*", F.inline(F.array(_whole_scope_bucket()))
            )
            return self._best(self._matches(full_scan_probes, candidates, None))

        oversized = self._crowds(candidates)
        first_probes = _build_probes(queries, self.hashing, None)
        first_hits = pin(
            self._best(
                self._matches(first_probes, candidates, oversized, one_crowd=True)
            )
        )
        lower_bounds = first_hits.filter(F.col("place") == self.k).selectExpr(
            "probe_id", "score AS floor"
        )
        pending = (
            queries.filter("bits > 0")
            .join(lower_bounds, "probe_id", "left")
            .fillna({"floor": -1.0})
        )
        # Pack the lower bound into the probe id so lower scores are filtered before the shuffle.
        bound_cols = {
            "probe_id": F.struct("probe_id", "floor"),
            "cosine": _cosine_to_cover(),
        }
        second_probes = _build_probes(
            pending.withColumns(bound_cols), self.hashing, self.recall
        )
        second_hits = self._matches(second_probes, candidates, oversized).filter(
            "score >= probe_id.floor"
        )
        return self._best(
            first_hits.drop("place").unionByName(_unnest_probe_id(second_hits))
        )

    def _crowds(self, candidates: DataFrame) -> DataFrame | None:
        sizes = (
            candidates.filter(F.col("table") != ALL_BUCKETS)
            .groupBy(*BUCKET_KEYS, "size")
            .count()
        )
        min_rows = CROWDED_BUCKETS * self.hashing.bucket_rows
        max_rows = self.largest_crowd * F.col("size")
        oversized = broadcast_if_small(
            sizes.filter(F.col("count").between(min_rows, max_rows)).select(BUCKET_KEYS)
        )
        return None if oversized.isEmpty() else oversized

    def _matches(
        self,
        probes: DataFrame,
        candidates: DataFrame,
        oversized: DataFrame | None,
        one_crowd: bool = False,
    ) -> DataFrame:
        if (
            oversized is None
            or probes.join(oversized, BUCKET_KEYS, "left_semi").isEmpty()
        ):
            return matches_per_tile(
                probes, candidates, BUCKET_KEYS, cosine_scores, self.k
            )
        nested_probes, direct_probes = (
            probes.join(oversized, BUCKET_KEYS, how)
            for how in ("left_semi", "left_anti")
        )
        if one_crowd:
            # Oversized buckets mostly overlap across tables, so probing one gives as good a lower
            # bound as probing several.
            nested_probes = pin(
                top_per_group(nested_probes, ["probe_id"], ["table"], 1)
            )
        probed_buckets = broadcast_if_small(
            nested_probes.select(BUCKET_KEYS).distinct()
        )
        nested_hits = self._within_crowds(
            nested_probes,
            pin(candidates.join(probed_buckets, BUCKET_KEYS, "left_semi")),
        )
        return self._matches(direct_probes, candidates, None).unionByName(nested_hits)

    def _within_crowds(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        residual = F.zip_with(unit_vector("vector"), "mean", lambda x, mean: x - mean)
        initial_means = members.groupBy(*BUCKET_KEYS).agg(
            _mean_direction("vector").alias("mean")
        )
        # Down-weight outliers, which pull the unweighted mean away from a tight cluster.
        weight = 1 / (dot(residual, residual) + 1e-30)
        grouped = members.join(
            materialize_as_parquet(initial_means), BUCKET_KEYS
        ).groupBy(*BUCKET_KEYS)
        means = materialize_as_parquet(
            grouped.agg(_mean_direction("vector", weight).alias("mean"))
        )

        def center_vectors(rows: DataFrame, id_col: Column) -> DataFrame:
            columns = (
                pack_keys(BUCKET_KEYS).alias("scope"),
                id_col,
                "vector",
                residual.alias("direction"),
            )
            return rows.join(means, BUCKET_KEYS).select(*columns)

        entries = pin(center_vectors(members, F.col("candidate_id")))
        nested_index = _hash_entries(entries, "direction", self.hashing)
        radius = F.exp(F.avg(F.log(dot("direction", "direction"))) / 2).alias("radius")
        scopes = nested_index.scopes.join(entries.groupBy("scope").agg(radius), "scope")
        queries = center_vectors(
            probes, F.struct("probe_id", "table", "bucket").alias("probe_id")
        )
        hits = replace(self, largest_crowd=0.9).hits(
            queries, pin(nested_index.entries), scopes
        )
        return _unnest_probe_id(hits.drop("place"))

    def _best(self, matches: DataFrame) -> DataFrame:
        """Deduplicate matches across hash tables and return the top ``k`` per query."""
        pairs = matches.repartition("probe_id").groupBy("probe_id", "candidate_id")
        deduplicated = pairs.agg(*alias_sql_exprs(score="max(score)"))
        return top_per_group(
            deduplicated, ["probe_id"], [F.desc("score"), "candidate_id"], self.k
        )


def _hash_entries(entries: DataFrame, vector_col: str, hashing: LshConfig) -> LshIndex:
    """Compute the LSH signatures and the number of bucket bits for each scope.

    Fewer hyperplanes separate similar vectors, so a scope of similar vectors uses more bits.
    """

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        blocks = (
            to_matrix(vectors[block_slice])
            for block_slice in _block_slices(len(vectors))
        )
        hashes = np.concatenate(
            [signatures(project_onto_hyperplanes(block, hashing)) for block in blocks]
        )
        offsets = np.arange(0, hashes.size + 1, hashing.tables, np.int32)
        return pa.ListArray.from_arrays(offsets, hashes.ravel())

    scope_aggs = F.count("*").alias("size"), _mean_direction(vector_col).alias("mean")
    collision_prob = (
        1 - F.acos(F.least(F.round(dot("mean", "mean"), 6), F.lit(0.9999))) / np.pi
    )
    num_buckets = F.col("size") / hashing.bucket_rows
    num_planes = F.least(
        F.ceil(F.log(num_buckets) / -F.log(collision_prob)), F.lit(SIGNATURE_BITS)
    )
    bits = (
        F.when(num_buckets > _FIRST_ROUND_TABLES, num_planes).otherwise(0).cast("int")
    )
    return LshIndex(
        entries.withColumn(
            "signatures", F.arrow_udf(compute_signatures, "array<bigint>")(vector_col)
        ),
        entries.groupBy("scope")
        .agg(*scope_aggs)
        .select("scope", "size", bits.alias("bits")),
        hashing,
    )


def _mean_direction(vector: str, weight: Column | None = None) -> Column:
    return vector_to_array(
        Summarizer.mean(array_to_vector(unit_vector(vector)), weight)
    )


def _cosine_to_cover() -> Column:
    """Return the cosine between the directions of a query and a passage at its score lower bound.

    Applies the law of cosines to a passage at the query's radius or the scope's typical radius,
    whichever gives the wider angle. Outside nested searches both radii are 1, so the result is the
    lower bound itself.
    """
    norm = F.sqrt(dot("direction", "direction"))
    squared_dist = 2 * (1 - F.col("floor"))
    radii = norm, F.col("radius")
    cosines = (
        F.try_divide(norm**2 + radius**2 - squared_dist, 2 * norm * radius)
        for radius in radii
    )
    return F.greatest(F.least(*cosines, F.lit(1.0)), F.lit(-1.0))


def _unnest_probe_id(matches: DataFrame) -> DataFrame:
    return matches.withColumn("probe_id", F.col("probe_id.probe_id"))


def _block_slices(rows: int) -> Iterator[slice]:
    return (slice(start, start + _BLOCK_ROWS) for start in range(0, rows, _BLOCK_ROWS))


def _whole_scope_bucket() -> Column:
    return F.expr(f"struct({ALL_BUCKETS}L AS table, 0L AS bucket)")


def _explode_buckets(entries: DataFrame) -> DataFrame:
    """Return one row per passage and bucket."""
    hash_buckets = """transform(signatures, (signature, number) ->
        struct(bigint(number) AS table, signature & shiftleft(1L, bits) - 1 AS bucket))"""
    buckets = F.array_append(
        F.expr(f"if(bits > 0, {hash_buckets}, array())"), _whole_scope_bucket()
    )
    return entries.select("scope", "size", "candidate_id", "vector", F.inline(buckets))


def _build_probes(
    queries_df: DataFrame, hashing: LshConfig, recall: float | None
) -> DataFrame:
    """Return one row per query and bucket to probe. ``recall`` is None for the first round."""

    def select_buckets(queries: pa.RecordBatch, bits: int) -> tuple[np.ndarray, ...]:
        if not bits:
            return np.arange(len(queries)), *np.repeat(
                [[ALL_BUCKETS], [0]], len(queries), axis=1
            )
        projections = project_onto_hyperplanes(
            to_matrix(queries["direction"]), hashing
        )[..., :bits]
        if recall is None:
            hashes = signatures(projections[:, :_FIRST_ROUND_TABLES])
            return *np.indices(hashes.shape).reshape(2, -1), hashes.ravel()
        budgets = queries["size"].to_numpy() / hashing.bucket_rows
        return plan_probes(projections, queries["cosine"].to_numpy(), budgets, recall)

    def add_probe_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[block_slice]
            for batch in batches
            for block_slice in _block_slices(len(batch))
        ):
            for bits in block["bits"].unique().to_pylist():
                queries = block.filter(block["bits"].to_numpy() == bits)
                query_indices, *bucket_arrays = select_buckets(queries, bits)
                order = np.argsort(query_indices, kind="stable")
                offsets = np.searchsorted(
                    query_indices[order], np.arange(len(queries) + 1)
                )
                buckets = pa.StructArray.from_arrays(
                    bucket_arrays, BUCKET_KEYS[1:]
                ).take(order)
                bucket_lists = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), buckets
                )
                yield queries.select(query_cols).append_column("places", bucket_lists)

    query_cols = ["scope", "probe_id", "vector"]
    buckets_col = (
        F.lit(None).cast("array<struct<table: bigint, bucket: bigint>>").alias("places")
    )
    probes = pin(
        queries_df.mapInArrow(
            add_probe_buckets, queries_df.select(*query_cols, buckets_col).schema
        )
    )
    return probes.select(*query_cols, F.inline("places"))
