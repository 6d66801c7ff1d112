"""Connected components by randomized contraction (Bögeholz, Brand and Todor 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.workspace import materialize_as_parquet

MAX_EDGES_PER_TASK = 250_000
"""Contraction stops once at most this many edges remain; a single task processes the rest."""


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in a ``left``/``right`` edge list with its ``component``.

    A component is identified by one of its nodes. Self-loops are ignored. Each iteration merges
    every node into its lowest-hash neighbour, which removes at least a quarter of the nodes on
    average and collapses a star into one node. An iteration is one aggregation and two joins, so
    the adjacency list of a high-degree node is never collected.
    """
    edges, mappings = _deduplicate_edges(edges), []
    while edges.count() > max_task_edges:
        mappings.append(
            materialize_as_parquet(_find_min_neighbours(edges, seed=len(mappings)))
        )
        for side in ("left", "right"):
            joined = edges.join(mappings[-1].withColumnRenamed("node", side), side)
            edges = joined.drop(side).withColumnRenamed("into", side)
        edges = _deduplicate_edges(edges)
    schema = edges.toDF("node", "component").schema
    labels = materialize_as_parquet(
        edges.coalesce(1).mapInArrow(_label_remaining_components, schema)
    )
    for mapping in reversed(mappings):
        propagated = mapping.join(
            labels.withColumnRenamed("node", "into"), "into", "left"
        )
        component = F.coalesce("component", "into").alias("component")
        labels = materialize_as_parquet(propagated.select("node", component))
    return labels


def compute_component_labels(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return materialize_as_parquet(
        edges.select(*endpoints).filter("`left` != `right`").distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = (
        F.struct(F.xxhash64(F.lit(seed), side).alias("rank"), F.col(side).alias("node"))
        for side in ("left", "right")
    )
    nodes = F.explode(F.array("left", "right")).alias("node")
    candidates = edges.select(nodes, F.least(*ranked_endpoints).alias("low"))
    return candidates.groupBy("node").agg(F.min("low")["node"].alias("into"))


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_batches = list(batches)
    if edge_batches:
        endpoints = [
            batch[side] for side in ("left", "right") for batch in edge_batches
        ]
        encoded = pa.concat_arrays(endpoints).dictionary_encode()
        nodes = encoded.dictionary
        roots = compute_component_labels(
            len(nodes), *np.split(encoded.indices.to_numpy(), 2)
        )
        yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})
