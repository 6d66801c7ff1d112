"""Random-hyperplane locality-sensitive hashing (LSH) and multi-probe bucket selection.

A hyperplane is less likely to separate two vectors when the angle between them is small (Charikar
2002) or when one of them is far from it. Given its angular search radius, a query can therefore
estimate the probability that each bucket contains a neighbor and probe only as many buckets as
needed (Lv et al. 2007).
"""

from typing import NamedTuple

import numpy as np

from modelkeel.functions.vectors import normalize_rows

SIGNATURE_BITS = 48
ALL_BUCKETS = -1
"""Sentinel table ID for an exhaustive search: its single bucket holds every vector in the scope."""

_BIT_VALUES = 1 << np.arange(SIGNATURE_BITS)


class LshConfig(NamedTuple):
    """LSH settings: number of hash tables, target vectors per bucket and random seed.

    Buckets are large because routing a query to one costs as much as scoring thousands of pairs.
    """

    tables: int = 16
    bucket_rows: int = 1024
    seed: int = 0


def project_onto_hyperplanes(vectors: np.ndarray, config: LshConfig) -> np.ndarray:
    """Project normalized vectors onto the hyperplane normals: vectors x tables x `SIGNATURE_BITS`."""
    # RandomState output is stable across versions, so stored indexes stay valid after NumPy upgrades.
    normals = np.random.RandomState(config.seed).standard_normal(
        (vectors.shape[1], config.tables * SIGNATURE_BITS)
    )
    return (normalize_rows(vectors) @ normals).reshape(
        len(vectors), config.tables, SIGNATURE_BITS
    )


def signatures(projections: np.ndarray) -> np.ndarray:
    """Compute an integer signature per vector and table. Its low-order bits identify the bucket."""
    return (projections > 0) @ _BIT_VALUES[: projections.shape[-1]]


def plan_probes(
    projections: np.ndarray, cosines: np.ndarray, budgets: np.ndarray, recall: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (query, table, bucket) probes needed to reach ``recall`` at the given cosines.

    ``projections`` is the output of `project_onto_hyperplanes` for the hyperplanes in use. Each
    query probes its most promising tables, flipping the bits of as few of its nearest hyperplanes
    as needed. A query that would exceed its probe budget falls back to `ALL_BUCKETS`. A query whose
    own bucket in the first table meets the target gets no probes, as that bucket was already searched.
    """
    plane_order = np.argsort(np.abs(projections), axis=2)
    distances = np.take_along_axis(np.abs(projections), plane_order, axis=2)
    cotangents = cosines / np.sqrt(np.maximum(1 - cosines**2, 1e-12))
    same_side_probs = _normal_cdf(distances * cotangents[:, None, None])
    # Probability of finding the neighbor in each table, indexed by the number of bits allowed to flip.
    hit_probs = np.cumprod(same_side_probs[..., ::-1], axis=2)[..., ::-1]
    table_order = np.argsort(-hit_probs, axis=1)
    miss_probs = np.cumprod(
        1 - np.take_along_axis(hit_probs, table_order, axis=1), axis=1
    )
    tables_needed = (miss_probs > 1 - recall).sum(axis=1) + 1
    costs = np.where(
        tables_needed <= projections.shape[1],
        tables_needed * 2.0 ** np.arange(projections.shape[2]),
        np.inf,
    )
    needs_probes = hit_probs[:, 0, 0] < recall
    use_multiprobe = needs_probes & (costs.min(axis=1) <= budgets)
    flip_counts = costs.argmin(axis=1)

    fallback_queries = np.flatnonzero(needs_probes & ~use_multiprobe)
    probes = [
        (
            fallback_queries,
            np.full(len(fallback_queries), ALL_BUCKETS),
            np.zeros_like(fallback_queries),
        )
    ]
    for num_bits in np.unique(flip_counts[use_multiprobe]):
        table_mask = np.arange(projections.shape[1]) < tables_needed[:, num_bits, None]
        queries, table_ranks = np.nonzero(
            table_mask & (use_multiprobe & (flip_counts == num_bits))[:, None]
        )
        tables = table_order[queries, table_ranks, num_bits]
        bit_patterns = np.arange(1 << num_bits) >> np.arange(num_bits)[:, None] & 1
        flip_masks = _BIT_VALUES[plane_order[queries, tables, :num_bits]] @ bit_patterns
        buckets = signatures(projections[queries, tables])[:, None] ^ flip_masks
        probes.append(
            (
                queries.repeat(1 << num_bits),
                tables.repeat(1 << num_bits),
                buckets.ravel(),
            )
        )
    return tuple(map(np.concatenate, zip(*probes, strict=True)))


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF to within 0.0002 (Page 1977)."""
    return 0.5 + 0.5 * np.tanh(np.sqrt(2 / np.pi) * (z + 0.044715 * z**3))
