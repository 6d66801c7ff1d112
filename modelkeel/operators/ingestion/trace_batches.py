"""Vectorized tree construction for batches of small traces, with no per-trace or per-span loops.

Each argument has one list per trace and one element per span. Spans are indexed across the batch.
Links are resolved by pointer jumping, so a batch whose largest trace has n spans takes O(log n)
iterations.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LINKS_SCHEMA = (
    "array<struct<root_id: string, root_rank: long, roots: long, span_count: long>>"
)
SHAPES_SCHEMA = (
    "array<struct<at: int, depth: int, span_order: array<string>, root_span: string>>"
)


class _Forest(NamedTuple):
    offsets: np.ndarray
    """Start offset of each trace's spans, followed by the end offset of the last trace."""
    traces: np.ndarray
    above: np.ndarray
    """Index of each span's parent, or -1 for a root."""
    tops: np.ndarray
    """Index of each span's root or, if its parent chain leads into a cycle, of a span in it."""


def link_batch(ids: pa.Array, parents: pa.Array) -> pa.Array:
    """Compute the `LINKS_SCHEMA` fields for each span. Roots are ranked in input order."""
    offsets, trace_idx, parent_idx, root_idx = _build_forest(ids, parents)
    is_root = parent_idx < 0
    cumulative_roots = _offsets(is_root).astype(np.int64)
    links = {
        "root_id": ids.flatten().take(pa.array(root_idx, mask=~is_root[root_idx])),
        "root_rank": cumulative_roots[:-1] - cumulative_roots[offsets[trace_idx]],
        "roots": np.diff(cumulative_roots[offsets])[trace_idx],
        "span_count": np.bincount(root_idx, minlength=len(root_idx)),
    }
    return pa.ListArray.from_arrays(offsets, pa.record_batch(links).to_struct_array())


def shape_batch(ids: pa.Array, parents: pa.Array, nodes: pa.Array) -> pa.Array:
    """Compute the `SHAPES_SCHEMA` fields for each tree. ``at`` is the root's index in its trace.

    Siblings keep their input order, and ``nodes`` must be serialized JSON objects.
    """
    forest = _build_forest(ids, parents)
    roots = np.flatnonzero(forest.above < 0)
    tree_offsets = _offsets(np.bincount(forest.tops)[roots])
    span_idx, is_exit = _euler_tour(forest)
    prefixes = pc.binary_replace_slice(nodes.flatten(), -1, 2**31 - 1, ',"children":[')
    # A non-root span entered right after another is exited is its sibling, so a comma is needed.
    suffix_idx = len(prefixes) + np.append(
        ~is_exit[1:] & (forest.above[span_idx[1:]] >= 0), False
    )
    fragments = pa.concat_arrays([prefixes.cast(pa.string()), pa.array(["]}", "]},"])])
    json_parts = pa.ListArray.from_arrays(
        2 * tree_offsets, fragments.take(np.where(is_exit, suffix_idx, span_idx))
    )
    depths = np.cumsum(np.where(is_exit, -1, 1), dtype=np.int32)
    shapes = {
        "at": (roots - forest.offsets[forest.traces[roots]]).astype(np.int32),
        "depth": np.maximum.reduceat(depths, 2 * tree_offsets[:-1]) - 1,
        "span_order": pa.ListArray.from_arrays(
            tree_offsets, ids.flatten().take(span_idx[is_exit])
        ),
        "root_span": pc.binary_join(json_parts, ""),
    }
    root_offsets = _offsets(forest.above < 0)[forest.offsets]
    return pa.ListArray.from_arrays(
        root_offsets, pa.record_batch(shapes).to_struct_array()
    )


def _build_forest(ids: pa.Array, parents: pa.Array) -> _Forest:
    trace_idx = pc.list_parent_indices(ids).to_numpy()
    trace_sizes = ids.value_lengths().to_numpy()
    encoded_ids = ids.flatten().dictionary_encode()
    codes = encoded_ids.indices, pc.index_in(parents.flatten(), encoded_ids.dictionary)
    span_keys, parent_keys = (
        pc.add(trace_idx * len(encoded_ids), code) for code in codes
    )
    parent_idx = pc.index_in(parent_keys, span_keys).fill_null(-1).to_numpy()
    root_idx = np.where(parent_idx < 0, np.arange(len(parent_idx)), parent_idx)
    for _ in range(int(trace_sizes.max()).bit_length()):
        root_idx = root_idx[root_idx]
    return _Forest(_offsets(trace_sizes), trace_idx, parent_idx, root_idx)


def _euler_tour(forest: _Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return the span index and exit flag for each step of the trees' concatenated Euler tours.

    Each step's successor depends only on its span's parent, first child and next sibling. List
    ranking then orders the steps by their distance to the end of the tour (Tarjan and Vishkin 1985).
    """
    parent_idx = forest.above
    num_spans = len(forest.above)
    children = np.argsort(parent_idx, kind="stable")[np.count_nonzero(parent_idx < 0) :]
    is_first_child = np.diff(parent_idx[children], prepend=-1) > 0
    # Step n enters span n and step num_spans + n exits it. A root's exit step points to itself.
    span_idx = np.arange(num_spans)
    successor = num_spans + np.append(
        span_idx, np.where(parent_idx < 0, span_idx, parent_idx)
    )
    successor[parent_idx[children[is_first_child]]] = children[is_first_child]
    successor[num_spans + np.roll(children, 1)[~is_first_child]] = children[
        ~is_first_child
    ]
    remaining = (successor != np.arange(2 * num_spans)).astype(np.int64)
    for _ in range(int(2 * np.diff(forest.offsets).max()).bit_length()):
        remaining = remaining + remaining[successor]
        successor = successor[successor]
    step_roots = np.tile(forest.tops, 2)
    steps = np.flatnonzero(parent_idx[step_roots] < 0)
    steps = steps[np.lexsort((-remaining[steps], step_roots[steps]))]
    return steps % num_spans, steps >= num_spans


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes)).astype(np.int32)
