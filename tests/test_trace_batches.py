"""Compare batched tree assembly with a recursive reference traversal on synthetic traces."""

import json

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from modelkeel.operators.ingestion.trace_batches import link_batch, shape_batch

# A trace lists each span's parent index, so it may have cycles, missing parents and multiple roots.
TRACES = st.lists(st.none() | st.integers(0, 12), min_size=1, max_size=12)


def node(span_index):
    return {"span_id": f"s{span_index}", "name": 'é"]}'}


def reference_traversal(parents, span_index):
    """Return the depth, post-order span IDs and nested nodes of the subtree rooted at a span."""
    subtrees = [
        reference_traversal(parents, child)
        for child, parent in enumerate(parents)
        if parent == span_index
    ]
    depths, orders, nodes = zip(*subtrees) if subtrees else ([-1], [], [])
    return (
        max(depths) + 1,
        [*sum(orders, []), f"s{span_index}"],
        node(span_index) | {"children": list(nodes)},
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(TRACES, min_size=1, max_size=5))
@example([[0]])
@example([[None]])
@example([[1, 0, 1], [None, *range(63)], [1, 0]])
def test_batch_results_match_reference_traversal(traces):
    def build_column(value_fn):
        values = [
            [value_fn(i, parent) for i, parent in enumerate(trace)] for trace in traces
        ]
        return pa.array(values, pa.list_(pa.string()))

    span_ids = build_column(lambda i, _: f"s{i}")
    parent_ids = build_column(
        lambda _, parent: None if parent is None else f"s{parent}"
    )
    shapes = shape_batch(
        span_ids, parent_ids, build_column(lambda i, _: json.dumps(node(i)))
    )
    results = shapes.to_pylist(), link_batch(span_ids, parent_ids).to_pylist()
    for trace, trees, links in zip(traces, *results, strict=True):
        root_indices = [
            i for i, parent in enumerate(trace) if parent not in range(len(trace))
        ]
        assert [tree["at"] for tree in trees] == root_indices
        for rank, tree in enumerate(trees):
            actual_shape = (
                tree["depth"],
                tree["span_order"],
                json.loads(tree["root_span"]),
            )
            assert actual_shape == reference_traversal(trace, tree["at"])
            expected_link = (
                f"s{tree['at']}",
                rank,
                len(root_indices),
                len(tree["span_order"]),
            )
            assert tuple(links[tree["at"]].values()) == expected_link
        root_id_by_span = {
            span_id: f"s{tree['at']}"
            for tree in trees
            for span_id in tree["span_order"]
        }
        assert all(
            link["root_id"] == root_id_by_span.get(f"s{i}")
            for i, link in enumerate(links)
        )
