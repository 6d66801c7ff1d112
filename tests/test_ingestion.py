"""Tests for ingesting envelopes, spans and span trees. All logs are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError, NoDataError, TooManyFailuresError
from modelkeel.functions.times import TimeWindow
from modelkeel.jobs import ingestion
from modelkeel.operators.core.point_in_time import FeatureSet
from modelkeel.operators.ingestion import envelopes, span_trees
from modelkeel.operators.ingestion.spans import (
    extract_embedding_calls,
    expand_io,
    spans_of_type,
)
from modelkeel.plans.ingestion.queries import scheduled_trace_ingestion
from modelkeel.sources.files import write_files
from modelkeel.sources.logs import fetch_payloads
from tests.support import assert_rows, assert_same, records, write_standard_table

NOON = datetime(2025, 3, 1, 12)
SPAN_SCHEMA = """trace_id string, span_id string, parent_id string, start_time timestamp_ntz,
    end_time timestamp_ntz"""


def make_edge_case_links():
    """Yield a chain, a random tree, an orphan subtree, a cycle with a tail and a self-loop."""
    rng = random.Random(0)
    links = [("chain", f"s{n}", f"s{n - 1}" if n else None) for n in range(40)]
    links += [
        ("mixed", f"s{n}", f"s{rng.randrange(n)}" if n else None) for n in range(30)
    ]
    links += [
        ("mixed", "orphan", "lost"),
        ("mixed", "kid", "orphan"),
        ("self", "a", "a"),
    ]
    links += [("mixed", "x", "y"), ("mixed", "y", "x"), ("mixed", "tail", "y")]
    for link in links:
        start = NOON + timedelta(seconds=rng.randrange(5))
        yield *link, start, start + timedelta(seconds=rng.randrange(3))


def test_assembles_traces_from_malformed_and_duplicate_spans(checked_query):
    spans = [
        dict(zip(["trace_id", "span_id", "parent_id"], link))
        | {"start_time": f"{start}Z", "end_time": str(end)}
        | {
            "attributes": json.dumps(
                {"inputs": "{}", "output": "{}", "user_id": "someone"}
            )
        }
        for *link, start, end in make_edge_case_links()
    ]
    excluded_spans = [
        spans[0] | {"trace_id": end, "end_time": end}
        for end in ("n/a", "2025-03-02 00:00:00")
    ]
    traces = checked_query(
        "assemble_traces", span_logs=spans + spans[:9] + excluded_spans
    )
    assert sorted(trace["span_count"] for trace in traces) == [2, 30, 40]


def test_joins_and_a_single_task_build_the_same_trees(frame):
    spans = frame(SPAN_SCHEMA, make_edge_case_links())
    single_task_df = span_trees.build_trees(spans, ["trace_id"], ["end_time"])
    join_based_df = span_trees.build_trees(
        spans, ["trace_id"], ["end_time"], task_spans=5
    )
    assert_same(records(join_based_df), records(single_task_df))
    tree_stats = span_trees.measure_trees(spans, ["trace_id"], task_spans=5)
    assert_same(records(tree_stats), records(single_task_df.select(tree_stats.columns)))
    members = single_task_df.selectExpr(
        "trace_id", "explode(span_order)", "span_id"
    ).collect()
    assert_rows(
        span_trees.find_tree_members(spans, ["trace_id"], task_spans=5), members
    )


def test_scheduled_ingestion_finds_roots_without_materializing_large_trees(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        span_trees, "shapes_by_joins", lambda *_: pytest.fail("Tree gathered.")
    )
    wide_tree = [
        ("wide", f"s{n}", "s0" if n else None)
        for n in range(span_trees.MAX_SPANS_PER_TASK + 1)
    ]
    links = [
        *wide_tree,
        ("wide", "loop", "loop"),
        *(link[:3] for link in make_edge_case_links()),
    ]
    spans = [
        dict(zip(["trace_id", "span_id", "parent_id"], link))
        | {"start_time": str(NOON), "end_time": str(NOON), "written_at": NOON}
        | {"attributes": json.dumps({"inputs": "{}", "output": "{}"})}
        for link in links
    ]
    write_standard_table(tmp_path, "span_logs", spans)
    ingested_df = scheduled_trace_ingestion(spark, str(tmp_path))
    trees = ingested_df.groupBy("trace_id", "root_span_id").agg(
        F.count("*"), F.count_if("is_trace")
    )
    rooted_trees = [
        ("wide", "s0", len(wide_tree)),
        ("chain", "s0", 40),
        ("mixed", "s0", 30),
    ]
    expected = [(*tree, 1) for tree in (*rooted_trees, ("mixed", "orphan", 2))]
    expected += [("wide", None, 1, 0), ("mixed", None, 3, 0), ("self", None, 1, 0)]
    assert_rows(trees, expected)


def test_depth_is_not_limited_by_recursion(frame):
    chain = [("t", str(n), str(n - 1), NOON, NOON) for n in range(3000)]
    assert (
        span_trees.build_trees(frame(SPAN_SCHEMA, chain), ["trace_id"], [])
        .first()
        .depth
        == 2999
    )


def test_span_ingestion_fails_on_too_many_invalid_timestamps(spark, tmp_path, output):
    spans = [{"start_time": str(NOON), "end_time": end} for end in (str(NOON), "soon")]
    (tmp_path / "spans.jsonl").write_text("\n".join(map(json.dumps, spans)))
    with pytest.raises(TooManyFailuresError):
        ingestion.ingest_spans(
            spark, str(tmp_path), output, TimeWindow(NOON, datetime.max)
        )
    assert not Path(output).exists()


def test_resolves_inline_and_file_referenced_payloads(frame, tmp_path, output):
    envelopes_df = frame(
        "id string, correlationid string, data string, dataref string",
        [
            ("inline", "c", '[{"x": 1}, {"x": "n/a"}]', "stored"),
            ("stored", None, None, "stored"),
            ("lost", "c", None, "nowhere"),
            ("folder", "c", None, ""),
            ("outside", "c", None, "../private"),
            ("mixed", "c", '[{"x": 1}, 2]', None),
            ("object", "c", '{"x": 1}', None),
        ],
    )
    files = frame("path string, content binary", [("stored", b'[{"x": 7}]')])
    write_files(files, output)
    (tmp_path / "private").write_text('[{"x": 9}]')
    for resolved_df in (
        envelopes.join_payloads(envelopes_df, files),
        fetch_payloads(envelopes_df, output),
    ):
        flattened_df = envelopes.flatten_payloads(resolved_df, "x int")
        assert_rows(
            flattened_df,
            [("inline", "c_0", 1), ("inline", "c_1", None), ("stored", "0", 7)],
        )


def test_join_requires_key_columns_and_at_least_one_match(spark, frame, output):
    left = frame("k int, a int", [(1, 2), (None, 3)])
    right = frame("j int", [1, 1, None])
    assert_rows(ingestion.join_tables(left, right, output, "k", "j"), [(1, 2, 1)] * 2)
    with pytest.raises(InvalidInputError, match="missing from the right"):
        ingestion.join_tables(left, right, output, "k")
    with pytest.raises(NoDataError):
        ingestion.join_tables(left, right, output, "a", "j")
    assert spark.read.parquet(output).count() == 2


def test_trace_fields_are_inferred_from_all_rows(frame):
    traces = frame(
        "input string, output string",
        [
            ('{"q": "?", "n": null}', '{"a b": {"x": [1]}}'),
            ("{}", '{"z": 0.5}'),
            ("{", "{}"),
        ],
    )
    expanded_df = expand_io(traces)
    assert expanded_df.columns == ["is_valid", "n", "q", "a b", "z"]
    expected = [(True, "?", {"x": [1]}), (True, None, None), (False, None, None)]
    assert_rows(expanded_df.drop("n", "z"), expected)
    with pytest.raises(InvalidInputError, match="1 traces"):
        expand_io(traces, strict=True)
    with pytest.raises(InvalidInputError, match="clash"):
        expand_io(traces, "text string", "Text string")
    assert expand_io(expanded_df) is expanded_df


def test_builds_training_table_and_feature_manifest_from_csv(
    spark, frame, tmp_path, output
):
    path = tmp_path / "observations.csv"
    path.write_text("who,day\na,5\n")
    observations = ingestion.read_observations(spark, str(path), "csv")
    visits = FeatureSet(
        frame("who string, day int, n int", [("a", 4, 1), ("a", 6, 2)]), ["n"]
    )
    training_df = ingestion.build_training_table(
        observations, {"visits": visits}, output, ["who"], "day"
    )
    assert_rows(training_df, [("a", 5, 1)])
    manifest = json.loads(Path(output, "features.json").read_text())["features"]
    assert manifest == [{"feature_set": "visits", "feature": "n", "max_age": None}]
    with pytest.raises(InvalidInputError):
        ingestion.read_observations(spark, str(path), "tsv")


def test_span_type_matches_regardless_of_json_escaping(frame):
    # The attributes are synthetic.
    attributes = [
        '{"span_type": "LLM"}',
        r'{"span_type": "L\u004cM"}',
        '{"name": "LLM"}',
        "LLM",
        None,
    ]
    spans = frame("n int, attributes string", list(enumerate(attributes)))
    assert_rows(spans_of_type(spans, ["LLM"]).select("n"), [(0,), (1,)])


def test_extracts_embeddings_from_first_matching_event_with_attribute_fallback(frame):
    def make_payload(text):
        return json.dumps([{"embedding.text": text, "embedding.vector": "<2>"}] * 2)

    attributes = {"span_type": "Embedding", "embedding.embeddings": make_payload('"é"')}
    model_attrs = json.dumps(
        attributes | {"embedding.model": "asked", "embedding.response.model": "got"}
    )
    event = "embedding.embeddings"
    spans = frame(
        """trace_id string, span_id string, attributes string,
        events array<struct<name: string, payload: string>>""",
        [
            ("t", "attribute", json.dumps(attributes), None),
            (
                "t",
                "event",
                model_attrs,
                [(event, make_payload("first")), (event, make_payload("second"))],
            ),
            ("t", "null", model_attrs, [(event, None)]),
            ("t", "mixed", model_attrs, [(event, '[{"embedding.text": "a"}, 1]')]),
            ("t", "other", '{"span_type": "LLM"}', [(event, make_payload("a"))]),
        ],
    )
    expected = [
        ("attribute", "unknown", ['"é"'] * 2, ["<2>"] * 2),
        ("null", "got", [], []),
    ]
    expected += [("event", "got", ["first"] * 2, ["<2>"] * 2), ("mixed", "got", [], [])]
    assert_rows(extract_embedding_calls(spans).drop("trace_id"), expected)
