"""Check each named query against a SQL or Python reference on dirtied standard tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from modelkeel.plans.catalog import named_queries, load_reference_sql
from modelkeel.workspace import get_shared_folder
from tests import brute_force
from tests.support import assert_matches_sql, recorded_plans, records

QUERIES = named_queries()
UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

# Allowlist of queries that may use row-at-a-time Python UDFs, grouped by the UDF's purpose.
MODEL_CALL_QUERIES = """answer_from_documents batch_score_requests benchmark_inference generate_qa_pairs
    distill_conversations distill_reasoned_answers judge_retrieval_lookups rag_chat_metrics
    trace_index_actions trace_quality_alerts few_shot_benchmark"""
POST_AGGREGATION_QUERIES = """best_treatments categorical_drift_tests frechet_distance ks_drift_test
    index_action_analyzer question_topics retrieval_score_tests treatment_effects
    treatment_policy_tree custom_evaluator_scores"""
SUBSEQUENCE_QUERIES = "rouge_scores"
PYTHON_UDF_QUERIES = " ".join(
    [MODEL_CALL_QUERIES, POST_AGGREGATION_QUERIES, SUBSEQUENCE_QUERIES]
).split()


def check(spark, data_dir, name):
    spark.sparkContext.setJobDescription(name)
    result = QUERIES[name](spark, data_dir)
    if sql := load_reference_sql(QUERIES[name]):
        assert_matches_sql(result, sql, data_dir)
    else:
        getattr(brute_force, name)(records(result), data_dir)


@pytest.fixture(scope="module")
def plans():
    with recorded_plans() as recorded:
        yield recorded


@pytest.fixture(scope="module")
def checks(request, spark, rough_tables, plans):
    """Yield a future for each selected query's check. Serial runs would leave most cores idle."""
    selected = [test for test in request.session.items if "checks" in test.fixturenames]
    names = [test.callspec.params["name"] for test in selected]
    get_shared_folder(spark)
    pool = ThreadPoolExecutor(min(os.cpu_count(), 8))
    yield {name: pool.submit(check, spark, rough_tables, name) for name in names}
    pool.shutdown(cancel_futures=True)


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
