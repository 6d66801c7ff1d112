"""Tests for endpoint calls, request rewriting and usage. Requests and responses are synthetic."""

import json
import math
import random
from pathlib import Path

import pytest

from modelkeel.errors import InvalidInputError, TooManyFailuresError
from modelkeel.functions.answers import Cleaning
from modelkeel.jobs import scoring, usage
from modelkeel.operators.scoring import requests, retries
from modelkeel.operators.scoring.endpoint import Endpoint, send_requests
from modelkeel.operators.scoring.retries import Answer
from modelkeel.operators.usage.latency import latency_per_unit
from modelkeel.operators.usage.token_estimator import fit_byte_weights
from tests.support import assert_rows, read_json_lines


def test_live_and_logged_calls_are_classified_consistently(frame):
    responses = [
        Answer(status, None, model_code, reason)
        for status in (
            -408,
            -200,
            200,
            299,
            300,
            400,
            403,
            404,
            408,
            424,
            429,
            500,
            503,
            599,
        )
        for model_code in (None, 400, 429, 504)
        for reason in (None, "model_not_ready", f"Sorry. {retries.NO_TRAFFIC_GROUP}.")
    ]
    schema = "status_code int, body string, model_code int, reason string, pause double"
    log_df = frame(schema, responses)
    expected = [
        (*response, retries.classify_response(response)) for response in responses
    ]
    assert_rows(log_df.withColumn("class", retries.classify_call()), expected)


def test_retries_through_throttling_but_limits_server_error_retries(frame):
    def scripted_client(request_id, body, attempt):
        status = json.loads(body)[attempt - 1]
        if status == "timeout":
            raise TimeoutError
        return Answer(status)

    status_sequences = {
        "patient": json.dumps([429] * 9 + ["timeout", 503, 500, 502, 200]),
        "broken": json.dumps([500, 429, 500, 504, 200]),
        "refused": json.dumps([400, 200]),
    }
    df = frame("custom_id string, request string", status_sequences.items())
    results_df = send_requests(
        df, Endpoint(scripted_client, tasks=2, threads=2, first_pause=1e-6)
    )
    expected = [("patient", "success", 200, 14), ("broken", "failure", 504, 4)]
    actual = results_df.select("custom_id", "status", "status_code", "attempts")
    assert_rows(actual, [*expected, ("refused", "failure", 400, 1)])


def test_restart_sends_only_new_and_changed_rows(frame, output):
    def score(rows, run_name):
        def client(request_id, body, attempt):
            return Answer(200 if "prompt" in body else 400, run_name)

        df = frame("custom_id int, prompt string, n double", rows)
        return scoring.batch_score(df, output, Endpoint(client), {"stop": ["."]})

    score(
        [(1, "same", 2.0), (2, "old", None), (3, None, None), (9, "dropped", None)],
        "first",
    )
    rerun = score(
        [(1, "same", 2.0), (2, "new", None), (3, None, None), (4, "same", 2.0)],
        "second",
    )
    expected = [("1", "first"), ("2", "second"), ("3", "first"), ("4", "second")]
    assert_rows(rerun.select("custom_id", "response"), expected)
    assert [line["custom_id"] for line in read_json_lines(f"{output}/errors")] == ["3"]
    bodies = {
        line["custom_id"]: line["request"]
        for line in read_json_lines(f"{output}/results")
    }
    assert bodies["4"] == '{"prompt":"same","n":2,"stop":["."]}'


def test_batched_embedding_requests_yield_one_row_per_text(spark, frame, output):
    def reversing_embedder(request_id, body, attempt):
        inputs = enumerate(json.loads(body)["input"])
        data = [{"index": index, "embedding": [len(text)]} for index, text in inputs]
        return Answer(200, json.dumps({"data": data[::-1]}))

    texts_df = frame("id int, text string", [(n, "x" * n) for n in range(1, 6)])
    scoring.write_embedding_requests(
        texts_df, f"{output}/requests", "id", "text", batch_size=2
    )
    batched_df = spark.read.json(f"{output}/requests")
    raw_df = scoring.batch_score(batched_df, output, Endpoint(reversing_embedder))
    actual = scoring.write_unbatched_embeddings(raw_df, f"{output}/vectors")
    assert_rows(
        actual.select("input_text", "embedding"), [("x" * n, [n]) for n in range(1, 6)]
    )


@pytest.mark.parametrize("shape", ["chat", "completion", "embedding"])
def test_rejects_malformed_requests(frame, shape):
    body = '{"messages": [{"role": "user"}], "prompt": 7, "input": []}'
    with pytest.raises(InvalidInputError, match="1 of 1"):
        requests.require_request_shape(frame("request string", [body]), shape)


def test_blocked_requests_count_as_successful_but_can_be_dropped(frame, output):
    responses = [
        '{"output": ""}',
        '{"choices": [{"finish_reason": "content_filter"}]}',
        "oops",
    ]
    raw_df = frame(
        "id int, status string, request string, response string, start_s double, end_s double",
        [
            (i, "SUCCESS", "{}", response, 1.0, 1.5)
            for i, response in enumerate(responses)
        ],
    )
    actual = scoring.format_outputs(
        raw_df, output, ["id"], scoring.FailurePolicy("?", True, 0.66)
    )
    assert_rows(actual.select("id", "prediction", "time_taken_ms"), [(0, "", 500.0)])
    assert [
        line["id"] for line in read_json_lines(f"{output}/requests/outcome=blocked")
    ] == [1]
    with pytest.raises(TooManyFailuresError):
        scoring.format_outputs(
            raw_df, output, ["id"], scoring.FailurePolicy(min_success=0.67)
        )


def test_redaction_preserves_unknown_fields_and_is_idempotent(checked_query):
    bodies = [
        '{"prompt": null, "Prompt": "x", "deep": {"input": [1.5, null]}}',
        "{}",
        "[1]",
        '{"a',
    ]
    for _ in range(2):
        results = [{"result_id": i, "request": body} for i, body in enumerate(bodies)]
        rows = checked_query("redact_requests", scoring_results=results)
        previous_bodies, bodies = bodies, [
            row["redacted_request"] or "" for row in rows
        ]
    assert previous_bodies == bodies


def test_inlines_image_files_and_preserves_other_content(frame, output):
    def make_body(image):
        parts = [
            {"text": "look"},
            {"image": image, "detail": 1},
            {"image": "ImageFile!gone"},
        ]
        return {"messages": [{"content": "plain"}, {"content": parts}], "seed": None}

    df = frame(
        "id int, request string",
        [(1, json.dumps(make_body("ImageFile!a"))), (2, "cut {")],
    )
    files = frame("path string, content binary", [("a", b"\0" * 90)])
    scoring.inline_images(df, files, output, "id")
    first, second = sorted(read_json_lines(output), key=lambda line: line["id"])
    assert (json.loads(first["request"]), first["missing_images"]) == (
        make_body("A" * 120),
        1,
    )
    assert second["request"] == "cut {"


def test_token_estimator_learns_one_token_per_space(checked_query):
    rng, results = random.Random(0), []
    for i in range(200):
        prompt = "".join(" " + "é" * rng.randint(1, 9) for _ in range(i % 20))
        response = json.dumps({"usage": {"prompt_tokens": i % 20}}) if i < 150 else None
        payloads = {"request": json.dumps({"prompt": prompt}), "response": response}
        results.append({"result_id": i, "kind": "text"} | payloads)
    rows = checked_query("fit_token_estimator", scoring_results=results)
    assert all(row["estimated_tokens"] == row["result_id"] % 20 for row in rows)


def test_approximate_latency_percentiles_are_within_error_bounds(checked_query):
    rng = random.Random(0)
    calls = [
        {
            "node_id": node,
            "input_row_id": n // 2,
            "duration_ms": rng.lognormvariate(0, 2),
        }
        for n, node in enumerate(["busy"] * 30_000 + ["idle", None])
    ]
    invalid = [
        calls[0] | {"duration_ms": duration} for duration in (None, math.nan, math.inf)
    ]
    assert (
        len(checked_query("approximate_latency_percentiles", call_log=calls + invalid))
        == 3
    )


def test_sequential_throughput_divides_by_summed_latency(frame):
    rows = [(0.0, 2.0, 2, 10), (9.0, 10.0, 0, 30)]
    timings = frame("start_s double, end_s double, batch_size int, n int", rows)
    for concurrent, rate in ((True, 4.0), (False, 20.0)):
        summary = latency_per_unit(timings, {"token": "n"}, concurrent=concurrent)
        assert summary.first().per_second == rate


def test_token_statistics_reject_missing_columns(frame, output):
    with pytest.raises(InvalidInputError, match="status_code"):
        usage.report_token_statistics(frame("node_id string", ["n"]), output, "model")


def test_keyed_results_nest_json_bodies_and_optionally_include_errors(frame, output):
    responses = {
        "a": Answer(200, '{"output": "fine"}'),
        "b": Answer(400, "plain", reason="refused"),
    }
    endpoint = Endpoint(lambda request_id, body, attempt: responses[request_id])
    df = frame("custom_id string, prompt string", [("a", "x"), ("b", "y")])
    scoring.batch_score(
        df, output, endpoint, layout=scoring.ResultLayout(True, apart=False)
    )
    success, failure = sorted(
        read_json_lines(f"{output}/results"), key=lambda line: line["custom_id"]
    )
    assert success == {
        "custom_id": "a",
        "response": {"status_code": 200, "body": {"output": "fine"}},
    }
    assert failure["error"] == {"message": "refused", "body": "plain"}
    assert not read_json_lines(f"{output}/errors")


def test_sampled_predictions_are_cleaned_into_separate_columns(frame, output):
    predictions_df = frame(
        "prediction array<string>", [["It is 7.", None], ["8 or 9"], None]
    )
    cleaned_df = scoring.clean_predictions(
        predictions_df, output, Cleaning(number="last")
    )
    assert cleaned_df.columns == ["prediction_1", "prediction_2"]
    assert_rows(cleaned_df, [("7", ""), ("9", ""), ("", "")])


def test_retrying_failed_rows_is_opt_in_and_metadata_is_never_sent(frame, output):
    def score(statuses, **options):
        endpoint = Endpoint(
            lambda request_id, body, attempt: Answer(statuses[request_id], body)
        )
        df = frame(
            "custom_id string, n int, label string", [("a", 1, "yes"), ("b", 2, "no")]
        )
        layout = scoring.ResultLayout(metadata=["label"])
        results_df = scoring.batch_score(df, output, endpoint, layout=layout, **options)
        return results_df.select("label", "status_code", "response")

    first_run = [("yes", 200, '{"n":1}'), ("no", 400, '{"n":2}')]
    assert_rows(score({"a": 200, "b": 400}), first_run)
    assert_rows(score({}), first_run)
    assert_rows(
        score({"b": 201}, retry_failed=True), [first_run[0], ("no", 201, '{"n":2}')]
    )
    assert not read_json_lines(f"{output}/errors")


def test_cleaning_reports_dropped_count_and_retains_failed_calls(frame, output):
    schema = "node_id string, status_code int, response_id string, prompt_tokens int"
    rows = [
        ("n", 200, "r", 3),
        ("n", 429, None, None),
        ("n", 200, "r", None),
        (None, 200, "r", 1),
    ]
    calls = frame(schema, rows).selectExpr(
        "*", "1 AS completion_tokens", "'m' AS model"
    )
    metrics = usage.report_token_statistics(calls, output, "model")
    expected = [("m", 2, 4), ("Aggregate", 2, 4)]
    assert_rows(metrics.select("group_pivot", "calls", "sum_total_tokens"), expected)
    assert json.loads(Path(output, "cleaning.json").read_text()) == {
        "calls": 4,
        "dropped": 2,
    }


def test_interrupted_run_resends_only_uncommitted_batch(spark, tmp_path, output):
    df = spark.range(400).selectExpr("id AS custom_id", "'x' AS prompt")
    log = tmp_path / "sent"

    def client(request_id, body, attempt):
        with log.open("a") as file:
            file.write(".")
        if log.stat().st_size == 400:
            raise RuntimeError("A made-up stop at the last request.")
        return Answer(200, "{}")

    with pytest.raises(Exception, match="made-up stop"):
        scoring.batch_score(df, output, Endpoint(client))
    assert scoring.batch_score(df, output, Endpoint(client)).count() == 400
    assert log.stat().st_size < 520


def test_rerun_resends_requests_that_failed_to_connect(frame, output):
    df = frame("custom_id string, prompt string", [("refused", "x"), ("lost", "x")])

    def failing_client(request_id, body, attempt):
        if request_id == "lost":
            raise ConnectionError
        return Answer(400)

    for client in (failing_client, lambda *_: Answer(200, "{}")):
        results_df = scoring.batch_score(df, output, Endpoint(client, first_pause=0))
    assert_rows(
        results_df.select("custom_id", "status_code"), [("refused", 400), ("lost", 200)]
    )


def test_byte_weights_are_optimal_with_nearly_collinear_byte_counts(frame):
    texts = [
        ("ab" * size + "a" * (size % 3) + "c" * (size % 2)) for size in range(500, 560)
    ]
    rows = [(text, text.count("a") - text.count("c") / 4) for text in texts]
    weights = fit_byte_weights(
        frame("text string, tokens double", rows), "text", "tokens"
    )
    assert weights.min() >= 0 and weights[[97, 98, 99]] == pytest.approx(
        [1, 0, 0], abs=0.01
    )
