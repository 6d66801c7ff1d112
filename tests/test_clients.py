"""Tests for the HTTP clients using mocked responses. The URL, API key and responses are fake."""

import io
import json
from http.client import IncompleteRead
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from modelkeel import cli, clients
from modelkeel.jobs.qa_generation import QUESTION_STYLES
from modelkeel.operators.judging.ratings import JUDGE_INPUTS
from modelkeel.operators.scoring.endpoint import Endpoint, send_request
from modelkeel.operators.scoring.retries import SignalHeaders

URL = "https://models.example.test/v1"
ENDPOINT = Endpoint(clients.HttpClient(URL), first_pause=0)


@pytest.fixture
def answer_with(monkeypatch):
    """Queue a status code, exception or JSON body per request and return the captured requests."""

    def queue_responses(*responses):
        requests = []

        def fake_urlopen(request, timeout):
            response = responses[len(requests)]
            requests.append(request)
            if isinstance(response, int):
                raise HTTPError(URL, response, "refused", {}, io.BytesIO(b"why"))
            if isinstance(response, Exception):
                raise response
            return addinfourl(io.BytesIO(json.dumps(response).encode()), {}, URL, 200)

        monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
        return requests

    return queue_responses


def make_chat_response(text):
    return {"choices": [{"message": {"content": text}}]}


def test_request_id_and_api_key_are_sent_on_every_retry(answer_with, monkeypatch):
    # Fake API key, used only in this test.
    monkeypatch.setenv(clients.API_KEY_ENV_VAR, "made-up-key")
    requests = answer_with(429, IncompleteRead(b""), TimeoutError(), {"output": "é"})
    result = send_request(ENDPOINT, "row é", '{"prompt": "é"}')
    assert result[:3] == ("success", 200, 4) and json.loads(result.response) == {
        "output": "é"
    }
    for request in requests:
        assert request.get_header("X-request-id") == "row%20%C3%A9"
        assert request.unredirected_hdrs["Authorization"] == "Bearer made-up-key"
        assert json.loads(request.data) == {"prompt": "é"}


@pytest.mark.parametrize("answer", [400, {"choices": []}, "text"])
def test_chat_returns_none_for_failed_or_malformed_response(answer_with, answer):
    requests = answer_with(answer)
    assert clients.chat(ENDPOINT, model="small")([]) is None
    assert json.loads(requests[0].data) == {"model": "small", "messages": []}


def test_embedder_orders_vectors_by_index_and_raises_on_failure(answer_with):
    answer_with(
        {"data": [{"index": 1, "embedding": [2]}, {"index": 0, "embedding": [1]}]}, 400
    )
    assert clients.embedder(ENDPOINT)(["a", "b"]).tolist() == [[1], [2]]
    with pytest.raises(ConnectionError, match="400"):
        clients.embedder(ENDPOINT)(["c"])


def test_every_metric_and_question_style_has_a_prompt():
    def echo(messages):
        return " ".join(message["content"] for message in messages)

    assert all(
        "sky" in clients.judge(echo)(metric, {"answer": "sky"})
        for metric in JUDGE_INPUTS
    )
    assert all(
        "sky" in clients.make_question_writer(echo)(style, "sky")
        for style in QUESTION_STYLES
    )


def test_cli_builds_model_client_from_url(answer_with):
    answer_with(make_chat_response("4"))
    command = [
        "judge-answers",
        "--input",
        "spans",
        "--output",
        "report",
        "--judge",
        URL,
    ]
    assert (
        cli.build_parser().parse_args(command).judge("fluency", {"answer": "Blue."})
        == "4"
    )


def make_http_error(status, body="", **headers):
    return HTTPError(URL, status, "refused", headers, io.BytesIO(body.encode()))


def test_upstream_error_signals_control_retries_and_backoff(answer_with):
    answer_with(
        make_http_error(404, "Specified traffic group could not be found."),
        make_http_error(424, Inner="429", Wait="7.5"),
        make_http_error(424, Why="model_not_ready", Wait="soon"),
        make_http_error(424, Inner="400", Wait="60"),
    )
    client = clients.HttpClient(URL, signals=SignalHeaders("inner", "WHY", "Wait"))
    delays = []
    result = send_request(Endpoint(client, jitter=0, sleep=delays.append), "1", "{}")
    assert (*result[:3], result.paused_s, delays) == (
        "failure",
        424,
        4,
        12.5,
        [1, 7.5, 4],
    )


@pytest.mark.parametrize(
    ("asked", "seconds"),
    [
        ("2", 2),
        ("Thu, 01 Jan 1970 00:02:00 GMT", 20),
        ("-1", None),
        ("inf", None),
        ("nan", None),
    ],
)
def test_retry_after_accepts_seconds_or_http_date(monkeypatch, asked, seconds):
    monkeypatch.setattr("time.time", lambda: 100.0)
    assert SignalHeaders().answer(429, "", {"retry-after": asked}).pause == seconds
