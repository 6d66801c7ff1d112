"""Callable clients for models served over HTTP.

The clients use the JSON format that most serving stacks expose for chat and embeddings.
`stand_ins` provides an offline equivalent of each.
"""

import hashlib
import json
import logging
import os
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.response import addinfourl

import numpy as np

from modelkeel.jobs.qa_generation import Writer
from modelkeel.operators.judging.ratings import Judge
from modelkeel.operators.retrieval.chunks import Embedder
from modelkeel.operators.scoring.endpoint import Endpoint, send_request
from modelkeel.operators.scoring.retries import Answer, SignalHeaders

logger = logging.getLogger(__name__)

API_KEY_ENV_VAR = "MODELKEEL_API_KEY"

Chat = Callable[[list[dict]], str | None]
"""Maps messages to the model's response, or None if there is none. Also usable as a teacher model."""

# Prompt fragments: the judge's rubric for each metric and the writer's instruction for each style.
RUBRICS = {
    "groundedness": "how fully the context supports every claim in the answer",
    "relevance": "how directly and completely the answer addresses the question, given the context",
    "fluency": "how grammatical and natural the answer's sentences are",
    "coherence": "how well the answer's sentences fit together into one line of thought",
    "similarity": "how closely the answer agrees in meaning with the ground truth",
    "retrieval": "how well the context would let someone answer the question",
}
QUESTION_STYLE_PROMPTS = {
    "short_answer": "a question that the text answers in a few words",
    "long_answer": "a question whose answer takes several sentences from the text",
    "summary": "a request for a summary of the text",
    "boolean": "a statement about the text to be judged True or False",
}


@dataclass(frozen=True)
class HttpClient:
    """An endpoint client that posts JSON to ``url``.

    An optional bearer token is read on the executor from the environment variable named by
    `API_KEY_ENV_VAR`, which keeps the secret out of serialized tasks and query plans. Headers are
    not forwarded on redirects. ``signals`` names the response headers that control retries.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 120.0
    signals: SignalHeaders = SignalHeaders()

    def __call__(self, request_id: str, body: str, attempt: int) -> Answer:
        headers = {
            "Content-Type": "application/json",
            "X-Request-Id": quote(request_id),
        }
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            headers["Authorization"] = f"Bearer {api_key}"
        request = urllib.request.Request(self.url, body.encode())
        for name, value in {**headers, **self.headers}.items():
            request.add_unredirected_header(name, value)
        try:
            with self._open(request) as response:
                text = response.read().decode(errors="replace")
                return self.signals.answer(response.status, text, response.headers)
        except HTTPException as error:
            raise ConnectionError("The response was cut off or malformed.") from error

    def _open(self, request: urllib.request.Request) -> addinfourl:
        """Send the request and return the response, even if it has an HTTP error status."""
        try:
            return urllib.request.urlopen(request, timeout=self.timeout)
        except HTTPError as error_response:
            return error_response


def chat(endpoint: Endpoint, **fields: Any) -> Chat:
    """Create a chat client that adds ``fields`` (e.g. ``model``, ``temperature``) to every request."""

    def complete(messages: list[dict]) -> str | None:
        try:
            response = _post(endpoint, {**fields, "messages": messages})
            return response["choices"][0]["message"]["content"]
        except (ConnectionError, ValueError, LookupError, TypeError) as error:
            logger.warning("The chat model gave no reply: %r", error)
            return None

    return complete


def embedder(endpoint: Endpoint, **fields: Any) -> Embedder:
    """Create an embedding client. Errors fail the task so that an index is never missing vectors."""

    def embed(texts: list[str]) -> np.ndarray:
        entries = _post(endpoint, {**fields, "input": texts})["data"]
        vectors = {entry["index"]: entry["embedding"] for entry in entries}
        return np.array([vectors[index] for index in range(len(texts))])

    return embed


def judge(model: Chat) -> Judge:
    """Create a judge that prompts a chat model for a rating based on `RUBRICS`."""

    def rate(metric: str, case: dict) -> str | None:
        system_prompt = f"Rate from 1 (worst) to 5 (best) {RUBRICS[metric]}. Reply with the digit only."
        return model(
            _build_messages(system_prompt, json.dumps(case, ensure_ascii=False))
        )

    return rate


def make_question_writer(model: Chat) -> Writer:
    """Create a writer that prompts a chat model for a QA pair using `QUESTION_STYLE_PROMPTS`."""

    def generate_qa_pair(style: str, context: str) -> str | None:
        output_format = 'Reply with one JSON object with the strings "question" and "answer", and no more.'
        return model(
            _build_messages(
                f"Write {QUESTION_STYLE_PROMPTS[style]}. {output_format}", context
            )
        )

    return generate_qa_pair


def _build_messages(system_prompt: str, user_prompt: str) -> list[dict]:
    return [
        {"role": "system", "content": system_prompt},
        {"role": "user", "content": user_prompt},
    ]


def _post(endpoint: Endpoint, payload: dict) -> Any:
    body = json.dumps(payload)
    result = send_request(endpoint, hashlib.sha256(body.encode()).hexdigest(), body)
    if result.error:
        raise ConnectionError(
            f"The endpoint answered {result.status_code}: {result.error}"
        )
    return json.loads(result.response)
