"""Deterministic stubs of external models, for testing a job before running it against a real one.

Each stub shows the interface that the real callable must implement. Simulated failures depend only
on the input, so the retry and failed-row code paths are exercised too.
"""

import hashlib
import json
import re
import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from modelkeel.operators.forecasting.stored_models import FrameModel
from modelkeel.operators.scoring.results import BLOCKED_ERROR_CODE
from modelkeel.operators.scoring.retries import Answer, SignalHeaders

EMBEDDING_DIMENSIONS = 32
_WORD = re.compile(r"\S+", re.ASCII)
_STRIP_PUNCTUATION = str.maketrans("", "", string.punctuation)


def hashing_endpoint(request_id: str, body: str, attempt: int) -> Answer:
    """Simulate a completion endpoint that hashes the prompt, and sometimes throttles or fails."""
    prompt = (json.loads(body).get("prompt") or "").encode()
    if not prompt:
        return Answer(400, reason="The prompt is empty.")
    if len(prompt) % 17 == 0:
        return Answer(500, reason="The model failed.")
    if attempt <= len(prompt) % 3:
        return Answer(429, reason="Too many requests.")
    return Answer(200, json.dumps({"completion": hashlib.sha256(prompt).hexdigest()}))


def quiz_endpoint(request_id: str, body: str, attempt: int) -> Answer:
    """Simulate a multiple-choice chat endpoint that sometimes blocks or rejects a prompt."""
    prompt_size = len(json.loads(body)["messages"][-1]["content"].encode())
    if prompt_size % 31 == 0:
        return Answer(
            400, json.dumps({"error": {"innererror": {"code": BLOCKED_ERROR_CODE}}})
        )
    if prompt_size % 19 == 0:
        return Answer(400, reason="The request was rejected.")
    message = {"role": "assistant", "content": "ABCD"[prompt_size % 4]}
    return Answer(
        200, json.dumps({"choices": [{"message": message, "finish_reason": "stop"}]})
    )


def quoting_endpoint(request_id: str, body: str, attempt: int) -> Answer:
    """Return a completion that quotes up to three words of ``context``, plus trailing text."""
    request = json.loads(body)
    words = _WORD.findall(request["context"])
    quote = " ".join(words[len(request["prompt"].encode()) % len(words) :][:3])
    return Answer(200, json.dumps({"choices": [{"text": f"Answer: {quote}\n\nNext"}]}))


class ReplayingEndpoint:
    """An endpoint that replays the request's ``replies``, one per attempt, then returns 200.

    It tracks one request at a time, so use it with a single-threaded `Endpoint`.
    """

    signals = SignalHeaders(model_status="model_code", reason="reason", pause="wait_s")

    def __init__(self) -> None:
        self._unfinished: dict[str, Iterator[dict]] = {}

    def __call__(self, request_id: str, body: str, attempt: int) -> Answer:
        if attempt == 1:
            self._unfinished = {request_id: iter(json.loads(body)["replies"])}
        reply = next(self._unfinished[request_id], {"status_code": 200})
        headers = {name: str(value) for name, value in reply.items()}
        return self.signals.answer(reply["status_code"], reply.get("reason"), headers)


def credit_rules(applicants: pd.DataFrame) -> pd.DataFrame:
    """Classify credit applications by ``income`` and ``debt_ratio``."""
    income = applicants["income"]
    debt_ratio = applicants["debt_ratio"]
    conditions = [(income < 35_000) | (debt_ratio >= 0.45), income >= 45_000]
    return pd.DataFrame(
        {"prediction": np.select(conditions, ["decline", "approve"], "review")}
    )


def spend_rule(customers: pd.DataFrame) -> pd.DataFrame:
    """Predict customer spend as a fixed fraction of ``income``."""
    return pd.DataFrame({"prediction": customers["income"] / 400})


def load_nearest_mean(read: Callable[[str], bytes]) -> Callable[[np.ndarray], dict]:
    """Load a nearest-centroid classifier from ``means.json``, which holds one vector per class."""
    class_means = json.loads(read("means.json"))
    classes = np.array(list(class_means), object)
    means = np.array(list(class_means.values()))

    def classify(vectors: np.ndarray) -> dict:
        distances = ((vectors[:, None, :] - means) ** 2).sum(axis=2)
        weights = np.exp(distances.min(axis=1, keepdims=True) - distances)
        labels = classes[distances.round(9).argmin(axis=1)]
        return {
            "prediction": labels,
            "probabilities": weights / weights.sum(axis=1, keepdims=True),
        }

    return classify


def _build_design_matrix(weeks: pd.DataFrame) -> np.ndarray:
    days = (pd.to_datetime(weeks["week_start"]) - pd.Timestamp("2024-01-08")).dt.days
    return np.column_stack((np.ones(len(weeks)), days / 7, weeks["promotion"]))


def _fit_promotions(history: pd.DataFrame) -> np.ndarray:
    if np.bincount(history["promotion"], minlength=2).min() < 2:
        raise ValueError("Two weeks with a promotion and two without are needed.")
    return np.linalg.lstsq(
        _build_design_matrix(history), history["demand"], rcond=None
    )[0]


promotion_model = FrameModel(
    _fit_promotions, lambda coefs, weeks: _build_design_matrix(weeks) @ coefs
)
"""A time series model of ``demand``: a linear trend in ``week_start`` plus a ``promotion`` term."""


class PromptPairs:
    """A record processor that extracts prompt-completion pairs from a benchmark record."""

    def columns(self, record_schema: StructType) -> StructType:
        """Return the output schema, keeping the input types of the id, dataset and split fields."""
        pair_no_field = StructField("pair_no", IntegerType())
        text_fields = [
            StructField(name, StringType()) for name in ("prompt", "completion")
        ]
        source_fields = record_schema["dataset"], record_schema["split"]
        return StructType(
            [record_schema["record_id"], pair_no_field, *source_fields, *text_fields]
        )

    def expand(self, record: dict) -> Iterator[dict]:
        """Yield the pairs with a non-empty prompt and completion, numbered from 0."""
        metadata = {name: record[name] for name in ("record_id", "dataset", "split")}
        for pair_no, (prompt, completion) in enumerate(
            filter(all, self._candidates(record))
        ):
            yield metadata | {
                "pair_no": pair_no,
                "prompt": prompt,
                "completion": completion,
            }

    def _candidates(self, record: dict) -> Iterator[tuple]:
        if record["task"] == "dialog":
            for turn in filter(None, record["turns"] or []):
                if turn["answer"] != "CANNOTANSWER":
                    yield turn["question"], turn["answer"]
        elif record["task"] == "chat":
            for message, reply in filter(all, pairwise(record["messages"] or [])):
                if (message["role"], reply["role"]) == ("user", "assistant"):
                    yield message["content"], reply["content"]
        else:
            yield from (
                (record["question"], answer) for answer in record["answers"] or []
            )


def hashing_teacher(messages: list[dict]) -> str | None:
    """Simulate a teacher model that hashes the chat, or returns None if the last turn is blank."""
    contents = [message["content"] for message in messages]
    if not _WORD.search(contents[-1]):
        return None
    return hashlib.sha256("\n".join(contents).encode()).hexdigest()[:16]


def counting_teacher(messages: list[dict]) -> str:
    """Return a rationale and the question's word count as JSON, or sometimes a non-JSON reply."""
    question = messages[-1]["content"]
    if hashlib.sha256(question.encode()).hexdigest() < "08":
        return "Let me think about that."
    return json.dumps({"reason": "I counted.", "answer": len(_WORD.findall(question))})


def echoing_chat_model(history: DataFrame) -> DataFrame:
    """Simulate a chat model that echoes the last user message of each conversation."""
    user_turns_df = history.where("role = 'user'")
    return user_turns_df.groupBy("conv_id").agg(F.max_by("text", "turn").alias("reply"))


def overlap_judge(metric: str, case: dict) -> str:
    """Rate a text from 1 to 5 by the fraction of its distinct words found in the context."""
    text = case["question"] if metric == "retrieval" else case["answer"]
    words = set(_WORD.findall(text or ""))
    if not words or case.get("context") is None:
        return "This cannot be rated."
    rating = 1 + 4 * len(words & set(_WORD.findall(case["context"]))) // len(words)
    return f"# Result\n{rating}" if metric == "retrieval" else str(rating)


def cited_overlap_judge(metric: str, case: dict) -> str:
    """Rate a conversation by the distinct words shared by the two texts ``metric`` compares."""
    message, reply = case["messages"][-2:]
    question, answer, context = (
        message["content"],
        reply["content"],
        *reply["citations"],
    )
    texts_by_metric = {
        "groundedness": (answer, context),
        "relevance": (question, answer),
    }
    left_words, right_words = (
        set(_WORD.findall(text.lower().translate(_STRIP_PUNCTUATION)))
        for text in texts_by_metric.get(metric, (question, context))
    )
    return (
        str(min(1 + len(left_words & right_words), 5))
        if left_words and right_words
        else "This cannot be rated."
    )


def hashing_chat(messages: list[dict]) -> str:
    """Simulate a chat model that returns the SHA-256 of the last message."""
    return hashlib.sha256(messages[-1]["content"].encode()).hexdigest()


def counting_embedder(texts: list[str]) -> np.ndarray:
    """Embed texts as word counts bucketed by byte sum, so texts that share words are similar."""
    word_hashes = ([sum(word) for word in text.encode().split()] for text in texts)
    bucket_ids = (
        np.array(hashes, int) % EMBEDDING_DIMENSIONS for hashes in word_hashes
    )
    return np.array(
        [np.bincount(ids, minlength=EMBEDDING_DIMENSIONS) for ids in bucket_ids]
    )


def hashing_embedder(texts: list[str]) -> np.ndarray:
    """Embed each text as a deterministic unit vector derived from its SHA-256 digest."""
    digests = b"".join(hashlib.sha256(text.encode()).digest() for text in texts)
    vectors = np.frombuffer(digests, np.uint8).reshape(-1, EMBEDDING_DIMENSIONS) - 127.5
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def byte_share_embedder(images: list[bytes]) -> np.ndarray:
    """Embed each image as a normalized histogram of its raw bytes, without decoding it."""
    if not all(images):
        raise ValueError("An empty file is no image.")
    bin_ids = (
        np.frombuffer(image, np.uint8) // (256 // EMBEDDING_DIMENSIONS)
        for image in images
    )
    return np.array(
        [np.bincount(ids, minlength=EMBEDDING_DIMENSIONS) / len(ids) for ids in bin_ids]
    )


def extractive_writer(style: str, context: str) -> str:
    """Simulate a language model that extracts a JSON question-answer pair from the context."""
    words = _WORD.findall(context)
    keyword = max(words, key=len)
    sentences = [
        part.strip() for part in re.split(r"(?<=[.!?])\s|\n", context) if part.strip()
    ]
    sentence = next(part for part in sentences if keyword in part)
    question, answer = {
        "short_answer": (
            f"Which word is missing: {sentence.replace(keyword, '___')}",
            keyword,
        ),
        "long_answer": (f"What does the text say about {keyword}?", sentence),
        "summary": (
            "How does the text begin and end?",
            f"{sentences[0]} ... {sentences[-1]}",
        ),
        "boolean": (f"Does the text mention {keyword}?", "True"),
    }[style]
    return json.dumps({"question": question, "answer": answer})
