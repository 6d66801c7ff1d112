"""Retry classification of endpoint responses, for both live and logged calls."""

import math
import time
from collections.abc import Mapping
from email.utils import mktime_tz, parsedate_tz
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCEEDED = "succeeded"
RETRY_SAME = "retry_same"
RETRY_OTHER = "retry_other"
RETRY_LIMITED = "retry_limited"
NOT_RETRIABLE = "not_retriable"
CALL_CLASSES = (SUCCEEDED, RETRY_SAME, RETRY_OTHER, RETRY_LIMITED, NOT_RETRIABLE)

# HTTP status codes and error messages from model endpoints. Negative codes are generated by the
# client, and 424 means that the endpoint is propagating an upstream model failure.
CLIENT_TIMEOUT = -408
TIMEOUTS = (408, CLIENT_TIMEOUT)
UNAVAILABLE = (403, 429, 503)
MODEL_FAILED = 424
MODEL_TIMEOUTS = (408, 500, 504)
MODEL_THROTTLED = 429
MODEL_UNAVAILABLE = ("model_not_ready", "too_few_model_instance")
NO_TRAFFIC_GROUP = "Specified traffic group could not be found"


class Answer(NamedTuple):
    """An endpoint's response to a single request attempt."""

    status_code: int
    body: str | None = None
    model_code: int | None = None
    reason: str | None = None
    pause: float | None = None
    """The retry delay requested by the endpoint, in seconds."""


class SignalHeaders(NamedTuple):
    """Names of the response headers for the model status, failure reason and retry delay."""

    model_status: str | None = None
    reason: str | None = None
    pause: str | None = "Retry-After"

    def answer(
        self, status_code: int, body: str | None, headers: Mapping[str, str]
    ) -> Answer:
        """Parse a response. Header names are case-insensitive; invalid values become None."""
        normalized_headers = {name.lower(): value for name, value in headers.items()}
        model_status, reason, retry_after = (
            normalized_headers.get((name or "").lower()) for name in self
        )
        model_code = (
            int(model_status) if (model_status or "").strip().isdecimal() else None
        )
        return Answer(
            status_code,
            body,
            model_code,
            reason,
            _parse_retry_after(retry_after) if retry_after else None,
        )


def classify_response(response: Answer) -> str:
    """Classify a live response as one of `CALL_CLASSES`."""
    status = response.status_code
    reason = response.reason
    is_model_error = status == MODEL_FAILED
    if 200 <= abs(status) < 300:
        return SUCCEEDED
    if status in TIMEOUTS or (is_model_error and response.model_code in MODEL_TIMEOUTS):
        return RETRY_SAME
    if (
        status in UNAVAILABLE
        or (status == 404 and NO_TRAFFIC_GROUP in (response.body or reason or ""))
        or (
            is_model_error
            and (response.model_code == MODEL_THROTTLED or reason in MODEL_UNAVAILABLE)
        )
    ):
        return RETRY_OTHER
    return RETRY_LIMITED if status >= 500 else NOT_RETRIABLE


def classify_call() -> Column:
    """Apply `classify_response` rules to logged ``status_code``, ``model_code`` and ``reason``."""
    status = F.col("status_code")
    model_code = F.col("model_code")
    reason = F.col("reason")
    is_model_error = status == MODEL_FAILED
    should_fail_over = (
        status.isin(*UNAVAILABLE)
        | ((status == 404) & reason.contains(NO_TRAFFIC_GROUP))
        | (
            is_model_error
            & ((model_code == MODEL_THROTTLED) | reason.isin(*MODEL_UNAVAILABLE))
        )
    )
    return (
        F.when(F.abs(status.cast("bigint")).between(200, 299), SUCCEEDED)
        .when(
            status.isin(*TIMEOUTS)
            | (is_model_error & model_code.isin(*MODEL_TIMEOUTS)),
            RETRY_SAME,
        )
        .when(should_fail_over, RETRY_OTHER)
        .when(status >= 500, RETRY_LIMITED)
        .otherwise(NOT_RETRIABLE)
    )


def _parse_retry_after(retry_after: str) -> float | None:
    """Parse seconds or an HTTP date into a delay in seconds; None unless finite and positive."""
    try:
        seconds = float(retry_after)
    except ValueError:
        retry_at = parsedate_tz(retry_after)
        seconds = mktime_tz(retry_at) - time.time() if retry_at else 0
    return seconds if 0 < seconds < math.inf else None
