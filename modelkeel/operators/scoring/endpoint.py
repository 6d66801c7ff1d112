"""Batch inference over a DataFrame, using a model endpoint or an in-memory model."""

import random
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from modelkeel.functions.columns import make_model_udf
from modelkeel.operators.core.guards import require_plain_names
from modelkeel.operators.scoring import retries
from modelkeel.operators.scoring.retries import Answer

Client = Callable[[str, str, int], Answer]
"""Makes one attempt, given the request id, the JSON body and the 1-based attempt number.

It is pickled to the executors, so it should open connections lazily. A retried task resends its
rows; the endpoint can use the request id as an idempotency key.
"""

NO_REPLY = "No reply: "
"""Error message prefix for a request whose last attempt got no response from the endpoint."""

_OUTCOME_SCHEMA = """struct<status: string, status_code: int, attempts: int, response: string,
    error: string, start_s: double, end_s: double, paused_s: double>"""


@dataclass(frozen=True)
class Endpoint:
    """An endpoint client with its concurrency and retry settings.

    Timeouts and throttling are retried indefinitely, or for ``give_up_after`` seconds if set. Other
    server errors get ``server_error_tries`` attempts. Retries use the delay the server requests.
    Otherwise they back off exponentially from ``first_pause`` to ``longest_pause`` seconds, with
    each delay randomly reduced by up to the fraction ``jitter``. At most ``tasks`` x ``threads``
    requests are in flight.
    """

    client: Client
    tasks: int | None = None
    threads: int = 1
    server_error_tries: int = 3
    first_pause: float = 1.0
    longest_pause: float = 60.0
    give_up_after: float | None = None
    jitter: float = 0.5
    sleep: Callable[[float], object] = time.sleep


class RequestOutcome(NamedTuple):
    """A request's final response, with start and end times (epoch seconds) across all attempts."""

    status: str
    status_code: int
    attempts: int
    response: str | None
    error: str | None
    start_s: float
    end_s: float
    paused_s: float


def send_request(endpoint: Endpoint, request_id: str, body: str) -> RequestOutcome:
    """Send one request, retrying until it succeeds, fails permanently or hits a retry limit."""
    start = time.time()
    backoff = endpoint.first_pause
    total_delay = 0.0
    attempts = server_errors = 0
    while True:
        attempts += 1
        response = _attempt_request(endpoint.client, request_id, body, attempts)
        retry_decision = retries.classify_response(response)
        server_errors += retry_decision == retries.RETRY_LIMITED
        if (
            retry_decision in (retries.SUCCEEDED, retries.NOT_RETRIABLE)
            or server_errors >= endpoint.server_error_tries
            or (
                endpoint.give_up_after is not None
                and time.time() - start > endpoint.give_up_after
            )
        ):
            break
        delay = response.pause or backoff * (1 - endpoint.jitter * random.random())
        if delay:
            endpoint.sleep(delay)
        total_delay = total_delay + delay
        backoff = min(2 * backoff, endpoint.longest_pause)
    status, error = "success", None
    if retry_decision != retries.SUCCEEDED:
        status = "failure"
        error = response.reason or f"HTTP status {response.status_code}"
    timings = start, time.time(), total_delay
    return RequestOutcome(
        status, response.status_code, attempts, response.body, error, *timings
    )


def send_requests(requests: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Send each row's ``request`` with its ``custom_id``, and add the `RequestOutcome` fields.

    Failed requests are returned as rows instead of raising.
    """
    if endpoint.tasks:
        requests = requests.repartition(endpoint.tasks, "custom_id")
    send_udf = make_model_udf(
        partial(send_request, endpoint), _OUTCOME_SCHEMA, endpoint.threads
    )
    results = requests.withColumn("_outcome", send_udf("custom_id", "request"))
    return results.select(*requests.columns, "_outcome.*")


def predict(
    df: DataFrame,
    model: Callable[[pd.DataFrame], pd.DataFrame],
    feature_cols: Sequence[str],
    output_ddl: str = "prediction string",
) -> DataFrame:
    """Run a model on batches of ``feature_cols`` and add the columns declared in ``output_ddl``.

    Also adds the ``start_s``, ``end_s`` and ``batch_size`` of each row's batch.
    """
    output_schema = StructType.fromDDL(
        f"{output_ddl}, start_s double, end_s double, batch_size int"
    )
    require_plain_names([*df.columns, *output_schema.names])
    arrow_schema = to_arrow_schema(output_schema)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = batch.select(list(feature_cols)).to_pandas()
            start = time.time()
            predictions = model(inputs).assign(
                start_s=start, end_s=time.time(), batch_size=len(batch)
            )
            outputs = pa.RecordBatch.from_pandas(
                predictions, arrow_schema, preserve_index=False
            )
            yield pa.record_batch(
                batch.columns + outputs.columns,
                batch.column_names + output_schema.names,
            )

    return df.mapInArrow(predict_batches, StructType([*df.schema, *output_schema]))


def _attempt_request(
    client: Client, request_id: str, body: str, attempt: int
) -> Answer:
    """Call the client once, converting network errors to an `Answer`.

    Any other exception indicates a bug and fails the task.
    """
    try:
        return client(request_id, body, attempt)
    except TimeoutError as error:
        return Answer(retries.CLIENT_TIMEOUT, reason=f"{NO_REPLY}{error!r}")
    except OSError as error:
        return Answer(502, reason=f"{NO_REPLY}{error!r}")
