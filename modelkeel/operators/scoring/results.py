"""Parsing of raw scoring results: rows with ``status`` and JSON ``request`` and ``response``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.functions.json_values import (
    json_array,
    json_integer,
    json_number,
    json_string,
    parse_json,
)
from modelkeel.operators.core.frames import with_columns_evaluated_once
from modelkeel.operators.core.ordering import top_per_group

SUCCESSFUL = "successful"
BLOCKED = "blocked"
FAILED = "failed"

# JSON paths of the generated text in common serving APIs; the first string found is used.
REPLY_PATHS = (
    "$.choices[0].text",
    "$.choices[0].message.content",
    '$[0]["0"]',
    "$.output",
    "$.completion",
)
# Content filtering is reported as either an error code or a finish reason.
BLOCKED_ERROR_CODE = "ResponsibleAIPolicyViolation"
BLOCKED_FINISH_REASON = "content_filter"

_IS_SUCCESS_STATUS = r"status RLIKE r'(?i)^success\z'"


def _json_number_array(document: Column | str, path: str) -> Column:
    return F.transform(json_array(document, path), lambda item: json_number(item))


_DETAIL_FIELDS: dict[str, tuple[Callable[[str, str], Column], str]] = {
    "prompt_tokens": (json_integer, "$.usage.prompt_tokens"),
    "completion_tokens": (json_integer, "$.usage.completion_tokens"),
    "total_tokens": (json_integer, "$.usage.total_tokens"),
    "token_logprobs": (_json_number_array, "$.choices[0].logprobs.token_logprobs"),
}


def with_outcome(
    results: DataFrame, *detail_fields: str, fallback: str = ""
) -> DataFrame:
    """Add each result's ``outcome``, ``finish_reason`` and ``prediction``.

    The prediction is the generated text for a successful result and ``fallback`` otherwise.
    ``detail_fields`` may include ``prompt_tokens``, ``completion_tokens``, ``total_tokens`` and
    ``token_logprobs``.
    """
    parsed = with_columns_evaluated_once(results, _body=parse_json("response"))
    extracted = with_columns_evaluated_once(
        parsed,
        _reply=F.coalesce(*(json_string("_body", path) for path in REPLY_PATHS)),
        _error_code=json_string("_body", "$.error.innererror.code"),
        finish_reason=json_string("_body", "$.choices[0].finish_reason"),
    )
    outcome_sql = f"""CASE
        WHEN _error_code = '{BLOCKED_ERROR_CODE}' THEN '{BLOCKED}'
        WHEN finish_reason = '{BLOCKED_FINISH_REASON}' THEN '{BLOCKED}'
        WHEN {_IS_SUCCESS_STATUS} AND _reply IS NOT NULL THEN '{SUCCESSFUL}'
        ELSE '{FAILED}' END"""
    detail_cols = {
        name: _DETAIL_FIELDS[name][0]("_body", _DETAIL_FIELDS[name][1])
        for name in detail_fields
    }
    prediction = F.when(is_successful(), F.col("_reply")).otherwise(fallback)
    return (
        extracted.withColumn("outcome", F.expr(outcome_sql))
        .withColumns({"prediction": prediction, **detail_cols})
        .drop("_body", "_reply", "_error_code")
    )


def is_successful() -> Column:
    """Return a predicate for rows that `with_outcome` marked as successful."""
    return F.col("outcome") == SUCCESSFUL


def to_batch_output(
    outcomes: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert outcomes to the batch API output format: ``custom_id``, ``response`` and ``error``.

    The request is omitted. JSON bodies are nested as JSON; other bodies remain strings.
    """
    body = F.coalesce(parse_json("response"), F.col("response").cast("variant"))
    succeeded = F.expr(_IS_SUCCESS_STATUS)
    error = F.struct(F.col("error").alias("message"), body.alias("body"))
    return outcomes.select(
        "custom_id",
        *passthrough_cols,
        F.struct("status_code", F.when(succeeded, body).alias("body")).alias(
            "response"
        ),
        F.when(~succeeded, error).alias("error"),
    )


def unbatch_embeddings(results: DataFrame) -> DataFrame:
    """Explode embedding results into one row per input text.

    Adds ``position``, ``input_text``, ``outcome`` and ``embedding``. Embeddings are matched by the
    response's ``index`` field. If the indexes do not exactly match the input positions, the whole
    result is marked ``mismatch`` and all of its embeddings are null.
    """

    def parse_entry(item: Column) -> Column:
        vector = _json_number_array(item, "$.embedding").alias("vector")
        return F.struct(json_integer(item, "$.index").alias("index"), vector)

    texts = F.transform(
        json_array(parse_json("request"), "$.input"), lambda x: json_string(x)
    )
    entries = F.sort_array(
        F.transform(json_array(parse_json("response"), "$.data"), parse_entry)
    )
    outcome_sql = f"""CASE
        WHEN ({_IS_SUCCESS_STATUS} AND _entries IS NOT NULL) IS NOT TRUE THEN 'failure'
        WHEN _entries.index = transform(_texts, (_, i) -> bigint(i)) THEN 'success'
        ELSE 'mismatch' END"""
    explode_sql = """inline(transform(_texts, (text, i) -> struct(
        i AS position, text AS input_text,
        if(outcome = 'success', _entries[i].vector, NULL) AS embedding)))"""
    return (
        with_columns_evaluated_once(results, _texts=texts, _entries=entries)
        .withColumn("outcome", F.expr(outcome_sql))
        .select("*", F.expr(explode_sql))
        .drop("_texts", "_entries", "request", "response")
    )


def merge_segments(results: DataFrame) -> DataFrame:
    """Merge the successful segments of each ``custom_id`` in ``segment`` order.

    Duplicate segments keep the latest result. Each segment's prompt includes all preceding text, so
    completion tokens are the last segment's total minus the first's prompt tokens, not a sum.
    """
    valid_results = results.dropna(subset=["custom_id", "segment"])
    detail_fields = ["token_logprobs", "prompt_tokens", "total_tokens"]
    segments = with_outcome(valid_results, *detail_fields).filter(is_successful())
    latest = top_per_group(segments, ["custom_id", "segment"], [F.desc("result_id")], 1)
    segment = F.struct("segment", "prediction", "finish_reason", *detail_fields)
    merged = latest.groupBy("custom_id").agg(
        F.sort_array(F.collect_list(segment)).alias("pieces")
    )
    first = "pieces[0]"
    last = "element_at(pieces, -1)"
    return merged.select(
        "custom_id",
        *alias_sql_exprs(
            segments="size(pieces)",
            text="array_join(pieces.prediction, '')",
            token_logprobs="flatten(array_compact(pieces.token_logprobs))",
            finish_reason=f"{last}.finish_reason",
            prompt_tokens=f"{first}.prompt_tokens",
            completion_tokens=f"{last}.total_tokens - {first}.prompt_tokens",
            total_tokens=f"{last}.total_tokens",
        ),
    )
