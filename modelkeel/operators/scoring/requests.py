"""Operators to build, parse and transform JSON request bodies in a ``request`` column."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import collect_in_order, alias_sql_exprs, fill_null
from modelkeel.functions.json_values import (
    json_array,
    json_integer,
    json_literal,
    json_object,
    json_string,
    parse_json,
)
from modelkeel.functions.text import word_count
from modelkeel.operators.core.frames import with_columns_evaluated_once
from modelkeel.operators.core.guards import count_matching
from modelkeel.operators.core.ordering import with_position

# Request fields that endpoints reject unless they are integers.
INTEGER_FIELDS = (
    "max_tokens",
    "n",
    "logprobs",
    "best_of",
    "n_epochs",
    "batch_size",
    "classification_n_classes",
)
# Request fields that contain user content.
USER_CONTENT_FIELDS = ("input", "messages", "prompt", "transcript")

DEFAULT_MAX_TOKENS = 10


def request_body(
    df: DataFrame, fields: Sequence[str], extra_fields: Mapping[str, Any] | None = None
) -> Column:
    """Serialize a row's non-null ``fields`` to JSON. ``extra_fields`` adds or overrides fields."""
    extra_fields = extra_fields or {}
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    field_cols = [
        (
            F.col(name).cast("bigint").alias(name)
            if name in float_cols & {*INTEGER_FIELDS}
            else name
        )
        for name in fields
        if name not in extra_fields
    ]
    literal_cols = [
        json_literal(value).alias(name) for name, value in extra_fields.items()
    ]
    return F.to_json(F.struct(*field_cols, *literal_cols), {"ignoreNullFields": "true"})


def require_request_shape(requests: DataFrame, shape: str) -> None:
    """Raise unless every request matches ``shape``: ``completion``, ``chat`` or ``embedding``."""

    def is_valid_message(item: Column) -> Column:
        has_text = json_string(item, "$.content").isNotNull()
        has_parts = json_array(item, "$.content").isNotNull()
        return json_string(item, "$.role").isNotNull() & (has_text | has_parts)

    def is_nonempty_array_of(
        path: str, predicate: Callable[[Column], Column]
    ) -> Column:
        return (F.size(json_array("body", path)) > 0) & F.forall(
            json_array("body", path), predicate
        )

    checks = {
        "completion": lambda: json_string("body", "$.prompt").isNotNull(),
        "chat": lambda: is_nonempty_array_of("$.messages", is_valid_message),
        "embedding": lambda: is_nonempty_array_of(
            "$.input", lambda item: json_string(item).isNotNull()
        ),
    }
    if shape not in checks:
        raise InvalidInputError(
            f"The request shape must be one of {', '.join(checks)}."
        )
    parsed = with_columns_evaluated_once(requests, body=parse_json("request"))
    valid_count, total = count_matching(parsed, checks[shape]())
    if valid_count < total:
        raise InvalidInputError(
            f"{total - valid_count} of {total} requests lack the {shape} shape."
        )


def with_prompt(requests: DataFrame) -> DataFrame:
    """Add each request's ``prompt``, falling back to its space-joined message texts, then ""."""
    parsed = with_columns_evaluated_once(requests, _body=parse_json("request"))
    return with_columns_evaluated_once(parsed, prompt=_extract_prompt("_body")).drop(
        "_body"
    )


def estimate_token_budget(
    requests: DataFrame,
    by: Sequence[str],
    is_embedding: Column,
    count_tokens: Callable[[Column], Column] = word_count,
) -> DataFrame:
    """Return prompt length statistics and the estimated token quota for each group.

    A request reserves its prompt tokens plus ``max_tokens``; an embedding request reserves only its
    input tokens.
    """
    inputs = F.transform(json_array("body", "$.input"), lambda item: json_string(item))
    text = F.when(is_embedding, F.array_join(inputs, " ")).otherwise(
        _extract_prompt("body")
    )
    max_tokens = fill_null(json_integer("body", "$.max_tokens"), DEFAULT_MAX_TOKENS)
    token_counts = with_columns_evaluated_once(
        requests, body=parse_json("request")
    ).select(
        *by,
        count_tokens(fill_null(text, "")).cast("bigint").alias("length"),
        F.when(is_embedding, 0).otherwise(max_tokens).alias("reserve"),
    )
    return token_counts.groupBy(*by).agg(
        *alias_sql_exprs(
            requests="count(*)",
            min_length="min(length)",
            max_length="max(length)",
            avg_length="avg(length)",
            prompt_tokens="sum(length)",
            total_cost="sum(length + reserve)",
        )
    )


def pack_batches(
    df: DataFrame, order: str, text_col: str, batch_size: int
) -> DataFrame:
    """Group consecutive texts into batches, returning ``(batch_no, batch_size, ids, inputs)``."""
    if batch_size < 1:
        raise InvalidInputError("A batch must hold at least one text.")
    return (
        with_position(df.select(order, text_col), [], [order])
        .groupBy(F.expr(f"position DIV {batch_size} AS batch_no"))
        .agg(collect_in_order(F.struct(order, text_col), "position").alias("members"))
        .select(
            "batch_no",
            F.size("members").alias("batch_size"),
            F.col("members")[order].alias("ids"),
            F.col("members")[text_col].alias("inputs"),
        )
    )


def redact(
    requests: DataFrame, fields: Sequence[str] = USER_CONTENT_FIELDS
) -> DataFrame:
    """Replace ``request`` with ``redacted_request``, and list the redacted and retained fields.

    A request that is not a JSON object cannot be checked for user content, so it becomes null.
    """
    placeholder = json_literal("REDACTED")
    redacted = F.transform_values(
        "body",
        lambda key, value: F.when(key.isin(*fields), placeholder).otherwise(value),
    )
    keys = F.sort_array(F.coalesce(F.map_keys("body"), F.array()))
    parsed = with_columns_evaluated_once(
        requests, body=json_object(parse_json("request"))
    )
    return parsed.withColumns(
        {
            "redacted_request": F.to_json(redacted),
            "redacted_fields": F.filter(keys, lambda key: key.isin(*fields)),
            "kept_fields": F.filter(keys, lambda key: ~key.isin(*fields)),
        }
    ).drop("request", "body")


def _extract_prompt(body: str) -> Column:
    contents = F.transform(
        json_array(body, "$.messages"), lambda m: json_string(m, "$.content")
    )
    return F.coalesce(
        json_string(body, "$.prompt"), F.array_join(contents, " "), F.lit("")
    )
