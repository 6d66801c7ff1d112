"""Token usage metrics from endpoint call logs or application trace spans."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs, fill_null
from modelkeel.functions.json_values import json_integer, json_string, key_path
from modelkeel.operators.ingestion.spans import distinct_spans, spans_of_type

AGGREGATE = "Aggregate"
"""The label for a rollup row that aggregates all values of a dimension."""

CALL_COLUMNS = (
    "node_id",
    "response_id",
    "status_code",
    "prompt_tokens",
    "completion_tokens",
)

IS_USABLE_CALL = """node_id IS NOT NULL AND status_code IS NOT NULL AND (status_code != 200
    OR response_id IS NOT NULL AND prompt_tokens IS NOT NULL AND completion_tokens IS NOT NULL)"""
"""A valid call has a node ID and status code, plus a response ID and token counts if successful."""

# Span attributes that tracing libraries use for model calls, in order of precedence.
TOKEN_ATTRIBUTES = {
    "prompt_tokens": (
        "embedding.usage.prompt_tokens",
        "llm.token_count.prompt",
        "llm.usage.prompt_tokens",
        "embedding.token_count.prompt",
    ),
    "completion_tokens": ("llm.token_count.completion", "llm.usage.completion_tokens"),
    "total_tokens": (
        "embedding.usage.total_tokens",
        "llm.token_count.total",
        "embedding.token_count.total",
        "llm.usage.total_tokens",
    ),
}
MODEL_ATTRIBUTES = (
    "llm.response.model",
    "embedding.response.model",
    "llm.model",
    "embedding.model",
)


def call_totals() -> list[Column]:
    """Build aggregates for total, successful and throttled calls, and successful calls' tokens."""
    return alias_sql_exprs(
        calls="count(*)",
        calls_200="count_if(status_code = 200)",
        calls_429="count_if(status_code = 429)",
        prompt_tokens="zeroifnull(sum(if(status_code = 200, prompt_tokens, 0)))",
        completion_tokens="zeroifnull(sum(if(status_code = 200, completion_tokens, 0)))",
    )


def node_totals(calls: DataFrame, group_col: str) -> DataFrame:
    """Compute `call_totals` and truncation metrics per node and ``group_col`` value.

    Invalid calls are grouped under a null node ID. When a response is truncated at its length
    limit, the call's prompt and completion tokens count as wasted.
    """
    is_truncated = (
        "finish_reason = 'length'" if "finish_reason" in calls.columns else "false"
    )
    node_id = F.expr(f"if({IS_USABLE_CALL}, node_id, NULL) AS node_id")
    return calls.groupBy(
        node_id, fill_null(F.col(group_col).cast("string"), "").alias("group_pivot")
    ).agg(
        *call_totals(),
        *alias_sql_exprs(
            truncated_calls=f"count_if(status_code = 200 AND {is_truncated})",
            wasted_tokens=f"""sum(if(status_code = 200 AND {is_truncated},
                bigint(prompt_tokens) + completion_tokens, 0))""",
        ),
    )


def token_statistics(totals: DataFrame) -> DataFrame:
    """Compute sums, means and percentages of valid calls in `node_totals`, with node subtotals."""
    rollup_df = (
        totals.filter("node_id IS NOT NULL")
        .groupingSets(
            [["node_id", "group_pivot"], ["node_id"]], "node_id", "group_pivot"
        )
        .agg(*(F.sum(name).alias(name) for name in totals.columns[2:]))
    )
    return rollup_df.selectExpr(
        "node_id",
        f"coalesce(group_pivot, '{AGGREGATE}') AS group_pivot",
        "calls",
        "calls_200",
        "calls_429",
        "100 * calls_200 / calls AS pct_200",
        "100 * calls_429 / calls AS pct_429",
        "prompt_tokens AS sum_prompt_tokens",
        "completion_tokens AS sum_completion_tokens",
        "prompt_tokens + completion_tokens AS sum_total_tokens",
        "try_divide(prompt_tokens, calls_200) AS avg_prompt_tokens",
        "try_divide(completion_tokens, calls_200) AS avg_completion_tokens",
        "try_divide(prompt_tokens + completion_tokens, calls_200) AS avg_total_tokens",
        "truncated_calls",
        "try_divide(100 * truncated_calls, calls_200) AS pct_truncated",
        "wasted_tokens",
    )


def model_calls(spans: DataFrame) -> DataFrame:
    """Return deduplicated ``LLM`` and ``Embedding`` spans with their model and token counts."""
    model_spans_df = spans_of_type(spans, ["LLM", "Embedding"])
    token_cols = [
        _first_attribute(keys, json_integer, 0).alias(name)
        for name, keys in TOKEN_ATTRIBUTES.items()
    ]
    model_col = _first_attribute(MODEL_ATTRIBUTES, json_string, "unknown").alias(
        "model"
    )
    return distinct_spans(model_spans_df, "parent_id", model_col, *token_cols)


def model_call_statistics(calls: DataFrame) -> DataFrame:
    """Compute total and average token counts from `model_calls`, per model and overall."""
    metric_exprs = [
        "requests",
        *TOKEN_ATTRIBUTES,
        *(f"{name} / requests AS avg_{name}" for name in TOKEN_ATTRIBUTES),
    ]
    rollup_df = calls.rollup("model").agg(
        F.count("*").alias("requests"),
        *(F.sum(name).alias(name) for name in TOKEN_ATTRIBUTES),
    )
    return rollup_df.selectExpr(
        "if(model IS NULL, 'total', 'model') AS scope",
        "coalesce(model, '') AS model",
        *metric_exprs,
    )


def _first_attribute(
    keys: Sequence[str], extract_value: Callable[[str, str], Column], default: int | str
) -> Column:
    return F.coalesce(
        *(extract_value("parsed_attributes", key_path(key)) for key in keys),
        F.lit(default),
    )
