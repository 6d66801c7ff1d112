"""Jobs that score tables against model endpoints and post-process the results."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.answers import Cleaning, clean_reply
from modelkeel.functions.columns import alias_sql_exprs, lookup, alias_columns
from modelkeel.functions.json_values import json_literal
from modelkeel.functions.numbers import finite
from modelkeel.operators.core.frames import run_concurrently
from modelkeel.operators.core.guards import (
    count_matching,
    require_columns,
    require_success_ratio,
)
from modelkeel.operators.scoring import images, requests, results
from modelkeel.operators.scoring.endpoint import NO_REPLY, Endpoint, send_requests
from modelkeel.operators.scoring.results import FAILED, is_successful
from modelkeel.sources.filesystem import Folder
from modelkeel.sources.journal import run_with_journal
from modelkeel.sources.tables import write_jsonl
from modelkeel.workspace import pin


@dataclass(frozen=True)
class FailurePolicy:
    """Policy for handling blocked and failed requests.

    They get ``fallback`` as their prediction, or are dropped if ``drop`` is set. The job fails if
    the fraction of requests the endpoint answered, including blocked ones, is below ``min_success``.
    """

    fallback: str = ""
    drop: bool = False
    min_success: float = 0.0


@dataclass(frozen=True)
class ResultLayout:
    """Output layout for scoring results.

    Records include the request and timings unless ``keyed`` is set (see `results.to_batch_output`).
    Failures are written to ``errors`` if ``apart`` is set, and to ``results`` otherwise.
    ``metadata`` lists input columns, such as a label, that are copied to each record but not sent.
    """

    keyed: bool = False
    apart: bool = True
    metadata: Sequence[str] = ()


def batch_score(
    df: DataFrame,
    output: str,
    endpoint: Endpoint,
    extra_fields: Mapping[str, Any] | None = None,
    layout: ResultLayout = ResultLayout(),
    retry_failed: bool = False,
) -> DataFrame:
    """Send every row to an endpoint, and write JSON lines to ``results`` and ``errors``.

    Each row needs a unique ``custom_id``. Its other columns, or the fields of a ``body`` struct,
    form the request. Results are checkpointed in ``journal``, so a restart sends only rows that
    the endpoint never answered, plus all failed rows if ``retry_failed`` is set.
    """
    passthrough_cols = ["custom_id", *layout.metadata]
    require_columns(df, passthrough_cols, "the table to score")
    if dict(df.dtypes).get("body", "").startswith("struct"):
        df = df.select(*passthrough_cols, "body.*")
    body = requests.request_body(df, df.drop(*passthrough_cols).columns, extra_fields)
    request_id = F.col("custom_id").cast("string")
    requests_df = df.select(request_id, *layout.metadata, body.alias("request"))
    send = partial(send_requests, endpoint=endpoint)
    has_failed = F.col("status") != "success"
    should_retry = has_failed if retry_failed else _is_transport_error()
    results_df = run_with_journal(
        requests_df, send, f"{output}/journal", should_retry, endpoint.tasks
    )
    route_to_errors = has_failed & layout.apart

    def write_results(subset_df: DataFrame, folder: str) -> None:
        output_df = (
            results.to_batch_output(subset_df, layout.metadata)
            if layout.keyed
            else subset_df
        )
        write_jsonl(output_df, f"{output}/{folder}")

    run_concurrently(
        df.sparkSession,
        partial(write_results, results_df.filter(~route_to_errors), "results"),
        partial(write_results, results_df.filter(route_to_errors), "errors"),
    )
    return results_df


def format_outputs(
    raw_df: DataFrame,
    output: str,
    passthrough_cols: Sequence[str],
    policy: FailurePolicy = FailurePolicy(),
) -> DataFrame:
    """Parse raw results and write ``predictions`` and ``timings``, both with ``passthrough_cols``.

    Raw results are partitioned into ``requests/outcome=...``, and counts go to ``summary.json``.
    """
    parsed_df = results.with_outcome(
        raw_df, "prompt_tokens", "completion_tokens", fallback=policy.fallback
    )
    metrics = {
        "input_tokens": F.col("prompt_tokens"),
        "output_tokens": F.col("completion_tokens"),
        "time_taken_ms": F.expr("(end_s - start_s) * 1000"),
    }
    parsed_df = pin(
        parsed_df.withColumns(
            {name: F.when(is_successful(), expr) for name, expr in metrics.items()}
        )
    )
    answered_count, total_count = count_matching(parsed_df, F.col("outcome") != FAILED)
    success_ratio = require_success_ratio(
        answered_count, total_count, policy.min_success, "requests"
    )
    output_df = parsed_df.filter(is_successful()) if policy.drop else parsed_df
    requests_df = parsed_df.select(*passthrough_cols, "request", "response", "outcome")
    timings_df = output_df.select(*passthrough_cols, "start_s", "end_s", *metrics)
    run_concurrently(
        raw_df.sparkSession,
        partial(write_jsonl, requests_df, f"{output}/requests", ["outcome"]),
        partial(
            write_jsonl,
            output_df.select(*passthrough_cols, "prediction"),
            f"{output}/predictions",
        ),
        partial(write_jsonl, timings_df, f"{output}/timings"),
    )
    summary = {
        "requests": total_count,
        "failed": total_count - answered_count,
        "success_ratio": success_ratio,
    }
    Folder(raw_df.sparkSession, output).write_json("summary.json", summary)
    return output_df


def run_benchmark(
    cases: DataFrame,
    output: str,
    endpoint: Endpoint,
    key_col: str,
    request_format: str = "chat",
    extra_fields: Mapping[str, Any] | None = None,
    policy: FailurePolicy = FailurePolicy(),
    extra_request_cols: Sequence[str] = (),
) -> DataFrame:
    """Score benchmark cases that have ``messages`` or a ``prompt``, and a ``ground_truth``.

    Writes ``payloads`` and ``ground_truth`` in addition to the files from `format_outputs`. Every
    record includes ``key_col``, so the files can be joined regardless of row order or duplicate
    prompts. ``extra_request_cols`` lists additional columns to include in each request.
    """
    content_col = "messages" if request_format == "chat" else "prompt"
    require_columns(cases, [key_col, content_col, "ground_truth"], "the benchmark")
    body = requests.request_body(
        cases, [content_col, *extra_request_cols], extra_fields
    )
    requests_df = cases.withColumns(
        {"custom_id": F.col(key_col).cast("string"), "request": body}
    )
    requests.require_request_shape(requests_df, request_format)
    payloads = requests_df.select("custom_id", F.parse_json("request").alias("body"))
    write_jsonl(payloads, f"{output}/payloads")
    send = partial(send_requests, endpoint=endpoint)
    journal_path = f"{output}/journal"
    raw_df = run_with_journal(
        requests_df.drop("messages"),
        send,
        journal_path,
        _is_transport_error(),
        endpoint.tasks,
    )
    formatted_df = format_outputs(raw_df, output, [key_col], policy)
    write_jsonl(formatted_df.select(key_col, "ground_truth"), f"{output}/ground_truth")
    return formatted_df


def clean_predictions(
    predictions: DataFrame,
    output: str,
    steps: Cleaning,
    prompt_col: str | None = None,
    label_map: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Clean the ``prediction`` column, apply ``label_map`` if given, and write the result.

    If ``prompt_col`` is given, any echoed prompt is removed first. An array of sampled responses is
    expanded into ``prediction_1``, ``prediction_2`` and so on, up to the maximum array length.
    """
    require_columns(
        predictions, filter(None, ["prediction", prompt_col]), "the predictions"
    )
    responses = {"prediction": F.col("prediction")}
    if dict(predictions.dtypes)["prediction"].startswith("array"):
        max_responses = (
            predictions.agg(F.max(F.array_size("prediction"))).first()[0] or 1
        )
        responses = {
            f"prediction_{i + 1}": F.get("prediction", i) for i in range(max_responses)
        }
    cleaned_exprs = {
        name: clean_reply(response, steps, prompt_col)
        for name, response in responses.items()
    }
    if label_map:
        cleaned_exprs = {
            name: lookup(text, label_map) for name, text in cleaned_exprs.items()
        }
    cleaned_df = predictions.select(
        *predictions.drop("prediction").columns, *alias_columns(cleaned_exprs)
    )
    write_jsonl(cleaned_df, output)
    return cleaned_df


def write_leaderboard(
    graded_df: DataFrame, output: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Rank models within each ``dataset`` by accuracy, computed from ``is_correct``.

    Writes one JSON record per run, with quality, timing and ``parameters`` under step.name keys.
    """
    latency_ms = F.when(is_successful(), finite(F.expr("(end_s - start_s) * 1000")))
    run_metrics = graded_df.groupBy("dataset", "model").agg(
        *alias_sql_exprs(results="count(*)", correct="count_if(is_correct)"),
        F.expr("count_if(is_correct) / count(*) AS accuracy"),
        F.avg(latency_ms).alias("avg_latency_ms"),
    )
    rank_window = Window.partitionBy("dataset").orderBy(F.desc("accuracy"))
    leaderboard = pin(run_metrics.withColumn("place", F.rank().over(rank_window)))
    output_fields = {
        "run.dataset": "dataset",
        "run.model": "model",
        **{
            f"quality.{name}": name
            for name in ("results", "correct", "accuracy", "place")
        },
        "timing.avg_latency_ms": "avg_latency_ms",
        **{name: json_literal(value) for name, value in (parameters or {}).items()},
    }
    write_jsonl(leaderboard.select(alias_columns(output_fields)), output)
    return leaderboard


def write_embedding_requests(
    texts: DataFrame, output: str, order: str, text_col: str, batch_size: int
) -> DataFrame:
    """Batch consecutive texts into embedding requests and write them as `batch_score` input."""
    batches = pin(requests.pack_batches(texts, order, text_col, batch_size))
    requests_df = batches.selectExpr(
        "string(batch_no) AS custom_id", "struct(inputs AS input) AS body"
    )
    write_jsonl(requests_df, output)
    return batches


def write_unbatched_embeddings(raw_df: DataFrame, output: str) -> DataFrame:
    """Write one line per embedded text: ``custom_id``, ``position``, and a response or an error."""
    embeddings = results.unbatch_embeddings(raw_df)
    output_df = embeddings.selectExpr(
        "custom_id",
        "position",
        "if(outcome = 'success', struct(input_text AS input, embedding), NULL) AS response",
        "if(outcome = 'success', NULL, struct(input_text AS input, outcome AS code)) AS error",
    )
    write_jsonl(output_df, output)
    return embeddings


def inline_images(
    vision_requests: DataFrame, files: DataFrame, output: str, key_col: str
) -> DataFrame:
    """Write the requests with their image files inlined, and return how each image was resolved."""
    resolved_df = pin(images.resolve_images(vision_requests, files, key_col))
    write_jsonl(
        images.with_images_inlined(vision_requests, resolved_df, key_col), output
    )
    return resolved_df


def _is_transport_error() -> Column:
    """Return whether a stored result is a client-reported timeout or connection error."""
    return F.col("error").startswith(NO_REPLY)
