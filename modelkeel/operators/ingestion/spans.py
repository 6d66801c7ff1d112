"""Parse generative AI application spans and extract their payloads and attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelkeel.errors import InvalidInputError
from modelkeel.functions import json_values
from modelkeel.functions.columns import ColumnOrName
from modelkeel.functions.json_values import (
    json_string,
    key_path,
    might_contain_words,
    parse_json,
)
from modelkeel.functions.times import parse_utc
from modelkeel.operators.core.frames import with_columns_evaluated_once
from modelkeel.operators.core.guards import require_plain_names

RAW_SPAN_SCHEMA = """
    span_id string, trace_id string, parent_id string, name string, start_time string,
    end_time string, status struct<status_code: string>, attributes string,
    events array<struct<name: string, payload: string>>, written_at timestamp_ntz
"""
SPAN_KEY = ["trace_id", "span_id"]
HAS_VALID_TIMES = "start_time IS NOT NULL AND end_time IS NOT NULL"

# Maps each payload to its source event and the fallback attribute used if the event is missing.
PAYLOAD_SOURCES = {
    "input": ("function.inputs", "inputs"),
    "output": ("function.output", "output"),
    "query": ("retrieval.query", "retrieval.query"),
    "documents": ("retrieval.documents", "retrieval.documents"),
    "embeddings": ("embedding.embeddings", "embedding.embeddings"),
}


def with_utc_times(raw_spans: DataFrame) -> DataFrame:
    """Parse ``start_time`` and ``end_time`` as UTC timestamps. Invalid values become null."""
    return with_columns_evaluated_once(
        raw_spans, start_time=parse_utc("start_time"), end_time=parse_utc("end_time")
    )


def valid_spans(raw_spans: DataFrame) -> DataFrame:
    """Return spans with valid start and end times, converted to UTC. Does not deduplicate."""
    return with_utc_times(raw_spans).filter(HAS_VALID_TIMES)


def with_span_fields(spans: DataFrame, *names: str) -> DataFrame:
    """Add payloads (see `PAYLOAD_SOURCES`) and string attributes as columns of the same name.

    Also adds the variant column ``parsed_attributes`` for reading attributes of other types.
    """
    parsed = with_columns_evaluated_once(
        spans, parsed_attributes=parse_json("attributes")
    )
    fields = {
        name: _extract_payload(name) if name in PAYLOAD_SOURCES else _text(name)
        for name in names
    }
    return parsed.withColumns(fields)


def spans_of_type(spans: DataFrame, types: Sequence[str], *names: str) -> DataFrame:
    """Return spans whose ``span_type`` is in ``types``, with the `with_span_fields` columns."""
    candidates = spans.filter(might_contain_words("attributes", *types))
    return with_span_fields(candidates, "span_type", *names).filter(
        F.col("span_type").isin(*types)
    )


def distinct_spans(spans: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the span key and ``columns``, then deduplicate. Projecting first cuts shuffle size."""
    return spans.select(*SPAN_KEY, *columns).distinct()


def extract_retrieval_lookups(spans: DataFrame) -> DataFrame:
    """Return one row per ``Retrieval`` span whose parent's input identifies the index searched.

    The search parameters also come from the parent's input. Each index is identified by
    ``index_hash``, the SHA-256 of its configuration.
    """
    raw_text = F.concat_ws(" ", "attributes", "events.payload")
    inputs = with_span_fields(
        spans.filter(might_contain_words(raw_text, "index_content")), "input"
    )
    search_requests = distinct_spans(
        with_columns_evaluated_once(inputs, request=parse_json("input")),
        F.sha2(json_string("request", "$.index_content"), 256).alias("index_hash"),
        json_string("request", "$.query_type").alias("query_type"),
        json_values.json_integer("request", "$.top_k").try_cast("int").alias("top_k"),
    ).filter("index_hash IS NOT NULL")
    retrievals = with_columns_evaluated_once(
        spans_of_type(spans, ["Retrieval"], "query", "documents"),
        found=F.coalesce(json_values.json_array(parse_json("documents")), F.array()),
    )
    texts = F.transform(
        "found", lambda hit: json_string(hit, key_path("document.content"))
    )
    scores = F.transform(
        "found", lambda hit: json_values.json_number(hit, key_path("document.score"))
    )
    results = distinct_spans(
        retrievals,
        "parent_id",
        "query",
        F.array_compact(texts).alias("texts"),
        F.array_max(scores).alias("max_score"),
    )
    return join_parent(results, search_requests).select(
        *SPAN_KEY, "index_hash", "query_type", "top_k", "query", "texts", "max_score"
    )


def extract_embedding_calls(spans: DataFrame) -> DataFrame:
    """Return one row per ``Embedding`` span with its ``model``, ``texts`` and ``vectors``.

    Both arrays are empty if the payload is missing or is not a JSON array of objects.
    """
    calls = with_columns_evaluated_once(
        spans_of_type(spans, ["Embedding"], "embeddings"),
        logged=json_values.json_array(parse_json("embeddings")),
    )
    is_valid = F.forall("logged", lambda entry: json_values.is_json_object(entry))

    def extract_values(key: str) -> Column:
        values = F.transform("logged", lambda entry: json_string(entry, key_path(key)))
        return F.when(is_valid, values).otherwise(F.array())

    logged_model = F.coalesce(
        _text("embedding.response.model"), _text("embedding.model")
    )
    model = F.coalesce(logged_model, F.lit("unknown"))
    return distinct_spans(
        calls,
        model.alias("model"),
        extract_values("embedding.text").alias("texts"),
        extract_values("embedding.vector").alias("vectors"),
    )


def extract_answer_judge_inputs(spans: DataFrame) -> DataFrame:
    """Extract the judge inputs ``question``, ``answer`` and ``context`` from top-level spans.

    Spans without an answer are dropped. ``day`` is the UTC date on which the span ended.
    """
    top_level_spans = with_span_fields(
        spans.filter("parent_id IS NULL"), "input", "output"
    )
    return distinct_spans(
        with_columns_evaluated_once(
            top_level_spans, input=parse_json("input"), output=parse_json("output")
        ),
        F.col("end_time").cast("date").alias("day"),
        json_string("input", "$.question").alias("question"),
        json_string("output", "$.answer").alias("answer"),
        json_string("output", "$.context").alias("context"),
    ).filter("answer IS NOT NULL")


def extract_retrieval_judge_inputs(spans: DataFrame) -> DataFrame:
    """Build the judge inputs ``question`` and ``context`` from `extract_retrieval_lookups`."""
    return extract_retrieval_lookups(spans).select(
        *SPAN_KEY,
        F.col("index_hash").alias("index_id"),
        F.col("query").alias("question"),
        F.array_join("texts", "\n").alias("context"),
    )


def join_parent(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Inner join child spans to their ``parents``, adding the parent's non-key columns."""
    return children.join(
        parents.withColumnRenamed("span_id", "parent_id"), ["trace_id", "parent_id"]
    )


def expand_io(
    traces: DataFrame,
    input_fields: str | None = None,
    output_fields: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Flatten the JSON ``input`` and ``output`` columns of traces into one column per field.

    Schemas are given as DDL or inferred with an extra full scan. ``is_valid`` indicates whether
    both payloads are JSON objects. Invalid rows get null fields, or raise if ``strict`` is set. A
    DataFrame missing either column is not a trace table and is returned unchanged.
    """
    if not {"input", "output"} <= set(traces.columns):
        return traces
    parsed = with_columns_evaluated_once(
        traces, input=parse_json("input"), output=parse_json("output")
    )
    is_valid = json_values.is_json_object("input") & json_values.is_json_object(
        "output"
    )
    if strict and (invalid_count := parsed.filter(~is_valid).count()):
        raise InvalidInputError(
            f"{invalid_count} traces have an input or output that is no JSON object."
        )
    schemas = {
        name: (
            StructType.fromDDL(ddl)
            if ddl
            else _infer_fields(parsed.filter(is_valid), name)
        )
        for name, ddl in (("input", input_fields), ("output", output_fields))
    }
    passthrough_cols = [name for name in traces.columns if name not in schemas]
    require_plain_names(
        [
            *passthrough_cols,
            "is_valid",
            *schemas["input"].names,
            *schemas["output"].names,
        ]
    )
    validated = parsed.withColumns(
        {
            "is_valid": is_valid,
            **{name: F.when(is_valid, F.col(name)) for name in schemas},
        }
    )
    fields = [
        column for item in schemas.items() for column in json_values.json_fields(*item)
    ]
    return validated.select(*passthrough_cols, "is_valid", *fields)


def _infer_fields(df: DataFrame, column: str) -> StructType:
    merged_ddl = df.agg(F.schema_of_variant_agg(column)).first()[0]
    if not merged_ddl.startswith("OBJECT"):
        return StructType()
    return StructType.fromDDL(
        merged_ddl.replace("OBJECT<", "STRUCT<").replace(": VOID", ": STRING")
    )


def _text(attribute: str) -> Column:
    return json_string("parsed_attributes", key_path(attribute))


def _extract_payload(name: str) -> Column:
    event_name, attribute = PAYLOAD_SOURCES[name]
    position = F.expr(f"int(array_position(events.name, '{event_name}'))")
    return F.when(position > 0, F.try_element_at("events.payload", position)).otherwise(
        _text(attribute)
    )
