"""Jobs that ingest raw logs into Parquet tables for monitoring."""

import logging
from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError, NoDataError
from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.functions.times import TimeWindow
from modelkeel.operators.core.frames import (
    run_concurrently,
    create_literal_table,
    stringify_nested,
)
from modelkeel.operators.core.guards import guard_row_loss, require_rows
from modelkeel.operators.core.point_in_time import FeatureSet, point_in_time_join
from modelkeel.operators.ingestion import envelopes, spans
from modelkeel.operators.ingestion.span_trees import (
    SHAPE_COLUMNS,
    build_trees,
    link_spans,
    measure_trees,
    select_roots,
)
from modelkeel.sources.filesystem import Folder
from modelkeel.sources.logs import fetch_payloads, read_log_window
from modelkeel.sources.tables import Schema, read_table, store
from modelkeel.workspace import pin, materialize_as_parquet

logger = logging.getLogger(__name__)

# A root span that ends inside a window may have child spans that end slightly outside it.
TRACE_MARGIN_BEFORE = timedelta(minutes=5)
TRACE_MARGIN_AFTER = timedelta(minutes=2)

OBSERVATION_FORMATS = ("parquet", "csv", "csv-lines", "delta")

_SPAN_NODE_COLUMNS = ("name", "span_type", "start_time", "end_time")
_IS_COMPLETE = "input IS NOT NULL AND output IS NOT NULL"


def ingest_inference_logs(
    spark: SparkSession,
    logs: str,
    output: str,
    window: TimeWindow,
    payload_schema: str,
    payload_root: str | None = None,
    log_type: str = envelopes.MODEL_INPUTS,
) -> DataFrame:
    """Flatten the window's hourly log partitions into a table using ``payload_schema`` (DDL).

    Externally stored payloads are read from ``payload_root``. Nested fields are serialized as JSON.
    """
    raw_logs = read_log_window(spark, logs, window, envelopes.ENVELOPE_SCHEMA)
    payloads = fetch_payloads(
        raw_logs.filter(F.col("log_type") == log_type), payload_root
    )
    return store(
        stringify_nested(envelopes.flatten_payloads(payloads, payload_schema)), output
    )


def join_tables(
    left: DataFrame,
    right: DataFrame,
    output: str,
    left_key: str,
    right_key: str | None = None,
) -> DataFrame:
    """Join model inputs to outputs or labels. An empty join fails without modifying ``output``."""
    joined = pin(envelopes.join_on_key(left, right, left_key, right_key or left_key))
    return store(require_rows(joined, "the join of the two tables"), output)


def read_raw_spans(
    spark: SparkSession, logs: str, log_window: TimeWindow | None = None
) -> DataFrame:
    """Recursively read spans from the JSON Lines files under ``logs``; fail if there are none.

    If ``log_window`` is set, ``logs`` must be partitioned by hour, and only that window is read.
    """
    if log_window:
        return read_log_window(spark, logs, log_window, spans.RAW_SPAN_SCHEMA)
    raw_spans = spark.read.json(
        logs, schema=spans.RAW_SPAN_SCHEMA, recursiveFileLookup=True
    )
    return require_rows(raw_spans, logs)


def ingest_spans(
    spark: SparkSession,
    logs: str,
    output: str,
    window: TimeWindow,
    max_delay: timedelta | None = None,
) -> DataFrame:
    """Parse the JSON Lines spans that end in the window into a typed table, including late data.

    If ``max_delay`` is set, only hourly partitions within that margin of the window are read.
    Spans with invalid timestamps are dropped; if there are too many, the job fails without
    modifying ``output``.
    """
    log_window = None if max_delay is None else window.widened(max_delay, max_delay)
    utc_spans = spans.with_utc_times(read_raw_spans(spark, logs, log_window))
    is_valid = F.expr(spans.HAS_VALID_TIMES)
    # Parse the files once. Spans outside the window keep only is_valid, for the row loss check.
    span_struct = F.when(is_valid & window.contains("end_time"), F.struct("*"))
    staged = materialize_as_parquet(
        utc_spans.select(is_valid.alias("is_valid"), span_struct.alias("span"))
    )
    valid_df = guard_row_loss(staged, F.col("is_valid"), "have invalid times")
    in_window = valid_df.filter("span IS NOT NULL").select("span.*")
    spans_df = spans.with_span_fields(
        in_window, "span_type", "framework", "input", "output"
    ).select(
        *spans.SPAN_KEY,
        "parent_id",
        "name",
        "span_type",
        "framework",
        F.col("status.status_code").alias("status"),
        "start_time",
        "end_time",
        "input",
        "output",
        "attributes",
        "events",
    )
    return store(stringify_nested(spans_df), output)


def assemble_traces(
    raw_spans: DataFrame, output: str, window: TimeWindow, with_trees: bool = True
) -> DataFrame:
    """Write one row per span tree whose root ends in the window and has an input and an output.

    If missing parent spans split a trace into several trees, each gets the trace ID with its root
    rank appended. The job fails if too many roots lack an input or output.

    ``with_trees`` adds each tree's structure, which must fit in one row. Without it, a trace may
    have any number of spans.
    """
    deduped = _get_spans_near_window(raw_spans, window)
    trace_key = ["trace_id"]
    trees = (
        build_trees(deduped, trace_key, _SPAN_NODE_COLUMNS)
        if with_trees
        else measure_trees(deduped, trace_key)
    )
    roots = pin(trees.filter(window.contains("end_time")))
    complete_roots = guard_row_loss(
        roots, F.expr(_IS_COMPLETE), "are roots without input or output"
    )
    return store(_root_spans_to_traces(complete_roots), output)


def ingest_trace_window(
    spark: SparkSession,
    logs: str,
    output: str,
    window: TimeWindow,
    with_trees: bool = True,
) -> DataFrame:
    """Ingest one scheduled window into the ``spans`` and ``traces`` tables under ``output``.

    Only the hourly partitions of the window and its margins are read, so cost is independent of
    archive size, but spans written outside that range are missed. Each window has its own output
    partition, which a rerun overwrites. Returns the window's spans with their ``root_span_id``
    (null if the parent links form a cycle); ``is_trace`` flags roots with an input and an output.

    ``with_trees`` adds each tree's structure to ``traces``, as in `assemble_traces`. Disabling it
    leaves ``spans`` unchanged and allows any number of spans per trace.
    """
    try:
        raw_spans = read_raw_spans(
            spark, logs, window.widened(TRACE_MARGIN_BEFORE, TRACE_MARGIN_AFTER)
        )
    except NoDataError as error:
        logger.warning("%s", error)
        raw_spans = create_literal_table(spark, [], spans.RAW_SPAN_SCHEMA)
    deduped = _get_spans_near_window(raw_spans, window)
    trace_key = ["trace_id"]
    if with_trees:
        trees = pin(build_trees(deduped, trace_key, _SPAN_NODE_COLUMNS))
        root_lookup = trees.selectExpr(
            *trace_key, "span_id AS root_id", "explode(span_order) AS span_id"
        )
        linked = deduped.join(root_lookup, spans.SPAN_KEY, "left")
    else:
        linked = pin(link_spans(deduped, trace_key))
        trees = select_roots(linked)
    in_window = linked.filter(window.contains("end_time"))
    spans_df = in_window.selectExpr(*deduped.columns, "root_id AS root_span_id")
    is_trace = f"root_span_id <=> span_id AND {_IS_COMPLETE}"
    spans_df = spans_df.select(
        "*", *alias_sql_exprs(day="date(end_time)", is_trace=is_trace)
    )
    traces = _root_spans_to_traces(
        trees.filter(window.contains("end_time")).filter(_IS_COMPLETE)
    )
    partition = f"window={window.start:%Y%m%dT%H%M%S}"
    stored_spans, _ = run_concurrently(
        spark,
        partial(store, spans_df, f"{output}/spans/{partition}"),
        partial(store, traces, f"{output}/traces/{partition}"),
    )
    return stored_spans


def read_observations(
    spark: SparkSession, path: str, file_format: str, schema: Schema | None = None
) -> DataFrame:
    """Read the observations for a training table in one of the `OBSERVATION_FORMATS`."""
    if file_format not in OBSERVATION_FORMATS:
        raise InvalidInputError(
            f"Observations must be one of {', '.join(OBSERVATION_FORMATS)}."
        )
    return read_table(spark, path, file_format, schema, on_empty="warn")


def build_training_table(
    observations: DataFrame,
    feature_sets: Mapping[str, FeatureSet],
    output: str,
    keys: Sequence[str],
    time: str,
) -> DataFrame:
    """Write observations with their point-in-time features to ``table``.

    The features are also listed in ``features.json`` so that serving can fetch the same ones.
    """
    train_df = store(
        point_in_time_join(observations, feature_sets, keys, time), f"{output}/table"
    )
    features = [
        {"feature_set": name, "feature": column, "max_age": feature_set.max_age}
        for name, feature_set in feature_sets.items()
        for column in feature_set.columns
    ]
    manifest = {"keys": list(keys), "time": time, "features": features}
    Folder(observations.sparkSession, output).write_json("features.json", manifest)
    return train_df


def _get_spans_near_window(raw_spans: DataFrame, window: TimeWindow) -> DataFrame:
    """Deduplicate and pin the spans with valid timestamps that end in the window or its margins."""
    padded_window = window.widened(TRACE_MARGIN_BEFORE, TRACE_MARGIN_AFTER)
    in_range = spans.valid_spans(raw_spans).filter(padded_window.contains("end_time"))
    span_fields = ["user_id", "session_id", "input", "output"]
    enriched = spans.with_span_fields(in_range, "span_type", *span_fields)
    return pin(
        spans.distinct_spans(enriched, "parent_id", *_SPAN_NODE_COLUMNS, *span_fields)
    )


def _root_spans_to_traces(roots: DataFrame) -> DataFrame:
    return roots.selectExpr(
        "if(roots > 1, concat_ws('_', trace_id, root_rank), trace_id) AS trace_id",
        "span_id AS root_span_id",
        "user_id",
        "session_id",
        "start_time",
        "end_time",
        "input",
        "output",
        "span_count",
        *(name for name in SHAPE_COLUMNS if name in roots.columns),
    )
