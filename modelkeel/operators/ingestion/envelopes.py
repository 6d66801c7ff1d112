"""Operators for collector envelopes, each holding a batch of model inputs or outputs as JSON.

These operators support both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelkeel.functions.json_values import (
    is_json_object,
    json_array,
    json_fields,
    parse_json,
)
from modelkeel.functions.text import decode_utf8
from modelkeel.operators.core.frames import with_columns_evaluated_once
from modelkeel.operators.core.guards import require_columns, require_plain_names

ENVELOPE_SCHEMA = """
    id string, log_type string, source string, event_time timestamp_ntz, written_at timestamp_ntz,
    correlationid string, modelversion string, data string, dataref string
"""
MODEL_INPUTS = "model_inputs"
MODEL_OUTPUTS = "model_outputs"


def join_payloads(envelopes: DataFrame, files: DataFrame) -> DataFrame:
    """Fill null ``data`` with the ``content`` of the file whose ``path`` matches ``dataref``.

    Envelopes without a payload are dropped. Envelopes with inline data bypass the join.
    """
    contents = files.select(F.col("path").alias("dataref"), "content")
    external_payloads = envelopes.filter("data IS NULL").join(contents, "dataref")
    resolved = external_payloads.withColumn("data", decode_utf8("content")).drop(
        "content"
    )
    return envelopes.filter("data IS NOT NULL").unionByName(resolved)


def flatten_payloads(
    envelopes: DataFrame, schema_ddl: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode ``data`` into one row per element, with a column for each field in ``schema_ddl``.

    Each row's ``correlationid`` is the envelope's, suffixed with the element's 0-based position. It
    is the join key between inputs and outputs. Payloads that are not JSON arrays of objects produce
    no rows.
    """
    schema = StructType.fromDDL(schema_ddl)
    require_plain_names(["envelope_id", *keep, "correlationid", *schema.names])
    elements = (
        with_columns_evaluated_once(envelopes, elements=json_array(parse_json("data")))
        .filter(F.forall("elements", lambda element: is_json_object(element)))
        .select(
            "id",
            *keep,
            "correlationid",
            F.posexplode("elements").alias("_place", "_element"),
        )
    )
    return elements.select(
        F.col("id").alias("envelope_id"),
        *keep,
        F.concat_ws("_", "correlationid", "_place").alias("correlationid"),
        *json_fields("_element", schema),
    )


def join_on_key(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Inner join inputs to outputs or labels. Join keys with the same name become one column."""
    require_columns(left, [left_key], "the left table")
    require_columns(right, [right_key], "the right table")
    join_condition = (
        left_key if left_key == right_key else left[left_key] == right[right_key]
    )
    joined = left.join(right, join_condition)
    require_plain_names(joined.columns)
    return joined
