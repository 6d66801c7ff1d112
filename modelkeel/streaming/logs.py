"""Streaming jobs for collector envelopes. External payloads are read from ``payload_root``."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from modelkeel.functions.times import milliseconds_between, time_bucket
from modelkeel.operators.ingestion.envelopes import flatten_payloads
from modelkeel.sources.logs import fetch_payloads
from modelkeel.streaming.connectors import StreamOutput
from modelkeel.streaming.lateness import LatenessPolicy

_WAITS_PER_SLOT = 3


def start_flattening(
    envelopes: DataFrame,
    output: StreamOutput,
    fields: str,
    payload_root: str | None = None,
) -> StreamingQuery:
    """Append one row per payload element to ``elements``, including those of late envelopes."""
    resolved_df = fetch_payloads(envelopes, payload_root)
    return output.append(
        flatten_payloads(resolved_df, fields, ["log_type", "event_time"]), "elements"
    )


def start_joining(
    inputs: DataFrame,
    outputs: DataFrame,
    output: StreamOutput,
    input_fields: str,
    output_fields: str,
    payload_root: str | None = None,
    max_latency: timedelta = timedelta(minutes=10),
    lateness: LatenessPolicy = LatenessPolicy(),
    lanes: int = 2,
) -> StreamingQuery:
    """Join input elements to outputs that follow within ``max_latency`` and append to ``joined``.

    Redelivered envelopes are deduplicated. The time bound lets Spark evict unmatched elements from
    state.

    To reduce skew, each side is salted into ``lanes`` buckets and replicated for every salt of the
    other side. This spreads a hot id over ``lanes`` squared join keys, at the cost of ``lanes``
    times the state. Like the number of state partitions, ``lanes`` is fixed by a query's first run.
    """

    def prepare_elements(envelopes: DataFrame, fields: str) -> DataFrame:
        on_time_df = lateness.on_time(
            envelopes.filter("correlationid IS NOT NULL"), "event_time"
        )
        resolved_df = fetch_payloads(on_time_df, payload_root)
        flat_df = flatten_payloads(resolved_df, fields, ["event_time", "event_instant"])
        return flat_df.dropDuplicates(["envelope_id", "correlationid", "event_instant"])

    input_time = F.col("i.event_instant")
    output_time = F.col("o.event_instant")
    is_match = F.expr("i.correlationid = o.correlationid") & output_time.between(
        input_time, input_time + max_latency
    )
    # Replicate each input to every time bucket its outputs can fall in, so an id reused all day is
    # spread across buckets and only compared with rows that are close in time.
    instant = F.col("event_instant")
    width = max_latency * _WAITS_PER_SLOT + timedelta(seconds=1)
    time_buckets = F.sequence(
        time_bucket(instant, width), time_bucket(instant + max_latency, width)
    )
    input_df = prepare_elements(inputs, input_fields).withColumn(
        "_slot", F.explode(time_buckets)
    )
    output_df = prepare_elements(outputs, output_fields).withColumn(
        "_slot", time_bucket(instant, width)
    )
    salt = F.pmod(F.xxhash64("envelope_id"), F.lit(lanes))
    all_salts = range(lanes)
    input_df = input_df.withColumn(
        "_cell", F.explode(F.array(*(salt * lanes + n for n in all_salts)))
    )
    output_df = output_df.withColumn(
        "_cell", F.explode(F.array(*(n * lanes + salt for n in all_salts)))
    )
    is_same_bucket = F.expr("i._slot = o._slot AND i._cell = o._cell")
    pairs_df = input_df.alias("i").join(output_df.alias("o"), is_match & is_same_bucket)
    joined_df = pairs_df.select(
        F.col("i.envelope_id").alias("input_id"),
        F.col("o.envelope_id").alias("output_id"),
        "i.correlationid",
        milliseconds_between("i.event_time", "o.event_time").alias("latency_ms"),
        *(f"i.{name}" for name in StructType.fromDDL(input_fields).names),
        *(f"o.{name}" for name in StructType.fromDDL(output_fields).names),
    )
    return output.append(joined_df, "joined")
