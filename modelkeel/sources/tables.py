"""Read and write tables stored as folders of Parquet, CSV, TSV or JSON files."""

import logging
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelkeel.errors import InvalidInputError, NoDataError
from modelkeel.operators.core.frames import cluster_by
from modelkeel.sources.filesystem import Folder

logger = logging.getLogger(__name__)

Schema = StructType | str


class _Format(NamedTuple):
    source: str
    read_options: dict[str, str]
    write_options: dict[str, str]


# Spark's default timestamp format truncates to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _make_delimited_format(separator: str, has_line_breaks: bool = True) -> _Format:
    """Build an RFC 4180 format that preserves line breaks, backslashes and surrounding spaces."""
    common_options = {
        "sep": separator,
        "header": "true",
        "escape": '"',
        # If unset, this defaults to the NUL character, which the reader would then drop.
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    read_options = {**common_options, "inferSchema": "true", "mode": "FAILFAST"}
    read_options["multiLine"] = str(has_line_breaks).lower()
    return _Format(
        "csv",
        read_options,
        {**common_options, **_TIMESTAMP_OPTIONS, "quoteAll": "true"},
    )


FORMATS = {
    "parquet": _Format("parquet", {}, {}),
    "csv": _make_delimited_format(","),
    "tsv": _make_delimited_format("\t"),
    "csv-lines": _make_delimited_format(",", has_line_breaks=False),
    "tsv-lines": _make_delimited_format("\t", has_line_breaks=False),
    "jsonl": _Format("json", {"mode": "FAILFAST"}, _TIMESTAMP_OPTIONS),
    "json": _Format("json", {"mode": "FAILFAST", "multiLine": "true"}, {}),
    "delta": _Format("delta", {}, {}),
}
"""Supported formats. ``json`` expects one array per file; ``delta`` requires Delta Lake.

``csv`` and ``tsv`` allow multiline values, so each file is read by a single task. If no value has
line breaks, use ``csv-lines`` or ``tsv-lines`` so that large files can be split across tasks.
"""

WRITABLE_FORMATS = ("parquet", "csv", "tsv", "jsonl", "delta")

_EMPTY_SOURCE_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
_OUTPUT_MARKER = "_MODELKEEL"


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: Schema | None = None,
    on_empty: Literal["ignore", "warn", "fail"] = "fail",
) -> DataFrame:
    """Read a file or folder. Without a schema, text formats need an extra pass to infer one.

    ``on_empty`` controls how a missing path or an empty table is handled: ``fail`` raises
    `NoDataError`, while ``warn`` and ``ignore`` return an empty DataFrame.
    """
    if on_empty not in ("ignore", "warn", "fail"):
        raise InvalidInputError(
            f"on_empty must be ignore, warn or fail, not {on_empty!r}."
        )
    source, options, _ = _get_format(file_format, tuple(FORMATS))
    try:
        df = spark.read.load(path, format=source, schema=schema, **options)
    except AnalysisException as error:
        if error.getCondition() not in _EMPTY_SOURCE_ERRORS:
            raise
        df = spark.createDataFrame([], schema or StructType())
    if on_empty != "ignore" and df.isEmpty():
        if on_empty == "fail":
            raise NoDataError(f"There is no data at {path}.")
        logger.warning("There is no data at %s.", path)
    return df


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a DataFrame to a folder, overwriting the output of a previous run.

    A marker file is written before any data, so even an interrupted write is recognised as this
    library's output. Non-empty folders without the marker are rejected, so a mistyped path cannot
    cause data loss. As with Spark's overwrite mode, existing data is deleted first, so a failed
    rerun leaves no table.
    """
    source, _, options = _get_format(file_format, WRITABLE_FORMATS)
    folder = Folder(df.sparkSession, path)
    if entries := folder.entries():
        if _OUTPUT_MARKER not in entries:
            raise InvalidInputError(
                f"{folder.uri} holds files that are no earlier run's output."
            )
        _clear_folder(df.sparkSession, path)
    folder.write_json(
        _OUTPUT_MARKER, {"format": file_format, "schema": df.schema.simpleString()}
    )
    df.write.format(source).options(**options).partitionBy(*partition_by).mode(
        "append"
    ).save(path)


def write_jsonl(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write JSON Lines in no particular order."""
    write_table(df, path, "jsonl", partition_by)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back, so downstream steps do not recompute it."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions present in ``df``. The write is idempotent."""
    source, _, options = _get_format(file_format, WRITABLE_FORMATS)
    writer = df.write.format(source).options(
        **options, partitionOverwriteMode="dynamic"
    )
    writer.partitionBy(*partition_by).mode("overwrite").save(path)


def build_partition_columns(keys: Sequence[str]) -> dict[str, Column]:
    """Return copies of the key columns to partition by, so the originals stay in the data files."""
    return {f"{key}_folder": F.col(key) for key in keys}


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write Parquet partitioned by ``keys``. Large partitions are split across several tasks."""
    partition_cols = build_partition_columns(keys)
    write_table(
        cluster_by(df, keys).withColumns(partition_cols),
        path,
        partition_by=list(partition_cols),
    )


def _clear_folder(spark: SparkSession, path: str) -> None:
    """Empty the folder. Writing the data in overwrite mode instead would delete the marker file."""
    empty_df = spark.range(0, numPartitions=1).withColumn("key", F.lit(0))
    writer = empty_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partitionBy="key"
    )


def _get_format(name: str, allowed_formats: Sequence[str]) -> _Format:
    if name not in allowed_formats:
        raise InvalidInputError(
            f"Unknown format {name!r}; use one of {', '.join(allowed_formats)}."
        )
    return FORMATS[name]
