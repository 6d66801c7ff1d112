"""Read and write collector logs: JSON Lines in ``yyyy/MM/dd/HH`` folders by UTC arrival time."""

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.errors import NoDataError
from modelkeel.functions.text import decode_utf8
from modelkeel.functions.times import TimeWindow
from modelkeel.operators.core.frames import cluster_by
from modelkeel.sources.files import read_file_content
from modelkeel.sources.filesystem import Folder
from modelkeel.sources.tables import Schema, write_jsonl


def read_log_window(
    spark: SparkSession, root: str, window: TimeWindow, schema: Schema
) -> DataFrame:
    """Read all rows of the hourly partitions that overlap the window, without listing other days.

    Truncated lines are read as nulls. Raises `NoDataError` if the partitions contain no lines.
    """
    folder = Folder(spark, root)
    paths = []
    for day, hours in groupby(
        window.hours(), key=lambda hour: hour.strftime("%Y/%m/%d")
    ):
        hour_pattern = ",".join(hour.strftime("%H") for hour in hours)
        paths += [
            f"{root}/{partition}"
            for partition in folder.glob(f"{day}/{{{hour_pattern}}}")
        ]
    logs_df = spark.read.schema(schema).format("json").load(paths)
    if not paths or logs_df.isEmpty():
        raise NoDataError(f"{root} holds no logs from {window.start} to {window.end}.")
    return logs_df


def fetch_payloads(envelopes: DataFrame, root: str | None) -> DataFrame:
    """Fill null ``data`` values from the ``dataref`` file under ``root``, if ``root`` is set."""
    if root is None:
        return envelopes
    content = read_file_content(
        envelopes.sparkSession, root, F.expr("if(data IS NULL, dataref, NULL)")
    )
    return envelopes.withColumn("data", F.coalesce("data", decode_utf8(content)))


def write_hourly_partitions(df: DataFrame, root: str, arrival_col: str) -> None:
    """Archive log records in the collector's hourly layout, overwriting any previous archive."""
    hour = F.translate(F.substring(F.col(arrival_col).cast("string"), 1, 13), " ", "-")
    write_jsonl(
        cluster_by(df, [arrival_col]).withColumn("arrival_hour", hour),
        root,
        ["arrival_hour"],
    )
    # Spark only writes key=value partition folders, so each hourly partition needs one rename.
    folder = Folder(df.sparkSession, root)
    for partition in folder.glob("arrival_hour=*"):
        folder.move(
            partition, partition.removeprefix("arrival_hour=").replace("-", "/")
        )
