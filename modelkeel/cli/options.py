"""Helpers for defining and reading CLI options shared across commands."""

import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from modelkeel import clients
from modelkeel.functions.times import TimeWindow
from modelkeel.operators.monitoring.features import Features
from modelkeel.operators.scoring.endpoint import Endpoint
from modelkeel.sources.tables import FORMATS, read_table

CommandHandler = Callable[[SparkSession, Namespace], object]

_ENDPOINT_ADAPTERS: dict[str, Callable[[Endpoint], object]] = {
    "client": lambda endpoint: endpoint.client,
    "chat": clients.chat,
    "teacher": clients.chat,
    "embedder": clients.embedder,
    "judge": lambda endpoint: clients.judge(clients.chat(endpoint, temperature=0)),
    "writer": lambda endpoint: clients.make_question_writer(clients.chat(endpoint)),
}


def add_table_args(
    parser: ArgumentParser, help_text: str, default_format: str = "parquet"
) -> None:
    """Add arguments for the input table's path, format and schema."""
    parser.add_argument("--input", required=True, help=help_text)
    parser.add_argument(
        "--format", choices=FORMATS, default=default_format, help="of the input"
    )
    parser.add_argument("--schema", help="DDL of the input, to spare inferring it")


def table(spark: SparkSession, args: Namespace, path: str | None = None) -> DataFrame:
    """Read the input table, or the table at ``path`` using the same format and schema."""
    return read_table(spark, path or args.input, args.format, args.schema)


def add_window_args(parser: ArgumentParser, help_text: str) -> None:
    """Add arguments for the log directory and the time window to read."""
    parser.add_argument("--input", required=True, help=help_text)
    parser.add_argument(
        "--start", required=True, type=utc_time, help="ISO time, inclusive"
    )
    parser.add_argument(
        "--end", required=True, type=utc_time, help="ISO time, exclusive"
    )


def window(args: Namespace) -> TimeWindow:
    """Return the time window defined by ``--start`` and ``--end``."""
    return TimeWindow(args.start, args.end)


def add_feature_args(parser: ArgumentParser, help_prefix: str) -> None:
    """Add arguments for numerical and categorical feature columns."""
    parser.add_argument(
        "--numerical", nargs="+", default=[], help=f"{help_prefix} as numbers"
    )
    parser.add_argument(
        "--categorical", nargs="+", default=[], help=f"{help_prefix} as categories"
    )


def get_features(args: Namespace) -> Features:
    """Return the numerical and categorical feature columns."""
    return Features(args.numerical, args.categorical)


def add_model_args(parser: ArgumentParser, name: str, required: bool = True) -> None:
    """Add an argument for a model, such as a client or embedder, given as an import path or URL.

    If the import path resolves to a class, it is instantiated with no arguments.
    """

    def model(spec: str) -> object:
        if name in _ENDPOINT_ADAPTERS and spec.startswith(("https://", "http://")):
            return _ENDPOINT_ADAPTERS[name](Endpoint(clients.HttpClient(spec)))
        resolved = pkgutil.resolve_name(spec)
        return resolved() if isinstance(resolved, type) else resolved

    help_text = f"the {name}, as module:name{' or as a URL' if name in _ENDPOINT_ADAPTERS else ''}"
    parser.add_argument(f"--{name}", required=required, type=model, help=help_text)


def add_threads_arg(parser: ArgumentParser) -> None:
    """Add an argument for the number of concurrent model calls per task."""
    parser.add_argument(
        "--threads", type=int, default=4, help="model calls in flight per task"
    )


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
