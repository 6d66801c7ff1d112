"""Data quality checks that fail a job before it overwrites valid output with bad data."""

import logging
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError, NoDataError, TooManyFailuresError

logger = logging.getLogger(__name__)

ROW_LOSS_WARN_THRESHOLD = 0.10
ROW_LOSS_FAIL_THRESHOLD = 0.33


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the input"
) -> None:
    """Raise if any required column is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InvalidInputError(
            f"Columns missing from {table_name}: {', '.join(missing)}."
        )


def require_rows(df: DataFrame, table_name: str = "the input") -> DataFrame:
    """Return the DataFrame, or raise if it is empty."""
    if df.isEmpty():
        raise NoDataError(f"There are no usable rows in {table_name}.")
    return df


def require_plain_names(names: Iterable[str]) -> None:
    """Reject column names that are ambiguous to Spark: dotted or case-insensitive duplicates."""
    names = list(names)
    dotted = [name for name in names if "." in name]
    if dotted:
        raise InvalidInputError(
            f"Column names may not contain dots: {', '.join(dotted)}."
        )
    name_counts = Counter(name.lower() for name in names)
    duplicates = [name for name in names if name_counts[name.lower()] > 1]
    if duplicates:
        raise InvalidInputError(
            f"Column names clash, ignoring case: {', '.join(duplicates)}."
        )


def count_matching(df: DataFrame, condition: Column) -> tuple[int, int]:
    """Return the number of rows matching ``condition`` and the total row count."""
    return tuple(df.agg(F.count_if(condition), F.count("*")).first())


def guard_row_loss(df: DataFrame, is_valid: Column, drop_reason: str) -> DataFrame:
    """Filter to valid rows. Warn if more than 10% are dropped, and raise if more than 33% are."""
    valid_count, total = count_matching(df, is_valid)
    loss_ratio = (total - valid_count) / total if total else 0.0
    message = f"{total - valid_count} of {total} rows ({loss_ratio:.1%}) {drop_reason}."
    if loss_ratio > ROW_LOSS_FAIL_THRESHOLD:
        raise TooManyFailuresError(message)
    logger.log(
        logging.WARNING if loss_ratio > ROW_LOSS_WARN_THRESHOLD else logging.INFO,
        message,
    )
    return df.filter(is_valid)


def require_success_ratio(
    succeeded: int, total: int, min_ratio: float, item_label: str
) -> float:
    """Return the success ratio (1 if ``total`` is 0), or raise if it is below ``min_ratio``."""
    ratio = succeeded / total if total else 1.0
    message = f"{succeeded} of {total} {item_label} succeeded ({ratio:.1%})"
    if ratio < min_ratio:
        raise TooManyFailuresError(f"Only {message}; {min_ratio:.1%} are required.")
    logger.info("%s.", message)
    return ratio
