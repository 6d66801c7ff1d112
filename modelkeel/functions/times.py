"""UTC times that do not depend on the session's time zone.

Tables hold ``timestamp_ntz`` values that mean UTC. Watermarks and offsets need zoned timestamps,
and a plain cast between the two would go through the session's zone.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import ColumnOrName, as_column

_EPOCH = datetime(1970, 1, 1)
_LOCAL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
_ZONE_OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})"


def utc_literal(moment: datetime) -> Column:
    """A naive datetime as a ``timestamp_ntz`` constant."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(' ')}'")


def to_instant(utc_time: ColumnOrName) -> Column:
    """A ``timestamp_ntz`` in UTC as a zoned timestamp."""
    return F.timestamp_seconds(
        (as_column(utc_time) - utc_literal(_EPOCH)).cast("decimal(18,6)")
    )


def to_utc(instant: ColumnOrName) -> Column:
    """A zoned timestamp as a ``timestamp_ntz`` in UTC."""
    return utc_literal(_EPOCH) + F.unix_micros(instant) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def parse_utc(text: ColumnOrName) -> Column:
    """ISO 8601 date and time as UTC; null unless it names a real instant. No zone means UTC."""
    text = as_column(text)
    zoned = F.when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}{_ZONE_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return to_utc(zoned.try_cast("timestamp_ltz"))


def milliseconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """The time from ``start`` to ``end`` in milliseconds, with its fraction."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * 1000).cast("double")


def time_bucket(instant: ColumnOrName, width: timedelta) -> Column:
    """The number of whole ``width`` periods from the epoch to a zoned timestamp."""
    return F.floor(F.unix_millis(instant) / (width // timedelta(milliseconds=1)))


def format_duration(duration: timedelta) -> str:
    """A duration in the form that windows and watermarks take."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


@dataclass(frozen=True)
class TimeWindow:
    """The UTC times from ``start``, inclusive, to ``end``, exclusive, as naive datetimes."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise InvalidInputError("Give the window in UTC, without a time zone.")
        if self.start >= self.end:
            raise InvalidInputError(
                f"The window from {self.start} to {self.end} is empty."
            )

    def contains(self, utc_time: ColumnOrName) -> Column:
        """Whether a time lies in the window."""
        utc_time = as_column(utc_time)
        return (utc_time >= utc_literal(self.start)) & (
            utc_time < utc_literal(self.end)
        )

    def widened(self, before: timedelta, after: timedelta) -> "TimeWindow":
        """The window with a margin on each side."""
        return TimeWindow(self.start - before, self.end + after)

    def hours(self) -> list[datetime]:
        """The start of every clock hour that overlaps the window."""
        first = self.start.replace(minute=0, second=0, microsecond=0)
        count = -((first - self.end) // timedelta(hours=1))
        return [first + timedelta(hours=step) for step in range(count)]
