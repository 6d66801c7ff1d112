"""Late data filtering that does not depend on micro-batch boundaries."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.times import format_duration, to_instant


@dataclass(frozen=True)
class LatenessPolicy:
    """The maximum allowed delay between a row's event time and its write time.

    With a watermark alone, whether a late row is dropped depends on its micro-batch. This policy
    filters each row by its own ``written_at`` instead. The watermark lags the latest write time
    enough that it never drops an accepted row, provided files arrive in write order. A future-dated
    row therefore closes no window early; it stays in state until its own window closes.
    """

    allowed: timedelta = timedelta(minutes=10)

    def is_on_time(self, event_time_col: str) -> Column:
        """Return a condition that is true for rows written within the allowed lateness."""
        return F.col("written_at") - F.col(event_time_col) <= self.allowed

    def on_time(self, df: DataFrame, event_time_col: str) -> DataFrame:
        """Drop late rows and add the watermarked ``event_instant`` column."""
        on_time_df = df.filter(self.is_on_time(event_time_col))
        delay = format_duration(self.allowed + timedelta(seconds=1))
        capped_time = to_instant(F.least(event_time_col, "written_at"))
        watermarked_df = on_time_df.withColumn(
            "event_instant", capped_time
        ).withWatermark("event_instant", delay)
        # The cap stops a row from advancing the watermark past its write time, but windowing needs
        # the actual event time. Restore it and keep the watermark metadata, which tells Spark
        # which column to use for closing windows and evicting state.
        restored_df = watermarked_df.withColumn(
            "event_instant", to_instant(event_time_col)
        )
        return restored_df.withMetadata(
            "event_instant", watermarked_df.schema["event_instant"].metadata
        )
