"""Point-in-time (as-of) joins of feature values onto observations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.operators.core.frames import union_all, with_tie_breaker
from modelkeel.operators.core.guards import require_columns, require_plain_names
from modelkeel.operators.core.ordering import (
    TASK_ROWS,
    running_maxima,
    split_large_groups,
)


@dataclass(frozen=True)
class FeatureSet:
    """A history of feature values, with the same key and time columns as the observations.

    Ties on key and time are broken by the highest ``tie_breakers``, then the highest ``columns``.
    A row older than ``max_age`` is treated as expired.
    """

    rows: DataFrame
    columns: Sequence[str]
    tie_breakers: Sequence[str] = ()
    max_age: timedelta | None = None


def point_in_time_join(
    observations: DataFrame,
    feature_sets: Mapping[str, FeatureSet],
    keys: Sequence[str],
    time_col: str,
    max_task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add ``<set>_<column>`` from each feature set's latest row at or before an observation's time.

    Observations and feature rows are unioned into one sorted timeline and forward-filled, which
    avoids joining each observation to its key's full history. A key with more than
    ``max_task_rows`` rows is split across tasks.
    """
    require_columns(observations, [*keys, time_col], "the observations")
    feature_names = [
        f"{name}_{column}"
        for name, feature_set in feature_sets.items()
        for column in feature_set.columns
    ]
    require_plain_names([*observations.columns, *feature_names])
    timeline_dfs = [
        observations.select(*keys, time_col, F.struct("*").alias("_observation"))
    ]
    for name, feature_set in feature_sets.items():
        fields = list(
            dict.fromkeys([time_col, *feature_set.tie_breakers, *feature_set.columns])
        )
        require_columns(feature_set.rows, [*keys, *fields], f"feature set {name}")
        valid_df = feature_set.rows.dropna(subset=[*keys, time_col])
        timeline_dfs.append(
            valid_df.select(*keys, time_col, F.struct(*fields).alias(f"_set_{name}"))
        )
    struct_cols = [f"_set_{name}" for name in feature_sets]
    filled_df = _forward_fill(
        union_all(timeline_dfs), keys, time_col, struct_cols, max_task_rows
    )
    feature_cols = [
        _null_if_expired(F.col(f"_set_{name}_through"), time_col, feature_set.max_age)[
            column
        ].alias(f"{name}_{column}")
        for name, feature_set in feature_sets.items()
        for column in feature_set.columns
    ]
    return filled_df.filter("_observation IS NOT NULL").select(
        "_observation.*", *feature_cols
    )


def _forward_fill(
    timeline_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    struct_cols: Sequence[str],
    max_task_rows: int,
) -> DataFrame:
    """Forward-fill into ``<set>_through``. Structs start with their time, so the max is the latest."""
    order = [time_col, F.isnotnull("_observation")]
    small_groups_df, large_groups_df = split_large_groups(
        timeline_df, keys, max_task_rows
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    small_filled_df = small_groups_df.withColumns(
        {f"{name}_through": F.max(name).over(running_window) for name in struct_cols}
    )
    if large_groups_df is None:
        return small_filled_df
    large_filled_df = running_maxima(
        with_tie_breaker(large_groups_df), keys, [*order, "_tie"], struct_cols
    )
    return small_filled_df.unionByName(large_filled_df.drop("_tie"))


def _null_if_expired(
    latest: Column, time_col: str, max_age: timedelta | None
) -> Column:
    return (
        latest
        if max_age is None
        else F.when(F.col(time_col) - latest[time_col] <= max_age, latest)
    )
