"""Sampling and splitting of ordered record files. A *file* is the rows that share ``group_cols``.

Random sampling hashes each row's id with the seed, so results are deterministic regardless of the
cluster or the input row order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.numbers import random_fraction, random_key
from modelkeel.operators.core.ordering import with_position

SAMPLING_STYLES = ("head", "tail", "random", "duplicate")


@dataclass(frozen=True)
class SamplingConfig:
    """A style from `SAMPLING_STYLES` and either a per-file ``count`` or a ``ratio``, rounded down.

    ``duplicate`` oversamples by cycling through a file. For the other styles, ``count`` is capped
    at the size of the smallest file, so that all samples have the same size.
    """

    style: str
    count: int | None = None
    ratio: float | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if self.style not in SAMPLING_STYLES:
            raise InvalidInputError(
                f"The sampling style must be one of {', '.join(SAMPLING_STYLES)}."
            )
        if (self.count is None) == (self.ratio is None):
            raise InvalidInputError("Give exactly one of a count and a ratio.")
        if not (self.count or self.ratio or 0) > 0:
            raise InvalidInputError("The count or ratio must be positive.")
        if (self.ratio or 0) > 1 and self.style != "duplicate":
            raise InvalidInputError("Only the duplicate style accepts a ratio above 1.")


def sample_files(
    df: DataFrame, group_cols: Sequence[str], order: str, *configs: SamplingConfig
) -> list[DataFrame]:
    """Sample every file once per config. ``order`` must be unique within each file.

    Adds ``line_no``, the 0-based position in the sample, and ``file_rows``, the original row count.
    """
    if any(config.style != "random" for config in configs):
        numbered_df = with_position(df, group_cols, [order], "line_no", "file_rows")
    return [
        (
            _sample_randomly(df, group_cols, order, config)
            if config.style == "random"
            else _sample_sequentially(numbered_df, config)
        )
        for config in configs
    ]


def sample_fraction(
    df: DataFrame,
    id_cols: Sequence[str],
    rate: float,
    seed: int = 0,
    fallback_size: int = 5,
) -> DataFrame:
    """Sample rows with probability ``rate``, or up to ``fallback_size`` rows if none are selected."""
    if not 0 < rate <= 1:
        raise InvalidInputError("The sampling rate must be above 0 and at most 1.")
    random_value = random_fraction(seed, *id_cols)
    sampled_df = df.filter(random_value < rate)
    return (
        df.orderBy(random_value).limit(fallback_size)
        if sampled_df.isEmpty()
        else sampled_df
    )


def with_subset(
    df: DataFrame,
    group_cols: Sequence[str],
    order: str,
    holdout_splits: Sequence[str] = ("validation", "test"),
) -> DataFrame:
    """Add ``subset``: ``train`` for each file's first 80%, and ``holdout_splits`` for the rest."""
    if not holdout_splits:
        return df.withColumn("subset", F.lit("train"))
    subset = (
        F.when(F.expr("position < group_size * 8 DIV 10"), "train")
        .when(F.expr("position < group_size * 9 DIV 10"), holdout_splits[0])
        .otherwise(holdout_splits[-1])
    )
    return with_position(df, group_cols, [order]).select(
        *df.columns, subset.alias("subset")
    )


def _target_sample_size(numbered_df: DataFrame, config: SamplingConfig) -> Column:
    if config.ratio is not None:
        return F.floor(F.col("file_rows") * Decimal(str(config.ratio))).cast("bigint")
    if config.style == "duplicate":
        return F.lit(config.count)
    return F.lit(min(config.count, numbered_df.agg(F.min("file_rows")).first()[0] or 0))


def _sample_sequentially(numbered_df: DataFrame, config: SamplingConfig) -> DataFrame:
    sized_df = numbered_df.withColumn(
        "wanted", _target_sample_size(numbered_df, config)
    )
    if config.style == "tail":
        sized_df = sized_df.withColumn(
            "line_no", F.expr("line_no - (file_rows - wanted)")
        )
    sampled_df = sized_df.filter("line_no >= 0 AND line_no < wanted")
    if config.style == "duplicate":
        output_positions = F.expr("sequence(line_no, wanted - 1, file_rows)")
        sampled_df = sampled_df.withColumn("line_no", F.explode(output_positions))
    return sampled_df.drop("wanted")


def _sample_randomly(
    df: DataFrame, group_cols: Sequence[str], order: str, config: SamplingConfig
) -> DataFrame:
    keyed_df = df.withColumn("_lot", random_key(config.seed, *group_cols, order))
    shuffled_df = with_position(
        keyed_df, group_cols, ["_lot", order], "_draw", "file_rows"
    )
    sampled_df = shuffled_df.filter(
        F.col("_draw") < _target_sample_size(shuffled_df, config)
    )
    return with_position(sampled_df, group_cols, [order], "line_no").select(
        *df.columns, "line_no", "file_rows"
    )
