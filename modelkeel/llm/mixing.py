"""Mix sources to target weights using Poisson resampling.

Each document is replicated a Poisson-distributed number of times, with the mean chosen so that its
source reaches its target weight. Sampling is driven by a hash of the document, so tasks need no
coordination, no source is ever collected in one place, and task retries are deterministic.
"""

import math
from collections.abc import Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import ColumnOrName, as_column, lookup, fill_null
from modelkeel.llm.rows import ROW_KEY_COLUMNS, keyed, unpack_row
from modelkeel.operators.core.joins import broadcast_if_small, join_per_key
from modelkeel.workspace import materialize_as_parquet

_MAX_COPIES_PER_CHUNK = 4096


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[Any, float],
    other_weight: float = 0.0,
    size: ColumnOrName | None = None,
    total: float | None = None,
    source_column: str = "source",
) -> DataFrame:
    """Compute the ``size``, target ``share`` and sampling ``rate`` of each ``source``.

    Weights are normalized over the sources present. Sources missing from ``weights``, including
    null, split ``other_weight`` in proportion to size, so small unlisted sources aren't oversampled.
    ``size`` gives each document's size, such as a token count, and defaults to 1 per document; null
    and negative sizes count as 0. A source of size 0 gets no share. ``total`` is the target size of
    the mix and defaults to the input size.
    """
    if not all(
        0 <= value < math.inf for value in (*weights.values(), other_weight, total or 0)
    ):
        raise InvalidInputError(
            "Weights and the total must be finite and not negative."
        )
    doc_size = F.lit(1) if size is None else F.greatest(as_column(size), F.lit(0))
    sources = materialize_as_parquet(
        docs.select(F.col(source_column).alias("source"), doc_size.alias("size"))
        .groupBy("source")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "weight",
            F.when(F.col("size") > 0, lookup("source", weights).cast("double")),
        )
    )
    sum_exprs = ("sum(size)", "sum(weight)", "sum(size) FILTER (WHERE weight IS NULL)")
    input_size, listed_weight, other_size = (
        n or 0 for n in sources.selectExpr(*sum_exprs).first()
    )
    total_weight = listed_weight + (other_weight if other_size else 0)
    weight = F.coalesce("weight", F.col("size") / float(other_size or 1) * other_weight)
    share = weight / (total_weight or 1.0)
    target_size = share * float(input_size if total is None else total)
    rate = fill_null(F.try_divide(target_size, "size"), 0.0)
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Resample documents at their sources' `repetition_rates` and shuffle the result.

    Adds a 0-based ``copy`` index and a ``shuffle_key``. Rows are sorted by that key within and
    across partitions; neither column depends on input partitioning. Sources without a rate are
    dropped. Null and empty texts are sampled normally. Rows with the same id (null-safe) and text
    get the same copy count, and each is replicated that many times. Empty input returns no rows.
    Output columns overwrite input columns of the same name; all others pass through.
    """
    max_rate = rates.agg(F.max("rate")).first()[0] or 0
    positive_rates = rates.filter("rate > 0").select(
        "source", F.col("rate").cast("double")
    )
    rates = broadcast_if_small(positive_rates)
    rows = keyed(docs, id_column, text_column, source=source_column).drop("text")
    # Mark the UDF nondeterministic so the filter on the copy count does not evaluate it again.
    poisson_udf = F.arrow_udf(_draw_counts, "long").asNondeterministic()
    num_copies = poisson_udf(
        _hash_to_unit_interval(F.xxhash64(F.lit(seed), *ROW_KEY_COLUMNS)), "rate"
    )
    rows_with_counts = join_per_key(rows, rates, ["source"]).withColumn(
        "copies", num_copies
    )
    replicated_rows = _explode_copies(
        rows_with_counts, seed, spread=max_rate > _MAX_COPIES_PER_CHUNK
    )
    # Keys are uniformly distributed, so range boundaries are known without a sort's sampling pass.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.floor(
        _hash_to_unit_interval(F.col("shuffle_key")) * num_partitions
    ).cast("int")
    return replicated_rows.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("shuffle_key")


def poisson_quantiles(probabilities: np.ndarray, mean: float) -> np.ndarray:
    """Return the smallest counts at which the Poisson CDF reaches the given probabilities.

    The PMF is scaled by its maximum to stay numerically stable for large means. The truncated tails
    are too small to distinguish the CDF from 0 or 1 in double precision.
    """
    half_width = 10 * math.sqrt(mean) + 30
    counts = np.arange(max(int(mean - half_width), 0), int(mean + half_width))
    log_masses = np.cumsum(np.log(mean / np.maximum(counts, 1)))
    unnormalized_cdf = np.cumsum(np.exp(log_masses - log_masses.max()))
    return counts[
        np.searchsorted(unnormalized_cdf, probabilities * unnormalized_cdf[-1])
    ]


def _draw_counts(probabilities: pa.Array, rates: pa.Array) -> pa.Array:
    sort_indices = np.argsort(rates.to_numpy())
    means, group_starts = np.unique(rates.to_numpy()[sort_indices], return_index=True)
    counts = np.empty(len(rates), np.int64)
    for mean, row_indices in zip(
        means, np.split(sort_indices, group_starts[1:]), strict=True
    ):
        counts[row_indices] = poisson_quantiles(
            probabilities.to_numpy()[row_indices], mean
        )
    return pa.array(counts)


def _hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1), preserving order."""
    return (F.shiftright(hash_value, 12) + 0.5) / 2.0**52 + 0.5


def _explode_copies(rows_with_counts: DataFrame, seed: int, spread: bool) -> DataFrame:
    """Explode to one row per copy in bounded chunks, repartitioning the chunks if ``spread``."""
    last_index = F.col("copies") - 1
    chunk_starts = F.sequence(F.lit(0), last_index, F.lit(_MAX_COPIES_PER_CHUNK))
    sampled_rows = rows_with_counts.filter("copies > 0")
    chunks = sampled_rows.select(
        "row", *ROW_KEY_COLUMNS, "copies", F.explode(chunk_starts).alias("first")
    )
    if spread:
        num_partitions = int(
            rows_with_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        chunks = chunks.repartition(num_partitions, *ROW_KEY_COLUMNS, "first")
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + _MAX_COPIES_PER_CHUNK - 1, last_index)
    )
    copies = chunks.withColumn("copy", F.explode(copy_indices))
    return unpack_row(
        copies,
        copy="copy",
        shuffle_key=F.xxhash64(F.lit(seed), *ROW_KEY_COLUMNS, "copy"),
    )
