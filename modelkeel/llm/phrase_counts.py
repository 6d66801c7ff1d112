"""Exact counts of all frequent phrases (n-grams) in a corpus, with one shuffle of packed ranks.

A sliding *window* starts at every word. Windows are partitioned into *shards* of similar size by
the tile of their first word pair, so a shard holds every occurrence of its phrases and `pair_tiles`
can prune rare ones locally. To handle skew, a hot tile is partitioned by word pair instead, a hot
pair by its third word, and so on; a hot full window is salted with its block id. Hot phrases
therefore produce partial counts, which are summed in a final aggregation.

Hot keys are estimated from a sample, as in range partitioning. Sampling only affects where a
phrase is counted, never its count.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.llm.batches import to_list_array
from modelkeel.llm.pair_tiles import (
    WordWindows,
    find_frequent_phrases,
    compute_tile_ids,
)
from modelkeel.llm.ranked_words import RankedWords
from modelkeel.llm.varints import encode_varints, decode_varints

MAX_HOT_KEYS = 1 << 20
"""Limit on hot keys sent to all tasks. Any other covers at most a few millionths of the words."""

_SAMPLES_PER_SHARD = 128
_HOT_KEY_SAMPLE_THRESHOLD = 8
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class TilingConfig(NamedTuple):
    """Block and shard sizes that control task memory usage. They do not affect the result."""

    block_bytes: int = 4 << 20
    shard_words: int = 1 << 20


def count_phrases(
    corpus: RankedWords, max_words: int, min_count: int, shard_words: int
) -> DataFrame:
    """Return the ``ranks`` and ``count`` of each frequent phrase of 2 to ``max_words`` words."""
    total_words = corpus.vocabulary.agg(F.sum("count")).first()[0] or 1
    num_shards = math.ceil(total_words / shard_words)
    hot_keys = _find_hot_keys(
        corpus.blocks, max_words, _SAMPLES_PER_SHARD / shard_words
    )

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, ranks, starts in _iter_blocks(batches):
            yield _shard_windows(
                _build_windows(ranks, starts, max_words), block_id, hot_keys, num_shards
            )

    def count_shard(shard: pa.Table) -> pa.Table:
        records = decode_varints(shard["windows"].combine_chunks()).reshape(
            -1, max_words + 1
        )
        windows = WordWindows(
            records[:, :-1], *np.divmod(records[:, -1], max_words + 1)
        )
        return pa.concat_tables(
            pa.table(
                {
                    "ranks": to_list_array(
                        phrases.ravel(), [phrases.shape[1]] * len(phrases)
                    ),
                    "count": counts,
                }
            )
            for phrases, counts in find_frequent_phrases(windows, min_count)
        )

    return (
        corpus.blocks.mapInArrow(partition_windows, "shard long, windows binary")
        .groupBy("shard")
        .applyInArrow(count_shard, "ranks array<long>, count long")
        .groupBy("ranks")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )


def _find_hot_keys(
    blocks_df: DataFrame, max_words: int, sample_rate: float
) -> pa.Array:
    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, ranks, starts in _iter_blocks(batches):
            sampled_starts = starts[
                np.random.default_rng(block_id).random(len(starts)) < sample_rate
            ]
            yield pa.record_batch(
                {"key": _keys(_build_windows(ranks, sampled_starts, max_words)).ravel()}
            )

    key_counts_df = blocks_df.mapInArrow(sample_keys, "key long").groupBy("key").count()
    hot_keys_df = key_counts_df.filter(
        F.col("count") >= _HOT_KEY_SAMPLE_THRESHOLD
    ).orderBy(F.desc("count"), "key")
    return hot_keys_df.limit(MAX_HOT_KEYS).toArrow()["key"].combine_chunks()


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each block's id, its ranks and the start positions of adjacent frequent word pairs."""
    for batch in batches:
        for row, block_id in enumerate(batch["block"].to_pylist()):
            ranks = decode_varints(batch["ranks"][row : row + 1])
            yield block_id, ranks, np.flatnonzero((ranks[:-1] > 0) & (ranks[1:] > 0))


def _build_windows(ranks: np.ndarray, starts: np.ndarray, max_words: int) -> np.ndarray:
    """Build one column of ranks per start position, zero-filled after its first 0."""
    windows = ranks.take(starts + np.arange(max_words)[:, None], mode="clip")
    for position in range(1, max_words):
        windows[position] *= windows[position - 1] > 0
    return windows


def _keys(windows: np.ndarray) -> np.ndarray:
    """Hash each window at increasing granularity: its tile, then each prefix of 2 or more words."""
    keys = [_mix_hash(compute_tile_ids(windows[0], windows[1]))]
    prefix_hash = _mix_hash(windows[0])
    for next_words in windows[1:]:
        prefix_hash = _mix_hash(prefix_hash ^ next_words)
        keys.append(prefix_hash)
    return np.array(keys)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values.view(np.uint64) * _GOLDEN_RATIO
    return ((mixed ^ mixed >> np.uint64(32)) * _GOLDEN_RATIO >> np.uint64(1)).view(
        np.int64
    )


def _shard_windows(
    windows: np.ndarray, block_id: int, hot_keys: pa.Array, num_shards: int
) -> pa.RecordBatch:
    """Pack a block's distinct windows and their weights into one row per destination shard."""
    keys = _keys(windows)
    partition_keys = keys[0].copy()
    split_depths = np.zeros(windows.shape[1], np.int64)
    hot_indices = np.arange(windows.shape[1])
    for finer_keys in (*keys[1:], _mix_hash(keys[-1] ^ block_id)):
        hot_indices = hot_indices[
            pc.is_in(partition_keys[hot_indices], hot_keys).to_numpy(
                zero_copy_only=False
            )
        ]
        partition_keys[hot_indices] = finer_keys[hot_indices]
        split_depths[hot_indices] += 1
    shard_ids = partition_keys % num_shards
    order = np.argsort(shard_ids << 31 | keys[-1] >> 32)
    windows = windows.take(order, axis=1)
    run_starts = np.flatnonzero(np.diff(windows, prepend=0).any(axis=0))
    weights = np.diff(run_starts, append=len(order))
    distinct_indices = order[run_starts]
    # Pack the weight and split depth into one value, which usually fits in a single byte.
    metadata = weights * (len(windows) + 1) + split_depths[distinct_indices]
    records = np.column_stack((*windows.take(run_starts, axis=1), metadata))
    unique_shards, shard_sizes = np.unique(
        shard_ids[distinct_indices], return_counts=True
    )
    packed = encode_varints(records.ravel(), shard_sizes * records.shape[1])
    return pa.record_batch({"shard": unique_shards, "windows": packed})
