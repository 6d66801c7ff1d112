"""Phrase counting over a tiled matrix of rank pairs.

Words are ranked by descending frequency, so most occurrences fall in a few square tiles near the
origin. These dense tiles use direct addressing, with one counter per cell. Entries in sparse tiles
are aggregated by sorting on their coordinates. Frequent pairs are then ranked and paired with the
next word, so the same procedure counts phrases one word longer.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

TILE_BITS = 8
"""Each tile spans ``2 ** TILE_BITS`` ranks per side."""

_TILE_CELLS = 1 << 2 * TILE_BITS
_DENSE_TILE_THRESHOLD = _TILE_CELLS // 4
_TILE_OFFSET_MASK = (1 << TILE_BITS) - 1


class WordWindows(NamedTuple):
    """Sliding windows of words whose prefixes are the phrases to count."""

    words: np.ndarray
    """One row of 1-based word ranks per window. A 0 terminates the window early."""
    weights: np.ndarray
    """Occurrence count of each window."""
    scattered: np.ndarray
    """Prefixes up to this length are split across shards, so their local counts are partial."""


def find_frequent_phrases(
    windows: WordWindows, min_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the frequent or cross-shard phrases and their counts for each length, starting at 2."""
    active_rows, ranks = np.arange(len(windows.words)), windows.words[:, 0]
    for length in range(2, windows.words.shape[1] + 1):
        next_words = windows.words[active_rows, length - 1]
        active_rows, ranks, next_words = (
            column[next_words > 0] for column in (active_rows, ranks, next_words)
        )
        if not len(active_rows):
            return
        counter_ids, totals = count_pairs(
            ranks, next_words, windows.weights[active_rows]
        )
        keep_mask = (totals[counter_ids] >= min_count) | (
            windows.scattered[active_rows] >= length
        )
        active_rows, counter_ids = active_rows[keep_mask], counter_ids[keep_mask]
        representative_rows = np.full(len(totals), -1)
        representative_rows[counter_ids] = active_rows
        frequent_ids = np.flatnonzero(representative_rows >= 0)
        frequent_ids = frequent_ids[np.argsort(-totals[frequent_ids], kind="stable")]
        yield windows.words[representative_rows[frequent_ids], :length], totals[
            frequent_ids
        ]
        new_ranks = np.zeros(len(totals), np.int64)
        new_ranks[frequent_ids] = np.arange(len(frequent_ids))
        ranks = new_ranks[counter_ids]


def count_pairs(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's counter id (shared by equal pairs) and the total weight per counter."""
    tile_indices = (
        pa.array(compute_tile_ids(left, right)).dictionary_encode().indices.to_numpy()
    )
    is_dense = np.bincount(tile_indices) >= _DENSE_TILE_THRESHOLD
    # Order dense tiles first so that their cells get the lowest counter ids.
    slots = np.argsort(np.argsort(~is_dense, kind="stable"))
    cell_offsets = (left & _TILE_OFFSET_MASK) << TILE_BITS | right & _TILE_OFFSET_MASK
    counter_ids = slots[tile_indices] * _TILE_CELLS + cell_offsets
    num_dense_cells = int(is_dense.sum()) * _TILE_CELLS
    dense_mask = counter_ids < num_dense_cells
    dense_totals = np.bincount(
        counter_ids[dense_mask], weights[dense_mask], num_dense_cells
    )

    sparse_indices = np.flatnonzero(~dense_mask)
    sparse_indices = sparse_indices[np.argsort(counter_ids[sparse_indices])]
    is_group_start = np.diff(counter_ids[sparse_indices], prepend=-1) > 0
    sparse_totals = np.add.reduceat(
        weights[sparse_indices], np.flatnonzero(is_group_start)
    )
    counter_ids[sparse_indices] = num_dense_cells + np.cumsum(is_group_start) - 1
    return counter_ids, np.concatenate((dense_totals.astype(np.int64), sparse_totals))


def compute_tile_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the id of the tile containing each rank pair."""
    return left >> TILE_BITS << 32 | right >> TILE_BITS
