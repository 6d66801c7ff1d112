"""Count terms in texts without allocating a string per occurrence.

Terms are bucketed by byte length. Terms of up to 8 or 16 bytes are packed into one or two 64-bit
words and radix-sorted. Longer terms are padded to the next power of two and sorted bytewise. Equal
terms then form runs whose lengths are their counts. Terms never contain a zero byte, so padding
cannot cause collisions.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from modelkeel.llm.batches import to_binary_array, get_bytes_and_offsets, find_runs

_WORD_BYTES = 8
_PACKED_BYTES = 2 * _WORD_BYTES
_PREFIX_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_WORD_BYTES + 1)], np.uint64
)
# Translation table that lowercases A-Z and maps non-letter ASCII bytes to zero.
_CASE_FOLD_TABLE = bytes(
    b if b > 0x7F or bytes([b]).isalpha() else 0 for b in range(256)
).lower()


class _Runs(NamedTuple):
    keys: np.ndarray
    """One row of 64-bit words per entry, holding the term's zero-padded bytes."""
    owners: np.ndarray
    occurrences: np.ndarray
    documents: np.ndarray


class TermCounter:
    """Accumulates term frequency and document frequency per group."""

    def __init__(self) -> None:
        self._buckets: dict[int, list[_Runs]] = defaultdict(list)

    @property
    def nbytes(self) -> int:
        """Memory used by the buffered counts, in bytes."""
        buffered = (runs for bucket in self._buckets.values() for runs in bucket)
        return sum(column.nbytes for runs in buffered for column in runs)

    def add(self, texts: pa.Array, groups: np.ndarray) -> None:
        """Count the terms in complete texts. Counts merge fully if group ids are non-decreasing."""
        content, offsets = get_bytes_and_offsets(texts)
        normalized = np.frombuffer(
            content.tobytes().translate(_CASE_FOLD_TABLE), np.uint8
        )
        starts, lengths = find_runs(normalized > 0, offsets)
        text_ids = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )
        width = _WORD_BYTES
        while len(starts):
            fits = lengths <= width
            keys = _pack_terms(normalized, starts[fits], lengths[fits], width)
            order = _stable_order(keys)
            ones = np.ones(len(keys), np.int64)
            by_text = _count_runs(
                _Runs(keys.take(order, axis=0), text_ids[fits][order], ones, ones)
            )
            doc_counts = ones[: len(by_text.keys)]
            by_group = by_text._replace(
                owners=groups[by_text.owners], documents=doc_counts
            )
            self._buckets[width].append(_count_runs(by_group))
            starts = starts[~fits]
            lengths = lengths[~fits]
            text_ids = text_ids[~fits]
            width = 2 * width

    def drain(self) -> Iterator[pa.RecordBatch]:
        """Flush the buffer as batches of ``group``, ``term``, ``occurrences``, ``documents``."""
        while self._buckets:
            _, partial_counts = self._buckets.popitem()
            combined = _Runs(*map(np.concatenate, zip(*partial_counts, strict=True)))
            order = _stable_order(combined.keys)
            runs = _count_runs(
                _Runs(*(column.take(order, axis=0) for column in combined))
            )
            key_bytes = runs.keys.view(np.uint8)
            terms = to_binary_array(
                key_bytes[key_bytes > 0], np.count_nonzero(key_bytes, axis=1)
            )
            columns = [
                runs.owners,
                terms.cast(pa.string()),
                runs.occurrences,
                runs.documents,
            ]
            yield pa.record_batch(
                columns, ["group", "term", "occurrences", "documents"]
            )


def _pack_terms(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Pack terms of at most ``width`` bytes into rows of 64-bit words."""
    windows = sliding_window_view(np.append(content, np.zeros(width, np.uint8)), width)
    remaining = lengths[:, None] - np.arange(0, width, _WORD_BYTES)
    return windows.view("<u8")[starts] & _PREFIX_MASKS.take(remaining, mode="clip")


def _stable_order(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices that make equal keys adjacent."""
    width = keys.shape[1] * _WORD_BYTES
    if width > _PACKED_BYTES:
        return np.argsort(keys.view(f"S{width}").ravel(), kind="stable")
    order = np.arange(len(keys))
    # NumPy's stable sort uses radix sort for 16-bit integers, which avoids comparisons.
    for digits in keys.view("<u2").T.copy():
        order = order[np.argsort(digits[order], kind="stable")]
    return order


def _count_runs(entries: _Runs) -> _Runs:
    """Sum the counts of adjacent entries with the same key and owner (text or group id)."""
    keys, owners, *counts = entries
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = (keys[1:] != keys[:-1]).any(axis=1) | (owners[1:] != owners[:-1])
    run_starts = np.flatnonzero(is_run_start)
    sums = (np.add.reduceat(column, run_starts) for column in counts)
    return _Runs(keys.take(run_starts, axis=0), owners[run_starts], *sums)
