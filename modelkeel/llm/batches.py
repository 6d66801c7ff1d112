"""Helpers that split Arrow batches of text into words for the NumPy-based operators."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

SLICE_BYTES = 2 << 20
"""Bytes of text processed at a time, which determines per-task memory usage."""


class WordBatch(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts."""

    distinct: pa.Array
    codes: np.ndarray
    """Index of each word in ``distinct``."""
    owners: np.ndarray
    """Index of the text that each word belongs to."""
    counts: np.ndarray
    """Number of words in each text."""


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices, each ending with the text that brings it to ``target_bytes``."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        target_offset = target_bytes + (end_offsets[start - 1] if start else 0)
        stop = min(int(np.searchsorted(end_offsets, target_offset)) + 1, len(texts))
        yield slice(start, stop)
        start = stop
    # Workers are reused across tasks and would otherwise hold their peak memory in later stages.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words on ASCII whitespace. Texts must not be null."""
    return drop_empty_strings(pc.ascii_split_whitespace(texts))


def drop_empty_strings(string_lists: pa.ListArray) -> WordBatch:
    """Convert lists of strings to a `WordBatch`, dropping empty strings."""
    flat = string_lists.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    text_indices = np.repeat(
        np.arange(len(string_lists)), string_lists.value_lengths().to_numpy()
    )[is_word]
    encoded = flat.filter(is_word).dictionary_encode()
    counts = np.bincount(text_indices, minlength=len(string_lists))
    return WordBatch(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts
    )


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_list_array(values: np.ndarray | pa.Array, lengths: ArrayLike) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_binary_array(values: np.ndarray, lengths: ArrayLike) -> pa.BinaryArray:
    """Split ``values`` by ``lengths`` and return the segments' bytes as an Arrow binary array."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of string or binary values. None may be null."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of True in ``mask``, splitting at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts
