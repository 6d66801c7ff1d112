"""Variable-length integer (varint) encoding: seven bits per byte, least significant first."""

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

from modelkeel.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)


def encode_varints(values: np.ndarray, lengths: ArrayLike) -> pa.BinaryArray:
    """Encode non-negative integers as varints, with one binary value per run in ``lengths``."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = lengths_to_offsets(sizes)
    buffer = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        buffer[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return to_binary_array(buffer, np.diff(offsets[lengths_to_offsets(lengths)]))


def decode_varints(encoded: pa.Array) -> np.ndarray:
    """Decode the varints in all binary values into one flat array."""
    buffer, _ = get_bytes_and_offsets(encoded)
    positions = np.flatnonzero(buffer <= 0x7F)
    values = buffer[positions].astype(np.int64)
    # For the first varint, index -1 wraps to the last byte, which never has a continuation bit.
    pending = np.flatnonzero(buffer[positions - 1] > 0x7F)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | buffer[positions] & 0x7F
        remaining = np.flatnonzero(buffer[positions - 1] > 0x7F)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return values
