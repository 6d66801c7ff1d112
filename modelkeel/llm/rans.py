"""Static range asymmetric numeral system coding with interleaved lanes (Duda 2013; Giesen 2014).

Symbol ``i`` of a block belongs to lane ``i mod lanes``. Each lane has a 64-bit state, and all lanes
share one stream of 32-bit words, so one vectorized NumPy step encodes a symbol in every lane. A
*checkpoint* holds the states and the stream position at the start of a *segment* of steps, plus the
CRC-32 of that segment's symbols, so each segment can be decoded and verified independently.

Block layout (little-endian)::

    header       magic "rANS", symbol count (u64), lanes, steps per segment, CRC-32 of table (u32)
    checkpoints  per segment: stream position (u64), CRC-32 (u32), one state per lane (u64)
    stream       32-bit words
    trailer      CRC-32 of all preceding bytes
"""

import struct
import zlib

import numpy as np

PRECISION = 20
"""The frequencies in a table sum to ``2 ** PRECISION``."""

_STATE_LOWER_BOUND = 1 << 31
_SEGMENT_STEPS = 256
_STEPS_PER_LANE = 1024
_MAX_LANES = 4096
_MAGIC = b"rANS"
_HEADER_FORMAT = "<4sQIII"
_TRAILER_FORMAT = "<I"


class CorruptBlockError(ValueError):
    """A block fails a checksum, or was written with another frequency table."""


class FrequencyTable:
    """Static model shared by all blocks, with an integer frequency for each symbol."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.symbol_at = np.repeat(
            np.arange(len(frequencies), dtype=np.uint32), frequencies
        )
        self.checksum = _checksum(frequencies)


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to ``2 ** PRECISION``, keeping every nonzero count at least 1."""
    is_present = counts > 0
    free_slots = (1 << PRECISION) - is_present.sum()
    if free_slots < 0:
        raise ValueError(f"A table holds at most {1 << PRECISION} different symbols.")
    frequencies = is_present + (counts / max(counts.sum(), 1) * free_slots).astype(
        np.int64
    )
    if is_present.any():
        frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
    return frequencies


def encode_block(symbols: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode symbols as one block, in reverse order so that the decoder can read forward."""
    lanes = int(np.clip(len(symbols) // _STEPS_PER_LANE, 1, _MAX_LANES))
    segment_size = lanes * _SEGMENT_STEPS
    checkpoints = np.zeros(-(-len(symbols) // segment_size), _checkpoint_dtype(lanes))
    states = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
    stream = np.empty(len(symbols), "<u4")
    position = len(stream)
    for index in reversed(range(len(checkpoints))):
        segment = symbols[index * segment_size : (index + 1) * segment_size]
        frequencies = table.frequencies[segment]
        starts = table.starts[segment]
        if not frequencies.all():
            raise ValueError("The frequency table lacks a symbol of this block.")
        for offset in reversed(range(0, len(segment), lanes)):
            frequency = frequencies[offset : offset + lanes]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >> (63 - PRECISION) >= frequency)
            stream[position - len(renorm_lanes) : position] = state[renorm_lanes]
            position -= len(renorm_lanes)
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION) + remainder + starts[offset : offset + lanes]
            )
        checkpoints[index] = (position, _checksum(segment), states)
    checkpoints["position"] -= position
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(symbols), lanes, _SEGMENT_STEPS, table.checksum
    )
    body = header + checkpoints.tobytes() + stream[position:].tobytes()
    return body + struct.pack(_TRAILER_FORMAT, zlib.crc32(body))


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the symbols in ``[start, stop)``, decoding only the segments that contain them."""
    body = memoryview(block)[: -struct.calcsize(_TRAILER_FORMAT)]
    if not (
        block.startswith(_MAGIC)
        and block.endswith(struct.pack(_TRAILER_FORMAT, zlib.crc32(body)))
    ):
        raise CorruptBlockError(
            "A block is damaged: its bytes do not match its checksum."
        )
    _, count, lanes, steps, table_checksum = struct.unpack_from(_HEADER_FORMAT, body)
    if table_checksum != table.checksum:
        raise CorruptBlockError("A block was written with another frequency table.")
    segment_size = lanes * steps
    header_size = struct.calcsize(_HEADER_FORMAT)
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(lanes), -(-count // segment_size), header_size
    )
    stream = np.frombuffer(body, "<u4", offset=header_size + checkpoints.nbytes)
    stop = count if stop is None else min(stop, count)
    symbols = np.empty(count, "<u4")
    for index in range(start // segment_size, -(-stop // segment_size)):
        segment = symbols[index * segment_size : (index + 1) * segment_size]
        _decode_segment(checkpoints[index], stream, table, segment)
    return symbols[start:stop]


def _decode_segment(
    checkpoint: np.void, stream: np.ndarray, table: FrequencyTable, out: np.ndarray
) -> None:
    states = checkpoint["states"].copy()
    position = int(checkpoint["position"])
    for offset in range(0, len(out), len(states)):
        state = states[: len(out) - offset]
        slot = state & ((1 << PRECISION) - 1)
        symbol = table.symbol_at[slot.view(np.int64)].astype(np.int64)
        out[offset : offset + len(state)] = symbol
        state[:] = (
            table.frequencies[symbol] * (state >> PRECISION)
            + slot
            - table.starts[symbol]
        )
        renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
        state[renorm_lanes] = (
            state[renorm_lanes] << 32 | stream[position : position + len(renorm_lanes)]
        )
        position += len(renorm_lanes)
    if _checksum(out) != checkpoint["checksum"]:
        raise CorruptBlockError(
            "A segment was decoded to symbols that do not match its checksum."
        )


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("position", "<u8"), ("checksum", "<u4"), ("states", "<u8", (lanes,))]
    )


def _checksum(values: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(values, "<u4"))
