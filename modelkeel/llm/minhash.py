"""Word shingles and their circulant MinHash signatures (Li and Li 2022)."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from modelkeel.llm.batches import lengths_to_offsets, split_words, text_slices

_UNIVERSE_BITS = 20
_SHINGLES_PER_STEP = 256


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles of ``shingle_size`` words.

    ASCII letters are lowercased. Shorter texts produce one shingle, or none if they have no words.
    """
    for row_slice in text_slices(texts):
        words = split_words(pc.ascii_lower(texts[row_slice]))
        vocabulary = words.distinct.cast(pa.large_binary()).to_pylist()
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        # Zero-pad after each text so that short texts still form one full shingle.
        offsets = lengths_to_offsets(words.counts + shingle_size)
        padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
        padded[np.arange(len(words.codes)) + shingle_size * words.owners] = word_hashes[
            words.codes
        ]
        hashes = _hash_rows(
            np.lib.stride_tricks.sliding_window_view(padded, shingle_size)
        ).view(np.int64)
        shingle_counts = np.minimum(
            np.maximum(words.counts - shingle_size + 1, 1), words.counts
        )
        for start, count in zip(
            offsets.tolist(), shingle_counts.tolist(), strict=False
        ):
            sorted_hashes = np.sort(hashes[start : start + count])
            yield np.concatenate(
                (
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                )
            )


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a sorted shingle set."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def rows_per_band(
    threshold: float, num_hashes: int, max_false_negative_rate: float
) -> int:
    """Return the largest LSH band size within the false negative rate at ``threshold``, else 1."""
    valid_sizes = (
        band_size
        for band_size in range(1, num_hashes + 1)
        if (1 - threshold**band_size) ** (num_hashes // band_size)
        <= max_false_negative_rate
    )
    return max(valid_sizes, default=1)


class CirculantMinHash:
    """Compute MinHash signatures using only two permutations of the same universe.

    The first permutation removes any structure in the set. Signature value ``k`` is the set's
    minimum under the second, circularly shifted by ``k``. An element's values for all shifts are
    therefore contiguous in memory and can be looked up rather than computed. Shingles map into the
    universe by their high-order bits; the rare collisions barely affect similarity estimates.
    """

    def __init__(self, num_hashes: int, seed: int) -> None:
        rng = np.random.RandomState(seed)
        self.first, self.second = (
            rng.permutation(1 << _UNIVERSE_BITS).astype(np.uint32) for _ in range(2)
        )
        wrapped = np.concatenate((self.second[-num_hashes:], self.second))
        self._before = np.lib.stride_tricks.sliding_window_view(wrapped, num_hashes)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return ``min(second[first[x] - k] for x in set)`` for ``k`` from 1 to ``num_hashes``."""
        indices = self.first[shingles.view(np.uint64) >> (64 - _UNIVERSE_BITS)]
        minima = np.full(self._before.shape[1], 1 << _UNIVERSE_BITS, np.uint32)
        for start in range(0, len(indices), _SHINGLES_PER_STEP):
            values = self._before[indices[start : start + _SHINGLES_PER_STEP]]
            np.minimum(minima, values.min(axis=0), out=minima)
        return minima[::-1]


def band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each signature's LSH bands to 64-bit keys, salted by position to keep bands distinct."""
    num_bands = signatures.shape[1] // band_size
    salted = signatures[:, : num_bands * band_size] + (
        np.arange(num_bands * band_size, dtype=np.uint64) << 32
    )
    return (
        _hash_rows(salted.reshape(-1, band_size)).view(np.int64).reshape(-1, num_bands)
    )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each row using the SplitMix64 multiplier."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes += column
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> 31
    return hashes
