"""Document-level features for classifying text quality in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelkeel.llm.batches import (
    WordBatch,
    drop_empty_strings,
    split_words,
    text_slices,
)

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": string.whitespace.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>=_~^\\",
    "brackets": b"()[]{}",
    "non_ascii": bytes(range(128, 256)),
}
_GRAM_LENGTHS = (1, 2, 5)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of finite features per text. ``texts`` must be non-empty and have no nulls."""
    chunk_stats = [
        compute_named_statistics(texts[chunk]) for chunk in text_slices(texts)
    ]
    return np.vstack([np.column_stack(list(stats.values())) for stats in chunk_stats])


def compute_named_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the columns of `text_statistics` by name. Ratios with a zero denominator are 0."""
    words = split_words(texts)
    lines = drop_empty_strings(pc.split_pattern(texts, "\n"))
    return {
        "words": words.counts,
        "words_per_line": _safe_ratio(words.counts, lines.counts),
        "repeated_lines": _duplicate_ngram_ratio(lines, 1),
        **{
            f"repeated_{n}_grams": _duplicate_ngram_ratio(words, n)
            for n in _GRAM_LENGTHS
        },
        "commonest_word": _top_word_ratio(words),
        **_mean_word_features(words),
        **_byte_class_ratios(texts),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _byte_class_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    contents = texts.cast(pa.large_binary()).to_pylist()
    counts = np.array(
        [np.bincount(np.frombuffer(c, np.uint8), minlength=256) for c in contents]
    )
    sizes = counts.sum(axis=1)
    return {
        name: _safe_ratio(counts[:, list(members)].sum(axis=1), sizes)
        for name, members in _BYTE_CLASSES.items()
    }


def _mean_word_features(words: WordBatch) -> dict[str, np.ndarray]:
    """Compute features once per distinct word, then average them over each text."""
    length = pc.utf8_length(words.distinct)
    features = {
        "word_length": length,
        "short_words": pc.less_equal(length, 3),
        "long_words": pc.greater_equal(length, 16),
        "plain_words": pc.utf8_is_alpha(words.distinct),
        "shouted_words": pc.utf8_is_upper(words.distinct),
        "capitalised_words": pc.utf8_is_title(words.distinct),
        "sentence_ends": pc.ends_with(words.distinct, "."),
    }
    means = {}
    for name, values in features.items():
        per_word = values.to_numpy(zero_copy_only=False)[words.codes]
        means[name] = _safe_ratio(
            np.bincount(words.owners, per_word, len(words.counts)), words.counts
        )
    return means


def _duplicate_ngram_ratio(words: WordBatch, n: int) -> np.ndarray:
    """Return the fraction of each text's n-grams that duplicate an earlier one."""
    n_ngrams = max(len(words.codes) - n + 1, 0)
    text_ids = words.owners[:n_ngrams]
    hashes = text_ids.astype(np.uint64)
    for offset in range(n):
        hashes = hashes * _ODD_MULTIPLIER + words.codes[
            offset : offset + n_ngrams
        ].astype(np.uint64)
    # Put the text index in the high bits so that a single sort groups n-grams by text and hash.
    hash_bits = np.uint64(63 - len(words.counts).bit_length())
    keys = text_ids.astype(np.uint64) << hash_bits | hashes * _ODD_MULTIPLIER >> (
        64 - hash_bits
    )
    keys = np.sort(keys[text_ids == words.owners[n - 1 :]])
    duplicate_text_ids = (keys[1:][keys[1:] == keys[:-1]] >> hash_bits).astype(np.int64)
    return _safe_ratio(
        np.bincount(duplicate_text_ids, minlength=len(words.counts)),
        words.counts - n + 1,
    )


def _top_word_ratio(words: WordBatch) -> np.ndarray:
    text_word_keys, counts = np.unique(
        words.owners << 32 | words.codes, return_counts=True
    )
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, text_word_keys >> 32, counts)
    return _safe_ratio(max_counts, words.counts)
