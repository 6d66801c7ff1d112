"""Batch text tokenization with the ``tokenizers`` library."""

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from modelkeel.errors import InvalidInputError
from modelkeel.llm.batches import to_list_array, lengths_to_offsets, split_words

_REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 500
_TRAILING_PUNCTUATION = '.,;:!?")*#$%&'
_PROBE_TEXT = f"One  word,\tthen\n\nanother's 12 3 ! END{_TRAILING_PUNCTUATION}"


class TextEncoder:
    """A tokenizer that adds no special tokens and never truncates or pads.

    ``by_word`` enables word-level caching. It requires a case-insensitive tokenizer that drops
    whitespace and never merges across whitespace or between letters and punctuation. Each distinct
    word or punctuation suffix is then encoded once and stored in a size-bounded cache, giving the
    same ids at a fraction of the cost. The tokenizer is probed to check that a letter is still a
    letter after normalization: a dotted capital I, for example, ends in a combining mark.
    """

    def __init__(self, definition: str, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._stays_apart = cache(self._is_apart_from_marks)
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._ends_word = np.zeros(self.largest_id + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [idx for token, idx in vocabulary.items() if token.endswith(suffix)]
            ] = True
        if (
            by_word
            and self._ids_of(_PROBE_TEXT)
            != self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
        ):
            raise InvalidInputError(
                "This tokenizer gives other ids when it works by word."
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and the token count per text. Texts must not be null."""
        if not self._by_word:
            ids_per_text = [
                np.array(self._ids_of(text), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text), np.array(
                [len(ids) for ids in ids_per_text]
            )
        words = split_words(texts)
        parts = _split_trailing_punctuation(
            words.distinct.cast(pa.string()), self._stays_apart
        )
        parts = parts.dictionary_encode()
        ids_per_part = self._look_up(parts.dictionary).take(parts.indices)
        ids_per_distinct_word = pa.ListArray.from_arrays(
            ids_per_part.offsets[::2], ids_per_part.values
        )
        ids_per_word = ids_per_distinct_word.take(words.codes)
        counts = np.bincount(
            words.owners, ids_per_word.value_lengths().to_numpy(), len(texts)
        )
        return ids_per_word.flatten().to_numpy(), counts.astype(np.int64)

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _is_apart_from_marks(self, letter: str) -> bool:
        return self._ids_of(f"{letter}.") == self._ids_of(letter) + self._ids_of(".")

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, tokenizing only cache misses."""
        matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        misses = np.flatnonzero(cache_indices < 0)
        alpha_misses = misses[is_alpha[misses]]
        other_misses = misses[~is_alpha[misses]]
        new_indices = np.concatenate((alpha_misses, other_misses))
        cache_indices[new_indices] = len(self._known_words) + np.arange(
            len(new_indices)
        )
        new_words = words.take(new_indices)
        new_ids = [
            *map(self._encode_letters, _iter_word_batches(words.take(alpha_misses))),
            *map(self._encode_words, _iter_word_batches(words.take(other_misses))),
        ]
        all_ids = pa.concat_arrays([self._known_ids, *new_ids])
        if (
            self._known_words.nbytes + new_words.nbytes + all_ids.nbytes
            <= _REMEMBERED_BYTES
        ):
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = all_ids
        return all_ids.take(cache_indices)

    def _encode_letters(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one string (twice as fast) if the vocabulary has end-of-word markers."""
        text = pc.binary_join(to_list_array(words, [len(words)]), " ").to_pylist()
        (encoded,) = self._tokenizer.encode_batch_fast(text, add_special_tokens=False)
        ids = np.array(encoded.ids, np.uint32)
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != len(words):
            return self._encode_words(words)
        return to_list_array(ids, np.diff(end_offsets, prepend=0))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_pylist()
        encoded = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(np.array(encoded.ids, np.uint32), lengths)


def _iter_word_batches(words: pa.Array) -> Iterator[pa.Array]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        yield words[start : start + _WORDS_PER_CALL]


def _split_trailing_punctuation(
    words: pa.StringArray, can_split_after: Callable[[str], bool]
) -> pa.StringArray:
    """Split each word into two strings: its ASCII-lowercased letters and trailing punctuation.

    Words that cannot be split this way are returned unchanged, followed by an empty string.
    """
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    last_chars = pc.utf8_slice_codeunits(stems, -1).dictionary_encode()
    is_boundary = pa.array(
        map(can_split_after, last_chars.dictionary.to_pylist()), pa.bool_()
    )
    is_splittable = pc.and_(
        pc.utf8_is_alpha(stems), is_boundary.take(last_chars.indices)
    )
    normalized = pc.if_else(is_splittable, pc.ascii_lower(words), words)
    sizes = pc.binary_length(words).to_numpy()
    stem_sizes = np.where(is_splittable, pc.binary_length(stems), sizes)
    offsets = lengths_to_offsets(
        np.column_stack((stem_sizes, sizes - stem_sizes)).ravel()
    ).astype(np.int32)
    return pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), normalized.buffers()[2]
    )
