"""Vectorised SentencePiece text normalisation, applied to each batch before tokenisation."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelkeel.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from modelkeel.llm.piece_model import SPACE_MARK, CharacterMap, PieceModel

# Bit masks for a unit of the double-array trie that stores the normalisation rules.
_LABEL = 0x800000FF
_VALUE = 0x7FFFFFFF
_ENDS_A_RULE = 1 << 8
_IS_FAR = 1 << 9
_NO_REPLACEMENT = -1


def normalize(texts: pa.Array, model: PieceModel) -> pa.Array:
    """Apply the model's normalisation rules to ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.string())
    prefixes = pc.if_else(pc.equal(texts, ""), "", " " * model.adds_space)
    if model.character_map:
        texts = _apply_character_map(texts, model)
    if model.squeezes_spaces:
        texts = pc.replace_substring_regex(pc.ascii_ltrim(texts, " "), "  +", " ")
    texts = pc.binary_join_element_wise(
        prefixes, pc.replace_substring(texts, SPACE_MARK, " "), ""
    )
    return pc.ascii_rtrim(texts, " ") if model.squeezes_spaces else texts


def _apply_character_map(texts: pa.Array, model: PieceModel) -> pa.Array:
    """Apply rules using leftmost-longest matching, leaving reserved pieces unchanged."""
    data, offsets = get_bytes_and_offsets(texts)
    match_lengths, target_offsets = _match_longest_rules(
        data, offsets, model.character_map
    )
    if model.reserved:
        reserved_pattern = model.reserved.pattern.replace(re.escape(" "), SPACE_MARK)
        lookahead = re.compile(f"(?={reserved_pattern})".encode())
        for text_start, text_end in zip(offsets, offsets[1:], strict=False):
            for match in lookahead.finditer(data, text_start, text_end):
                match_lengths[match.start()], target_offsets[match.start()] = (
                    len(match[1]),
                    _NO_REPLACEMENT,
                )

    starts, last_match_end = [], 0
    for start in np.flatnonzero(match_lengths).tolist():
        if start >= last_match_end:
            last_match_end = start + match_lengths.item(start)
            starts += [start] * (target_offsets.item(start) != _NO_REPLACEMENT)
    starts = np.array(starts, np.int64)
    boundaries = np.unique(
        np.concatenate((offsets, starts, starts + match_lengths[starts]))
    )
    # Each span between two boundaries comes from either the original text or the replacements.
    replacements = model.character_map.replacements.split(b"\0")
    replacement_offsets = lengths_to_offsets(
        [len(replacement) + 1 for replacement in replacements]
    )
    span_indices = len(replacements) + np.arange(len(boundaries) - 1)
    span_indices[np.searchsorted(boundaries, starts)] = np.searchsorted(
        replacement_offsets, target_offsets[starts]
    )
    span_pool = pa.concat_arrays(
        [pa.array(replacements), to_binary_array(data, np.diff(boundaries))]
    )
    data, span_offsets = get_bytes_and_offsets(span_pool.take(span_indices))
    return to_binary_array(
        data, np.diff(span_offsets[np.searchsorted(boundaries, offsets)])
    ).cast(pa.string())


def _match_longest_rules(
    data: np.ndarray, offsets: np.ndarray, character_map: CharacterMap
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and replacement offset of the longest rule starting at each byte.

    The trie is traversed from all character positions at once, advancing one byte per iteration.
    """
    units = np.frombuffer(character_map.trie, "<u4")
    child_offsets = units >> 10 << ((units & _IS_FAR) >> 6)
    match_lengths, target_offsets = np.zeros((2, len(data)), np.int32)
    is_interior = np.ones(len(data) + 1, bool)
    is_interior[offsets] = False
    starts = np.flatnonzero(data & 0xC0 != 0x80)
    depth = 0
    nodes = np.full(len(starts), child_offsets[0])
    while len(starts):
        labels = data[starts + depth]
        has_child = units[nodes ^ labels] & _LABEL == labels
        starts = starts[has_child]
        children = (nodes ^ labels)[has_child]
        depth = depth + 1
        nodes = children ^ child_offsets[children]
        is_terminal = units[children] & _ENDS_A_RULE > 0
        match_lengths[starts[is_terminal]], target_offsets[starts[is_terminal]] = (
            depth,
            units[nodes[is_terminal]] & _VALUE,
        )
        has_next_byte = is_interior[starts + depth]
        starts = starts[has_next_byte]
        nodes = nodes[has_next_byte]
    return match_lengths, target_offsets
