"""Byte-pair encoding (BPE) by left-to-right backtracking, without merging over the full text.

A sequence of pieces is the BPE encoding if and only if every adjacent pair is *compatible*: running
BPE on the pair's concatenation yields the same two pieces. The tokenizer tries the longest match at
each position first, and falls back to shorter ones if it is incompatible with the previous piece or
reaches a dead end. Every prefix has exactly one valid encoding, so a failed position is never
revisited and the running time is linear in the text length.
"""

from functools import lru_cache

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 18
_MISSING_PIECE_SCORE = float("-inf")


class BacktrackingTokenizer:
    """BPE tokenizer over the vocabulary in ``scores``. Any single character is a valid piece."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = scores
        self._automaton = ahocorasick.Automaton()
        self._next_shorter = {}
        for piece in (piece for piece in scores if len(piece) > 1):
            self._automaton.add_word(piece, (len(piece) - 1, piece))
            prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
            self._next_shorter[piece] = next(
                filter(scores.__contains__, prefixes), piece[0]
            )
        self._automaton.make_automaton()
        self._are_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._merge_again)

    def cut(self, text: str) -> list[str]:
        """Tokenize ``text`` and return its pieces in order."""
        longest = self._longest_matches(text)
        size = len(text)
        failed = bytearray(size // 8 + 1)
        pieces, position, piece = [""], 0, longest[0]
        while position < size:
            end = position + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and self._are_compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                position, piece = end, longest[end]
                continue
            while len(piece) == 1:
                failed[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)
            piece = self._next_shorter[piece]
        return pieces[1:]

    def _longest_matches(self, text: str) -> list[str]:
        """Return the longest piece starting at each position; the automaton reports it last."""
        longest = [*text, ""]
        for end_index, (offset, piece) in (
            self._automaton.iter(text) if self._next_shorter else ()
        ):
            longest[end_index - offset] = piece
        return longest

    def _merge_again(self, left: str, right: str) -> bool:
        """Return whether BPE on ``left + right`` reproduces both pieces.

        ``left`` is empty at the start of a text.
        """
        get_score = self._scores.get
        parts = list(left + right)
        pair_scores = [
            get_score(a + b, _MISSING_PIECE_SCORE)
            for a, b in zip(parts, parts[1:], strict=False)
        ]
        while pair_scores and (best_score := max(pair_scores)) > _MISSING_PIECE_SCORE:
            i = pair_scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del pair_scores[i]
            if i:
                pair_scores[i - 1] = get_score(
                    parts[i - 1] + parts[i], _MISSING_PIECE_SCORE
                )
            if i < len(pair_scores):
                pair_scores[i] = get_score(
                    parts[i] + parts[i + 1], _MISSING_PIECE_SCORE
                )
        return parts == ([left, right] if left else [right])
