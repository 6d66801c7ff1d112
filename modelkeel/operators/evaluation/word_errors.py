"""Word error rate (WER) metric, which also serves as an example `RowEvaluator` implementation."""

from collections import Counter, defaultdict
from collections.abc import Sequence


class WordErrorRate:
    """Word-level edit distance from predictions to references, divided by the reference word count.

    Text is tokenized on ASCII whitespace. Null text is treated as empty.
    """

    metrics = (
        "results bigint, edits bigint, reference_words bigint, word_error_rate double"
    )

    def summarize(
        self, predictions: list[str | None], references: list[str | None]
    ) -> Counter:
        """Count the rows, edits and reference words in a batch."""
        state = Counter()
        for pair in zip(predictions, references, strict=True):
            pred_words, ref_words = ((text or "").encode().split() for text in pair)
            state.update(
                results=1,
                edits=edit_distance(pred_words, ref_words),
                reference_words=len(ref_words),
            )
        return state

    def merge(self, state: Counter, other: Counter) -> Counter:
        """Add the partial counts in ``other`` to ``state`` and return it."""
        state.update(other)
        return state

    def finish(self, state: Counter) -> dict:
        """Return the totals and the WER, which is null if there are no reference words."""
        word_count = state["reference_words"]
        return {
            **state,
            "word_error_rate": state["edits"] / word_count if word_count else None,
        }


def edit_distance(source: Sequence, target: Sequence) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    shorter, longer = sorted((source, target), key=len)
    token_masks = defaultdict(int)
    for position, token in enumerate(shorter):
        token_masks[token] |= 1 << position
    # Each bit vector has one bit per row of the current DP matrix column. vp/vn mark positive and
    # negative vertical deltas (from the row above), and hp/hn mark the horizontal ones.
    vp = row_mask = (1 << len(shorter)) - 1
    vn = 0
    for token in longer:
        matches = token_masks.get(token, 0) | vn
        diagonal_zero = ((matches & vp) + vp) ^ vp | matches
        hp = (vn | ~(diagonal_zero | vp)) << 1 | 1
        hn = (vp & diagonal_zero) << 1
        vp = (hn | ~(diagonal_zero | hp)) & row_mask
        vn = hp & diagonal_zero & row_mask
    return len(longer) + vp.bit_count() - vn.bit_count()
