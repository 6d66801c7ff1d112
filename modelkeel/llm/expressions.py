"""Column expressions for texts and word arrays, all O(n) or O(n log n) in the input length.

Higher-order functions evaluate the lambda body once per element, so any array indexed inside a
lambda must be a precomputed column or be bound with `let`.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelkeel.functions.columns import ColumnOrName, as_column, let


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def places(count: Column) -> Column:
    """Return an array of indices from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def get_consecutive_elements(items: Column, start: Column, length: int) -> list[Column]:
    """Return ``length`` consecutive array elements from the 0-based index ``start``."""
    return [
        F.get(items, start + offset if offset else start) for offset in range(length)
    ]


def ngram_hashes(words: Column, length: int) -> Column:
    """Return a 64-bit hash for each n-gram of ``length`` words, in order."""
    start_indices = places(F.size(words) - (length - 1))
    return F.transform(
        start_indices,
        lambda start: F.xxhash64(*get_consecutive_elements(words, start, length)),
    )


def split_lines(text: ColumnOrName) -> Column:
    """Split the text on line feeds, keeping empty lines."""
    return F.split(text, "\n")


def remove_lines(text: ColumnOrName, line_numbers: ColumnOrName) -> Column:
    """Remove lines by 0-based index; return the text unchanged if ``line_numbers`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(places(F.size(lines)), line_numbers)
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    skip_removal = as_column(line_numbers).isNull()
    return F.when(skip_removal, as_column(text)).otherwise(
        let(split_lines(text), join_remaining_lines)
    )
