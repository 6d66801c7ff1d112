"""Column expressions for tokenizing and manipulating text. Whitespace means ASCII whitespace."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import ColumnOrName, as_column

WHITE_SPACE = " \t\n\x0b\f\r"

Tokenizer = Callable[[Column], Column]
"""Maps a text column to an array of tokens, e.g. a pandas UDF wrapping a model's tokenizer."""


def has_text(text: ColumnOrName) -> Column:
    """Check that the text is neither null nor empty."""
    return as_column(text) != ""


def strip(text: ColumnOrName, characters: str = WHITE_SPACE) -> Column:
    """Trim the given characters from both ends of the text."""
    return F.btrim(text, F.lit(characters))


def words(text: ColumnOrName) -> Column:
    """Split the text into whitespace-delimited words."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the whitespace-delimited words in the text."""
    return F.array_size(words(text))


def token_windows(tokens_col: str, size: int, overlap: int) -> Column:
    """Build sliding ``(start, tokens)`` windows of up to ``size`` tokens until all are covered."""
    if not 0 <= overlap < size:
        raise InvalidInputError(
            f"An overlap of {overlap} does not fit windows of {size}."
        )
    last_start = f"greatest(size({tokens_col}) - {overlap} - 1, 0)"
    return F.expr(
        f"""CASE WHEN size({tokens_col}) > 0 THEN transform(sequence(0, {last_start}, {size - overlap}),
            i -> struct(i AS start, slice({tokens_col}, i + 1, {size}) AS tokens)) END"""
    )


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and remove ASCII punctuation."""
    return F.regexp_replace(F.lower(text), r"\p{Punct}", "")


def remove_prefix(text: ColumnOrName, prefix: Column) -> Column:
    """Remove one leading occurrence of ``prefix``, if present."""
    text = as_column(text)
    return F.when(
        text.startswith(prefix), F.substr(text, F.length(prefix) + 1)
    ).otherwise(text)


def substring_after(text: ColumnOrName, delimiter: str) -> Column:
    """Return the substring after the first ``delimiter``, or null if it is not found."""
    position = F.instr(text, delimiter)
    return F.when(position > 0, F.substr(text, position + len(delimiter)))


def substring_before(text: ColumnOrName, delimiter: Column) -> Column:
    """Return the substring before the first ``delimiter``, or the whole text if it is not found."""
    return F.split_part(text, delimiter, F.lit(1))


def index_to_letter(index: Column) -> Column:
    """Convert a 0-based alphabet index to an uppercase letter."""
    return F.char(index + ord("A"))


def decode_utf8(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, using the replacement character for invalid sequences."""
    return F.make_valid_utf8(as_column(content).cast("string"))
