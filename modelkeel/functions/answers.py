"""Column expressions for extracting answers from free-text model responses."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import ColumnOrName, as_column, let, fill_null
from modelkeel.functions.text import (
    substring_after,
    substring_before,
    strip,
    remove_prefix,
)

_CODE_FENCE = "```"


@dataclass(frozen=True)
class Cleaning:
    """Response cleaning steps, applied in the order below. Unset steps are skipped.

    1. Remove each of ``prefixes`` once.
    2. Truncate at the first ``separator``.
    3. Extract the earliest match among ``candidates``.
    4. Extract the first or last ``number``.
    5. Extract group 1 of the Java regex ``pattern`` (in DOTALL mode), if it matches.
    6. Strip ``characters`` from both ends.
    """

    prefixes: Sequence[str] = ()
    separator: str | None = None
    candidates: Sequence[str] = ()
    number: Literal["first", "last"] | None = None
    pattern: str | None = None
    characters: str | None = None


def clean_reply(
    response: ColumnOrName, steps: Cleaning, prompt: ColumnOrName | None = None
) -> Column:
    """Remove any echoed ``prompt``, then apply the `Cleaning` steps. Null is treated as empty."""
    text = fill_null(response, "")
    prompt_prefixes = [] if prompt is None else [as_column(prompt)]
    for prefix in [*prompt_prefixes, *map(F.lit, steps.prefixes)]:
        text = let(text, lambda value, prefix=prefix: remove_prefix(value, prefix))
    if steps.separator:
        text = F.substring_index(text, steps.separator, 1)
    if steps.candidates:
        text = let(text, lambda value: find_first_candidate(value, steps.candidates))
    if steps.number:
        text = let(text, lambda value: extract_number(value, steps.number))
    if steps.pattern:
        text = let(
            text, lambda value: _extract_first_group(value, f"(?s){steps.pattern}")
        )
    return strip(text, steps.characters) if steps.characters else text


def find_first_candidate(text: ColumnOrName, candidates: Sequence[str]) -> Column:
    """Return the earliest candidate in the text, or an empty string. List order breaks ties."""
    escaped = (
        r"\Q" + candidate.replace(r"\E", r"\E\\E\Q") + r"\E" for candidate in candidates
    )
    return F.regexp_extract(text, "|".join(escaped), 0)


def extract_number(
    text: ColumnOrName, occurrence: Literal["first", "last"], default: str = "0"
) -> Column:
    """Extract the first or last number as a string, or ``default`` if non-empty text has none.

    Commas and spaces count as thousands separators only if every group after the first has three
    characters, so ``12 654`` is one number and ``5,6`` is two.
    """
    if occurrence not in ("first", "last"):
        raise InvalidInputError(
            f"Extract the first or the last number, not the {occurrence!r} one."
        )
    position = F.lit(1 if occurrence == "first" else -1)
    matches = F.regexp_extract_all(text, F.lit(r"-?[0-9.,\s]+"), 0)
    selected_match = F.try_element_at(
        F.filter(matches, lambda match: match.rlike("[0-9]")), position
    )
    digit_groups = F.split(
        strip(F.translate(F.rtrim(strip(selected_match), F.lit(".")), " ", ","), ","),
        ",",
    )

    def resolve_digit_groups(groups: Column) -> Column:
        invalid_groups = F.filter(
            groups, lambda group, index: (index > 0) & (F.length(group) != 3)
        )
        joined = F.when(F.size(invalid_groups) == 0, F.array_join(groups, ""))
        return F.coalesce(joined, F.try_element_at(groups, position))

    return F.when(as_column(text) == "", "").otherwise(
        fill_null(let(digit_groups, resolve_digit_groups), default)
    )


def extract_code_block(response: ColumnOrName) -> Column:
    """Extract the first Python code block, falling back to the first block, then the full response."""
    after_fence = F.coalesce(
        substring_after(response, f"{_CODE_FENCE}python"),
        substring_after(response, _CODE_FENCE),
    )
    return F.coalesce(F.substring_index(after_fence, _CODE_FENCE, 1), response)


def complete_program(
    code: ColumnOrName, prompt: ColumnOrName, entry_point: ColumnOrName
) -> Column:
    """Build a program from generated code and a prompt ending in the signature of ``entry_point``.

    If the code defines the function itself, it replaces the signature in the prompt. Otherwise it
    is appended as the function body and indented if needed.
    """
    code = as_column(code)
    def_prefix = F.concat(F.lit("def "), entry_point)
    defines_function = code.contains(def_prefix) & (
        F.instr(code, "return") > F.instr(code, "def ")
    )
    indent = F.when(code.rlike(r"^\s"), "\n").otherwise("\n    ")
    unindented = F.regexp_replace(code, r"^\s+", "")
    redefined = F.concat(substring_before(prompt, def_prefix), F.lit("\n"), unindented)
    return F.when(defines_function, redefined).otherwise(F.concat(prompt, indent, code))


def _extract_first_group(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1)).otherwise(
        text
    )
