"""Column expressions for parsing LaTeX math solutions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelkeel.functions.columns import ColumnOrName, as_column

# (pattern, replacement) rules that normalize equivalent notation, applied in this order.
NORMALIZATIONS = (
    (r"\n", ""),
    (r"\\!", ""),
    (r"\\\\", r"\\"),
    (r"tfrac", "frac"),
    (r"dfrac", "frac"),
    (r"\\left", ""),
    (r"\\right", ""),
    (r"\^\{\\circ\}", ""),
    (r"\^\\circ", ""),
    (r"\\\$", ""),
    (r"(?s)\\text\{ .*", ""),
    (r"\\%", ""),
    (r"(?<![^ {])\.", "0."),
    (r"(\\sqrt)([^{])", "$1{$2}"),
    (r"(\\frac)([^{])([^{])", "$1{$2}{$3}"),
    (r"(\\frac)([^{])", "$1{$2}"),
)


def normalize_solution(solution: ColumnOrName) -> Column:
    """Apply the `NORMALIZATIONS` rules to a solution."""
    text = as_column(solution)
    for pattern, replacement in NORMALIZATIONS:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def extract_last_boxed(solution: ColumnOrName) -> Column:
    r"""Extract the braced content of the last ``\boxed``, or null if missing or unbalanced."""
    suffix = F.substring_index(solution, r"\boxed", -1)
    after_brace = F.substr(suffix, F.lit(2))

    def consume_token(state: Column, token: Column) -> Column:
        depth = state["depth"] + F.when(token == "{", 1).when(
            token == "}", -1
        ).otherwise(0)
        next_state = F.struct(
            depth.alias("depth"), (state["read"] + F.length(token)).alias("read")
        )
        return F.when(state["depth"] == 0, state).otherwise(next_state)

    length = F.aggregate(
        F.regexp_extract_all(after_brace, F.lit("[{}]|[^{}]+"), 0),
        F.expr("struct(1 AS depth, 0 AS read)"),
        consume_token,
        lambda state: F.when(state["depth"] == 0, state["read"] - 1),
    )
    has_opening_brace = as_column(solution).contains(r"\boxed") & suffix.startswith("{")
    return F.when(has_opening_brace, F.substr(after_brace, F.lit(1), length))
