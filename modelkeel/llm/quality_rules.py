"""Document quality rules based on text statistics and per-host boilerplate line removal.

Implemented entirely with DataFrame functions. Words are delimited by ASCII whitespace, and lines
by line feeds.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import ColumnOrName, let, alias_columns, fill_null
from modelkeel.functions.text import word_count, words
from modelkeel.llm.expressions import ngram_hashes, split_lines, places, remove_lines
from modelkeel.llm.rows import ROW_KEY_COLUMNS, keyed, unpack_row
from modelkeel.operators.core.frames import with_columns_evaluated_once
from modelkeel.operators.core.joins import broadcast_if_small, join_per_key
from modelkeel.workspace import materialize_as_parquet

_FEW_REPEATS_THRESHOLD = 64
"""Maximum number of duplicate hashes to compare each n-gram against, keeping the lookup linear."""


class QualityRules(NamedTuple):
    """Quality thresholds that a document must meet."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    """Maximum percentage of words covered by n-grams that occur more than once in the text."""
    max_line_documents: int = 10
    max_line_share: float = 0.001
    """A line is removed if its document frequency within a host exceeds both of these limits."""
    min_remaining_share: float = 0.25
    """Minimum fraction of a document's words that must remain after boilerplate removal."""
    max_share_documents: int = 1000
    """Cap on the document count allowed by ``max_line_share``, regardless of host size."""


def apply_quality_rules(
    docs: DataFrame,
    host: ColumnOrName,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each host's boilerplate lines and evaluate the quality rules for every document.

    Adds the fields of `text_counts`, computed on the original text, and:

    - ``base_failed``: the document has too few words, or too many in repeated n-grams.
    - ``clean_text``, ``n_removed_lines``, ``n_removed_words``: results of boilerplate removal.
    - ``depleted``: lines were removed, and the remaining word count or fraction is too low.
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    Line matching ignores case, whitespace and ASCII punctuation, and treats all numbers as equal.
    Lines that are empty after normalization are never removed. Null hosts form their own group.
    Rows with the same id (including null) and text count as one document. Null and empty texts
    have counts of 0 and fail; a null text stays null.
    """
    rows = keyed(docs, id_column, text_column, host=host)
    removals = (
        _find_boilerplate_lines(rows, rules)
        .groupBy("host", *ROW_KEY_COLUMNS)
        .agg(F.collect_set(F.struct("number", "words")).alias("removed"))
    )
    with_counts = with_columns_evaluated_once(
        rows, counts=text_counts(F.col("text"), rules.repeat_window)
    )
    joined = join_per_key(
        with_counts.drop("text"), removals, ["host", *ROW_KEY_COLUMNS], "left"
    )

    counts = {
        name: F.col("counts")[name]
        for name in with_counts.schema["counts"].dataType.names
    }
    total_words = counts["n_words"]
    removed_words = fill_null(
        F.aggregate("removed.words", F.lit(0).cast("long"), lambda acc, x: acc + x), 0
    )
    is_repetitive = (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * total_words
    )
    base_failed = (total_words < rules.min_words) | is_repetitive
    required_words = F.greatest(
        F.lit(rules.min_words), rules.min_remaining_share * total_words
    )
    depleted = (removed_words > 0) & (total_words - removed_words < required_words)
    return unpack_row(
        joined,
        **counts,
        base_failed=base_failed,
        kept=~base_failed & ~depleted,
        n_removed_lines=fill_null(F.array_size("removed"), 0).cast("long"),
        n_removed_words=removed_words,
        depleted=depleted,
        clean_text=remove_lines(F.col("row")[text_column], "removed.number"),
    )


def text_counts(text: Column, repeat_window: int = 5) -> Column:
    """Return a struct of counts for a non-null text.

    - ``n_words``: number of words.
    - ``word_chars``: total code points in words.
    - ``n_symbols``: see `symbol_count`.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any occurrence of a repeated n-gram.
    """
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(r"\S"))
    n_dup_lines = let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )

    def build_counts(found: Column) -> Column:
        values = {
            "n_words": F.size(found),
            "word_chars": F.length(F.array_join(found, "")),
            "n_symbols": symbol_count(text),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": _count_repeated_words(found, repeat_window),
        }
        return F.struct(
            *alias_columns({name: value.cast("long") for name, value in values.items()})
        )

    return let(words(text), build_counts)


def symbol_count(text: Column) -> Column:
    """Count occurrences of the characters ``# * $ % & | < >`` in a text."""
    return F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, "[#*$%&|<>]+", "")
    )


def _count_repeated_words(found: Column, window: int) -> Column:
    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts, lambda s, i: F.least(F.get(starts, i + 1) - s, F.lit(window))
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    return let(
        let(ngram_hashes(found, window), _find_duplicate_positions), count_covered_words
    )


def _find_duplicate_positions(hashes: Column) -> Column:
    """Return the sorted positions of hashes that occur more than once.

    Sorting plain hashes is several times faster than sorting (hash, position) structs, so find the
    duplicates that way first and look up their positions directly when there are only a few.
    """

    def find_adjacent_duplicates(sorted_hashes: Column) -> Column:
        return F.filter(sorted_hashes, lambda h, i: h == F.get(sorted_hashes, i + 1))

    def find_positions(duplicates: Column) -> Column:
        positions = F.filter(
            places(F.size(hashes)), lambda i: F.array_contains(duplicates, hashes[i])
        )
        return (
            F.when(F.size(duplicates) == 0, F.array())
            .when(F.size(duplicates) <= _FEW_REPEATS_THRESHOLD, positions)
            .otherwise(_starts_by_sorting(hashes))
        )

    return let(let(F.sort_array(hashes), find_adjacent_duplicates), find_positions)


def _starts_by_sorting(hashes: Column) -> Column:
    """Compute `_find_duplicate_positions` in O(n log n), regardless of the duplicate count."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_entries, index + offset)["hash"] for offset in (-1, 1)
            )
            return (entry["hash"] == prev_hash) | (entry["hash"] == next_hash)

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    entries = F.transform(
        hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
    )
    return let(F.sort_array(entries), find_duplicate_starts)


def _find_boilerplate_lines(rows: DataFrame, rules: QualityRules) -> DataFrame:
    """Return all occurrences of lines that exceed their host's document frequency limits.

    Lines are hashed first, so their text is never shuffled.
    """
    normalized = F.regexp_replace(F.lower("line"), r"[\s\p{Punct}]+", "")
    lines = materialize_as_parquet(
        rows.select(
            "host",
            *ROW_KEY_COLUMNS,
            F.posexplode(split_lines("text")).alias("number", "line"),
        )
        .filter(F.col("line").rlike(r"[^\s\p{Punct}]"))
        .select(
            "host",
            *ROW_KEY_COLUMNS,
            "number",
            word_count("line").alias("words"),
            F.xxhash64(F.regexp_replace(normalized, "[0-9]+", "0")).alias("line_hash"),
        )
    )
    doc_count = F.count_distinct(F.struct(*ROW_KEY_COLUMNS))
    host_sizes = lines.groupBy("host").agg(doc_count.alias("host_documents"))
    repeated_lines = (
        lines.groupBy("host", "line_hash")
        .agg(doc_count.alias("documents"))
        .filter(F.col("documents") > rules.max_line_documents)
    )
    host_threshold = rules.max_line_share * F.col("host_documents")
    frequent_lines = (
        join_per_key(repeated_lines, host_sizes, ["host"])
        .filter(
            F.col("documents")
            > F.least(host_threshold, F.lit(rules.max_share_documents))
        )
        .select(F.struct("host", "line_hash").alias("frequent"))
    )
    is_frequent = F.struct("host", "line_hash") == F.col("frequent")
    return lines.join(broadcast_if_small(frequent_lines), is_frequent, "left_semi")
