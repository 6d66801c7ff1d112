"""Detect licenses by sentence matching (German, Manabe and Inoue 2010).

Each text is split into sentences, and license-related ones are normalized and mapped to known
sentence identifiers. Ordered rules then match identifier sequences, which distinguishes licenses
that share most of their wording. The scan is a single projection with no shuffle or Python UDFs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import let, lookup, alias_columns, fill_null
from modelkeel.llm.license_rules import (
    CATEGORIES,
    COMMON_LICENSES,
    LONE_RESERVATION,
    RESERVATION,
    UNKNOWN_GRANT,
    LicenseCatalog,
)
from modelkeel.llm.rows import pack_row, unpack_row
from modelkeel.operators.core.frames import with_columns_evaluated_once

# Sentences end at terminal punctuation (except in "v.") or a line that is blank apart from comment
# markers. License texts are hard-wrapped, so a single newline only counts before a "License:" field.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b[Vv]\.)\s|\n[ \t\r#*/;-]*+(?:\n|(?=[Ll]icen[cs]e:))"
)
_NOTICE_SENTENCES = 3


def with_licenses(
    docs: DataFrame,
    catalog: LicenseCatalog = COMMON_LICENSES,
    text_column: str = "text",
) -> DataFrame:
    """Scan each document's full text and add columns for the detected licenses.

    - ``licenses``: sorted license names; SPDX identifiers where the wording determines a version.
    - ``license_category``: the most restrictive of their `CATEGORIES`.
    - ``license_sentences``: the evidence, as 0-based sentence ``number`` and ``identifier``.

    Unrelated sentences may appear between those that a rule matches. A grant of a license missing
    from the catalog yields ``Unknown``; bare mentions and negated grants are ignored. Texts with no
    matches, including null and empty ones, get empty arrays and a null category. Rows are
    processed independently, so duplicates are preserved and empty input returns no rows. Output
    columns overwrite input columns of the same name; all others pass through.
    """
    rows = pack_row(docs, text=fill_null(text_column, ""))
    rows = with_columns_evaluated_once(
        rows, evidence=_extract_sentence_ids(F.col("text"), catalog)
    )
    rows = with_columns_evaluated_once(
        rows, identifiers=_mark_standalone_reservations(F.col("evidence"))
    )
    rows = with_columns_evaluated_once(
        rows, licenses=_apply_rules(F.col("identifiers"), catalog)
    )
    rank_by_license = {
        rule.license: CATEGORIES.index(rule.category) for rule in catalog.rules
    }
    strictest_rank = F.array_max(
        F.transform("licenses", lambda name: lookup(name, rank_by_license))
    )
    return unpack_row(
        rows,
        licenses="licenses",
        license_category=F.get(F.lit(list(CATEGORIES)), strictest_rank),
        license_sentences="evidence",
    )


def _normalize_sentence(sentence: Column) -> Column:
    expanded = F.regexp_replace(F.lower(sentence), r"n['’]t\b", " not")
    expanded = F.regexp_replace(expanded, r"(?<=[0-9])\+", " or later")
    cleaned = F.regexp_replace(expanded, r"[^a-z0-9.]|(?<![0-9])\.|\.(?![0-9])", " ")
    single_spaced = F.trim(F.regexp_replace(cleaned, " +", " "))
    return F.replace(single_spaced, F.lit("licence"), F.lit("license"))


def _extract_sentence_ids(text: Column, catalog: LicenseCatalog) -> Column:
    """Extract sentence numbers and identifiers in text order. A sentence may match several."""
    keyword_pattern = f"(?i){catalog.keywords}"

    def match_identifiers(sentence: Column) -> Column:
        matches = [
            F.struct(
                *alias_columns(
                    {
                        "at": F.regexp_instr(sentence, F.lit(pattern)),
                        "name": F.lit(name),
                    }
                )
            )
            for name, pattern in catalog.sentences.items()
        ]
        known_ids = F.sort_array(
            F.filter(F.array(*matches), lambda match: match["at"] > 0)
        )["name"]
        fallback_ids = F.filter(
            F.lit([UNKNOWN_GRANT]), lambda _: sentence.rlike(catalog.grant)
        )
        return let(
            known_ids, lambda ids: F.when(F.size(ids) > 0, ids).otherwise(fallback_ids)
        )

    def extract_evidence(sentence: Column, index: Column) -> Column:
        entries = F.transform(
            let(_normalize_sentence(sentence), match_identifiers),
            lambda identifier: F.struct(
                index.alias("number"), identifier.alias("identifier")
            ),
        )
        return F.when(sentence.rlike(keyword_pattern), entries).otherwise(F.array())

    sentences = F.when(
        text.rlike(keyword_pattern), F.split(text, _SENTENCE_END_PATTERN)
    ).otherwise(F.array())
    return F.flatten(F.transform(sentences, extract_evidence))


def _mark_standalone_reservations(evidence: Column) -> Column:
    """Return the identifiers, relabeling any "all rights reserved" outside a longer notice.

    Consecutive reservations, as from multiple copyright holders, are deduplicated to the last one.
    """

    def resolve_identifier(entry: Column, index: Column) -> Column:
        prev_number, next_number = (
            F.get(evidence, index + offset)["number"] for offset in (-1, 1)
        )
        gap = F.least(entry["number"] - prev_number, next_number - entry["number"])
        is_standalone = (entry["identifier"] == RESERVATION) & (gap > _NOTICE_SENTENCES)
        return F.when(is_standalone, LONE_RESERVATION).otherwise(entry["identifier"])

    def deduplicate_reservations(identifiers: Column) -> Column:
        def is_duplicate(identifier: Column, index: Column) -> Column:
            return (identifier == RESERVATION) & F.get(
                identifiers, index + 1
            ).eqNullSafe(RESERVATION)

        return F.filter(
            identifiers, lambda identifier, index: ~is_duplicate(identifier, index)
        )

    return let(F.transform(evidence, resolve_identifier), deduplicate_reservations)


def _apply_rules(identifiers: Column, catalog: LicenseCatalog) -> Column:
    """Return the matching licenses. Rules run in order and consume the identifiers they match."""

    def make_state(remaining: Column, licenses: Column) -> Column:
        return F.struct(remaining.alias("rest"), licenses.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(acc["rest"], rule["pattern"], F.lit("<>"))
        next_state = make_state(
            remaining, F.array_append(acc["found"], rule["license"])
        )
        return F.when(
            F.regexp_like(acc["rest"], rule["pattern"]), next_state
        ).otherwise(acc)

    rules = F.arrays_zip(
        F.lit([rule.license for rule in catalog.rules]).alias("license"),
        F.lit([_sequence_pattern(rule.sentences) for rule in catalog.rules]).alias(
            "pattern"
        ),
    )
    empty_array = F.array().cast("array<string>")
    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    matched_licenses = F.aggregate(
        rules, make_state(sequence, empty_array), apply_rule
    )["found"]
    return F.when(
        F.size(identifiers) > 0, F.sort_array(F.array_distinct(matched_licenses))
    ).otherwise(empty_array)


def _sequence_pattern(sentences: str) -> str:
    """Convert a rule's identifiers to a regex over a sequence serialized as ``<one><two>``."""

    def to_regex(element: str) -> str:
        if element.endswith(("?", "*")):
            return f"(?:<(?:{element[:-1]})>){element[-1]}+"
        return f"<(?:{element})>"

    return "".join(map(to_regex, sentences.split()))
