"""Text overlap metrics between predictions and references.

Each function compares a prediction with a non-empty array of references in the same row, so tokens
are never shuffled. Repeated words and n-grams are numbered by occurrence, which reduces multiset
intersection to array intersection. Only the longest common subsequence (LCS) needs a Python UDF.
"""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelkeel.functions.columns import (
    ColumnOrName,
    as_column,
    let,
    alias_columns,
    make_row_udf,
)
from modelkeel.functions.text import normalize_text, words

ARTICLES = ("a", "an", "the")
BLEU_ORDERS = (1, 2, 3, 4)


def word_match_scores(
    prediction: ColumnOrName, references: ColumnOrName, ignore_articles: bool = True
) -> Column:
    """Compute ``(exact_match, f1)`` on normalized words, maximizing each over the references."""

    def tokenize(text: Column) -> Column:
        tokens = _normalize_words(text)
        return (
            F.filter(tokens, lambda word: ~word.isin(*ARTICLES))
            if ignore_articles
            else tokens
        )

    def compute_scores(pred_tokens: Column, ref_token_lists: Column) -> Column:
        is_exact = F.array_contains(ref_token_lists, pred_tokens)
        f1 = F.when(is_exact, 1.0).otherwise(_best_f1(pred_tokens, ref_token_lists, 1))
        return F.struct(is_exact.alias("exact_match"), f1.alias("f1"))

    return _compare_tokens(prediction, references, tokenize, compute_scores)


def rouge(prediction: ColumnOrName, references: ColumnOrName) -> Column:
    """Compute the F-measures ``(rouge1, rouge2, rouge_l)`` on normalized words (Lin 2004)."""

    def compute_rouge_n(pred_tokens: Column, ref_token_lists: Column) -> Column:
        return F.struct(
            *alias_columns(
                {f"rouge{n}": _best_f1(pred_tokens, ref_token_lists, n) for n in (1, 2)}
            )
        )

    def compute_rouge_l(
        pred_tokens: list[str], ref_token_lists: list[list[str]]
    ) -> float:
        return max(_lcs_f1(pred_tokens, ref) for ref in ref_token_lists)

    rouge_l_udf = make_row_udf(compute_rouge_l, "double")
    rouge_l = rouge_l_udf(
        _normalize_words(as_column(prediction)),
        F.transform(references, _normalize_words),
    )
    return _compare_tokens(
        prediction, references, _normalize_words, compute_rouge_n
    ).withField("rouge_l", rouge_l)


def bleu_counts(prediction: ColumnOrName, references: ColumnOrName) -> Column:
    """Count words and clipped n-gram matches per order as ``(length, closest_length, matches)``."""

    def compute_counts(pred_tokens: Column, ref_token_lists: Column) -> Column:
        def count_clipped_matches(order: int) -> Column:
            ref_ngrams = F.flatten(
                F.transform(ref_token_lists, lambda ref: _numbered_ngrams(ref, order))
            )
            return F.size(
                F.array_intersect(_numbered_ngrams(pred_tokens, order), ref_ngrams)
            )

        length_diffs = F.transform(
            ref_token_lists,
            lambda ref: F.array(F.abs(F.size(ref) - F.size(pred_tokens)), F.size(ref)),
        )
        counts = (
            F.size(pred_tokens),
            F.array_min(length_diffs)[1],
            F.array(*map(count_clipped_matches, BLEU_ORDERS)),
        )
        schema = (
            "struct<length: bigint, closest_length: bigint, matches: array<bigint>>"
        )
        return F.struct(*counts).cast(schema)

    return _compare_tokens(prediction, references, words, compute_counts)


def _normalize_words(text: Column) -> Column:
    return words(normalize_text(text))


def _compare_tokens(
    prediction: ColumnOrName,
    references: ColumnOrName,
    tokenize: Callable[[Column], Column],
    compare: Callable[[Column, Column], Column],
) -> Column:
    """Tokenize the prediction and each reference, then apply ``compare`` to the results."""
    pred_tokens = tokenize(as_column(prediction))
    ref_token_lists = F.transform(references, tokenize)
    return let(
        pred_tokens, lambda pred: let(ref_token_lists, lambda refs: compare(pred, refs))
    )


def _numbered_ngrams(tokens: Column, order: int) -> Column:
    """Return all n-grams of length ``order`` as strings suffixed with their occurrence number."""

    def build_ngram(first_token: Column, index: Column) -> Column:
        return F.concat_ws(
            " ", first_token, *(tokens[index + offset] for offset in range(1, order))
        )

    def number_occurrences(sorted_ngrams: Column) -> Column:
        def expand_runs(run_starts: Column) -> Column:
            def number_run(start: Column, run_index: Column) -> Column:
                run_length = (
                    F.coalesce(F.get(run_starts, run_index + 1), F.size(sorted_ngrams))
                    - start
                )
                occurrences = F.sequence(F.lit(1), run_length)
                return F.transform(
                    occurrences, lambda n: F.concat_ws(" ", sorted_ngrams[start], n)
                )

            return F.flatten(F.transform(run_starts, number_run))

        def index_if_run_start(ngram: Column, index: Column) -> Column:
            return F.when(~ngram.eqNullSafe(F.get(sorted_ngrams, index - 1)), index)

        return let(
            F.array_compact(F.transform(sorted_ngrams, index_if_run_start)), expand_runs
        )

    first_tokens = F.slice(
        tokens, 1, F.greatest(F.size(tokens) - (order - 1), F.lit(0))
    )
    return let(F.sort_array(F.transform(first_tokens, build_ngram)), number_occurrences)


def _best_f1(pred_tokens: Column, ref_token_lists: Column, order: int) -> Column:
    def compute_max_f1(pred_ngrams: Column) -> Column:
        def compute_f1(ref_ngrams: Column) -> Column:
            total_size = F.greatest(F.size(pred_ngrams) + F.size(ref_ngrams), F.lit(1))
            return 2 * F.size(F.array_intersect(pred_ngrams, ref_ngrams)) / total_size

        return F.array_max(
            F.transform(
                ref_token_lists,
                lambda ref: let(_numbered_ngrams(ref, order), compute_f1),
            )
        )

    return let(_numbered_ngrams(pred_tokens, order), compute_max_f1)


def _lcs_f1(pred_tokens: list[str], ref_tokens: list[str]) -> float:
    """Compute the LCS F1 score with the bit-parallel algorithm of Crochemore et al. (2001)."""
    shorter, longer = sorted((pred_tokens, ref_tokens), key=len)
    position_masks = defaultdict(int)
    for index, token in enumerate(shorter):
        position_masks[token] |= 1 << index
    dp_row = all_ones = (1 << len(shorter)) - 1
    for token in longer:
        matched = dp_row & position_masks.get(token, 0)
        dp_row = ((dp_row + matched) | (dp_row - matched)) & all_ones
    return 2 * (len(shorter) - dp_row.bit_count()) / max(len(shorter) + len(longer), 1)
