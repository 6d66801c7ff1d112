"""Collocation mining: finds names, technical terms, fixed expressions and boilerplate.

A phrase is scored by its minimum Dice coefficient over all split points, so it ranks high only if,
for every split, neither part often occurs without the other.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import collect_in_order, alias_sql_exprs
from modelkeel.llm.phrase_counts import TilingConfig, count_phrases
from modelkeel.llm.ranked_words import rank_words
from modelkeel.llm.rows import sanitize_text
from modelkeel.operators.core.joins import broadcast_if_small
from modelkeel.operators.core.ordering import with_position
from modelkeel.workspace import materialize_as_parquet

SCORE_SCALE = 1_000_000
"""The maximum score, given to a phrase whose parts occur nowhere else."""


class Mining(NamedTuple):
    """Candidate thresholds and output limit for collocation mining."""

    max_words: int = 4
    min_count: int = 30
    absorbing_percent: int = 80
    """Drop a phrase if one longer candidate accounts for at least this percentage of its count."""
    top: int | None = 2000
    """Maximum number of phrases per language, or None for no limit."""


def mine_collocations(
    docs: DataFrame,
    config: Mining = Mining(),
    tiling: TilingConfig = TilingConfig(),
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return the top collocations for each language.

    The output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    ``a`` is the phrase count, including overlaps; ``l`` and ``r`` are the counts of its parts at
    the lowest-scoring split (the first on ties); and ``n`` is the language's total word count.
    ``score`` is ``2 * SCORE_SCALE * a // (l + r)``. Ranks start at 1 and are ordered by score
    descending, count descending, then phrase. Matching is ASCII case-insensitive, and phrases never
    span a line break or a character in `ranked_words.PHRASE_DELIMITERS`.

    Null text is treated as empty and a null language as ``und``. Rows are not deduplicated, and
    other columns are ignored. Empty input, or a language with no frequent phrase, yields no rows.
    """
    if config.max_words < 2:
        raise InvalidInputError("A phrase has at least two words.")
    language = F.coalesce(F.col(language_column).cast("string"), F.lit("und"))
    texts = docs.select(sanitize_text(language), sanitize_text(text_column)).toDF(
        "lang", "text"
    )
    corpus = rank_words(texts, config.min_count, tiling.block_bytes)
    phrases = count_phrases(
        corpus, config.max_words, config.min_count, tiling.shard_words
    )
    phrases = materialize_as_parquet(phrases)
    unigram_counts = corpus.vocabulary.select(F.array("rank").alias("ranks"), "count")
    ngram_counts = phrases.filter(F.size("ranks") < config.max_words).unionByName(
        unigram_counts
    )
    scored = _select_weakest_split(
        _drop_subsumed_phrases(phrases, config), materialize_as_parquet(ngram_counts)
    )
    decoded = materialize_as_parquet(_decode_phrases(scored, corpus.vocabulary))
    ranked = with_position(decoded, ["lang"], [F.desc("score"), F.desc("a"), "phrase"])
    if config.top is not None:
        ranked = ranked.filter(F.col("position") < config.top)
    return ranked.join(broadcast_if_small(corpus.totals), "lang").selectExpr(
        "lang", "position + 1 AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _drop_subsumed_phrases(phrases: DataFrame, config: Mining) -> DataFrame:
    """Drop phrases subsumed by a longer candidate, as defined by ``absorbing_percent``.

    Checking one-word extensions is enough, since longer ones cannot be more frequent.
    """
    subphrases = "explode(transform(array(1, 2), at -> slice(ranks, at, size(ranks) - 1))) AS ranks"
    extension_counts = (
        phrases.filter("size(ranks) > 2")
        .selectExpr(subphrases, "count")
        .groupBy("ranks")
        .agg(F.max("count").alias("longer"))
    )
    longer_count, count = (
        F.col(name).cast("decimal(20, 0)") for name in ("longer", "count")
    )
    not_subsumed = longer_count.isNull() | (
        100 * longer_count < config.absorbing_percent * count
    )
    candidates = phrases.join(extension_counts, "ranks", "left").filter(not_subsumed)
    return candidates.selectExpr("ranks", "count AS a")


def _select_weakest_split(candidates: DataFrame, ngram_counts: DataFrame) -> DataFrame:
    split_columns = alias_sql_exprs(
        head="slice(ranks, 1, cut)", tail="slice(ranks, cut + 1, size(ranks))"
    )
    score_expr = f"CAST(a AS decimal(20, 0)) * {2 * SCORE_SCALE} DIV (l + r)"
    return (
        candidates.selectExpr("*", "explode(sequence(1, size(ranks) - 1)) AS cut")
        .select("*", *split_columns)
        .join(ngram_counts.toDF("head", "l"), "head")
        .join(ngram_counts.toDF("tail", "r"), "tail")
        .groupBy("ranks", "a")
        .agg(F.expr(f"min(struct({score_expr} AS score, cut, l, r)) AS weakest"))
        .select("ranks", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _decode_phrases(scored: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return (
        scored.select("*", F.posexplode("ranks").alias("place", "rank"))
        .join(vocabulary, "rank")
        .groupBy("lang", *scored.columns)
        .agg(F.array_join(collect_in_order("word", "place"), " ").alias("phrase"))
        .drop("ranks")
    )
