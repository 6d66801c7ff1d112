"""Measure how word usage diverges between the sources of a corpus, per language.

Each source's smoothed term frequencies are compared with those of every other source, and of the
whole language, using triangular discrimination (Topsoe 2000): the sum of ``(p - q)^2 / (p + q)``.
Frequencies are integers scaled by 1e9, so results are exact and independent of summation order.

Texts are read once and never shuffled; each task pre-aggregates term counts with `term_packing`.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs, alias_columns
from modelkeel.llm.batches import text_slices
from modelkeel.llm.rows import sanitize_text
from modelkeel.llm.term_packing import TermCounter
from modelkeel.operators.core.joins import broadcast_if_small
from modelkeel.operators.core.ordering import top_per_group
from modelkeel.workspace import materialize_as_parquet

FREQUENCY_SCALE = 1_000_000_000

_GROUP_KEYS = ["lang", "source"]
_TALLY_BYTES = 32 << 20
_TERM_COUNTS_SCHEMA = (
    "lang string, source string, term string, occurrences long, documents long"
)


class Audit(NamedTuple):
    """Vocabulary, smoothing, reporting and tiling settings for `audit_sources`."""

    min_documents: int = 10
    """Minimum document frequency for a term to be included in a language's vocabulary."""
    smoothing: int = 2
    """Pseudocount added to the count of every vocabulary term; must be at least 1."""
    top_terms: int = 10
    tile_sources: int = 64
    tile_terms: int = 4096
    """Each task compares two tiles of about ``tile_sources`` sources over ``tile_terms`` terms."""


def audit_sources(
    docs: DataFrame,
    audit: Audit = Audit(),
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Rank pairwise divergences and overused terms for each ``lang`` and ``source``.

    Each row has an ``item``, a ``value`` and a ``rank``; ``part`` identifies the ranking:

    - ``pair``: every other source in the language, with the divergence between the two.
    - ``term``: the source's most overused terms, with each term's contribution to the divergence
      from the whole language.

    Given ``N`` occurrences of ``V`` vocabulary terms, a term with count ``c`` has the frequency
    ``1 + FREQUENCY_SCALE * (c + smoothing) // (N + smoothing * V)``. Rows are ranked by value
    descending, then by item.

    A null text, language or source is treated as an empty string, and rows are not deduplicated.
    Sources with no terms are still compared; if a language's vocabulary is empty, all divergences
    are 0. Other columns are ignored, and empty input returns no rows.
    """
    columns = {"lang": language_column, "source": source_column, "text": text_column}
    texts = docs.select(
        *(sanitize_text(F.col(name).cast("string")) for name in columns.values())
    )
    texts = texts.toDF(*columns)
    term_window = Window.partitionBy("lang", "term")
    vocab_counts = materialize_as_parquet(
        count_terms(texts)
        .select(
            *_GROUP_KEYS,
            "term",
            "occurrences",
            F.sum("documents").over(term_window).alias("language_documents"),
            F.sum("occurrences").over(term_window).alias("language_occurrences"),
            (F.col("source") == F.min("source").over(term_window)).alias(
                "is_first_use"
            ),
        )
        .filter(F.col("language_documents") >= audit.min_documents)
    )
    group_stats = broadcast_if_small(_group_sizes(texts, vocab_counts))
    term_freqs = vocab_counts.join(group_stats, _GROUP_KEYS).withColumn(
        "p", _frequency("occurrences", "total", audit)
    )
    parts = {
        "pair": _compute_pairwise_divergence(term_freqs, group_stats, audit),
        "term": _find_overused_terms(term_freqs, audit),
    }
    pairs, terms = (
        df.select(*_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", "rank")
        for part, df in parts.items()
    )
    return pairs.unionByName(terms)


def count_terms(texts: DataFrame) -> DataFrame:
    """Count ``occurrences`` and ``documents`` for each ``term`` by ``lang`` and ``source``.

    A term is a sequence of lowercased ASCII letters and non-ASCII characters. All three input
    columns must be non-null. The result is partitioned by language and term to avoid skew from
    large sources or languages.
    """
    return (
        texts.sortWithinPartitions(*_GROUP_KEYS)
        .mapInArrow(_count_partition, _TERM_COUNTS_SCHEMA)
        .repartition("lang", "term")
        .groupBy(*_GROUP_KEYS, "term")
        .agg(
            *alias_sql_exprs(occurrences="sum(occurrences)", documents="sum(documents)")
        )
    )


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter, group_id_by_key = TermCounter(), {}

    def flush_counts() -> Iterator[pa.RecordBatch]:
        key_arrays = [
            pa.array(column, pa.string())
            for column in zip(*group_id_by_key, strict=True)
        ]
        group_id_by_key.clear()
        for counts in counter.drain():
            columns = [
                column.take(counts["group"]) for column in key_arrays
            ] + counts.columns[1:]
            yield pa.record_batch(columns, _GROUP_KEYS + counts.column_names[1:])

    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            keys = zip(
                *(batch[name][row_slice].to_pylist() for name in _GROUP_KEYS),
                strict=True,
            )
            group_ids = [
                group_id_by_key.setdefault(key, len(group_id_by_key)) for key in keys
            ]
            counter.add(batch["text"][row_slice], np.array(group_ids))
            if counter.nbytes > _TALLY_BYTES:
                yield from flush_counts()
    yield from flush_counts()


def _group_sizes(texts: DataFrame, kept: DataFrame) -> DataFrame:
    """Return each group's ``total`` vocabulary term occurrences, with language-level totals."""
    group_counts = kept.groupBy(*_GROUP_KEYS).agg(
        *alias_sql_exprs(total="sum(occurrences)", first_uses="count_if(is_first_use)")
    )
    groups = (
        texts.select(*_GROUP_KEYS)
        .distinct()
        .join(group_counts, _GROUP_KEYS, "left")
        .fillna(0)
    )
    aggregations = {
        "language_total": F.sum("total"),
        "vocabulary": F.sum("first_uses"),
        "sources": F.count("*"),
    }
    language_window = Window.partitionBy("lang")
    return groups.withColumns(
        {name: agg.over(language_window) for name, agg in aggregations.items()}
    )


def _frequency(count: str, total: str, audit: Audit) -> Column:
    """Return the smoothed, scaled term frequency.

    Uses decimals because the product overflows a long at about nine billion occurrences.
    """
    numerator = (
        f"CAST({count} + {audit.smoothing} AS decimal(20, 0)) * {FREQUENCY_SCALE}"
    )
    return F.expr(
        f"1 + {numerator} DIV greatest({total} + {audit.smoothing} * vocabulary, 1)"
    )


def _find_overused_terms(term_freqs: DataFrame, audit: Audit) -> DataFrame:
    overused_terms = (
        term_freqs.withColumn(
            "q", _frequency("language_occurrences", "language_total", audit)
        )
        .filter("p > q")
        .select(
            *_GROUP_KEYS,
            *alias_sql_exprs(item="term", value="(p - q) * (p - q) DIV (p + q)"),
        )
    )
    return top_per_group(
        overused_terms, _GROUP_KEYS, [F.desc("value"), "item"], audit.top_terms, "rank"
    )


def _compute_pairwise_divergence(
    term_freqs: DataFrame, group_stats: DataFrame, audit: Audit
) -> DataFrame:
    """Compute pairwise source divergences in tiles to avoid a self-join on term.

    Each term block also gets one null-term row per source, which carries that source's smoothed
    frequency for unseen terms.
    """
    num_blocks = F.greatest(F.ceil(F.col("vocabulary") / audit.tile_terms), F.lit(1))
    num_tiles = F.ceil(F.col("sources") / audit.tile_sources)
    unseen_columns = {
        "p": _frequency("0", "total", audit),
        "term": F.lit(None).cast("string"),
    }
    unseen_freqs = group_stats.withColumns(unseen_columns)
    common_columns = [*_GROUP_KEYS, "term", "p", "vocabulary", num_tiles.alias("tiles")]
    entries = term_freqs.select(
        *common_columns, F.pmod(F.xxhash64("term"), num_blocks).alias("block")
    ).unionByName(
        unseen_freqs.select(
            *common_columns,
            F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        )
    )
    tile_pair = {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    divergences = (
        entries.withColumn("tile", F.pmod(F.xxhash64("source"), "tiles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("*", *alias_columns(tile_pair))
        .drop("tiles", "other")
        .groupBy("lang", "block", "low", "high")
        .applyInArrow(
            _compare_tiles, "lang string, source string, item string, value long"
        )
        .groupBy(*_GROUP_KEYS, "item")
        .agg(F.sum("value").alias("value"))
    )
    rank_window = Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item")
    return divergences.withColumn("rank", F.row_number().over(rank_window))


def _compare_tiles(entries: pa.Table) -> pa.Table:
    """Compute one term block's contribution to the divergences between two tiles of sources.

    Block 0 adds a baseline for each pair that treats every term as unseen in both sources. Each
    block then corrects the baseline for its own terms, so terms absent from both tiles need no
    extra computation.
    """
    (first_row,) = entries.slice(0, 1).to_pylist()
    sources, terms = (
        entries[name].combine_chunks().dictionary_encode()
        for name in ("source", "term")
    )
    source_indices = sources.indices.to_numpy()
    term_indices = terms.indices.fill_null(-1).to_numpy()
    input_freqs = entries["p"].to_numpy()
    is_unseen = term_indices < 0
    unseen_indices = np.flatnonzero(is_unseen)[np.argsort(source_indices[is_unseen])]
    tile_ids = entries["tile"].to_numpy()[unseen_indices]
    num_terms = len(terms.dictionary)
    # The last column holds each source's frequency for unseen terms.
    freq_matrix = np.repeat(input_freqs[unseen_indices, None], num_terms + 1, axis=1)
    freq_matrix[source_indices, term_indices] = input_freqs
    unseen_weight = (
        first_row["vocabulary"] if first_row["block"] == 0 else 0
    ) - num_terms
    pair_mask = (
        tile_ids[:, None] + tile_ids == first_row["low"] + first_row["high"]
    ) & ~np.eye(len(tile_ids), dtype=bool)
    partial_sums = np.zeros(pair_mask.shape, np.int64)
    for i, row_mask in enumerate(np.triu(pair_mask)):
        p, q = freq_matrix[i], freq_matrix[row_mask]
        contributions = (p - q) ** 2 // (p + q)
        partial_sums[i, row_mask] = (
            contributions[:, :-1].sum(axis=1) + unseen_weight * contributions[:, -1]
        )
    left_sources, right_sources = (
        sources.dictionary.take(indices) for indices in np.nonzero(pair_mask)
    )
    language = pa.repeat(first_row["lang"], len(left_sources))
    values = (partial_sums + partial_sums.T)[pair_mask]
    return pa.table(
        {
            "lang": language,
            "source": left_sources,
            "item": right_sources,
            "value": values,
        }
    )
