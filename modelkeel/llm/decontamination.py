"""Detect benchmark contamination in training text by winnowing (Schleimer, Wilkerson, Aiken 2003).

The *fingerprint* of a window of words is its minimum k-gram hash. Identical windows have identical
fingerprints, so no shared span of at least the window length is missed. Adjacent windows usually
share a fingerprint, so only a fraction of a text's hashes are kept. Document fingerprints are
joined to benchmark fingerprints, and each hit is expanded to the windows that selected it, which
are then compared word for word.

Fingerprints and windows are pre-filtered with a Bloom filter built from the benchmark, so few
non-matching rows are shuffled, regardless of benchmark size. Only DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import ColumnOrName, let, alias_columns
from modelkeel.llm.bitmaps import build_bitmap, passing
from modelkeel.llm.expressions import (
    ascii_lower,
    ngram_hashes,
    places,
    get_consecutive_elements,
)
from modelkeel.llm.rows import ROW_KEY_COLUMNS, keyed, unpack_row
from modelkeel.operators.core.frames import with_columns_evaluated_once
from modelkeel.operators.core.joins import broadcast_if_small, join_per_key
from modelkeel.workspace import materialize_as_parquet

WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
"""Matches a word. Every non-alphanumeric ASCII character is a separator."""


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    ngram_size: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Flag every run of ``window`` consecutive words that a document shares with a benchmark item.

    Shorter items must match in full, and items with no words never match. Matching is ASCII
    case-insensitive. ``ngram_size`` is the k-gram length and affects only performance. Adds:

    - ``n_words`` and ``n_hit``: the total and flagged word counts.
    - ``spans``: runs of flagged words, as 0-based word indices ``start`` and ``end`` (exclusive).
    - ``item_ids``: sorted ids of matched items. Items with a null id flag words but are not listed.
    - ``contaminated``: whether any word is flagged.

    Null text has no words. Rows are evaluated by their text, even if their id is null or
    duplicated. With an empty benchmark every document is clean, and empty input yields no rows.
    Result columns overwrite input columns of the same name; all others pass through.
    """
    keyed_docs = keyed(docs, id_column, text_column)
    items = benchmark.select(
        *alias_columns({"item": item_column, "text": item_text_column})
    )
    item_passages = _extract_item_passages(items, window, ngram_size)
    passage_index = _deduplicate_windows(item_passages, ngram_size)
    matches = materialize_as_parquet(
        _find_matching_windows(keyed_docs, passage_index, window, ngram_size)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            _sorted_union("covered").alias("marked"),
            F.collect_set("item_set").alias("item_sets"),
        )
    )
    contamination = join_per_key(
        matches,
        _items_per_document(matches, passage_index, item_passages),
        ROW_KEY_COLUMNS,
        "left",
    )
    docs_with_counts = keyed_docs.select(
        "row",
        *ROW_KEY_COLUMNS,
        F.regexp_count("text", F.lit(WORD_PATTERN)).alias("n_words"),
    )
    matched_positions = F.coalesce("marked", F.array())
    return unpack_row(
        join_per_key(docs_with_counts, contamination, ROW_KEY_COLUMNS, "left"),
        n_words=F.col("n_words").cast("long"),
        n_hit=F.size(matched_positions).cast("long"),
        spans=_collapse_to_ranges(matched_positions),
        item_ids=F.coalesce("items", F.array()),
        contaminated=F.col("marked").isNotNull(),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    ngram_size: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `with_contamination` would flag and return the rest unchanged.

    If few rows are dropped, their keys are broadcast to avoid shuffling the documents.
    """
    keyed_docs = keyed(docs, id_column, text_column)
    items = benchmark.select(
        *alias_columns({"item": F.lit(0), "text": item_text_column})
    )
    join_key = F.struct(*ROW_KEY_COLUMNS).alias("key")
    passage_index = _deduplicate_windows(
        _extract_item_passages(items, window, ngram_size), ngram_size
    )
    contaminated_keys = broadcast_if_small(
        _find_matching_windows(keyed_docs, passage_index, window, ngram_size)
        .select(join_key)
        .distinct()
    )
    return unpack_row(
        keyed_docs.select("row", join_key).join(contaminated_keys, "key", "left_anti")
    )


def _find_matching_windows(
    docs: DataFrame, passage_index: DataFrame, window: int, ngram_size: int
) -> DataFrame:
    """Return each benchmark window match with its ``covered`` word indices and ``item_set``."""
    # Safe to collect: there are at most ``window`` distinct lengths.
    lengths = sorted(
        row.length for row in passage_index.select("length").distinct().collect()
    )
    bitmap = build_bitmap(
        passage_index.select(F.explode(F.array("fingerprint", F.xxhash64("passage"))))
    )
    hits = passing(
        _winnow(docs, lengths or [window], ngram_size), "fingerprint", bitmap
    )
    candidates = passing(_expand_hits_to_windows(hits), F.xxhash64("passage"), bitmap)
    return candidates.join(passage_index.drop("length"), ["fingerprint", "passage"])


def _items_per_document(
    matches: DataFrame, passage_index: DataFrame, item_passages: DataFrame
) -> DataFrame:
    """Resolve each document's item sets to ``items``, using one representative passage per set."""
    representatives = passage_index.groupBy("item_set").agg(
        F.min("passage").alias("passage")
    )
    members = representatives.join(item_passages, "passage").select("item_set", "item")
    doc_items = matches.select(
        *ROW_KEY_COLUMNS, F.explode("item_sets").alias("item_set")
    ).join(members, "item_set")
    return doc_items.groupBy(*ROW_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )


def _words(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0)


def _extract_item_passages(items: DataFrame, window: int, ngram_size: int) -> DataFrame:
    """Materialize the distinct (``item``, ``passage``) pairs from each item's sliding windows."""
    if not 0 < ngram_size <= window:
        raise InvalidInputError(
            f"A k-gram of {ngram_size} words does not fit a window of {window}."
        )
    num_words = F.size("words")
    starts = places(F.least(num_words, F.greatest(num_words - window + 1, F.lit(1))))
    passages = F.transform(
        starts,
        lambda i: F.concat_ws(
            " ", *get_consecutive_elements(F.col("words"), i, window)
        ),
    )
    tokenized = with_columns_evaluated_once(
        items.filter("text IS NOT NULL"), words=_words("text")
    )
    return materialize_as_parquet(
        tokenized.select("item", F.explode(passages).alias("passage")).distinct()
    )


def _deduplicate_windows(item_passages: DataFrame, ngram_size: int) -> DataFrame:
    """Materialize each distinct passage with its length and fingerprint.

    ``item_set`` is a hash of the items that contain the passage. The set itself is never collected,
    because a passage such as a shared instruction may appear in every item.
    """
    item_hash = F.xxhash64(F.isnull("item"), "item")
    passages = item_passages.groupBy("passage").agg(
        F.bit_xor(item_hash).alias("item_set")
    )
    # A window shorter than a k-gram is hashed whole.
    fallback_hash = F.xxhash64(
        *get_consecutive_elements(F.col("words"), F.lit(0), ngram_size)
    )
    fingerprint = F.coalesce(
        F.array_min(ngram_hashes(F.col("words"), ngram_size)), fallback_hash
    )
    derived_columns = {"length": F.size("words"), "fingerprint": fingerprint}
    tokenized = with_columns_evaluated_once(passages, words=F.split("passage", " "))
    return materialize_as_parquet(
        tokenized.select("passage", "item_set", *alias_columns(derived_columns))
    )


def _winnow(docs: DataFrame, lengths: list[int], ngram_size: int) -> DataFrame:
    """Return document fingerprints, each at the first window that selects it.

    ``context`` holds the words of all windows that can select the same k-gram, so expanding a hit
    needs no join back to the document. A hash that persists beyond those windows comes from another
    occurrence of the k-gram and is emitted again.
    """
    words = F.col("words")
    start = F.col("start")
    fingerprint = F.col("fingerprint")

    def minima_by_length(k: int) -> Column:
        def build_entries(hashes: Column) -> Column:
            minima = {
                n: _sliding_minima(hashes, n - k + 1)
                for n in lengths
                if min(n, ngram_size) == k
            }
            fields = (
                {"length": F.lit(n), "minima": values} for n, values in minima.items()
            )
            return F.array(*(F.struct(*alias_columns(entry)) for entry in fields))

        return let(ngram_hashes(words, k), build_entries)

    ngram_sizes = sorted({min(length, ngram_size) for length in lengths})
    ngrams_per_window = F.greatest(F.col("length") - (ngram_size - 1), F.lit(1))
    previous_min, expired_min = (
        F.get("minima", start - lag) for lag in (1, ngrams_per_window)
    )
    return (
        with_columns_evaluated_once(
            docs.select(*ROW_KEY_COLUMNS, "text"), words=_words("text")
        )
        .select(
            *ROW_KEY_COLUMNS,
            "words",
            F.inline(F.concat(*map(minima_by_length, ngram_sizes))),
        )
        .select("*", F.posexplode_outer("minima").alias("start", "fingerprint"))
        .filter(
            (start == 0) | (fingerprint != previous_min) | (fingerprint == expired_min)
        )
        .withColumn(
            "context",
            F.slice(words, start + 1, F.col("length") + ngrams_per_window - 1),
        )
        .drop("words", "minima")
    )


def _sliding_minima(values: Column, width: int) -> Column:
    """Compute sliding-window minima by recursively combining two overlapping half-windows."""
    if width == 1:
        return values
    shift = width // 2

    def combine_halves(half_minima: Column) -> Column:
        count = F.greatest(F.size(half_minima) - shift, F.lit(0))
        left, right = (F.slice(half_minima, start, count) for start in (1, 1 + shift))
        return F.zip_with(left, right, lambda a, b: F.least(a, b))

    return let(_sliding_minima(values, width - shift), combine_halves)


def _expand_hits_to_windows(hits: DataFrame) -> DataFrame:
    """Expand each hit into candidate windows, with their text and the word indices they cover."""
    length, shift = F.col("length"), F.col("shift")
    window_start = F.col("start") + shift
    return hits.withColumn(
        "shift", F.explode(places(F.size("context") - length + 1))
    ).select(
        *ROW_KEY_COLUMNS,
        "fingerprint",
        F.array_join(F.slice("context", shift + 1, length), " ").alias("passage"),
        F.sequence(window_start, window_start + length - 1).alias("covered"),
    )


def _sorted_union(array_column: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(array_column))))


def _collapse_to_ranges(positions: Column) -> Column:
    """Collapse sorted, distinct integers into half-open ranges of consecutive values."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda n, i: ~F.get(positions, i + step).eqNullSafe(n + step)
        )

    def make_span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("start"), (last + 1).alias("end"))

    return F.zip_with(find_boundaries(-1), find_boundaries(1), make_span)
