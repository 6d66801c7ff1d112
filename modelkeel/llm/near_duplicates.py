"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

A single scan computes each document's shingle set digest and LSH band keys. Documents with
identical sets collapse into one node, so exact duplicates add no further work. Sets that share a
band key form candidate groups, and only their texts are reread for verification by `set_links`.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.llm import minhash
from modelkeel.llm.batches import to_list_array, text_slices
from modelkeel.llm.rows import ROW_KEY_COLUMNS, keyed, unpack_row
from modelkeel.llm.set_links import (
    TilingConfig,
    find_candidate_groups,
    find_similarity_components,
)
from modelkeel.operators.core.joins import broadcast_if_small, join_per_key
from modelkeel.workspace import materialize_as_parquet


class Similarity(NamedTuple):
    """Similarity threshold and candidate generation settings."""

    threshold: float = 0.8
    """Minimum Jaccard similarity (inclusive) for two shingle sets to match."""
    shingle_words: int = 5
    coordinates: int = 256
    miss_rate: float = 1e-4
    """Allowed LSH false negative rate at the threshold; much lower for more similar pairs."""
    seed: int = 0
    tiling: TilingConfig = TilingConfig()


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the rows with
    that id. Text is split on ASCII whitespace and A to Z are lowercased; a text shorter than the
    shingle size becomes a single shingle. Null, empty and blank texts never match. Rows with null
    ids match normally, but ``component_id`` is null only if every id in the component is null.
    Duplicate rows get the same result. Other columns are ignored; empty input gives empty output.
    """
    return _cluster_near_duplicates(
        keyed(docs, id_column, text_column), similarity
    ).select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.col("first.id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("first.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component found by `find_near_duplicates`.

    Exactly one row per component is kept, even with duplicate rows or ids; ties are broken by text
    hash. All input columns are preserved, regardless of name.
    """
    keyed_df = keyed(docs, id_column, text_column)
    row_key = F.struct(*ROW_KEY_COLUMNS).alias("key")
    keep_flags_df = materialize_as_parquet(
        _cluster_near_duplicates(keyed_df, similarity)
        .groupBy(row_key, (row_key == F.col("first")).alias("stays"))
        .count()
    )
    drop_keys_df = broadcast_if_small(keep_flags_df.filter("NOT stays").select("key"))
    retained_df = keyed_df.select("row", row_key).join(drop_keys_df, "key", "left_anti")
    has_duplicate_keys = not keep_flags_df.filter("stays AND count > 1").isEmpty()
    return unpack_row(
        retained_df.dropDuplicates(["key"]) if has_duplicate_keys else retained_df
    )


def _cluster_near_duplicates(keyed_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's key, shingle set ``size`` and component representative key (``first``)."""
    if not 0 < similarity.threshold <= 1:
        raise InvalidInputError(
            "The similarity threshold must be above 0 and at most 1."
        )
    threshold = Fraction(similarity.threshold).limit_denominator(10_000)
    signatures_df = materialize_as_parquet(_compute_signatures(keyed_df, similarity))
    nodes_df = signatures_df.filter("size > 0").withColumn("node", F.xxhash64("digest"))
    candidates_df = find_candidate_groups(
        nodes_df.select("node", F.explode("bands").alias("bucket"))
    )
    shingles_df = materialize_as_parquet(
        _load_shingle_sets(keyed_df, nodes_df, candidates_df, similarity.shingle_words)
    )
    components_df = find_similarity_components(
        shingles_df, threshold, similarity.tiling
    )

    labelled_df = (
        signatures_df.drop("bands")
        .join(components_df, "digest", "left")
        .withColumn("component", F.coalesce("component", "digest"))
    )
    row_key = F.struct(*ROW_KEY_COLUMNS)
    min_key = F.min(F.struct(F.col("id").isNull().alias("last"), row_key.alias("key")))[
        "key"
    ]
    representatives_df = labelled_df.groupBy("component").agg(min_key.alias("first"))
    return join_per_key(labelled_df, representatives_df, ["component"]).select(
        *ROW_KEY_COLUMNS,
        "size",
        F.when(F.col("size") > 0, F.col("first")).otherwise(row_key).alias("first"),
    )


def _compute_signatures(keyed_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's key with the ``size``, ``digest`` and LSH ``bands`` of its shingle set."""
    threshold, shingle_words, num_hashes, miss_rate, seed, _ = similarity
    rows_per_band = minhash.rows_per_band(threshold, num_hashes, miss_rate)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = None
        for batch in batches:
            hasher = hasher or minhash.CirculantMinHash(num_hashes, seed)
            for chunk in text_slices(batch["text"]):
                shingle_sets = list(
                    minhash.shingle_sets(batch["text"][chunk], shingle_words)
                )
                bands = minhash.band_keys(
                    np.array(list(map(hasher.signature, shingle_sets))), rows_per_band
                )
                yield pa.record_batch(
                    {
                        **{name: batch[name][chunk] for name in ROW_KEY_COLUMNS},
                        "size": list(map(len, shingle_sets)),
                        "digest": list(map(minhash.set_digest, shingle_sets)),
                        "bands": to_list_array(bands.ravel(), np.full(*bands.shape)),
                    }
                )

    key_ddl = keyed_df.select(*ROW_KEY_COLUMNS).schema.toDDL()
    schema = f"{key_ddl}, size long, digest binary, bands array<long>"
    return keyed_df.select(*ROW_KEY_COLUMNS, "text").mapInArrow(hash_batches, schema)


def _load_shingle_sets(
    keyed_df: DataFrame,
    nodes_df: DataFrame,
    candidates_df: DataFrame,
    shingle_words: int,
) -> DataFrame:
    """Recompute ``shingles`` for each distinct candidate set from one representative document."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = list(minhash.shingle_sets(texts, shingle_words))
        return to_list_array(
            np.concatenate(shingle_sets), np.array(list(map(len, shingle_sets)))
        )

    representatives_df = (
        nodes_df.groupBy("node", "digest", "size")
        .agg(F.min(F.struct(*ROW_KEY_COLUMNS)).alias("key"))
        .join(candidates_df, "node")
    )
    return (
        keyed_df.select(F.struct(*ROW_KEY_COLUMNS).alias("key"), "text")
        .join(broadcast_if_small(representatives_df), "key")
        .dropDuplicates(["digest"])
        .withColumn("shingles", F.arrow_udf(compute_shingles, "array<long>")("text"))
        .select("family", "digest", "size", "shingles")
    )
