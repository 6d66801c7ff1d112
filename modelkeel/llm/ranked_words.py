"""Encode a corpus as blocks of word ranks, for a vocabulary of any size.

Each task splits its texts into blocks and dictionary-encodes each block independently. Only the
block dictionaries are aggregated and joined to the ranked vocabulary, so no task needs the full
vocabulary and word occurrences are never exploded into rows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.llm.batches import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    find_runs,
    text_slices,
)
from modelkeel.llm.varints import encode_varints, decode_varints
from modelkeel.operators.core.joins import broadcast_if_small
from modelkeel.operators.core.ordering import with_position
from modelkeel.workspace import materialize_as_parquet

WORD_DELIMITERS = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
"""Bytes that end a word, like `WORD_DELIMITERS`, and also mark a phrase boundary."""

_BLOCK_SCHEMA = (
    "codes binary, dictionary array<struct<lang: string, word: string, count: long>>"
)


class RankedWords(NamedTuple):
    """Materialized tables that represent the rank-encoded corpus."""

    blocks: DataFrame
    """``block`` and its varint-encoded ``ranks``, with 0 for rare words and phrase boundaries."""
    vocabulary: DataFrame
    """``lang``, ``word``, ``count``, and a 1-based ``rank`` that is unique across languages."""
    totals: DataFrame
    """Total word count ``n`` per ``lang``, including rare words."""


def rank_words(texts: DataFrame, min_count: int, block_bytes: int) -> RankedWords:
    """Rank by frequency the words that occur at least ``min_count`` times in a language.

    ``lang`` and ``text`` must not be null. Word matching is ASCII case-insensitive.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], block_bytes):
                yield _dictionary_encode_block(
                    batch["lang"][chunk], batch["text"][chunk]
                )

    encoded = texts.mapInArrow(encode_blocks, _BLOCK_SCHEMA)
    encoded = materialize_as_parquet(
        encoded.withColumn("block", F.monotonically_increasing_id())
    )
    entries = encoded.select("block", F.posexplode("dictionary").alias("code", "entry"))
    entries = entries.select("block", "code", "entry.*")
    counts = entries.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    frequent = counts.filter(F.col("count") >= min_count)
    ranked = with_position(frequent, [], [F.desc("count"), "lang", "word"])
    vocabulary = broadcast_if_small(
        ranked.selectExpr(*counts.columns, "position + 1 AS rank")
    )
    code_ranks = entries.join(vocabulary, ["lang", "word"]).select(
        "block", "code", "rank"
    )
    blocks = encoded.select(F.col("block").alias("number"), "codes").groupBy("number")
    blocks = blocks.cogroup(code_ranks.groupBy("block"))
    return RankedWords(
        materialize_as_parquet(
            blocks.applyInArrow(_map_codes_to_ranks, "block long, ranks binary")
        ),
        vocabulary,
        entries.groupBy("lang").agg(F.sum("count").alias("n")),
    )


def _dictionary_encode_block(languages: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Encode a block as one row, with 1-based dictionary indices and 0 at phrase boundaries."""
    content, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    is_word_byte = ~_byte_membership_mask(content, WORD_DELIMITERS + PHRASE_DELIMITERS)
    starts, lengths = find_runs(is_word_byte, offsets)
    words = to_binary_array(content[is_word_byte], lengths).dictionary_encode()
    languages = languages.dictionary_encode()
    word_langs = np.repeat(
        languages.indices.to_numpy(), np.diff(np.searchsorted(starts, offsets))
    )
    word_lang_keys = pa.array(
        words.indices.to_numpy().astype(np.int64) * len(texts) + word_langs
    )
    word_lang_keys = word_lang_keys.dictionary_encode()
    codes = word_lang_keys.indices.to_numpy()
    word_indices, lang_indices = np.divmod(
        word_lang_keys.dictionary.to_numpy(), len(texts)
    )
    fields = {
        "lang": languages.dictionary.take(lang_indices),
        "word": words.dictionary.cast(pa.string()).take(word_indices),
        "count": np.bincount(codes),
    }
    dictionary = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    phrase_ends = np.append(
        np.flatnonzero(_byte_membership_mask(content, PHRASE_DELIMITERS)), offsets[1:]
    )
    stream = np.insert(codes + 1, np.unique(np.searchsorted(starts, phrase_ends)), 0)
    columns = [
        encode_varints(stream, [len(stream)]),
        to_list_array(dictionary, [len(dictionary)]),
    ]
    return pa.record_batch(columns, ["codes", "dictionary"])


def _byte_membership_mask(content: np.ndarray, members: bytes) -> np.ndarray:
    lookup_table = bytes(value in members for value in range(256))
    return np.frombuffer(content.tobytes().translate(lookup_table), bool)


def _map_codes_to_ranks(block: pa.Table, known: pa.Table) -> pa.Table:
    codes = decode_varints(block["codes"].combine_chunks())
    ranks = np.zeros(codes.max() + 1, np.int64)
    ranks[known["code"].to_numpy() + 1] = known["rank"].to_numpy()
    return pa.table(
        {"block": block["number"], "ranks": encode_varints(ranks[codes], [len(codes)])}
    )
