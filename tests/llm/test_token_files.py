"""Tests for the rANS entropy coder, per-word tokenization and token file round trips."""

import zlib
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from modelkeel.errors import InvalidInputError
from modelkeel.llm import queries, rans, tokenizing
from modelkeel.llm.token_files import (
    Tokenization,
    read_token_files,
    stored_order,
    write_token_files,
)
from modelkeel.llm.tokenizing import TextEncoder
from modelkeel.plans.tables import load
from tests.llm.support import make_edge_case_documents, generate_prose, tokenizer_file
from tests.support import assert_rows, data_folder


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def word_encoder():
    return TextEncoder(Path(tokenizer_file()).read_text("utf-8"), by_word=True)


def encode_symbols(symbols):
    table = rans.FrequencyTable(rans.normalize_frequencies(np.bincount(symbols)))
    return rans.encode_block(symbols, table), table


@settings(max_examples=40, deadline=None, database=None)
@given(st.lists(st.integers(0, 70_000) | st.just(3), max_size=600))
def test_rans_round_trips_arbitrary_symbols(symbols):
    assert (
        rans.decode_block(*encode_symbols(np.array(symbols, np.uint32))).tolist()
        == symbols
    )


def test_long_block_compresses_near_entropy_and_decodes_from_any_checkpoint():
    symbols = np.minimum(np.random.default_rng(0).zipf(1.2, 300_001), 40_000)
    block, table = encode_symbols(symbols)
    probs = np.unique(symbols, return_counts=True)[1] / len(symbols)
    assert len(block) * 8 / len(symbols) < 1.06 * -(probs * np.log2(probs)).sum()
    for start, stop in ((0, None), (74_751, 74_754), (299_990, 400_000), (5, 5)):
        assert (
            rans.decode_block(block, table, start, stop) == symbols[start:stop]
        ).all()


def test_detects_corrupt_blocks_and_mismatched_frequency_table():
    block, table = encode_symbols(np.arange(5000) % 37)
    # Deliberately corrupt the block: a bit flip, truncation, and a bit flip with a recomputed CRC.
    flipped = block[:-900] + bytes([block[-900] ^ 1]) + block[-899:]
    flipped_with_valid_crc = flipped[:-4] + zlib.crc32(flipped[:-4]).to_bytes(
        4, "little"
    )
    for corrupt_block in (flipped, block[:-9], flipped_with_valid_crc, b""):
        with pytest.raises(rans.CorruptBlockError):
            rans.decode_block(corrupt_block, table)
    with pytest.raises(rans.CorruptBlockError, match="another frequency table"):
        rans.decode_block(block, encode_symbols(np.arange(40))[1])


EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "\u0301",
    "'s",
    "Σ",
    "İ",
    "12",
    "<|endoftext|>",
    "a.",
]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(max_size=4) | st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, ids_of, texts):
    ids, lengths = word_encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, lengths.cumsum()[:-1])] == [
        *map(ids_of, texts)
    ]


def test_any_letter_before_trailing_punctuation_matches_full_text_encoding(
    word_encoder, ids_of
):
    characters = pa.array(
        chr(codepoint)
        for codepoint in range(0x33000)
        if not 0xD800 <= codepoint < 0xE000
    )
    letters = characters.filter(pc.utf8_is_alpha(characters)).to_pylist()
    words = [f"A{letter}{'.,;:!?)*#$%&'[n % 12]}" for n, letter in enumerate(letters)]
    texts = ["TÜRKİYE CUMHURİYETİ.", *map(" ".join, batched(words, 1000))]
    assert word_encoder.encode(pa.array(texts))[0].tolist() == [
        *chain(*map(ids_of, texts))
    ]


def test_full_word_cache_does_not_change_token_ids(monkeypatch, ids_of):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 3000)
    encoder = TextEncoder(Path(tokenizer_file()).read_text("utf-8"), by_word=True)
    for text in (
        generate_prose(1, 50),
        generate_prose(2, 900),
        generate_prose(1, 60),
        generate_prose(2, 900),
    ):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(
    spark, corpus, output
):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    text = "Two  spaces\nand a line."
    with pytest.raises(InvalidInputError):
        write_token_files(
            corpus([text]), output, Tokenization(tokenizer_path, 0, by_word=True)
        )
    write_token_files(corpus([text]), output, Tokenization(tokenizer_path, 70_000))
    *ids, eos_id = read_token_files(spark, output).first().token_ids
    assert (Tokenizer.from_file(tokenizer_path).decode(ids), eos_id) == (text, 70_000)


def test_blocks_follow_sort_order_and_range_read_returns_only_matching_documents(
    spark, corpus, output, ids_of
):
    texts = [generate_prose(n, 20 + n) for n in range(120)]
    config = Tokenization(tokenizer_file(), 1, by_word=True)
    write_token_files(corpus(texts), output, config, [-F.col("doc_id")], 3000)
    expected, start = [], 0
    for doc_id in reversed(range(120)):
        ids = [*ids_of(texts[doc_id]), 1]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert spark.read.parquet(f"{output}/blocks").count() > 10
    assert_rows(read_token_files(spark, output), expected)
    docs_in_range = read_token_files(
        spark, output, expected[40][1] - 1, expected[55][1]
    )
    assert_rows(docs_in_range, expected[40:55])


def test_block_size_is_bounded_for_large_partitions(spark, output):
    text = generate_prose(1, 2000)
    docs = spark.range(1000).select(
        F.col("id").alias("doc_id"), F.lit(text).alias("text")
    )
    write_token_files(docs, output, Tokenization(tokenizer_file(), 1, by_word=True))
    blocks = spark.read.parquet(f"{output}/blocks")
    max_block_docs, total_docs = blocks.selectExpr(
        "max(size(doc_ids))", "sum(size(doc_ids))"
    ).first()
    assert total_docs == 1000
    assert (max_block_docs - 1) * len(text.encode()) < 2 << 20


def test_stored_order_is_preserved_across_files_and_splits(spark, tmp_path, output):
    docs = spark.range(3000, numPartitions=3).selectExpr(
        "-id AS doc_id", "md5(string(id)) AS text"
    )
    docs.write.option("parquet.block.size", 4096).parquet(f"{tmp_path}/docs")
    read_session = spark.newSession()
    read_session.conf.set("spark.sql.files.maxPartitionBytes", 15_000)
    stored_docs = read_session.read.parquet(f"{tmp_path}/docs")
    write_token_files(
        stored_docs, output, Tokenization(tokenizer_file(), 1), stored_order()
    )
    rows = read_token_files(spark, output).orderBy("start").collect()
    assert stored_docs.rdd.getNumPartitions() > 3
    assert [-row.doc_id for row in rows] == list(range(3000))


def test_writes_all_edge_case_rows(spark, odd_corpus, output, ids_of):
    write_token_files(
        odd_corpus, output, Tokenization(tokenizer_file(), 1, by_word=True)
    )
    rows = read_token_files(spark, output).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, None, 1, 2, 3, 4, 5, 6, 6, 6]
    assert [row.start + row.n_tokens for row in rows[:-1]] == [
        row.start for row in rows[1:]
    ]
    expected = [[*ids_of(text), 1] for _, text, _ in make_edge_case_documents()]
    assert sorted(row.token_ids for row in rows) == sorted(expected)


def test_query_digests_match_reference_tokenizer(spark, ids_of):
    tables = data_folder("sf0.01")
    expected = []
    start = 0
    for row in load(spark, tables, "documents").orderBy("doc_id").collect():
        ids = np.array([*ids_of(row.text), 1], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(queries.token_digests(spark, tables), expected)
