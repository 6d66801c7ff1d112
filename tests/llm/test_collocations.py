"""Test collocation mining against a brute-force n-gram count."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelkeel.llm import phrase_counts
from modelkeel.llm.collocations import Mining, mine_collocations
from modelkeel.llm.pair_tiles import count_pairs
from modelkeel.llm.phrase_counts import TilingConfig
from modelkeel.llm.queries import top_collocations
from modelkeel.llm.ranked_words import rank_words
from modelkeel.llm.varints import encode_varints, decode_varints
from modelkeel.operators.core import joins
from modelkeel.plans.catalog import load_reference_sql
from tests.llm.support import make_edge_case_documents, plain_words
from tests.support import assert_matches_sql, assert_rows, data_folder

SCHEMA = "lang string, text string"


def iter_ngrams(words, sizes):
    return (
        tuple(words[i : i + size])
        for size in sizes
        for i in range(len(words) - size + 1)
    )


def reference_collocations(rows, config):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            ngrams = iter_ngrams(
                plain_words(segment, r"[^\x20\x09]+"), range(1, config.max_words + 1)
            )
            counts["und" if lang is None else lang].update(ngrams)
    for lang, freq in counts.items():
        n_words = sum(count for words, count in freq.items() if len(words) == 1)
        candidates = {
            w for w, count in freq.items() if len(w) > 1 and count >= config.min_count
        }
        subsumed = {
            subphrase
            for longer in candidates
            for subphrase in iter_ngrams(longer, range(2, len(longer)))
            if 100 * freq[longer] >= 80 * freq[subphrase]
        }
        scored = []
        for words in candidates - subsumed:
            splits = (
                (k, freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
            )
            score, _, *part_counts = min(
                (2_000_000 * freq[words] // sum(split[1:]), *split) for split in splits
            )
            scored.append((-score, -freq[words], " ".join(words), part_counts))
        for rank, (score, count, phrase, part_counts) in enumerate(
            sorted(scored)[: config.top], 1
        ):
            yield lang, rank, phrase, -count, *part_counts, n_words, -score


@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)), min_size=1))
def test_varint_encoding_round_trips(sequences):
    encoded = encode_varints(
        np.array(sum(sequences, []), np.int64), list(map(len, sequences))
    )
    assert [
        decode_varints(encoded[n : n + 1]).tolist() for n in range(len(sequences))
    ] == sequences


@pytest.mark.parametrize("exponent", [1.1, 1.5, 9.0])
def test_dense_and_sparse_tiles_count_each_pair_once(exponent):
    left, right, weights = np.random.default_rng(0).zipf(exponent, (3, 60_000)) % 2**34
    pair_ids, totals = count_pairs(left, right, weights)
    expected = Counter()
    for *pair, weight in zip(left, right, weights, strict=True):
        expected[tuple(pair)] += weight
    assert totals[pair_ids].tolist() == [
        expected[pair] for pair in zip(left, right, strict=True)
    ]
    assert len(set(pair_ids)) == len(expected)


@pytest.mark.parametrize(
    ("mining", "tiling", "broadcast_rows"),
    [
        (Mining(min_count=4, top=40), TilingConfig(), joins.BROADCAST_ROWS),
        (
            Mining(min_count=4, top=None),
            TilingConfig(block_bytes=2000, shard_words=300),
            0,
        ),
        (
            Mining(max_words=6, min_count=25, top=None),
            TilingConfig(9000, 128),
            joins.BROADCAST_ROWS,
        ),
    ],
)
def test_collocations_match_reference_regardless_of_sharding(
    frame, monkeypatch, mining, tiling, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    fragments = [
        "of The",
        "la la la la la",
        "New\tYork  city",
        "É",
        "é",
        "￮ 🦜",
        "a\0b",
        "x y",
    ]
    fragments += [*".,;:!?\n\x0b\x0c\r", *(f"w{n}" for n in range(12))]
    rows = [
        (
            rng.choice(["en", "en", "und", "", None]),
            " ".join(rng.choices(fragments, k=n % 40)),
        )
        for n in range(600)
    ]
    rows += [("en", text) for _, text, _ in make_edge_case_documents()]
    rows += [("en", "all rights are reserved by us")] * 400 + [
        ("xx", "once only"),
        ("yy", "one"),
    ]
    expected = list(reference_collocations(rows, mining))
    assert expected
    assert_rows(mine_collocations(frame(SCHEMA, rows), mining, tiling), expected)


def test_hot_bigram_is_balanced_across_shards(frame):
    rng = random.Random(0)
    texts = (
        " ".join(f"of the w{rng.randrange(500)}" for _ in range(100))
        for _ in range(200)
    )
    blocks = rank_words(
        frame(SCHEMA, [("en", text) for text in texts]), 2, 20_000
    ).blocks
    hot_keys = phrase_counts._find_hot_keys(blocks, 4, 128 / 3000)
    shard_sizes = Counter()
    for block, ranks, starts in phrase_counts._iter_blocks(
        blocks.toArrow().to_batches()
    ):
        sharded = phrase_counts._shard_windows(
            phrase_counts._build_windows(ranks, starts, 4), block, hot_keys, 20
        )
        shard_sizes.update(
            {row["shard"]: len(row["windows"]) for row in sharded.to_pylist()}
        )
    assert (
        len(shard_sizes) == 20
        and max(shard_sizes.values()) < 2 * shard_sizes.total() / 20
    )


def test_returns_no_rows_without_frequent_words(frame):
    assert_rows(
        mine_collocations(frame(SCHEMA, [("en", None), (None, "..."), ("en", "a b")])),
        [],
    )


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    assert_matches_sql(
        top_collocations(spark, data_dir),
        load_reference_sql(top_collocations),
        data_dir,
    )
