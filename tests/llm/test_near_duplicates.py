"""Tests for circulant MinHash, connected components and near-duplicate detection against brute force."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from modelkeel.llm import minhash, queries
from modelkeel.llm.components import connected_components
from modelkeel.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from modelkeel.llm.set_links import TilingConfig
from modelkeel.operators.core import joins
from modelkeel.plans.catalog import load_reference_sql
from tests.llm.support import DOCUMENT_SCHEMA, plain_words, generate_prose
from tests.support import assert_matches_sql, assert_rows, data_folder


def shingles_of(text):
    words = plain_words(text)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts, threshold):
    shingle_sets = list(map(shingles_of, texts))
    edges = [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]
    component_ids = find_connected_components(range(len(texts)), edges)
    return [
        (n, len(shingle_sets[n]), min_id, n == min_id)
        for n, min_id in component_ids.items()
    ]


def edited(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_hashed_shingle_sets_preserve_size_and_overlap():
    texts = [
        "",
        "a",
        "A b",
        "a b",
        "b a",
        "a b c d e",
        "a\tb c d e f a b c d e",
        "É",
        "é",
        " ",
    ]
    hashed = [set(hashes) for hashes in minhash.shingle_sets(pa.array(texts), 5)]
    unhashed = list(map(shingles_of, texts))
    overlaps = [[len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)]
    assert overlaps[0] == overlaps[1]


def test_signatures_are_minima_under_circular_shifts_and_estimate_jaccard_similarity():
    hasher = minhash.CirculantMinHash(1024, seed=3)
    elements = np.random.default_rng(0).integers(-(2**63), 2**63, 1000)
    left_signature = hasher.signature(elements[:800])
    right_signature = hasher.signature(elements[200:])
    positions = hasher.first[elements[:800].view(np.uint64) >> 44]
    assert left_signature[:5].tolist() == [
        np.roll(hasher.second, k)[positions].min() for k in range(1, 6)
    ]
    assert (left_signature == right_signature).mean() == pytest.approx(0.6, abs=0.05)


def test_lsh_banding_finds_pairs_at_threshold():
    hasher = minhash.CirculantMinHash(256, 0)
    rows_per_band = minhash.rows_per_band(0.85, 256, 1e-4)
    unions = np.random.default_rng(1).integers(-(2**63), 2**63, (2000, 40))
    left_keys, right_keys = (
        minhash.band_keys(np.array(list(map(hasher.signature, sets))), rows_per_band)
        for sets in (unions[:, :37], unions[:, 3:])
    )
    assert rows_per_band == 8 and (left_keys == right_keys).any(axis=1).all()


@pytest.mark.parametrize("task_edges", [40, 10_000])
def test_connected_components_of_path_star_and_random_graphs(frame, task_edges):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(200)] + [(300, 301 + n) for n in range(200)]
    edges += [tuple(rng.sample(range(1000, 1300), 2)) for _ in range(150)]
    labels = dict(
        connected_components(
            frame("left long, right long", edges), task_edges
        ).collect()
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert find_connected_components(labels, labels.items()) == expected
    assert len(set(labels.values())) == len(set(expected.values()))


def test_threshold_is_inclusive_and_clustering_is_transitive(corpus):
    words = generate_prose(1, 104).split()
    texts = [" ".join(words[:count]) for count in (104, 89, 77, 60)]
    texts += [
        generate_prose(2, 104),
        " ".join(generate_prose(2, 104).split()[:88]),
        "Two WORDS",
        "two\nwords",
    ]
    result = find_near_duplicates(corpus(texts), Similarity(threshold=0.85))
    assert_rows(
        result.select("doc_id", "component_id"),
        list(enumerate([0, 0, 0, 3, 4, 5, 6, 6])),
    )


@pytest.mark.parametrize(
    ("tiling", "broadcast_rows"),
    [
        (TilingConfig(sets=800), 1000),
        (TilingConfig(sets=12, anchors=2, stray_tiles=99), 1000),
        (TilingConfig(sets=12, anchors=2, stray_tiles=4), 0),
    ],
    ids=["one tile", "strays", "split, without broadcasts"],
)
def test_dense_clusters_chains_and_templates_match_brute_force(
    corpus, monkeypatch, tiling, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    base = generate_prose(1, 120)
    template = generate_prose(2, 100)
    texts = [edited(base, n % 5, n) for n in range(100)]
    texts += [
        f"{template} {generate_prose(1000 + n // 2, 18)} end{n}" for n in range(80)
    ]
    for n in range(40):
        texts.append(edited(texts[-1] if n else base, 2, -n))
    result = find_near_duplicates(corpus(texts), Similarity(tiling=tiling))
    assert_rows(result, brute_force_near_duplicates(texts, 0.8))


def test_handles_edge_case_rows(odd_corpus):
    result = find_near_duplicates(odd_corpus)
    sizes = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 149_996),
        (5, 1),
        *[(6, 36)] * 3,
        (None, 36),
        (None, 0),
    ]
    assert_rows(result, [(doc_id, size, doc_id, True) for doc_id, size in sizes])


def test_deduplication_keeps_one_row_per_component(frame):
    text = generate_prose(1, 200)
    long_text = generate_prose(2, 450_000)
    rows = [
        (None, text, "a"),
        (7, text, "b"),
        (7, text, "b"),
        (9, edited(text, 1, 0), "c"),
    ]
    rows += [
        (1, "", "d"),
        (2, "", "e"),
        (3, long_text, "f"),
        (4, edited(long_text, 50, 0), "g"),
    ]
    deduplicated = drop_near_duplicates(frame(DOCUMENT_SCHEMA, rows)).drop("text")
    assert_rows(deduplicated, [(7, "b"), (1, "d"), (2, "e"), (3, "f")])


def test_query_matches_reference_sql(spark):
    query = queries.near_duplicate_components
    tables = data_folder("sf0.01")
    assert_matches_sql(query(spark, tables), load_reference_sql(query), tables)
