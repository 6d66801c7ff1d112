"""Test the source divergence audit against a brute-force term count."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelkeel.llm import divergence
from modelkeel.llm.divergence import Audit, audit_sources
from modelkeel.llm.queries import source_divergence
from modelkeel.llm.term_packing import TermCounter
from modelkeel.plans.catalog import load_reference_sql
from tests.llm.support import make_edge_case_documents, plain_words
from tests.support import assert_matches_sql, assert_rows, data_folder

SCHEMA = "lang string, source string, text string"
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def reference_divergence(rows, min_documents):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        counts[lang or ""][source or ""].update(plain_words(text, TERM_PATTERN))
        doc_freqs[lang or ""].update(set(plain_words(text, TERM_PATTERN)))
    for lang, sources in counts.items():
        vocabulary = [
            term for term, n_docs in doc_freqs[lang].items() if n_docs >= min_documents
        ]
        overall_freqs = frequencies(sum(sources.values(), Counter()), vocabulary)
        source_freqs = {
            source: frequencies(term_counts, vocabulary)
            for source, term_counts in sources.items()
        }
        for source, p in source_freqs.items():
            pairs = {
                s: sum(share(p[t], q[t]) for t in vocabulary)
                for s, q in source_freqs.items()
                if s != source
            }
            overrepresented = (
                t for t in vocabulary if sources[source][t] and p[t] > overall_freqs[t]
            )
            terms = {
                term: share(p[term], overall_freqs[term]) for term in overrepresented
            }
            for part, values, limit in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted((-value, item) for item, value in values.items())[
                    :limit
                ]
                for rank, (value, item) in enumerate(ranked, 1):
                    yield lang, source, part, item, -value, rank


def frequencies(counts, vocabulary):
    total = sum(counts[term] + 2 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}


def share(p, q):
    return (p - q) ** 2 // (p + q)


ATOMS = st.sampled_from(
    ["a", "B", "é", "É", "abcdefg", "x" * 15, "🦜", " ", "\0", "1", "@", "{"]
)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(ATOMS, max_size=30).map("".join), min_size=2, max_size=12))
def test_packed_counts_match_reference_for_any_term_length(texts):
    counter = TermCounter()
    groups = np.arange(len(texts)) // 5
    for chunk in (slice(0, 1), slice(1, None)):
        counter.add(pa.array(texts)[chunk], groups[chunk])
    actual = [
        tuple(row.values()) for batch in counter.drain() for row in batch.to_pylist()
    ]
    doc_keys = [
        [(n // 5, term) for term in plain_words(text, TERM_PATTERN)]
        for n, text in enumerate(texts)
    ]
    counts = Counter(key for keys in doc_keys for key in keys)
    expected = [
        (*key, count, sum(key in keys for keys in doc_keys))
        for key, count in counts.items()
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("audit", [Audit(3), Audit(3, tile_sources=2, tile_terms=40)])
def test_audit_matches_reference_regardless_of_tiling(frame, monkeypatch, audit):
    monkeypatch.setattr(divergence, "_TALLY_BYTES", 1000)
    rng = random.Random(0)
    terms = [
        letter * size for letter in "aQé￮🦜" for size in (1, 4, 8, 9, 16, 17, 33, 70)
    ]
    rows = [
        (rng.choice(["en", "fr", "", None]), f"s{rng.randrange(7) * (n % 3 > 0)}", text)
        for n in range(200)
        for text in [
            "-".join(rng.choices(terms, range(len(terms)), k=rng.randrange(9)))
        ]
    ]
    rows += [("en", source, text) for _, text, source in make_edge_case_documents()]
    rows += [
        ("en", "mute", "1 2 3"),
        ("xx", "a", "rare"),
        ("xx", "b", None),
        ("yy", "a", "alone"),
    ]
    expected = list(reference_divergence(rows, 3))
    assert ("xx", "a", "pair", "b", 0, 1) in expected
    assert_rows(audit_sources(frame(SCHEMA, rows), audit), expected)


def test_frequencies_stay_exact_beyond_64_bits(frame):
    count = 7 * 10**12 + 1
    total = 3 * 10**13 + 7
    vocab_size = 10**9
    df = frame("c long, total long, vocabulary long", [(count, total, vocab_size)])
    expected = 1 + 10**9 * (count + 2) // (total + 2 * vocab_size)
    assert_rows(df.select(divergence._frequency("c", "total", Audit())), [(expected,)])


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    assert_matches_sql(
        source_divergence(spark, data_dir),
        load_reference_sql(source_divergence),
        data_dir,
    )
