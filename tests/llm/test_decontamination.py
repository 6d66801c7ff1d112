"""Test winnowing-based decontamination against a brute-force sliding window search."""

import random

import pytest

from modelkeel.errors import InvalidInputError
from modelkeel.llm import bitmaps, queries
from modelkeel.llm.decontamination import drop_contaminated, with_contamination
from modelkeel.operators.core import joins
from modelkeel.plans.catalog import load_reference_sql
from tests.llm.support import plain_words, generate_prose
from tests.support import assert_matches_sql, assert_rows, data_folder

ITEM_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(text, items, window):
    words = plain_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = plain_words(item, WORD_PATTERN)
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[n : n + size]) for n in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    ("window", "gram", "broadcast_rows"), [(10, 5, 999), (10, 2, 0), (7, 7, 999)]
)
def test_finds_all_windows_despite_frequent_hash_ties(
    corpus, frame, monkeypatch, window, gram, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(window + gram)

    def random_text(n_words):
        return " ".join(rng.choices("abc", weights=(12, 7, 1), k=n_words))

    items = list(
        enumerate(
            [
                *map(random_text, (4, 5, 6, 8, 9, 10, 11, 40)),
                "c c",
                "a " * 12,
                "a b " * 6,
            ]
        )
    )
    texts = [
        *(random_text(rng.randrange(80)) for _ in range(150)),
        "a " * 50,
        "b a " * 30,
    ]
    for row in with_contamination(
        corpus(texts), frame(ITEM_SCHEMA, items), window, gram
    ).collect():
        hit_positions = [pos for span in row.spans for pos in range(*span)]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            row.text, items, window
        )
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions),
        )


def test_match_requires_ten_words_ignoring_ascii_case_and_punctuation(corpus, frame):
    item = "one two three four five six seven eight nine tén eleven"
    texts = [
        "so: ONE,two_three\nfour (five) six-seven eight nine tén! and on",
        "one two three four five six seven eight nine TÉN eleven",
        f"{item} gap {item}",
    ]
    result_df = with_contamination(
        corpus(texts), frame(ITEM_SCHEMA, [(10, item), (9, item), (9, item)])
    )
    expected = [(0, [(1, 11)], [9, 10]), (1, [], []), (2, [(0, 11), (12, 23)], [9, 10])]
    assert_rows(result_df.select("doc_id", "spans", "item_ids"), expected)
    with pytest.raises(InvalidInputError):
        with_contamination(corpus(texts), frame(ITEM_SCHEMA, []), window=3)


def test_handles_edge_case_documents_and_benchmark_items(odd_corpus, frame):
    suffix = " ".join(generate_prose(4, 150_000).split()[-12:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, suffix),
        (None, generate_prose(8, 3)),
        (6, generate_prose(6, 40)),
    ]
    annotated_df = with_contamination(odd_corpus, frame(ITEM_SCHEMA, items))
    result_df = annotated_df.select("doc_id", "n_hit", "item_ids")
    clean_rows = [(doc_id, 0, []) for doc_id in (1, 2, 3, 5, 6, None)]
    assert_rows(
        result_df,
        [*clean_rows, (4, 12, [4]), (6, 40, [6]), (6, 40, [6]), (None, 3, [])],
    )
    decontaminated_df = drop_contaminated(odd_corpus, frame(ITEM_SCHEMA, items))
    assert_rows(decontaminated_df.select("doc_id"), [row[:1] for row in clean_rows])
    assert (
        with_contamination(odd_corpus, frame(ITEM_SCHEMA, []))
        .filter("NOT contaminated")
        .count()
        == 10
    )


def test_bitmap_filter_keeps_all_keys_with_few_false_positives_and_no_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(bitmaps, "BITMAP_ROWS", 64)
    filtered_df = bitmaps.passing(
        spark.range(225_000), "id", bitmaps.build_bitmap(spark.range(25_000))
    )
    assert (
        filtered_df.filter("id < 25000").count() == 25_000
        and filtered_df.count() < 25_000 + 4000
    )
    assert (
        "hashpartitioning"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_matches_reference_with_saturated_bitmap_and_shared_passage(
    corpus, frame, monkeypatch
):
    monkeypatch.setattr(bitmaps, "BITMAP_ROWS", 1)
    items = [
        (n, f"{generate_prose(0, 12)} {generate_prose(n, 12)}") for n in range(1, 500)
    ]
    texts = [
        generate_prose(0, 11),
        generate_prose(7, 30),
        generate_prose(777, 30),
        items[3][1],
    ]
    for row in with_contamination(corpus(texts), frame(ITEM_SCHEMA, items)).collect():
        _, hit_positions, matched_ids = brute_force_contamination(row.text, items, 10)
        assert (row.n_hit, row.item_ids) == (len(hit_positions), matched_ids)


def test_query_matches_reference_sql(spark):
    query = queries.benchmark_overlap
    data_dir = data_folder("sf0.01")
    assert_matches_sql(query(spark, data_dir), load_reference_sql(query), data_dir)
