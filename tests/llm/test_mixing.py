"""Test source mixing by Poisson resampling."""

import math
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.llm import queries
from modelkeel.llm.mixing import mix_sources, poisson_quantiles, repetition_rates
from tests.support import assert_rows, data_folder


@pytest.fixture
def skewed(spark):
    source_expr = "CASE WHEN id < 9000 THEN 'web' WHEN id < 9900 THEN 'books' ELSE 'spam' END AS source"
    return spark.range(10_000).selectExpr(
        "id AS doc_id", "string(id) AS text", source_expr
    )


def test_poisson_quantiles_invert_cdf():
    cdf = np.cumsum([math.exp(-2.5) * 2.5**k / math.factorial(k) for k in range(9)])
    assert poisson_quantiles(cdf - 1e-9, 2.5).tolist() == list(range(9))
    assert poisson_quantiles(cdf + 1e-9, 2.5).tolist() == list(range(1, 10))


@pytest.mark.parametrize("mean", [1e-3, 0.7, 900.0, 3e9])
def test_mean_and_variance_match_rate_at_any_scale(mean):
    counts = poisson_quantiles((np.arange(400_000) + 0.5) / 400_000, mean)
    assert (counts.mean(), counts.var()) == pytest.approx((mean, mean), rel=5e-3)


def test_computes_rates_from_weights_and_sizes(frame):
    rows = [("a", 30), ("a", 10), ("a", None), ("b", 10), ("b", -5)]
    rows += [(None, 49), ("stray", 1), ("empty", 0)]
    docs = frame("source string, tokens int", rows)
    rates = repetition_rates(
        docs, {"a": 1, "b": 2, "absent": 9}, other_weight=1, size="tokens"
    )
    expected = [("a", 40, 0.25, 0.625), ("b", 10, 0.5, 5.0), (None, 49, 0.245, 0.5)]
    assert_rows(rates, [*expected, ("stray", 1, 0.005, 0.5), ("empty", 0, 0.0, 0.0)])
    with pytest.raises(InvalidInputError):
        repetition_rates(docs, {"a": -1})


def test_mix_matches_target_weights_and_is_globally_shuffled(skewed):
    rows = mix_sources(
        skewed, repetition_rates(skewed, {"web": 1, "books": 3})
    ).collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx({"web": 2500, "books": 7500}, rel=0.06)
    assert [row.shuffle_key for row in rows] == sorted(
        {row.shuffle_key for row in rows}
    )
    assert 0.2 < np.mean([row.source == "web" for row in rows[:1000]]) < 0.3
    copies = {(row.doc_id, row.copy) for row in rows}
    assert len(copies) == len(rows) and all(
        (doc_id, max(n - 1, 0)) in copies for doc_id, n in copies
    )


def test_mix_depends_on_seed_not_partitioning(skewed):
    rates = repetition_rates(skewed, {}, other_weight=1, total=3000)
    rows = mix_sources(skewed, rates, seed=1).collect()
    assert rows == mix_sources(skewed.repartition(7), rates, seed=1).collect()
    assert rows != mix_sources(skewed, rates, seed=2).collect()


def test_upsamples_single_document_to_target_size(corpus):
    docs = corpus(["only"])
    mixed_df = mix_sources(docs, repetition_rates(docs, {"site": 1}, total=50_000))
    n_rows, n_distinct, max_copy = mixed_df.agg(
        F.count("*"), F.count_distinct("copy"), F.max("copy")
    ).first()
    assert n_rows == n_distinct == max_copy + 1 == pytest.approx(50_000, rel=0.02)


def test_edge_case_rows_are_sampled_normally(odd_corpus):
    mixed_df = mix_sources(
        odd_corpus, repetition_rates(odd_corpus, {}, other_weight=1, total=150)
    )
    first_copies_df = (
        mixed_df.groupBy("doc_id", F.md5("text"), "copy").count().filter("copy = 0")
    )
    assert sorted(row["count"] for row in first_copies_df.collect()) == [1] * 8 + [2]


def test_query_character_shares_match_source_weights(spark):
    mixed_df = queries.source_mix(spark, data_folder("sf0.1"))
    char_counts = dict(mixed_df.groupBy("source").sum("n_chars").collect())
    shares = {
        source: char_counts[source] / sum(char_counts.values())
        for source in queries.SOURCE_WEIGHTS
    }
    assert shares == pytest.approx(queries.SOURCE_WEIGHTS, abs=0.015)


def test_copy_count_is_determined_by_document_hash(skewed):
    def sample_copy_count(doc_id, text, rate):
        row_hash = 42
        text_hash = xxhash.xxh64_intdigest(text, 42)
        for value, n_bytes in ((7, 4), (doc_id, 8), (text_hash, 8)):
            row_hash = xxhash.xxh64_intdigest(
                value.to_bytes(n_bytes, "little"), row_hash
            )
        remaining, count = (row_hash ^ 1 << 63) / 2**64, 0
        while (
            remaining := remaining
            - math.exp(-rate) * rate**count / math.factorial(count)
        ) > 0:
            count += 1
        return count

    rates = {"web": 7500 / 9000, "books": 2500 / 900, "spam": 0}
    expected = [
        (doc_id, copy)
        for doc_id, text, source in skewed.collect()
        for copy in range(sample_copy_count(doc_id, text, rates[source]))
    ]
    mixed_df = mix_sources(
        skewed, repetition_rates(skewed, {"web": 3, "books": 1}), seed=7
    )
    assert_rows(mixed_df.select("doc_id", "copy"), expected)
