"""Tests for quality rules based on per-document counts and per-host line frequencies."""

import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from modelkeel.llm import quality_rules, queries
from modelkeel.llm.quality_rules import QualityRules, apply_quality_rules, text_counts
from modelkeel.plans.catalog import load_reference_sql
from tests.llm.support import generate_prose
from tests.support import assert_matches_sql, assert_rows, data_folder

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_counts_match_hand_computed_values(corpus):
    filler = " ".join(f"w{n:02}" for n in range(40))
    cases = {
        "a b c d e X a b c d e": (11, 11, 0, 0, 10, True),
        "a a a a a a": (6, 6, 0, 0, 6, True),
        "a b c d e A b c d e": (10, 10, 0, 0, 0, False),
        f"a b c d e {filler} a b c d e": (50, 130, 0, 0, 10, False),
        "<é😀>\n\n<é😀>\n \n \n<é😀> \nx\xa0y\x0bz": (5, 16, 6, 1, 0, True),
    }
    result = apply_quality_rules(corpus(cases), "source").select("text", *COUNT_COLUMNS)
    assert_rows(result, [(text, *counts) for text, counts in cases.items()])


def make_repeated_passage(length):
    passage = " ".join(f"w{n}" for n in range(length))
    return f"{passage} and then again {passage}"


def assert_repeated_words(frame, cases):
    counts = text_counts(F.col("text"))
    result = frame("text string", list(cases)).select("text", counts["n_repeat_words"])
    assert_rows(result, list(cases.items()))


def test_few_repeated_ngrams_skip_sort_fallback(frame, monkeypatch):
    monkeypatch.setattr(
        quality_rules, "_starts_by_sorting", lambda _: F.raise_error("sorted")
    )
    assert_repeated_words(
        frame,
        {
            make_repeated_passage(4): 0,
            make_repeated_passage(5): 10,
            make_repeated_passage(20): 40,
        },
    )


def test_counts_repeated_words_with_zero_few_or_many_repeats(frame):
    cases = {None: 0, "": 0, " \n": 0, "a a a a a": 0}
    cases |= {make_repeated_passage(n): 2 * n for n in (*range(60, 75), 50_000)}
    cases |= {"b " + "a " * n + "c": n for n in (6, *range(60, 75), 100_000)}
    assert_repeated_words(frame, cases)


def test_removes_frequent_lines_per_host_and_rejects_documents_left_too_short(corpus):
    bodies = [generate_prose(n, 30, 10) for n in range(4)]
    footers = [
        f"Visitor {n}: thanks  for reading,{' and' * 8} BYE{'!' * n}" for n in range(5)
    ]
    texts = [
        (f"{body}\n---\n{footer}", "a")
        for body, footer in zip(bodies, footers, strict=False)
    ]
    texts += [
        (f"just five words of mine\n{footers[4].lower()}", "a"),
        (texts[0][0], None),
    ]
    rules = QualityRules(max_repeat_percent=100, max_line_documents=4)
    result = apply_quality_rules(corpus(texts), "source", rules)
    expected = [(f"{body}\n---", 1, True) for body in bodies]
    expected += [("just five words of mine", 1, False), (texts[0][0], 0, True)]
    assert_rows(result.select("clean_text", "n_removed_lines", "kept"), expected)
    for lenient_rules in (
        rules._replace(max_line_documents=5),
        rules._replace(max_line_share=1.0),
    ):
        assert (
            apply_quality_rules(corpus(texts), "source", lenient_rules)
            .filter("NOT kept")
            .isEmpty()
        )


def test_removes_lines_in_over_1000_documents_regardless_of_host_share(corpus):
    docs = corpus(
        ["Footer\nBorderline"] * 1000 + ["Footer"] + ["Other"] * 1000 + ["Rare"] * 9
    )
    result = apply_quality_rules(docs, "source", QualityRules(max_line_share=0.5))
    expected = [("Borderline", 1000), ("", 1), ("Other", 1000), ("Rare", 9)]
    assert_rows(result.groupBy("clean_text").count(), expected)


def test_handles_edge_case_rows_and_counts_duplicates_as_one_document(odd_corpus):
    result = apply_quality_rules(
        odd_corpus, "source", QualityRules(max_line_documents=1)
    )
    expected = [(n, 0, False) for n in (1, 2, 3, None)] + [
        (4, 150_000, True),
        (5, 1, False),
    ]
    expected += [(n, 40, True) for n in (6, 6, 6, None)]
    assert_rows(
        result.filter("clean_text <=> text").select("doc_id", "n_words", "kept"),
        expected,
    )


def test_query_matches_reference_sql(spark):
    query = queries.quality_rule_verdicts
    tables = data_folder("sf0.01")
    assert_matches_sql(query(spark, tables), load_reference_sql(query), tables)


def reference_verdicts(docs):
    def normalize(line):
        stripped = line.lower().translate(
            str.maketrans("", "", string.punctuation + " ")
        )
        return re.sub("[0-9]+", "0", stripped)

    doc_freq = Counter(
        (host, s)
        for text, host in docs
        for s in {*map(normalize, text.split("\n"))}
        if s
    )
    for doc_id, (text, host) in enumerate(docs):
        words, lines = text.split(), text.split("\n")
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeat_starts = (i for i, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1)
        n_repeat_words = len({i + offset for i in repeat_starts for offset in range(5)})
        n_dup_lines = sum(
            bool(s.split()) and s in lines[:i] for i, s in enumerate(lines)
        )
        counts = (
            len(words),
            len("".join(words)),
            sum(map(text.count, "#*$%&|<>")),
            n_dup_lines,
        )
        base_failed = len(words) < 10 or 5 * n_repeat_words > len(words)
        clean_text = "\n".join(
            line for line in lines if doc_freq[host, normalize(line)] <= 10
        )
        too_short = clean_text != text and len(clean_text.split()) < max(
            10, len(words) / 4
        )
        yield doc_id, *counts, n_repeat_words, base_failed, clean_text, not base_failed and not too_short


def test_counts_clean_text_and_verdicts_match_reference(corpus):
    rng = random.Random(0)

    def generate_line():
        boilerplate = generate_prose(int(rng.paretovariate(0.5)), 7)
        variants = (
            boilerplate,
            f"** {boilerplate.upper()} **",
            f"Page {rng.randrange(99)}",
            "",
            "- -",
        )
        return rng.choice([*variants, generate_prose(rng.random(), 8)])

    texts = (
        "\n".join(generate_line() for _ in range(rng.randrange(12))) for _ in range(400)
    )
    docs = [(text, rng.choice(["a", "a", "b", None])) for text in texts]
    result = apply_quality_rules(corpus(docs), "source")
    assert_rows(
        result.select("doc_id", *COUNT_COLUMNS, "clean_text", "kept"),
        list(reference_verdicts(docs)),
    )
