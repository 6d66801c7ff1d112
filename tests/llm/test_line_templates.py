"""Test template-based line deduplication."""

import math
import random
import re
from collections import Counter, defaultdict

from modelkeel.llm import queries
from modelkeel.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    recurring_templates,
)
from modelkeel.plans.tables import load
from tests.llm.support import make_edge_case_documents, generate_prose
from tests.support import assert_rows, data_folder


def cleaned(docs, **config_kwargs):
    rows = (
        drop_template_lines(docs, TemplateTree(**config_kwargs))
        .orderBy("doc_id")
        .collect()
    )
    return [row.text for row in rows]


def reference_line_dedup(texts):
    """Deduplicate lines in pure Python using the default settings."""

    def mask_token(token):
        return "<*>" if re.search("[0-9@]|://", token) else token

    def to_pattern(line):
        tokens = tuple(re.findall(r"\S+", line, re.ASCII))
        return tuple(map(mask_token, tokens)) if count_literals(tokens) else tokens

    def count_literals(tokens):
        return sum(mask_token(token) != "<*>" for token in tokens)

    def get_slots(pattern):
        leaf = len(pattern), pattern[:2] if count_literals(pattern) else pattern
        return [(leaf, *slot) for slot in enumerate(pattern)]

    def generalize(pattern, core_size):
        counts = [support[slot] for slot in get_slots(pattern)]
        core_support = sorted(counts)[-min(core_size, len(pattern))]
        keep_mask = (count >= 5 and 2 * count > core_support for count in counts)
        template = tuple(
            token if keep else "<*>"
            for token, keep in zip(pattern, keep_mask, strict=True)
        )
        return template if core_support >= 5 else ()

    def get_candidates(pattern):
        def get_threshold(template):
            return 25 if len(template) < 3 or count_literals(template) < 2 else 5

        primary = generalize(pattern, max(math.ceil(0.6 * len(pattern)), 4))
        relaxed = generalize(pattern, max(math.floor(0.6 * len(pattern)), 2))
        candidates = (
            {(primary, get_threshold(primary))} if count_literals(primary) else set()
        )
        candidates |= (
            {(pattern, get_threshold(pattern))}
            if primary and get_threshold(primary) == 25
            else set()
        )
        return candidates | (
            {(relaxed, 25)}
            if len(pattern) < 7 and count_literals(relaxed) >= 2
            else set()
        )

    pattern_docs = defaultdict(set)
    support = Counter()
    candidate_docs = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for pattern in filter(None, map(to_pattern, text.split("\n"))):
            pattern_docs[pattern].add(doc_id)
    for pattern, doc_ids in pattern_docs.items():
        support.update(dict.fromkeys(get_slots(pattern), len(doc_ids)))
    for pattern, doc_ids in pattern_docs.items():
        for candidate in get_candidates(pattern):
            candidate_docs[candidate] |= doc_ids
    dropped = {
        p
        for p in pattern_docs
        if any(len(candidate_docs[c]) >= c[1] for c in get_candidates(p))
    }
    return [
        "\n".join(line for line in text.split("\n") if to_pattern(line) not in dropped)
        for text in texts
    ]


def test_small_vocabulary_lines_match_reference(corpus):
    rng = random.Random(0)
    words = ["7", "2024", *generate_prose(0, 40).split()]
    weights = [1 / rank for rank in range(len(words), 0, -1)]
    lines = (
        " ".join(rng.choices(words, weights, k=rng.randrange(9))) for _ in range(6000)
    )
    texts = ["\n".join(next(lines) for _ in range(6)) for _ in range(1000)]
    assert cleaned(corpus(texts)) == reference_line_dedup(texts) != texts


def test_words_in_short_lines_become_wildcards_at_higher_threshold(corpus):
    formats = "Posted by {}", "Written by {} {}", "Filed under {} and {}"
    texts = [
        "\n".join(fmt.format(*generate_prose(n, 2).split()) for fmt in formats)
        for n in range(30)
    ]
    expected = [(fmt.format("<*>", "<*>"), 30) for fmt in formats]
    assert_rows(recurring_templates(corpus(texts)), expected)
    assert (
        cleaned(corpus(texts)) == [""] * 30
        and cleaned(corpus(texts[:24])) == texts[:24]
    )


def test_masks_variable_tokens_and_removes_matching_lines(corpus):
    bodies = [generate_prose(n, 40, 10) for n in range(8)]
    docs = corpus(
        f"Posted by {generate_prose(100 + n, 1)} on 2024-05-0{n} in the forum\n{body}\nPage {n} of 9"
        for n, body in enumerate(bodies)
    )
    expected = [("Posted by <*> on <*> in the forum", 8), ("Page <*> of <*>", 8)]
    assert_rows(recurring_templates(docs), expected)
    assert cleaned(docs) == bodies


def test_frequent_values_in_rare_combinations_become_wildcards(corpus):
    names = generate_prose(1, 6).split()
    places = generate_prose(2, 6).split()
    docs = corpus(
        f"Sent by {name} from the {place} mobile app"
        for name in names
        for place in places
    )
    assert_rows(
        recurring_templates(docs), [("Sent by <*> from the <*> mobile app", 36)]
    )


def test_separates_templates_and_preserves_prose_in_same_leaf(corpus):
    unique_lines = [f"In the {generate_prose(n, 5)}" for n in range(30)]
    notices = ["In the shop all prices include tax", "In the event of fire use stairs"]
    docs = corpus(f"{line}\n{notices[n < 6]}" for n, line in enumerate(unique_lines))
    assert_rows(recurring_templates(docs), [(notices[0], 24), (notices[1], 6)])
    assert cleaned(docs) == unique_lines == cleaned(docs.repartition(7))


def test_threshold_counts_documents_not_lines(corpus):
    log = "\n".join(
        f"Worker pool lost {word} after a timeout"
        for word in generate_prose(1, 8).split()
    )
    texts = [log, log + "\n" + log, "Hi.\n1 2 3 4", "Hi.\n5 6 7 8", "Hi.\n9 9 9 9"]
    assert cleaned(corpus(texts), min_documents=3) == texts
    assert cleaned(corpus(texts), min_documents=2) == ["", "", *texts[2:]]


def test_removes_short_lines_and_single_literal_templates_at_higher_threshold(corpus):
    bodies = [
        f"{generate_prose(n, 2)}\n \n{'Quite so.' if n else 'Quite right.'}"
        for n in range(25)
    ]
    docs = corpus(
        f"Menu\n{body}\nUpdated 2024-05-{n + 1:02} 09:{n:02}\nRead more\nPage {n}"
        for n, body in enumerate(bodies)
    )
    expected = ["Menu", "Updated <*> <*>", "Read more", "Page <*>"]
    assert_rows(recurring_templates(docs), [(template, 25) for template in expected])
    assert cleaned(docs) == bodies


def test_removes_value_only_lines_only_on_exact_match(corpus):
    bodies = [f"{n}\n1 2 3 4 {n}\n5 6 7 8 {generate_prose(n, 1)}" for n in range(25)]
    docs = corpus(f"{body}\nhttps://example.com/terms\n9 8 7 6 5" for body in bodies)
    assert cleaned(docs) == bodies


def test_removes_recurring_line_when_its_single_literal_template_is_below_threshold(
    corpus,
):
    unique_lines = [f"Total 1 2 3 {generate_prose(n, 1)}" for n in range(10)]
    assert cleaned(corpus([*unique_lines, *["Total 1 2 3 points"] * 5])) == [
        *unique_lines,
        *[""] * 5,
    ]


def test_preserves_edge_case_texts_and_counts_duplicate_rows_once(odd_corpus):
    result_df = drop_template_lines(odd_corpus, TemplateTree(min_documents=2))
    assert_rows(result_df, [(*row, 0) for row in make_edge_case_documents()])


def test_query_removes_all_frequent_lines_and_few_others(spark):
    data_dir = data_folder("sf0.01")
    documents = load(spark, data_dir, "documents").collect()
    lines_by_doc = {row.doc_id: row.text.split("\n") for row in documents}
    docs_by_line = {}
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            docs_by_line.setdefault(line, set()).add(doc_id)
    frequent = {
        line for line, ids in docs_by_line.items() if len(ids) >= 25 and line.strip()
    }
    frequent |= {
        line
        for line, ids in docs_by_line.items()
        if len(ids) >= 5 and len(line.split()) >= 3
    }
    output_rows = queries.texts_without_templates(spark, data_dir).collect()
    remaining = {line for row in output_rows for line in row.text.split("\n")}
    assert (
        len(output_rows) == len(lines_by_doc) and frequent and not frequent & remaining
    )
    assert len(set(docs_by_line) - frequent - remaining) < 0.01 * len(docs_by_line)
    expected = reference_line_dedup([row.text for row in documents])
    assert {row.doc_id: row.text for row in output_rows} == dict(
        zip(lines_by_doc, expected, strict=True)
    )
