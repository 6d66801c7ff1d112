"""Tests for URL filter rules and path templates, using synthetic URLs."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelkeel.llm import queries
from modelkeel.llm.url_filter import UrlRule, filter_urls
from modelkeel.plans.tables import load
from tests.llm.support import generate_prose
from tests.support import assert_rows, data_folder

PAGE_SCHEMA = "url string, bad boolean"


def collect_template_verdicts(frame, pages):
    result = filter_urls(frame(PAGE_SCHEMA, pages), "bad")
    return set(map(tuple, result.select("host", "template", "verdict").collect()))


def test_parses_host_and_path_and_applies_longest_matching_rule(frame):
    cases = [
        (
            "x://W.Example.NET/en/1?q=/de/#x",
            "w.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?next=/en/", "example.net", "", None, "allow"),
        ("ftp://internet/a\nb://net/", "internet", "/a\nb://net/", None, "allow"),
        ("x://É.example.com/de/", "É.example.com", "/de/", "example.com/de/", "block"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = frame(PAGE_SCHEMA, [(case[0], None) for case in cases])
    blocklist = [
        *queries.URL_RULES,
        *(("block", "example.net", f"/{n}/") for n in range(9999)),
    ]
    for rules in (
        queries.URL_RULES,
        frame("verdict string, host string, path string", blocklist),
    ):
        result = filter_urls(pages, "bad", rules)
        actual = result.select("url", "host", "path", "rule", "verdict", "purity")
        assert_rows(actual, [(*case, 0.1) for case in cases])


def test_rule_overrides_template_and_block_wins_ties(frame):
    pages = frame(
        PAGE_SCHEMA,
        [(f"http://a.org/{section}/{n}", True) for section in "xy" for n in range(30)],
    )
    rules = [
        UrlRule("allow", "a.org"),
        *(UrlRule(v, "a.org", "/x") for v in ("allow", "block")),
    ]
    verdicts = filter_urls(pages, "bad", rules).select("rule", "verdict").distinct()
    assert_rows(verdicts, [("a.org/x", "block"), ("a.org", "allow")])


def test_blocks_bad_branch_per_host_including_unlabelled_pages(frame):
    slugs = [generate_prose(n, 3).replace(" ", "-") for n in range(60)]
    pages = [
        (f"http://a.org/ads/{slug}", n < 40 or None) for n, slug in enumerate(slugs)
    ]
    pages += [(f"http://a.org/news/{n}/3f2a9c{n:02}.html", n == 0) for n in range(60)]
    pages += [(f"http://b.org/ads/{slug}", False) for slug in slugs]
    assert collect_template_verdicts(frame, pages) == {
        ("a.org", "/ads/*", "block"),
        ("a.org", "/news/*/*.html", "allow"),
        ("b.org", "/ads/*", "allow"),
    }


def test_merges_similar_branches_to_pool_sparse_labels(frame):
    pages = [
        (f"http://a.org/{language}/{section}/{n}", section == "tag")
        for language in ("en", "de", "fr", "es")
        for section, count in (("tag", 5), ("story", 30))
        for n in range(count)
    ]
    assert ("a.org", "/en/tag/*", "allow") in collect_template_verdicts(
        frame, pages[:35]
    )
    merged = {("a.org", "/*/tag/*", "block"), ("a.org", "/*/story/*", "allow")}
    assert collect_template_verdicts(frame, pages) == merged


def test_does_not_merge_branches_that_differ_only_in_subpaths(frame):
    labels = {"a/x": True, "a/y": False, "b/x": False, "b/y": True}
    pages = [
        (f"http://a.org/{path}/{n}", label)
        for path, label in labels.items()
        for n in range(30)
    ]
    expected = {
        ("a.org", f"/{path}/*", "block" if labels[path] else "allow") for path in labels
    }
    assert collect_template_verdicts(frame, pages) == expected


def test_smooths_purity_at_two_levels_and_handles_deep_paths(frame):
    url = "http://a.org" + "/loop" * 100_000
    page = filter_urls(frame(PAGE_SCHEMA, [(url, True)] * 2), "bad").first()
    assert (page.verdict, page.template) == ("allow", "/*" * 100_000)
    assert page.purity == pytest.approx((2 + 10 * (2 + 10 * 0.1) / 12) / 12)


def reference_purities(pages):
    """Yield the template and purity of each ``(host, segments, label)`` page under the default settings."""

    def count_by_key(keys_per_page):
        counts = defaultdict(lambda: np.zeros(3))
        for page_keys, (*_, label) in zip(keys_per_page, pages, strict=True):
            for key in page_keys:
                counts[key] += 1, label is not None, bool(label)
        return counts

    def differs_significantly(subset, total):
        (_, n, bad), (_, rest_n, rest_bad) = subset, total - subset
        if not n or not rest_n or total[2] in (0, total[1]):
            return False
        pooled_rate = total[2] / total[1]
        std_error = math.sqrt(pooled_rate * (1 - pooled_rate) * (1 / n + 1 / rest_n))
        return abs(bad / n - rest_bad / rest_n) > 2.58 * std_error

    def is_mergeable(node):
        subset = node_counts[node]
        total = node_counts[(*node[:-1], None)]
        return subset[0] < total[0] and not differs_significantly(subset, total)

    patterns = [
        (host, *(re.sub("[0-9]+", "*", s) for s in path)) for host, path, _ in pages
    ]
    segment_counts = Counter(
        (pattern[0], *entry) for pattern in patterns for entry in enumerate(pattern)
    )
    branches = [
        tuple(
            s if segment_counts[pattern[0], n, s] >= 5 or not n else "*"
            for n, s in enumerate(pattern)
        )
        for pattern in patterns
    ]
    node_counts = count_by_key(
        [
            [(*b[:n], s) for n in range(1, len(b)) for s in (b[n], None)]
            for b in branches
        ]
    )
    merged = {
        b: (
            b[0],
            *("*" if is_mergeable(b[: n + 1]) else b[n] for n in range(1, len(b))),
        )
        for b in branches
    }
    branch_counts = count_by_key([[b] for b in branches])
    merged_counts = count_by_key([[merged[b]] for b in branches])
    templates = [
        (
            b
            if differs_significantly(branch_counts[b], merged_counts[merged[b]])
            else merged[b]
        )
        for b in branches
    ]
    counts = count_by_key([[template, template[0]] for template in templates])
    for template in templates:
        (_, n, bad), (_, host_n, host_bad) = counts[template], counts[template[0]]
        yield "/" + "/".join(template[1:]), (
            bad + 10 * (host_bad + 1) / (host_n + 10)
        ) / (n + 10)


def test_templates_and_verdicts_match_reference(frame):
    rng, pages = random.Random(0), []
    for _ in range(3000):
        segments = [
            "ads",
            "news",
            "tag",
            f"p{rng.randrange(99)}",
            generate_prose(rng.randrange(900), 1),
        ]
        host, path = rng.choice("aab"), rng.choices(segments, k=rng.randint(1, 3))
        is_bad = rng.random() < (0.9 if "ads" in path[: 1 + (host == "a")] else 0.15)
        pages.append((host, path, rng.choice([is_bad, is_bad, None])))
    rows = [(f"http://{host}/{'/'.join(path)}", label) for host, path, label in pages]
    expected = [
        (url, template, float(purity), "block" if purity >= 0.6 else "allow")
        for (url, _), (template, purity) in zip(
            rows, reference_purities(pages), strict=True
        )
    ]
    assert {row[-1] for row in expected} == {"allow", "block"}
    result = filter_urls(frame(PAGE_SCHEMA, rows), "bad")
    assert_rows(result.select("url", "template", "purity", "verdict"), expected)


def test_junk_detection_handles_large_malformed_html(frame):
    pages = frame("html string", ["<" * 5_000_000, "<script>" * 600_000])
    assert_rows(pages.select(queries.is_junk_page(F.col("html"))), [(True,), (True,)])


def test_junk_detection_uses_only_visible_text(frame):
    pages = [
        f"<p>{generate_prose(1, 50)}</p><script>{'$ ' * 99}</script>",
        "<p>buy " * 50,
        "<p>",
        None,
    ]
    labels = frame("html string", pages).select(queries.is_junk_page(F.col("html")))
    assert [label for (label,) in labels.collect()] == [False, True, True, None]


def test_query_rule_verdicts_match_python_reference(spark):
    tables, expected = data_folder("sf0.01"), []
    for page_id, url in load(spark, tables, "pages").select("page_id", "url").collect():
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, None)
        )
        expected.append((page_id, host.lower(), path, *longest_match))
    rule_verdict = F.when(F.isnotnull("rule"), F.col("verdict"))
    verdicts = queries.url_verdicts(spark, tables)
    assert_rows(
        verdicts.select("page_id", "host", "path", "rule", rule_verdict), expected
    )
