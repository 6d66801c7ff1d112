"""Tests for HTML text and title extraction. The pages are synthetic and deliberately malformed."""

import random
import re
import time
from itertools import product

from pyspark.sql import functions as F

from modelkeel.functions import markup
from modelkeel.functions.markup import document_text, document_title

ATOMS = [
    "<",
    ">",
    " ",
    "a",
    "b",
    "é",
    "\x01",
    "\n",
    "<p>",
    "<header>",
    "<HEAD>",
    "</head >",
]
ATOMS += map(
    "".join, product(["<", "</"], ["script", "style", "title"], ["", " ", ">", ">"])
)


def test_text_and_title_match_reference_regexes(frame):
    rng = random.Random(0)
    pages = ["".join(rng.choices(ATOMS, k=rng.randrange(14))) for _ in range(20_000)]
    path = F.lit("x.html")
    extracted_df = frame("html string", pages).select(
        "html", document_text(path, "html"), document_title(path, "html")
    )
    for html, text, title in extracted_df.collect():
        visible_html = re.sub(
            r"(?is)<(head|script|style)(?:\s[^>]*)?>.*?</\1\s*>", "", html
        )
        title_match = re.search(r"(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>", html)
        assert text == re.sub("<[^>]*>", " ", visible_html)
        assert title == (title_match and title_match[1].strip() or "x.html")


def extract_visible_text(pages):
    text = document_text(F.lit("x.html"), F.col("html").cast("string"))
    return [value for (value,) in pages.select(text).collect()]


def test_skips_marking_passes_when_hidden_elements_are_closed(frame, monkeypatch):
    monkeypatch.setattr(
        markup, "_sparing_unclosed_elements", lambda _: F.raise_error("marked")
    )
    pages = {
        "<HEAD><style>p{}</style></head\n>a<header>b": "a b",
        "<script src='x'>'<style>'</script>a < b": "a < b",
        "<p>a<script>b</script>" * 100_000: " a" * 100_000,
    }
    assert extract_visible_text(frame("html string", list(pages))) == list(
        pages.values()
    )


def test_preserves_text_of_null_empty_unclosed_and_undecodable_pages(frame):
    pages = {
        None: None,
        b"": "",
        b"<head>a<script>b</script>\x01b": " a\x01b",
        b"\xff<style>a</style>\x01b": "\ufffd\x01b",
        b"\xff<style>a": "\ufffd a",
    }
    assert extract_visible_text(frame("html binary", list(pages))) == list(
        pages.values()
    )


def test_parses_megabytes_of_unclosed_tags_within_time_limit(frame):
    tags = [
        "<",
        "<script>",
        "<script ",
        "<title>",
        "<title ",
        "<head><style>",
        "</script ",
    ]
    pages = [
        tag * (2_000_000 // len(tag)) + suffix
        for tag in tags
        for suffix in ("", "</script>")
    ]
    path, start = F.lit("x.html"), time.monotonic()
    lengths = (
        F.length(extract(path, "html")) for extract in (document_text, document_title)
    )
    assert len(frame("html string", pages).select(*lengths).collect()) == len(pages)
    assert time.monotonic() - start < 120
