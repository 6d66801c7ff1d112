"""Queries that run the corpus operators on the standard tables with production settings.

=============  ====================================================================
``documents``  ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``
``labels``     ``quality`` (0 or 1) for a subset of ``doc_id`` values
``benchmark``  ``item_id`` and ``text`` of test items that must not be trained on
``pages``      ``page_id``, ``url`` and ``html`` of crawled pages
=============  ====================================================================
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.functions.columns import let
from modelkeel.functions.markup import document_text
from modelkeel.llm.collocations import mine_collocations
from modelkeel.llm.decontamination import with_contamination
from modelkeel.llm.divergence import audit_sources
from modelkeel.llm.licenses import with_licenses
from modelkeel.llm.line_templates import drop_template_lines
from modelkeel.llm.mixing import mix_sources, repetition_rates
from modelkeel.llm.near_duplicates import Similarity, find_near_duplicates
from modelkeel.llm.piece_model import read_piece_model
from modelkeel.llm.pieces import encode_pieces
from modelkeel.llm.quality_classifier import fit_quality_classifier, with_quality_score
from modelkeel.llm.quality_rules import apply_quality_rules, text_counts
from modelkeel.llm.token_files import Tokenization, read_token_files, write_token_files
from modelkeel.llm.url_filter import UrlRule, filter_urls
from modelkeel.plans.tables import load
from modelkeel.workspace import make_scratch_path

QUALITY_THRESHOLD = 0.3

SOURCE_WEIGHTS = {"src0": 0.15, "src1": 0.10, "src2": 0.08, "src3": 0.02}
"""Target fraction of characters per source. Unlisted sources split the remainder by size."""

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those held out from classifier training."""
    scored = score_quality(
        load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def texts_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines whose template recurs across documents."""
    cleaned = drop_template_lines(load(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files in id order, then read them back and return checksums."""
    return export_tokens(
        load(spark, data_dir, "documents"), make_scratch_path(spark, "token-files")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, scoring URL templates by their fraction of junk pages."""
    verdicts = filter_urls(
        load(spark, data_dir, "pages"), is_junk_page(F.col("html")), URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, most restrictive category and matching sentences."""
    scanned = with_licenses(load(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_category", "license_sentences")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality rule results, using ``source`` as the host."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "source")
    return apply_quality_rules(docs, host="source").drop("text", "source", "clean_text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents to the target source weights and return them in shuffled order."""
    return mix_to_weights(load(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.85 or more."""
    return find_near_duplicates(
        load(spark, data_dir, "documents"), Similarity(threshold=0.85)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return with_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through SentencePiece and hash the token ids and decoded text."""
    model = read_piece_model(_tokenizer_file("piece_bpe_32k.model"))
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(
        docs, model, add_begin=True, add_end=True, as_bytes=True, round_trip=True
    )
    return encoded.selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise word distribution divergence and each source's ten most overused words."""
    return audit_sources(load(spark, data_dir, "documents"))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 strongest collocations of two to four words per language."""
    return mine_collocations(load(spark, data_dir, "documents"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the classifier on the training split of the labels and score all documents."""
    model = fit_quality_classifier(docs, labels.filter(~_is_held_out()))
    return with_quality_score(docs, model, QUALITY_THRESHOLD)


def mix_to_weights(docs: DataFrame) -> DataFrame:
    """Resample documents by `SOURCE_WEIGHTS`, targeting the input's total character count."""
    remaining_weight = 1 - sum(SOURCE_WEIGHTS.values())
    size = F.coalesce("n_chars", F.length("text"))
    return mix_sources(
        docs, repetition_rates(docs, SOURCE_WEIGHTS, remaining_weight, size)
    )


def export_tokens(
    docs: DataFrame,
    path: str,
    order: Sequence[Column] = (),
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and CRC-32.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    vocab_path = _tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        docs, path, Tokenization(vocab_path, end_id=1, by_word=True), order
    )
    tokens = read_token_files(docs.sparkSession, path, as_bytes=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def is_junk_page(html: Column) -> Column:
    """Check whether a page's visible text is nearly empty, mostly repeated or full of symbols.

    Pages are never truncated and are parsed in linear time, even if malformed. Returns null for
    null HTML.
    """

    def is_junk(counts: Column) -> Column:
        noise_count = F.greatest(counts["n_repeat_words"], counts["n_symbols"])
        return (counts["n_words"] < 10) | (2 * noise_count > counts["n_words"])

    visible_text = document_text(F.lit("page.html"), html)
    return F.when(
        html.isNotNull(),
        let(let(visible_text, lambda text: text_counts(text)), is_junk),
    )


def _tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


def _is_held_out() -> Column:
    """Return true for a deterministic 20% holdout split of the document ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
