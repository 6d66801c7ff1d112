"""Run one corpus operator on a Parquet table, and write its result to a folder."""

import json
import sys
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.llm.collocations import Mining, mine_collocations
from modelkeel.llm.decontamination import with_contamination
from modelkeel.llm.divergence import Audit, audit_sources
from modelkeel.llm.licenses import with_licenses
from modelkeel.llm.line_templates import TemplateTree, drop_template_lines
from modelkeel.llm.mixing import mix_sources, repetition_rates
from modelkeel.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from modelkeel.llm.piece_model import read_piece_model
from modelkeel.llm.pieces import decode_pieces, encode_pieces
from modelkeel.llm.preferences import format_preferences
from modelkeel.llm.quality_classifier import fit_quality_classifier, with_quality_score
from modelkeel.llm.quality_rules import QualityRules, apply_quality_rules
from modelkeel.llm.token_files import Tokenization, write_token_files
from modelkeel.llm.url_filter import UrlRule, filter_urls
from modelkeel.session import build_session
from modelkeel.sources.tables import read_table, write_table

CommandHandler = Callable[[DataFrame, Namespace], DataFrame | None]
"""Returns the DataFrame to write, or None if the handler wrote the output itself."""


def score_quality(parser: ArgumentParser) -> CommandHandler:
    """Train a quality classifier on labelled documents, and score every document."""
    parser.add_argument(
        "--labels", required=True, help="table of doc_id and quality, 0 or 1"
    )
    parser.add_argument(
        "--threshold", type=float, default=0.5, help="lowest score of a good text"
    )

    def run(docs: DataFrame, args: Namespace) -> DataFrame:
        model = fit_quality_classifier(docs, read_table(docs.sparkSession, args.labels))
        return with_quality_score(docs, model, args.threshold)

    return run


def apply_rules(parser: ArgumentParser) -> CommandHandler:
    """Remove per-host boilerplate lines, and check each document against quality rules."""
    parser.add_argument("--host", default="source", help="column or SQL expression")
    parser.add_argument(
        "--limits", type=json.loads, default={}, help="JSON object of QualityRules"
    )
    return lambda docs, args: apply_quality_rules(
        docs, F.expr(args.host), QualityRules(**args.limits)
    )


def drop_templates(parser: ArgumentParser) -> CommandHandler:
    """Remove the lines whose template recurs across documents."""
    parser.add_argument(
        "--tree", type=json.loads, default={}, help="JSON object of TemplateTree"
    )
    return lambda docs, args: drop_template_lines(docs, TemplateTree(**args.tree))


def judge_urls(parser: ArgumentParser) -> CommandHandler:
    """Allow or block each page's URL based on rules and the labels of its path template."""
    parser.add_argument(
        "--is-bad", default="NULL", help="SQL condition; null for no label"
    )
    parser.add_argument(
        "--rules", type=json.loads, default=[], help="[[verdict, host, path], ...]"
    )
    parser.add_argument(
        "--rule-table", help="table of verdict, host and path, instead of --rules"
    )

    def run(pages: DataFrame, args: Namespace) -> DataFrame:
        inline_rules = [UrlRule(*rule) for rule in args.rules]
        rules = (
            read_table(pages.sparkSession, args.rule_table)
            if args.rule_table
            else inline_rules
        )
        return filter_urls(pages, F.expr(args.is_bad), rules)

    return run


def scan_licenses(parser: ArgumentParser) -> CommandHandler:
    """Detect the licenses declared in each document."""
    return lambda docs, args: with_licenses(docs)


def near_dedup(parser: ArgumentParser) -> CommandHandler:
    """Keep one document from each cluster of near-duplicates."""
    parser.add_argument(
        "--threshold", type=float, default=0.8, help="Jaccard similarity of a link"
    )
    parser.add_argument(
        "--report", action="store_true", help="only list each document's group"
    )

    def run(docs: DataFrame, args: Namespace) -> DataFrame:
        operator = find_near_duplicates if args.report else drop_near_duplicates
        return operator(docs, Similarity(args.threshold))

    return run


def mark_benchmarks(parser: ArgumentParser) -> CommandHandler:
    """Mark the passages that documents share with a benchmark."""
    parser.add_argument("--benchmark", required=True, help="table of item_id and text")
    parser.add_argument(
        "--window", type=int, default=10, help="words in a passage, at least 5"
    )
    return lambda docs, args: with_contamination(
        docs, read_table(docs.sparkSession, args.benchmark), args.window
    )


def mix(parser: ArgumentParser) -> CommandHandler:
    """Resample documents to match the target source weights, and shuffle them."""
    parser.add_argument(
        "--weights", type=json.loads, required=True, help="JSON object by source"
    )
    parser.add_argument(
        "--other-weight", type=float, default=0.0, help="of all other sources"
    )
    parser.add_argument(
        "--size", default="1", help="SQL expression that measures a document"
    )
    parser.add_argument(
        "--total", type=float, help="size of the mix; else that of the input"
    )
    parser.add_argument(
        "--seed", type=int, default=0, help="decides the copies and their order"
    )

    def run(docs: DataFrame, args: Namespace) -> DataFrame:
        weights = args.weights, args.other_weight
        rates = repetition_rates(docs, *weights, F.expr(args.size), args.total)
        return mix_sources(docs, rates, args.seed)

    return run


def format_pairs(parser: ArgumentParser) -> CommandHandler:
    """Build preference pairs from chosen conversations (the input) and rejected ones."""
    parser.add_argument(
        "--rejected", required=True, help="table of conv_id, turn, role and text"
    )
    return lambda chosen, args: format_preferences(
        chosen, read_table(chosen.sparkSession, args.rejected)
    )


def write_tokens(parser: ArgumentParser) -> CommandHandler:
    """Write the documents to a new folder as entropy-coded token ids."""
    parser.add_argument(
        "--tokenizer", required=True, help="JSON file of the tokenizers library"
    )
    parser.add_argument(
        "--end-id", type=int, required=True, help="appended to every document"
    )
    parser.add_argument(
        "--by-word", action="store_true", help="encode each distinct word once"
    )
    parser.add_argument(
        "--order", nargs="+", default=[], help="columns to sort by before doc_id"
    )
    return lambda docs, args: write_token_files(
        docs,
        args.output,
        Tokenization(args.tokenizer, args.end_id, args.by_word),
        args.order,
    )


def encode(parser: ArgumentParser) -> CommandHandler:
    """Encode each text as SentencePiece token ids."""
    parser.add_argument(
        "--model", required=True, help="SentencePiece model of the merge type"
    )
    parser.add_argument(
        "--begin", action="store_true", help="put the begin id before each text"
    )
    parser.add_argument(
        "--end", action="store_true", help="put the end id after each text"
    )
    return lambda docs, args: encode_pieces(
        docs, read_piece_model(args.model), args.begin, args.end
    )


def decode(parser: ArgumentParser) -> CommandHandler:
    """Decode each row's SentencePiece token ids to text."""
    parser.add_argument(
        "--model", required=True, help="SentencePiece model of the merge type"
    )
    parser.add_argument("--ids", default="token_ids", help="column of the ids")
    return lambda docs, args: decode_pieces(
        docs, read_piece_model(args.model), args.ids
    )


def compare_sources(parser: ArgumentParser) -> CommandHandler:
    """Measure word distribution divergence between the sources of each language."""
    parser.add_argument(
        "--audit", type=json.loads, default={}, help="JSON object of Audit"
    )
    return lambda docs, args: audit_sources(docs, Audit(**args.audit))


def mine_phrases(parser: ArgumentParser) -> CommandHandler:
    """List the top collocations for each language."""
    parser.add_argument(
        "--mining", type=json.loads, default={}, help="JSON object of Mining"
    )
    return lambda docs, args: mine_collocations(docs, Mining(**args.mining))


COMMANDS = (
    score_quality,
    apply_rules,
    drop_templates,
    judge_urls,
    scan_licenses,
    near_dedup,
    mark_benchmarks,
    mix,
    format_pairs,
    write_tokens,
    encode,
    decode,
    compare_sources,
    mine_phrases,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, or 1 on invalid input."""
    parser = ArgumentParser(prog="python -m modelkeel.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for configure_command in COMMANDS:
        name = configure_command.__name__.replace("_", "-")
        summary = configure_command.__doc__
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.add_argument(
            "--input", required=True, help="Parquet table to work on"
        )
        subparser.add_argument("--output", required=True, help="folder to write to")
        subparser.set_defaults(run=configure_command(subparser))
    args = parser.parse_args(argv)
    try:
        result = args.run(read_table(build_session(), args.input), args)
        if result is not None:
            write_table(result, args.output)
    except InvalidInputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
