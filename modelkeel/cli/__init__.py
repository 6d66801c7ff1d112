"""Run Modelkeel's jobs on paths given on the command line."""

import logging
import sys
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser
from collections.abc import Sequence

from modelkeel.cli import (
    datasets,
    evaluation,
    forecasting,
    generation,
    ingestion,
    insights,
    monitoring,
    queries,
    retrieval,
    scoring,
    streams,
)
from modelkeel.errors import InvalidInputError
from modelkeel.session import build_session

# Each module exports COMMANDS: functions that add arguments to a parser and return a handler.
# The function name becomes the command name, and its docstring becomes the help text.
_COMMAND_MODULES = (
    queries,
    ingestion,
    monitoring,
    generation,
    datasets,
    scoring,
    evaluation,
    insights,
    retrieval,
    forecasting,
    streams,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on invalid input."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        queries.print_query_catalog()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("modelkeel").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except InvalidInputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="modelkeel", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one Spark is set up with"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for configure in (
        configure for module in _COMMAND_MODULES for configure in module.COMMANDS
    ):
        subparser = subparsers.add_parser(
            configure.__name__.replace("_", "-"),
            help=configure.__doc__,
            description=configure.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=configure(subparser))
        subparser.add_argument("--output", required=True, help="folder to write to")
    return parser
