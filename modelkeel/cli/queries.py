"""CLI commands for listing and running named queries."""

from argparse import ArgumentParser

from modelkeel.cli.options import CommandHandler
from modelkeel.plans.catalog import named_queries
from modelkeel.sources.tables import write_table


def print_query_catalog() -> None:
    """Print the name and description of each named query."""
    for name, query_fn in named_queries().items():
        print(f"{name}: {query_fn.__doc__}")


def query(parser: ArgumentParser) -> CommandHandler:
    """Run a named query against a directory of standard tables and write the result as Parquet."""
    queries = named_queries()
    parser.add_argument(
        "name", choices=queries, metavar="name", help="as the list command shows"
    )
    parser.add_argument("--tables", required=True, help="folder of the standard tables")
    return lambda spark, args: write_table(
        queries[args.name](spark, args.tables), args.output
    )


COMMANDS = (query,)
