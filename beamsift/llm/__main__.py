"""Run a predefined corpus query and write the full result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from beamsift.llm import queries
from beamsift.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = ArgumentParser("python -m beamsift.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if inspect.getmodule(query) is queries and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "tables", help="folder of documents, labels and embeddings"
            )
            subparser.add_argument("output", help="a new location for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"beamsift {args.query.__name__}")
    args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
