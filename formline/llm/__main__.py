"""Run a named corpus query on a data folder, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from formline.catalog import get_package_queries, get_query_description
from formline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the `python -m formline.llm` command-line interface."""
    queries = get_package_queries("llm")
    parser = ArgumentParser(prog="python -m formline.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, query in queries.items():
        subparser = subparsers.add_parser(name, help=get_query_description(query))
        subparser.add_argument(
            "--data", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    queries[args.query](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
