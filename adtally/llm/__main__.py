"""Run a corpus operator on its input table in a data directory and write the result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from adtally.llm import queries
from adtally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m adtally.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            command = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            command.add_argument(
                "--data",
                required=True,
                help="folder with the input tables, as NAME.parquet",
            )
            command.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
