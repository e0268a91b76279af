"""CLI entry point (``python -m tillwork.llm``): run a corpus operator and write Parquet output."""

import argparse
import inspect

from tillwork.llm import queries
from tillwork.session import build_session


def main() -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="tillwork.llm", description="Run one corpus operator."
    )
    subparsers = parser.add_subparsers(required=True, metavar="OPERATOR")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=inspect.getdoc(query)
            )
            subparser.add_argument("data_dir", help="the folder of the input tables")
            subparser.add_argument("output_folder", help="a new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args()
    spark = build_session(f"tillwork {args.query.__name__}")
    args.query(spark, args.data_dir).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()
