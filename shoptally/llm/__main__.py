"""CLI for the corpus reports: ``python -m shoptally.llm <report> <data folder> <output>``."""

import argparse
from collections.abc import Sequence

from shoptally.catalog import get_module_queries, get_query_summary
from shoptally.llm import reports
from shoptally.session import build_session
from shoptally.sinks.table import Table


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="shoptally.llm", description="Reports on a corpus of documents and pages."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for name, report in get_module_queries(reports).items():
        subparser = subparsers.add_parser(
            name, help=get_query_summary(report).replace("%", "%%")
        )
        subparser.add_argument(
            "data",
            help="the folder with documents.parquet, pages.parquet and benchmark.parquet",
        )
        subparser.add_argument("output", help="the table that the result replaces")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = build_session(f"shoptally {args.report.__name__}")
    Table(spark, args.output).replace(args.report(spark, args.data))


if __name__ == "__main__":
    main()
