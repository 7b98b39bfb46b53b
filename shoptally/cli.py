"""Command-line interface: ``python -m shoptally <command>`` or ``spark-submit shoptally/__main__.py <command>``."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shoptally.catalog import (
    all_queries,
    parse_arguments,
    get_query_summary,
    get_query_parameters,
    writes_tables,
)
from shoptally.jobs.ingest import ingest_files, read_days
from shoptally.jobs.rankings import (
    AREA_RANKING,
    ALL_RANKINGS,
    CATEGORY_RANKING,
    BadLineError,
    publish_rankings,
    rank_events,
    run_rankings,
)
from shoptally.plans.audits.lines import validate_files
from shoptally.session import build_session
from shoptally.sinks.table import Table
from shoptally.sinks.wide_column import RestGatewayClient
from shoptally.sources.json_lines import read_lines
from shoptally.sources.tables import read_table
from shoptally.streaming.activity import HourlyFunnelStream, VisitStream
from shoptally.streaming.blocklist import BlocklistStream
from shoptally.streaming.carts import CartMatchStream, OpenCartStream
from shoptally.streaming.exactly_once import EventDedupStream, PutStream
from shoptally.streaming.ingest import IngestStream
from shoptally.streaming.rankings import (
    AreaTopStream,
    CategoryTopStream,
    TrendingStream,
)

JOBS = {
    "categories": (CATEGORY_RANKING,),
    "areas": (AREA_RANKING,),
    "both": ALL_RANKINGS,
}
STREAMS = {
    "ingest": IngestStream,
    "category-top": CategoryTopStream,
    "area-top": AreaTopStream,
    "trending": TrendingStream,
    "hourly-funnel": HourlyFunnelStream,
    "visits": VisitStream,
    "open-carts": OpenCartStream,
    "cart-matches": CartMatchStream,
    "dedup": EventDedupStream,
    "puts": PutStream,
    "blocklist": BlocklistStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the input is missing or invalid."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _list_queries()
        return 0
    try:
        _validate_options(options)
    except ValueError as error:
        parser.error(str(error))
    if options.verbose:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("shoptally").setLevel(logging.INFO)
    try:
        return options.run(build_session(f"shoptally {options.command}"), options) or 0
    except (FileNotFoundError, BadLineError) as error:
        print(f"shoptally: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptally", description="Rankings and reports from a web shop's clicks."
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log every write and every skipped load"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        return subparser

    input_help = (
        "JSON-lines files, folders of any depth or patterns, separated by commas"
    )
    rank = add_command(
        "rank",
        _run_rank,
        "rank JSON-lines events and replace the tables top10 and top3",
    )
    rank.add_argument("input", help=input_help)
    rank.add_argument("output", help="the folder that holds the tables")
    rank.add_argument(
        "--job",
        choices=JOBS,
        default="categories",
        help="which ranking to make (default: categories)",
    )
    rank.add_argument(
        "--strict",
        action="store_true",
        help="fail before writing if a line is no event",
    )
    rank.add_argument(
        "--manifest",
        action="store_true",
        help="record what each file contributed in a table",
    )
    rank.add_argument(
        "--run-id",
        help="a restart under the same id skips the tables that are finished",
    )
    rank.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="rank the ingested events of these UTC dates; the input is then the folder that ingest wrote to",
    )
    layout = rank.add_mutually_exclusive_group()
    layout.add_argument(
        "--typed",
        action="store_true",
        help="write one typed row per place and not text cells",
    )
    layout.add_argument(
        "--store-url", help="also publish the cells through this HBase REST gateway"
    )

    validate = add_command(
        "validate", _run_validate, "show the JSON-lines files that have flawed lines"
    )
    validate.add_argument("input", help=input_help)

    ingest = add_command(
        "ingest",
        _run_ingest,
        "add the JSON-lines files that are new to a typed event table",
    )
    ingest.add_argument("input", help=input_help)
    ingest.add_argument("output", help="the folder that holds the tables")

    stream = add_command(
        "stream",
        _run_stream,
        "process the files that have landed since the stream last ran",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("landing", help="the folder in which files land")
    stream.add_argument(
        "output", help="the folder that holds the stream's tables and progress"
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running at this interval, such as '1 minute'",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="work off a backlog in batches of this size",
    )
    stream.add_argument(
        "--data",
        help="the data folder with the area directory, for the trending stream",
    )

    query = add_command(
        "query", _run_query, "run a query over the tables of a data folder"
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "data", help="the folder that holds shop_events.parquet and the other tables"
    )
    query.add_argument(
        "--output", help="write the result here; without it the first rows are shown"
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter: n=25, gap=15m, cutoff=2025-04-01",
    )

    show = add_command("show", _show_table, "show the first rows of a written table")
    show.add_argument("table", help="the table's folder")

    obsolete = add_command(
        "obsolete",
        _list_obsolete_folders,
        "list the folders that a written table no longer uses",
    )
    obsolete.add_argument("table", help="the table's folder")

    add_command("list", None, "list the queries")
    return parser


def _validate_options(options: argparse.Namespace) -> None:
    """Check constraints that argparse cannot enforce, before starting a Spark session."""
    if options.command == "query":
        parse_arguments(all_queries()[options.name], options.set)
    if options.command == "stream" and options.name == "trending" and not options.data:
        raise ValueError(
            "the trending stream needs --data, the folder that holds area_directory.parquet"
        )
    if options.command == "rank" and options.days:
        if options.strict or options.manifest or options.run_id:
            raise ValueError(
                "--strict, --manifest and --run-id apply to JSON lines, not to --days"
            )
        if options.days != sorted(options.days):
            raise ValueError("--days takes the first day before the last")


def _list_queries() -> None:
    for name, query in all_queries().items():
        parameters = ", ".join(get_query_parameters(query))
        print(
            f"{name:34}{get_query_summary(query)}"
            + (f" [{parameters}]" if parameters else "")
        )


def _run_rank(spark: SparkSession, options: argparse.Namespace) -> None:
    rankings, typed = JOBS[options.job], options.typed
    if options.days:
        tables = rank_events(
            read_days(spark, options.input, *options.days),
            options.output,
            rankings,
            typed=typed,
        )
    else:
        run_options = {
            "strict": options.strict,
            "manifest": options.manifest,
            "run_id": options.run_id,
        }
        tables = run_rankings(
            spark, options.input, options.output, rankings, typed=typed, **run_options
        )
    if options.store_url:
        publish_rankings(tables, RestGatewayClient(options.store_url)).groupBy(
            "store_table", "status"
        ).count().show()


def _run_validate(spark: SparkSession, options: argparse.Namespace) -> int:
    invalid_files = validate_files(read_lines(spark, options.input)).filter(
        ~F.col("area_job_ok")
    )
    exit_code = 0
    for row in invalid_files.orderBy("file_name").toLocalIterator():
        metrics = (
            f"{name}={row[name]}"
            for name in (
                "line_count",
                "non_object_lines",
                "no_event_type",
                "no_address",
            )
        )
        print(row.file_name, *metrics)
        exit_code = 1
    return exit_code


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    ingest_files(spark, options.input, options.output)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    lookup_tables = (
        [read_table(spark, options.data, "area_directory")]
        if options.name == "trending"
        else []
    )
    stream = STREAMS[options.name](spark, *lookup_tables, output=options.output)
    stream.run(options.landing, options.every, options.files_per_batch)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = all_queries()[options.name]
    arguments = parse_arguments(query, options.set)
    if not options.output:
        query(spark, options.data, **arguments).show(truncate=False)
    elif writes_tables(query):
        query(spark, options.data, output=options.output, **arguments)
    else:
        Table(spark, options.output).replace(query(spark, options.data, **arguments))


def _show_table(spark: SparkSession, options: argparse.Namespace) -> None:
    Table(spark, options.table).read().show(truncate=False)


def _list_obsolete_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in Table(spark, options.table).obsolete_folders():
        print(folder)
