"""Tests for the command-line interface. The malformed line is synthetic test data."""

from datetime import timedelta
from fractions import Fraction
from pathlib import Path

import pytest

from shoptally import cli, files
from shoptally.catalog import all_queries, parse_arguments
from shoptally.sinks.table import Table
from shoptally.sources.tables import SCHEMAS
from tests.comparing import assert_matches_statement, to_sorted_tuples
from tests.shops import at, make_event, make_df, write_lines

VIEW = {
    "event_type": "view",
    "category_id": "kettles",
    "address_name": "North",
    "product_id": "7",
}


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its exit code and output."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: (cli.main(list(map(str, args))), "".join(capsys.readouterr()))


def test_rank_writes_only_category_table_by_default(run, tmp_path, monkeypatch):
    input_path = write_lines(tmp_path / "in.jsonl", [VIEW])
    tables_dir = tmp_path / "tables"
    assert run("rank", input_path, tables_dir) == (0, "")
    assert "kettles" in run("show", tables_dir / "top10")[1]
    assert run("show", tables_dir / "top3")[0] == 1

    monkeypatch.setattr(files, "_made_in_this_run", set())
    assert run("rank", input_path, tables_dir, "--job", "both", "--typed") == (0, "")
    assert "|North|7 " in run("show", tables_dir / "top3")[1]
    (obsolete_path,) = run("obsolete", tables_dir / "top10")[1].splitlines()
    assert Path(obsolete_path).is_dir()


def test_missing_or_malformed_input_reports_error_with_exit_code_1(run, tmp_path):
    valid_path = write_lines(tmp_path / "in/clean.jsonl", [VIEW])
    write_lines(tmp_path / "in/cut.jsonl", [VIEW, '{"event_'])
    assert run("rank", tmp_path / "absent", tmp_path / "out") == (
        1,
        f"shoptally: no input at {tmp_path}/absent\n",
    )
    assert run("rank", tmp_path / "in", tmp_path / "out", "--strict")[0] == 1
    assert run("validate", valid_path) == (0, "")
    exit_code, report = run("validate", tmp_path / "in")
    assert exit_code == 1 and report.endswith(
        "cut.jsonl line_count=2 non_object_lines=1 no_event_type=0 no_address=0\n"
    )


def test_ingest_and_stream_read_landing_directory(spark, run, tmp_path):
    write_lines(tmp_path / "landing/1.jsonl", [VIEW, VIEW])
    assert run("ingest", tmp_path / "landing", tmp_path / "loaded") == (0, "")
    assert Table(spark, f"{tmp_path}/loaded/events").read().count() == 2
    assert run("stream", "category-top", tmp_path / "landing", tmp_path / "live") == (
        0,
        "",
    )
    assert Table(spark, f"{tmp_path}/live/top10").read().first().view_count == 2


def test_rank_filters_ingested_events_by_date_range(spark, run, tmp_path):
    event_times = [
        "2025-03-03 23:59:59",
        "2025-03-04 00:00:00",
        "2025-03-06 23:59:59",
        "2025-03-07 00:00:00",
        None,
    ]
    run(
        "ingest",
        write_lines(
            tmp_path / "in.jsonl", [VIEW | {"event_time": time} for time in event_times]
        ),
        tmp_path,
    )
    assert run(
        "rank",
        tmp_path,
        tmp_path,
        "--job",
        "both",
        "--typed",
        "--days",
        "2025-03-04",
        "2025-03-06",
    ) == (0, "")
    assert to_sorted_tuples(Table(spark, f"{tmp_path}/top10").read()) == [
        (1, "kettles", 2, 0, 0)
    ]
    assert to_sorted_tuples(Table(spark, f"{tmp_path}/top3").read()) == [
        ("North", "7", 2, 1)
    ]
    with pytest.raises(SystemExit):
        run("rank", tmp_path, tmp_path, "--days", "2025-03-06", "2025-03-04")


def test_query_reads_compacted_events(spark, run, shop, tmp_path):
    view = make_event(category_id="kettles")
    data_dir = shop(shop_events=[view, view, view | {"received_at": at(days=2)}])
    for _ in range(2):
        run(
            "query",
            "event_dedup_compaction",
            data_dir,
            "--output",
            tmp_path / "shop_events",
        )
    assert run("query", "category_top10", tmp_path, "--output", tmp_path / "top10") == (
        0,
        "",
    )
    assert to_sorted_tuples(Table(spark, f"{tmp_path}/top10").read()) == [
        (1, "kettles", 1, 0, 0)
    ]


@pytest.mark.parametrize("name", ["category_top10", "area_views_cell_export"])
def test_query_writes_output_table(spark, run, small_sample, tmp_path, name):
    assert run("query", name, small_sample, "--output", tmp_path) == (0, "")
    assert_matches_statement(Table(spark, str(tmp_path)).read(), name, small_sample)


def test_query_accepts_parameters(spark, run, small_sample, tmp_path):
    assert run(
        "query",
        "top_categories_by_visitors",
        small_sample,
        "--set",
        "n=4",
        "--output",
        tmp_path,
    ) == (0, "")
    assert Table(spark, str(tmp_path)).read().count() == 4


@pytest.mark.parametrize(
    ("name", "assignment", "value"),
    [
        ("device_visits", "gap=15m", timedelta(minutes=15)),
        ("product_recommendations", "cutoff=2025-03-04", at(days=1)),
        ("product_recommendations", "cutoff=2025-03-04T02:00+02:00", at(days=1)),
        ("category_views_forecast", "first_day=2025-03-04", at(days=1).date()),
        ("frequent_purchase_sets", "min_support=0.01", Fraction(1, 100)),
    ],
)
def test_parses_parameters_by_type(name, assignment, value):
    assert list(parse_arguments(all_queries()[name], [assignment]).values()) == [value]


@pytest.mark.parametrize("assignment", ["gap=soon", "gap", "pause=15m"])
def test_rejects_invalid_parameter(run, assignment):
    with pytest.raises(SystemExit):
        run("query", "device_visits", "anywhere", "--set", assignment)


@pytest.mark.parametrize("database", ["", "global_temp"])
def test_query_reads_catalog_views(spark, run, database):
    events = make_df(
        spark, [make_event(category_id=f"from {database}.")], SCHEMAS["shop_events"]
    )
    (events.createGlobalTempView if database else events.createTempView)("shop_events")
    assert (
        f"from {database}." in run("query", "category_top10", f"catalog:{database}")[1]
    )


def test_every_query_is_listed_and_documented_in_readme(run):
    query_names = [line.split()[0] for line in run("list")[1].splitlines()]
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert query_names == list(all_queries())
    assert [name for name in query_names if f"`{name}`" not in readme] == []
