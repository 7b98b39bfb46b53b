"""Test both ranking jobs end to end, from JSON Lines files to output tables. All input is synthetic."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions.funnel import COUNT_COLUMNS, STAGES
from shoptally.jobs.rankings import (
    AREA_RANKING,
    ALL_RANKINGS,
    CATEGORY_RANKING,
    QUARANTINE_TABLE,
    BadLineError,
    Ranking,
    run_rankings,
    top_categories_job,
)
from shoptally.operators.counting import (
    count_funnel,
    filter_by_event_type,
    filter_viewed,
)
from shoptally.operators.joins import join_lookup
from shoptally.plans.audits.legacy import (
    legacy_top_area_products,
    legacy_top_categories,
)
from shoptally.plans.rankings.areas import top_area_products
from shoptally.plans.rankings.categories import top_categories
from shoptally.sinks.table import Table
from shoptally.sources.json_lines import parse_events, read_lines
from shoptally.sources.replay import land_archive
from shoptally.sources.tables import SCHEMAS, read_events
from tests.comparing import to_sorted_tuples
from tests.shops import NBSP, make_arrow_table, at, write_lines


def make_category_lines(counts: dict[tuple, int]) -> list[dict]:
    return [
        {"category_id": category, "event_type": event_type}
        for (category, event_type), n in counts.items()
        for _ in range(n)
    ]


def make_view_lines(counts: dict[tuple, int]) -> list[dict]:
    return [
        {"address_name": address, "product_id": product, "event_type": "view"}
        for (address, product), n in counts.items()
        for _ in range(n)
    ]


def collect_rows_by_key(table: Table) -> dict[str, dict]:
    rows = {}
    for cell in table.read().collect():
        rows.setdefault(cell.row_key, {})[cell.qualifier] = cell.value
    return rows


def with_failing_write(ranking: Ranking) -> Ranking:
    """Return a copy of the ranking whose write tasks fail."""

    def rank(counts: DataFrame) -> DataFrame:
        return ranking.rank(counts).withColumn(
            "view_count", F.raise_error("lost the disk").cast("bigint")
        )

    return replace(ranking, rank=rank)


FUNNEL = make_category_lines(
    {
        **{
            ("A", "view"): 5,
            ("A", "cart"): 2,
            ("B", "view"): 3,
            ("B", "purchase"): 1,
            ("C", "cart"): 9,
        },
        **{(None, "view"): 4, (None, "cart"): 1, ("D", "View"): 7, ("D", None): 7},
    }
)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "tables")


def test_category_job_writes_ranked_cells(spark, tmp_path, output):
    tables = run_rankings(spark, write_lines(tmp_path / "in.jsonl", FUNNEL), output)
    assert list(tables) == [CATEGORY_RANKING]
    assert collect_rows_by_key(Table(spark, f"{output}/top10")) == {
        "row_key_top1": {
            "category_id": "A",
            "viewCount": "5",
            "cartCount": "2",
            "purchaseCount": "0",
        },
        "row_key_top2": {"viewCount": "4", "cartCount": "1", "purchaseCount": "0"},
        "row_key_top3": {
            "category_id": "B",
            "viewCount": "3",
            "cartCount": "0",
            "purchaseCount": "1",
        },
    }
    assert {cell.family for cell in tables[CATEGORY_RANKING].read().collect()} == {
        "top10_category"
    }


def test_ties_are_broken_by_carts_then_purchases_then_smallest_id(
    spark, tmp_path, output
):
    views = {(category, "view"): 1 for category in [None, *"abcdefghij", "10", "9"]}
    lines = make_category_lines(views | {("j", "cart"): 1, ("i", "purchase"): 5})
    table = run_rankings(
        spark, write_lines(tmp_path / "in.jsonl", lines), output, typed=True
    )[CATEGORY_RANKING]
    assert [row[1] for row in to_sorted_tuples(table.read())] == [
        "j",
        "i",
        "10",
        "9",
        *"abcdef",
    ]


def test_area_job_keeps_top_three_products_and_resolves_row_key_collisions(
    spark, tmp_path, output
):
    lines = make_view_lines(
        {
            **{
                ("N", "p1"): 1,
                (f"N{NBSP}", "p1"): 1,
                ("N", "p2"): 1,
                ("N", "p3"): 1,
                ("N", "p4"): 1,
            },
            **{("a", "bc"): 1, ("ab", "c"): 2, ("S", None): 1, (None, "p1"): 1},
        }
    )
    table = run_rankings(
        spark, write_lines(tmp_path / "in.jsonl", lines), output, [AREA_RANKING]
    )[AREA_RANKING]
    assert collect_rows_by_key(table) == {
        "Np1": {"area": "N", "product_id": "p1", "viewCount": "2"},
        "Np2": {"area": "N", "product_id": "p2", "viewCount": "1"},
        "Np3": {"area": "N", "product_id": "p3", "viewCount": "1"},
        "abc": {"area": "ab", "product_id": "c", "viewCount": "2"},
        "Snull": {"area": "S", "viewCount": "1"},
        "nullp1": {"product_id": "p1", "viewCount": "1"},
    }


def test_bad_lines_are_quarantined_and_new_run_removes_stale_rows(
    spark, tmp_path, output
):
    run_rankings(spark, write_lines(tmp_path / "old.jsonl", FUNNEL), output)
    lines = [FUNNEL[0], "", "cut {", "cut {", '[{"event_type":"view"}]']
    table = run_rankings(spark, write_lines(tmp_path / "new.jsonl", lines), output)[
        CATEGORY_RANKING
    ]
    assert list(collect_rows_by_key(table)) == ["row_key_top1"]
    assert to_sorted_tuples(
        Table(spark, f"{output}/{QUARANTINE_TABLE}").read().drop("file_name")
    ) == [
        ('[{"event_type":"view"}]', "not_object", 1),
        ("cut {", "malformed", 2),
    ]


def test_missing_input_or_bad_line_in_strict_mode_fails_before_writing(
    spark, tmp_path, output
):
    with pytest.raises(FileNotFoundError):
        run_rankings(spark, str(tmp_path / "absent"), output, ALL_RANKINGS)
    with pytest.raises(BadLineError, match="bad.jsonl.*malformed"):
        run_rankings(
            spark,
            write_lines(tmp_path / "bad.jsonl", [*FUNNEL, "cut {"]),
            output,
            ALL_RANKINGS,
            strict=True,
        )
    assert not Path(output).exists()
    run_rankings(
        spark,
        write_lines(tmp_path / "blank.jsonl", [*FUNNEL, " "]),
        output,
        strict=True,
    )


def test_reads_each_file_once_across_nested_directories_and_multiple_paths(
    spark, tmp_path, output
):
    for name in ("in/top", "in/2025-03-03/a", "in/day=4/deep/b", "x", "y", "z"):
        write_lines(tmp_path / f"{name}.jsonl", FUNNEL[:1])
    write_lines(tmp_path / "in/blank.jsonl", [""])
    paths = f"{tmp_path}/in,{tmp_path}/{{x,y}}.jsonl,{tmp_path}/in/top.jsonl"
    table = run_rankings(spark, paths, output, manifest=True)[CATEGORY_RANKING]
    assert collect_rows_by_key(table)["row_key_top1"]["viewCount"] == "5"
    manifest = {
        Path(name).stem: counts
        for name, *counts in Table(spark, f"{output}/manifest").read().collect()
    }
    assert manifest == dict.fromkeys(["top", "a", "b", "x", "y"], [1, 1]) | {
        "blank": [0, 0]
    }


def test_input_without_files_raises_and_preserves_existing_table(
    spark, tmp_path, output
):
    valid_path = write_lines(tmp_path / "good.jsonl", FUNNEL)
    table = run_rankings(spark, valid_path, output)[CATEGORY_RANKING]
    folders = table.folders()
    write_lines(tmp_path / "empty/day/_SUCCESS", [])
    for paths in (
        f"{tmp_path}/empty",
        f"{valid_path},{tmp_path}/empty",
        f"{tmp_path}/empty/day/*",
        "",
        [],
    ):
        with pytest.raises(FileNotFoundError):
            run_rankings(spark, paths, output)
    assert table.folders() == folders and len(collect_rows_by_key(table)) == 3


def test_archive_landing_is_cached_and_quarantine_keeps_source_file_name(
    spark, shop, output
):
    data_dir = shop(event_lines=[(1, "day 1/collector=é.json", at(), "cut {")])
    top_categories_job(spark, data_dir, output)
    assert (
        Table(spark, f"{output}/{QUARANTINE_TABLE}").read().first().file_name
        == "day 1/collector=é.json"
    )
    landing = land_archive(spark, data_dir)
    assert land_archive(spark, data_dir) is landing
    updated_archive = make_arrow_table(
        [(1, "other", at(), "{}")], SCHEMAS["event_lines"]
    )
    pq.write_table(updated_archive, f"{data_dir}/event_lines.parquet/0.parquet")
    assert land_archive(spark, data_dir) is not landing


def test_restart_completes_partially_committed_run(spark, tmp_path, output):
    old_tables = run_rankings(
        spark,
        write_lines(tmp_path / "old.jsonl", make_view_lines({("N", "old"): 1})),
        output,
        ALL_RANKINGS,
    )
    new_input = write_lines(tmp_path / "new.jsonl", make_view_lines({("N", "new"): 2}))
    with pytest.raises(PySparkException, match="lost the disk"):
        run_rankings(
            spark,
            new_input,
            output,
            [CATEGORY_RANKING, with_failing_write(AREA_RANKING)],
            run_id="tuesday",
        )
    assert (
        collect_rows_by_key(old_tables[CATEGORY_RANKING])["row_key_top1"]["viewCount"]
        == "2"
    )
    assert list(collect_rows_by_key(old_tables[AREA_RANKING])) == ["Nold"]

    committed_folders = old_tables[CATEGORY_RANKING].folders()
    new_tables = run_rankings(spark, new_input, output, ALL_RANKINGS, run_id="tuesday")
    assert list(collect_rows_by_key(new_tables[AREA_RANKING])) == ["Nnew"]
    assert new_tables[CATEGORY_RANKING].folders() == committed_folders


def test_legacy_rankings_preserve_known_quirks(spark, tmp_path):
    def load_events(lines: list[dict]) -> DataFrame:
        return parse_events(
            read_lines(spark, write_lines(tmp_path / f"{len(lines)}.jsonl", lines))
        )

    categories = legacy_top_categories(load_events(FUNNEL))
    assert to_sorted_tuples(categories) == [
        (1, "view", 5, 0, 0),
        (2, "view", 4, 0, 0),
        (3, "view", 3, 0, 0),
    ]
    lines = make_view_lines(
        {("N", None): 3, (f"N{NBSP}+", "p"): 2, (f"N{NBSP}", "p"): 1, (None, "p"): 1}
    )
    assert to_sorted_tuples(legacy_top_area_products(load_events(lines))) == [
        ("N", "p", 2, 2),
        (f"N{NBSP}", "p", 1, 1),
    ]


@pytest.mark.parametrize("rank", [top_categories, top_area_products])
def test_duplicated_and_repartitioned_input_doubles_counts_and_preserves_ranks(
    spark, awkward_shop, rank
):
    events = read_events(spark, awkward_shop)
    baseline = rank(events)
    expected = baseline.withColumns(
        {name: F.col(name) * 2 for name in COUNT_COLUMNS if name in baseline.columns}
    )
    for num_partitions in (1, 7):
        assert to_sorted_tuples(
            rank(events.unionByName(events).repartition(num_partitions))
        ) == to_sorted_tuples(expected)


def test_funnel_aggregation_equals_left_joining_carts_and_purchases_to_views(
    spark, awkward_shop
):
    events = read_events(spark, awkward_shop)
    keys = ["category_id", "session_id"]
    views, carts, purchases = (
        filter_by_event_type(events, stage).groupBy(*keys).agg(F.count("*").alias(name))
        for stage, name in zip(STAGES, COUNT_COLUMNS)
    )
    joined = join_lookup(join_lookup(views, carts, keys), purchases, keys).fillna(0)
    assert to_sorted_tuples(
        filter_viewed(count_funnel(events, *keys))
    ) == to_sorted_tuples(joined)
