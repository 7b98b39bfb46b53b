"""Tests for incremental jobs. The malformed lines are synthetic."""

import gzip
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql import functions as F

from shoptally.jobs import ingest as ingest_module
from shoptally.jobs.catalog_history import CatalogHistory
from shoptally.jobs.ingest import event_lines_ingest, ingest_files, ingest_lines
from shoptally.jobs.maintenance import (
    daily_counts_merge,
    event_dedup_compaction,
    merge_weekly_loads,
)
from shoptally.sinks.table import Table
from shoptally.sources.json_lines import read_lines
from shoptally.sources.tables import SCHEMAS, read_events
from shoptally.streaming.ingest import IngestStream
from tests.comparing import assert_matches_statement, to_sorted_tuples
from tests.shops import at, make_event, make_df, write_lines


def test_line_ingestion_is_idempotent(spark, awkward_shop, tmp_path):
    event_lines_ingest(spark, awkward_shop, str(tmp_path))
    quarantine_table = Table(spark, f"{tmp_path}/unreadable_lines")
    bad_lines = to_sorted_tuples(quarantine_table.read())
    assert_matches_statement(
        event_lines_ingest(spark, awkward_shop, str(tmp_path)),
        "event_lines_ingest",
        awkward_shop,
    )
    assert bad_lines and to_sorted_tuples(quarantine_table.read()) == bad_lines


def test_ingests_only_new_files_and_keeps_undated_events(spark, tmp_path):
    def ingest() -> Table:
        return ingest_lines(
            read_lines(spark, f"{tmp_path}/in"), f"{tmp_path}/out", identity="file_name"
        )

    dated_event = {"event_type": "view", "event_time": "2025-03-04 23:59:59"}
    write_lines(
        tmp_path / "in/1.jsonl",
        [dated_event, dated_event, {"event_time": "soon"}, "", "cut {"],
    )
    ingest()
    write_lines(tmp_path / "in/2.jsonl", [dated_event])
    table = ingest()
    assert to_sorted_tuples(table.read().groupBy("event_date").count()) == [
        (date(2025, 3, 4), 3),
        (None, 1),
    ]
    assert set(table.partitions()) == {"2025-03-04", None}
    assert to_sorted_tuples(
        Table(spark, f"{tmp_path}/out/unreadable_lines").read().select("line_text")
    ) == [("cut {",)]


def test_ingested_files_are_not_reparsed_or_reopened(spark, tmp_path, monkeypatch):
    gzip_path = tmp_path / "in/old file.jsonl.gz"
    write_lines(tmp_path / "in/blank.jsonl", [""])
    gzip_path.write_bytes(gzip.compress(b'{"event_type":"view"}'))
    ingest_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    with monkeypatch.context() as patch:
        patch.setattr(
            ingest_module, "parse_lines", lambda *args: pytest.fail("parsed again")
        )
        ingest_lines(
            read_lines(spark, f"{tmp_path}/in"), f"{tmp_path}/out", identity="file_name"
        )

    gzip_path.write_bytes(b"no longer readable")
    write_lines(tmp_path / "in/later/new file.jsonl", [{"event_type": "cart"}])
    table = ingest_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert to_sorted_tuples(table.read().select("event_type")) == [("cart",), ("view",)]


@contextmanager
def stopped_before_writing(table_name: str, monkeypatch):
    original_write = Table._write

    def write_or_interrupt(table, *args, **kwargs):
        if table.path.endswith(table_name):
            raise KeyboardInterrupt
        original_write(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_write", write_or_interrupt)
        yield


def test_backdated_edit_splits_validity_period_after_interruption_and_replay(
    spark, tmp_path, monkeypatch
):
    def make_versions_df(*edits: tuple):
        rows = [
            (version_id, "p", at(days=day), category)
            for version_id, day, category in edits
        ]
        return make_df(spark, rows, SCHEMAS["product_versions"])

    def read_periods() -> list[tuple]:
        return to_sorted_tuples(
            history.periods.read().select(
                "valid_from", "valid_to", "version_id", "category_id"
            )
        )

    history = CatalogHistory(spark, str(tmp_path))
    history.merge(make_versions_df((1, 0, None), (2, 9, None)))
    backdated_df = make_versions_df((3, 5, "wrong"), (4, 5, "corrected"))
    with stopped_before_writing("periods", monkeypatch):
        history.merge(backdated_df)
    assert read_periods() == [(at(), None, 1, None)]
    with stopped_before_writing("edits", monkeypatch):
        history.merge(backdated_df)
    history.merge(backdated_df)
    folders = history.periods.table.folders()
    history.merge(backdated_df)
    assert history.periods.table.folders() == folders
    assert read_periods() == [
        (at(), at(days=5), 1, None),
        (at(days=5), at(days=9), 4, "corrected"),
        (at(days=9), None, 2, None),
    ]


def test_alternating_batch_and_streaming_ingestion_loads_each_file_once(
    spark, tmp_path
):
    stream = IngestStream(spark, f"{tmp_path}/out")
    write_lines(tmp_path / "in/first file.jsonl", [{"event_type": "view"}])
    ingest_lines(
        read_lines(spark, f"{tmp_path}/in"), stream.output, identity="file_name"
    )
    write_lines(tmp_path / "in/second file.jsonl", [{"event_type": "cart"}])
    stream.run(f"{tmp_path}/in")
    ingest_lines(
        read_lines(spark, f"{tmp_path}/in"), stream.output, identity="file_name"
    )
    assert to_sorted_tuples(stream.result().select("event_type")) == [
        ("cart",),
        ("view",),
    ]


def test_compaction_partitions_by_first_received_date_and_overwrites_output(
    spark, shop, tmp_path
):
    event_dedup_compaction(
        spark, shop(shop_events=[make_event(time=at(days=9))]), str(tmp_path)
    )
    first_delivery = make_event("cart", at(hours=23.99))
    redelivery = first_delivery | {"received_at": at(days=3), "event_type": "view"}
    result = event_dedup_compaction(
        spark,
        shop(shop_events=[redelivery, first_delivery, first_delivery]),
        str(tmp_path),
    )
    assert to_sorted_tuples(
        result.select("event_type", "deliveries", "last_received_at")
    ) == [("cart", 3, at(days=3))]
    assert Table(spark, str(tmp_path)).partitions() == ["2025-03-03"]


def test_interrupted_merge_resumes_from_first_missing_load(
    spark, awkward_shop, tmp_path, monkeypatch
):
    original_replace_partitions = Table.replace_partitions

    def interrupt_after_two_loads(table, *args, **kwargs):
        if len(table.loads()) == 2:
            raise KeyboardInterrupt
        original_replace_partitions(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "replace_partitions", interrupt_after_two_loads)
        daily_counts_merge(spark, awkward_shop, str(tmp_path))
    assert list(Table(spark, str(tmp_path)).loads()) == ["2025-02-24", "2025-03-03"]
    assert_matches_statement(
        daily_counts_merge(spark, awkward_shop, str(tmp_path)),
        "daily_counts_merge",
        awkward_shop,
    )


def test_merge_handles_duplicate_and_out_of_order_loads(spark, shop, tmp_path):
    late_events = [
        make_event(received_at=at(days=7)),
        make_event(received_at=at(days=14, microseconds=-1)),
    ]
    events_df = read_events(
        spark,
        shop(
            shop_events=[
                make_event(),
                *late_events,
                make_event(received_at=at(days=14)),
            ]
        ),
    )
    second_week_df = events_df.filter(
        F.col("received_at").between(at(days=7), at(days=14, microseconds=-1))
    )
    for batch_df in (second_week_df, second_week_df, events_df):
        table = merge_weekly_loads(batch_df, str(tmp_path))
    assert to_sorted_tuples(table.read().select("view_count", "last_load")) == [
        (4, date(2025, 3, 17))
    ]


def test_merge_adds_new_events_to_partially_loaded_week(spark, shop, tmp_path):
    events_df = read_events(
        spark,
        shop(shop_events=[make_event(), make_event(received_at=at(microseconds=1))]),
    )
    merge_weekly_loads(events_df.filter(F.col("received_at") == at()), str(tmp_path))
    table = merge_weekly_loads(events_df, str(tmp_path))
    assert to_sorted_tuples(table.read().select("view_count", "last_load")) == [
        (2, date(2025, 3, 3))
    ]


def test_revised_load_replaces_its_previous_counts(spark, tmp_path):
    def merge(*events: dict) -> Table:
        return merge_weekly_loads(
            make_df(spark, events, SCHEMAS["shop_events"]), str(tmp_path)
        )

    unchanged_event = make_event(received_at=at(hours=5))
    deleted_event = make_event(time=None, received_at=at(hours=6))
    merge(unchanged_event, deleted_event, make_event(received_at=at(days=7)))
    backfilled_event = make_event(received_at=at(hours=1))
    folders = merge(unchanged_event, backfilled_event).folders()
    table = merge(backfilled_event, unchanged_event)
    assert table.folders() == folders
    assert to_sorted_tuples(
        table.read().select("event_date", "view_count", "last_load")
    ) == [(at().date(), 3, date(2025, 3, 10))]
