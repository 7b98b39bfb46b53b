"""Test the keyed cell store, its bulk export, and publishing to an external store."""

import base64
import io
import json
import uuid
from dataclasses import dataclass
from pathlib import Path
from urllib.error import HTTPError

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoptally.jobs.rankings import (
    ALL_RANKINGS,
    external_store_publish,
    publish_rankings,
    run_rankings,
)
from shoptally.jobs.store import area_views_cell_export, external_store_apply_changes
from shoptally.sinks import wide_column
from shoptally.sinks.store import CellStore
from shoptally.sinks.table import Table
from shoptally.sinks.wide_column import RestGatewayClient, publish_cells
from shoptally.sources.tables import SCHEMAS
from shoptally.statements import read_sql_statement
from tests.comparing import sort_rows, run_sql, to_sorted_tuples
from tests.shops import at, make_event, make_df, put, write_lines


@pytest.fixture
def store(spark, tmp_path) -> CellStore:
    cells = [
        ("counts", "k", "f", "a", "old"),
        ("counts", "k", "f", "b", "old"),
        ("other", "k", "f", "a", "old"),
    ]
    store = CellStore(spark, str(tmp_path / "store"))
    store.initialize(make_df(spark, cells, SCHEMAS["stored_cells"]))
    return store


@pytest.fixture
def puts(spark):
    return lambda *rows: make_df(spark, rows, SCHEMAS["cell_puts"])


def read_store_contents(store: CellStore) -> dict[str, str]:
    return {
        f"{cell.store_table}/{cell.row_key}/{cell.qualifier}": cell.cell_value
        for cell in store.read().collect()
    }


@pytest.mark.parametrize("max_layers", [1, 2, 8])
def test_latest_put_wins_regardless_of_arrival_order(store, puts, max_layers):
    batches = [
        [put(1, "k", {"a": "latest"}, at(hours=2)), put(5, "n", {"a": "higher id"})],
        [
            put(2, "k", {"a": "older"}, at(hours=1)),
            put(3, "k", {"b": "half a put", "c": None}, at(hours=9)),
        ],
        [
            put(4, "n", {"a": "lower id"}),
            put(6, "m", {}, qualifiers=["a", "a"], cell_values=["1", "last", None]),
        ],
    ]
    for batch in [*batches, batches[0]]:
        store.put(puts(*batch), max_layers=max_layers)
    assert read_store_contents(store) == {
        "counts/k/a": "latest",
        "counts/k/b": "old",
        "counts/n/a": "higher id",
        "counts/m/a": "last",
        "other/k/a": "old",
    }
    assert store.cells.layers() <= max_layers
    assert to_sorted_tuples(store.refused.read().select("put_id", "reason")) == [
        (3, "null_value")
    ]


@pytest.mark.parametrize("max_layers", [1, 8])
def test_single_row_put_leaves_other_buckets_unchanged(store, puts, max_layers):
    store.put(
        puts(*(put(put_id, f"k{put_id}", {"a": "1"}) for put_id in range(40))),
        max_layers=1,
    )
    before = set(store.cells.folders())
    store.put(puts(put(99, "k7", {"a": "2"})), max_layers=max_layers)
    after = set(store.cells.folders())
    assert (
        len(before) == 5
        and len(after - before) == 1
        and len(before - after) == (max_layers == 1)
    )


@pytest.mark.parametrize("change", [CellStore.put, CellStore.replace_tables])
def test_rerun_does_not_duplicate_rejected_puts(store, puts, change):
    for batch in ([1, 1], [1, 2]):
        change(store, puts(*(put(put_id, None, {"a": "refused"}) for put_id in batch)))
    assert to_sorted_tuples(store.refused.read().select("put_id")) == [(1,), (2,)]


def test_replace_tables_removes_stale_cells_and_preserves_other_tables(store, puts):
    other_folders = {
        folder for folder in store.cells.folders() if folder.endswith("other")
    }
    store.replace_tables(
        puts(
            put(1, "n", {"a": "new"}),
            put(2, "k", {"a": "new"}, store_table="Created/1"),
        )
    )
    assert read_store_contents(store) == {
        "counts/n/a": "new",
        "Created/1/k/a": "new",
        "other/k/a": "old",
    }
    assert other_folders and other_folders < set(store.cells.folders())

    store.replace_tables(puts(put(3, None, {"a": "refused"})))
    assert read_store_contents(store) == {"Created/1/k/a": "new", "other/k/a": "old"}


@pytest.mark.parametrize("change", [CellStore.put, CellStore.replace_tables])
def test_failed_write_leaves_store_unchanged(store, puts, change, monkeypatch):
    before = read_store_contents(store)
    write_files = store.cells._write_files
    failing_col = F.raise_error("lost the disk").cast("string")
    monkeypatch.setattr(
        store.cells,
        "_write_files",
        lambda df, folder: write_files(
            df.withColumn("cell_value", failing_col), folder
        ),
    )
    with pytest.raises(PySparkException, match="lost the disk"):
        change(store, puts(put(1, "k", {"a": "new"})))
    assert read_store_contents(store) == before


def test_exported_files_are_sorted_with_disjoint_key_ranges(
    spark, awkward_shop, as_if_large, tmp_path
):
    for _ in range(2):
        exported = area_views_cell_export(spark, awkward_shop, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == exported.count()
    (folder,) = Table(spark, str(tmp_path)).folders()
    files = [
        pq.read_table(path, partitioning=None).to_pylist()
        for path in sorted(Path(folder).glob("*.parquet"))
    ]
    assert len(files) > 1
    cells = [(cell["row_key"], cell["qualifier"]) for file in files for cell in file]
    assert cells == sorted(cells)
    assert all(
        prev_file[-1]["row_key"] < next_file[0]["row_key"]
        for prev_file, next_file in zip(files, files[1:])
    )


@dataclass
class RecordingClient:
    """Fake client that writes each request to a file so tests can inspect what Spark tasks sent."""

    folder: Path

    def recreate_table(self, table, families):
        (self.folder / table).mkdir(parents=True)
        (self.folder / f"{table}.families").write_text(",".join(families))

    def put_rows(self, table, rows):
        (self.folder / table / uuid.uuid4().hex).write_text(json.dumps(rows))

    def delete_cells(self, table, rows):
        self.put_rows(table, rows)

    def requests(self, table) -> list[list[dict]]:
        return [
            json.loads(path.read_text()) for path in (self.folder / table).iterdir()
        ]

    def cells(self, table) -> list[tuple]:
        rows = [row for request in self.requests(table) for row in request]
        return sort_rows(
            (row["row_key"], *cell.values()) for row in rows for cell in row["cells"]
        )


CELLS = "row_key string, family string, qualifier string, value string"


def test_publish_sends_complete_rows_in_bounded_batches(spark, tmp_path):
    cells = [
        (f"k{row}", "f", qualifier, "é") for row in range(25) for qualifier in "ab"
    ]
    client = RecordingClient(tmp_path)
    assert (
        publish_cells(
            make_df(spark, cells, CELLS), client, "t", ["f"], rows_per_request=10
        )
        == 25
    )
    assert client.cells("t") == sort_rows(cells)
    assert max(map(len, client.requests("t"))) == 10
    assert all(
        len(row["cells"]) == 2 for request in client.requests("t") for row in request
    )


def test_apply_changes_upserts_and_deletes_without_dropping_table(
    spark, shop, tmp_path
):
    existing_cells = [
        ("Np", "counts", "area", "N"),
        ("Np", "counts", "viewCount", "9"),
        ("gone", "counts", "area", "G"),
    ]
    data_dir = shop(
        shop_events=[
            make_event(address_name="N", product_id="p"),
            make_event(address_name="", product_id=""),
        ],
        stored_cells=[
            ("area_views", *cell)
            for cell in (*existing_cells, ("gone", "audit", "remark", "stays"))
        ],
    )
    (tmp_path / "area_views").mkdir()
    client = RecordingClient(tmp_path)
    report = external_store_apply_changes(spark, data_dir, client=client)
    assert client.cells("area_views") == [
        ("Np", "counts", "product_id", "p"),
        ("Np", "counts", "viewCount", "1"),
        ("gone", "counts", "area"),
    ]
    assert not (tmp_path / "area_views.families").exists()
    assert to_sorted_tuples(report.groupBy("status").count()) == [
        ("published", 3),
        ("refused", 3),
    ]


def test_publish_raises_when_put_fails(spark, tmp_path):
    class UnreachableClient(RecordingClient):
        def put_rows(self, table, rows):
            raise ConnectionError("store is down")

    with pytest.raises(PySparkException, match="store is down"):
        publish_cells(
            make_df(spark, [("k", "f", "a", "1")], CELLS),
            UnreachableClient(tmp_path),
            "t",
            ["f"],
        )


def test_publish_writes_both_rankings_and_rejects_empty_row_keys(spark, tmp_path):
    views = [
        {
            "event_type": "view",
            "category_id": "c",
            "address_name": area,
            "product_id": area,
        }
        for area in ("N", "")
    ]
    tables = run_rankings(
        spark,
        write_lines(tmp_path / "in.jsonl", views),
        str(tmp_path / "tables"),
        ALL_RANKINGS,
    )
    client = RecordingClient(tmp_path / "live")
    report = publish_rankings(tables, client)
    assert to_sorted_tuples(
        report.select("store_table", "row_key", "status").distinct()
    ) == [
        ("top10", "row_key_top1", "published"),
        ("top3", "", "refused"),
        ("top3", "NN", "published"),
    ]
    for ranking, table in tables.items():
        assert client.cells(ranking.table) == to_sorted_tuples(
            table.read().filter("row_key != ''")
        )
        assert (
            client.folder / f"{ranking.table}.families"
        ).read_text() == ranking.family


def test_publish_without_store_dry_runs_both_tables(spark, small_sample):
    report = external_store_publish(spark, small_sample)
    assert {row.status for row in report.collect()} <= {"dry_run", "refused"}
    for table, job in (
        ("top10", "top_categories_job"),
        ("top3", "area_top_products_job"),
    ):
        cells = report.filter(F.col("store_table") == table).drop(
            "store_table", "status"
        )
        assert to_sorted_tuples(cells) == to_sorted_tuples(
            run_sql(small_sample, read_sql_statement(job))
        )


@pytest.mark.parametrize("status_of_drop", [200, 404, 500])
def test_rest_gateway_sends_drop_create_put_and_delete_requests(
    monkeypatch, status_of_drop
):
    sent_requests = []

    def fake_urlopen(request, timeout):
        if request.method == "DELETE" and status_of_drop != 200:
            raise HTTPError(request.full_url, status_of_drop, "", None, None)
        sent_requests.append(
            (request.method, request.full_url, json.loads(request.data or "null"))
        )
        return io.BytesIO()

    monkeypatch.setattr(wide_column, "urlopen", fake_urlopen)
    gateway = RestGatewayClient("http://store.invalid/")
    if status_of_drop == 500:
        with pytest.raises(HTTPError):
            gateway.recreate_table("top3", ["f"])
        return

    gateway.recreate_table("top3", ["f"])
    gateway.put_rows(
        "top3",
        [{"row_key": "é", "cells": [{"family": "f", "qualifier": "a", "value": "1"}]}],
    )
    key, column, value = (
        base64.b64encode(text.encode()).decode() for text in ("é", "f:a", "1")
    )
    assert sent_requests[-2:] == [
        (
            "PUT",
            "http://store.invalid/top3/schema",
            {"name": "top3", "ColumnSchema": [{"name": "f"}]},
        ),
        (
            "PUT",
            "http://store.invalid/top3/batch",
            {"Row": [{"key": key, "Cell": [{"column": column, "$": value}]}]},
        ),
    ]
    gateway.delete_cells(
        "top3",
        [
            {
                "row_key": "a/é",
                "cells": [{"family": "f", "qualifier": name} for name in "ab"],
            }
        ],
    )
    delete_request = ("DELETE", "http://store.invalid/top3/a%2F%C3%A9/f:a,f:b", None)
    assert (sent_requests[-1] == delete_request) == (status_of_drop == 200)
