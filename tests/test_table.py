"""Tests for atomic table writes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoptally import files
from shoptally.files import HadoopFileSystem
from shoptally.sinks.table import LoadId, Table
from tests.comparing import to_sorted_tuples
from tests.shops import make_df

FIRST, SECOND = date(2025, 3, 3), date(2025, 3, 4)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, "day date, n bigint")


@pytest.fixture(params=[None, "day"])
def table(spark, tmp_path, request) -> Table:
    return Table(spark, str(tmp_path / "a table"), partition_by=request.param)


def test_read_raises_for_missing_table(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def read_as_parquet(table: Table) -> list[tuple]:
    return to_sorted_tuples(table.spark.read.parquet(table.path).select("day", "n"))


def test_replace_and_append_with_keep_replaced(spark, table, rows):
    table = Table(spark, table.path, table.partition_by, keep_replaced=True)
    table.append(rows((FIRST, 1)))
    table.append(rows((FIRST, 2), (None, 3)))
    snapshot_df = table.read()
    table.replace(rows((SECOND, 4)))
    assert to_sorted_tuples(snapshot_df) == [(FIRST, 1), (FIRST, 2), (None, 3)]
    assert to_sorted_tuples(Table(spark, table.path).read()) == [(SECOND, 4)]
    assert len(table.obsolete_folders()) == 2

    table.replace(rows())
    assert table.read().schema == snapshot_df.schema
    assert table.read().isEmpty()


def test_replace_deletes_obsolete_writes_from_same_run(table, rows):
    for i in range(6):
        table.replace(rows((FIRST, i)))
    table.append(rows())
    assert read_as_parquet(table) == [(FIRST, 5)]
    assert (
        table.obsolete_folders() == []
        and len(list(Path(table.path).rglob("*.json"))) == 3
    )


def test_replace_hides_but_retains_writes_from_previous_run(
    spark, table, rows, monkeypatch
):
    table.replace(rows((FIRST, 1)))
    unmanaged_dir = Path(table.path, "write=by hand")
    unmanaged_dir.mkdir()
    monkeypatch.setattr(files, "_made_in_this_run", set())
    Table(spark, table.path, table.partition_by).replace(rows((SECOND, 2)))
    assert read_as_parquet(table) == [(SECOND, 2)] and unmanaged_dir.is_dir()
    (obsolete_dir,) = table.obsolete_folders()
    assert to_sorted_tuples(spark.read.parquet(obsolete_dir).select("day", "n")) == [
        (FIRST, 1)
    ]


def test_retry_completes_cleanup_interrupted_after_commit(
    spark, table, rows, monkeypatch
):
    table.replace(rows((FIRST, 1)))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_retire", lambda *args: None)
        table.replace(rows((FIRST, 2)), LoadId("feed"))
    Table(spark, table.path, table.partition_by).replace(
        rows((FIRST, 3)), LoadId("feed")
    )
    assert read_as_parquet(table) == [(FIRST, 2)]


def test_compacts_small_layers_without_rewriting_large_layer(spark, table, rows):
    table.replace(
        spark.range(20_000).select(
            F.lit(FIRST).alias("day"), F.xxhash64("id").alias("n")
        )
    )
    (base_layer_dir,) = table.folders()
    for i in range(4):
        table.add_layer(rows((FIRST, i)), max_layers=3)
    assert (
        table.layers() <= 3
        and base_layer_dir in table.folders()
        and len(read_as_parquet(table)) == 20_004
    )


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows((FIRST, 1)))
    bad_df = rows((FIRST, 1), (SECOND, 0)).withColumn(
        "n", F.when(F.col("n") > 0, 5).otherwise(F.raise_error("failed"))
    )
    with pytest.raises(PySparkException, match="failed"):
        table.replace(bad_df, LoadId("feed", 1))
    assert to_sorted_tuples(table.read()) == [(FIRST, 1)]
    assert not table.holds(LoadId("feed", 1))


def test_interrupt_between_write_and_commit_leaves_table_unchanged(
    table, rows, monkeypatch
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    table.replace(rows((FIRST, 1)))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HadoopFileSystem, "move", raise_interrupt)
        table.append(rows((FIRST, 2)))
    assert to_sorted_tuples(table.read()) == read_as_parquet(table) == [(FIRST, 1)]
    table.append(rows((FIRST, 2)))
    assert to_sorted_tuples(table.read()) == [(FIRST, 1), (FIRST, 2)]


def test_append_is_idempotent_per_load_id(table, rows):
    for source, load_number in [("a", 0), ("a", 1), ("a", 1), ("a", 0), ("b", 0)]:
        table.append(rows((FIRST, load_number)), LoadId(source, load_number))
    assert to_sorted_tuples(table.read()) == [(FIRST, 0), (FIRST, 0), (FIRST, 1)]
    assert table.loads() == {"a": 1, "b": 0}


def test_append_rejects_schema_mismatch(table, rows):
    table.replace(rows((FIRST, 1)))
    with pytest.raises(ValueError, match="does not fit"):
        table.append(rows((FIRST, 1)).withColumn("extra", F.lit(1)))


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), partition_by="day")
    table.replace(rows((FIRST, 1), (SECOND, 2), (None, 3)))
    unaffected_dirs = {
        folder for folder in table.folders() if folder.endswith(str(FIRST))
    }

    updates_df = rows((SECOND, 10), (None, 20))
    table.merge(
        updates_df,
        lambda df: df.groupBy("day").agg(F.sum("n").alias("n")),
        None,
        [SECOND, None],
    )
    assert (
        to_sorted_tuples(table.read())
        == read_as_parquet(table)
        == [(FIRST, 1), (SECOND, 12), (None, 23)]
    )
    assert to_sorted_tuples(table.read([None])) == [(None, 23)]
    assert unaffected_dirs and unaffected_dirs < set(table.folders())


def test_conflicting_write_fails_without_overwriting_concurrent_commit(
    spark, table, rows, monkeypatch
):
    original_publish = HadoopFileSystem.publish_text

    def publish_after_concurrent_commit(*args):
        monkeypatch.undo()
        Table(spark, table.path).replace(rows((SECOND, 2)))
        original_publish(*args)

    monkeypatch.setattr(
        HadoopFileSystem, "publish_text", publish_after_concurrent_commit
    )
    with pytest.raises(FileExistsError):
        table.replace(rows((FIRST, 1)))
    assert to_sorted_tuples(table.read()) == [(SECOND, 2)]
