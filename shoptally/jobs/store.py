"""Bulk update jobs for the keyed cell store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.operators.counting import count_area_views
from shoptally.plans.audits.store import area_views_cell_changes
from shoptally.scratch import create_scratch_folder
from shoptally.sinks.cells import (
    AREA_VIEWS_TABLE,
    COUNTS_FAMILY,
    build_area_product_cells,
    with_area_product_key,
)
from shoptally.sinks.store import CELL_KEY_COLUMNS, CellStore
from shoptally.sinks.table import Table
from shoptally.sinks.wide_column import (
    StoreClient,
    apply_cell_changes,
    create_store_client,
    delivery_status,
    has_row_key,
)
from shoptally.sources.tables import read_events, read_table, repartition_small_scan


def open_store(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> CellStore:
    """Open the store at ``path``, initializing it from ``stored_cells`` if it doesn't exist yet."""
    store = CellStore(spark, path or create_scratch_folder(spark, "store"))
    store.initialize(
        repartition_small_scan(read_table(spark, data_dir, "stored_cells"))
    )
    return store


def store_table_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite each table targeted by the pending puts with those puts and return the full store."""
    store = open_store(spark, data_dir, output)
    store.replace_tables(read_table(spark, data_dir, "cell_puts"))
    return store.read().select(*CELL_KEY_COLUMNS, "cell_value")


def keyed_put_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the pending puts by cell key and return each cell with the ID of the put that wrote it."""
    store = open_store(spark, data_dir, output)
    store.put(read_table(spark, data_dir, "cell_puts"), max_layers=1)
    return store.read().select(*CELL_KEY_COLUMNS, "cell_value", "put_id")


def area_views_cell_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export view counts per area and product as cells for bulk loading, and return the cells.

    Each file is sorted by row key and qualifier, and the files' key ranges don't overlap.
    """
    # A single range shuffle both resolves row key collisions and partitions the output files.
    view_counts = with_area_product_key(
        count_area_views(read_events(spark, data_dir))
    ).repartitionByRange("row_key")
    table = Table(spark, output or create_scratch_folder(spark, "cell-export"))
    table.replace(
        build_area_product_cells(view_counts, COUNTS_FAMILY).sortWithinPartitions(
            "row_key", "qualifier"
        )
    )
    return table.read()


def external_store_apply_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    client: StoreClient | None = None,
) -> DataFrame:
    """Sync ``area_views`` to an external store, sending puts and deletes only for changed cells.

    ``stored_cells`` is the store's current snapshot. Changes are persisted first so that retries send the same
    change set, and are returned with a ``status``. Uses ``client`` if given, otherwise the store at
    ``spark.shoptally.storeUrl``. If neither is set, this is a dry run, as reported in the status.
    """
    client = client or create_store_client(spark)
    table = Table(spark, output or create_scratch_folder(spark, "cell-changes"))
    table.replace(area_views_cell_changes(spark, data_dir))
    cells = table.read().withColumns(
        {"family": F.lit(COUNTS_FAMILY), "value": F.col("new_value")}
    )
    apply_cell_changes(cells.filter(has_row_key()), client, AREA_VIEWS_TABLE)
    return table.read().select("*", delivery_status(client))
