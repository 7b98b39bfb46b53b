"""Schemas and readers for the shop's typed tables.

A data directory stores each table as ``<name>.parquet`` (a file or directory) or ``<name>`` (a ``Table`` written
by a job). Pass ``catalog:<database>`` instead of a directory to read from Spark's catalog. A bare ``catalog:``
uses the current database and the session's temporary views, which lets you run a query on any DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptally.sinks.table import Table

CATALOG_PREFIX = "catalog:"

SCHEMAS = {
    "shop_events": (
        "event_id bigint, event_time timestamp, received_at timestamp, event_type string, "
        "category_id string, product_id string, address_name string, user_id bigint, "
        "device_id bigint, session_id string, price decimal(12,2)"
    ),
    "event_lines": "line_id bigint, file_name string, landed_at timestamp, line_text string",
    "stored_cells": "store_table string, row_key string, column_family string, qualifier string, cell_value string",
    "cell_puts": (
        "put_id bigint, issued_at timestamp, store_table string, row_key string, column_family string, "
        "qualifiers array<string>, cell_values array<string>"
    ),
    "product_versions": (
        "version_id bigint, product_id string, valid_from timestamp, category_id string, "
        "brand string, title string, list_price decimal(12,2)"
    ),
    "category_tree": "category_id string, parent_id string, category_name string",
    "area_directory": "area string, territory string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    if str(data_dir).startswith(CATALOG_PREFIX):
        database = data_dir.removeprefix(CATALOG_PREFIX)
        return _select_declared_columns(
            spark.table(f"{database}.{name}" if database else name), name
        )
    table = Table(spark, f"{data_dir}/{name}")
    if table.exists():
        return _select_declared_columns(table.read(), name)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    return df.select(*StructType.fromDDL(SCHEMAS[name]).names)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that.

    Input splits are based on compressed size, so this helps when per-row processing costs far more than the shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines of all ingested JSON-lines files, repartitioned for parsing if needed."""
    return repartition_small_scan(read_table(spark, data_dir, "event_lines"))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the click events, one row per delivery. Redelivered events are not deduplicated."""
    return read_table(spark, data_dir, "shop_events")
