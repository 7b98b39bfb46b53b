"""Key-value store audits: stored cells, rejected puts, row key collisions and pending changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptally.functions.funnel import COUNT_COLUMNS, indicator
from shoptally.functions.keys import parse_count
from shoptally.operators.counting import count_area_views
from shoptally.operators.joins import full_outer_join
from shoptally.operators.ranking import first_per_group
from shoptally.plans.rankings.areas import top_area_products
from shoptally.plans.rankings.categories import top_categories
from shoptally.sinks.cells import (
    AREA_FAMILY,
    AREA_QUALIFIERS,
    AREA_TABLE,
    AREA_VIEWS_TABLE,
    CATEGORY_FAMILY,
    CATEGORY_QUALIFIERS,
    CATEGORY_TABLE,
    COUNTS_FAMILY,
    area_cells,
    category_cells,
    row_key_priority_order,
    with_area_product_key,
)
from shoptally.sinks.store import refused_puts
from shoptally.sources.tables import read_events, read_table


def rejected_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the puts that the store would reject, with the reason and number of attempts."""
    rejected = refused_puts(read_table(spark, data_dir, "cell_puts"))
    return rejected.groupBy("put_id", "store_table", "row_key", "reason").agg(
        F.count("*").alias("attempts")
    )


def pivot_text_cells(cells: DataFrame, qualifiers: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per table, row key and family, with a string column per given qualifier and ``cell_count``."""
    pivot_exprs = (
        F.max(F.when(F.col("qualifier") == qualifier, F.col("cell_value"))).alias(
            column
        )
        for column, qualifier in qualifiers.items()
    )
    return cells.groupBy("store_table", "row_key", "column_family").agg(
        *pivot_exprs, F.count("*").alias("cell_count")
    )


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the store's text cells to typed rows. ``bad_counts`` is the number of unparseable count cells."""
    pivoted = pivot_text_cells(
        read_table(spark, data_dir, "stored_cells"),
        AREA_QUALIFIERS | CATEGORY_QUALIFIERS,
    )
    counts = {name: parse_count(F.col(name)) for name in COUNT_COLUMNS}
    num_parse_errors = sum(
        indicator(F.col(name).isNotNull() & count.isNull())
        for name, count in counts.items()
    )
    return pivoted.select(
        "store_table",
        "row_key",
        "column_family",
        "area",
        "product_id",
        "category_id",
        *(count.alias(name) for name, count in counts.items()),
        num_parse_errors.cast("bigint").alias("bad_counts"),
        "cell_count",
    )


def row_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (area, product) pairs whose row keys collide. The store keeps the pair with ``place`` 1.

    A key has roughly one possible area/product split per character, which bounds the window partition size.
    """
    key_window = Window.partitionBy("row_key")
    return (
        with_area_product_key(count_area_views(read_events(spark, data_dir)))
        .withColumn("pair_count", F.count("*").over(key_window))
        .filter(F.col("pair_count") > 1)
        .withColumn(
            "place",
            F.row_number()
            .over(key_window.orderBy(*row_key_priority_order()))
            .cast("bigint"),
        )
        .select("row_key", "place", "area", "product_id", "view_count", "pair_count")
    )


def area_top_products_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored and recomputed area rankings, labelling each product as entered, left, changed or same.

    ``old_views`` remains a string because stored counts may not be numeric.
    """
    join_keys = ["area", "product_id"]
    stored = pivot_text_cells(
        _read_column_family(spark, data_dir, AREA_TABLE, AREA_FAMILY), AREA_QUALIFIERS
    )
    old = first_per_group(stored, join_keys, ["row_key"]).withColumnRenamed(
        "view_count", "old_views"
    )
    new = top_area_products(read_events(spark, data_dir)).withColumnRenamed(
        "view_count", "new_views"
    )
    change = (
        F.when(F.col("row_key").isNull(), "entered")
        .when(F.col("new_views").isNull(), "left")
        .when(F.col("old_views") == F.col("new_views").cast("string"), "same")
        .otherwise("changed")
    )
    return full_outer_join(old, new, join_keys).select(
        *join_keys, "old_views", "new_views", change.alias("change")
    )


def cell_changes(stored_cells: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn one column family's ``stored_cells`` into ``new_cells``."""
    join_keys = ["row_key", "qualifier"]
    old = stored_cells.select(*join_keys, F.col("cell_value").alias("old_value"))
    new = new_cells.select(*join_keys, F.col("value").alias("new_value"))
    change = (
        F.when(F.isnull("old_value"), "insert")
        .when(F.isnull("new_value"), "delete")
        .otherwise("update")
    )
    return (
        old.join(new, join_keys, "full")
        .filter(~F.equal_null("old_value", "new_value"))
        .withColumn("change", change)
    )


def top_categories_cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that would change if the stored category ranking were overwritten."""
    new_cells = category_cells(top_categories(read_events(spark, data_dir)))
    return cell_changes(
        _read_column_family(spark, data_dir, CATEGORY_TABLE, CATEGORY_FAMILY), new_cells
    )


def area_views_cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal writes needed to update the stored views per area and product without a bulk load."""
    new_cells = area_cells(
        count_area_views(read_events(spark, data_dir)), COUNTS_FAMILY
    )
    return cell_changes(
        _read_column_family(spark, data_dir, AREA_VIEWS_TABLE, COUNTS_FAMILY), new_cells
    )


def _read_column_family(
    spark: SparkSession, data_dir: str, table: str, family: str
) -> DataFrame:
    cells = read_table(spark, data_dir, "stored_cells")
    return cells.filter(
        (F.col("store_table") == table) & (F.col("column_family") == family)
    )
