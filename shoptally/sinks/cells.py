"""Convert typed rows to string-valued cells for a wide-column store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions.keys import concat_key, rank_key
from shoptally.operators.ordered import Order
from shoptally.operators.ranking import first_per_group

# Table names, column families and column qualifiers that downstream consumers depend on.
CATEGORY_TABLE = "top10"
CATEGORY_FAMILY = "top10_category"
CATEGORY_QUALIFIERS = {
    "category_id": "category_id",
    "view_count": "viewCount",
    "cart_count": "cartCount",
    "purchase_count": "purchaseCount",
}
AREA_TABLE = "top3"
AREA_FAMILY = "top3_area_count"
AREA_QUALIFIERS = {
    "area": "area",
    "product_id": "product_id",
    "view_count": "viewCount",
}
AREA_VIEWS_TABLE = "area_views"
COUNTS_FAMILY = "counts"


def to_cells(df: DataFrame, family: str, qualifiers: Mapping[str, str]) -> DataFrame:
    """Unpivot the mapped columns to (``row_key``, ``family``, ``qualifier``, ``value``) cells, dropping null values."""
    values = [
        F.col(column).cast("string").alias(qualifier)
        for column, qualifier in qualifiers.items()
    ]
    return (
        df.select("row_key", F.lit(family).alias("family"), *values)
        .unpivot(["row_key", "family"], list(qualifiers.values()), "qualifier", "value")
        .filter(F.col("value").isNotNull())
    )


def category_cells(ranking: DataFrame) -> DataFrame:
    """Convert a category ranking to cells keyed by rank."""
    return to_cells(
        ranking.withColumn("row_key", rank_key()), CATEGORY_FAMILY, CATEGORY_QUALIFIERS
    )


def with_area_product_key(pairs: DataFrame) -> DataFrame:
    """Add a ``row_key`` column built from ``area`` and ``product_id``."""
    return pairs.withColumn("row_key", concat_key("area", "product_id"))


def row_key_priority_order() -> Order:
    """Return the sort order for resolving row key collisions. The first area-product pair is kept."""
    return [
        F.desc("view_count"),
        F.asc_nulls_last("area"),
        F.asc_nulls_last("product_id"),
    ]


def build_area_product_cells(pairs: DataFrame, family: str) -> DataFrame:
    """Deduplicate view counts by their existing ``row_key`` and convert them to cells."""
    return to_cells(
        first_per_group(pairs, ["row_key"], row_key_priority_order()),
        family,
        AREA_QUALIFIERS,
    )


def area_cells(pairs: DataFrame, family: str = AREA_FAMILY) -> DataFrame:
    """Convert an area ranking to cells keyed by area and product."""
    return build_area_product_cells(with_area_product_key(pairs), family)
