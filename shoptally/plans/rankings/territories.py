"""Reports by sales territory. Events are pre-aggregated by area, so only counts are joined to the area directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.areas import clean_area
from shoptally.functions.funnel import COUNT_COLUMNS, stage_sums
from shoptally.operators.counting import count_area_views, count_funnel
from shoptally.operators.dimensions import with_territory
from shoptally.plans.rankings.areas import rank_top_products
from shoptally.sources.tables import read_events, read_table

DIMENSIONS = ("territory", "area", "category_id")
SUBTOTAL_LEVELS = {
    "territory_area_category": ("territory", "area", "category_id"),
    "territory_area": ("territory", "area"),
    "territory_category": ("territory", "category_id"),
    "territory": ("territory",),
    "category": ("category_id",),
    "total": (),
}


def territory_category_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel counts by territory, area and category, with subtotals, as a single drill-down table.

    ``level`` identifies each row's grouping set, which distinguishes subtotals from actual null values.
    """
    counts = count_funnel(
        read_events(spark, data_dir), clean_area().alias("area"), "category_id"
    )
    return (
        with_territory(counts, read_table(spark, data_dir, "area_directory"))
        .groupingSets(list(SUBTOTAL_LEVELS.values()), *DIMENSIONS)
        .agg(_level_name().alias("level"), *stage_sums())
        .select("level", *DIMENSIONS, *COUNT_COLUMNS)
    )


def _level_name() -> Column:
    name = F.lit(None)
    for level, grouping_set in SUBTOTAL_LEVELS.items():
        rolled_up_bits = "".join(
            "0" if column in grouping_set else "1" for column in DIMENSIONS
        )
        name = F.when(F.grouping_id() == int(rolled_up_bits, 2), level).otherwise(name)
    return name


def territory_top_products(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return each territory's most viewed products, with the area contributing the most views to each."""
    counts = count_area_views(read_events(spark, data_dir))
    area_order = F.struct(-F.col("view_count"), F.col("area").isNull(), "area")
    totals = (
        with_territory(counts, read_table(spark, data_dir, "area_directory"))
        .groupBy("territory", "product_id")
        .agg(
            F.sum("view_count").alias("view_count"),
            F.count("*").alias("area_count"),
            F.min_by("area", area_order).alias("leading_area"),
            (F.max("view_count") / F.sum("view_count")).alias("leading_share"),
        )
    )
    return rank_top_products(totals, "territory", n=n).select(
        "territory",
        "rank",
        "product_id",
        "view_count",
        "area_count",
        "leading_area",
        "leading_share",
    )
