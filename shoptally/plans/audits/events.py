"""Event audits: area name variants, unranked items, ranking ties and delivery timeliness."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptally.functions.areas import clean_area, legacy_area
from shoptally.functions.arrival import is_ahead, is_late, is_on_time
from shoptally.functions.funnel import all_not_null
from shoptally.functions.utc import utc_date
from shoptally.operators.counting import count_area_views, count_funnel
from shoptally.operators.joins import join_lookup, with_group_totals
from shoptally.scratch import checkpoint
from shoptally.sources.tables import read_events, read_table


def area_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw address with its normalized and legacy area names, and whether the area is in the directory.

    ``spellings`` counts the raw variants that normalize to the same area.
    """
    events = read_events(spark, data_dir).filter(all_not_null("address_name"))
    variants = checkpoint(
        events.groupBy("address_name").agg(F.count("*").alias("event_count"))
    ).select(
        "address_name",
        clean_area().alias("area"),
        legacy_area().alias("literal_area"),
        "event_count",
    )
    known_areas = read_table(spark, data_dir, "area_directory").select(
        "area", F.lit(True).alias("listed")
    )
    with_variant_counts = with_group_totals(
        variants, ["area"], F.count("*").alias("spellings")
    )
    return join_lookup(with_variant_counts, known_areas, ["area"]).fillna(
        {"listed": False}
    )


def sold_without_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories and products that have cart or purchase events but no views, and so are never ranked."""
    items = (
        read_events(spark, data_dir)
        .select(
            "event_type",
            F.col("category_id").alias("category"),
            F.col("product_id").alias("product"),
        )
        .unpivot("event_type", ["category", "product"], "level", "item_id")
    )
    return (
        count_funnel(items, "level", "item_id")
        .filter(F.col("view_count") == 0)
        .drop("view_count")
    )


def area_top3_ties(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return areas where product id breaks a tie at the top-``n`` cutoff, so other tools may validly differ.

    ``tied_products`` products have ``view_count`` views each and are tied for ``open_places`` remaining ranks.
    The window processes one row per distinct count, and v views yield fewer than sqrt(2v) distinct counts.
    """
    num_tied = F.col("tied_products")
    num_ranked_above = (
        F.sum(num_tied).over(Window.partitionBy("area").orderBy(F.desc("view_count")))
        - num_tied
    )
    return (
        count_area_views(read_events(spark, data_dir))
        .groupBy("area", "view_count")
        .agg(F.count("*").alias("tied_products"))
        .withColumn("open_places", n - num_ranked_above)
        .filter(F.col("open_places").between(1, num_tied - 1))
    )


def delivery_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries by timeliness status per UTC arrival date. Event-time streams can use only ``timely`` ones.

    A falling ``timely_share`` indicates a stalled collector if ``late`` grows, and client clock problems otherwise.
    """
    statuses = {
        "timely": is_on_time(),
        "late": is_late(),
        "ahead": is_ahead(),
        "undated": F.isnull("event_time"),
    }
    return (
        read_events(spark, data_dir)
        .groupBy(utc_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("deliveries"),
            *(F.count_if(cond).alias(name) for name, cond in statuses.items())
        )
        .withColumn("timely_share", F.col("timely") / F.col("deliveries"))
    )
