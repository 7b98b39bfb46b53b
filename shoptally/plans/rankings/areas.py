"""Rankings within each area. Null areas and null products form their own groups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.areas import clean_area
from shoptally.functions.funnel import (
    COUNT_COLUMNS,
    PURCHASE,
    all_not_null,
    ranking_order,
    funnel_order,
    is_event_type,
    stage_sums,
)
from shoptally.operators.counting import count_area_views, count_funnel, filter_viewed
from shoptally.operators.deliveries import deduplicate_events
from shoptally.operators.dimensions import get_current_catalog
from shoptally.operators.joins import join_lookup, with_group_totals
from shoptally.operators.ranking import rank_all, top_n_per_group
from shoptally.scratch import checkpoint
from shoptally.sources.tables import read_events, read_table


def rank_top_products(counts: DataFrame, *keys: str, n: int = 3) -> DataFrame:
    """Return the top ``n`` products per group from a DataFrame of view counts, with a ``rank`` column."""
    return top_n_per_group(
        counts, keys, ranking_order("view_count", then="product_id"), n
    )


def top_area_products(events: DataFrame, n: int = 3) -> DataFrame:
    """Return each area's most viewed products. Requires ``address_name``, ``product_id`` and ``event_type``."""
    return rank_top_products(count_area_views(events), "area", n=n)


def area_top3(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the ``n`` most viewed products in each area."""
    return top_area_products(read_events(spark, data_dir), n)


def area_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all viewed products in each area and add their share of the area's views."""
    counts = checkpoint(count_area_views(read_events(spark, data_dir)))
    ranked = rank_all(counts, ["area"], ranking_order("view_count", then="product_id"))
    totals = counts.groupBy("area").agg(F.sum("view_count").alias("area_views"))
    share = F.col("view_count") / F.col("area_views")
    return (
        join_lookup(ranked, totals, ["area"])
        .withColumn("view_share", share)
        .drop("area_views")
    )


def area_top_products_lists(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Return one display-ready row per area, with its totals and its top products' titles and prices."""
    counts = count_area_views(read_events(spark, data_dir))
    catalog = get_current_catalog(read_table(spark, data_dir, "product_versions"))
    entry = F.struct("product_id", "view_count", "title", "list_price").alias("entry")
    product_lists = (
        join_lookup(rank_top_products(counts, "area", n=n), catalog, ["product_id"])
        .groupBy("area")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", entry)))["entry"].alias(
                "top_products"
            )
        )
    )
    totals = counts.groupBy("area").agg(
        F.sum("view_count").alias("area_views"), F.count("*").alias("product_count")
    )
    return join_lookup(totals, product_lists, ["area"])


def area_category_top10(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return each area's most active categories, along with their overall rank."""
    counts = checkpoint(
        count_funnel(
            read_events(spark, data_dir), clean_area().alias("area"), "category_id"
        )
    )
    order = funnel_order("category_id")
    overall_ranking = rank_all(
        filter_viewed(counts.groupBy("category_id").agg(*stage_sums())),
        [],
        order,
        "overall_rank",
    )
    area_ranking = top_n_per_group(filter_viewed(counts), ["area"], order, n)
    return join_lookup(
        area_ranking,
        overall_ranking.select("category_id", "overall_rank"),
        ["category_id"],
    ).select("area", "rank", "category_id", *COUNT_COLUMNS, "overall_rank")


def area_top_brands_by_revenue(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Return each area's top brands by revenue, using deduplicated purchases with a positive price."""
    is_paid_purchase = is_event_type(PURCHASE) & (F.col("price") > 0)
    sales = (
        deduplicate_events(
            read_events(spark, data_dir),
            ["address_name", "product_id", "price"],
            is_paid_purchase,
        )
        .groupBy(clean_area().alias("area"), "product_id")
        .agg(F.sum("price").alias("revenue"), F.count("*").alias("purchase_count"))
    )
    brands = get_current_catalog(
        read_table(spark, data_dir, "product_versions")
    ).select("product_id", "brand")
    brand_revenue = (
        join_lookup(sales, brands, ["product_id"])
        .groupBy("area", "brand")
        .agg(
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
            F.sum("purchase_count").alias("purchase_count"),
        )
    )
    top_brands = top_n_per_group(
        brand_revenue, ["area"], ranking_order("revenue", then="brand"), n
    )
    return top_brands.select("area", "rank", "brand", "revenue", "purchase_count")


def area_distinctive_products(
    spark: SparkSession, data_dir: str, n: int = 3, min_views: int = 5
) -> DataFrame:
    """Return each area's top products by lift, surfacing local interest that overall best sellers mask.

    ``lift`` is the product's share of the area's views divided by its share of all views. Area-product
    pairs below ``min_views`` are too noisy to rank but are included in the totals.
    """
    events = read_events(spark, data_dir).filter(
        all_not_null("address_name", "product_id")
    )
    counts = checkpoint(count_area_views(events))
    total_views = counts.agg(F.sum("view_count")).first()[0]
    views = F.col("view_count")
    product_views = F.col("product_views")

    # Within an area, lift is proportional to the area's share of the product's views, so rank by that share.
    pairs = with_group_totals(
        counts, ["product_id"], F.sum(views).alias("product_views")
    )
    order = [
        *order_by_share_desc(views, product_views),
        *ranking_order("view_count", then="product_id"),
    ]
    top_products = top_n_per_group(pairs.filter(views >= min_views), ["area"], order, n)

    area_totals = counts.groupBy("area").agg(F.sum(views).alias("area_views"))
    lift = (views / F.col("area_views")) / (product_views / F.lit(total_views))
    return join_lookup(top_products, area_totals, ["area"]).select(
        "area", "rank", "product_id", views, lift.alias("lift")
    )


def order_by_share_desc(numerator: Column, denominator: Column) -> list[Column]:
    """Return exact descending sort keys for ``numerator / denominator``, given ``numerator <= denominator < 10**18``.

    Doubles lack the precision to distinguish these ratios once counts reach the hundreds of millions.
    The first 36 digits of the quotient, computed by long division, are always sufficient.
    """
    base = F.lit(10**18).cast("decimal(19,0)")
    high_digits = F.call_function("div", numerator * base, denominator)
    low_digits = F.call_function(
        "div", (numerator * base % denominator) * base, denominator
    )
    return [high_digits.desc(), low_digits.desc()]
