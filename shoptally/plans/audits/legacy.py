"""Category and area rankings that reproduce legacy behavior, for comparing output during a migration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.areas import clean_area, legacy_area
from shoptally.functions.funnel import VIEW, all_not_null
from shoptally.operators.counting import count_views
from shoptally.operators.joins import full_outer_join
from shoptally.operators.ranking import top_n
from shoptally.plans.rankings.areas import rank_top_products
from shoptally.scratch import checkpoint
from shoptally.sources.json_lines import parse_events
from shoptally.sources.tables import read_archived_lines


def legacy_top_categories(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` category view counts, with the event type as the id and zero carts and purchases."""
    zero = F.lit(0).cast("bigint")
    return top_n(count_views(events, "category_id"), [F.desc("view_count")], n).select(
        "rank",
        F.lit(VIEW).alias("category_id"),
        "view_count",
        zero.alias("cart_count"),
        zero.alias("purchase_count"),
    )


def legacy_top_area_products(events: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` products per legacy area name. Null products are dropped, leaving gaps in the ranks."""
    counts = count_views(
        events.filter(all_not_null("address_name")),
        legacy_area().alias("area"),
        "product_id",
    )
    return rank_top_products(counts, "area", n=n).filter(all_not_null("product_id"))


def top_categories_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy category ranking: ten view counts, each with "view" in place of its category id."""
    return legacy_top_categories(parse_events(read_archived_lines(spark, data_dir)))


def area_top_products_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy area ranking: non-breaking spaces create separate areas, and null products are dropped."""
    return legacy_top_area_products(parse_events(read_archived_lines(spark, data_dir)))


def legacy_area_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the current and legacy area rankings of the archived lines.

    These are the changes downstream consumers will see. A product missing from one side has nulls on that side.
    """
    events = parse_events(read_archived_lines(spark, data_dir))
    counts = checkpoint(count_views(events, "address_name", "product_id"))

    def rank_by_area(area: Column) -> DataFrame:
        area_counts = counts.groupBy(area.alias("area"), "product_id").agg(
            F.sum("view_count").alias("view_count")
        )
        return rank_top_products(area_counts, "area")

    legacy = rank_by_area(legacy_area()).filter(all_not_null("area", "product_id"))
    legacy = legacy.withColumnsRenamed(
        {"view_count": "legacy_views", "rank": "legacy_rank"}
    )
    is_unchanged = F.equal_null("legacy_views", "view_count") & F.equal_null(
        "legacy_rank", "rank"
    )
    return full_outer_join(
        legacy, rank_by_area(clean_area()), ["area", "product_id"]
    ).filter(~is_unchanged)
