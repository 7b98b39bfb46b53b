"""Product co-occurrence within sessions."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.funnel import PURCHASE, VIEW, all_not_null
from shoptally.operators.cooccurrence import find_top_cooccurring_items
from shoptally.operators.counting import filter_by_event_type
from shoptally.operators.itemsets import find_frequent_itemsets
from shoptally.sources.tables import read_events

MIN_SUPPORT = Fraction(1, 1000)


def _select_session_products(events: DataFrame, event_type: str) -> DataFrame:
    return (
        filter_by_event_type(events, event_type)
        .filter(all_not_null("session_id", "product_id"))
        .select("session_id", "product_id")
    )


def co_viewed_products(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the top ``n`` co-viewed products for each product, ranked by number of shared sessions.

    Counts are exact, and there is no limit on session length.
    """
    views = _select_session_products(read_events(spark, data_dir), VIEW)
    return find_top_cooccurring_items(views.toDF("group", "item"), n).select(
        F.col("item").alias("product_id"),
        "rank",
        F.col("partner").alias("other_product_id"),
        F.col("shared").alias("shared_sessions"),
    )


def frequent_purchase_sets(
    spark: SparkSession, data_dir: str, min_support: Fraction = MIN_SUPPORT
) -> DataFrame:
    """Find frequent itemsets of two or more products purchased in one session, for bundles and cross-selling.

    An itemset must appear in at least two baskets and in at least ``min_support`` of all baskets.
    """
    purchases = _select_session_products(read_events(spark, data_dir), PURCHASE)
    set_size = F.size("items").cast("bigint").alias("set_size")
    return (
        find_frequent_itemsets(purchases.toDF("basket", "item"), min_support)
        .select(
            F.col("items").alias("product_ids"), set_size, "basket_count", "support"
        )
        .filter(F.col("set_size") >= 2)
    )
