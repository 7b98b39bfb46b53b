"""Conversion funnel reports: view to cart to purchase.

These reports avoid pairwise comparison of a user's events, so one user clicking a product
millions of times costs no more than millions of users clicking it once.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.areas import clean_area
from shoptally.functions.funnel import (
    CART,
    PURCHASE,
    REMOVAL,
    STAGES,
    VIEW,
    all_not_null,
    is_event_type,
    indicator,
    event_time_if_type,
)
from shoptally.functions.utc import DAY, WEEK, add_duration
from shoptally.operators.counting import filter_by_event_type
from shoptally.operators.deliveries import deduplicate_events
from shoptally.operators.joins import join_lookup
from shoptally.operators.ordered import (
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from shoptally.sources.tables import read_events


def ordered_category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per category that view, add to cart and purchase a product, in that order.

    Events with the same timestamp are treated as in order.
    """
    keys = ["session_id", "product_id", "category_id"]
    events = read_events(spark, data_dir).filter(
        all_not_null("session_id", "product_id", "event_time")
    )
    first_view, last_cart, last_purchase = map(
        F.col, ("first_view", "last_cart", "last_purchase")
    )
    stage_times = (
        filter_by_event_type(events, *STAGES)
        .groupBy(*keys)
        .agg(
            F.min(event_time_if_type(VIEW)).alias("first_view"),
            F.max(event_time_if_type(CART)).alias("last_cart"),
            F.max(event_time_if_type(PURCHASE)).alias("last_purchase"),
        )
        .filter(first_view.isNotNull())
    )
    # The funnel is complete if any cart event falls between the first view and the last purchase. Checking
    # the last cart event is enough unless it follows the last purchase; only then are earlier ones checked.
    depth = (
        F.when(last_cart.between(first_view, last_purchase), 3)
        .when(last_cart >= first_view, 2)
        .otherwise(1)
    )
    ambiguous_funnels = stage_times.filter(
        (first_view <= last_purchase) & (last_purchase < last_cart)
    )
    completed_earlier = join_lookup(
        filter_by_event_type(events, CART), ambiguous_funnels, keys, "inner"
    ).filter(F.col("event_time").between(first_view, last_purchase))
    return (
        stage_times.select("category_id", "session_id", depth.alias("depth"))
        .unionByName(
            completed_earlier.select(
                "category_id", "session_id", F.lit(3).alias("depth")
            )
        )
        .groupBy("category_id", "session_id")
        .agg(F.max("depth").alias("depth"))
        .groupBy("category_id")
        .agg(
            *(
                F.count_if(F.col("depth") >= level).alias(f"{stage}_sessions")
                for level, stage in enumerate(STAGES, 1)
            )
        )
    )


def abandoned_carts(
    spark: SparkSession, data_dir: str, timeout: timedelta = DAY
) -> DataFrame:
    """Return cart events with no purchase or removal for the same device and product within ``timeout``.

    Events are deduplicated first. Both time bounds are inclusive, and one event can resolve several cart events.
    """
    keys = ["device_id", "product_id"]
    is_eligible = is_event_type(CART, PURCHASE, REMOVAL) & all_not_null(
        *keys, "event_time"
    )
    raw_events = read_events(spark, data_dir)
    events = deduplicate_events(
        raw_events,
        [*keys, "event_time", "event_type", "address_name", "price"],
        is_eligible,
    )

    newest_first = OrderedGroups(
        events,
        keys,
        [F.desc("event_time"), is_event_type(CART)],
        sized_by=raw_events.filter(is_eligible),
    )
    settled_at = F.col("settled_at")
    return (
        newest_first.with_columns(
            settled_at=running_min(event_time_if_type(PURCHASE, REMOVAL))
        )
        .filter(
            is_event_type(CART)
            & (settled_at.isNull() | (settled_at > add_duration("event_time", timeout)))
        )
        .select("event_id", *keys, "event_time", clean_area().alias("area"), "price")
    )


# Marker types on a user's timeline, in tie-break order for equal timestamps.
_LOOKBACK_STARTS, _VIEWED, _PURCHASED = range(3)


def purchase_last_view(
    spark: SparkSession, data_dir: str, lookback: timedelta = WEEK
) -> DataFrame:
    """Return each purchase with the user's last view of that product within ``lookback``, if any.

    Events are deduplicated first. ``prior_views`` is the number of views in the lookback window
    (bounds inclusive), computed as the running count at its end minus the running count at its start.
    """
    keys = ["user_id", "product_id"]
    is_eligible = is_event_type(PURCHASE) | (
        is_event_type(VIEW) & all_not_null(*keys, "event_time")
    )
    raw_events = read_events(spark, data_dir)
    events = deduplicate_events(
        raw_events, [*keys, "event_time", "event_type", "address_name"], is_eligible
    )

    def build_marker(time: Column, marker_type: int) -> Column:
        return F.struct(time.alias("time"), F.lit(marker_type).alias("mark"))

    event_time = F.col("event_time")
    markers = F.when(
        is_event_type(VIEW), F.array(build_marker(event_time, _VIEWED))
    ).otherwise(
        F.array(
            build_marker(add_duration(event_time, -lookback), _LOOKBACK_STARTS),
            build_marker(event_time, _PURCHASED),
        )
    )
    timeline = events.select("event_id", *keys, "address_name", F.inline(markers))

    is_view = F.col("mark") == _VIEWED
    is_purchase = F.col("mark") == _PURCHASED
    purchases = (
        OrderedGroups(
            timeline, keys, ["time", "mark"], sized_by=raw_events.filter(is_eligible)
        )
        .with_columns(
            views=running_sum(indicator(is_view)),
            latest=running_max(
                F.when(is_view, F.struct("time", "event_id", "address_name"))
            ),
        )
        .filter(~is_view)
        .groupBy("event_id", *keys)
        .agg(
            (F.max("views") - F.min("views")).alias("prior_views"),
            F.max(F.when(is_purchase, F.col("latest"))).alias("latest"),
        )
    )
    last_view = F.when(F.col("prior_views") > 0, F.col("latest"))
    return purchases.select(
        "event_id",
        *keys,
        "prior_views",
        last_view["event_id"].alias("view_event_id"),
        last_view["time"].alias("viewed_at"),
        clean_area(last_view["address_name"]).alias("view_area"),
    )
