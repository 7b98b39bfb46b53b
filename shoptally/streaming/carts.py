"""Streams that track open carts and cart-to-purchase conversions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.arrival import is_on_time
from shoptally.functions.funnel import (
    CART,
    PURCHASE,
    REMOVAL,
    all_not_null,
    is_event_type,
    event_time_if_type,
)
from shoptally.functions.utc import HOUR, add_duration, time_bucket_index
from shoptally.operators.counting import filter_by_event_type
from shoptally.operators.joins import TILE_SIDE, join_lookup
from shoptally.sinks.incremental import (
    BucketedTable,
    AppendOnlyTable,
    TimePartitionedTable,
    get_hour_range,
)
from shoptally.sinks.table import LoadId
from shoptally.streaming.base import StreamQuerySpec, Stream
from shoptally.streaming.exactly_once import deduplicate_new_events

CONVERSION_PERIOD = HOUR


class OpenCartStream(Stream):
    """Tracks the products in each device's cart: those added after their last purchase or removal.

    The state holds only the latest add and close times, so out-of-order and duplicate events are safe.
    Each batch upserts the rows it opens or refreshes and deletes those it closes, within the affected
    devices' buckets, so the table always holds exactly the open carts.
    """

    source_columns = ("event_time", "event_type", "device_id", "product_id")

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.carts = BucketedTable(spark, f"{self.output}/open_carts")

    def flows(self, source: DataFrame) -> list[StreamQuerySpec]:
        events = filter_by_event_type(source, CART, PURCHASE, REMOVAL).filter(
            all_not_null("device_id", "product_id", "event_time")
        )
        latest_times = events.groupBy("device_id", "product_id").agg(
            F.max(event_time_if_type(CART)).alias("carted_at"),
            F.max(event_time_if_type(PURCHASE, REMOVAL)).alias("closed_at"),
        )
        return [
            StreamQuerySpec("carts", latest_times, self._apply_changes, stateful=True)
        ]

    def result(self) -> DataFrame:
        return self.carts.read()

    def _apply_changes(self, updates: DataFrame, load_id: LoadId) -> None:
        carts = updates.filter(all_not_null("carted_at"))
        open_carts = carts.filter("closed_at IS NULL OR carted_at > closed_at").drop(
            "closed_at"
        )
        self.carts.replace_keys(
            carts.select("device_id", "product_id"), open_carts, load_id
        )


def match_carts(events: DataFrame, carts_per_task: int = TILE_SIDE) -> DataFrame:
    """Left join each cart event to purchases of the same session and product within the following hour.

    The join key includes the hour, so carts in a long session are compared only with nearby purchases. Skewed
    keys are salted: their carts are spread across salt values and their purchases are replicated to each one.
    """
    keys = ["session_id", "product_id"]
    time_bucket = time_bucket_index("event_time", CONVERSION_PERIOD)
    carts = filter_by_event_type(events, CART).select(
        F.col("event_id").alias("cart_event_id"),
        *keys,
        F.col("event_time").alias("carted_at"),
        time_bucket.alias("slot"),
    )
    purchases = filter_by_event_type(events, PURCHASE).select(
        F.col("event_id").alias("purchase_event_id"),
        F.col("event_time").alias("purchased_at"),
        *keys,
        F.explode(F.array(time_bucket - 1, time_bucket)).alias("slot"),
    )
    hot_keys = (
        carts.groupBy(*keys, "slot")
        .agg(F.ceil(F.count("*") / carts_per_task).alias("strips"))
        .filter("strips > 1")
    )
    num_salts = F.coalesce("strips", F.lit(1))

    def with_salted_key(df: DataFrame, key_name: str, salt: Column) -> DataFrame:
        salted = join_lookup(df, hot_keys, [*keys, "slot"]).withColumn("strip", salt)
        return salted.withColumn(key_name, F.struct(*keys, "slot", "strip")).drop(
            *keys, "slot", "strip", "strips"
        )

    carts = with_salted_key(
        carts, "cart", F.pmod(F.xxhash64("cart_event_id"), num_salts)
    )
    purchases = with_salted_key(
        purchases, "purchase", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    in_conversion_period = F.col("purchased_at").between(
        F.col("carted_at"), add_duration("carted_at", CONVERSION_PERIOD)
    )
    return carts.join(
        purchases, [F.col("cart") == F.col("purchase"), in_conversion_period], "left"
    ).select(
        "cart_event_id",
        "purchase_event_id",
        "cart.session_id",
        "cart.product_id",
        "carted_at",
        "purchased_at",
    )


class CartMatchStream(Stream):
    """Matches on-time carts with on-time purchases; a cart stays unmatched until its purchase arrives.

    An event's first delivery determines its eligibility, so a ledger stores every event ID along with the
    details of eligible events. Each batch recomputes the matches for the hours it may have affected.
    """

    source_columns = (
        "event_id",
        "event_time",
        "received_at",
        "event_type",
        "session_id",
        "product_id",
    )

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.ledger = AppendOnlyTable(spark, f"{self.output}/ledger", key="event_id")
        self.matches = TimePartitionedTable(
            spark, f"{self.output}/cart_matches", F.col("carted_at")
        )

    def flows(self, source: DataFrame) -> list[StreamQuerySpec]:
        is_eligible = (
            is_on_time()
            & is_event_type(CART, PURCHASE)
            & all_not_null("session_id", "product_id")
        )
        detail_columns = ("event_type", "session_id", "product_id", "event_time")
        masked_columns = (
            F.when(is_eligible, F.col(name)).alias(name) for name in detail_columns
        )
        entries = source.select("event_id", "received_at", *masked_columns)
        return [
            StreamQuerySpec(
                "deliveries",
                entries.withColumn("hour", time_bucket_index("event_time", HOUR)),
                self._match,
            )
        ]

    def result(self) -> DataFrame:
        return self.matches.read()

    def _match(self, batch: DataFrame, load_id: LoadId) -> None:
        self.ledger.append(deduplicate_new_events(batch, self.ledger), load_id)
        hours = get_hour_range(batch, "event_time", before=CONVERSION_PERIOD)
        self.matches.replace_from(
            hours,
            match_carts(self.ledger.read().filter(F.col("hour") >= hours.start)),
            load_id,
        )


def stream_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all events and return the products in each device's cart."""
    return OpenCartStream(spark).replay(data_dir)


def stream_cart_purchase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all events and return each on-time cart with its purchases in the following hour."""
    return CartMatchStream(spark).replay(data_dir)
