"""Test streaming results between micro-batches and after worst-case interruptions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoptally.sinks.table import Table
from shoptally.sources.replay import land_in_batches
from shoptally.sources.tables import SCHEMAS, read_table
from shoptally.streaming.activity import HourlyFunnelStream, VisitStream
from shoptally.streaming.base import Stream
from shoptally.streaming.blocklist import BlocklistStream
from shoptally.streaming.carts import CartMatchStream, OpenCartStream, match_carts
from shoptally.streaming.exactly_once import EventDedupStream, PutStream
from shoptally.streaming.ingest import IngestStream
from shoptally.streaming.rankings import (
    AreaTopStream,
    CategoryTopStream,
    TrendingStream,
)
from tests.comparing import assert_matches_statement, to_sorted_tuples
from tests.shops import make_arrow_table, at, make_event, make_df, write_lines


def trending_stream(spark, data_dir: str) -> Stream:
    return TrendingStream(spark, read_table(spark, data_dir, "area_directory"))


def put_stream(spark, data_dir: str) -> Stream:
    stream = PutStream(spark)
    stream.store.initialize(read_table(spark, data_dir, "stored_cells"))
    return stream


STREAMS = {
    "stream_lines_ingest": lambda spark, _: IngestStream(spark),
    "stream_category_top10": lambda spark, _: CategoryTopStream(spark),
    "stream_area_top3": lambda spark, _: AreaTopStream(spark),
    "stream_hourly_funnel": lambda spark, _: HourlyFunnelStream(spark),
    "stream_trending_products": trending_stream,
    "stream_event_dedup": lambda spark, _: EventDedupStream(spark),
    "stream_cart_purchase_match": lambda spark, _: CartMatchStream(spark),
    "stream_device_visits": lambda spark, _: VisitStream(spark),
    "stream_open_carts": lambda spark, _: OpenCartStream(spark),
    "stream_put_upsert": put_stream,
    "stream_device_blocklist": lambda spark, _: BlocklistStream(spark),
}


@pytest.mark.parametrize("name", ["stream_trending_products", "stream_device_visits"])
def test_stream_handles_out_of_order_files(spark, awkward_shop, name):
    stream = STREAMS[name](spark, awkward_shop)
    events = read_table(spark, awkward_shop, "shop_events")
    newest_first = -F.unix_micros("received_at")
    for folder in land_in_batches(
        events, newest_first, events.columns, "parquet", deliveries=3
    ):
        stream.run(folder)
    assert_matches_statement(stream.result(), name, awkward_shop)


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes events to a file, runs the stream, and returns its result."""

    def run_batch(stream: Stream, *events: dict) -> list[tuple]:
        pq.write_table(
            make_arrow_table(events, SCHEMAS["shop_events"]),
            Path(tmp_path, f"{events[0]['event_id']}.parquet"),
        )
        stream.run(str(tmp_path))
        return to_sorted_tuples(stream.result())

    return run_batch


def test_product_reenters_top_n_with_cumulative_view_count(spark, deliver):
    def make_views(**counts: int) -> list[dict]:
        return [
            make_event(address_name="N", product_id=product)
            for product, n in counts.items()
            for _ in range(n)
        ]

    stream = AreaTopStream(spark)
    assert deliver(stream, *make_views(a=4, b=3, c=2, d=1)) == [
        ("N", "a", 4, 1),
        ("N", "b", 3, 2),
        ("N", "c", 2, 3),
    ]
    assert deliver(stream, *make_views(d=3)) == [
        ("N", "a", 4, 1),
        ("N", "b", 3, 3),
        ("N", "d", 4, 2),
    ]


def test_late_event_merges_two_visits_across_midnight(spark, deliver):
    stream = VisitStream(spark)
    start_time = at(minutes=-45)
    end_time = at(minutes=15)
    assert (
        len(
            deliver(
                stream,
                make_event(time=start_time, device_id=1),
                make_event(time=end_time, device_id=1),
            )
        )
        == 2
    )
    late_event = make_event(
        "purchase", at(minutes=-15), device_id=1, received_at=at(hours=1)
    )
    assert deliver(stream, late_event) == [(1, start_time, end_time, 3, 1)]


def test_cart_is_unmatched_until_purchase_arrives_next_day(spark, deliver):
    stream = CartMatchStream(spark)
    keys = {"session_id": "s", "product_id": "p"}
    cart = make_event("cart", at(minutes=-1), **keys)
    purchase = make_event("purchase", at(minutes=59), **keys)
    assert deliver(stream, cart) == [
        (cart["event_id"], None, "s", "p", at(minutes=-1), None)
    ]
    assert deliver(stream, purchase, cart | {"received_at": at(hours=1)}) == [
        (
            cart["event_id"],
            purchase["event_id"],
            "s",
            "p",
            at(minutes=-1),
            at(minutes=59),
        )
    ]


def test_out_of_order_cart_event_does_not_reopen_closed_cart(spark, deliver):
    stream = OpenCartStream(spark)
    keys = {"device_id": 1, "product_id": "p"}
    assert deliver(stream, make_event("cart", at(hours=1), **keys)) == [
        (1, "p", at(hours=1))
    ]
    assert deliver(stream, make_event("remove_from_cart", at(hours=3), **keys)) == []
    assert Table(spark, f"{stream.output}/open_carts").read().isEmpty()
    assert deliver(stream, make_event("cart", at(hours=2), **keys)) == []


def test_late_future_and_null_time_events_go_to_side_table(spark, deliver):
    stream = HourlyFunnelStream(spark)
    on_time = [
        make_event(received_at=at(hours=2)),
        make_event(received_at=at(minutes=-5)),
    ]
    rejected = [
        make_event(received_at=at(hours=2, seconds=1)),
        make_event(received_at=at(minutes=-6)),
        make_event("other", None),
    ]
    assert deliver(stream, *on_time, *rejected) == [(at(), None, 2, 0, 0)]
    assert to_sorted_tuples(stream.untimely.read().select("event_id")) == [
        (row["event_id"],) for row in rejected
    ]


def test_on_time_event_is_counted_when_its_file_arrives_late(spark, deliver):
    stream = HourlyFunnelStream(spark)
    for day in (22, 22, 15, 1):
        counts = deliver(stream, make_event(time=at(days=day)))
    assert counts == [
        (at(days=1), None, 1, 0, 0),
        (at(days=15), None, 1, 0, 0),
        (at(days=22), None, 2, 0, 0),
    ]


def test_closing_one_cart_deletes_its_row_and_leaves_other_buckets_unchanged(
    spark, deliver
):
    stream = OpenCartStream(spark)
    deliver(
        stream,
        *(make_event("cart", device_id=device, product_id="p") for device in range(40)),
    )
    before = set(stream.carts.table.folders())
    result = deliver(stream, make_event("purchase", device_id=0, product_id="p"))
    written = spark.read.parquet(stream.carts.table.path).select(
        "device_id", "product_id", "carted_at"
    )
    assert (
        to_sorted_tuples(written)
        == result
        == [(device, "p", at()) for device in range(1, 40)]
    )
    assert len(before) == 4 and len(before - set(stream.carts.table.folders())) == 1


def test_match_carts_emits_each_match_once_for_hot_key(spark):
    keys = {"session_id": "s", "product_id": "p"}
    carts = [make_event("cart", at(minutes=minute), **keys) for minute in range(12)]
    purchases = [
        make_event("purchase", at(minutes=minute), **keys) for minute in (3, 70)
    ]
    matches = match_carts(
        make_df(spark, carts + purchases, SCHEMAS["shop_events"]), carts_per_task=3
    )
    expected = [at(minutes=3)] * 4 + [None] * 6 + [at(minutes=70)] * 2
    assert [
        row[1] for row in to_sorted_tuples(matches.select("carted_at", "purchased_at"))
    ] == expected


def test_burst_detection_counts_late_views_and_ignores_duplicates(spark, deliver):
    stream = BlocklistStream(spark)
    burst = [make_event(time=at(seconds=second), device_id=1) for second in range(19)]
    duplicate = burst[0] | {"received_at": at(hours=1)}
    next_minute_view = make_event(time=at(seconds=60), device_id=1)
    assert deliver(stream, *burst, duplicate, next_minute_view) == [(1, None, 21, 0)]
    late_view = make_event(time=at(seconds=59), device_id=1, received_at=at(days=4))
    carts = [
        make_event(
            "cart", None, device_id=1, received_at=at(days=4, microseconds=offset)
        )
        for offset in (0, 1)
    ]
    assert deliver(stream, late_view, *carts, make_event(time=at(days=5))) == [
        (1, at(days=4), 23, 1),
        (None, None, 1, 0),
    ]
    assert to_sorted_tuples(stream.held.read().select("event_id")) == [
        (carts[1]["event_id"],)
    ]


def test_backlog_is_processed_in_micro_batches(spark, tmp_path):
    for name in "abc":
        write_lines(tmp_path / name, [{"event_type": "view"}])
    stream = CategoryTopStream(spark)
    stream.run(str(tmp_path), files_per_batch=2)
    assert to_sorted_tuples(stream.result()) == [(1, None, 3, 0, 0)]
    assert stream.leaders.loads() == {"counts": 1}
