"""Compare approximate and exact results on edge-case data and on a dataset that exceeds sketch capacity."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shoptally.plans.estimates.audiences import (
    approx_product_viewers,
    approx_rolling_reach,
    approx_similar_products,
    approx_top_category_overlap,
)
from shoptally.plans.estimates.leaders import approx_area_top3, approx_heavy_products
from shoptally.plans.estimates.sessions import (
    approx_time_to_purchase,
    session_sample_counts,
)
from shoptally.sinks.table import Table
from tests import brute_force
from tests.comparing import assert_same_rows, sort_rows, read_rows, to_sorted_tuples
from tests.shops import NBSP, at, make_event, write_shop


@pytest.fixture(scope="module")
def crowd_shop(spark, tmp_path_factory) -> str:
    """Write a dataset with tens of thousands of devices and products. No product is viewed twice in area Flat."""
    rng = random.Random(0)
    events = []
    for i in range(90_000):
        device = rng.randrange(60_000)
        time = at(hours=rng.randrange(24 * 10))
        product = rng.choice(["hot", f"{int(rng.paretovariate(0.5))}", f"rare {i}"])
        shared_fields = {
            "device_id": device,
            "session_id": f"{device}",
            "category_id": f"{int(rng.paretovariate(0.8)) % 12}",
        }
        area = (
            "Flat"
            if product.startswith("rare") and i % 2
            else rng.choice(["North", "South", None])
        )
        events.append(
            make_event(
                "view", time, product_id=product, address_name=area, **shared_fields
            )
        )
        if i % 6 == 0:
            events.append(
                make_event(
                    "purchase",
                    time + timedelta(seconds=rng.expovariate(0.01)),
                    **shared_fields,
                )
            )
    return write_shop(tmp_path_factory.mktemp("crowd"), shop_events=events)


@pytest.fixture(scope="module", params=["awkward_shop", "crowd_shop"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def events(data_dir) -> list[dict]:
    return read_rows(data_dir, "shop_events")


@pytest.fixture(scope="module")
def views(events) -> list[dict]:
    return [row for row in events if row["event_type"] == "view"]


def audiences(views: list[dict], key_func) -> dict[object, set]:
    devices_by_key = defaultdict(set)
    for view in views:
        if view["device_id"] is not None:
            devices_by_key[key_func(view)].add(view["device_id"])
    return devices_by_key


def assert_close(estimate: int, exact: int, rel_tol: float = 0.05) -> None:
    assert abs(estimate - exact) <= max(rel_tol * exact, 2)


def test_product_viewers(spark, data_dir, views):
    devices = audiences(views, lambda view: view["product_id"])
    result = to_sorted_tuples(approx_product_viewers(spark, data_dir))
    assert {product: count for product, count, _ in result} == Counter(
        view["product_id"] for view in views
    )
    for product, _, viewers in result:
        assert_close(viewers, len(devices[product]))
        assert (viewers == 0) == (not devices[product])


def test_product_with_only_null_device_ids_has_zero_viewers(spark, shop):
    assert to_sorted_tuples(
        approx_product_viewers(spark, shop(shop_events=[make_event(), make_event()]))
    ) == [(None, 2, 0)]


def test_rolling_reach(spark, data_dir, views):
    dated_views = [view for view in views if view["event_time"]]
    devices = dict(
        audiences(
            dated_views, lambda view: (view["category_id"], view["event_time"].date())
        )
    )
    result = to_sorted_tuples(approx_rolling_reach(spark, data_dir))
    assert [row[:2] for row in result] == sort_rows(devices)
    for category, day, day_viewers, week_viewers in result:
        week_devices = set().union(
            *(
                devices.get((category, day - timedelta(days=offset)), ())
                for offset in range(7)
            )
        )
        assert_close(day_viewers, len(devices[category, day]))
        assert_close(week_viewers, len(week_devices))


def test_top_category_overlap(spark, data_dir, views):
    valid_views = [
        view
        for view in views
        if view["category_id"] is not None and view["device_id"] is not None
    ]
    counts = Counter(view["category_id"] for view in valid_views)
    top_categories = sorted(counts, key=lambda category: (-counts[category], category))[
        :10
    ]
    devices = audiences(valid_views, lambda view: view["category_id"])
    result = to_sorted_tuples(approx_top_category_overlap(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (a, b) for a in top_categories for b in top_categories if a < b
    )
    for a, b, approx_intersection, approx_union in result:
        exact_union = len(devices[a] | devices[b])
        assert_close(approx_union, exact_union)
        assert 0 <= approx_intersection <= approx_union and abs(
            approx_intersection - len(devices[a] & devices[b])
        ) <= max(0.03 * exact_union, 2)


def test_similar_products(spark, data_dir, views):
    devices = audiences(
        [view for view in views if view["product_id"] is not None],
        lambda view: view["product_id"],
    )
    expected = brute_force.find_similar_pairs(devices, Fraction(2, 5), min_size=5)
    assert_same_rows(
        to_sorted_tuples(approx_similar_products(spark, data_dir)), sort_rows(expected)
    )


def test_heavy_products(spark, data_dir, views):
    counts = Counter(
        view["product_id"] for view in views if view["product_id"] is not None
    )
    total = counts.total()
    result = to_sorted_tuples(approx_heavy_products(spark, data_dir))
    assert {product for product in counts if counts[product] >= 0.005 * total} <= {
        row[0] for row in result
    }
    for product, estimate, total_views in result:
        assert (
            counts[product] >= 0.003 * total
            and abs(estimate - counts[product]) <= 0.001 * total
        )
        assert total_views == total


def test_top_products_per_area(spark, data_dir, views):
    exact_by_area = defaultdict(Counter)
    approx_by_area = defaultdict(list)
    for view in views:
        exact_by_area[view["address_name"] and view["address_name"].replace(NBSP, "")][
            view["product_id"]
        ] += 1
    for area, *entry in to_sorted_tuples(approx_area_top3(spark, data_dir)):
        approx_by_area[area].append(entry)

    assert approx_by_area.keys() == exact_by_area.keys()
    for area, counts in exact_by_area.items():
        ranks, products, estimates, totals = zip(*approx_by_area[area])
        tolerance = 0.005 * counts.total()
        assert ranks == (1, 2, 3)[: len(counts)] and set(totals) == {counts.total()}
        assert len(set(products) & counts.keys()) == len(ranks) and list(
            estimates
        ) == sorted(estimates, reverse=True)
        assert all(
            abs(estimate - counts[product]) <= tolerance
            for product, estimate in zip(products, estimates)
        )
        max_excluded_count = max(
            (count for product, count in counts.items() if product not in products),
            default=0,
        )
        assert (
            max_excluded_count
            <= min(counts[product] for product in products) + 2 * tolerance
        )


def test_finds_top_product_below_sketch_resolution_regardless_of_id(spark, tmp_path):
    product_col = (
        F.when(F.col("id") % 2000 == 0, "zz")
        .otherwise(F.col("id").cast("string"))
        .alias("product_id")
    )
    views_df = spark.range(200_000).select(
        product_col, F.lit("view").alias("event_type"), F.lit("N").alias("address_name")
    )
    views_df.write.parquet(f"{tmp_path}/shop_events.parquet")
    assert to_sorted_tuples(approx_area_top3(spark, str(tmp_path)))[0] == (
        "N",
        1,
        "zz",
        100,
        200_000,
    )


def test_time_to_purchase(spark, data_dir, events):
    event_times = defaultdict(lambda: defaultdict(list))
    for row in events:
        if row["session_id"] is not None and row["event_time"] is not None:
            event_times[row["category_id"], row["session_id"]][
                row["event_type"]
            ].append(row["event_time"])
    durations = defaultdict(list)
    for (category, _), times_by_type in event_times.items():
        if purchase_times := [
            time
            for time in times_by_type["purchase"]
            if times_by_type["view"] and time >= min(times_by_type["view"])
        ]:
            durations[category].append(
                (min(purchase_times) - min(times_by_type["view"])).total_seconds()
            )

    result = to_sorted_tuples(approx_time_to_purchase(spark, data_dir))
    assert {category: count for category, count, *_ in result} == {
        key: len(values) for key, values in durations.items()
    }
    for category, count, *estimates in result:
        sorted_durations = sorted(durations[category])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count) + 1
            assert (
                sorted_durations[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_durations[min(max_rank, count) - 1]
            )


def test_sampling_preserves_complete_sessions(spark, data_dir, events, views, tmp_path):
    result = to_sorted_tuples(session_sample_counts(spark, data_dir, str(tmp_path)))
    sampled_session_sizes = Counter(
        session
        for (session,) in to_sorted_tuples(
            Table(spark, str(tmp_path)).read().select("session_id")
        )
    )
    session_sizes = Counter(
        row["session_id"] for row in events if row["session_id"] is not None
    )
    assert sampled_session_sizes == {
        session: session_sizes[session] for session in sampled_session_sizes
    }
    assert abs(len(sampled_session_sizes) - len(session_sizes) / 10) <= 4 * math.sqrt(
        len(session_sizes) * 0.09
    )

    counts = Counter(
        view["category_id"] for view in views if view["session_id"] is not None
    )
    sampled_counts = Counter(
        view["category_id"]
        for view in views
        if view["session_id"] in sampled_session_sizes
    )
    assert result == sort_rows(
        (category, count, 10 * sampled_counts[category])
        for category, count in counts.items()
    )
