"""Tests for model accuracy on held-out sample data and model invariants on synthetic rows."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from shoptally.models import DEFAULT_CUTOFF
from shoptally.models.categorizer import predict_categories, product_category_prediction
from shoptally.models.clusters import area_taste_clusters
from shoptally.models.embeddings import product_embeddings
from shoptally.models.forecast import category_views_forecast
from shoptally.models.propensity import session_purchase_propensity
from shoptally.models.recommendations import (
    GLOBAL_PRIOR_WEIGHT,
    product_recommendations,
    recommend,
)
from tests import brute_force
from tests.comparing import sort_rows, read_rows, to_sorted_tuples
from tests.shops import NBSP, at, make_event, make_df


@pytest.fixture(scope="module")
def sample_events(large_sample) -> list[dict]:
    return read_rows(large_sample, "shop_events")


def collect_interactions(events: list[dict], cutoff, before: bool) -> dict[int, set]:
    products_by_user = defaultdict(set)
    for row in events:
        has_required_fields = None not in (
            row["user_id"],
            row["product_id"],
            row["event_time"],
        )
        if (
            has_required_fields
            and row["event_type"] in ("view", "cart", "purchase")
            and (row["event_time"] < cutoff) == before
        ):
            products_by_user[row["user_id"]].add(row["product_id"])
    return products_by_user


def check_recommendations(
    rows: list[tuple], seen_by_user: dict[int, set]
) -> dict[int, set]:
    """Assert that recommendations are complete, unseen and ranked by score, then return each user's products."""
    recommendations = defaultdict(list)
    catalog = set().union(*seen_by_user.values())
    for user, *entry in rows:
        recommendations[user].append(entry)
    assert recommendations.keys() <= seen_by_user.keys()
    for user, seen in seen_by_user.items():
        expected_count = min(10, len(catalog) - len(seen))
        assert [rank for rank, _, _ in recommendations[user]] == list(
            range(1, expected_count + 1)
        )
        assert (
            len(
                {
                    product
                    for _, product, _ in recommendations[user]
                    if product in catalog and product not in seen
                }
            )
            == expected_count
        )
        assert all(np.diff([score for _, _, score in recommendations[user]]) <= 0)
    return {
        user: {product for _, product, _ in entries}
        for user, entries in recommendations.items()
    }


def test_recommendations_are_personalized_with_hit_rate_comparable_to_popularity_baseline(
    spark, large_sample, sample_events
):
    seen_by_user, held_out_by_user = (
        collect_interactions(sample_events, DEFAULT_CUTOFF, before)
        for before in (True, False)
    )
    recommendations = check_recommendations(
        to_sorted_tuples(product_recommendations(spark, large_sample)), seen_by_user
    )
    product_counts = Counter(
        product for seen in seen_by_user.values() for product in seen
    )
    popular_products = sorted(
        product_counts, key=lambda product: (-product_counts[product], product)
    )
    baseline = {
        user: set(
            [
                product
                for product in popular_products[: len(seen) + 10]
                if product not in seen
            ][:10]
        )
        for user, seen in seen_by_user.items()
    }

    def count_hits(recommended_by_user: dict[int, set]) -> int:
        return sum(
            bool(recommended_by_user[user] & held_out_by_user[user])
            for user in seen_by_user
        )

    assert count_hits(recommendations) >= 0.9 * count_hits(baseline) > 100
    assert sum(
        recommendations[user] != baseline[user] for user in seen_by_user
    ) >= 0.6 * len(seen_by_user)


def test_recommendations_for_users_with_few_unseen_products(spark, awkward_shop):
    seen_by_user = collect_interactions(
        read_rows(awkward_shop, "shop_events"), at(days=3), before=True
    )
    check_recommendations(
        to_sorted_tuples(
            product_recommendations(spark, awkward_shop, cutoff=at(days=3))
        ),
        seen_by_user,
    )


def test_candidate_pruning_preserves_top_scores_from_full_catalog(spark):
    rng = random.Random(0)
    category_by_product = {f"{i}": [None, "a", "b", "c"][i % 4] for i in range(120)}
    seen_by_user = {
        user: set(
            rng.sample(sorted(category_by_product), rng.choice([1, 3, 8, 70, 117]))
        )
        for user in range(30)
    }
    rows = [
        (user, product, category_by_product[product])
        for user, seen in seen_by_user.items()
        for product in seen
    ]
    product_counts = Counter(row[1] for row in rows)
    category_counts = Counter(row[2] for row in rows)
    result = to_sorted_tuples(
        recommend(
            make_df(
                spark, rows, "user_id bigint, product_id string, category_id string"
            )
        )
    )
    check_recommendations(result, seen_by_user)
    for user, seen in seen_by_user.items():
        user_category_counts = Counter(category_by_product[product] for product in seen)
        scores = [
            product_counts[product]
            * (
                user_category_counts[category_by_product[product]]
                / category_counts[category_by_product[product]]
                + GLOBAL_PRIOR_WEIGHT / len(rows)
            )
            for product in product_counts.keys() - seen
        ]
        assert [row[3] for row in result if row[0] == user] == pytest.approx(
            sorted(scores, reverse=True)[:10]
        )


def compute_session_outcomes(events: list[dict], cutoff) -> list[tuple]:
    outcomes = []
    for session_id, session in brute_force.group_by_session(events).items():
        event_types = [row["event_type"] for row in session]
        if (
            len(event_types) >= 3
            and "purchase" not in event_types[:3]
            and session[0]["event_time"] >= cutoff
        ):
            outcomes.append((session_id, "purchase" in event_types))
    return sort_rows(outcomes)


def test_purchase_propensity_meets_auc_threshold_and_is_calibrated(
    spark, large_sample, sample_events
):
    sessions, probabilities, purchased = zip(
        *to_sorted_tuples(session_purchase_propensity(spark, large_sample))
    )
    assert list(zip(sessions, purchased)) == compute_session_outcomes(
        sample_events, DEFAULT_CUTOFF
    )
    probabilities = np.array(probabilities)
    purchased = np.array(purchased)
    margins = np.subtract.outer(probabilities[purchased], probabilities[~purchased])
    assert (np.sign(margins).mean() + 1) / 2 >= 0.7
    assert abs(probabilities.mean() - purchased.mean()) <= 0.03


@pytest.mark.parametrize(
    "cutoff", [at(days=1), at(days=-30_000)], ids=["trained", "nothing to learn from"]
)
def test_purchase_propensity_on_edge_case_data(spark, awkward_shop, cutoff):
    result = to_sorted_tuples(session_purchase_propensity(spark, awkward_shop, cutoff))
    assert result and all(0 <= probability <= 1 for _, probability, _ in result)
    assert [row[::2] for row in result] == compute_session_outcomes(
        read_rows(awkward_shop, "shop_events"), cutoff
    )


def compute_explained_variance(result: list[tuple], events: list[dict]) -> float:
    """Validate each area's row and return the fraction of profile variance explained by the clusters."""
    counts = defaultdict(Counter)
    for row in events:
        if row["event_type"] == "view" and None not in (
            row["address_name"],
            row["category_id"],
        ):
            counts[row["address_name"].replace(NBSP, "")][row["category_id"]] += 1
    assert [row[:2] for row in result] == sorted(
        (area, area_counts.total())
        for area, area_counts in counts.items()
        if area_counts.total() >= 20
    )

    categories = list(set().union(*counts.values()))
    profiles = np.array(
        [
            [counts[area][category] / views for category in categories]
            for area, views, _, _ in result
        ]
    )
    clusters = np.array([row[2] for row in result])
    assert set(clusters) == set(range(6))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), clusters]
    assert np.allclose(
        [row[3] for row in result], assigned_distances, rtol=1e-9, atol=1e-7
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).all()
    return (
        1
        - (assigned_distances**2).sum()
        / ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_area_clusters_on_sample_data(spark, large_sample, sample_events):
    assert (
        compute_explained_variance(
            to_sorted_tuples(area_taste_clusters(spark, large_sample)), sample_events
        )
        >= 0.1
    )


def test_six_distinct_profiles_produce_six_clusters(spark, shop):
    events = [
        make_event(
            address_name=f"{NBSP * (view % 2)}area {area}",
            category_id=f"{min(area, 5)}",
        )
        for area in range(30)
        for view in range(20)
    ]
    events += [
        make_event(address_name="small", category_id="0"),
        make_event(address_name="area 0"),
        make_event(category_id="0"),
    ]
    data_dir = shop(shop_events=events)
    result = to_sorted_tuples(area_taste_clusters(spark, data_dir))
    assert compute_explained_variance(
        result, read_rows(data_dir, "shop_events")
    ) == pytest.approx(1)


def test_each_category_has_a_unique_feature_index(spark, shop, monkeypatch):
    original_fit, profiles = KMeans.fit, []
    monkeypatch.setattr(
        KMeans,
        "fit",
        lambda kmeans, df: profiles.extend(df.collect()) or original_fit(kmeans, df),
    )
    events = [
        make_event(address_name=f"{category % 2}", category_id=f"{category}")
        for category in range(40_000)
    ]
    area_taste_clusters(spark, shop(shop_events=events), k=2)
    assert sorted(index for row in profiles for index in row.features.indices) == list(
        range(40_000)
    )


def test_forecast_outperforms_seasonal_naive_baseline(
    spark, large_sample, sample_events
):
    views = Counter(
        (row["category_id"], row["event_time"].date())
        for row in sample_events
        if row["event_type"] == "view"
        and None not in (row["category_id"], row["event_time"])
    )
    forecast_dates = [
        DEFAULT_CUTOFF.date() + timedelta(days=offset) for offset in range(7)
    ]
    categories = {category for category, day in views if day < forecast_dates[0]}
    result = to_sorted_tuples(category_views_forecast(spark, large_sample))
    assert [(*row[:2], row[3]) for row in result] == sorted(
        (c, day, views[c, day]) for c in categories for day in forecast_dates
    )

    predicted, actual = np.array([row[2:] for row in result]).T
    baseline = np.array(
        [views[category, day - timedelta(days=7)] for category, day, _, _ in result]
    )
    assert (predicted >= 0).all() and predicted.sum() == pytest.approx(
        actual.sum(), rel=0.15
    )
    assert abs(predicted - actual).sum() < abs(baseline - actual).sum()


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark, shop):
    training_events = [
        make_event(time=at(days=day), category_id="c")
        for day in range(21)
        for _ in range(day % 7 + 1)
    ]
    excluded_events = [
        make_event(time=None, category_id="c"),
        make_event(),
        make_event("cart", category_id="carted"),
    ]
    future_events = [
        make_event(time=at(days=21), category_id=category)
        for category in ["c"] * 50 + ["new"]
    ]
    result = to_sorted_tuples(
        category_views_forecast(
            spark,
            shop(shop_events=training_events + excluded_events + future_events),
            at(days=21).date(),
        )
    )
    assert [row[2] for row in result] == pytest.approx([1, 2, 3, 4, 5, 6, 7])
    assert [row[3] for row in result] == [50, 0, 0, 0, 0, 0, 0]


def test_classifier_meets_accuracy_threshold_on_held_out_products(spark, large_sample):
    held_out = [
        row
        for row in to_sorted_tuples(product_category_prediction(spark, large_sample))
        if row[1] is not None
    ]
    assert (
        sum(actual == predicted for _, actual, predicted in held_out)
        >= 0.5 * len(held_out)
        > 500
    )


def test_classifier_ignores_case_and_whitespace_and_falls_back_to_majority_class(
    spark, shop
):
    def make_version(
        version_id: int, category: str | None, title: str | None, **overrides
    ) -> dict:
        base_fields = {
            "version_id": version_id,
            "product_id": f"{version_id}",
            "valid_from": at(),
        }
        return base_fields | {"category_id": category, "title": title} | overrides

    versions = [
        *(
            make_version(1, "kitchen", "red kettle"),
            make_version(2, "kitchen", "red pan"),
            make_version(3, "garden", "red hose"),
        ),
        *(
            make_version(5, "held out", "  RED   HOSE "),
            make_version(6, None, None),
            make_version(7, None, "unheard of"),
        ),
        make_version(
            8, "outdated", "hose hose", product_id="7", valid_from=at(days=-1)
        ),
    ]
    assert to_sorted_tuples(
        product_category_prediction(spark, shop(product_versions=versions))
    ) == [
        ("5", "held out", "garden"),
        ("6", None, "kitchen"),
        ("7", None, "kitchen"),
    ]


def test_classifies_titles_with_two_frequent_tokens(spark):
    rows = [
        (f"{a}/{b}", f"{a}/{b}", f"a{a} b{b}") for a in range(60) for b in range(60)
    ]
    products_df = make_df(
        spark,
        rows,
        "product_id string, category_id string, title string, brand string, list_price int",
    )
    assert all(
        row.predicted_category == row.category_id
        for row in predict_categories(products_df, products_df).collect()
    )


def test_embedding_nearest_neighbors_share_a_browsing_topic(spark, shop):
    rng = random.Random(0)
    events = [
        make_event(product_id="alone", session_id="s"),
        make_event(session_id="s"),
        make_event(time=None, product_id="undated"),
    ]
    for session in range(600):
        for step in range(6):
            product = rng.choice(
                ["best seller", *[f"{session % 6}-{rng.randrange(20)}"] * 3]
            )
            events.append(
                make_event(
                    time=at(seconds=step), session_id=f"{session}", product_id=product
                )
            )

    products, transition_counts, vectors = zip(
        *to_sorted_tuples(product_embeddings(spark, shop(shop_events=events)))
    )
    assert set(products) == {row.get("product_id") for row in events} - {None}
    assert transition_counts[products.index("alone")] == 0
    similarities = np.array(vectors) @ np.array(vectors).T
    assert np.allclose(similarities.diagonal(), 1, atol=1e-5)
    np.fill_diagonal(similarities, -1)
    nearest_neighbors = [products[index] for index in similarities.argmax(axis=1)]
    assert all(
        product[0] == neighbor[0]
        for product, neighbor in zip(products, nearest_neighbors)
        if "-" in product
    )
