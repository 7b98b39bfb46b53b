"""Test that batched category prediction matches the reference formula without shuffling one row per vote."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np

from shoptally.models import categorizer
from shoptally.models.categorizer import (
    PRICE_TOLERANCE,
    WORD_SMOOTHING,
    predict_categories,
)
from tests.shops import make_df
from tests.workload import recorded_tasks

SCHEMA = (
    "product_id string, category_id string, title string, brand string, list_price int"
)


def test_word_shared_by_all_categories_does_not_inflate_shuffle(spark, tmp_path):
    rows = [
        (f"{n}", f"{n % 200}", f"common kind{n % 200} model{n}", None, 10)
        for n in range(2000)
    ]
    products = make_df(spark, rows, SCHEMA)
    with recorded_tasks(spark, tmp_path) as tasks:
        result = predict_categories(products, products).collect()
    assert sorted((row.product_id, row.predicted_category) for row in result) == sorted(
        row[:2] for row in rows
    )
    assert sum(task.rows_written for task in tasks) < 25 * len(rows)


def test_batched_predictions_match_reference_vote_and_price_scoring(spark, monkeypatch):
    monkeypatch.setattr(categorizer, "PRODUCTS_PER_BATCH", 16)
    rng = random.Random(0)

    def make_product(product_id: int) -> tuple:
        category = rng.choice(["a", "b", "B", "é", "unpriced"])
        price = None if category == "unpriced" else rng.choice([None, 0, 5, 20, 300])
        return (
            f"{product_id}",
            category,
            " ".join(f"w{word}" for word in rng.sample(range(90), 2)),
            None,
            price,
        )

    training_rows = [make_product(n) for n in range(60)]
    products = [make_product(n) for n in range(200)]
    word_counts = defaultdict(Counter)
    log_prices = defaultdict(list)
    category_sizes = Counter(row[1] for row in training_rows)
    for _, category, title, _, price in training_rows:
        log_prices[category] += [math.log(price)] if price else []
        for word in title.split():
            word_counts[word][category] += 1

    def predict_reference(title: str, price: int | None) -> str:
        def score(category: str) -> np.float32:
            votes = sum(
                word_counts[word][category]
                / (word_counts[word].total() + WORD_SMOOTHING)
                for word in title.split()
            )
            distance = (
                math.log(price) - fmean(log_prices[category])
                if price and log_prices[category]
                else 0
            )
            return np.float32(votes / (1 + (distance / PRICE_TOLERANCE) ** 2))

        return max(
            sorted(category_sizes),
            key=score if any(map(score, category_sizes)) else category_sizes.get,
        )

    result = predict_categories(
        make_df(spark, training_rows, SCHEMA), make_df(spark, products, SCHEMA)
    ).collect()
    expected = [
        (product_id, predict_reference(title, price))
        for product_id, _, title, _, price in products
    ]
    assert sorted((row.product_id, row.predicted_category) for row in result) == sorted(
        expected
    )


def test_out_of_vocabulary_batch_falls_back_to_largest_category(spark):
    training_df = make_df(spark, [("1", "kitchen", "kettle", None, 5)], SCHEMA)
    products = make_df(
        spark, [("2", None, "hose", None, 5), ("3", None, None, None, None)], SCHEMA
    )
    assert [
        row.predicted_category
        for row in predict_categories(training_df, products).collect()
    ] == ["kitchen"] * 2
