"""Test value propagation along graph edges: correct sums, low shuffle volume and hubs split across tasks."""

import random

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shoptally.models.embeddings import embed_products
from shoptally.operators import propagation
from shoptally.operators.propagation import propagate
from shoptally.sources.tables import read_events
from tests.comparing import to_sorted_tuples
from tests.shops import at, make_event
from tests.workload import recorded_tasks


def test_embedding_shuffle_volume_is_bounded(spark, shop, as_if_large, tmp_path):
    rng = random.Random(0)
    num_products = 600
    dimensions = 96
    iterations = 4
    events = [
        make_event(
            time=at(seconds=offset), session_id=f"{product}", product_id=product_id
        )
        for product in range(num_products)
        for visit in range(4)
        for offset, product_id in enumerate(
            [f"{product}", f"popular {rng.randrange(20)}"], 2 * visit
        )
    ]
    views = read_events(spark, shop(shop_events=events))
    with recorded_tasks(spark, tmp_path) as tasks:
        assert (
            len(embed_products(views, dimensions, iterations).collect())
            == num_products + 20
        )
    embedding_bytes = num_products * dimensions * 4
    assert (
        sum(task.bytes_written for task in tasks) < 5.5 * iterations * embedding_bytes
    )


def test_hub_node_is_partially_aggregated_across_blocks(spark, monkeypatch):
    def sum_messages(messages: GroupedData) -> DataFrame:
        return messages.agg(
            F.sum("value").alias("value"), F.count_distinct("_block").alias("parts")
        )

    monkeypatch.setattr(propagation, "LINKS_PER_BLOCK", 200)
    edges = spark.range(1, 1001).selectExpr(
        "stack(2, id, 0L, 0L, id) AS (node, target)"
    )
    initial_value = (F.col("node") + 1).alias("value")
    total = sum(range(2, 1002))
    expected = [(0, 1000, 10), *((node, total, 1) for node in range(1, 1001))]
    for values in (
        initial_value,
        spark.range(1001).toDF("node").select("node", initial_value),
    ):
        assert (
            sorted(to_sorted_tuples(propagate(values, edges, 2, sum_messages)))
            == expected
        )
