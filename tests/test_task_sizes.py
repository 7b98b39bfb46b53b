"""Tests that fan-out stages scale their task count with data volume, regardless of the shuffle partition setting."""

import pytest

from shoptally.models.recommendations import recommend
from shoptally.operators.cooccurrence import find_top_cooccurring_items
from tests.workload import recorded_tasks

ROWS_PER_TASK = 10_000


@pytest.fixture(autouse=True)
def small_tasks(spark, settings):
    settings(
        {
            "spark.shoptally.rowsPerTask": str(ROWS_PER_TASK),
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        }
    )
    yield
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionNum", None)
        is None
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_candidate_generation_is_distributed_across_tasks(
    spark, settings, tmp_path, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    num_users = 30_000
    df = spark.range(num_users).selectExpr(
        "id AS user_id", "string(id % 50) AS product_id", "'c' AS category_id"
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        assert recommend(df).count() == 10 * num_users
    assert (
        max(max(task.rows_read, task.rows_written) for task in tasks)
        < 7 * ROWS_PER_TASK
    )


def test_pair_generation_for_small_groups_is_distributed_across_tasks(spark, tmp_path):
    group_items_df = spark.range(20_000).selectExpr("id div 20 AS group", "id AS item")
    with recorded_tasks(spark, tmp_path) as tasks:
        result = (
            find_top_cooccurring_items(group_items_df, 1)
            .select("item", "partner", "shared")
            .collect()
        )
    assert sorted(result) == [
        (item, item - item % 20 + (item % 20 == 0), 1) for item in range(20_000)
    ]
    assert (
        max(max(task.rows_read, task.rows_written) for task in tasks)
        < 3 * ROWS_PER_TASK
    )
