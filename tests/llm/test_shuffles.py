"""Tests for salting hot keys and rebatching sorted record batches."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from shoptally.llm.corpus import document_key, filter_documents_by_key
from shoptally.llm.shuffles import salted_join, materialize
from shoptally.llm.tasks import rebatch_by_key


def test_salted_join_spreads_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(-1)
    )
    joined_df = salted_join(
        skewed_df,
        skewed_df.groupBy("key").count().filter("key != 1"),
        "key",
        "count",
        F.col("id"),
        "left",
    )
    rows = joined_df.select("id", "count", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, None if n == 1 else 1 if n % 3 else 10_000) for n in range(30_000)
    ]
    assert max(Counter(row[2] for row in rows).values()) < 3500


def test_filter_by_key_shuffles_documents_once(spark, small_sample, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = spark.read.parquet(f"{small_sample}/documents.parquet")
    filter_documents_by_key(
        docs, materialize(docs.select(document_key()), "kept")
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_rebatching_never_splits_a_key_across_tables():
    keys = sorted(random.Random(0).choices([*range(40), *[7] * 20], k=300))
    batches = [
        pa.record_batch({"key": pa.array(keys[offset : offset + 17], pa.int64())})
        for offset in range(0, 330, 17)
    ]
    keys_per_table = [
        table["key"].to_pylist() for table in rebatch_by_key(iter(batches), "key", 5)
    ]
    assert sum(keys_per_table, []) == keys and len(keys_per_table) > 20
    assert all(
        previous[-1] < current[0]
        for previous, current in zip(keys_per_table, keys_per_table[1:])
    )
