"""Skew handling: a hot key with a third of the rows is spread across tasks, even if its rows are identical."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.decontamination import find_contamination
from shoptally.llm.mixing import MixConfig, build_mixed_corpus
from shoptally.llm.repeats import remove_repeats
from shoptally.llm.simhash import find_near_copies
from tests.llm.corpora import SCHEMAS
from tests.shops import make_df

ROWS = 3000
HOT_ROWS = ROWS // 3
HOT_TEXT = "the same five words again"


@pytest.fixture(autouse=True)
def shuffled_joins(settings, as_if_large):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
        }
    )


def make_skewed_corpus(spark, hot_text: str | None) -> DataFrame:
    """Build a corpus where every third row has a null id and ``hot_text``. Other rows have five unique words."""
    is_hot = F.col("id") % 3 == 0
    unique_text = F.concat_ws(
        " ", *(F.hex(F.xxhash64("id", F.lit(word_index))) for word_index in range(5))
    )
    return spark.range(ROWS, numPartitions=8).select(
        F.when(~is_hot, F.col("id")).alias("doc_id"),
        F.when(is_hot, hot_text).otherwise(unique_text).alias("text"),
        F.lit("en").alias("lang"),
        F.lit("web").alias("source"),
        F.lit(0).cast("bigint").alias("n_chars"),
    )


def count_hot_row_values(result: DataFrame, column: str) -> Counter:
    """Assert that the hot rows span multiple partitions, then return their value counts for ``column``."""
    hot_rows = [
        row
        for row in result.select("doc_id", column, F.spark_partition_id()).collect()
        if row.doc_id is None
    ]
    assert (
        max(Counter(partition_id for *_, partition_id in hot_rows).values())
        < 0.7 * HOT_ROWS
    )
    return Counter(row[column] for row in hot_rows)


@pytest.mark.parametrize(
    ("hot_text", "kept"), [(None, b""), ("too short", b"too short"), (HOT_TEXT, b"")]
)
def test_repeat_removal_handles_skew(spark, hot_text, kept):
    assert count_hot_row_values(
        remove_repeats(make_skewed_corpus(spark, hot_text), min_length=20), "kept"
    ) == {kept: HOT_ROWS}


def test_near_duplicate_detection_handles_skew(spark):
    assert count_hot_row_values(
        find_near_copies(make_skewed_corpus(spark, HOT_TEXT)), "component_id"
    ) == {None: HOT_ROWS}


def test_corpus_mixing_handles_skew(spark):
    mixed = build_mixed_corpus(
        make_skewed_corpus(spark, HOT_TEXT), MixConfig([1], block_words=5)
    )
    assert count_hot_row_values(mixed, "text") == {HOT_TEXT: HOT_ROWS}


@pytest.mark.parametrize(("item", "n_hit"), [("five words", 2), ("other words", 0)])
def test_contamination_handles_skew_with_multi_block_benchmark(spark, item, n_hit):
    benchmark = make_df(spark, [(1, item), (2, item)], SCHEMAS["benchmark"])
    result = find_contamination(
        make_skewed_corpus(spark, HOT_TEXT), benchmark, block_bytes=8
    )
    assert count_hot_row_values(result, "n_hit") == {n_hit: HOT_ROWS}
