"""Tests for finding near-duplicate SimHash fingerprints by Hamming distance."""

import itertools
import random

import pytest

from shoptally.llm.simhash import find_near_duplicate_pairs
from tests.comparing import to_sorted_tuples
from tests.shops import make_df

UINT64_MASK = 2**64 - 1


@pytest.mark.parametrize(
    ("max_distance", "crowded_cell"),
    [(0, 64), (1, 64), (2, 9999), (2, 8), (2, 1), (3, 64)],
)
def test_finds_each_pair_within_max_distance_exactly_once(
    spark, settings, max_distance, crowded_cell
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    rng = random.Random(max_distance)
    fingerprints = {0, 1, UINT64_MASK, 2**63, *(i << 20 for i in range(200))}
    for centre in (rng.getrandbits(64) for _ in range(3)):
        fingerprints |= {
            centre ^ 1 << 8 * low + 1 ^ 1 << 8 * high
            for low in range(8)
            for high in range(8)
        } | {centre}
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 5)))
            for _ in range(80)
        }

    signed_df = make_df(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint bigint",
    )
    actual_pairs = [
        sorted((a & UINT64_MASK, b & UINT64_MASK))
        for a, b in to_sorted_tuples(
            find_near_duplicate_pairs(signed_df, max_distance, crowded_cell)
        )
    ]
    all_pairs = itertools.combinations(sorted(fingerprints), 2)
    assert sorted(actual_pairs) == [
        [a, b] for a, b in all_pairs if (a ^ b).bit_count() <= max_distance
    ]


def test_rejects_max_distance_above_byte_filter_limit(spark):
    with pytest.raises(ValueError, match="0 to 3"):
        find_near_duplicate_pairs(make_df(spark, [], "fingerprint bigint"), 4)
