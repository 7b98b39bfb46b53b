"""Tests for winnowing-based decontamination, checked against a brute-force n-gram search."""

import random

import pytest

from shoptally.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import SCHEMAS, documents, prose
from tests.shops import make_df


@pytest.mark.parametrize(
    ("window", "block_bytes"),
    [(13, BLOCK_BYTES), (13, 600), (6, BLOCK_BYTES), (1, BLOCK_BYTES)],
)
def test_finds_all_shared_spans_with_small_vocabulary(spark, window, block_bytes):
    rng = random.Random(window)
    lengths = [*range(7, 15), *[40] * 15]
    items = [
        {"item_id": i % 20, "text": " ".join(rng.choices("ab", k=length))}
        for i, length in enumerate(lengths)
    ]
    texts = [
        " ".join(rng.choices("abc", [9, 9, 1], k=rng.randrange(150)))
        for _ in range(150)
    ]

    benchmark = make_df(spark, items, SCHEMAS["benchmark"])
    rows = sorted(
        find_contamination(
            documents(spark, texts), benchmark, window, block_bytes=block_bytes
        ).collect()
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            {pos for span in row.spans for pos in range(*span)},
            row.item_ids,
        )
        for row in rows
    ]
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    assert actual == list(brute_force.contamination(docs, items, window))
    assert [row.n_hit for row in rows] == [
        len(hit_positions) for _, _, hit_positions, _ in actual
    ]


def test_drops_document_at_exactly_five_percent_overlap(spark):
    item = prose(random.Random(0), 13)
    docs = documents(
        spark, [f"{item} {'filler ' * num_words}" for num_words in (247, 248)] + [None]
    )
    clean_docs = drop_contaminated(
        docs, make_df(spark, [(1, item)], SCHEMAS["benchmark"])
    )
    assert to_sorted_tuples(clean_docs.select("doc_id")) == [(1,), (2,)]


def test_long_text_and_item_repeating_one_word_yield_single_span(spark):
    benchmark = make_df(spark, [(1, "la " * 20_000)], SCHEMAS["benchmark"])
    assert find_contamination(
        documents(spark, ["la " * 200_000]), benchmark
    ).first().spans == [(0, 200_000)]


def test_empty_benchmark_yields_no_contamination(spark):
    result = find_contamination(
        documents(spark, ["two words"]), make_df(spark, [], SCHEMAS["benchmark"])
    )
    assert to_sorted_tuples(result.select("n_words", "n_hit", "contaminated")) == [
        (2, 0, False)
    ]
