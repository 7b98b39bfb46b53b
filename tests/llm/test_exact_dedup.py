"""Tests for content-defined chunking and exact deduplication by recipe (the sequence of chunk IDs)."""

import random

from pyspark.sql import functions as F

from shoptally.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_copies,
)
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import documents, prose


def test_chunks_reconstruct_text_and_are_shift_resistant(spark):
    text = prose(random.Random(0), 3000)
    texts = [
        text,
        f"A new beginning. {text}",
        "",
        ".",
        "\U00020bb7" * 100_000,
        "。" * 50,
    ]
    chunked = documents(spark, texts).select(
        "doc_id", content_defined_chunks(F.col("text"), 8)
    )
    chunks = [doc_chunks for _, doc_chunks in to_sorted_tuples(chunked)]
    assert ["".join(doc_chunks) for doc_chunks in chunks] == texts
    assert len(chunks[0]) > 20 and len(set(chunks[0]) - set(chunks[1])) == 1


def test_widens_chunk_ids_until_collision_free(spark):
    texts = [f"text number {number}" for number in range(40)]
    result = find_exact_copies(
        documents(spark, texts + texts[:1]), identifier_bytes=1
    ).collect()
    assert [row.doc_id for row in result if not row.kept] == [40]
    assert {len(chunk_id) for row in result for chunk_id in row.recipe} == {2}


def test_distinguishes_documents_by_chunk_order_and_count(spark):
    docs = documents(spark, [".a.b", ".b.a", ".a.b.b", ".a.b"])
    result = find_exact_copies(docs, sentences_per_chunk=1)
    assert to_sorted_tuples(result.select("doc_id", "keep_id", F.size("recipe"))) == [
        (0, 0, 2),
        (1, 1, 2),
        (2, 2, 3),
        (3, 0, 2),
    ]


def test_keeps_one_row_per_group_with_duplicate_ids(spark):
    texts = ["a b", "a b", "a\nb", "other", "c", "c"]
    docs = documents(spark, texts, doc_id=[1, 1, 2, 1, None, None], source=[*"yxzzzz"])
    assert to_sorted_tuples(
        drop_exact_duplicates(docs).select("doc_id", "text", "source")
    ) == [
        (1, "a b", "x"),
        (1, "other", "z"),
        (None, "c", "z"),
    ]
