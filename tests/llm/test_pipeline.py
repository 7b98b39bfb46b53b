"""Tests for the pipeline that turns raw documents into a training mix."""

import random

import pytest

import corpus_pipeline
from shoptally.llm.corpus import DOCUMENT_COLUMNS
from tests.comparing import sort_rows, to_sorted_tuples
from tests.llm.corpora import SCHEMAS, prose, with_conflicting_columns, write_corpus
from tests.shops import make_df

STAGES = dict(corpus_pipeline.STAGES)

_rng = random.Random(0)
ITEM = prose(_rng, 30)
ORIGINAL = prose(_rng, 300)
LONG = prose(_rng, 30_000)
ROWS = {
    "original": (1, ORIGINAL, "en", "a", 1),
    "repeated row": (1, ORIGINAL, "en", "a", 1),
    "exact copy": (2, ORIGINAL.replace(" ", "\n", 9), "en", "a", 2),
    "near copy": (3, ORIGINAL.upper(), "en", "a", 3),
    "contaminated": (4, f"{prose(_rng, 99)} {ITEM}", "en", "a", 4),
    "no letters": (5, "12 34 56 78", "en", "a", 5),
    "empty": (6, "", "en", "a", 0),
    "null": (None, None, None, None, None),
    "unlabelled": (None, prose(_rng, 64, "fr"), None, None, None),
    "other language": (7, prose(_rng, 96, "fr"), "fr", "b", 7),
    "very long": (8, f"{LONG} {ITEM}", "en", "a", 8),
}
DROPPED = {
    "language_id": {"no letters", "empty", "null"},
    "exact_dedup": {"repeated row", "exact copy", "null"},
    "simhash_near_dedup": {"repeated row", "exact copy", "near copy", "null"},
    "benchmark_decontamination": {"contaminated"},
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("pipeline"),
        documents=list(ROWS.values()),
        benchmark=[(1, ITEM)],
    )


@pytest.fixture
def docs(spark):
    return with_conflicting_columns(make_df(spark, ROWS.values(), SCHEMAS["documents"]))


@pytest.mark.parametrize("name", DROPPED)
def test_filter_stage_drops_expected_rows_and_preserves_others(
    spark, docs, data_dir, name
):
    filtered_df = STAGES[name](spark, docs, data_dir)
    assert filtered_df.columns == list(DOCUMENT_COLUMNS)
    assert to_sorted_tuples(filtered_df) == sort_rows(
        row for case, row in ROWS.items() if case not in DROPPED[name]
    )


def test_mixing_accepts_any_document_with_words(spark, docs, data_dir):
    mixed_rows = corpus_pipeline.source_mixing(spark, docs, data_dir).collect()
    assert all(row.taken == len(row.text.split()) > 0 for row in mixed_rows)
    total_words = sum(len((row[1] or "").split()) for row in ROWS.values())
    assert sum(row.taken for row in mixed_rows) == pytest.approx(total_words, abs=32)


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert mixed_df.columns == [*DOCUMENT_COLUMNS, "shard", "taken"]
    sampled_word_counts = dict(
        to_sorted_tuples(mixed_df.groupBy("doc_id").sum("taken"))
    )
    assert sampled_word_counts.keys() == {1, 7, 8, None}
    assert (sampled_word_counts[7], sampled_word_counts[None]) == (3 * 96, 3 * 64)


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
