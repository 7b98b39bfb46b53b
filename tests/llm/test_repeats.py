"""Tests for the run-length index and repeated substring removal."""

import random
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptally.llm.repeats import remove_repeats
from shoptally.llm.run_index import RunIndex
from tests.llm import brute_force
from tests.llm.corpora import documents, prose


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0a\xff"), max_size=30).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(strings):
    index = RunIndex(strings)
    suffixes = {
        start + offset: text[offset:]
        for start, text in zip(index.starts, strings)
        for offset in range(len(text) + 1)
    }
    assert index.matching_statistics().tolist() == [
        max(
            (
                len(commonprefix([suffix, other]))
                for other_pos, other in suffixes.items()
                if other_pos != pos
            ),
            default=0,
        )
        for pos, suffix in suffixes.items()
    ]


def test_duplicate_texts_do_not_increase_run_count():
    text = prose(random.Random(0), 100).encode()
    assert RunIndex([text] * 50).runs == RunIndex([text]).runs < len(text)


@pytest.mark.parametrize(
    ("min_length", "crowded_anchor"), [(1, 9999), (13, 9999), (13, 3), (40, 1)]
)
def test_removal_matches_brute_force_for_any_hot_anchor_threshold(
    spark, as_if_large, min_length, crowded_anchor
):
    rng = random.Random(min_length)
    passage = prose(rng, 15)
    texts = ["".join(rng.choices("aé", k=rng.randrange(120))) for _ in range(20)]
    texts += [
        f"{prose(rng, rng.randrange(9))}{passage[rng.randrange(30) :]}{prose(rng, 9)}"
        for _ in range(30)
    ]
    texts += [
        "x" * 700,
        "yz" * 30,
        *["a copy, " + prose(rng, 20)] * 5,
        passage[:20],
        passage[20:],
        "Q",
    ]

    result = remove_repeats(
        documents(spark, texts), min_length, crowded_anchor
    ).collect()
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    assert sorted(result) == list(brute_force.remove_repeated_spans(docs, min_length))
