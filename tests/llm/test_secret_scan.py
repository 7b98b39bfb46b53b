"""Tests for secret scanning. All keys and tokens are synthetic test data."""

import random

from shoptally.llm.secret_scan import ENCODINGS, RANDOM, find_secrets
from tests.llm.corpora import documents

NON_RANDOM_STRINGS = [
    "internationalizationally",
    "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
    "AbstractSingletonProxyFactoryBean",
    "getElementsByClassNameAndAttribute",
    "the_quick_brown_fox_jumps_over_the_dog",
    "usr/share/documentation/examples/index",
    "quarterlyreportfinal20240131",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "aZ3aZ3aZ3aZ3aZ3aZ3aZ3aZ3aZ3",
    "deadbeefdeadbeefdeadbeefdeadbeef",
    "31415926535897932384626433",
    "-" * 40,
    "a+b_c/d-eXk3Lq9ZpW7vN2mR8",
]


def find_random_secret_spans(spark, texts: list[str], **options) -> dict[int, list]:
    rows = find_secrets(documents(spark, texts), **options).collect()
    return {
        row.doc_id: [secret for secret in row.secrets if secret.kind == RANDOM]
        for row in rows
    }


def test_detects_random_keys_in_every_encoding_and_ignores_non_random_tokens(spark):
    rng = random.Random(0)
    key_specs = [
        (encoding, length)
        for encoding in ENCODINGS
        for length in (24, 40, 400)
        for _ in range(25)
    ]
    keys = [
        "".join(rng.choices(ENCODINGS[encoding][1], k=length))
        for encoding, length in key_specs
    ]
    spans = find_random_secret_spans(
        spark, [f"\U00020bb7 {token}." for token in keys + NON_RANDOM_STRINGS]
    )

    assert [
        token
        for doc_id, token in enumerate(NON_RANDOM_STRINGS, len(keys))
        if spans[doc_id]
    ] == []
    hits = {doc_id: spans[doc_id][0] for doc_id in range(len(keys)) if spans[doc_id]}
    assert len(hits) >= 0.98 * len(keys)
    assert all(
        (hit.start, hit.end) == (2, 2 + len(keys[doc_id]))
        for doc_id, hit in hits.items()
    )
    assert all(
        hit.encoding == key_specs[doc_id][0]
        for doc_id, hit in hits.items()
        if len(keys[doc_id]) == 400
    )
    # False discovery rate control relies on random keys having approximately uniform p-values.
    for level in (0.1, 0.5, 0.9):
        assert (
            abs(sum(hit.p_value <= level for hit in hits.values()) / len(hits) - level)
            < 0.07
        )


def test_applies_benjamini_hochberg_per_stratum(spark):
    rng = random.Random(1)
    skewed_weights = [4] * 4 + [1] * 12
    tokens = [
        "".join(rng.choices("abcdef0123456789", skewed_weights, k=length))
        for length in (32, 64)
        for _ in range(150)
    ]
    p_values = {
        doc_id: spans[0].p_value
        for doc_id, spans in find_random_secret_spans(
            spark, tokens, false_discovery_rate=0.0
        ).items()
    }
    spans = find_random_secret_spans(spark, tokens, false_discovery_rate=0.1)

    def count_rejections(values: list[float], rate: float) -> int:
        return max(
            (
                rank
                for rank, p in enumerate(values, 1)
                if p <= rate * rank / len(values)
            ),
            default=0,
        )

    for stratum_ids, rate in ((range(150), 0.1), (range(150, 300), 0.05)):
        sorted_p_values = sorted(p_values[doc_id] for doc_id in stratum_ids)
        rejected = sorted(
            p_values[doc_id] for doc_id in stratum_ids if not spans[doc_id]
        )
        assert rejected == sorted_p_values[: len(rejected)]
        # P-values are rounded up to a grid, which inflates them by at most 7%.
        assert (
            0
            < count_rejections(sorted_p_values, rate / 1.07)
            <= len(rejected)
            <= count_rejections(sorted_p_values, rate)
            < 150
        )


def test_detects_key_with_vendor_prefix(spark):
    key = "demo_live_" + random.Random(2).randbytes(16).hex()
    assert [
        (span.start, span.end, span.encoding)
        for span in find_random_secret_spans(spark, [key])[0]
    ] == [(0, len(key), "hex")]


def test_handles_long_token_and_many_matches(spark):
    blob = random.Random(3).randbytes(50_000).hex()
    line = "é token=invented\n"
    long_token_row, many_matches_row = (
        find_secrets(documents(spark, [blob, line * 20_000]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(secret.kind, secret.end) for secret in long_token_row.secrets] == [
        ("hex", len(blob)),
        (RANDOM, len(blob)),
    ]
    assert [secret.start for secret in many_matches_row.secrets] == list(
        range(2, len(line) * 20_000, len(line))
    )
