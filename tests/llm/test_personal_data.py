"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published example values."""

import random

import pytest

from shoptally.llm.personal_data import detect_pii_spans, redact_personal_data
from tests.comparing import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import documents


def find_personal_data(text: str) -> list[tuple[str, str]]:
    return [(span.kind, text[span.start : span.end]) for span in detect_pii_spans(text)]


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        ("card", "4111 1111 1111 1111", "4111 1111 1111 1112"),
        ("iban", "GB82 WEST 1234 5698 7654 32", "GB82 WEST 1234 5698 7654 33"),
        ("iban", "DE89370400440532013000", "DE88370400440532013000"),
        ("dni", "12345678Z", "12345678A"),
        ("ip", "192.0.2.255", "192.0.2.256"),
        ("ipv6", "2001:db8::1", "2001:db8:1"),
    ],
)
def test_validators_filter_out_invalid_pattern_matches(kind, valid, invalid):
    assert find_personal_data(f"é {valid}, or {invalid}.") == [(kind, valid)]


@pytest.mark.parametrize(
    ("kind", "word", "value"),
    [("ssn", "SSN", "123-45-6789"), ("local_phone", "Tel", "(202) 555-0100")],
)
def test_low_confidence_pattern_requires_nearby_context_word(kind, word, value):
    assert (
        find_personal_data(f"{word}: {value}")
        == find_personal_data(f"{value} is the {word}")
        == [(kind, value)]
    )
    assert (
        find_personal_data(value)
        == find_personal_data(f"{word}{' far' * 20} {value}")
        == find_personal_data(f"{word} order {value}")
        == []
    )


def test_context_adjusts_score_but_never_drops_high_confidence_match():
    scores = [
        span.score
        for word in ("version", "at", "server")
        for span in detect_pii_spans(f"{word} 192.0.2.1")
    ]
    assert len(scores) == 3 and scores[0] < 0.5 < scores[1] < scores[2] <= 1


def test_phone_number_substring_is_not_reported_separately():
    assert find_personal_data("phone +1 (202) 555-0100") == [
        ("phone", "+1 (202) 555-0100")
    ]


def test_linear_time_patterns_match_reference_patterns():
    rng = random.Random(0)
    parts = [
        *"@..-+ (_a",
        "1",
        "25",
        "300",
        "b.c",
        "4111111111111111",
        "1.2.3",
        "\U00020bb7",
    ]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(20)))
        ((*_, digest),) = brute_force.find_rule_spans(
            [{"doc_id": 0, "text": text}], brute_force.PERSONAL_RULES, False
        )
        spans = (
            span
            for span in detect_pii_spans(text)
            if span.kind in brute_force.PERSONAL_RULES
        )
        assert (
            brute_force.sha256(
                ",".join(f"{span.kind}:{span.start}:{span.end}" for span in spans)
            )
            == digest
        ), text


@pytest.mark.parametrize(
    "run", ["a", "1", "1 ", "a.", "+1 ", "a@", "0" * 5000 + "9999."]
)
def test_detects_pii_after_long_repetitive_prefix(run):
    assert find_personal_data(f"{run * (300_000 // len(run))}; me@mail.example") == [
        ("email", "me@mail.example")
    ]


def test_redaction_replaces_overlapping_spans_once(spark):
    docs = documents(
        spark, ["Write to é me@192.0.2.1.example or call +1 202 555 0100.", "", None]
    )
    assert to_sorted_tuples(redact_personal_data(docs).select("doc_id", "text")) == [
        (0, "Write to é [EMAIL] or call [PHONE]."),
        (1, ""),
        (2, None),
    ]
