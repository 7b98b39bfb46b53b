"""Tests for license detection."""

import random

import pytest

from shoptally.llm.license_templates import NAME, NOTICE, TEMPLATES, Template
from shoptally.llm.licenses import find_licenses
from tests.llm.brute_force import plain_words
from tests.llm.corpora import documents, prose

NOTICES = {
    template.label: plain_words(template.text)
    for template in TEMPLATES
    if template.kind == NOTICE
}


def scan_license_spans(spark, texts: list[str], kind: str, **options) -> list[list]:
    rows = sorted(find_licenses(documents(spark, texts), **options).collect())
    return [[span for span in row.licenses if span.kind == kind] for row in rows]


def test_locates_each_notice_and_distinguishes_similar_licenses(spark):
    padding = prose(random.Random(0), 50)
    spans_per_doc = scan_license_spans(
        spark,
        [
            f"{padding}\n{' '.join(words).upper()}. {padding}"
            for words in NOTICES.values()
        ],
        NOTICE,
    )
    assert spans_per_doc == [
        [(50, 50 + len(words), label, NOTICE, 1.0)] for label, words in NOTICES.items()
    ]


def test_merges_neighbouring_alignment_diagonals_across_edits(spark):
    mit = NOTICES["mit"]
    edited = [
        *mit[:15],
        "kindly",
        "and",
        "gladly",
        *mit[15:28],
        *mit[30:40],
        "changed",
        *mit[41:],
    ]
    truncated = mit[: len(mit) // 2]
    gapped = [*mit[:25], *["filler"] * 40, *mit[25:]]
    shuffled = random.Random(0).sample(mit, len(mit))
    (span,), *unmatched, repeated_spans = scan_license_spans(
        spark,
        list(map(" ".join, (edited, truncated, gapped, shuffled, mit * 2))),
        NOTICE,
    )
    assert span == (
        0,
        len(edited),
        "mit",
        NOTICE,
        pytest.approx((len(mit) - 3) / len(edited)),
    )
    assert unmatched == [[], [], []]
    assert [span.start for span in repeated_spans] == [0, len(mit)]


def test_license_names_require_exact_word_match(spark):
    labels_by_text = {
        "This work is licensed under the GNU General Public License, version 3.": [
            "gpl-3.0"
        ],
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "Licensed under the Apache License, Version 1.1.": [],
        "Licensed under CC BY-NC 4.0. Released under the MIT License.": [
            "cc-by-nc",
            "mit",
        ],
        "Permit licenses": [],
    }
    assert [
        [span.label for span in spans]
        for spans in scan_license_spans(spark, list(labels_by_text), NAME)
    ] == list(labels_by_text.values())


def test_custom_templates_accept_one_word_but_not_zero(spark):
    templates = [Template("own", "kopyleft", NAME)]
    spans_per_doc = scan_license_spans(
        spark, ["Kopyleft, \N{KELVIN SIGN}opyleft, kopyleft"], NAME, templates=templates
    )
    assert [span.start for span in spans_per_doc[0]] == [0, 2]
    with pytest.raises(ValueError, match="need a word"):
        find_licenses(documents(spark, []), [Template("empty", "...")])
