"""Edge-case tests for every operator: nulls, duplicate rows, conflicting column names and empty tables."""

import random

import pytest
from pyspark.sql import functions as F

from shoptally.llm.decontamination import find_contamination
from shoptally.llm.exact_dedup import find_exact_copies
from shoptally.llm.html_text import extract_main_text
from shoptally.llm.language import fit_language_model, identify_language
from shoptally.llm.licenses import find_licenses
from shoptally.llm.mixing import MixConfig, plan_mix
from shoptally.llm.personal_data import find_personal_data
from shoptally.llm.repeats import remove_repeats
from shoptally.llm.secret_scan import find_secrets
from shoptally.llm.simhash import find_near_copies
from tests.comparing import sort_rows, to_sorted_tuples
from tests.llm.corpora import SCHEMAS, prose, with_conflicting_columns
from tests.shops import make_df

# The email address and password are synthetic test data.
TEXT = f"{prose(random.Random(0), 58)} someone@mail.example password=invented. All rights reserved, always."
ROWS = [(7, TEXT, "en", "a", 1)] * 2 + [
    (None, TEXT, None, None, None),
    (8, "", "en", "a", 0),
    (None,) * 5,
]


def benchmark(docs):
    return make_df(
        docs.sparkSession,
        [(None, TEXT), (1, TEXT), (1, TEXT), (2, None)],
        SCHEMAS["benchmark"],
    )


# Name -> (operator, SQL expression summarizing its output, expected value for each row in ROWS).
OPERATORS = {
    "main text": (
        lambda docs: extract_main_text(
            docs.withColumn("html", F.concat(F.lit("<article>"), "text"))
        ),
        "length(text)",
        [len(TEXT)] * 3 + [0, 0],
    ),
    "personal data": (find_personal_data, "size(personal_data)", [1, 1, 1, 0, 0]),
    "near copies": (
        find_near_copies,
        "component_id * 10 + int(kept)",
        [71, 71, 70, 81, 80],
    ),
    "repeats": (remove_repeats, "n_bytes - length(kept)", [len(TEXT)] * 3 + [0, 0]),
    "secrets": (find_secrets, "size(secrets)", [1, 1, 1, 0, 0]),
    "mix": (
        lambda docs: plan_mix(docs, MixConfig({None: 1})),
        "taken",
        [0, 0, 3 * len(TEXT.split()), 0, 0],
    ),
    "exact copies": (
        find_exact_copies,
        "keep_id * 100 + group_size * 10 + int(kept)",
        [731, 730, 730, 821, 820],
    ),
    "contamination": (
        lambda docs: find_contamination(
            docs, with_conflicting_columns(benchmark(docs))
        ),
        "array_join(item_ids, '+')",
        ["+1"] * 3 + ["", ""],
    ),
    "licenses": (find_licenses, "size(licenses)", [1, 1, 1, 0, 0]),
    "language": (
        lambda docs: identify_language(docs, fit_language_model(docs)),
        "lang_pred",
        ["en"] * 3 + ["und"] * 2,
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_nulls_duplicates_and_conflicting_columns(spark, name):
    operator, summary_expr, expected = OPERATORS[name]
    result = operator(
        with_conflicting_columns(make_df(spark, ROWS, SCHEMAS["documents"]))
    )
    assert to_sorted_tuples(result.selectExpr("doc_id", summary_expr)) == sort_rows(
        zip((row[0] for row in ROWS), expected)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name][0](make_df(spark, [], SCHEMAS["documents"])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_all_null_input_preserves_row_count(spark, name):
    assert (
        len(
            OPERATORS[name][0](
                make_df(spark, [(None,) * 5] * 2, SCHEMAS["documents"])
            ).collect()
        )
        == 2
    )
