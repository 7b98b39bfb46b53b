"""Compare every report with a brute-force reference on synthetic edge-case texts and the sample data."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from shoptally.llm import reports
from shoptally.llm.statements import BENCHMARK_CONTAMINATION_SQL, EXACT_DUPLICATES_SQL
from tests.comparing import sort_rows, to_sorted_tuples
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpora import read_table_rows


def columns(df) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return to_sorted_tuples(connection.sql(sql).to_arrow_table())


def test_page_main_text_extracts_article(spark, large_sample):
    expected = []
    for page in read_table_rows(large_sample, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(" ".join(block) for block in blocks if block)
        expected.append((page["page_id"], page["url"], text, len(text)))
    result = reports.page_main_text(spark, large_sample)
    assert columns(result) == "page_id bigint, url string, text string, n_chars bigint"
    assert to_sorted_tuples(result) == sort_rows(expected)


def test_personal_data_spans(spark, corpus):
    result = reports.personal_data_spans(spark, corpus)
    assert columns(result) == (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    )
    expected = brute_force.find_rule_spans(
        read_table_rows(corpus, "documents"), brute_force.PERSONAL_RULES, by_start=False
    )
    assert to_sorted_tuples(result.drop("spans")) == sort_rows(expected)


def test_secret_spans(spark, corpus):
    result = reports.secret_spans(spark, corpus)
    assert columns(result) == (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    )
    rows = to_sorted_tuples(result)
    expected = brute_force.find_rule_spans(
        read_table_rows(corpus, "documents"), brute_force.SECRET_RULES, by_start=True
    )
    assert [row[:-1] for row in rows] == sort_rows(expected)
    for *_, digest, spans in rows:
        assert (
            sha256(
                ",".join(
                    span for span in spans.split(",") if not span.startswith("random")
                )
            )
            == digest
        )


def test_simhash_near_duplicates(spark, corpus):
    result = reports.simhash_near_duplicates(spark, corpus)
    assert columns(result) == "doc_id bigint, fingerprint string, component_id bigint"
    assert to_sorted_tuples(result) == sort_rows(
        brute_force.find_near_duplicates(read_table_rows(corpus, "documents"))
    )


def test_repeated_string_removal(spark, corpus):
    result = reports.repeated_string_removal(spark, corpus)
    assert (
        columns(result)
        == "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )
    assert to_sorted_tuples(result) == sort_rows(
        (doc_id, size, size - len(retained_bytes), len(spans), sha256(retained_bytes))
        for doc_id, size, spans, retained_bytes in brute_force.remove_repeated_spans(
            read_table_rows(corpus, "documents")
        )
    )


def test_source_mix(spark, corpus):
    docs = {doc["doc_id"]: doc for doc in read_table_rows(corpus, "documents")}
    source_word_counts = Counter()
    sampled_word_counts = Counter()
    for doc in docs.values():
        source_word_counts[doc["source"]] += len(
            brute_force.split_on_whitespace(doc["text"])
        )
    targets = brute_force.compute_mix_targets(source_word_counts)

    result = reports.source_mix(spark, corpus)
    assert (
        columns(result)
        == "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        doc = docs[row.doc_id]
        assert (row.size, row.source_size) == (
            len(brute_force.split_on_whitespace(doc["text"])),
            source_word_counts[doc["source"]],
        )
        assert row.target == pytest.approx(targets[doc["source"]], rel=1e-12)
        assert 0 <= row.taken <= 3 * row.size
        sampled_word_counts[doc["source"]] += row.taken
    assert all(
        abs(sampled_word_counts[source] - target) <= reports.TRAINING_MIX.block_words
        for source, target in targets.items()
    )


def test_exact_duplicates(spark, corpus):
    result = reports.exact_duplicates(spark, corpus)
    assert (
        columns(result)
        == "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
    )
    assert to_sorted_tuples(result) == run_sql(corpus, EXACT_DUPLICATES_SQL)


def test_benchmark_contamination(spark, corpus):
    result = reports.benchmark_contamination(spark, corpus)
    assert columns(result) == (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    )
    matches = brute_force.contamination(
        read_table_rows(corpus, "documents"), read_table_rows(corpus, "benchmark")
    )
    expected = sort_rows(
        (
            doc_id,
            n_words,
            len(hits),
            len(items),
            sha256(",".join(items)),
            0 < len(hits) and 20 * len(hits) >= n_words,
        )
        for doc_id, n_words, hits, items in matches
    )
    assert any(row[-1] for row in expected)
    assert (
        to_sorted_tuples(result)
        == expected
        == run_sql(corpus, BENCHMARK_CONTAMINATION_SQL)
    )


def test_license_labels(spark, corpus):
    result = reports.license_labels(spark, corpus)
    assert columns(result) == (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
        "labels string, score double"
    )
    rows = to_sorted_tuples(result)
    assert [row[:-2] for row in rows] == sort_rows(
        brute_force.find_license_phrases(read_table_rows(corpus, "documents"))
    )
    for *_, base_labels, labels, score in rows:
        assert set(base_labels.split(",")) - {""} <= set(
            labels.split(",")
        ) and score == bool(labels)


def test_language_prediction_accuracy_on_held_out_documents(spark, small_sample):
    languages = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(small_sample, "documents")
    }
    result = reports.language_predictions(spark, small_sample)
    assert (
        columns(result)
        == "doc_id bigint, held_out boolean, lang_pred string, score double"
    )
    rows = result.collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in languages
    }
    correct = [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) >= 0.97 * len(correct) and all(
        0 <= row.score <= 1 for row in rows
    )
