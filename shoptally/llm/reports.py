"""Reports that run each operator over its full table and return one row of counts and digests per document or page.

Digests allow two runs, or two systems, to be compared without transferring the texts and spans themselves.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.llm.corpus import read_corpus_table
from shoptally.llm.decontamination import find_contamination
from shoptally.llm.exact_dedup import find_exact_copies
from shoptally.llm.expressions import total_span_length
from shoptally.llm.html_text import extract_main_text
from shoptally.llm.language import fit_language_model, identify_language
from shoptally.llm.license_templates import PHRASE
from shoptally.llm.licenses import find_licenses
from shoptally.llm.mixing import MixConfig, plan_mix
from shoptally.llm.personal_data import RECOGNIZERS, find_personal_data
from shoptally.llm.repeats import remove_repeats
from shoptally.llm.secret_scan import RULES, find_secrets
from shoptally.llm.simhash import find_near_copies

TRAINING_MIX = MixConfig(weights=(5, 2, 1), volume=1.0, max_repeats=3)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads and markup."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The e-mail addresses, IP addresses, card numbers, phone numbers and other personal data in every document."""
    docs_with_pii = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    certain_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]
    return docs_with_pii.select(
        "doc_id", *_span_digests(F.col("personal_data"), certain_kinds)
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word-shingle SimHash and its connected component's lowest id (Hamming distance <= 2)."""
    components = find_near_copies(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return components.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a digest of the remainder."""
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_length=200
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length(F.col("removed")).alias("n_removed"),
        _count(F.col("removed")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the password assignments, access keys, long hex strings and random-looking tokens in each document."""
    docs_with_secrets = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return docs_with_secrets.select(
        "doc_id", *_span_digests(F.col("secrets"), list(RULES))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with the same whitespace-normalized text."""
    duplicate_groups = find_exact_copies(
        read_corpus_table(spark, data_dir, "documents")
    )
    return duplicate_groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, flagging contamination at a 5% threshold."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes. The base columns cover only short phrase matches."""
    docs_with_licenses = find_licenses(read_corpus_table(spark, data_dir, "documents"))
    phrases = F.filter("licenses", lambda span: span.kind == PHRASE)

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans.label)), ",")

    return docs_with_licenses.select(
        "doc_id",
        "n_words",
        _count(phrases).alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the ids from model training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", fold.eqNullSafe(2).alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _count(elements: Column) -> Column:
    return F.size(elements).cast("bigint")


def _span_digests(spans: Column, base_kinds: list[str]) -> list[Column]:
    """Return columns for the span count of each base kind, a digest of those spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def serialize_spans(selected_spans: Column) -> Column:
        return F.array_join(
            F.transform(
                selected_spans, lambda s: F.concat_ws(":", s.kind, s["start"], s["end"])
            ),
            ",",
        )

    return [
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]
