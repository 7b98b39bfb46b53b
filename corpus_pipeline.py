"""Build a training corpus: language filtering, exact and near deduplication, decontamination and source mixing.

Each stage takes a session, the previous stage's output and the data directory. All but the last return the columns
``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars`` unchanged. Every stage ignores extra columns regardless of
name, accepts nulls in any column, processes text without truncation, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptally.llm.corpus import read_corpus_table
from shoptally.llm.decontamination import drop_contaminated
from shoptally.llm.exact_dedup import drop_exact_duplicates
from shoptally.llm.language import filter_by_language, fit_language_model
from shoptally.llm.mixing import build_mixed_corpus
from shoptally.llm.reports import TRAINING_MIX
from shoptally.llm.shuffles import materialize
from shoptally.llm.simhash import drop_near_duplicates


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep documents that match a known language.

    Null text, text without letters and gibberish are dropped. Unlabelled rows are filtered by the same rules, and
    duplicate rows are preserved.
    """
    return filter_by_language(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest ID. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages.

    Documents without words and duplicate rows are preserved.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sample of a full or partial document, with its ``shard`` and word count (``taken``).

    Null is treated as a separate source, duplicate rows are separate documents, and texts without words are never
    sampled.
    """
    return build_mixed_corpus(docs, TRAINING_MIX)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
