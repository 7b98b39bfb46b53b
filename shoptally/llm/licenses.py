"""Detect license text by n-gram matching and diagonal voting, using only built-in DataFrame functions.

Word n-grams from each document are joined to template n-grams by hash. Each match votes for a diagonal: its position
in the text minus its position in the template. A verbatim copy puts all its votes on one diagonal, while an inserted
or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are therefore merged into spans, and
each span is verified by counting the template words it actually contains. Only the votes are shuffled.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptally.llm.corpus import text_or_empty
from shoptally.llm.license_templates import NOTICE, TEMPLATES, Template
from shoptally.llm.shuffles import materialize

MAX_TEMPLATE_WORDS = 1_000_000

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOCUMENT = ("row", "doc_id", "n_words")
_TEMPLATE = ("template", "label", "kind", "length", "k")


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 6,
    min_score: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``licenses`` found in each row's ``text``, ordered by start position.

    Each match has the template's ``label`` and ``kind``, ``start`` and exclusive ``end`` word offsets, and a ``score``:
    the number of verified template words divided by the template or span length, whichever is greater. Phrases and
    names require a score of 1, and every occurrence is reported. Notices require ``min_score`` and allow gaps of up to
    ``max_drift`` words. Among overlapping notices the highest-scoring one is kept, with ties going to the earliest.

    Null and empty texts have zero words, long texts are searched in full, and IDs may be null. Duplicate rows each
    produce an output row. Other input columns are ignored, and empty input yields an empty result.
    """
    template_ngrams, ngram_sizes = _build_template_ngrams(
        docs.sparkSession, templates, gram_words
    )
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        _words(text_or_empty()).alias("words"),
    )
    ngrams = _explode_ngrams(
        texts.withColumn("n_words", F.size("words").cast("bigint")), ngram_sizes
    )
    # Keep each document's first row alongside the votes to avoid a second scan for documents without matches.
    matches = ngrams.join(F.broadcast(template_ngrams), "hash", "left").filter(
        "template IS NOT NULL OR opens"
    )
    votes = matches.select(
        *_DOCUMENT,
        *_TEMPLATE,
        "opens",
        "position",
        (F.col("position") - F.col("template_position")).alias("diagonal"),
        F.when(
            _ngram_text(F.col("k"), ngram_sizes) == F.col("wording"),
            F.col("template_position"),
        ).alias("verified"),
    )
    votes = materialize(votes, "license-votes")

    spans = _merge_diagonals(
        votes.filter("template IS NOT NULL").repartition("row"), max_drift
    )
    licenses = _select_best_notices(_filter_by_score(spans, min_score)).select(
        *_DOCUMENT, F.struct("start", "end", "label", "kind", "score").alias("license")
    )
    combined = (
        votes.filter("opens")
        .select(*_DOCUMENT)
        .unionByName(licenses, allowMissingColumns=True)
    )
    return (
        combined.groupBy(*_DOCUMENT)
        .agg(F.sort_array(F.collect_list("license")).alias("licenses"))
        .drop("row")
    )


def _words(text: Column) -> Column:
    # The Kelvin sign is the only non-ASCII character that lowercases to an ASCII letter.
    without_kelvin = F.replace(
        text, F.lit("\N{KELVIN SIGN}"), F.lit("\N{REPLACEMENT CHARACTER}")
    )
    return F.regexp_extract_all(F.lower(without_kelvin), F.lit(_WORD), 0)


def _explode_ngrams(df: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Return one row per word and n-gram size, with its ``position``, the ``next`` words and the n-gram ``hash``."""
    shifted = (
        F.slice("words", i + 1, F.size("words")).alias(str(i))
        for i in range(max(ngram_sizes))
    )
    exploded = df.select(
        "*", F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "next")
    ).drop("words")
    hashes = (
        F.xxhash64(F.lit(k), *(F.col("next")[str(i)] for i in range(k)))
        for k in ngram_sizes
    )
    hashed = exploded.select(
        "*", F.posexplode(F.array(*hashes)).alias("stream", "hash")
    )
    return hashed.withColumn(
        "opens", (F.coalesce("position", F.lit(0)) == 0) & (F.col("stream") == 0)
    )


def _ngram_text(k: Column, ngram_sizes: Sequence[int]) -> Column:
    return F.concat_ws(
        " ", *(F.when(k > i, F.col("next")[str(i)]) for i in range(max(ngram_sizes)))
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> tuple[DataFrame, list[int]]:
    """Return all template n-grams and their distinct sizes. A template shorter than ``gram_words`` is one n-gram."""
    lengths = [len(re.findall(_WORD, template.text.lower())) for template in templates]
    if not lengths or not all(lengths) or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates need a word each and may have {MAX_TEMPLATE_WORDS} in all, as they are broadcast"
        )
    ngram_sizes = sorted({min(length, gram_words) for length in lengths})

    templates_json = json.dumps(
        [{"template": i, **template._asdict()} for i, template in enumerate(templates)]
    )
    schema = "array<struct<template: int, label: string, text: string, kind: string>>"
    templates_df = spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(templates_json), schema))
    )
    templates_df = templates_df.withColumn("words", _words(F.col("text"))).withColumn(
        "length", F.size("words")
    )
    ngrams = _explode_ngrams(
        templates_df.withColumn("k", F.least("length", F.lit(gram_words))), ngram_sizes
    )
    complete = ngrams.filter(F.get(F.lit(ngram_sizes), "stream") == F.col("k")).filter(
        "position + k <= length"
    )
    ngram_text = _ngram_text(F.col("k"), ngram_sizes).alias("wording")
    return (
        complete.select(
            "hash", *_TEMPLATE, F.col("position").alias("template_position"), ngram_text
        ),
        ngram_sizes,
    )


def _merge_diagonals(votes: DataFrame, max_drift: int) -> DataFrame:
    diagonals = votes.groupBy(*_DOCUMENT, *_TEMPLATE, "diagonal").agg(
        F.count("*").alias("votes"),
        F.min("position").alias("start"),
        F.max(F.col("position") + F.col("k")).alias("end"),
        F.collect_list("verified").alias("verified"),
    )
    # A single vote for a template with multiple n-grams is noise and would only widen a nearby span.
    candidates = diagonals.filter("votes > 1 OR length = k")
    window = Window.partitionBy("row", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    is_same_band = (F.col("kind") == NOTICE) & (
        gap <= F.least(F.lit(max_drift), F.col("length") / 2)
    )
    banded = candidates.withColumn("begins", F.when(is_same_band, 0).otherwise(1))
    banded = banded.withColumn("band", F.sum("begins").over(window))
    return banded.groupBy(*_DOCUMENT, *_TEMPLATE, "band").agg(
        F.min("start").cast("bigint").alias("start"),
        F.max("end").cast("bigint").alias("end"),
        F.flatten(F.collect_list("verified")).alias("verified"),
    )


def _filter_by_score(spans: DataFrame, min_score: float) -> DataFrame:
    positions = F.array_distinct(
        F.flatten(
            F.transform("verified", lambda pos: F.sequence(pos, pos + F.col("k") - 1))
        )
    )
    scored = spans.withColumn(
        "score", F.size(positions) / F.greatest("length", F.col("end") - F.col("start"))
    )
    return scored.filter(
        F.col("score") >= F.when(F.col("kind") == NOTICE, min_score).otherwise(1.0)
    )


def _select_best_notices(spans: DataFrame) -> DataFrame:
    """Deduplicate overlapping notices by highest score, since near-identical templates all match the same text."""
    start_window = Window.partitionBy("row", "kind").orderBy(
        "start", "template", "band"
    )
    prev_max_end = F.max("end").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    grouped = spans.withColumn(
        "begins", F.when(F.col("start") < prev_max_end, 0).otherwise(1)
    )
    grouped = grouped.withColumn("place", F.sum("begins").over(start_window))
    rank_window = Window.partitionBy("row", "kind", "place").orderBy(
        F.desc("score"), "start", "template"
    )
    ranked = grouped.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter((F.col("kind") != NOTICE) | (F.col("rank") == 1))
