"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted by taking the minimum of every w consecutive word k-gram hashes. A
shared span of w + k - 1 words contains a full window, so both sides select the same fingerprint. Fingerprints are
joined and each candidate is extended word by word, so no long span is missed and hash collisions are rejected.

The join runs map-side against a size-bounded broadcast block of the benchmark. With one block, the corpus is read
once and never shuffled. Each additional block costs another scan.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.llm.corpus import DOCUMENT_COLUMNS, document_key, text_or_empty
from shoptally.llm.expressions import total_span_length
from shoptally.llm.shuffles import salted_join, materialize
from shoptally.llm.tasks import (
    SPANS_SCHEMA,
    expand_ranges,
    ngram_hashes,
    merge_spans,
    merge_spans_column,
    apply_text_udf,
    run_starts,
    sliding_window_argmin,
)
from shoptally.operators.ordered import OrderedGroups, running_sum

BLOCK_BYTES = 16 * 2**20

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_UNKNOWN_WORD = 0
_ITEM_SEPARATOR = -1
_HIT_BATCH_SIZE = 32_768
_OVERLAP_SCHEMA = (
    f"struct<n_words: bigint, spans: {SPANS_SCHEMA}, item_ids: array<string>>"
)


class _BenchmarkBlock(NamedTuple):
    """Benchmark items encoded as word IDs and concatenated into one array.

    ``fingerprints`` maps each guarantee threshold (span length) to sorted hashes and their positions in ``words``.
    """

    item_ids: list[str]
    vocabulary: dict[bytes, int]
    words: np.ndarray
    starts: np.ndarray
    needed: np.ndarray
    fingerprints: dict[int, tuple[np.ndarray, np.ndarray]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_overlap_ratio: Fraction = Fraction(1, 20),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find spans of ``text`` that match ``window`` consecutive words of a benchmark item, or all of a shorter item.

    Returns one row per input row: ``doc_id``, ``n_words``, the merged match ``spans`` as word offsets, their total
    length ``n_hit``, the sorted ``item_ids`` as strings, and ``contaminated``, which is true if the fraction of matched
    words is nonzero and at least ``min_overlap_ratio``. Other columns of both tables are ignored.

    Null and empty texts have no words and match nothing; long texts are not truncated. Duplicate documents each get a
    result row, and ``doc_id`` may be null. Items sharing an ID are reported once, and a null ``item_id`` becomes the
    empty string. An empty benchmark flags no documents, and empty ``docs`` gives an empty result.
    """
    return _with_contamination(
        docs.select("doc_id", "text"), benchmark, window, min_overlap_ratio, block_bytes
    ).drop("text")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_overlap_ratio: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Return ``DOCUMENT_COLUMNS`` of the rows that ``find_contamination`` does not flag as contaminated."""
    scored = _with_contamination(
        docs.select(*DOCUMENT_COLUMNS),
        benchmark,
        window,
        min_overlap_ratio,
        BLOCK_BYTES,
    )
    return scored.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def _with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_overlap_ratio: Fraction,
    block_bytes: int,
) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    first_overlap, *remaining_overlaps = (
        _compute_block_overlap(
            sc.broadcast(tuple(_fingerprint_items(items, window))), window
        )
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    overlap_df = docs.withColumn("overlap", first_overlap).select(
        *docs.columns, "overlap.*"
    )
    if remaining_overlaps:
        overlap_df = _add_overlaps(overlap_df, docs, remaining_overlaps)
    n_hit = F.col("n_hit")
    is_contaminated = (n_hit > 0) & (
        n_hit * min_overlap_ratio.denominator
        >= F.col("n_words") * min_overlap_ratio.numerator
    )
    return overlap_df.withColumn("n_hit", total_span_length(F.col("spans"))).withColumn(
        "contaminated", is_contaminated
    )


def _add_overlaps(
    overlap_df: DataFrame, docs: DataFrame, overlaps: list[Column]
) -> DataFrame:
    """Scan once per block, so each task holds only one, and join the few matching documents back to ``overlap_df``."""
    scans = (
        docs.select(document_key(), overlap.alias("overlap")) for overlap in overlaps
    )
    hits = reduce(
        DataFrame.union,
        (
            materialize(scan.filter("size(overlap.spans) > 0").distinct(), "hits")
            for scan in scans
        ),
    )
    duplicate_counts = docs.groupBy(document_key()).count().filter("count > 1")
    extra_overlaps = materialize(
        hits.unionByName(duplicate_counts, allowMissingColumns=True)
        .groupBy("document_key")
        .agg(F.collect_list("overlap").alias("more"), F.max("count").alias("copies")),
        "overlaps",
    )

    def concat_across_blocks(field: str) -> Column:
        return F.concat(field, F.coalesce(F.flatten(F.col("more")[field]), F.array()))

    joined = salted_join(
        overlap_df.select("*", document_key()),
        extra_overlaps,
        "document_key",
        "copies",
        F.col("doc_id"),
        "left",
    )
    merged = {
        "spans": merge_spans_column(concat_across_blocks("spans")),
        "item_ids": F.sort_array(F.array_distinct(concat_across_blocks("item_ids"))),
    }
    return joined.withColumns(merged).select(*overlap_df.columns)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield one or more benchmark blocks, each exceeding ``block_bytes`` by at most the size of its last item."""
    items = benchmark.select(
        text_or_empty("item_id").alias("item_id"),
        text_or_empty().cast("binary").alias("text"),
    )
    size = F.length("item_id").cast("bigint") + F.length("text") + 1
    if (items.agg(F.sum(size)).first()[0] or 0) <= block_bytes:
        yield items.toArrow()
        return
    with_offsets = OrderedGroups(
        items, [], [F.xxhash64("item_id", "text")]
    ).with_columns(end=running_sum(size))
    blocks = materialize(
        with_offsets.withColumn("block", F.floor((F.col("end") - size) / block_bytes)),
        "benchmark",
    )
    for (block_id,) in blocks.select("block").distinct().collect():
        yield blocks.filter(F.col("block") == block_id).select(
            "item_id", "text"
        ).toArrow()


def _ngram_size(threshold: int) -> int:
    return threshold // 2 + 1


def _winnow(words: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram hashes and the fingerprint position for each span of ``threshold`` words."""
    hashes = ngram_hashes(words, _ngram_size(threshold))
    return hashes, sliding_window_argmin(hashes, threshold - _ngram_size(threshold) + 1)


def _fingerprint_items(items: pa.Table, window: int) -> _BenchmarkBlock:
    vocabulary, word_ids, starts, lengths = {}, [_ITEM_SEPARATOR] * window, [], []
    for text in items["text"].to_pylist():
        starts.append(len(word_ids))
        word_ids += [
            vocabulary.setdefault(word, len(vocabulary) + 1)
            for word in text.translate(_NORMALIZATION_TABLE).split()
        ]
        lengths.append(len(word_ids) - starts[-1])
        word_ids.append(_ITEM_SEPARATOR)
    words = np.array(word_ids + [_ITEM_SEPARATOR] * window, dtype=np.int32)
    starts, lengths = np.array([starts, lengths], dtype=np.int64)

    # Short items need denser fingerprints. Round their lengths down to powers of two to limit the number of thresholds.
    thresholds = np.array(
        [
            window if n >= window else (1 << n.bit_length()) >> 1
            for n in lengths.tolist()
        ]
    )
    fingerprints = {}
    for threshold in set(thresholds.tolist()) - {0}:
        hashes, min_positions = _winnow(words, threshold)
        item_mask = thresholds == threshold
        item_indices, span_starts = expand_ranges(
            starts[item_mask], lengths[item_mask] - threshold + 1
        )
        # Deduplicate fingerprints in repetitive items: one per distinct surrounding context is enough.
        context_size = window - _ngram_size(threshold)
        context_hashes = ngram_hashes(words, window + context_size)[
            min_positions[span_starts] - context_size
        ] + item_indices.astype(np.uint64)
        positions = min_positions[
            span_starts[np.unique(context_hashes, return_index=True)[1]]
        ]
        positions = positions[np.argsort(hashes[positions])]
        fingerprints[threshold] = hashes[positions], positions
    return _BenchmarkBlock(
        items["item_id"].to_pylist(),
        vocabulary,
        words,
        starts,
        np.minimum(lengths, window),
        fingerprints,
    )


def _compute_block_overlap(broadcast_block: Broadcast, window: int) -> Column:
    def find_overlap(text: bytes) -> tuple[int, list[tuple[int, int]], list[str]]:
        block = _BenchmarkBlock(*broadcast_block.value)
        word_ids = map(
            block.vocabulary.get,
            text.translate(_NORMALIZATION_TABLE).split(),
            repeat(_UNKNOWN_WORD),
        )
        words = np.fromiter(
            chain([_UNKNOWN_WORD], word_ids, [_UNKNOWN_WORD]), dtype=np.int32
        )
        spans, matched_items = [], set()
        for threshold in block.fingerprints:
            for text_positions, block_positions in _join_fingerprints(
                words, block, threshold
            ):
                starts, ends, item_indices = _extend_matches(
                    words,
                    block,
                    text_positions,
                    block_positions,
                    _ngram_size(threshold),
                    window,
                )
                spans += merge_spans(zip((starts - 1).tolist(), (ends - 1).tolist()))
                matched_items.update(item_indices.tolist())
        return (
            len(words) - 2,
            merge_spans(spans),
            sorted({block.item_ids[index] for index in matched_items}),
        )

    return apply_text_udf(find_overlap, text_or_empty(), _OVERLAP_SCHEMA)


def _join_fingerprints(
    words: np.ndarray, block: _BenchmarkBlock, threshold: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text and block positions of matching fingerprints in bounded batches."""
    block_hashes, block_positions = block.fingerprints[threshold]
    hashes, min_positions = _winnow(words, threshold)
    positions = min_positions[run_starts(min_positions)]
    lower_bounds = block_hashes.searchsorted(hashes[positions])
    is_match = block_hashes.take(lower_bounds, mode="clip") == hashes[positions]
    if not is_match.any():
        return
    positions = positions[is_match]
    lower_bounds = lower_bounds[is_match]
    counts = block_hashes.searchsorted(hashes[positions], side="right") - lower_bounds
    for batch in np.split(
        np.arange(len(counts)), run_starts(np.cumsum(counts) // _HIT_BATCH_SIZE)[1:]
    ):
        hit_indices, fingerprint_indices = expand_ranges(
            lower_bounds[batch], counts[batch]
        )
        yield positions[batch][hit_indices], block_positions[fingerprint_indices]


def _extend_matches(
    words: np.ndarray,
    block: _BenchmarkBlock,
    text_positions: np.ndarray,
    block_positions: np.ndarray,
    ngram_size: int,
    window: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend matches in both directions and return the start, end and item index of those meeting the minimum length.

    Longer spans are returned as chains of overlapping matches.
    """

    def count_matching_words(offsets: np.ndarray) -> np.ndarray:
        text_words = words.take(text_positions[:, None] + offsets, mode="clip")
        block_words = block.words.take(block_positions[:, None] + offsets, mode="clip")
        return np.logical_and.accumulate(text_words == block_words, axis=1).sum(axis=1)

    starts = text_positions - count_matching_words(-1 - np.arange(window - ngram_size))
    ends = text_positions + count_matching_words(np.arange(window))
    item_indices = block.starts.searchsorted(block_positions, side="right") - 1
    meets_min_length = ends - starts >= block.needed[item_indices]
    return (
        starts[meets_min_length],
        ends[meets_min_length],
        item_indices[meets_min_length],
    )
