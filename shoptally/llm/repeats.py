"""Exact substring deduplication using run-length Burrows-Wheeler indexes.

The corpus is too large for one index, so it is partitioned such that equal substrings land in the same small index:

1. Each minimum-length window is anchored at its minimizer, the substring with the smallest hash. Equal windows have
   equal anchors. Consecutive windows with the same anchor form a segment.
2. Anchors are counted across the corpus. A segment whose anchor occurs once has no repeats and is never extracted.
3. The remaining segments are shuffled by anchor. Each task indexes one block of anchors at a time, streams the
   matching statistics, and emits the long matches. Identical segments are indexed once and match each other in full.
4. Segments of a hot anchor (one too frequent for a single block) are processed recursively as separate texts. Each
   level uses longer, more selective anchors, until a segment is a single window.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.llm.corpus import text_or_empty
from shoptally.llm.run_index import RunIndex
from shoptally.llm.shuffles import salted_join, materialize
from shoptally.llm.tasks import (
    SPANS_SCHEMA,
    Batches,
    expand_ranges,
    ngram_hashes,
    merge_spans_column,
    run_starts,
    iter_span_lists,
    rebatch_by_key,
    sliding_window_argmin,
)

HOT_ANCHOR_THRESHOLD = 1024

_WINDOW_BATCH_SIZE = 32_768
_TEXT_BATCH_SIZE = 512
_SEGMENT_BATCH_SIZE = 16_384
_SEGMENTS_PER_INDEX = 1024

_ANCHOR_SCHEMA = (
    "key binary, copies bigint, start bigint, end bigint, anchor bigint, recurs boolean"
)
_SEGMENT_SCHEMA = "key binary, copies bigint, start bigint, anchor bigint, crowded boolean, data binary"
_MATCH_SCHEMA = "key binary, copies bigint, start bigint, end bigint"


def remove_repeats(
    docs: DataFrame, min_length: int = 200, crowded_anchor: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``min_length``-byte substring that occurs elsewhere in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of the UTF-8 text, the maximal ``removed`` spans with
    exclusive ends, and the ``kept`` bytes, which may split a multibyte character. Other input columns are ignored.

    All occurrences are removed, including the first, so no tie-breaking is needed. Occurrences may overlap or be in the
    same text, but never cross text boundaries. Null texts are treated as empty, long texts are processed in chunks,
    and ids may be null. Duplicate rows count as repeats of each other. Empty input returns an empty result.
    ``crowded_anchor`` is the segment count above which an anchor is hot; it only affects the execution plan.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    # Texts too short to contain a repeat get a null key, so their duplicates need not be shuffled to one partition.
    key = F.when(F.length("data") >= min_length, _content_key())
    keyed_docs = docs.select(
        "doc_id", text_or_empty().cast("binary").alias("data")
    ).withColumn("key", key)
    anchor_lengths = sorted(
        {max(min_length * percent // 100, 1) for percent in (16, 80, 100)}
    )
    texts = keyed_docs.filter(F.length("data") >= min_length).select(
        "key", "data", F.lit(1).cast("bigint").alias("copies")
    )
    repeated_spans = _find_repeated_spans(
        texts, min_length, anchor_lengths, crowded_anchor
    )
    docs_with_spans = salted_join(
        keyed_docs, repeated_spans, "key", "copies", F.col("doc_id"), "left"
    )
    removed_spans = F.coalesce("spans", F.array().cast(SPANS_SCHEMA))
    remaining_bytes = F.arrow_udf(_remove_spans, "binary")("data", removed_spans)
    return docs_with_spans.select(
        "doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        removed_spans.alias("removed"),
        remaining_bytes.alias("kept"),
    )


def _content_key() -> Column:
    return F.unhex(F.substring(F.sha2("data", 256), 1, 32))


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    return texts.groupBy("key").agg(
        F.first("data").alias("data"), F.sum("copies").alias("copies")
    )


def _find_repeated_spans(
    texts: DataFrame,
    min_length: int,
    anchor_lengths: Sequence[int],
    crowded_anchor: int,
) -> DataFrame:
    """Return ``key``, ``copies`` and ``spans`` for each distinct text that contains a repeat."""
    if not anchor_lengths:
        window = F.array(F.struct(F.lit(0), F.lit(min_length))).cast(SPANS_SCHEMA)
        return texts.filter("copies > 1").select("key", "copies", window.alias("spans"))

    anchors = materialize(
        texts.mapInArrow(
            _make_anchor_finder(min_length, anchor_lengths[0]), _ANCHOR_SCHEMA
        ),
        "anchors",
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        F.count("*").alias("segments"),
        F.bool_or(F.col("recurs") | (F.col("copies") > 1)).alias("recurs"),
    )
    shared_anchors = materialize(
        anchor_counts.filter("segments > 1 OR recurs").drop("recurs"), "shared-anchors"
    )
    locations = anchors.select("key", "start", "end", "anchor")
    candidates = salted_join(
        locations,
        shared_anchors,
        "anchor",
        "segments",
        F.struct("key", "start"),
        "inner",
    )
    location = F.struct(
        "start", "end", "anchor", (F.col("segments") > crowded_anchor).alias("crowded")
    )
    locations_by_text = candidates.groupBy("key").agg(
        F.collect_set(location).alias("places")
    )
    segments = materialize(
        _deduplicate_texts(texts)
        .join(locations_by_text, "key")
        .mapInArrow(_extract_segments, _SEGMENT_SCHEMA),
        "segments",
    )

    partitioned_segments = (
        segments.filter("NOT crowded")
        .drop("crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    matches = partitioned_segments.mapInArrow(
        _make_match_finder(min_length), _MATCH_SCHEMA
    )
    if not shared_anchors.filter(F.col("segments") > crowded_anchor).isEmpty():
        hot_segments = segments.filter("crowded").withColumns(
            {"parent": F.col("key"), "key": _content_key()}
        )
        segment_spans = _find_repeated_spans(
            materialize(_deduplicate_texts(hot_segments), "pieces"),
            min_length,
            anchor_lengths[1:],
            crowded_anchor,
        )
        matches = matches.unionByName(
            _map_spans_to_parents(hot_segments, segment_spans)
        )

    spans = matches.groupBy("key", "copies").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return materialize(
        spans.withColumn("spans", merge_spans_column(F.col("spans"))), "repeats"
    )


def _map_spans_to_parents(segments: DataFrame, segment_spans: DataFrame) -> DataFrame:
    """Convert segment-relative spans to offsets in the parent texts."""
    locations = segments.select("key", "parent", "copies", "start")
    spans_with_counts = segment_spans.withColumnRenamed("copies", "occurrences")
    joined = salted_join(
        locations,
        spans_with_counts,
        "key",
        "occurrences",
        F.struct("parent", "start"),
        "inner",
    )
    return joined.withColumn("span", F.explode("spans")).select(
        F.col("parent").alias("key"),
        "copies",
        (F.col("start") + F.col("span.start")).alias("start"),
        (F.col("start") + F.col("span.end")).alias("end"),
    )


def _iter_segments(
    data: bytes, min_length: int, anchor_length: int
) -> Iterator[np.ndarray]:
    """Yield arrays with one column per segment: start, end, anchor, and whether the anchor recurs in the segment."""
    ngrams_per_window = min_length - anchor_length + 1
    symbols = np.frombuffer(data, dtype=np.uint8)
    for offset in range(0, len(data) - min_length + 1, _WINDOW_BATCH_SIZE):
        hashes = ngram_hashes(
            symbols[offset : offset + _WINDOW_BATCH_SIZE + min_length - 1],
            anchor_length,
        )
        anchor_positions = sliding_window_argmin(hashes, ngrams_per_window)
        anchors = hashes.view(np.int64)[anchor_positions]
        first = run_starts(anchors)
        window_counts = np.append(first[1:], len(anchor_positions)) - first
        if window_counts.max() > ngrams_per_window:
            # Periodic text can keep the same anchor indefinitely, so split long runs to bound the segment size.
            run, chunk = expand_ranges(
                np.zeros_like(first), -(-window_counts // ngrams_per_window)
            )
            first = first[run] + chunk * ngrams_per_window
            window_counts = np.minimum(
                window_counts[run] - chunk * ngrams_per_window, ngrams_per_window
            )
        last = first + window_counts - 1
        yield np.array(
            [
                offset + first,
                offset + last + min_length,
                anchors[first],
                anchor_positions[first] != anchor_positions[last],
            ]
        )


def _slice_batches(batches: Batches) -> Batches:
    return (
        batch.slice(offset, _TEXT_BATCH_SIZE)
        for batch in batches
        for offset in range(0, len(batch), _TEXT_BATCH_SIZE)
    )


def _make_anchor_finder(
    min_length: int, anchor_length: int
) -> Callable[[Batches], Batches]:
    def find_anchors(batches: Batches) -> Batches:
        for texts in _slice_batches(batches):
            row_indices, segment_arrays = [], []
            for row, data in enumerate(texts["data"]):
                for segments in _iter_segments(data.as_py(), min_length, anchor_length):
                    row_indices.append(row)
                    segment_arrays.append(segments)
            if segment_arrays:
                source_rows = texts.select(["key", "copies"]).take(
                    np.repeat(
                        row_indices, [segments.shape[1] for segments in segment_arrays]
                    )
                )
                start, end, anchor, recurs = np.concatenate(segment_arrays, axis=1)
                names = ["key", "copies", "start", "end", "anchor", "recurs"]
                yield pa.record_batch(
                    [*source_rows.columns, start, end, anchor, recurs.astype(bool)],
                    names=names,
                )

    return find_anchors


def _extract_segments(batches: Batches) -> Batches:
    for texts in _slice_batches(batches):
        data, locations = texts["data"].to_pylist(), texts["places"].flatten()
        all_row_indices = np.repeat(
            np.arange(len(texts)), texts["places"].value_lengths()
        )
        for offset in range(0, len(locations), _SEGMENT_BATCH_SIZE):
            row_indices = all_row_indices[offset : offset + _SEGMENT_BATCH_SIZE]
            start, end, anchor, is_hot = locations.slice(
                offset, _SEGMENT_BATCH_SIZE
            ).flatten()
            bounds = zip(
                row_indices.tolist(), start.to_numpy().tolist(), end.to_numpy().tolist()
            )
            segment_data = pa.array(
                [data[row][low:high] for row, low, high in bounds], pa.binary()
            )
            columns = [
                *texts.select(["key", "copies"]).take(row_indices).columns,
                start,
                anchor,
                is_hot,
                segment_data,
            ]
            yield pa.record_batch(
                columns, names=["key", "copies", "start", "anchor", "crowded", "data"]
            )


def _make_match_finder(min_length: int) -> Callable[[Batches], Batches]:
    def find_matches(batches: Batches) -> Batches:
        for block in rebatch_by_key(batches, "anchor", _SEGMENTS_PER_INDEX):
            segments, segment_counts = block["data"].to_pylist(), Counter()
            for segment, count in zip(segments, block["copies"].to_numpy().tolist()):
                segment_counts[segment] += count
            anchor_by_segment = dict(zip(segments, block["anchor"].to_numpy().tolist()))
            distinct_per_anchor = Counter(anchor_by_segment.values())
            # Skip indexing duplicates whose anchor has no other segment: they match each other in full and nothing else.
            segments_to_index = [
                segment
                for segment, count in segment_counts.items()
                if count == 1 or distinct_per_anchor[anchor_by_segment[segment]] > 1
            ]
            spans = (
                _find_maximal_matches(segments_to_index, min_length)
                if segments_to_index
                else {}
            )
            spans |= {
                segment: [(0, len(segment))]
                for segment, count in segment_counts.items()
                if count > 1
            }
            matches = [
                (row, *span)
                for row, segment in enumerate(segments)
                for span in spans[segment]
            ]
            if matches:
                row_indices, start, end = np.array(matches).T
                (source_rows,) = (
                    block.select(["key", "copies", "start"])
                    .take(row_indices)
                    .combine_chunks()
                    .to_batches()
                )
                offset = source_rows["start"].to_numpy()
                columns = [
                    source_rows["key"],
                    source_rows["copies"],
                    offset + start,
                    offset + end,
                ]
                yield pa.record_batch(columns, names=["key", "copies", "start", "end"])

    return find_matches


def _find_maximal_matches(
    segments: list[bytes], min_length: int
) -> dict[bytes, list[tuple[int, int]]]:
    """Return each segment's matches of at least ``min_length`` bytes that are not contained in a longer match."""
    index = RunIndex(segments)
    match_lengths = index.matching_statistics()
    starts = np.flatnonzero(
        (match_lengths >= min_length) & (match_lengths >= np.roll(match_lengths, 1))
    )
    segment_ids = index.starts.searchsorted(starts, side="right") - 1
    spans = {segment: [] for segment in segments}
    for segment_id, start, length in np.column_stack(
        [segment_ids, starts - index.starts[segment_ids], match_lengths[starts]]
    ).tolist():
        spans[segments[segment_id]].append((start, start + length))
    return spans


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def get_remaining_bytes(
        data: bytes, removed_spans: Iterator[tuple[int, int]]
    ) -> bytes:
        bounds = [0, *(bound for span in removed_spans for bound in span), len(data)]
        return b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    return pa.array(
        [
            get_remaining_bytes(data.as_py(), text_spans)
            for data, text_spans in zip(texts, iter_span_lists(spans))
        ],
        pa.binary(),
    )
