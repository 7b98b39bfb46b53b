"""Shared helpers for the operators' Python tasks: Arrow UDFs and batching, rolling hashes and spans."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Batches = Iterator[pa.RecordBatch]

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def apply_text_udf(
    function: Callable[[bytes], Any], text: Column, return_type: str
) -> Column:
    """Apply ``function`` to the UTF-8 bytes of each text. Only that column is sent to Python, in Arrow batches."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py()) for value in texts], arrow_type)

    # Mark the UDF nondeterministic so that Spark doesn't duplicate the call in every filter on its result.
    return F.arrow_udf(apply_to_batch, spark_type).asNondeterministic()(
        text.cast("binary")
    )


def rebatch_by_key(batches: Batches, key: str, target_rows: int) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` into tables of about ``target_rows`` rows, without splitting any group."""
    buffer = []
    for batch in batches:
        for offset in range(0, len(batch), target_rows):
            chunk = batch.slice(offset, target_rows)
            keys = chunk[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (buffer and buffer[-1][key][-1] != chunk[key][0]):
                yield pa.Table.from_batches([*buffer, chunk.slice(0, last_group_start)])
                buffer = []
            buffer.append(chunk.slice(last_group_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in log(width) passes by doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def ngram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash for each n-gram of ``length`` symbols."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left >> np.uint64(29)
        mixed ^= left
        mixed *= _HASH_MULTIPLIER
        mixed += right
        return mixed

    return _reduce_sliding_windows(
        symbols.astype(np.uint64) * _HASH_MULTIPLIER, length, combine_hashes
    )


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    packed = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    return (
        _reduce_sliding_windows(packed, width, np.minimum) & _LOW_32_BITS_MASK
    ).view(np.int64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two parallel arrays: each element's range index and its value."""
    range_ids = np.repeat(np.arange(len(starts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(counts) + counts)[range_ids],
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order. Ends are exclusive."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def iter_span_lists(spans: pa.Array) -> Iterator[Iterator[tuple[int, int]]]:
    """Yield an iterator of ``(start, end)`` tuples for each row of an Arrow column of type ``SPANS_SCHEMA``."""
    starts, ends = (column.to_numpy() for column in spans.flatten().flatten())
    offsets = np.append(0, np.cumsum(spans.value_lengths())).tolist()
    return (
        zip(starts[low:high].tolist(), ends[low:high].tolist())
        for low, high in zip(offsets, offsets[1:])
    )


def merge_spans_column(spans: Column) -> Column:
    """Apply ``merge_spans`` to a column of type ``SPANS_SCHEMA``, which must not contain nulls."""

    def merge_batch(span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [merge_spans(row_spans) for row_spans in iter_span_lists(span_lists)],
            arrow_type,
        )

    arrow_type = to_arrow_type(DataType.fromDDL(SPANS_SCHEMA))
    return F.arrow_udf(merge_batch, SPANS_SCHEMA)(spans)
