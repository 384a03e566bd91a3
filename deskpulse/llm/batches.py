"""Helpers for resizing Arrow batches so that a task's memory usage is independent of its partition size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
SLICE_BYTES = 2**20
SLICE_ELEMENTS = 2**20
GROUP_ROWS = 2**17


def limit_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is already configured. This does not affect results.

    Spark's default limit is 64 MB, and the JVM and each worker hold several copies of a batch. The setting is read at
    execution time, so it must remain set after the function that builds the plan returns.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous slices whose ``sizes`` sum to at most ``max_size``. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            int(
                np.searchsorted(
                    end_offsets,
                    end_offsets[start] - sizes[start] + max_size,
                    side="right",
                )
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    columns: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[list]:
    """Yield string or binary values in lists of about ``max_bytes`` bytes. The columns must not contain nulls."""
    for column in columns:
        for row_slice in slice_by_size(pc.binary_length(column).to_numpy(), max_bytes):
            yield column[row_slice].to_pylist()
        pa.default_memory_pool().release_unused()


def iter_list_slices(lists: pa.ListArray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices of about ``SLICE_ELEMENTS`` elements with their list offsets. Null lists count as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    for row_slice in slice_by_size(lengths, SLICE_ELEMENTS):
        yield row_slice, lengths_to_offsets(lengths[row_slice])
    pa.default_memory_pool().release_unused()


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch],
    find_group_starts: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no contiguous group is split, yielding each batch with its group start indices."""
    buffer = []
    buffered_rows = 0
    flush_threshold = GROUP_ROWS
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= flush_threshold:
            combined = pa.concat_batches(buffer)
            group_starts = find_group_starts(combined)
            if len(group_starts) > 1:
                yield combined.slice(0, group_starts[-1]), group_starts[:-1]
            buffer = [combined.slice(group_starts[-1])]
            buffered_rows = buffered_rows - group_starts[-1]
            flush_threshold = max(GROUP_ROWS, 2 * buffered_rows)
    if buffered_rows:
        combined = pa.concat_batches(buffer)
        yield combined, find_group_starts(combined)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> list[bytes]:
    """Concatenate the binary ``values`` between each pair of consecutive ``offsets``."""
    groups = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
    return pc.binary_join(groups, pa.scalar(b"", values.type)).to_pylist()
