"""Utilities for converting between Arrow batches and NumPy arrays in size-bounded chunks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stayrank.session import ship_package

SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_text_tasks(spark: SparkSession) -> None:
    """Ship the package to executors and cap Arrow batches at 12 MB, unless the session already sets a limit.

    Several copies of each batch are held outside the executor heap, and text data fills Spark's 64 MB default.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 12_000_000)


def sanitize_text(column: str | Column) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    text_col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text_col.cast("string")), F.lit(""))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    if not len(keys[0]):
        return np.zeros(1, np.int64)
    key_changed = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(keys[0])]])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds ``max_size`` by at most one row."""
    bounds = find_run_boundaries(lengths_to_offsets(sizes)[:-1] // max_size).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` bytes without splitting any text."""
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes):
        yield row_slice
        # Arrow's allocator would otherwise retain temporary buffers, which can be ten times the slice size.
        pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` bytes in its ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], target_bytes):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by integer ``keys`` so that no group spans batches. Yields ``(batch, group slices)``."""

    def find_group_bounds(batch):
        return find_run_boundaries(*(batch[key].to_numpy() for key in keys)).tolist()

    def concat_and_group(parts):
        bounds = find_group_bounds(batch := pa.concat_batches(parts))
        return batch, list(map(slice, bounds[:-1], bounds[1:]))

    pending = []
    for batch in filter(len, batches):
        if last_group_start := find_group_bounds(batch)[-2]:
            yield concat_and_group([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield concat_and_group(pending)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets; the inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
