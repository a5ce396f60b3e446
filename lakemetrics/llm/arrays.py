"""Arrow and NumPy helpers for functions that run on executors.

A ragged array is represented by flat ``values`` and ``offsets``: segment i is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

# Bytes of text a task processes at a time. Intermediate arrays use tens of bytes per input byte.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a ragged integer or boolean array. Segments may be empty."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to flat values and offsets."""
    sizes = np.asarray(pc.list_value_length(lists).fill_null(0))
    return np.asarray(pc.list_flatten(lists)), sizes_to_offsets(sizes)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary array without copying the values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a ragged array of UTF-8 bytes, treating nulls as empty strings."""
    binary_texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_texts) + 1, binary_texts.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_texts(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into segments between bytes i and i + 1 wherever ``split_mask[i]`` is true.

    Returns the segment offsets into the bytes and the text offsets into the segments.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return segment_offsets, np.searchsorted(segment_offsets, offsets)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Chunk consecutive items. A chunk may exceed ``target_size`` by less than its last item."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // target_size
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(sizes)]))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of about ``SLICE_BYTES`` each, without splitting any text."""
    return chunk_by_size(np.asarray(pc.binary_length(texts).fill_null(0)), SLICE_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow batches that each contain about ``SLICE_BYTES`` of ``text``."""

    def apply_to_slices(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield from func(batch[row_slice])
        # Python workers are reused, and the next task may need this memory for another allocator.
        pa.default_memory_pool().release_unused()

    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_to_slices, schema)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a vectorized function to slices of a text column as an Arrow UDF."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    _configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_to_slices, return_type)(text)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to ``SLICE_BYTES`` unless it is already configured.

    A default text batch is tens of megabytes, and the JVM and Python each keep several buffers
    of that size.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
