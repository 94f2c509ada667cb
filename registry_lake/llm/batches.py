"""Helpers for vectorised text processing on executors, in chunks of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Task memory scales with this size, or with the longest text if larger, as texts are never split.
CHUNK_BYTES = 4 << 20


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def chunks(
    arrays: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split string or binary arrays evenly into chunks of up to ``chunk_bytes`` plus one value."""
    for array in arrays:
        end_offsets = np.cumsum(pc.binary_length(array).to_numpy() + 1, dtype=np.int64)
        if len(end_offsets):
            num_chunks = -(-end_offsets[-1] // chunk_bytes)
            chunk_ids = (end_offsets - 1) * num_chunks // end_offsets[-1]
            boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(array)]
            yield from (
                array[start:end] for start, end in zip(boundaries, boundaries[1:])
            )


def iter_task_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield :func:`chunks` of a task's entire input, then release unused Arrow memory."""
    yield from chunks(batches)
    pa.default_memory_pool().release_unused()


def map_chunks(
    values: Column, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``function`` to chunks of a non-null column. It must return one result per value."""

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(function, iter_task_chunks(batches))

    return apply(values)


def cache_per_worker(spark: SparkSession, function: Callable) -> Callable:
    """Broadcast a function so each Python worker loads it once and keeps its state across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(function),)

    broadcast_function = spark.sparkContext.broadcast(CloudpickleWrapper())
    return lambda *args: broadcast_function.value(*args)


def to_struct_array(**fields: Iterable) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of ``items`` between consecutive offsets."""
    byte_offsets = (offsets * items.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(items)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sum_rows(
    table: np.ndarray, row_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``table`` for each segment of ``row_indices`` delimited by ``offsets``."""
    totals = np.zeros((len(offsets) - 1, *table.shape[1:]), table.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(
        table.take(row_indices, axis=0), offsets[non_empty]
    )
    return totals


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, so expensive work runs once per distinct word.

    Text ``i`` consists of ``distinct[j]`` for each ``j`` in ``index[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> "Words":
        """Encode one list of words per text, dropping empty words."""
        words = word_lists.flatten()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        is_empty = pc.binary_length(words).to_numpy() == 0
        if is_empty.any():
            words = words.filter(~is_empty)
            offsets -= np.flatnonzero(is_empty).searchsorted(offsets)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        return cls.of(pc.ascii_split_whitespace(texts))

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text's words, given one scalar or vector per distinct word."""
        return sum_rows(values, self.index, self.bounds)

    def join(self, values: pa.Array) -> pa.Array:
        """Concatenate the values for each text's words, given one byte string per distinct word."""
        data, offsets = flatten_bytes(values.take(self.index))
        return to_binary_array(data, offsets[self.bounds])
