"""Utilities for passing Arrow batches to task functions in slices of bounded size."""

import pickle
import re
from collections.abc import Callable, Iterable, Iterator, Sized
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 8 << 20
SLICE_BYTES = 1 << 20
CHUNK_CHARACTERS = 1 << 18

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size() -> None:
    """Limit Arrow batches sent to Python to `BATCH_BYTES`, unless the session sets its own limit.

    The JVM and the Python worker each hold several copies of a batch, all of them off-heap.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 byte sequences."""
    return make_valid_utf8(coalesce(text, lit("")))


def _run_boundaries(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and stop indices of each run of equal keys."""
    change_indices = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return pairwise([0, *change_indices.tolist(), len(keys)] if len(keys) else [])


def slice_by_bytes(
    texts: pa.Array, size: int = SLICE_BYTES, overhead: int = 0
) -> Iterator[pa.Array]:
    """Yield slices of whole texts of about `size` bytes, counting `overhead` extra bytes per text."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + overhead)
    return (
        texts[start:stop] for start, stop in _run_boundaries(cumulative_bytes // size)
    )


def map_slices(
    text: Column | str, return_type: str, func: Callable[[pa.Array], pa.Array]
) -> Column:
    """Apply `func` to about 1 MB of whole texts at a time, treating nulls as empty strings."""

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, slice_by_bytes(texts))
            pa.default_memory_pool().release_unused()

    limit_arrow_batch_size()
    return process_batches(sanitize_text(text))


def map_texts(
    text: Column | str, return_type: str, func: Callable[[str], object]
) -> Column:
    """Like `map_slices`, but apply `func` to each text, for work that cannot be vectorized."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return map_slices(
        text,
        return_type,
        lambda texts: pa.array(map(func, texts.to_pylist()), arrow_type),
    )


def to_python_strings(values: pa.Array) -> list[str]:
    """Return the same result as `to_pylist`, about ten times faster for short strings."""
    return values.to_numpy(zero_copy_only=False).tolist()


def offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's offsets and a zero-copy view of its data buffer."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return offsets, np.frombuffer(data_buffer or b"", np.uint8)[: offsets[-1]]


def strings_from_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_into_chunks(
    text: str, boundary: re.Pattern, size: int = CHUNK_CHARACTERS
) -> Iterator[str]:
    """Split a long text into chunks. Every chunk but the last ends with a match of `boundary`."""
    start = 0
    while match := boundary.search(text, start + size):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Stream groups from batches sorted by an integer `key`, without buffering a whole group."""
    slices = (
        batch[start:stop]
        for batch in batches
        for start, stop in _run_boundaries(batch[key].to_numpy())
    )
    return groupby(slices, lambda batch_slice: batch_slice[key][0].as_py())


class BoundedCache(dict):
    """A memoization cache for `compute`, limited to approximately `max_bytes`.

    When full, it evicts the newest quarter of its contents, since frequent words tend to be
    cached first.
    """

    def __init__(self, compute: Callable, max_bytes: int = 48 << 20):
        super().__init__()
        self._compute = compute
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, key: Sized):
        if self._bytes > self._max_bytes:
            while self._bytes > 0.75 * self._max_bytes:
                self._bytes -= self._entry_bytes(self.popitem()[0])
        value = self[key] = self._compute(key)
        self._bytes += self._entry_bytes(key)
        return value

    @staticmethod
    def _entry_bytes(key: Sized) -> int:
        return 150 + 6 * len(key)


class _PickleByValue:
    """Unpickles as the value it wraps, even where that value's class cannot be imported."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(model: object) -> Broadcast:
    """Broadcast a bounded-size model, loaded once per worker process so its caches outlive a task."""
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(model))
