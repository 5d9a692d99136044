"""Helpers for running vectorized code in Spark tasks with bounded memory and caching state on Python workers."""

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from modelyard.llm.ragged import Ragged, mixed, sizes_to_offsets
from modelyard.session import clone_session

T = TypeVar("T")

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SLICE_SIZE = 2**21
MEMO_SLOT_BITS = 21
MAX_CACHE_KEY_BYTES = 24
MAX_MEMO_NUMBERS = 10_000_000
INVALID_UTF8_BYTE = 0xFF


def get_text_session(spark: SparkSession) -> SparkSession:
    """Return a clone of ``spark`` with Arrow batches capped at a few megabytes, or ``spark`` if it already has a cap.

    Spark's default suits short rows. With documents it costs each task several hundred megabytes of off-heap memory.
    """
    has_limit = spark.conf.get(ARROW_BATCH_BYTES, None) is not None
    return (
        spark
        if has_limit
        else clone_session(spark, {ARROW_BATCH_BYTES: str(2 * SLICE_SIZE)})
    )


def to_text_session(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to the session from ``get_text_session``, leaving its original session unchanged."""
    session = get_text_session(df.sparkSession)
    view_name = f"handed_over_{uuid.uuid4().hex}"
    if session is df.sparkSession:
        return df
    # Add a no-op filter, because dropping a view of ``df`` itself would also uncache it.
    df.where(lit(True)).createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def bounded_slices(sizes: np.ndarray, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding each slice's last row, is less than ``limit``."""
    boundaries = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def column_slices(column: pa.Array) -> Iterator[slice]:
    """Split a string or list column into slices small enough for operations that need many times their input size."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return bounded_slices(length_fn(column).fill_null(0).to_numpy())


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch according to the ``column_slices`` of the given column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in column_slices(batch[column])
    )


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on bounded slices, sized by its first argument."""

    def evaluate(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*[column[row_slice] for column in columns])
                for row_slice in column_slices(columns[0])
            ]
        )

    # The UDF is deterministic, but this flag stops the optimizer from duplicating the call wherever its result is used.
    return arrow_udf(evaluate, return_type).asNondeterministic()


class WorkerSingleton(Generic[T]):
    """An object that each Python worker builds once from broadcast arguments and reuses for all tasks of a stage."""

    def __init__(self, spark: SparkSession, build: Callable[..., T], *arguments: Any):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class StringCache:
    """Caches the row of integers that ``compute`` returns for each short string, since most words in a corpus recur.

    The cache is direct-mapped: a string's hash selects a slot in a fixed-size table, evicting any existing entry.
    Lookups compare the full string, so memory stays bounded and hash collisions never affect results.
    """

    def __init__(self, compute: Callable[[list[str]], Ragged]):
        self._compute = compute
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros((2**MEMO_SLOT_BITS, MAX_CACHE_KEY_BYTES // 8), np.uint64)
        self._row_in_slot, self._rows = np.full(
            2**MEMO_SLOT_BITS, -1, np.int32
        ), Ragged.of_lists([])

    def __call__(self, strings: pa.Array) -> Ragged:
        """Return one row per string, calling ``compute`` only for cache misses."""
        if len(self._rows) + len(self._rows.values) > MAX_MEMO_NUMBERS:
            self._forget()
        encoded = strings.dictionary_encode()
        prefixes = Ragged.of_texts(
            pc.binary_slice(
                encoded.dictionary.cast(pa.binary()), 0, MAX_CACHE_KEY_BYTES
            )
        )
        keys = prefixes.padded(MAX_CACHE_KEY_BYTES, INVALID_UTF8_BYTE).view(np.uint64)
        slots = (mixed(keys.T) >> 64 - MEMO_SLOT_BITS).astype(np.int64)
        row_indices = self._row_in_slot[slots]

        misses = np.flatnonzero(
            (row_indices < 0) | (self._keys.take(slots, axis=0) != keys).any(axis=1)
        )
        if len(misses):
            row_indices[misses] = np.arange(len(misses)) + len(self._rows)
            self._rows = self._rows.followed_by(
                self._compute(encoded.dictionary.take(misses).to_numpy(False).tolist())
            )
            cacheable = misses[prefixes.sizes[misses] < MAX_CACHE_KEY_BYTES]
            self._row_in_slot[slots[cacheable]] = row_indices[cacheable]
            inserted = cacheable[
                self._row_in_slot[slots[cacheable]] == row_indices[cacheable]
            ]
            self._keys[slots[inserted]] = keys[inserted]
        return self._rows.take(row_indices).take(encoded.indices.to_numpy())
