"""Block-wise numeric operations on DataFrames: Spark partitions and aggregates, and NumPy computes within each task."""

import ctypes
import gc
import math
import pickle
import sys
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelyard.functions.columns import DEFAULT_SEED, seeded_hash
from modelyard.sources.small import arrow_schema

T = TypeVar("T")
Block = dict[str, np.ndarray]
# Takes one array per input column of a block and returns one per output column.
ComputeFunction = Callable[..., Sequence[np.ndarray]]
# A training coroutine: yields a function to run on every block, receives the summed results, and returns a model.
Trainer = Generator[Callable[[Block], Any], Any, T]

MERGE_FAN_IN = 32
MIN_CELLS_PER_TASK = 250_000
MAX_CELLS_PER_TASK = 16_000_000
SMALL_TABLE_TASKS = 8
ROWS_PER_BLOCK = 10_000
BLOCKS_PER_STACK = 16
MAX_COLLECTED_OBJECTS = 15_000
# Spark puts thousands of rows in one Arrow batch, so each block is serialized as many rows of this size, not as one.
BYTES_PER_CHUNK = 1024


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a 1-D array, or a column of equal-length lists to a 2-D array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    widths = np.diff(column.offsets.to_numpy())
    if column.null_count or (widths != widths[:1]).any():
        raise ValueError("shapes do not fit: vectors are missing or differ in length")
    return (
        column.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(column), widths[0] if len(column) else 0)
    )


def to_arrow(values: np.ndarray, data_type: pa.DataType) -> pa.Array:
    """Convert a 1-D array to an Arrow column (NaN becomes null), or a 2-D array to a list column."""
    if values.ndim == 1:
        return pa.array(values, data_type, from_pandas=True)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.array(values.ravel(), data_type.value_type), data_type
    )


def to_table(schema: pa.Schema, *columns: np.ndarray) -> pa.Table:
    """Build an Arrow table from one 1-D or 2-D array per column."""
    arrays = [
        to_arrow(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.table(arrays, schema=schema)


def map_blocks(
    df: DataFrame,
    keep_cols: Sequence[str],
    input_cols: Sequence[str],
    compute: ComputeFunction,
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to ``input_cols`` block by block, returning ``keep_cols`` plus the columns in ``schema``."""
    return map_blocks_with_setup(df, keep_cols, input_cols, lambda: compute, schema)


def map_blocks_with_setup(
    df: DataFrame,
    keep_cols: Sequence[str],
    input_cols: Sequence[str],
    setup: Callable[[], ComputeFunction],
    schema: str,
) -> DataFrame:
    """Like ``map_blocks``, but call ``setup`` once per task to build the compute function, e.g. to load a model."""
    result_schema = arrow_schema(schema)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in batches:
            compute = compute or setup()
            results = compute(*[to_numpy(batch[name]) for name in input_cols])
            arrays = [
                to_arrow(values, field.type)
                for values, field in zip(results, result_schema, strict=True)
            ]
            yield pa.record_batch(
                [*batch.select(keep_cols).columns, *arrays],
                names=[*keep_cols, *result_schema.names],
            )

    fields = [df.schema[name] for name in keep_cols] + StructType.fromDDL(schema).fields
    return df.select(*dict.fromkeys([*keep_cols, *input_cols])).mapInArrow(
        transform, StructType(fields)
    )


def add(left: Any, right: Any) -> Any:
    """Add numbers or arrays, recursing into tuples and lists of the same structure."""
    if isinstance(left, (tuple, list)):
        return [add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


def merged(items: Iterable[T], merge: Callable[[T, T], T]) -> list[T]:
    """Reduce the items with ``merge`` to a single-element list, or an empty list if there are no items."""
    items = iter(items)
    return [reduce(merge, items, first) for first in items]


def freeze_worker_gc() -> None:
    """Exclude the modules a Python worker has loaded from garbage collection.

    Spark runs a full collection after every task, and traversing NumPy and pandas takes as long as a short data pass.
    """
    if len(gc.get_objects()) > MAX_COLLECTED_OBJECTS:
        gc.collect()
        gc.freeze()


def return_free_memory() -> None:
    """Release freed memory to the OS, since the Python worker would otherwise retain it for later tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def summaries(summarize: Callable[[Block], T], blocks: Iterable[Block]) -> Iterator[T]:
    """Apply ``summarize`` to each block in a partition."""
    freeze_worker_gc()
    return map(summarize, blocks)


def _checksum(block: Block) -> int:
    columns = (
        repr(values.tolist()).encode() if values.dtype == object else values.ravel()
        for values in block.values()
    )
    return reduce(lambda checksum, data: zlib.crc32(data, checksum), columns, 0)


def tree_merge(partials: RDD, merge: Callable[[T, T], T]) -> T | None:
    depth = max(
        1, math.ceil(math.log(max(partials.getNumPartitions(), 1), MERGE_FAN_IN))
    )
    result = partials.treeAggregate(
        [],
        lambda acc, item: merged([*acc, item], merge),
        lambda a, b: merged(a + b, merge),
        depth,
    )
    return result[0] if result else None


def _merge_task_items(
    merge: Callable[[T, T], T], task: int, items: Iterable[T]
) -> list[tuple[int, T]]:
    return [(task, item) for item in merged(items, merge)]


def _sort_by_task(numbered: Iterable[tuple[int, T]]) -> Iterator[T]:
    return (item for _, item in sorted(numbered, key=itemgetter(0)))


def ordered_tree_merge(partials: RDD, merge: Callable[[T, T], T]) -> T | None:
    """Like ``tree_merge``, but merge in partition order, not arrival order, so float rounding is deterministic.

    The trade-off is that each merge task holds up to ``MERGE_FAN_IN`` partial results in memory.
    """
    n_tasks = max(partials.getNumPartitions(), 2)
    fan_in = math.ceil(n_tasks ** (1 / math.ceil(math.log(n_tasks, MERGE_FAN_IN))))
    while True:
        numbered = partials.mapPartitionsWithIndex(partial(_merge_task_items, merge))
        if n_tasks <= fan_in:
            return next(iter(merged(_sort_by_task(numbered.collect()), merge)), None)
        n_tasks = math.ceil(n_tasks / fan_in)
        partials = numbered.partitionBy(
            n_tasks, lambda task: task // fan_in
        ).mapPartitions(_sort_by_task)


def _to_block(batch: pa.RecordBatch) -> Block:
    return {name: to_numpy(batch[name]) for name in batch.schema.names}


def _pickle_to_batch(item: Any) -> pa.RecordBatch:
    """Pickle ``item`` into a single-row binary batch without copying the pickled bytes."""
    payload = pickle.dumps(item)
    buffers = [
        None,
        pa.py_buffer(np.array([0, len(payload)], np.int32)),
        pa.py_buffer(payload),
    ]
    return pa.record_batch({"item": pa.Array.from_buffers(pa.binary(), 1, buffers)})


def _to_object_rdd(
    df: DataFrame, convert: Callable[[Iterator[Block]], Iterable[Any]]
) -> RDD:
    """Build an RDD by applying ``convert`` to each partition's blocks. Rows leave the JVM only as Arrow batches."""

    def convert_and_pickle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            _pickle_to_batch,
            convert(_to_block(batch) for batch in batches if batch.num_rows),
        )

    return df.mapInArrow(convert_and_pickle, "item binary").rdd.map(
        lambda row: pickle.loads(row.item)
    )


def _serialize_to_chunks(block: Block) -> Iterator[tuple[bytes]]:
    """Pickle a block into rows of at most ``BYTES_PER_CHUNK`` bytes, followed by an empty terminator row."""
    payload = pickle.dumps(block, pickle.HIGHEST_PROTOCOL)
    yield from (
        (payload[start : start + BYTES_PER_CHUNK],)
        for start in range(0, len(payload), BYTES_PER_CHUNK)
    )
    yield (b"",)


def _deserialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    payload = bytearray()
    for chunk in (chunk for batch in batches for chunk in to_numpy(batch["piece"])):
        payload += chunk
        if not chunk:
            block = pickle.loads(payload)
            payload = bytearray()
            yield block


def _merge_fields(record: type, left: tuple, right: tuple) -> tuple:
    """Merge two records. Plain tuples are used because this package's classes only serialize from driver to tasks."""
    return tuple(record(*left).merge(record(*right)))


def reduce_blocks(
    df: DataFrame, record: type[T], summarize: Callable[[Block], T]
) -> T | None:
    """Summarise every block in one scan and tree-aggregate the summaries. Return ``None`` if there are no rows.

    ``record`` is the summary type: a fixed-size named tuple with a ``merge`` method.
    """
    merge = partial(_merge_fields, record)
    partials = _to_object_rdd(
        df, lambda blocks: merged((tuple(summarize(block)) for block in blocks), merge)
    )
    fields = tree_merge(partials, merge)
    return fields and record(*fields)


def task_count(n_cells: int, max_cells: int = MAX_CELLS_PER_TASK) -> int:
    """Return a task count large enough for each partition's cells to fit in memory.

    The count is independent of cluster size because the block layout affects the fitted model.
    """
    return max(
        2,
        min(SMALL_TABLE_TASKS, math.ceil(n_cells / MIN_CELLS_PER_TASK)),
        math.ceil(n_cells / max_cells),
    )


def take_rows(block: Block, rows: slice | np.ndarray) -> Block:
    """Select rows from a block by slice, index array or boolean mask."""
    return {name: values[rows] for name, values in block.items()}


def joined(blocks: Sequence[Block]) -> Block:
    """Concatenate one or more blocks, preserving row order."""
    return {
        name: np.concatenate([block[name] for block in blocks]) for name in blocks[0]
    }


def in_blocks_of(size: int, blocks: Iterable[Block]) -> Iterator[Block]:
    """Rebatch rows into blocks of ``size`` rows, materializing one at a time. The last block may be shorter."""
    parts, n_needed = [], size
    for block in blocks:
        while len(block["draw"]) >= n_needed:
            yield joined([*parts, take_rows(block, slice(n_needed))])
            block = take_rows(block, slice(n_needed, None))
            parts = []
            n_needed = size
        if n_remaining := len(block["draw"]):
            parts.append(block)
            n_needed -= n_remaining
    if parts:
        yield joined(parts)


def _split_blocks(max_values: int, blocks: Iterable[Block]) -> Iterator[Block]:
    """Split blocks so that no column exceeds ``max_values`` values, keeping at least one row per block."""
    for block in blocks:
        size = max(1, max_values // max(values[:1].size for values in block.values()))
        yield from (
            take_rows(block, slice(start, start + size))
            for start in range(0, len(block["draw"]), size)
        )


def in_stacks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Stack up to ``BLOCKS_PER_STACK`` consecutive equal-length blocks at a time along a new leading axis."""
    for _, group in groupby(blocks, lambda block: len(block["draw"])):
        while batch := list(islice(group, BLOCKS_PER_STACK)):
            yield {
                name: np.stack([block[name] for block in batch]) for name in batch[0]
            }


def block_rng(block: Block, *seeds: int) -> np.random.Generator:
    """Return a random generator that is seeded per cached block and reproducible across task retries."""
    return np.random.default_rng(
        [abs(int(seed)) for seed in (block["draw"][0], *seeds)]
    )


class Blocks(ABC):
    """Row blocks for multi-pass algorithms. Each block has a ``draw`` column holding a random key per row."""

    _n_rows: int | None = None

    @abstractmethod
    def map(self, transform: Callable[[Block], Block]) -> Self:
        """Return a copy with ``transform`` applied to each block."""

    @abstractmethod
    def reduce(
        self, summarize: Callable[[Block], T], merge: Callable[[T, T], T] = add
    ) -> T | None:
        """Summarise all blocks and merge the results in one pass. Return ``None`` if there are no rows."""

    def reduce_to(self, record: type[T], summarize: Callable[[Block], T]) -> T:
        """Aggregate all blocks into a ``record`` in one pass; see ``reduce_blocks``."""
        return record(
            *self.reduce(
                lambda block: tuple(summarize(block)), partial(_merge_fields, record)
            )
        )

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        if self._n_rows is None:
            self._n_rows = self.reduce(lambda block: len(block["draw"])) or 0
        return self._n_rows

    def sample(self, column: str, size: int) -> np.ndarray:
        """Return a uniform sample of up to ``size`` values from ``column``, in random order."""
        # The random keys are uniform, so a cutoff can filter map-side down to a small multiple of the sample size.
        cutoff = 2.0**64 * ((2 * size + 100) / self.n_rows - 0.5)

        def take_smallest_keys(
            *parts: tuple[np.ndarray, np.ndarray]
        ) -> tuple[np.ndarray, np.ndarray]:
            keys, values = (
                map(np.concatenate, zip(*parts)) if len(parts) > 1 else parts[0]
            )
            indices = np.argsort(keys)[: min(size, (keys < cutoff).sum())]
            return keys[indices], values[indices]

        return self.reduce(
            lambda block: take_smallest_keys((block["draw"], block[column])),
            take_smallest_keys,
        )[1]

    def fit(self, *trainers: Trainer) -> list[Any]:
        """Run the trainers to completion and return their models. All trainers share one scan per iteration."""
        models, results = {}, dict.fromkeys(trainers)
        while True:
            block_functions = {}
            for trainer, result in results.items():
                try:
                    block_functions[trainer] = trainer.send(result)
                except StopIteration as stop:
                    models[trainer] = stop.value
            if not block_functions:
                return [models[trainer] for trainer in trainers]
            results = dict(
                zip(block_functions, self._sum_each(list(block_functions.values())))
            )

    def _sum_each(self, functions: list[Callable[[Block], Any]]) -> list[Any]:
        totals = self.reduce(lambda block: [function(block) for function in functions])
        if totals is None:
            raise ValueError("there are no rows to fit")
        return totals

    def release(self) -> None:
        """Release the storage backing the blocks."""

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()


class HeldBlocks(Blocks):
    """A bounded number of blocks held in memory within a single task."""

    def __init__(self, blocks: Iterable[Block]):
        self._blocks = list(blocks)

    def map(self, transform: Callable[[Block], Block]) -> "HeldBlocks":
        """Return a copy with ``transform`` applied to each block."""
        return HeldBlocks(map(transform, self._blocks))

    def reduce(
        self, summarize: Callable[[Block], T], merge: Callable[[T, T], T] = add
    ) -> T | None:
        """Summarise all blocks and merge the results in one pass. Return ``None`` if there are no rows."""
        return reduce(merge, map(summarize, self._blocks)) if self._blocks else None


class CachedBlocks(Blocks):
    """A table cached on the executors as NumPy blocks, for multi-pass algorithms.

    As in MLlib, the blocks are stored in an RDD: each pass is one tree aggregation with no query planning or row
    conversion, and lost blocks are recomputed from lineage. Use it as a context manager to release the cache.
    """

    def __init__(self, spark: SparkSession, blocks: RDD):
        self.spark = spark
        self.rdd = blocks.persist(StorageLevel.MEMORY_AND_DISK)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        seed: int = DEFAULT_SEED,
        max_values: int | None = None,
    ) -> "CachedBlocks":
        """Cache the rows without a shuffle, adding ``draw``, a deterministic pseudo-random key per row.

        A pass holds several copies of a block. ``max_values`` caps the values per column, so wide rows give shorter blocks.
        """
        split = partial(_split_blocks, max_values) if max_values else iter
        return cls(
            df.sparkSession,
            _to_object_rdd(df.withColumn("draw", seeded_hash(~seed, key)), split),
        )

    @classmethod
    def shuffled(
        cls, df: DataFrame, key: str, n_cells: int, seed: int = DEFAULT_SEED
    ) -> "CachedBlocks":
        """Shuffle the rows before caching, so every block is an unbiased sample regardless of input partitioning.

        ``n_cells``, the approximate number of values in the table, determines the partition count. The blocks depend
        only on ``n_cells``, the rows and the seed.
        """
        keyed_df = df.withColumn("draw", seeded_hash(~seed, key))
        shuffled_df = keyed_df.repartition(
            task_count(n_cells), "draw"
        ).sortWithinPartitions("draw")
        return cls(
            df.sparkSession,
            _to_object_rdd(shuffled_df, partial(in_blocks_of, ROWS_PER_BLOCK)),
        )

    @property
    def n_tasks(self) -> int:
        """The number of tasks per pass, one for each partition."""
        return self.rdd.getNumPartitions()

    def checksum(self) -> int:
        """Return a checksum of the blocks, for detecting data changes between runs."""
        return self.reduce(_checksum) or 0

    def map(self, transform: Callable[[Block], Block]) -> "CachedBlocks":
        """Return a cached copy with ``transform`` applied to each block."""
        return CachedBlocks(self.spark, self.rdd.map(transform))

    def to_frame(
        self, convert: Callable[[Block], Iterable[pa.Table]], schema: str
    ) -> DataFrame:
        """Build a DataFrame by applying ``convert`` to each cached block, without rescanning the source table."""

        def deserialize_and_convert(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _deserialize_chunks(batches):
                for table in convert(block):
                    yield from table.to_batches()

        chunks = self.rdd.flatMap(_serialize_to_chunks)
        return self.spark.createDataFrame(
            chunks, "piece binary", verifySchema=False
        ).mapInArrow(deserialize_and_convert, schema)

    def reduce(
        self, summarize: Callable[[Block], T], merge: Callable[[T, T], T] = add
    ) -> T | None:
        """Summarise all blocks and merge the results in one pass. Return ``None`` if there are no rows."""
        return ordered_tree_merge(
            self.rdd.mapPartitions(partial(summaries, summarize)), merge
        )

    def release(self) -> None:
        """Unpersist the cached blocks."""
        self.rdd.unpersist()
