"""Read and write token ids as Simple-8b encoded binary shards for model training.

A directory contains ``shards/*.s8b`` and the Parquet table ``manifest``, which lists the shards in order. A shard is a
sequence of little-endian 64-bit integers:

    words            the encoded token ids of all its documents, concatenated
    block offsets    the word offset of each block of ``IDS_PER_BLOCK`` ids, then the total word count
    document starts  the token offset of each document, then the total token count
    document ids     the non-null ids; documents with a null id are stored last
    footer           the lengths of these four sections, ``IDS_PER_BLOCK`` and ``MAGIC``

Any token range can therefore be decoded without reading the whole shard. Each task attempt writes uniquely named files
and the manifest lists only committed attempts, so executor loss can leave orphaned files but never incorrect data.
"""

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from modelyard.functions.columns import ColumnLike
from modelyard.llm.ragged import Ragged, sizes_to_offsets
from modelyard.llm.simple8b import IDS_PER_BLOCK, pack, unpack
from modelyard.llm.tasks import bounded_slices
from modelyard.operators.ordering import with_running_totals
from modelyard.session import get_shuffle_partitions
from modelyard.sources.filesystem import resolve_arrow_filesystem
from modelyard.sources.workspace import materialize_to_parquet

MAGIC = int.from_bytes(b"SIMPLE8B", "little")
FOOTER_FIELD_COUNT = 6
IDS_PER_SHARD = 2**27
IDS_PER_STEP = 2**19
# Range partitioning samples its keys to choose boundaries, so the keys must be short.
TIE_BREAKER_PREFIX_CHARS = 128
MANIFEST_SCHEMA = (
    "part int, sequence int, name string, n_documents bigint, n_tokens bigint"
)


class ShardWriter:
    """Writes one shard to a stream, holding only its index in memory."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._unwritten = np.empty(0, np.int64)
        self._block_sizes = []
        self._document_sizes = []
        self._document_ids = []
        self.n_documents = self.n_tokens = 0

    def _write(self, ids: np.ndarray) -> None:
        blocks = pack(ids)
        self._stream.write(blocks.values.astype("<u8", copy=False))
        self._block_sizes.append(blocks.sizes)

    def add(self, document_ids: pa.Array, documents: Ragged) -> None:
        """Append documents to the shard. Documents with a null id must come after all others."""
        self._document_ids.append(document_ids.drop_null().to_numpy())
        self._document_sizes.append(documents.sizes)
        self.n_documents += len(documents)
        self.n_tokens += len(documents.values)
        ids = np.concatenate([self._unwritten, documents.values])
        full_blocks, self._unwritten = np.split(
            ids, [len(ids) // IDS_PER_BLOCK * IDS_PER_BLOCK]
        )
        self._write(full_blocks)

    def finish(self) -> None:
        """Flush the last block, then write the index and the footer."""
        self._write(self._unwritten)
        block_offsets, document_starts = (
            sizes_to_offsets(np.concatenate(sizes))
            for sizes in (self._block_sizes, self._document_sizes)
        )
        index = [block_offsets, document_starts, np.concatenate(self._document_ids)]
        self._stream.write(
            np.concatenate(
                [*index, [block_offsets[-1], *map(len, index), IDS_PER_BLOCK, MAGIC]]
            ).astype("<i8")
        )


class ShardReader:
    """Random-access reader for one shard. ``starts`` holds each document's token offset, then the total token count."""

    def __init__(self, file: pa.NativeFile):
        self._file, size = file, file.size() // 8
        footer = (
            self._numbers(size - FOOTER_FIELD_COUNT, size).tolist()
            if size >= FOOTER_FIELD_COUNT
            else []
        )
        if (
            footer[4:] != [IDS_PER_BLOCK, MAGIC]
            or sum(footer[:4]) + FOOTER_FIELD_COUNT != size
        ):
            raise ValueError("this is not a complete token shard")
        index = self._numbers(footer[0], size - FOOTER_FIELD_COUNT)
        self._blocks, self.starts, non_null_ids = np.split(
            index, np.cumsum(footer[1:3])
        )
        self.document_ids = pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(len(self.starts) - 1 - len(non_null_ids), pa.int64()),
            ]
        )

    def _numbers(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * (end - start), 8 * start), "<i8")

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the range ``[start, end)``, reading only the blocks that contain them."""
        first_block, offset = divmod(start, IDS_PER_BLOCK)
        words = self._numbers(
            self._blocks[first_block], self._blocks[-(-end // IDS_PER_BLOCK)]
        )
        return unpack(words.view("<u8"))[offset : offset + end - start]


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    system: arrow_fs.FileSystem,
    folder: str,
    shard_ids: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    chunk_size = min(shard_ids, IDS_PER_STEP)
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in bounded_slices(Ragged.of_arrow(batch["ids"]).sizes, chunk_size)
    )
    for sequence, chunk in enumerate(chunks):
        filename = f"{partition_id:06}-{sequence:04}-{uuid.uuid4().hex}.s8b"
        with system.open_output_stream(f"{folder}/{filename}") as stream:
            writer = ShardWriter(stream)
            while chunk is not None:
                writer.add(chunk["id"], Ragged.of_arrow(chunk["ids"]))
                chunk = next(chunks, None) if writer.n_tokens < shard_ids else None
            writer.finish()
        entry = {
            "name": [filename],
            "n_documents": [writer.n_documents],
            "n_tokens": [writer.n_tokens],
        }
        yield pa.record_batch(
            {
                "part": np.int32([partition_id]),
                "sequence": np.int32([sequence]),
                **entry,
            }
        )


def write_token_files(
    docs: DataFrame,
    ids: Column,
    path: str,
    *,
    id_col: str = "doc_id",
    tie_breaker: ColumnLike | None = None,
    shard_ids: int = IDS_PER_SHARD,
) -> DataFrame:
    """Write each row's token ``ids`` to the new directory ``path``, sorted by integer id, and return the manifest.

    ``ids`` is evaluated after the single shuffle that sorts the rows. A null list is treated as empty, and a null
    element is an error. Rows with a null id come last. Rows with duplicate ids are all written, ordered by the string
    column ``tie_breaker``, whose prefix also spreads a skewed id across partitions. Shards roll over at a document
    boundary once they reach ``shard_ids`` tokens, so a very long document is held in memory and written whole. Empty
    input gives an empty manifest.
    """
    system, folder = resolve_arrow_filesystem(docs.sparkSession, f"{path}/shards")
    system.create_dir(folder)
    sort_key = col(id_col).asc_nulls_last()
    tie_breakers = [] if tie_breaker is None else [tie_breaker]
    prefixes = [
        substring(column, 1, TIE_BREAKER_PREFIX_CHARS) for column in tie_breakers
    ]
    sorted_docs = docs.repartitionByRange(sort_key, *prefixes).sortWithinPartitions(
        sort_key, *tie_breakers
    )
    tokenized_docs = sorted_docs.select(
        col(id_col).cast("bigint").alias("id"), ids.alias("ids")
    )
    write_partition = partial(
        _write_shards, system=system, folder=folder, shard_ids=shard_ids
    )
    return materialize_to_parquet(
        tokenized_docs.mapInArrow(write_partition, MANIFEST_SCHEMA), f"{path}/manifest"
    )


def _to_ids_column(documents: Ragged, packed_as: str | None) -> pa.Array:
    if packed_as is None:
        return documents.to_lists()
    cast_ids = documents.values.astype(packed_as)
    if (cast_ids != documents.values).any():
        raise ValueError(f"an id does not fit into {packed_as}")
    return Ragged(
        cast_ids.view(np.uint8), documents.offsets * cast_ids.itemsize
    ).to_texts(pa.binary())


def _read_shards(
    batches: Iterator[pa.RecordBatch],
    system: arrow_fs.FileSystem,
    folder: str,
    packed_as: str | None,
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with system.open_input_file(f"{folder}/{entry['name']}") as file:
            reader = ShardReader(file)
            for row_slice in bounded_slices(np.diff(reader.starts), IDS_PER_STEP):
                starts = reader.starts[row_slice.start : row_slice.stop + 1]
                documents = Ragged(
                    reader.tokens(starts[0], starts[-1]), starts - starts[0]
                )
                index_columns = {
                    "id": reader.document_ids[row_slice],
                    "start": entry["start"] + starts[:-1],
                }
                yield pa.record_batch(
                    {
                        **index_columns,
                        "n_tokens": documents.sizes,
                        "ids": _to_ids_column(documents, packed_as),
                    }
                )


def read_token_files(
    spark: SparkSession,
    path: str,
    *,
    id_col: str = "doc_id",
    packed_as: str | None = None,
) -> DataFrame:
    """Read one row per stored document, with its id, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array by default. If ``packed_as`` is a NumPy dtype such as ``"<u4"``, it is raw bytes in that dtype.
    """
    system, folder = resolve_arrow_filesystem(spark, f"{path}/shards")
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    running_totals = with_running_totals(
        manifest, [], ["part", "sequence"], {"tokens": "n_tokens"}
    )
    shards = running_totals.select(
        "name", (col("tokens_so_far") - col("n_tokens")).alias("start")
    )
    schema = f"id bigint, start bigint, n_tokens bigint, ids {'binary' if packed_as else 'array<bigint>'}"
    read_partition = partial(
        _read_shards, system=system, folder=folder, packed_as=packed_as
    )
    return (
        shards.repartition(get_shuffle_partitions(spark))
        .mapInArrow(read_partition, schema)
        .withColumnRenamed("id", id_col)
    )
